"""Audit, enrich and reproduce legacy outputs that used 32-bit hashes as vertex ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from repostnet.functions.fields import null_to_zero, total
from repostnet.functions.names import legacy_id
from repostnet.graph.components import connected_components, label_members
from repostnet.operators.links import ends, with_name_key, vertex_keys, drop_self_loops
from repostnet.operators.skew import join_lookup, with_group_aggregates
from repostnet.operators.weights import post_weights
from repostnet.scratch import materialize


def _filter_colliding_accounts(accounts: DataFrame) -> DataFrame:
    return with_group_aggregates(accounts, "legacy_id", n_keys=count("*")).filter(
        col("n_keys") > 1
    )


def id_collisions(links: DataFrame) -> DataFrame:
    """Return (name_key, legacy_id, n_keys) for keys whose 32-bit id collides with another key's."""
    accounts = materialize(
        vertex_keys(links).withColumn("legacy_id", legacy_id("name_key"))
    )
    return _filter_colliding_accounts(accounts).select(
        "name_key", "legacy_id", "n_keys"
    )


def label_mapping(links: DataFrame) -> DataFrame:
    """Map each key to its 32-bit id, legacy component label and collision-free ``label_name``.

    Legacy components are the true components merged at colliding ids. The second connected
    components run therefore covers only the collisions rather than the whole graph.
    """
    members = connected_components(links).withColumn("legacy_id", legacy_id("name_key"))
    accounts = materialize(label_members(members, lowest_id=F.min("legacy_id")))
    collision_components = connected_components(
        _filter_colliding_accounts(accounts),
        "lowest_id",
        "legacy_id",
        vertex="lowest_id",
    )
    merged = with_group_aggregates(
        collision_components, "component", glued_label=F.min("lowest_id")
    )
    return join_lookup(accounts, merged, "lowest_id", "left").select(
        "name_key",
        "legacy_id",
        coalesce("glued_label", "lowest_id").alias("legacy_label"),
        "label_name",
    )


def audit_clusters(links: DataFrame, assignments: DataFrame) -> DataFrame:
    """Validate cluster ``assignments`` (vid, cluster_id) against the links.

    Returns (finding, name_key, other_key, n_clusters) per violation. A linked account is reported
    as "no_cluster" or "several_clusters", and a link as "split_link" if both of its accounts have
    clusters but none in common. Self-loops are ignored.
    """
    sorted_keys = least("head_key", "tail_key"), greatest("head_key", "tail_key")
    pairs = materialize(
        drop_self_loops(links).select(*sorted_keys).toDF("key_a", "key_b").distinct()
    )
    assignments = materialize(assignments)
    keys = pairs.select(explode(array("key_a", "key_b")).alias("name_key")).distinct()
    keys_with_ids = keys.withColumn("vid", legacy_id("name_key"))
    cluster_counts = keys_with_ids.join(
        assignments.groupBy("vid").count(), "vid", "left"
    )
    accounts = materialize(
        cluster_counts.select(
            "name_key", null_to_zero("count").alias("n_clusters"), "vid"
        )
    )
    finding = when(col("n_clusters") == 0, "no_cluster").otherwise("several_clusters")
    account_findings = accounts.filter("n_clusters != 1").select(
        finding, "name_key", lit(""), "n_clusters"
    )

    assigned = accounts.filter("n_clusters > 0").select(
        "name_key", struct("n_clusters", "vid")
    )
    for side in ("a", "b"):
        pairs = join_lookup(pairs, assigned.toDF(f"key_{side}", side), f"key_{side}")
    pairs = materialize(pairs)
    # A hub can be in many clusters, so join on the endpoint with fewer clusters to limit fan-out.
    smaller_side = least("a", "b")
    larger_side = greatest("a", "b")
    oriented_pairs = pairs.withColumns(
        {"vid": smaller_side["vid"], "other": larger_side["vid"]}
    )
    other_clusters = assignments.toDF("other", "cluster_id")
    intra_cluster = join_lookup(
        join_lookup(oriented_pairs, assignments, "vid"),
        other_clusters,
        other_clusters.columns,
        "left_semi",
    )
    split_links = pairs.join(
        intra_cluster.select("key_a", "key_b"), ["key_a", "key_b"], "left_anti"
    )
    findings = account_findings.union(
        split_links.select(lit("split_link"), "key_a", "key_b", "a.n_clusters")
    )
    return findings.toDF("finding", "name_key", "other_key", "n_clusters")


def _names_by_id(links: DataFrame) -> DataFrame:
    """Return (vid, name) with the lexicographically smallest spelling for each 32-bit id."""
    spellings = with_name_key(ends(links, "name").distinct())
    return spellings.groupBy(legacy_id("name_key").alias("vid")).agg(
        F.min("name").alias("name")
    )


def name_members(
    members: DataFrame, links: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Enrich (vid, component) to (cluster_id, n_members, vid, name, weight), weighted by posts.

    Ids with no matching name in the links default to the name "None" and a weight of 0.
    """
    weights = (
        post_weights(vertices).groupBy(legacy_id("name_key").alias("vid")).sum("weight")
    )
    accounts = _names_by_id(links).join(weights.toDF("vid", "weight"), "vid", "left")
    enriched = materialize(
        members.join(accounts, "vid", "left").fillna({"name": "None", "weight": 0})
    )
    labelled = with_group_aggregates(
        enriched, "component", cluster_id=F.min("vid"), n_members=count("*")
    )
    return labelled.select("cluster_id", "n_members", "vid", "name", "weight")


def numeric_components(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vertices (vid, name, label) and deduplicated directed links, using 32-bit ids.

    Each link has the ids and names of both endpoints, its ``n_lines``, and its component's
    ``label`` (the smallest id), ``n_vertices`` and ``n_edges`` (the sum of ``n_lines``).
    """
    link_counts = links.groupBy("head_key", "tail_key").count()
    id_cols = (
        legacy_id(f"{side}_key").alias(f"{side}_vid") for side in ("head", "tail")
    )
    edges = materialize(
        link_counts.groupBy(*id_cols).agg(F.sum("count").alias("n_lines"))
    )
    head_counts = edges.groupBy(col("head_vid").alias("vid")).agg(
        F.sum("n_lines").alias("n_headed")
    )
    members = connected_components(edges, "head_vid", "tail_vid", vertex="vid")
    enriched = materialize(
        members.join(_names_by_id(links), "vid").join(head_counts, "vid", "left")
    )
    aggregates = {
        "label": F.min("vid"),
        "n_vertices": count("*"),
        "n_edges": total("n_headed"),
    }
    vertices = with_group_aggregates(enriched, "component", **aggregates)
    heads = vertices.withColumnsRenamed({"vid": "head_vid", "name": "head_name"})
    tails = enriched.select("vid", "name").toDF("tail_vid", "tail_name")
    labelled_edges = join_lookup(
        join_lookup(edges, heads, "head_vid"), tails, "tail_vid"
    ).select(*aggregates, "head_vid", "head_name", "tail_vid", "tail_name", "n_lines")
    return vertices.select("vid", "name", "label"), labelled_edges
