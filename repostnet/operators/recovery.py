"""Operators that repair the account ids on relations using the vertex table.

When several ids qualify, the lexicographically smallest is chosen, so results do not depend on
row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from repostnet.functions.fields import total
from repostnet.functions.names import UNKNOWN_ID, nullify_unknown_id, coalesce_ids
from repostnet.operators.links import SIDES, ends, with_name_key
from repostnet.operators.skew import join_lookup
from repostnet.scratch import materialize
from repostnet.sources.lines import RELATIONS


def build_id_lookup(vertices: DataFrame) -> DataFrame:
    """Return (name_key, listed_id) for each vertex table key, with a null id if none is known."""
    return (
        with_name_key(vertices)
        .groupBy("name_key")
        .agg(F.min(nullify_unknown_id("id")).alias("listed_id"))
    )


def _summarize_accounts(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate ids, names and counts into one row per name key found in either input."""
    vertex_records = vertices.select("id", "name", "cnt", lit(True).alias("listed"))
    endpoint_records = ends(links, "id", "name").withColumn("listed", lit(False))
    # Pre-aggregate duplicates so that only distinct records are lowercased and sorted.
    distinct_records = (
        vertex_records.unionByName(endpoint_records, allowMissingColumns=True)
        .groupBy("listed", "id", "name")
        .agg(count("*").alias("n_rows"), F.sum("cnt").alias("cnt"))
    )
    is_listed = col("listed")

    def min_if(value: Column, condition: Column) -> Column:
        return F.min(when(condition, value))

    return (
        with_name_key(distinct_records)
        .groupBy("name_key")
        .agg(
            min_if(nullify_unknown_id("id"), is_listed).alias("listed_id"),
            min_if(nullify_unknown_id("id"), ~is_listed).alias("linked_id"),
            min_if(col("name"), is_listed).alias("listed_name"),
            min_if(col("name"), ~is_listed).alias("linked_name"),
            total("cnt").alias("cnt"),
            total("n_rows", where=~is_listed).alias("n_ends"),
        )
        .withColumn("id", coalesce_ids("listed_id", "linked_id"))
    )


def resolve_vertices(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Return (name_key, id, name, listed, n_ends) for each key that appears in the links.

    The id comes from the vertex table, falling back to the links if it has none. ``name`` is one
    spelling from the links, ``listed`` indicates whether the key is in the vertex table, and
    ``n_ends`` counts its occurrences as a link endpoint.
    """
    linked_accounts = _summarize_accounts(vertices, links).dropna(subset="linked_name")
    return linked_accounts.select(
        "name_key",
        "id",
        col("linked_name").alias("name"),
        col("listed_name").isNotNull().alias("listed"),
        "n_ends",
    )


def recover_ids(links: DataFrame, resolved_vertices: DataFrame) -> DataFrame:
    """Set the resolved id and name on both endpoints, without dropping or merging any links."""
    repaired = links.select("md5", "head_key", "tail_key", "cnt")
    accounts = resolved_vertices.select("name_key", "id", "name")
    for side in SIDES:
        join_key = f"{side}_key"
        repaired = join_lookup(
            repaired, accounts.toDF(join_key, f"{side}_id", f"{side}_name"), join_key
        )
    return repaired.select(*RELATIONS.fields)


def unresolved_vertices(resolved_vertices: DataFrame) -> DataFrame:
    """Return (name_key, id, name, cnt) with count 0 for linked keys not in the vertex table."""
    missing = resolved_vertices.filter(~col("listed"))
    return missing.select("name_key", "id", "name", lit(0).cast("bigint").alias("cnt"))


def fill_missing_ids(vertices: DataFrame, relations: DataFrame) -> DataFrame:
    """Fill unknown ("0") ids by exact name match, leaving all other values unchanged."""
    valid_vertices = vertices.filter(
        (col("name") != "") & nullify_unknown_id("id").isNotNull()
    )
    id_lookup = valid_vertices.groupBy("name").agg(F.min("id"))
    is_unknown = {side: col(f"{side}_id").eqNullSafe(UNKNOWN_ID) for side in SIDES}
    has_unknown_id = is_unknown["head"] | is_unknown["tail"]

    filled = relations.filter(has_unknown_id)
    for side in SIDES:
        name_col, id_col = f"{side}_name", f"{side}_id"
        joined = join_lookup(
            filled, id_lookup.toDF(name_col, "found_id"), name_col, "left"
        )
        repaired_id = when(is_unknown[side], coalesce_ids("found_id")).otherwise(
            col(id_col)
        )
        filled = joined.withColumn(id_col, repaired_id).drop("found_id")
    # Most relations already have both ids, so they bypass the joins and are not shuffled.
    return relations.filter(~has_unknown_id).unionByName(filled)


def complete_vertex_table(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per key in either input, so that every link endpoint can be looked up."""
    return _summarize_accounts(vertices, links).select(
        "name_key",
        "id",
        coalesce("listed_name", "linked_name").alias("name"),
        "cnt",
        col("listed_name").isNotNull().alias("in_posts"),
        col("linked_name").isNotNull().alias("on_relations"),
    )


def audit_recovery(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Count the endpoint ids that recovery would keep, fill, replace or leave unknown, by source."""
    endpoints = ends(links, "side", "name_key", "id").withColumn(
        "id", nullify_unknown_id("id")
    )
    endpoint_counts = materialize(
        endpoints.groupBy("side", "name_key", "id").agg(count("*").alias("n_ends"))
    )
    linked_ids = endpoint_counts.groupBy("name_key").agg(F.min("id").alias("linked_id"))
    candidates = linked_ids.join(build_id_lookup(vertices), "name_key", "left")

    recovered_id = coalesce("listed_id", "linked_id")
    origin = (
        when(col("listed_id").isNotNull(), "posts")
        .when(col("linked_id").isNotNull(), "relations")
        .otherwise("none")
    )
    outcome = (
        when(recovered_id.isNull(), "unknown")
        .when(col("id").isNull(), "filled")
        .when(col("id") == recovered_id, "kept")
        .otherwise("replaced")
    )
    return (
        join_lookup(endpoint_counts, candidates, "name_key")
        .groupBy("side", origin.alias("origin"), outcome.alias("outcome"))
        .agg(
            F.sum("n_ends").alias("n_ends"), count_distinct("name_key").alias("n_keys")
        )
    )
