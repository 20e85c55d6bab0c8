"""Entity resolution for accounts with inconsistent names and IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    length,
    levenshtein,
    lit,
    right,
    sequence,
    substr,
    when,
    xxhash64,
)

from repostnet.functions.fields import total
from repostnet.functions.names import nullify_unknown_id
from repostnet.graph.components import connected_components
from repostnet.operators.links import ends, with_name_key, vertex_keys
from repostnet.operators.recovery import build_id_lookup
from repostnet.operators.skew import join_lookup, with_group_aggregates
from repostnet.scratch import materialize

# Maximum unresolved keys per block for pairwise comparison. Affects performance only, not results.
MAX_COMPARED_PER_HALF = 32


def isolated_vertices(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Return name keys that have posts but no links, with their post and known ID counts."""
    by_key = with_name_key(vertices).groupBy("name_key")
    post_stats = by_key.agg(
        total("cnt").alias("weight"),
        count_distinct(nullify_unknown_id("id")).alias("n_ids"),
    )
    return post_stats.join(vertex_keys(links), "name_key", "left_anti")


def count_name_id_pairs(vertices: DataFrame, relations: DataFrame) -> DataFrame:
    """Return (name_key, id, n_post_rows, n_relation_ends) for each name key and known ID pair."""
    posts = vertices.select("id", "name", lit(True).alias("in_posts"))
    endpoints = ends(relations, "id", "name").withColumn("in_posts", lit(False))
    mentions = with_name_key(posts.unionByName(endpoints)).filter(
        nullify_unknown_id("id").isNotNull()
    )
    return mentions.groupBy("name_key", "id").agg(
        count_if("in_posts").alias("n_post_rows"),
        count_if(~col("in_posts")).alias("n_relation_ends"),
    )


def ambiguous_names(name_id_pairs: DataFrame) -> DataFrame:
    """Filter ``count_name_id_pairs`` output to keys shared by multiple IDs, adding ``n_ids``."""
    with_counts = with_group_aggregates(
        materialize(name_id_pairs), "name_key", n_ids=count("*")
    )
    return with_counts.filter(col("n_ids") > 1)


def identity_clusters(name_id_pairs: DataFrame) -> DataFrame:
    """Cluster IDs linked by shared or changed names, returning (id, cluster_id, n_ids, n_keys)."""
    # A one-letter prefix prevents collisions between an ID and a name key with the same text.
    edges = name_id_pairs.select(
        concat(lit("i"), "id").alias("a"), concat(lit("k"), "name_key").alias("b")
    )
    nodes = connected_components(edges, "a", "b", vertex="node")
    account_id = when(col("node").startswith("i"), substr("node", lit(2)))
    clustered = with_group_aggregates(
        nodes.select("component", account_id.alias("id")),
        "component",
        cluster_id=F.min("id"),
        n_ids=count("id"),
        n_keys=count_if(col("id").isNull()),
    )
    return clustered.filter(col("id").isNotNull()).drop("component")


def fuzzy_match_names(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Match each link key missing from the vertex table to all vertex keys at edit distance 1.

    A single edit leaves one half of a vertex key intact, so the halves serve as blocking keys.
    Pairwise comparison is quadratic in block size, so large blocks, such as those produced by
    numbered names, are matched using wildcard patterns instead.
    """
    id_lookup = build_id_lookup(vertices).withColumn("listed", lit(True))
    keys = materialize(id_lookup.join(vertex_keys(links), "name_key", "full"))
    reference = keys.filter("listed").drop("listed").toDF("match_key", "match_id")
    unresolved = keys.filter(col("listed").isNull())

    targets = _build_blocking_keys(reference, "match_key", length_changes=[0])
    queries = _build_blocking_keys(unresolved, "name_key", length_changes=[-1, 0, 1])
    block_sizes = queries.groupBy("half").count()
    hot_keys = materialize(
        block_sizes.filter(col("count") > MAX_COMPARED_PER_HALF).select("half")
    )
    small_blocks = (
        join_lookup(df, hot_keys, "half", "left_anti") for df in (queries, targets)
    )
    large_blocks = (
        join_lookup(df, hot_keys, "half", "left_semi") for df in (queries, targets)
    )

    candidates = _paired_candidates(*small_blocks).unionByName(
        _find_wildcard_candidates(*large_blocks)
    )
    verified = candidates.filter(
        levenshtein("name_key", "match_key", 1) == 1
    ).distinct()
    matches = join_lookup(verified, reference, "match_key").select(
        "name_key", "match_key", "match_id"
    )
    return with_group_aggregates(materialize(matches), "name_key", n_matches=count("*"))


def _build_blocking_keys(
    keys: DataFrame, key: str, length_changes: Sequence[int]
) -> DataFrame:
    """Return (key, length, is_front, half) for blocking against vertex keys of that ``length``.

    ``half`` is a hash of the prefix or suffix. Collisions are harmless: they only add candidates,
    and every candidate is verified.
    """
    lengths = explode(array(*(length(key) + delta for delta in length_changes)))
    sides = explode(lit([True, False]))
    exploded = keys.select(key, lengths.alias("length")).withColumn("is_front", sides)
    prefix = left(key, _split_position())
    suffix = right(key, col("length") - _split_position())
    text = when(col("is_front"), prefix).otherwise(suffix)
    return exploded.withColumn("half", xxhash64("length", "is_front", text))


def _split_position() -> Column:
    """Return the start offset of the second half of a vertex key of the given ``length``."""
    return (col("length") / 2).cast("int")


def _paired_candidates(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """Return all (name_key, match_key) pairs that share a blocking key."""
    # Spark's size estimates ignore the blocking key fan-out, so prevent a broadcast join.
    lookup = wanted.select("half", "name_key").hint("merge")
    return join_lookup(offered.select("half", "match_key"), lookup, "half").drop("half")


def _find_wildcard_candidates(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """Return (name_key, match_key) pairs that are one edit apart in the half not used for blocking.

    Each vertex key is indexed in full, and once per position in that half with the character
    replaced by a wildcard. An unresolved key probes the index with a wildcard at each character
    (substitution), a wildcard in each gap (insertion) and each character removed (deletion). Equal
    patterns imply a true match, so the candidate count scales with the number of matches, however
    similar the names are.
    """
    in_other_half = (col("position") >= _split_position()) == col("is_front")

    position, before, after, rest = _split_at_each_position("match_key")
    index_pattern = when(rest == "", _hash_pattern(before)).otherwise(
        _hash_pattern(before, after)
    )
    exploded = offered.select("*", position).filter(in_other_half | (rest == ""))
    index = exploded.select("match_key", index_pattern.alias("pattern"))

    position, before, after, rest = _split_at_each_position("name_key")
    probe_pattern = (
        when(col("length") == length("name_key"), _hash_pattern(before, after))
        .when(col("length") > length("name_key"), _hash_pattern(before, rest))
        .otherwise(_hash_pattern(concat(before, after)))
    )
    exploded = wanted.select("*", position).filter(in_other_half)
    probes = exploded.select("name_key", probe_pattern.alias("pattern"))

    # Spark's size estimates ignore the pattern fan-out, so prevent a broadcast join.
    return join_lookup(probes, index.hint("merge"), "pattern").drop("pattern")


def _split_at_each_position(key: str) -> tuple[Column, Column, Column, Column]:
    """Return exploded positions 0..length and the substrings before, after and starting at each."""
    pos = col("position")
    positions = explode(sequence(lit(0), length(key))).alias("position")
    return positions, left(key, pos), substr(key, pos + 2), substr(key, pos + 1)


def _hash_pattern(*parts: Column) -> Column:
    # Name keys never contain spaces, so a space is safe to use as the wildcard.
    return xxhash64(concat_ws(" ", *parts))
