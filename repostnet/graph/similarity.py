"""Set similarity join to find accounts that repost nearly the same targets."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from repostnet.functions.fields import total
from repostnet.graph.dictionary import Graph
from repostnet.operators.skew import (
    join_lookup,
    compute_salt,
    with_rank,
    with_group_aggregates,
)
from repostnet.scratch import materialize, create_snapshot
from repostnet.session import MAX_PARTITIONS, get_shuffle_partitions

# Sets that share a target are compared in blocks, and tasks are sized by comparison count.
SETS_PER_BLOCK = 500
COMPARISONS_PER_TASK = 20_000_000
_HEADS_PER_PART = 1000


def similar_accounts(
    graph: Graph,
    min_similarity: Fraction = Fraction(7, 10),
    min_targets: int = 5,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return (key_a, key_b, n_shared, similarity) for heads with Jaccard-similar target sets.

    Identical target sets are deduplicated until the final step, so a group of duplicates costs no
    more than one account and is never missed. Candidates come from lossless prefix filtering on
    the rarest targets (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008). When even those are shared by many sets, comparisons are distributed across tasks in
    blocks of ``sets_per_block``. The result is exact and independent of the block size.
    """
    heads = _heads_by_target_set(graph.edges, min_targets)
    sets = heads.filter(col("src") == col("set")).select(
        "set", "size", "bitmap", "n_heads"
    )
    targets = join_lookup(
        graph.edges.select(col("src").alias("set"), "dst"), sets, "set"
    )
    targets = with_group_aggregates(targets.drop("n_heads"), "dst", n_sets=count("*"))
    targets = with_rank(targets, "set", ["n_sets", "dst"])

    candidates = candidate_pairs(targets, min_similarity, sets_per_block).distinct()
    members = targets.select("set", "dst")
    targets_a = join_lookup(members.toDF("set_a", "dst"), candidates, "set_a")
    shared = join_lookup(
        targets_a, members.toDF("set_b", "dst"), ["set_b", "dst"], "left_semi"
    )
    overlaps = shared.groupBy("set_a", "set_b", "sizes").agg(
        count("*").alias("n_shared")
    )
    similar = overlaps.filter(
        _meets_similarity_threshold(col("n_shared"), col("sizes"), min_similarity)
    )
    identical = sets.filter(col("n_heads") > 1).select(
        "set", "set", 2 * col("size"), "size"
    )

    pairs = materialize(similar.union(identical))
    keyed_heads = graph.with_keys(heads, key="src")
    for side in ("a", "b"):
        pairs = _expand_sets_to_heads(pairs, keyed_heads, side)
    is_canonical_pair = (col("set_a") != col("set_b")) | (col("key_a") < col("key_b"))
    return pairs.filter(is_canonical_pair).select(
        least("key_a", "key_b").alias("key_a"),
        greatest("key_a", "key_b").alias("key_b"),
        "n_shared",
        (col("n_shared") / (col("sizes") - col("n_shared"))).alias("similarity"),
    )


def _meets_similarity_threshold(
    n_shared: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        n_shared * threshold.denominator >= (size_sum - n_shared) * threshold.numerator
    )


def _heads_by_target_set(edges: DataFrame, min_targets: int) -> DataFrame:
    """Return (src, size, bitmap, set, n_heads, part) for heads with at least ``min_targets``.

    ``set`` is the lowest head id with the same 128-bit digest. Each target flips one bit of
    ``bitmap``, so the Hamming distance is a lower bound on the number of differing targets.
    """
    bitmap = bit_xor(expr("shiftleft(1L, int(pmod(xxhash64(dst), 64)))")).alias(
        "bitmap"
    )
    digests = {f"digest_{seed}": bit_xor(xxhash64(lit(seed), "dst")) for seed in (1, 2)}
    signatures = edges.groupBy("src").agg(
        count("*").alias("size"),
        bitmap,
        *(value.alias(name) for name, value in digests.items()),
    )
    eligible = signatures.filter(col("size") >= min_targets)
    grouped = with_group_aggregates(
        eligible, ["size", *digests], set=F.min("src"), n_heads=count("*")
    )
    salt = compute_salt("n_heads", _HEADS_PER_PART, "src").alias("part")
    return materialize(grouped.select("src", "size", "bitmap", "set", "n_heads", salt))


def candidate_pairs(
    targets: DataFrame, threshold: Fraction, sets_per_block: int
) -> DataFrame:
    """Return candidate pairs (set_a, set_b, sizes), once per shared rarest-first prefix target.

    ``targets`` has a row (set, size, bitmap, dst, n_sets, rank) for each target of each set.
    """
    size, n_remaining = col("size"), col("rest")
    # If this is the first target that two sets share, ``rest`` is an upper bound on their overlap.
    ranked = targets.withColumn("rest", size - col("rank") + 1)
    prefixes = ranked.filter(
        (col("n_sets") > 1)
        & _meets_similarity_threshold(n_remaining, size + n_remaining, threshold)
    )
    entries = create_snapshot(
        with_group_aggregates(prefixes, "dst", n_early=count("*")),
        work=total("n_early"),
    )
    n_tasks = min(entries.figures["work"] // COMPARISONS_PER_TASK, MAX_PARTITIONS)
    n_tasks = max(n_tasks, get_shuffle_partitions(targets.sparkSession))

    def replicate_to_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Replicate each entry for every block on the other side of the join."""
        blocks = expr(f"sequence(0L, (n_early - 1) DIV {sets_per_block})")
        replicated = df.select(
            "dst",
            compute_salt("n_early", sets_per_block, "set").alias(f"block_{side}"),
            explode(blocks).alias(f"block_{other_side}"),
            struct("size", "set", "rest", "bitmap").alias(side),
        )
        # Repartition explicitly, or Spark would size tasks by their small input, not their cost.
        return replicated.repartition(n_tasks, *join_keys).hint("merge")

    join_keys = ["dst", "block_a", "block_b"]
    index_prefixes = entries.frame.filter(
        _meets_similarity_threshold(n_remaining, 2 * size, threshold)
    )
    joined = replicate_to_blocks(index_prefixes, "a", "b").join(
        replicate_to_blocks(entries.frame, "b", "a"), join_keys
    )
    size_sum = col("a.size") + col("b.size")
    hamming_distance = bit_count(col("a.bitmap").bitwiseXOR(col("b.bitmap")))
    max_overlap = least("a.rest", "b.rest", shiftright(size_sum - hamming_distance, 1))
    candidates = joined.filter(
        (col("a") < col("b"))
        & _meets_similarity_threshold(max_overlap, size_sum, threshold)
    )
    return candidates.select("a.set", "b.set", size_sum).toDF("set_a", "set_b", "sizes")


def _expand_sets_to_heads(pairs: DataFrame, heads: DataFrame, side: str) -> DataFrame:
    """Expand one side of each set pair to its heads, using a salted join to distribute the work."""
    set_column = f"set_{side}"
    members = heads.select("set", "part", "key").toDF(set_column, "part", f"key_{side}")
    salted_pairs = join_lookup(
        pairs, members.select(set_column, "part").distinct(), set_column
    )
    return join_lookup(salted_pairs, members.hint("merge"), [set_column, "part"]).drop(
        "part"
    )
