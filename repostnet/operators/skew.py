"""Joins and aggregations that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from repostnet.scratch import materialize


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` table with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits the skewed partition across tasks, but only if both sides come directly from a shuffle
    and no downstream step relies on the join's partitioning. A plain join to a table that was just
    grouped by the same key meets neither condition. Adding a hash of the join key to the condition
    guarantees both, and lets the sort compare numbers instead of strings. The hash is not stored
    as a column, since that would enlarge every shuffled row. ``how`` must be "inner" or a left
    join type.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    hash_condition = xxhash64(*join_keys) == xxhash64(*key_aliases.values())
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    reordered = df.select(
        *join_keys,
        *(_quote_identifier(name) for name in df.columns if name not in join_keys),
    )
    joined = reordered.join(
        lookup.withColumnsRenamed(key_aliases), [hash_condition, *key_conditions], how
    )
    # Recompute the key so that a later lookup on it does not reuse this join's partitioning.
    return joined.drop(*key_aliases.values()).withColumn(
        join_keys[0], greatest(join_keys[0], join_keys[0])
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_group_aggregates(
    df: DataFrame, group_by: str | Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    A window would shuffle an entire group into one task. This uses map-side partial aggregation
    and joins the results back. It reads ``df`` twice, so materialize expensive inputs first.
    """
    aggregated = df.groupBy(group_by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_lookup(df, aggregated, group_by)


def compute_salt(
    group_size: Column | str, rows_per_bucket: int, *hash_cols: Column | str
) -> Column:
    """Hash ``hash_cols`` to split a group into salt buckets of about ``rows_per_bucket`` rows."""
    n_buckets = ceil(try_divide(group_size, lit(rows_per_bucket)))
    return pmod(xxhash64(*hash_cols), n_buckets)


def top_k_per_group(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit in every map task before the shuffle, so a skewed group contributes at
    most ``k`` rows per task. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_rank(
    df: DataFrame, group_by: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank``. ``order_by`` must break all ties.

    A range sort spreads a skewed group across partitions. The only window runs over the row
    counts, which have one row per group and partition.
    """
    position_cols = {
        "_piece": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(group_by, *order_by).withColumns(position_cols))
    partition_stats = sorted_df.groupBy(group_by, "_piece").agg(
        count("*").alias("n"), F.max("_row").alias("last")
    )
    last_rank = F.sum("n").over(Window.partitionBy(group_by).orderBy("_piece"))
    offsets = partition_stats.select(
        group_by, "_piece", (last_rank - col("last")).alias("_offset")
    )
    joined = sorted_df.join(offsets, [group_by, "_piece"])
    return joined.select(*df.columns, (col("_row") + col("_offset")).alias("rank"))
