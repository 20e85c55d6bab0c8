"""Estimates from mergeable sketches of bounded size, using Spark's built-in aggregates."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_entries,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from repostnet.graph.iteration import send, union_all
from repostnet.operators.links import ends, ties, drop_self_loops
from repostnet.scratch import materialize

# Limit on partial sketches per table, since the final merge runs in a single task.
MAX_SKETCHES = 4096


def _build_partial_sketches(
    df: DataFrame, sketch_agg: Column, *group_cols: str
) -> DataFrame:
    """Build at most ``MAX_SKETCHES`` sketches per group, regardless of the partition count."""
    bucketed = df.withColumn("group", spark_partition_id() % MAX_SKETCHES)
    return bucketed.groupBy("group", *group_cols).agg(sketch_agg.alias("sketch"))


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return greatest(hll_sketch_estimate(sketch), lit(1))


def estimate_audience_sizes(links: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate how many other accounts reposted each account, as (tail_key, audience).

    The standard error is 1.04 / sqrt(2 ** precision), which is 1.6% by default.
    """
    reposter_sketch = hll_sketch_agg("head_key", precision)
    return (
        drop_self_loops(links)
        .groupBy("tail_key")
        .agg(_estimate_distinct_count(reposter_sketch).alias("audience"))
    )


def reach(links: DataFrame, hops: int = 3, precision: int = 9) -> DataFrame:
    """Estimate how many accounts can reach each account within ``hops`` reposts, including itself.

    Returns (name_key, reach). Propagates HyperLogLog sketches along the links instead of exact
    sets, which can contain much of the graph near a hub (Boldi, Rosa and Vigna, "HyperANF", 2011).
    The standard error is 4.6% by default.
    """
    if hops < 1:
        raise ValueError(f"hops must be at least 1, not {hops}")
    edge_and_self_loops = (
        struct(col(src).alias("src"), col(dst).alias("dst"))
        for src, dst in (("head_key", "tail_key"), ("head_key",) * 2, ("tail_key",) * 2)
    )
    edges = materialize(links.select(inline(array(*edge_and_self_loops))).distinct())
    dst_vertex = col("dst").alias("vid")
    sketches = edges.groupBy(dst_vertex).agg(
        hll_sketch_agg("src", precision).alias("ball")
    )
    for _ in range(hops - 1):
        sketches = (
            send(edges, sketches)
            .groupBy(dst_vertex)
            .agg(hll_union_agg("ball").alias("ball"))
        )
    return materialize(
        sketches.select("vid", _estimate_distinct_count("ball")).toDF(
            "name_key", "reach"
        )
    )


def estimate_weight_quantiles(
    links: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 95, 99),
    size: int = 32_768,
) -> DataFrame:
    """Estimate the quantiles of "degree" and "pair_weight", as (metric, pct, estimate).

    A metric with no values produces no rows. The estimates come from KLL sketches (Karnin, Lang
    and Liberty, 2016). They are exact up to ``size`` values; beyond that they have a random
    normalized rank error of at most about 3 / ``size``.
    """
    edges = ties(links)
    # Both metrics read the same edge columns, so Spark computes the edges only once.
    weight = when(col("key_a") != col("key_b"), col("weight")).alias("value")
    endpoint_weights = edges.select(
        explode(array("key_a", "key_b")).alias("name_key"), weight
    )
    degrees = endpoint_weights.groupBy("name_key").agg(count("value").alias("value"))
    values = edges.select(lit("pair_weight").alias("metric"), weight)
    values = values.union(degrees.select(lit("degree"), "value"))
    sketches = _build_partial_sketches(
        values, kll_sketch_agg_bigint("value", size), "metric"
    )
    merged = sketches.groupBy("metric").agg(
        kll_merge_agg_bigint("sketch", size).alias("sketch")
    )
    ranks = lit([percent / 100 for percent in percents])
    quantiles = merged.filter(kll_sketch_get_n_bigint("sketch") > 0).select(
        "metric",
        lit(list(percents)).alias("pct"),
        kll_sketch_get_quantile_bigint("sketch", ranks).alias("estimate"),
    )
    return quantiles.select("metric", inline(arrays_zip("pct", "estimate")))


def find_hot_vertices(links: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every key that accounts for at least ``min_share`` of all link endpoints.

    Returns (name_key, est_ends, total_ends). Uses a single-pass frequent-items sketch, so the keys
    are not shuffled. The count error is less than a quarter of that share, so no key below half
    of ``min_share`` is returned.
    """
    n_tracked = math.ceil(16 / min_share)
    n_reported = math.ceil(2 / min_share)
    partial_agg = expr(
        f"struct(approx_top_k_accumulate(name_key, {n_tracked}) AS items, count(*) AS n)"
    )
    combine_sql = f"approx_top_k_combine(sketch.items, {n_tracked})"
    top_k_sql = f"approx_top_k_estimate({combine_sql}, {n_reported})"
    # Group by a constant so that empty input, which has no sketches to combine, yields no row.
    grouped = _build_partial_sketches(ends(links, "name_key"), partial_agg).groupBy(
        lit(True)
    )
    summary = grouped.agg(
        expr(top_k_sql).alias("frequent"), F.sum("sketch.n").alias("total_ends")
    )
    key_counts = summary.select(
        inline("frequent").alias("name_key", "est_ends"), "total_ends"
    )
    return key_counts.filter(col("est_ends") >= 0.75 * min_share * col("total_ends"))


def estimate_key_overlap(
    keys: Mapping[str, DataFrame], precision: int = 14
) -> DataFrame:
    """Estimate the individual, union and intersection ``name_key`` cardinalities per table pair.

    Each table is read once into a theta sketch, whose standard error is below 1% by default.
    """
    partial_agg = theta_sketch_agg("name_key", precision)
    union_agg = theta_union_agg("sketch", precision)
    sketches = union_all(
        [
            _build_partial_sketches(keys[name], partial_agg)
            .agg(lit(name), union_agg)
            .toDF("name", "set")
            for name in keys
        ]
    )
    sketches_by_name = map_from_entries(collect_list(struct("name", "set"))).alias(
        "sets"
    )

    def compare_tables(name_a: str, name_b: str) -> Column:
        sketch_a = col("sets")[name_a]
        sketch_b = col("sets")[name_b]
        metric_sketches = {
            "est_a": sketch_a,
            "est_b": sketch_b,
            "est_union": theta_union(sketch_a, sketch_b, precision),
            "est_shared": theta_intersection(sketch_a, sketch_b),
        }
        return struct(
            lit(name_a).alias("table_a"),
            lit(name_b).alias("table_b"),
            *(
                theta_sketch_estimate(sketch).alias(name)
                for name, sketch in metric_sketches.items()
            ),
        )

    comparisons = array(*(compare_tables(*names) for names in combinations(keys, 2)))
    return sketches.agg(sketches_by_name).select(inline(comparisons))
