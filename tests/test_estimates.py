"""Tests that approximate results stay within their error bounds of the exact values."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, floor, lit, rand, spark_partition_id

from repostnet.graph.dictionary import Graph
from repostnet.graph.similarity import candidate_pairs, similar_accounts
from repostnet.operators import sketches
from repostnet.operators.links import to_links
from repostnet.queries import estimates
from tests import brute_force
from tests.support import make_links_df, collect_sorted_rows


@pytest.fixture(scope="module")
def result_of(on_every_warehouse):
    return on_every_warehouse(
        estimates.approx_similar_accounts,
        estimates.approx_audience_sizes,
        estimates.approx_three_hop_reach,
        estimates.approx_weight_quantiles,
        estimates.approx_hot_vertices,
        estimates.approx_name_overlap,
    )


def fraction_within_tolerance(estimated: dict, exact: dict, rel_tol: float) -> float:
    is_close = [
        abs(estimated[key] - value) <= max(rel_tol * value, 2)
        for key, value in exact.items()
    ]
    return sum(is_close) / len(is_close) if is_close else 1


def test_audience_sizes(result_of, warehouse):
    links = brute_force.read_links(warehouse) + brute_force.read_links(
        warehouse, "relation_feed"
    )
    predecessors = brute_force.successors(brute_force.reversed_links(links))
    exact = {tail: len(audience) for tail, audience in predecessors.items()}
    actual = collect_sorted_rows(result_of(estimates.approx_audience_sizes, warehouse))
    assert [tail for tail, _ in actual] == sorted(exact)
    assert fraction_within_tolerance(dict(actual), exact, 0.1) == 1


def test_three_hop_reach(result_of, warehouse):
    links = brute_force.read_links(warehouse)
    predecessors = brute_force.successors(brute_force.reversed_links(links))
    exact = {
        key: len(brute_force.reachable(key, predecessors, 3))
        for key in brute_force.vertices(links)
    }
    actual = collect_sorted_rows(result_of(estimates.approx_three_hop_reach, warehouse))
    assert [key for key, _ in actual] == sorted(exact)
    assert fraction_within_tolerance(dict(actual), exact, 0.2) >= 0.99
    assert (
        fraction_within_tolerance(
            dict(actual), {k: n for k, n in exact.items() if n >= 100}, 0.2
        )
        >= 0.99
    )


def test_weight_quantiles(result_of, warehouse):
    links = brute_force.read_links(warehouse)
    weights = brute_force.pair_weights(links)
    degrees = Counter(endpoint for pair in weights for endpoint in pair)
    metrics = {
        "degree": [degrees[key] for key in brute_force.vertices(links)],
        "pair_weight": list(weights.values()),
    }
    actual = collect_sorted_rows(
        result_of(estimates.approx_weight_quantiles, warehouse)
    )
    percentiles = (25, 50, 75, 90, 95, 99)
    assert [row[:2] for row in actual] == [
        (m, p) for m in metrics if metrics[m] for p in percentiles
    ]
    for metric, percentile, estimate in actual:
        values = metrics[metric]
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 0.1) / 100 * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 0.1) / 100 * len(values) - 1
        )


def test_weight_quantiles_when_input_exceeds_sketch_capacity(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(sketches, "MAX_SKETCHES", 3)
    n = 300_000
    star_df = spark.range(n).selectExpr(
        "string(id) AS head_name", "'hub' AS tail_name", "id AS cnt"
    )
    actual = collect_sorted_rows(
        sketches.estimate_weight_quantiles(to_links(star_df), percents=(25, 99))
    )
    assert actual == [
        ("degree", 25, 1),
        ("degree", 99, 1),
        ("pair_weight", 25, pytest.approx(0.25 * n, abs=n / 1000)),
        ("pair_weight", 99, pytest.approx(0.99 * n, abs=n / 1000)),
    ]


def assert_hot_vertices(actual: list[tuple], endpoint_counts: Counter) -> None:
    n = endpoint_counts.total()
    assert {key for key, count in endpoint_counts.items() if count >= n / 1000} <= {
        row[0] for row in actual
    }
    for key, estimate, total in actual:
        assert total == n
        assert endpoint_counts[key] >= n / 2000
        assert abs(estimate - endpoint_counts[key]) <= n / 2000


def test_hot_vertices(result_of, warehouse):
    endpoint_counts = Counter(
        key for link in brute_force.read_links(warehouse) for key in link[:2]
    )
    assert_hot_vertices(
        collect_sorted_rows(result_of(estimates.approx_hot_vertices, warehouse)),
        endpoint_counts,
    )


def test_hot_vertices_when_cardinality_exceeds_sketch_capacity(spark):
    links_df = spark.range(300_000).select(
        concat(lit("fan"), "id").alias("head_key"),
        floor(1 / rand(5)).cast("string").alias("tail_key"),
    )
    endpoint_counts = Counter(
        key for link in collect_sorted_rows(links_df) for key in link
    )
    assert_hot_vertices(
        collect_sorted_rows(sketches.find_hot_vertices(links_df)), endpoint_counts
    )


def assert_overlaps(actual: list[tuple], keys_by_table: dict[str, set]) -> None:
    assert [row[:2] for row in actual] == list(combinations(keys_by_table, 2))
    for table_a, table_b, *estimated_counts in actual:
        a = keys_by_table[table_a]
        b = keys_by_table[table_b]
        for estimate, exact_keys, error_basis in zip(
            estimated_counts, (a, b, a | b, a & b), (a, b, a | b, a | b)
        ):
            assert abs(estimate - len(exact_keys)) <= max(0.05 * len(error_basis), 2)


def test_name_overlap(result_of, warehouse):
    keys_by_table = {
        table: {
            brute_force.key(value)
            for row in brute_force.records(warehouse, table)
            for column, value in row.items()
            if column.endswith("name")
        }
        - {""}
        for table in ("post_feed", "posts", "relation_feed", "relations")
    }
    assert_overlaps(
        collect_sorted_rows(result_of(estimates.approx_name_overlap, warehouse)),
        keys_by_table,
    )


def test_name_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    id_ranges = {"a": (0, 400_000), "b": (300_000, 500_000), "c": (7, 9)}
    key_col = col("id").cast("string").alias("name_key")
    tables = {
        table: spark.range(*bounds).select(key_col)
        for table, bounds in id_ranges.items()
    }
    overlap_df = sketches.estimate_key_overlap(tables)
    assert_overlaps(
        collect_sorted_rows(overlap_df),
        {table: set(range(*bounds)) for table, bounds in id_ranges.items()},
    )


def test_similar_accounts_are_exact(result_of, warehouse):
    expected = brute_force.similar_pairs(brute_force.read_links(warehouse))
    assert (
        collect_sorted_rows(result_of(estimates.approx_similar_accounts, warehouse))
        == expected
    )


def test_similar_accounts_when_every_target_is_a_hot_key(spark):
    rng = random.Random(6)
    edges = [
        (f"fan{source:03}", f"star{target}")
        for source in range(250)
        for target in rng.sample(range(12), rng.randint(4, 10))
    ]
    actual = collect_sorted_rows(
        similar_accounts(
            Graph.from_links(make_links_df(spark, edges)), sets_per_block=10
        )
    )
    assert actual == brute_force.similar_pairs(edges)
    assert any(pair[3] == 1 for pair in actual)


def test_hot_key_candidate_pairs_are_spread_across_partitions(spark):
    n = 600
    hot_key_df = spark.range(n).selectExpr(
        "id AS set",
        "5L AS size",
        "0L AS bitmap",
        "7L AS dst",
        f"{n}L AS n_sets",
        "1L AS rank",
    )
    pairs_df = candidate_pairs(hot_key_df, Fraction(7, 10), sets_per_block=50)
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            pairs_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == n * (n - 1) // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4
