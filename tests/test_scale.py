"""Test cluster scalability: skew handling, column pruning and shared scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from repostnet.graph import iteration
from repostnet.graph.dictionary import Graph
from repostnet.operators.links import to_links
from repostnet.operators.skew import (
    join_lookup,
    top_k_per_group,
    with_rank,
    with_group_aggregates,
)
from repostnet.queries import estimates, structure
from repostnet.scratch import materialize, get_checkpoint_folder, create_snapshot
from tests.support import collect_sorted_rows

# Enough for the hot key (a third of the rows) to fill well over four of the 100 kB partitions below.
N_ROWS = 240_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where a third of the rows share a key; lower AQE thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 5000).cast("string"))
    return spark.range(0, N_ROWS, numPartitions=16).select("id", key.alias("key"))


def get_max_task_share(df):
    collected = df.select("*", spark_partition_id().alias("task")).toArrow()
    assert len(collected) == N_ROWS
    return max(collected["task"].value_counts().field("counts").to_pylist()) / N_ROWS


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_splits_hot_key_unlike_plain_join(skewed):
    totals = skewed.groupBy("key").count()
    assert get_max_task_share(skewed.join(totals, "key")) > 1 / 3
    assert get_max_task_share(join_lookup(skewed, totals, "key")) < 0.1


def test_hot_key_stays_split_across_consecutive_joins(skewed):
    joined = with_group_aggregates(
        with_group_aggregates(skewed, "key", n=count("*")), "key", last=F.max("id")
    )
    assert get_max_task_share(joined) < 0.1


def build_graph(df, head_expr, tail_expr):
    relations = df.selectExpr(
        f"string({head_expr}) head_name", f"string({tail_expr}) tail_name", "1 cnt"
    )
    return Graph.from_links(to_links(relations))


def test_router_detects_hub_and_splits_its_arcs(skewed, monkeypatch):
    monkeypatch.setattr(iteration, "MIN_HUB_DEGREE", 1000)
    assert build_graph(skewed, "-1 - id", "id % 5000").router.is_even
    graph = build_graph(skewed, "key", "-1 - id")
    assert not graph.router.is_even
    assert get_max_task_share(graph.router.send(graph.edges, graph.vertices)) < 0.2


def test_router_avoids_hash_join_for_large_state(skewed, monkeypatch):
    monkeypatch.setattr(iteration, "MAX_HASHED_VERTICES", 1000)
    assert not build_graph(skewed, "-1 - id", "id % 5000").router.is_even


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_k = top_k_per_group(skewed, "key", ["id"], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_k)
    assert collect_sorted_rows(top_k.filter("key = 'hot'")) == [
        (0, "hot", 1),
        (3, "hot", 2),
    ]


def test_skewed_group_is_ranked_across_tasks(skewed):
    ranked = with_rank(skewed, "key", [desc("id")])
    assert get_max_task_share(ranked) < 0.2
    row_counts = {}
    for _, key, rank in reversed(collect_sorted_rows(ranked)):
        row_counts[key] = row_counts.get(key, 0) + 1
        assert rank == row_counts[key]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (structure.vertex_degrees, "head_name:string,tail_name:string,cnt:bigint"),
        (estimates.approx_hot_vertices, "head_name:string,tail_name:string"),
    ],
)
def test_scans_prune_unused_columns(spark, crawl, query, columns):
    assert f"ReadSchema: struct<{columns}>" in get_executed_plan(query(spark, crawl))


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_replacing_snapshot_deletes_previous_files(spark):
    first = create_snapshot(spark.range(5))
    first_files = first.frame.inputFiles()
    second = create_snapshot(
        first.frame.filter("id > 1"), replaces=first, highest=F.max("id")
    )
    assert second.figures == {"n_rows": 3, "highest": 4}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(*first_files)
