"""Test the shuffle size of Louvain sweeps, and that partitioning hub candidates preserves moves."""

import random

from pyspark.sql.functions import expr

from repostnet.graph import local_moves
from repostnet.graph.communities import _Level
from repostnet.operators.skew import join_lookup
from repostnet.scratch import bucketed_table, materialize
from tests.support import make_df, collect_sorted_rows, measure_shuffle_bytes


def init_local_moves(table, level, communities=None):
    moves = local_moves.LocalMoves(
        table, level.vertices, level.volume, level.max_degree
    )
    moves.start(level.arcs, communities)
    return moves


def test_sweep_does_not_shuffle_arcs_of_converged_vertices(spark):
    cliques = spark.range(40_000).selectExpr(
        "id DIV 20 AS src", "id DIV 400 * 20 + id % 20 AS dst"
    )
    level = _Level.of(cliques.withColumn("strength", expr("int(src != dst)")))
    converged = level.vertices.selectExpr("vid", "vid DIV 20 * 20 AS community")
    with bucketed_table(spark, local_moves.BUCKET_KEYS, 4) as table:
        moves = init_local_moves(table, level, converged)
        communities = moves.measure(1).frame
        assert (
            measure_shuffle_bytes(spark, lambda: moves.sweep(communities))
            < level.n_arcs / 2
        )
        assert collect_sorted_rows(moves.members(1)) == collect_sorted_rows(converged)
    assert not spark.catalog.tableExists(table._name)


def test_partitioning_hub_candidates_preserves_moves(spark, monkeypatch):
    rng = random.Random(6)
    edges = {
        (rng.randrange(v), v): rng.randint(1, 3) for v in range(1, 60) for _ in range(3)
    }
    arcs = [
        (*arc, strength)
        for edge, strength in edges.items()
        for arc in (edge, edge[::-1])
    ]
    self_loops = [(v, v, 0) for v in range(60)]
    level = _Level.of(
        make_df(spark, arcs + self_loops, "src BIGINT, dst BIGINT, strength BIGINT")
    )

    def run_three_sweeps():
        with bucketed_table(spark, local_moves.BUCKET_KEYS, 2) as table:
            moves = init_local_moves(table, level)
            for sweep in (1, 2, 3):
                moves.sweep(moves.measure(sweep).frame)
            return collect_sorted_rows(moves.members(3))

    expected = run_three_sweeps()
    assert len({community for _, community in expected}) < 40
    monkeypatch.setattr(local_moves, "ARCS_PER_PART", 4)
    assert run_three_sweeps() == expected


def test_lookup_join_shuffle_size_is_comparable_to_plain_join(spark, many_tasks):
    left, right = (spark.range(0, 50_000, step, numPartitions=2) for step in (1, 2))
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(left.join(right, "id"))
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: materialize(join_lookup(left, right, "id"))
        )
        < 1.1 * baseline_bytes
    )
