"""Test that blockwise vector averaging, which greatly reduces shuffle, matches a dense reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from repostnet.graph import blocks
from repostnet.graph.dictionary import Graph
from tests.support import make_links_df, collect_sorted_rows


def mixed_edges():
    """Build a graph with a hub, a clique, random edges, an isolated pair and an isolated self-loop."""
    rng = random.Random(3)
    random_edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(500)]
    hub_edges = [(0, leaf) for leaf in range(300, 1500)]
    return [
        *hub_edges,
        *combinations(range(1490, 1520), 2),
        *random_edges,
        (1520, 1521),
        (1522, 1522),
    ]


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("hops", "arcs_per_block"), [(0, 50_000), (4, 40), (5, 50_000)]
)
def test_blockwise_smoothing_matches_dense_reference(
    spark, monkeypatch, hops, arcs_per_block
):
    monkeypatch.setattr(blocks, "ARCS_PER_BLOCK", arcs_per_block)
    graph = Graph.from_links(make_links_df(spark, mixed_edges()))
    initial_vector = expr("array(1, int(name_key) % 7 - 3, int(name_key) % 11 - 5)")
    actual = collect_sorted_rows(
        blocks.Blocks.from_graph(graph).smooth(graph.vertices, initial_vector, hops)
    )

    adjacency = np.eye(1523)
    for a, b in mixed_edges():
        adjacency[a, b] = adjacency[b, a] = 1
    expected = np.array([(1, n % 7 - 3, n % 11 - 5) for n in range(len(adjacency))])
    for _ in range(hops):
        expected = adjacency @ (
            normalize_vectors(expected) / np.sqrt(adjacency.sum(axis=1, keepdims=True))
        )
    keys = sorted({vertex for edge in mixed_edges() for vertex in edge}, key=str)
    assert [int(key) for key, _ in actual] == keys
    assert (
        np.abs(
            [vector for _, vector in actual] - normalize_vectors(expected)[keys]
        ).max()
        < 1e-12
    )


def test_hubs_and_large_neighbourhoods_are_split_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ARCS_PER_BLOCK", 200)
    partitioned_graph = blocks.Blocks.from_graph(
        Graph.from_links(make_links_df(spark, mixed_edges()))
    )
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                partitioned_graph.ties.groupBy("block").count()
            )
        )
        <= 200
    )
