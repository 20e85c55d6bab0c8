"""Tests that compare the graph algorithms with brute-force reference implementations."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, explode, format_string, lit

from repostnet.graph import bridges
from repostnet.graph import communities as louvain
from repostnet.graph.backbone import extract_backbone
from repostnet.graph.bridges import bridge_ties
from repostnet.graph.cohesion import dense_core
from repostnet.graph.communities import label_propagation, louvain_communities
from repostnet.graph.components import ConvergenceError
from repostnet.graph.dictionary import Graph
from repostnet.graph.distances import shortest_hop_distances
from repostnet.graph.influence import influence_rank
from repostnet.graph.iteration import Router
from repostnet.graph.strong import strongly_connected_components
from repostnet.operators.links import to_links
from repostnet.queries import accounts, inputs, structure
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    at_most_jobs,
    make_links_df,
    collect_sorted_rows,
)

LONG_PATH_VERTICES = 200_000


@pytest.fixture(scope="module")
def result_of(on_every_warehouse):
    return on_every_warehouse(
        structure.modularity_communities,
        structure.strong_components,
        structure.bridge_ties,
        structure.strongest_tie_forest,
    )


def make_graph(spark, edges):
    return Graph.from_links(make_links_df(spark, edges))


def test_strongly_connected_components(result_of, warehouse):
    expected = brute_force.strong_components(brute_force.read_links(warehouse))
    assert (
        collect_sorted_rows(result_of(structure.strong_components, warehouse))
        == expected
    )


def test_scc_with_cycles_reciprocal_edges_and_paths(spark):
    rng = random.Random(3)
    edges = [(f"v{rng.randrange(60)}", f"v{rng.randrange(60)}") for _ in range(80)]
    edges += [(f"ring{i}", f"ring{(i + 1) % 12}") for i in range(12)] + [
        ("v1", "ring0")
    ]
    edges += [(f"a{i}", f"b{i}") for i in range(5)] + [
        (f"b{i}", f"a{i}") for i in range(5)
    ]
    edges += [(f"a{i}", f"a{i + 1}") for i in range(4)]
    edges += pairwise(["a4", "back0", "back1", "back2", "a2"])
    edges += pairwise(["a0", "away0", "away1", "away2", "ring5"])
    edges += pairwise(["lone0", "lone1", "lone2", "lone0"])
    components_df = strongly_connected_components(make_graph(spark, edges))
    assert collect_sorted_rows(components_df) == brute_force.strong_components(edges)


def test_scc_on_long_cycle_and_path_does_not_iterate_per_vertex(spark):
    cycle = [(f"r{i:04}", f"r{(i + 1) % 3000:04}") for i in range(3000)]
    path = [(f"c{i:03}", f"c{i + 1:03}") for i in range(500)]
    edges = [*cycle, *path, ("r0007", "c000")]
    assert collect_sorted_rows(
        strongly_connected_components(make_graph(spark, edges))
    ) == brute_force.strong_components(edges)


def make_long_path_and_ring(spark):
    """Build a directed path (p000000, ...) and cycle (r000000, ...) of ``LONG_PATH_VERTICES`` vertices each."""
    vertices_df = spark.range(LONG_PATH_VERTICES).select(
        "id", explode(lit(["p", "r"])).alias("shape")
    )
    edges_df = vertices_df.filter(
        f"shape = 'r' OR id + 1 < {LONG_PATH_VERTICES}"
    ).select(
        format_string("%s%06d", "shape", "id").alias("head_name"),
        format_string("%s%06d", "shape", (col("id") + 1) % LONG_PATH_VERTICES).alias(
            "tail_name"
        ),
        lit(1).alias("cnt"),
    )
    return Graph.from_links(to_links(edges_df))


def test_scc_on_very_long_path_and_cycle_stays_within_job_limit(spark):
    with at_most_jobs(spark, 150):
        actual = collect_sorted_rows(
            strongly_connected_components(make_long_path_and_ring(spark))
        )
    assert actual[:LONG_PATH_VERTICES] == [
        (f"p{i:06}", f"p{i:06}", 1) for i in range(LONG_PATH_VERTICES)
    ]
    assert actual[LONG_PATH_VERTICES:] == [
        (f"r{i:06}", "r000000", LONG_PATH_VERTICES) for i in range(LONG_PATH_VERTICES)
    ]


def test_distances_on_very_long_path_and_cycle_stay_within_job_limit(spark):
    watchlist_df = spark.createDataFrame([("p000007",), ("r000000",)], "name STRING")
    with at_most_jobs(spark, 150):
        actual = collect_sorted_rows(
            shortest_hop_distances(make_long_path_and_ring(spark), watchlist_df)
        )
    assert actual[:LONG_PATH_VERTICES] == [
        (f"p{i:06}", abs(i - 7), "p000007") for i in range(LONG_PATH_VERTICES)
    ]
    assert actual[LONG_PATH_VERTICES:] == [
        (f"r{i:06}", min(i, LONG_PATH_VERTICES - i), "r000000")
        for i in range(LONG_PATH_VERTICES)
    ]


@pytest.mark.parametrize("length", [3000, 30])
def test_distances_have_no_hop_limit(spark, length):
    edges = [(f"p{i:04}", f"p{i + 1:04}") for i in range(length)]
    edges += [(f"q{i}", f"q{i + 1}") for i in range(6)] + [
        ("q0", "p0002"),
        ("far", "away"),
    ]
    edges += pairwise(["q3", "loop0", "loop1", "q3", "detour0", "detour1", "p0009"])
    edges += pairwise(["ring0", "ring1", "ring2", "ring0"])
    watchlist = ["p0000", f"p{length:04}"]
    neighbours = brute_force.successors(edges + brute_force.reversed_links(edges))
    nearest_sources = brute_force.nearest(watchlist, neighbours)
    watchlist_df = spark.createDataFrame([(name,) for name in watchlist], "name STRING")
    assert collect_sorted_rows(
        shortest_hop_distances(make_graph(spark, edges), watchlist_df)
    ) == [
        (key, *nearest_sources.get(key, (None, None)))
        for key in sorted(brute_force.vertices(edges))
    ]


@pytest.mark.parametrize(
    ("algorithm", "statement"),
    [
        (influence_rank, structure.INFLUENCE_RANK_SQL),
        (dense_core, structure.DENSE_CORE_SQL),
        (label_propagation, structure.LABEL_PROPAGATION_COMMUNITIES_SQL),
    ],
    ids=["influence", "core", "labels"],
)
def test_hub_splitting_does_not_change_results(spark, awkward, algorithm, statement):
    graph = replace(inputs.load_graph(spark, awkward), router=Router(is_even=False))
    assert_matches_sql(algorithm(graph), statement, awkward)


def test_maximum_spanning_forest(result_of, warehouse):
    expected = brute_force.spanning_forest(brute_force.read_links(warehouse))
    assert (
        collect_sorted_rows(result_of(structure.strongest_tie_forest, warehouse))
        == expected
    )


def test_spanning_forest_is_independent_of_partitioning(spark, many_tasks):
    rng = random.Random(4)
    edges = [
        (f"v{rng.randrange(90)}", f"v{i % 90}", rng.randrange(-3, 9))
        for i in range(400)
    ]
    assert collect_sorted_rows(
        extract_backbone(make_graph(spark, edges))
    ) == brute_force.spanning_forest(edges)


def test_bridges(result_of, warehouse):
    expected = brute_force.bridges(brute_force.read_links(warehouse))
    assert collect_sorted_rows(result_of(structure.bridge_ties, warehouse)) == expected


def test_bridges_between_cycles_in_deep_tree(spark):
    rng = random.Random(5)
    edges = [
        (f"v{max(0, i - rng.randint(1, 2))}", f"v{i}", rng.randrange(9))
        for i in range(1, 900)
    ]
    edges += [
        (f"v{i}", f"v{i + rng.choice([3, 9, 150])}", 1)
        for i in rng.sample(range(700), 9)
    ]
    assert collect_sorted_rows(
        bridge_ties(make_graph(spark, edges))
    ) == brute_force.bridges(edges)


def test_bridge_traversal_skips_dense_subgraphs_and_leaves(spark, monkeypatch):
    edges = [
        (f"{c}{a}", f"{c}{b}") for c in "xy" for a, b in combinations(range(30), 2)
    ]
    edges += [(f"leaf{i}", f"{'xy'[i % 2]}{i % 30}") for i in range(100)]
    edges += [
        *pairwise(["x3", "way0", "way1", "y7"]),
        ("x1", "two"),
        ("two", "x2"),
        ("p", "q"),
    ]
    edges = [(*edge, 1) for edge in edges]
    step_counts = []
    original_follow_chains = bridges.follow_chains

    def spy_follow_chains(steps):
        step_counts.append(steps.count())
        return original_follow_chains(steps)

    monkeypatch.setattr(bridges, "follow_chains", spy_follow_chains)
    assert collect_sorted_rows(
        bridge_ties(make_graph(spark, edges))
    ) == brute_force.bridges(edges)
    assert step_counts == [6]


def test_k_core_peeling_runs_until_convergence(spark):
    triangle = [("a", "b"), ("b", "c"), ("c", "a")]
    pendant_path = [("a", "t0"), *((f"t{i}", f"t{i + 1}") for i in range(20))]
    core_df = dense_core(make_graph(spark, triangle + pendant_path), k=2)
    assert collect_sorted_rows(core_df) == [("a", 3, 2), ("b", 2, 2), ("c", 2, 2)]


def test_fuzzy_name_matching_finds_all_pairs_at_edit_distance_one(spark, awkward):
    post_keys = {
        brute_force.key(row["name"]) for row in brute_force.records(awkward, "posts")
    } - {""}
    unresolved_keys = brute_force.vertices(brute_force.read_links(awkward)) - post_keys
    expected = [
        (a, b)
        for a in unresolved_keys
        for b in post_keys
        if brute_force.one_edit_apart(a, b)
    ]
    matches_df = accounts.suggest_ids_by_near_name(spark, awkward).select(
        "name_key", "match_key"
    )
    assert collect_sorted_rows(matches_df) == sorted(expected) != []


def test_louvain_separates_ring_of_cliques(spark):
    cliques = [[f"c{clique}m{member}" for member in range(6)] for clique in range(5)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(cliques[i - 1][0], cliques[i][1]) for i in range(5)]
    top_level_df = louvain_communities(make_graph(spark, edges)).filter(
        "parent_label IS NULL"
    )
    expected = [(member, clique[0]) for clique in cliques for member in clique]
    assert (
        collect_sorted_rows(top_level_df.select("name_key", "label_name")) == expected
    )


def test_extra_louvain_sweeps_do_not_improve_converged_level(spark, awkward):
    graph = inputs.load_graph(spark, awkward)
    self_loops_df = graph.self_loops().withColumn("strength", lit(0))
    level = louvain._Level.of(
        self_loops_df.union(graph.neighbours().withColumn("strength", lit(1)))
    )
    converged = level.find_communities(louvain.MIN_GAIN)
    refined = level.find_communities(louvain.MIN_GAIN, start=converged)
    assert (
        level.merged(refined).modularity
        <= level.merged(converged).modularity + louvain.MIN_GAIN
    )


def test_louvain_raises_when_level_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(louvain, "MAX_SWEEPS", 2)
    with pytest.raises(ConvergenceError):
        louvain_communities(make_graph(spark, combinations("abcd", 2)))


def test_communities_are_hierarchical_and_exceed_baseline_modularity(
    result_of, warehouse, crawl
):
    links = brute_force.read_links(warehouse)
    weights = brute_force.pair_weights(links)
    strengths = {pair: max(weight, 1).bit_length() for pair, weight in weights.items()}
    vertex_weights = Counter()
    for pair, weight in weights.items():
        vertex_weights.update(dict.fromkeys(pair, weight))
    component_labels = {key: label for key, label, _ in brute_force.components(links)}

    levels = {}
    for record in result_of(structure.modularity_communities, warehouse).to_pylist():
        row = Row(**record)
        levels.setdefault(row.level, {})[row.name_key] = row
    assert bool(levels) == bool(links)

    modularities = []
    for level, members in sorted(levels.items()):
        assert members.keys() == component_labels.keys()
        communities = {}
        for key, row in members.items():
            communities.setdefault(row.label_name, []).append(key)
        for key, row in members.items():
            assert row.label_name == min(communities[row.label_name])
            assert row.n_members == len(communities[row.label_name])
            assert row.weight == vertex_weights[key]
            assert row.total_weight == sum(
                vertex_weights[k] for k in communities[row.label_name]
            )
            assert component_labels[key] == component_labels[row.label_name]
            parent_level = levels.get(level + 1)
            assert row.parent_label == (parent_level and parent_level[key].label_name)
        labels = {key: row.label_name for key, row in members.items()}
        modularities.append(brute_force.modularity(strengths, labels))
        assert row.modularity == pytest.approx(modularities[-1])
    assert modularities == sorted(modularities)
    if links:
        assert (
            modularities[-1] > brute_force.modularity(strengths, component_labels) + 0.2
        )
    if warehouse == crawl:
        assert len(modularities) > 1
        assert modularities[0] > 0.55
        assert modularities[-1] > 0.65
