"""Tests that compare queries with hand-computed results on a small synthetic warehouse.

The data covers a duplicate row in every table, self-loops, a null count, tied weights and
distances, a 32-bit id collision between two names, and events at and just past each time boundary.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from repostnet.queries.catalog import QUERIES
from tests import brute_force
from tests.awkward import START, write_warehouse
from tests.support import in_order, collect_sorted_rows


def at(minutes):
    return START + timedelta(minutes=minutes)


def lines(**files):
    rows = [
        (file_name, line) for file_name, content in files.items() for line in content
    ]
    return [(index, *row) for index, row in enumerate(rows)]


RELATIONS = [
    ("m1", "0", "Ann", "9", "Bob", 2),
    ("m1", "0", "Ann", "9", "Bob", 2),
    ("m2", "8", "bob", "1", "ANN", 1),
    ("m3", "9", "Bob", "3", "Cy", None),
    ("m4", "", "Cy", "0", "ann", 2),
    ("m4", "3", "Cy", "0", "Dee", 2),
    ("m5", "5", "Eve", "5", "eve", 7),
    ("m6", "0", "a~", "0", "x", 10),
    ("m7", "0", "b_", "0", "b_", 1),
    ("m8", "9", "Zed", "0", " ", 1),
]
TABLES = {
    "relations": RELATIONS,
    "posts": [
        *[("1", "Ann", 3)] * 2,
        *[
            ("10", "A nn", 2),
            ("9", "Bob", None),
            ("0", "Cy", 5),
            ("9", "Zed", 4),
            (None, " ", 8),
        ],
    ],
    "relation_feed": [
        *[(1, at(0), at(0), "m1", "0", "Ann", "7", "Dee", 1)] * 2,
        (2, at(90), at(30), "m9", "5", "Eve", "0", "Dee", 2),
        (3, at(121), at(60), "m9", "", "Dee", "0", "dee", 4),
        (4, at(91), at(91), "n1", "0", "New", "0", "Dee", None),
        (5, at(0), None, "n2", "0", "x", "0", "w", 1),
        (6, at(0), at(0), "n3", "0", "Bob", "0", None, 1),
        (7, at(1441), at(0), "n4", "6", "p", "0", "q", 1),
    ],
    "post_feed": [
        *[(1, at(0), at(-60), "1", "ANN", 1)] * 2,
        (2, at(60), at(60), "10", "Ann", 1),
        (3, at(121), at(121), "4", "Dee", 1),
        (4, at(1500), at(-90), "1", "Old", 1),
        (5, at(30), at(30), "1", "Anna", 1),
    ],
    "post_lines": lines(
        a=["1,Ann,3", "1,Ann,3", " 1 ,ann,+1", "2,Bob,1", ""],
        b=["3,Cy,2", "4,Dee,x", "5, ,1", "6,Eve", "0,Zed,9", "7,Gus,1"],
    ),
    "prior_post_lines": lines(
        a=["1,A NN,7", "2,Rob,1", "3,Cy,1", "8,Hal,2", "0,Zed,1"]
    ),
    "relation_lines": lines(
        r=[*["m1,0,Ann,0,Bob,2"] * 2, "m2,0,Cy,0,,1", "m3,0,Cy,0,cy,5"]
    ),
    "account_reviews": [
        *[(1, "CY", True, False), (2, "cy", False, False)],
        *[(3, "a~", True, True), (4, "Bob", None, False)],
    ],
    "watchlist": list(enumerate(["D ee", "ann", "nobody", "EVE"])),
}


def make_component_rows(*components):
    """Build (key, label, size) rows from components given as strings of space-separated keys."""
    return [
        (key, min(keys), len(keys))
        for keys in map(str.split, components)
        for key in keys
    ]


EXPECTED = {
    "vertex_weight_from_posts": [("ann", 5), ("bob", 0), ("cy", 5), ("zed", 4)],
    "vertex_weight_from_edges": [
        *[("ann", "ANN", 7), ("bob", "Bob", 5), ("cy", "Cy", 4), ("dee", "Dee", 2)],
        *[("a~", "a~", 10), ("x", "x", 10), ("b_", "b_", 2), ("eve", "Eve", 14)],
    ],
    "vertex_attributes": [
        *[
            ("ann", "ANN", 5, 5),
            ("bob", "Bob", 3, 0),
            ("cy", "Cy", 4, 5),
            ("dee", "Dee", 2, 0),
        ],
        *[
            ("a~", "a~", 10, 0),
            ("x", "x", 10, 0),
            ("b_", "b_", 2, 0),
            ("eve", "Eve", 14, 0),
        ],
    ],
    "component_edges": [
        *[("ann", "ann", "bob", 2, 4, 6), ("ann", "bob", "ann", 1, 4, 6)],
        *[("ann", "bob", "cy", 1, 4, 6), ("ann", "cy", "ann", 1, 4, 6)],
        *[("ann", "cy", "dee", 1, 4, 6), ("a~", "a~", "x", 1, 2, 1)],
        *[("b_", "b_", "b_", 1, 1, 1), ("eve", "eve", "eve", 1, 1, 1)],
    ],
    "component_report_by_edges": [
        ("ann", 2, 4, "ann", "Ann", 2),
        ("ann", 2, 4, "bob", "Bob", 2),
        ("cy", 1, 10, "cy", "Cy", 10),
    ],
    "unresolved_vertices": [
        *[("dee", "0", "Dee", 0), ("eve", "5", "Eve", 0)],
        *[(key, "0", key, 0) for key in ("a~", "b_", "x")],
    ],
    "fill_missing_ids": [("m1", "1", "Ann", "9", "Bob", 2)] * 2 + RELATIONS[2:],
    "legacy_id_collisions": [("a~", 3133, 2), ("b_", 3133, 2)],
    "legacy_component_labels": [
        *[
            ("ann", 96737, 3190, "ann"),
            ("bob", 97717, 3190, "ann"),
            ("cy", 3190, 3190, "ann"),
        ],
        *[("dee", 99332, 3190, "ann"), ("eve", 100820, 100820, "eve")],
        *[("a~", 3133, 120, "a~"), ("x", 120, 120, "a~"), ("b_", 3133, 120, "b_")],
    ],
    "cleaning_reconciliation": [
        ("post_lines", "a", 5, 1, 0, 0, 0, 4, 8),
        ("post_lines", "b", 6, 0, 1, 1, 1, 3, 12),
        ("relation_lines", "r", 4, 0, 0, 0, 1, 3, 9),
    ],
    "export_changes_by_id": [
        *[("2", "renamed", 1, 1), ("3", "recounted", 1, 2)],
        *[("7", "added", None, 1), ("8", "removed", 2, None)],
    ],
    "id_recovery_audit": [
        *[("head", "posts", "filled", 2, 1), ("head", "posts", "replaced", 1, 1)],
        *[("head", "posts", "kept", 1, 1), ("head", "relations", "filled", 1, 1)],
        *[("head", "relations", "kept", 2, 2), ("head", "none", "unknown", 2, 2)],
        *[("tail", "posts", "kept", 3, 2), ("tail", "posts", "filled", 1, 1)],
        *[("tail", "relations", "kept", 2, 2), ("tail", "none", "unknown", 3, 3)],
    ],
    "complete_vertex_table": [
        *[("ann", "1", "A nn", 8, True, True), ("bob", "9", "Bob", 0, True, True)],
        *[("cy", "3", "Cy", 5, True, True), ("zed", "9", "Zed", 4, True, False)],
        *[("dee", "0", "Dee", 0, False, True), ("eve", "5", "Eve", 0, False, True)],
        *[(key, "0", key, 0, False, True) for key in ("a~", "b_", "x")],
    ],
    "isolated_vertices": [("zed", 4, 1)],
    "ambiguous_names": [
        *[("ann", "1", 2, 1, 2), ("ann", "10", 1, 0, 2)],
        *[("bob", "8", 0, 1, 2), ("bob", "9", 1, 3, 2)],
    ],
    "conflicting_digests": [("m4", "cy", "ann", 1, 2, 2), ("m4", "cy", "dee", 1, 2, 2)],
    "links_lost_by_cleaning": [("cy", "dee", 1, 2)],
    "identity_clusters": [
        *[("1", "1", 2, 1), ("10", "1", 2, 1), ("3", "3", 1, 1)],
        *[("5", "5", 1, 1), ("8", "8", 2, 2), ("9", "8", 2, 2)],
    ],
    "collapse_to_pairs": [
        *[("ann", "bob", 4, 1, 5, True), ("ann", "cy", 0, 2, 2, False)],
        *[("bob", "cy", 0, 0, 0, False), ("cy", "dee", 2, 0, 2, False)],
        ("a~", "x", 10, 0, 10, False),
    ],
    "vertex_degrees": [
        *[("ann", 1, 2, 1, 4, 3), ("bob", 2, 1, 1, 1, 4), ("cy", 2, 1, 0, 4, 0)],
        *[("dee", 0, 1, 0, 0, 2), ("a~", 1, 0, 0, 10, 0), ("x", 0, 1, 0, 0, 10)],
        *[("b_", 0, 0, 0, 0, 0), ("eve", 0, 0, 0, 0, 0)],
    ],
    "top_neighbours": [
        *[
            ("ann", 1, "bob", 5),
            ("ann", 2, "cy", 2),
            ("bob", 1, "ann", 5),
            ("bob", 2, "cy", 0),
        ],
        *[
            ("cy", 1, "ann", 2),
            ("cy", 2, "dee", 2),
            ("cy", 3, "bob", 0),
            ("dee", 1, "cy", 2),
        ],
        *[("a~", 1, "x", 10), ("x", 1, "a~", 10)],
    ],
    "component_size_histogram": [(1, 2, 2, 0.25), (2, 1, 2, 0.25), (4, 1, 4, 0.5)],
    "component_top_members": [
        *[
            ("ann", 1, "ann", 8, 4, 13),
            ("ann", 2, "cy", 5, 4, 13),
            ("ann", 3, "bob", 0, 4, 13),
        ],
        *[
            ("ann", 4, "dee", 0, 4, 13),
            ("a~", 1, "a~", 0, 2, 0),
            ("a~", 2, "x", 0, 2, 0),
        ],
        *[("b_", 1, "b_", 0, 1, 0), ("eve", 1, "eve", 0, 1, 0)],
    ],
    "component_profiles": [
        *[("ann", 4, 4, 4 / 6, "cy", 3), ("a~", 2, 1, 1.0, "a~", 1)],
        *[("b_", 1, 0, None, "b_", 0), ("eve", 1, 0, None, "eve", 0)],
    ],
    "extract_largest_component": [("ann", *relation) for relation in RELATIONS[:6]],
    "watchlist_ego_networks": [
        *[("ann", "ann", "bob", 4), ("ann", "bob", "ann", 1), ("ann", "bob", "cy", 0)],
        *[("ann", "cy", "ann", 2), ("dee", "cy", "dee", 2), ("eve", "eve", "eve", 7)],
    ],
    "hops_from_watchlist": [
        *[("ann", 0, "ann"), ("bob", 1, "ann"), ("cy", 1, "ann"), ("dee", 0, "dee")],
        *[("eve", 0, "eve"), ("a~", None, None), ("b_", None, None), ("x", None, None)],
    ],
    "components_by_tie_strength": [
        *[
            (2, *member)
            for member in make_component_rows("ann bob cy dee", "a~ x", "b_", "eve")
        ],
        *[
            (5, *member)
            for member in make_component_rows(
                "ann bob", "cy", "dee", "a~ x", "b_", "eve"
            )
        ],
        *[
            (10, *member)
            for member in make_component_rows(
                "ann", "bob", "cy", "dee", "a~ x", "b_", "eve"
            )
        ],
    ],
    "triangle_counts": [
        *[
            ("ann", 2, 1, 1.0),
            ("bob", 2, 1, 1.0),
            ("cy", 3, 1, 1 / 3),
            ("dee", 1, 0, 0.0),
        ],
        *[("a~", 1, 0, 0.0), ("x", 1, 0, 0.0), ("b_", 0, 0, 0.0), ("eve", 0, 0, 0.0)],
    ],
    "bridge_ties": [("cy", "dee", 2, "ann", 3, 1), ("a~", "x", 10, "a~", 1, 1)],
    "label_propagation_communities": make_component_rows(
        "ann bob cy dee", "a~ x", "b_", "eve"
    ),
    "component_changes": [
        *[("ann", "merged", 6, 1, 2, 4), ("a~", "grown", 3, 1, 1, 2)],
        *[("b_", "same", 1, 0, 1, 1), ("p", "new", 2, 2, 0, 0)],
    ],
    "incremental_components": [
        *[(key, "ann", "ann") for key in ("ann", "bob", "cy", "dee")],
        *[
            ("eve", "eve", "ann"),
            ("new", None, "ann"),
            ("b_", "b_", "b_"),
            ("a~", "a~", "a~"),
        ],
        *[("x", "a~", "a~"), ("w", None, "a~"), ("p", None, "p"), ("q", None, "p")],
    ],
    "remove_accounts_and_relabel": [
        *[("ann", "ann", "ann", 2), ("bob", "ann", "ann", 2), ("dee", "ann", "dee", 1)],
        *[("x", "a~", "x", 1), ("b_", "b_", "b_", 1), ("eve", "eve", "eve", 1)],
    ],
    "upsert_vertices": [
        *[
            ("1", "Anna", 9, "updated"),
            ("10", "Ann", 3, "updated"),
            ("4", "Dee", 1, "inserted"),
        ],
        *[("9", "Bob", 4, "unchanged"), ("0", "Cy", 5, "unchanged")],
    ],
    "upsert_relations": [
        ("m1", "0", "Ann", "9", "Bob", 5, "updated"),
        ("m2", "8", "bob", "1", "ANN", 1, "unchanged"),
        ("m3", "9", "Bob", "3", "Cy", 0, "unchanged"),
        ("m4", "", "Cy", "0", "ann", 4, "unchanged"),
        *[(*relation, "unchanged") for relation in RELATIONS[6:9]],
        ("m9", "5", "Eve", "0", "Dee", 6, "inserted"),
        ("n1", "0", "New", "0", "Dee", 0, "inserted"),
        ("n2", "0", "x", "0", "w", 1, "inserted"),
        ("n4", "6", "p", "0", "q", 1, "inserted"),
    ],
    "account_name_history": [
        *[("1", 1, "old", at(-90), at(-60)), ("1", 2, "ann", at(-60), at(30))],
        *[("1", 3, "anna", at(30), None), ("10", 1, "ann", at(60), None)],
        ("4", 1, "dee", at(121), None),
    ],
    "stream_clean_vertex_files": [
        *[("0", "Zed", 9, 1), ("1", "Ann", 7, 3), ("2", "Bob", 1, 1)],
        *[("3", "Cy", 2, 1), ("7", "Gus", 1, 1)],
    ],
    "stream_ingest_relations": [
        (1, "2024-03-04", "on_time", "m1", "ann", "dee", 1),
        (2, "2024-03-04", "on_time", "m9", "eve", "dee", 2),
        (3, "2024-03-05", "late", "m9", "dee", "dee", 4),
        (4, "2024-03-04", "no_count", "n1", "new", "dee", None),
        (5, "2024-03-04", "no_time", "n2", "x", "w", 1),
        (6, "2024-03-04", "empty_name", "n3", "bob", None, 1),
        (7, "2024-03-05", "late", "n4", "p", "q", 1),
    ],
    "stream_recover_ids": [
        (1, "m1", "ann", "1", True, "dee", "7", False, 1),
        (2, "m9", "eve", "5", False, "dee", "0", False, 2),
        (3, "m9", "dee", "", False, "dee", "0", False, 4),
        (4, "n1", "new", "0", False, "dee", "0", False, None),
        (5, "n2", "x", "0", False, "w", "0", False, 1),
        (7, "n4", "p", "6", False, "q", "0", False, 1),
    ],
    "stream_match_ids": [
        *[(1, "ann", 1, "1"), (3, "dee", None, None)],
        *[(4, "new", None, None), (6, "bob", None, None)],
    ],
    "stream_hourly_vertex_weight": [
        *[(at(0), "ann", 1, 1), (at(0), "dee", 2, 3), (at(0), "eve", 1, 2)],
        *[(at(60), "dee", 3, 8), (at(60), "new", 1, 0)],
    ],
    "stream_new_vertices": [
        *[("dee", 1, at(0)), ("eve", 2, at(90)), ("new", 4, at(91))],
        *[("w", 5, at(0)), ("x", 5, at(0)), ("p", 7, at(1441)), ("q", 7, at(1441))],
    ],
    "stream_repost_bursts": [("dee", at(0), at(60), 3, 7)],
    "stream_components": make_component_rows("ann dee eve new", "w x", "p q"),
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, tiny):
    """Yield futures keyed by query name. Small queries are latency-bound, so six run concurrently."""
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_sorted_rows(query(spark, tiny)), QUERIES[name]
            )
            for name in EXPECTED
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert results[name].result() == in_order(EXPECTED[name])


def test_influence_rank_matches_pagerank_on_distinct_links(spark, tiny):
    links = brute_force.read_links(tiny)
    keys = brute_force.vertices(links)
    successors = brute_force.successors(links)
    scores = dict.fromkeys(keys, 1 / len(keys))
    for _ in range(20):
        targets = {key: successors[key] or keys for key in keys}
        contributions = {
            key: sum(
                scores[src] / len(dsts) for src, dsts in targets.items() if key in dsts
            )
            for key in keys
        }
        scores = {key: 0.15 / len(keys) + 0.85 * contributions[key] for key in keys}
    assert dict(
        collect_sorted_rows(QUERIES["influence_rank"](spark, tiny))
    ) == pytest.approx(scores)
