"""Test that fuzzy matching finds all names at edit distance 1 with little shuffling."""

import random
from itertools import product
from string import ascii_lowercase

import pytest

from repostnet.operators import identity
from repostnet.operators.links import to_links
from repostnet.sources.tables import VERTEX_SCHEMA
from tests import brute_force
from tests.support import (
    make_df,
    make_links_df,
    collect_sorted_rows,
    measure_shuffle_bytes,
)

# All account names and ids in this file are synthetic test data.


def matches(spark, vertex_names, link_names):
    vertices = make_df(spark, [("7", name, 1) for name in vertex_names], VERTEX_SCHEMA)
    matched = identity.fuzzy_match_names(
        vertices, make_links_df(spark, zip(link_names, link_names))
    )
    return collect_sorted_rows(matched.select("name_key", "match_key"))


@pytest.mark.parametrize("limit", [0, 4, 1000], ids=["masked", "mixed", "paired"])
def test_finds_each_match_once_regardless_of_block_size(
    spark, many_tasks, monkeypatch, limit
):
    monkeypatch.setattr(identity, "MAX_COMPARED_PER_HALF", limit)
    names = ["".join(name) for n in range(1, 7) for name in product("aж🌲", repeat=n)]
    vertex_names = names[::2] + names[1::6]
    link_names = names[3::6] + names[5::6]
    expected = [
        (a, b)
        for a in link_names
        for b in vertex_names
        if brute_force.one_edit_apart(a, b)
    ]
    assert matches(spark, vertex_names, link_names) == sorted(expected)
    assert matches(spark, link_names, vertex_names) == sorted(
        (b, a) for a, b in expected
    )


@pytest.mark.parametrize("limit", [0, 1000], ids=["masked", "paired"])
def test_blank_names_unknown_ids_and_duplicates_do_not_affect_matches(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(identity, "MAX_COMPARED_PER_HALF", limit)
    posts = [
        ("9", "Anna"),
        ("10", "an na"),
        ("0", "anna"),
        (None, "anne"),
        ("", "anne"),
    ]
    posts += [("9", "x"), ("3", None), ("4", ""), ("5", "  ")]
    vertices = make_df(spark, [(*post, None) for post in posts * 2], VERTEX_SCHEMA)
    edges = [("ANN", "anne"), ("y", "y"), ("annb", None), (" ", "annc"), (None, None)]
    links = to_links(make_df(spark, edges * 2, "head_name STRING, tail_name STRING"))
    assert collect_sorted_rows(identity.fuzzy_match_names(vertices, links)) == [
        ("ann", "anna", "10", 2),
        ("ann", "anne", None, 2),
        ("y", "x", "9", 1),
    ]
    assert (
        collect_sorted_rows(identity.fuzzy_match_names(vertices.limit(0), links)) == []
    )
    assert (
        collect_sorted_rows(identity.fuzzy_match_names(vertices, links.limit(0))) == []
    )


def test_dissimilar_names_shuffle_less_than_one_hash_per_character(spark):
    rng, n, length = random.Random(3), 3000, 30
    vertex_names = ["".join(rng.choices(ascii_lowercase, k=length)) for _ in range(n)]
    typo_pairs = sorted((name[:-1], name) for name in vertex_names[::10])

    def check_matches():
        assert (
            matches(spark, vertex_names, [typo for typo, _ in typo_pairs]) == typo_pairs
        )

    assert measure_shuffle_bytes(spark, check_matches) < 8 * n * length


def test_common_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    paired_candidates = identity._paired_candidates
    candidate_counts = []

    def record_candidate_count(*halves):
        candidate_counts.append(paired_candidates(*halves).count())
        return paired_candidates(*halves)

    monkeypatch.setattr(identity, "_paired_candidates", record_candidate_count)
    vertex_names = [f"mobile_user{i:04}{i:04}" for i in range(1000)]
    typo_pairs = [(f"{name}x", name) for name in vertex_names]
    assert matches(spark, vertex_names, [typo for typo, _ in typo_pairs]) == typo_pairs
    assert candidate_counts[0] <= len(vertex_names)
