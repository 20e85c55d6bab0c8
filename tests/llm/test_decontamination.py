"""Test leak detection against injected passages and brute force, using synthetic Q&A items."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repostnet.llm import decontamination, queries
from repostnet.llm.decontamination import drop_contaminated, find_leaks, lcs_length
from repostnet.llm.svd import randomized_svd
from tests import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"
sequences = st.lists(st.integers(0, 3), max_size=12)


@settings(deadline=None, max_examples=300, database=None)
@given(sequences, sequences)
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    assert lcs_length(a, b) == row[-1]


def test_randomized_svd_matches_dense_svd(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 600)) * 0.7 ** rng.permutation(600)
    sparse_rows = [(list(range(600)), row.tolist()) for row in matrix]
    matrix_df = make_df(
        spark, sparse_rows, "columns ARRAY<INT>, values ARRAY<FLOAT>"
    ).coalesce(3)
    values, vectors = randomized_svd(matrix_df, 600, rank=5)
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert values == pytest.approx(exact_values[:5], rel=1e-4)
    assert abs(exact_vectors[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-3)


def embed_in_random_text(passage, seed):
    return f"{generate_text(10_000 + seed, 3 + seed % 97)} {passage} {generate_text(20_000 + seed, seed % 61)}"


def replace_every_nth_word(text, n):
    """Replace every nth word with one that does not occur in the text."""
    return " ".join(
        f"new{i}" if i % n == 1 else word for i, word in enumerate(text.split())
    )


def test_detects_quotes_and_paraphrases_without_false_positives(spark):
    item = generate_text(1, 40)
    question = generate_text(2, 30)
    long_item = generate_text(3, 200)
    items = [
        (1, item, None),
        (1, item, None),
        (2, question, "Forty two"),
        (3, long_item, ""),
        (4, None, None),
    ]
    benchmark_df = make_df(
        spark, [*items, (5, "Two words", "")], f"{ITEM_SCHEMA}, answer STRING"
    )
    contaminated = [
        item,
        item.upper().replace(" ", ",\n"),
        replace_every_nth_word(item, 4),
        re.sub(r"((?:\S+ ){6})", r"\1indeed ", item),
        f"{replace_every_nth_word(question, 3)}? It is forty-two.",
        " ".join(long_item.split()[50:120]),
    ]
    clean = [
        replace_every_nth_word(question, 3),
        " ".join(item.split()[::-1]),
        item[:60],
        "forty two",
    ]
    texts = [
        embed_in_random_text(text, seed)
        for seed, text in enumerate(contaminated + clean, start=30)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]), benchmark_df
    )
    assert collect_sorted_rows(leaks_df.select("doc_id", "item_id")) == list(
        enumerate([1, 1, 1, 1, 2, 3])
    )


@pytest.mark.parametrize("rank", [1, 256])
def test_detects_verbatim_quote_at_every_offset_regardless_of_rank(spark, rank):
    items = {
        n_words: generate_text(n_words, n_words).split() for n_words in (45, 59, 200)
    }
    quotes = [
        (item_id, size, " ".join(words[offset : offset + size]))
        for item_id, words in items.items()
        for size in (12, 22, 30, 54)
        for offset in range(len(words) - size + 1)
    ]
    texts = [
        embed_in_random_text(quote, seed) for seed, (*_, quote) in enumerate(quotes)
    ]
    benchmark_df = make_df(
        spark, [(n, " ".join(words)) for n, words in items.items()], ITEM_SCHEMA
    )
    leaks_df = find_leaks(
        make_documents_df(spark, texts), benchmark_df.coalesce(1), rank=rank
    )
    expected = [
        (doc_id, item_id)
        for doc_id, (item_id, size, _) in enumerate(quotes)
        if size > 12
    ]
    assert collect_sorted_rows(leaks_df.select("doc_id", "item_id")) == expected


def test_detects_lightly_edited_quote_at_every_offset(spark):
    item = generate_text(3, 200)
    quotes = [
        replace_every_nth_word(" ".join(item.split()[i : i + 30]), 10)
        for i in range(171)
    ]
    texts = [embed_in_random_text(quote, seed) for seed, quote in enumerate(quotes)]
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_df(spark, [(1, item)], ITEM_SCHEMA).coalesce(1),
    )
    assert collect_sorted_rows(leaks_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(len(texts))
    ]


def test_recall_with_more_items_than_dimensions_across_multiple_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "GROUP_CHARACTERS", 70_000)
    rng = random.Random(0)
    items = [generate_text(seed, rng.randint(12, 60)) for seed in range(500)]
    texts = [
        embed_in_random_text(replace_every_nth_word(item, 6), seed)
        for seed, item in enumerate(items[:300])
    ]
    benchmark_df = make_df(spark, enumerate(items), ITEM_SCHEMA).coalesce(1)
    leaks = collect_sorted_rows(
        find_leaks(make_documents_df(spark, texts), benchmark_df, rank=64).select(
            "doc_id", "item_id"
        )
    )
    assert all(doc_id == item_id for doc_id, item_id in leaks)
    assert len(leaks) >= 0.97 * len(texts)


def test_benchmark_leaks_match_brute_force_substring_search(spark, crawl):
    def read_normalized(table, id_column):
        records = brute_force.records(crawl, table)
        return [
            (
                row[id_column],
                " ".join(["", *re.findall(r"\w+", row["text"].lower()), ""]),
            )
            for row in records
        ]

    items = read_normalized("benchmark", "item_id")
    expected = [
        (d, i)
        for d, text in read_normalized("documents", "doc_id")
        for i, item in items
        if item in text
    ]
    actual = collect_sorted_rows(
        queries.benchmark_leaks(spark, crawl).select("doc_id", "item_id")
    )
    assert actual == sorted(expected) != []


def test_drop_contaminated_preserves_clean_rows(spark):
    item = generate_text(1, 20)
    clean_text = generate_text(2, 90)
    ids = [1, 1, 2, 2, None, None]
    texts = [
        clean_text,
        clean_text,
        *[f"{generate_text(3, 40_000)} {item}"] * 2,
        item,
        None,
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    benchmark_df = make_df(spark, [(None, item)], ITEM_SCHEMA).coalesce(1)
    expected = [
        row for row in collect_sorted_rows(documents_df) if row[1] in (None, clean_text)
    ]
    assert (
        collect_sorted_rows(drop_contaminated(documents_df, benchmark_df)) == expected
    )
    assert collect_sorted_rows(
        drop_contaminated(documents_df, benchmark_df.limit(0))
    ) == collect_sorted_rows(documents_df)
