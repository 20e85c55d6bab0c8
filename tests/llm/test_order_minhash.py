"""Test Order MinHash against the exact collision probability that it estimates."""

import random
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest

from repostnet.llm.order_minhash import OrderMinHash, fingerprint_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows


def likeness(sketch, a, b):
    return np.mean(
        np.frombuffer(sketch.of_text(a), "u2") == np.frombuffer(sketch.of_text(b), "u2")
    )


def concordant_pair_fraction(a, b, k):
    def index_kmers(text):
        padded = "\0" * (k - 1) + text + "\0" * (k - 1)
        counts = Counter()
        kmers = (padded[i : i + k] for i in range(len(padded) - k + 1))
        return {
            (kmer, counts.update([kmer]) or counts[kmer]): i
            for i, kmer in enumerate(kmers)
        }

    pos_a, pos_b = index_kmers(a), index_kmers(b)
    shared_pairs = combinations(pos_a.keys() & pos_b.keys(), 2)
    n_concordant = sum(
        (pos_a[x] < pos_a[y]) == (pos_b[x] < pos_b[y]) for x, y in shared_pairs
    )
    return n_concordant / comb(len(pos_a | pos_b), 2)


@pytest.mark.parametrize(
    "edit",
    [
        lambda text: text[:400] + generate_text(99, 30),
        lambda text: text[300:] + text[:300],
        lambda text: text + text,
    ],
    ids=["new ending", "halves swapped", "said twice"],
)
def test_similarity_estimates_concordant_kmer_pair_fraction(edit):
    sketch = OrderMinHash()
    texts = [generate_text(seed, 90) for seed in range(12)]
    exact = np.mean(
        [concordant_pair_fraction(text, edit(text), sketch.k) for text in texts]
    )
    estimate = np.mean([likeness(sketch, text, edit(text)) for text in texts])
    assert estimate == pytest.approx(exact, abs=0.04)
    assert 0.1 < exact < 0.6


def test_similarity_decreases_with_edit_rate():
    rng = random.Random(0)
    text = generate_text(1, 20_000)
    similarities = []
    for rate in (0, 0.005, 0.02, 0.1):
        edited = "".join("#" if rng.random() < rate else char for char in text)
        similarities.append(likeness(OrderMinHash(), text, edited))
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[-1] < 0.2


def test_document_fingerprints_match_local_fingerprints(spark):
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    texts = [*EDGE_CASE_TEXTS, "a", "b"]
    sketch = OrderMinHash()
    documents_df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    expected = [
        (doc_id, sketch.of_text(text or "")) for doc_id, text in zip(ids, texts)
    ]
    assert collect_sorted_rows(fingerprint_documents(documents_df)) == in_order(
        expected
    )
    assert len({fingerprint for _, fingerprint in expected}) == len(set(texts) - {None})
    assert (
        collect_sorted_rows(fingerprint_documents(make_documents_df(spark, []))) == []
    )


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert collect_sorted_rows(fingerprint_documents(invalid_df)) == [
        (1, OrderMinHash().of_text("a\ufffd"))
    ]


def test_similarity_column_equals_fraction_of_matching_slots(spark):
    sketch = OrderMinHash()
    pair = (generate_text(1, 200), generate_text(1, 150))
    df = spark.createDataFrame([tuple(map(sketch.of_text, pair))], "a BINARY, b BINARY")
    assert collect_sorted_rows(df.select(sketch.likeness("a", "b"))) == [
        (likeness(sketch, *pair),)
    ]
