"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from repostnet.llm import queries, simhash
from tests import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance=3):
    indexed_pairs = combinations(enumerate(fingerprints), 2)
    return [
        (a, b)
        for (a, x), (b, y) in indexed_pairs
        if (x ^ y).bit_count() <= max_distance
    ]


def clustered_fingerprints():
    """Generate fingerprint chains plus a dense cluster around one value.

    Chain steps flip 2 to 4 bits, covering both sides of the default Hamming distance threshold.
    """
    rng = random.Random(0)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
            )
    fingerprints.update(value ^ rng.getrandbits(22) << 20 for _ in range(300))
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "A b\x0bC\x0cd\x1ce", generate_text(0, 4)], ids=len
)
def test_fingerprints_match_reference(text):
    assert simhash.simhash_of_text(text.encode()) % 2**64 == reference_fingerprint(text)


def test_pivot_filter_prunes_most_pairs_without_false_negatives():
    fingerprints = clustered_fingerprints()
    candidate_pairs = set(
        zip(*simhash.pivot_candidate_pairs(np.array(fingerprints, np.uint64), 3))
    )
    assert candidate_pairs >= set(find_pairs_within_distance(fingerprints))
    assert len(candidate_pairs) < 0.005 * len(fingerprints) ** 2 / 2


@pytest.mark.parametrize(("distance", "cell_rows"), [(3, 40), (5, 2048), (0, 40)])
def test_groups_are_independent_of_cell_partitioning(spark, distance, cell_rows):
    fingerprints = clustered_fingerprints()
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, [(value,) for value in signed], "fingerprint BIGINT"
    ).coalesce(2)
    actual_links = collect_sorted_rows(
        simhash.link_fingerprints(fingerprints_df, distance, cell_rows)
    )
    expected_links = [
        (signed[a], signed[b])
        for a, b in find_pairs_within_distance(fingerprints, distance)
    ]
    assert brute_force.components(actual_links) == brute_force.components(
        expected_links
    )


def test_corpus_groups_match_brute_force(spark, crawl):
    documents = sorted(
        brute_force.records(crawl, "documents"), key=lambda row: row["doc_id"]
    )
    ids = [row["doc_id"] for row in documents]
    fingerprints = [reference_fingerprint(row["text"]) for row in documents]
    links = [
        *zip(ids, ids),
        *((ids[a], ids[b]) for a, b in find_pairs_within_distance(fingerprints)),
    ]
    members = zip(brute_force.components(links), fingerprints)
    expected = [
        (doc_id, f"{value:016x}", group_id, size)
        for (doc_id, group_id, size), value in members
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, crawl)) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 20_000)
    short_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    ids = [7, 4, None, 5, 5, 8, 9, None, None]
    texts = [
        long_text,
        f"{long_text} more",
        long_text,
        short_text,
        short_text,
        None,
        " ",
        null_id_text,
        null_id_text,
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (None, null_id_text),
        (4, texts[1]),
        (5, short_text),
        (8, None),
    ]


def test_deduplication_is_deterministic_for_null_and_empty_text_with_same_id(spark):
    null_first_rows, empty_first_rows = (
        collect_sorted_rows(
            simhash.drop_near_duplicates(make_documents_df(spark, texts, [1, 1]))
        )
        for texts in ([None, ""], ["", None])
    )
    assert len(null_first_rows) == 1
    assert null_first_rows == empty_first_rows


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(simhash.near_duplicate_groups(make_documents_df(spark, [])))
        == []
    )
