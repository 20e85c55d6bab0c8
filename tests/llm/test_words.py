"""Test the array helpers against pure-Python equivalents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from repostnet.llm import packets
from repostnet.llm.arrays import slice_batches
from repostnet.llm.words import WordHasher, WordCache

hypothesis_settings = settings(deadline=None, max_examples=200, database=None)
WORD_HASHER = WordHasher(symbols=True)


@hypothesis_settings
@given(st.lists(st.text("abAÉé1 \n.!风", max_size=12), max_size=5))
def test_word_hashes_are_consistent_and_collision_free(texts):
    words_per_text = [re.findall("[abé1]+|[.!]+|风", text.lower()) for text in texts]
    hashes, offsets = WORD_HASHER(texts)
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    pairs = set(
        zip((word for words in words_per_text for word in words), hashes.tolist())
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


@hypothesis_settings
@given(
    st.lists(st.lists(st.text("ab\0", max_size=3), max_size=9), max_size=5),
    st.sampled_from([0, 99, 999]),
)
def test_word_cache_matches_uncached_results_at_any_capacity(batches, max_bytes):
    cache = WordCache(
        lambda words: pa.array([f"<{word}>" for word in words], pa.string()), max_bytes
    )
    for words in batches:
        assert cache(pa.array(words, pa.large_string())).to_pylist() == [
            f"<{w}>" for w in words
        ]


def test_slice_batches_limits_size_and_preserves_rows():
    texts = ["x" * size for size in (700, 0, 5000, 700, 700, 0)]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 1000)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(sum(map(len, batch[:-1])) <= 1000 for batch in batches)


@hypothesis_settings
@given(
    st.lists(st.dictionaries(st.integers(0, 2**48), st.integers(0, 2**40)), max_size=3)
)
def test_packets_route_key_counts_to_correct_shard(count_tables):
    shard_bounds = np.array([5, 6, 2**30])
    unpacked = []
    expected = Counter()
    for counts in count_tables:
        expected.update(counts)
        for packet in packets.route(
            *np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T, shard_bounds
        ):
            unpacked.append(packets.unpack(packet))
            assert set(
                np.searchsorted(shard_bounds, unpacked[-1][0], side="right")
            ) == {packet["shard"]}
    assert list(zip(*packets.sum_by_key(unpacked))) == sorted(expected.items())
