"""Vectorised word tokenisation for batches of text, avoiding per-word Python overhead."""

import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repostnet.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    mix64,
    group_offsets,
    utf8_bytes,
)

MAX_CACHE_BYTES = 48 << 20
_SPACE, _SYMBOL, _LETTER, _SYLLABLE = range(4)
# Scripts written without spaces: Thai, Hiragana, Katakana and Han ideographs.
_UNSPACED_RANGES = (
    (0x0E00, 0x0E80),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32000),
)
_COMBINING_RANGE = range(0x0300, 0x2000)


class SpanHasher:
    """Hashes any number of spans of a small-integer array in a single pass."""

    def __init__(self):
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute each span's polynomial hash as a prefix-sum difference shifted to position 0."""
        n = len(values) + 1
        if n > len(self._powers):
            inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
            self._powers = np.cumprod(np.full(n + n // 8, GOLDEN_RATIO_64))
            self._inverse_powers = np.cumprod(np.full(n + n // 8, inverse))
        sums = np.zeros(n, np.uint64)
        np.multiply(values, self._powers[1:n], out=sums[1:])
        np.cumsum(sums, out=sums)
        return mix64(
            (sums.take(ends) - sums.take(starts)) * self._inverse_powers.take(starts)
        )


class WordHasher:
    """Splits texts into lowercase words and computes a 64-bit hash of each.

    A word is a run of letters and digits, or one character of a script written without spaces.
    If ``symbols`` is true, each run of other visible characters also counts as a word. Only these
    symbol runs have odd hashes.
    """

    def __init__(self, symbols: bool = False):
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        char_types = np.full(len(characters), _SYMBOL if symbols else _SPACE, np.uint8)
        char_types[np.strings.isspace(characters)] = _SPACE
        char_types[np.strings.isalnum(characters)] = _LETTER
        char_types[
            [c for c in _COMBINING_RANGE if unicodedata.category(chr(c))[0] == "M"]
        ] = _LETTER
        for start, end in _UNSPACED_RANGES:
            script_types = char_types[start:end]
            script_types[script_types == _LETTER] = _SYLLABLE
        self._kind = char_types
        self._hash_spans = SpanHasher()

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes in order, and each text's offset into that array."""
        lowercased = [text.lower() for text in texts]
        chars = code_points(" ".join(["", *lowercased, ""]))
        types = self._kind.take(chars)
        boundaries = 1 + np.flatnonzero(
            (types[:-1] != types[1:]) | (types[1:] == _SYLLABLE)
        )
        start_indices = np.flatnonzero(types.take(boundaries))
        starts = boundaries.take(start_indices)
        ends = boundaries[1:].take(start_indices)
        text_starts = group_offsets([len(text) + 1 for text in lowercased])
        hashes = self._hash_spans(chars, starts, ends) << 1 | (
            types.take(starts) == _SYMBOL
        )
        return hashes, np.searchsorted(starts, text_starts)


def chunk_texts(
    texts: pa.Array, is_boundary: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning the chunks and each text's offset into them.

    ``is_boundary`` returns a mask of the bytes that may start a chunk, based on adjacent bytes.
    """
    data, offsets = utf8_bytes(texts)
    is_chunk_start = np.append(is_boundary(data), True)
    # Clear the flag on each text's last byte, since it was computed using the next text.
    is_chunk_start[offsets - 1] = False
    is_chunk_start[offsets] = True
    bounds = np.flatnonzero(is_chunk_start)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(bounds, offsets)


class WordCache:
    """Computes a value once per distinct word and caches the results, up to ``max_bytes``.

    Entries are never evicted, since frequent words tend to appear early. Words that do not fit are
    recomputed in later batches; results never depend on the cache contents.
    """

    _WORDS_PER_CALL = 2000

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._hash_spans = SpanHasher()
        # End the index with a maximum-hash sentinel so binary search always returns a valid slot.
        self._words = pa.array([""], pa.large_string())
        self._values = compute([""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        encoded = words.dictionary_encode()
        data, offsets = utf8_bytes(encoded.dictionary)
        hashes = self._hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        distinct = encoded.dictionary.take(order)
        hashes = hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        rows = self._rows[slots]

        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), distinct))
        rows[misses] = len(self._words) + np.arange(len(misses))
        batches = np.split(
            misses, range(self._WORDS_PER_CALL, len(misses), self._WORDS_PER_CALL)
        )
        computed = (
            self._compute(distinct.take(batch).to_pylist()) for batch in batches
        )
        values = pa.concat_arrays([self._values, *computed])
        if self._words.nbytes + values.nbytes + self._hashes.nbytes <= self._max_bytes:
            self._words, self._values = (
                pa.concat_arrays([self._words, distinct.take(misses)]),
                values,
            )
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._rows = np.insert(self._rows, slots[misses], rows[misses])

        code_to_row = np.empty_like(rows)
        code_to_row[order] = rows
        return values.take(code_to_row.take(encoded.indices))


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive groups of lists."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
