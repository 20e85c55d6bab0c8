"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256
# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WorkerSingleton:
    """An object built once per Python worker from broadcast data and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Any], *data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` of text, not counting the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        slice_starts = run_starts(group_offsets(sizes)[:-1] // max_bytes)
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch[start:end]
            # Arrow's allocator would otherwise retain several slices' worth of freed memory.
            pa.default_memory_pool().release_unused()


def group_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive groups, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the offsets of consecutive groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of consecutive groups."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted table, or ``len(table)`` for missing keys."""
    if not len(table):
        return np.zeros(len(keys), np.int64)
    indices = np.searchsorted(table, keys)
    return np.where(table.take(indices, mode="clip") == keys, indices, len(table))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
