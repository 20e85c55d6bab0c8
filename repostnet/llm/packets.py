"""Pack many sorted integer (key, value) pairs into each row to reduce shuffle size.

One row per n-gram would be several times larger than the source text. A packet holds all pairs
from one batch of text for one shard, with the keys delta-encoded and compressed.

Keys too large for one integer are *wide*: a two-row array of their high and low parts.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repostnet.llm.arrays import run_starts

COLUMNS = "keys BINARY, values BINARY"
WIDE_COLUMNS = f"{COLUMNS}, low_keys BINARY"
_MERGE_PAIRS = 1 << 21
_BATCH_ROWS, _BATCH_BYTES = 64, 2 << 20

Pairs = tuple[np.ndarray, np.ndarray]


def _compress(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, omitting high-order planes that are all zero."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *blocks, compressor.flush()])


def _decompress(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<i8").ravel()


def pack(keys: np.ndarray, values: np.ndarray) -> dict[str, bytes]:
    """Encode pairs as packet columns. Keys must be ascending, and all integers non-negative."""
    if keys.ndim == 1:
        return {
            "keys": _compress(np.diff(keys, prepend=0)),
            "values": _compress(values),
        }
    high, low = keys
    deltas = np.diff(low, prepend=0)
    starts = run_starts(high)
    deltas[starts] = low[starts]
    return {**pack(high, values), "low_keys": _compress(deltas)}


def unpack(packet: dict) -> Pairs:
    """Decode a packet into its keys and values."""
    keys = np.cumsum(_decompress(packet["keys"]))
    values = _decompress(packet["values"])
    if "low_keys" not in packet:
        return keys, values
    deltas = _decompress(packet["low_keys"])
    starts = run_starts(keys)
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return np.stack([keys, np.cumsum(deltas)]), values


def to_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Map each key to a single integer that preserves its sort order within the array."""
    if keys.ndim == 1:
        return keys
    high, low = keys
    low_bits = int(low.max(initial=0)).bit_length()
    if int(high.max(initial=0)).bit_length() + low_bits > 63:
        _, high = np.unique(high, return_inverse=True)
    return high << low_bits | low


def route(keys: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> Iterator[dict]:
    """Range-partition pairs into one packet per non-empty shard, with ``shard`` and ``n_pairs``.

    ``bounds`` holds the inclusive lower bound of each shard after the first.
    """
    offsets = np.concatenate(
        [[0], np.searchsorted(np.atleast_2d(keys)[0], bounds), [len(values)]]
    )
    shards = np.flatnonzero(np.diff(offsets))
    for shard, (start, end) in zip(shards.tolist(), pairwise(np.unique(offsets))):
        packet = pack(keys[..., start:end], values[start:end])
        yield {"shard": shard, "n_pairs": end - start, **packet}


def count(keys: np.ndarray) -> Pairs:
    """Return the distinct keys in ascending order and their counts."""
    return _merge_pairs([(keys, np.ones(keys.shape[-1], np.int64))])


def sum_by_key(chunks: Iterable[Pairs]) -> Pairs:
    """Sum values by key. Memory usage grows only with the number of distinct keys."""
    buffer, n_pending = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_pending += len(chunk[1])
        if n_pending > max(_MERGE_PAIRS, len(buffer[0][1])):
            buffer, n_pending = [_merge_pairs(buffer)], 0
    return _merge_pairs(buffer or [(np.zeros(0, np.int64),) * 2])


def _merge_pairs(chunks: list[Pairs]) -> Pairs:
    keys, values = map(np.hstack, zip(*chunks))
    sort_keys = to_sort_keys(keys)
    order = np.argsort(sort_keys, kind="stable")
    starts = run_starts(sort_keys[order])
    return keys.take(order[starts], axis=-1), np.add.reduceat(values[order], starts)


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dictionaries, converting them in small batches."""
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch[start : start + _BATCH_ROWS].to_pylist()


def map_in_arrow_rows(
    df: DataFrame,
    make_rows: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields a few large rows as dictionaries."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_key_bytes = [], 0
        for row in make_rows(batches):
            rows.append(row)
            n_key_bytes += len(row["keys"]) + len(row.get("low_keys", b""))
            if len(rows) == _BATCH_ROWS or n_key_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, n_key_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(batch_rows, spark_schema)
