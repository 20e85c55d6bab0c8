"""Detect near-duplicate documents using SimHash fingerprints and pivot tables.

A pivot table holds the Hamming distance from each fingerprint to a set of fixed pivots. By the
triangle inequality, the difference between two rows in any coordinate is a lower bound on the
distance between their fingerprints. A pair is pruned once that bound exceeds the search radius,
and only the remaining candidates are compared (Micó, Oncina and Vidal, 1994).

A single table over the whole corpus would take quadratic time, so it is partitioned into cells of
bounded size. Fingerprints that differ in at most r bits match on at least one of any r + 1 disjoint
bit blocks. Each is assigned to one cell per block, and oversized cells are split again on the
remaining bits. Every pair within the radius therefore shares a cell, and the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from repostnet.graph.components import connected_components
from repostnet.graph.iteration import union_all
from repostnet.graph.kernels import bounded_tables, min_component_labels
from repostnet.llm.arrays import run_starts
from repostnet.llm.corpus import doc_id, sanitize_column, text_hash, exclude_documents
from repostnet.operators.skew import join_lookup, with_group_aggregates
from repostnet.scratch import materialize, create_snapshot

SHINGLE_SIZE = 3
MAX_DISTANCE = 3
HASH_SEED = 42
N_PIVOTS = 32
CELL_ROWS = 2048
_BITS = 64
_BATCH_BYTES = 8 << 20


def simhash_of_text(text: bytes, shingle_size: int = SHINGLE_SIZE) -> int:
    """Compute the signed 64-bit SimHash fingerprint of a UTF-8 text.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. Short texts form one shingle; texts without words give 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_size, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def simhash(column: str, shingle_size: int = SHINGLE_SIZE) -> Column:
    """Compute each text's SimHash fingerprint. Nulls and texts without words hash to 0."""

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() for text in texts.cast(pa.large_binary()))
        return pa.array(
            [simhash_of_text(text, shingle_size) for text in encoded], pa.int64()
        )

    return compute_fingerprints(sanitize_column(column))


def pivot_candidate_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs (a, b), a < b, whose pivot distances all differ by at most ``max_distance``."""
    pivots = np.random.default_rng(HASH_SEED).integers(
        1 << _BITS, size=N_PIVOTS, dtype=np.uint64
    )
    pivot_table = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    possible_distances = np.arange(_BITS + 1, dtype=np.int8)[:, None]
    # Row a is a bitset of the remaining candidates for fingerprint a.
    candidates = np.full(
        (len(fingerprints), -(-len(fingerprints) // 8)), 0xFF, np.uint8
    )
    for distances in pivot_table:
        within_radius = np.packbits(
            np.abs(possible_distances - distances) <= max_distance, axis=1
        )
        candidates &= within_radius[distances]
    row_idx, byte_idx = np.nonzero(candidates)
    match_idx, bit_idx = np.nonzero(
        np.unpackbits(candidates[row_idx, byte_idx][:, None], axis=1)
    )
    a = row_idx[match_idx]
    b = 8 * byte_idx[match_idx] + bit_idx
    return a[a < b], b[a < b]


def _link_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int, cell_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from (cell, fingerprint) rows sorted by cell. Small cells share a pivot table."""
    for table in bounded_tables(batches, _BATCH_BYTES, sorted_by="cell"):
        cell_starts = run_starts(table["cell"].to_numpy())
        chunk_starts = cell_starts[run_starts(cell_starts // cell_rows)]
        for start, end in pairwise([*chunk_starts, len(table)]):
            fingerprints = np.unique(table["fingerprint"][start:end].to_numpy())
            bits = fingerprints.view(np.uint64)
            a, b = pivot_candidate_pairs(bits, max_distance)
            is_match = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
            # One edge from each fingerprint to its root gives the same components as all matches.
            roots = min_component_labels(a[is_match], b[is_match], len(fingerprints))
            is_non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
            )


def _split_cells(cells: DataFrame, n_blocks: int, block_bits: int) -> DataFrame:
    """Explode each row into one subcell per bit block, removing that block from ``unused``."""
    unused = col("unused")

    def take_low_bits(bits: Column, n: int) -> Column:
        return bits.bitwiseAND(lit((1 << n) - 1).cast("bigint")) if n < _BITS else bits

    def build_subcell(block_idx: int) -> Column:
        low = block_idx * block_bits
        high = (block_idx + 1) * block_bits
        block = take_low_bits(shiftrightunsigned(unused, low), block_bits)
        upper_bits = take_low_bits(shiftrightunsigned(unused, high), _BITS - high)
        remaining_bits = shiftleft(upper_bits, low).bitwiseOR(
            take_low_bits(unused, low)
        )
        cell = xxhash64("cell", lit(block_idx), block)
        return struct(cell.alias("cell"), remaining_bits.alias("unused"))

    return cells.select(
        "fingerprint", inline(array(*map(build_subcell, range(n_blocks))))
    )


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return (cell, fingerprint) such that every pair within ``max_distance`` shares a cell."""
    cells = fingerprints.withColumns({"cell": lit(0), "unused": col("fingerprint")})
    n_blocks = max_distance + 1
    n_unused = _BITS
    leaf_cells = []
    while block_bits := n_unused // n_blocks:
        cells, n_unused = (
            _split_cells(cells, n_blocks, block_bits),
            n_unused - block_bits,
        )
        oversized = create_snapshot(
            cells.groupBy("cell").count().filter(col("count") > cell_rows)
        )
        if not oversized.n_rows:
            break
        joined = materialize(join_lookup(cells, oversized.frame, "cell", "left"))
        leaf_cells.append(joined.filter(col("count").isNull()))
        cells = joined.filter(col("count").isNotNull())
    return union_all([df.select("cell", "fingerprint") for df in (*leaf_cells, cells)])


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return (fingerprint, component) for fingerprints within ``max_distance`` bits of a distinct one.

    ``component`` is an arbitrary member of the connected component. ``cell_rows`` bounds the pivot
    table size and does not affect the resulting components.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}")
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    cells = _assign_cells(distinct, max_distance, cell_rows).repartition("cell")
    find_edges = partial(_link_cells, max_distance=max_distance, cell_rows=cell_rows)
    edges = cells.sortWithinPartitions("cell").mapInArrow(
        find_edges, "a BIGINT, b BIGINT"
    )
    return connected_components(materialize(edges), "a", "b", vertex="fingerprint")


def _assign_components(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, component) for every row, scanning the texts once."""
    fingerprint = simhash("text", shingle_size).alias("fingerprint")
    fingerprints = materialize(documents.select(doc_id(), text_hash(), fingerprint))
    joined = join_lookup(
        fingerprints,
        link_fingerprints(fingerprints, max_distance),
        "fingerprint",
        "left",
    )
    return materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, group_size) for every row, including duplicates.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, so all texts
    without words form one group. ``component_id`` is the smallest id in the connected component,
    and is null only if every id in the group is null.
    """
    components = _assign_components(documents, shingle_size, max_distance)
    groups = with_group_aggregates(
        components, "component", component_id=F.min("doc_id"), group_size=count("*")
    )
    return groups.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each near-duplicate group, keeping one copy of the row with the smallest id.

    A row with a null id is kept only if every id in its group is null. Ties are broken by text
    hash, treating null text as empty, and then by a hash of the whole row.
    """
    sort_key = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash")
    components = _assign_components(documents, shingle_size, max_distance)
    ranked = with_group_aggregates(components, "component", first=F.min(sort_key))
    deduplicated = exclude_documents(documents, ranked.filter(sort_key != col("first")))
    duplicate_keys = (
        components.groupBy("doc_id", "text_hash").count().filter(col("count") > 1)
    )
    # Avoid shuffling the texts unless there are exact duplicates.
    return (
        deduplicated
        if duplicate_keys.isEmpty()
        else _drop_exact_duplicates(deduplicated)
    )


def _drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by id and text, selecting the same row regardless of input order."""
    keyed = documents.select(doc_id(), text_hash(), struct("*").alias("row"))
    canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return keyed.groupBy("doc_id", "text_hash").agg(canonical_row).select("row.*")
