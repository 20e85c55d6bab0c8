"""Order MinHash: document fingerprints that are sensitive to both content and order.

Each character k-mer is tagged with its occurrence index, so the third "abc" differs from the first.
Each fingerprint slot selects the first few tagged k-mers under its own random permutation, restores
their text order and hashes the resulting tuple. Two texts match in a slot only if they contain
those k-mers in the same order, so the fraction of matching slots decreases as edit distance grows,
and also when passages are only reordered (Marçais, DeBlasio, Pandey and Kingsford,
"Locality-sensitive hashing for the edit distance", 2019).

The permutations are rotations of a single hash ring, so one sort serves all slots.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, sequence, size, substring

from repostnet.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    mix64,
    positions_in_group,
    run_starts,
)
from repostnet.llm.corpus import sanitize_column

_SLOT_TYPE = np.dtype(">u2")
# Outside the Unicode range, so padding cannot collide with a real character.
_PADDING = 0x110000


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of ``n_slots`` 16-bit hashes, each over ``tuple_size`` k-mers of ``k`` characters."""

    k: int = 8
    tuple_size: int = 2
    n_slots: int = 128

    def __post_init__(self):
        if self.k < 2 or self.tuple_size < 1 or self.n_slots < 1:
            raise ValueError(
                "k must be at least 2, and tuple_size and n_slots at least 1"
            )

    def of_text(self, text: str) -> bytes:
        """Compute a text's fingerprint. Both ends are padded, so even an empty text has k-mers."""
        kmers = self._kmer_hashes(text)
        # Pack the hash and position into one integer so that a plain sort keeps them together.
        packed_kmers = np.sort(kmers << 32 | np.arange(len(kmers), dtype=np.uint64))
        sorted_kmers = packed_kmers >> 32
        occurrence = positions_in_group(
            np.diff(run_starts(sorted_kmers), append=len(kmers))
        ).view(np.uint64)
        ranks = mix64(sorted_kmers << 32 | occurrence) >> 32
        hash_ring = np.sort(ranks << 32 | packed_kmers & 0xFFFFFFFF)

        slot_starts = np.arange(self.n_slots, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // self.n_slots
        )
        ring_indices = np.searchsorted(hash_ring, slot_starts)[:, None] + np.arange(
            self.tuple_size
        )
        positions = np.sort(
            hash_ring.take(ring_indices, mode="wrap") & 0xFFFFFFFF, axis=1
        )
        slot_hashes = slot_starts
        for selected_kmers in kmers[positions].T:
            slot_hashes = mix64(slot_hashes * GOLDEN_RATIO_64 + selected_kmers)
        return slot_hashes.astype(_SLOT_TYPE).tobytes()

    def _kmer_hashes(self, text: str) -> np.ndarray:
        n_kmers = len(text) + self.k - 1
        padded = np.full(n_kmers + self.k - 1, _PADDING, np.uint64)
        padded[self.k - 1 : n_kmers] = code_points(text)
        hashes = padded[:n_kmers].copy()
        for shift in range(1, self.k):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[shift : shift + n_kmers]
        return mix64(hashes) >> 32

    def of_column(self, column: str) -> Column:
        """Compute binary fingerprints for a text column, treating nulls as empty strings."""

        @arrow_udf("binary")
        def order_minhash(texts: pa.Array) -> pa.Array:
            return pa.array([self.of_text(text.as_py()) for text in texts], pa.binary())

        return order_minhash(sanitize_column(column))

    def likeness(self, a: Column | str, b: Column | str) -> Column:
        """Return the fraction of matching slots in two fingerprints (1 for identical texts)."""
        width = _SLOT_TYPE.itemsize
        starts = sequence(lit(1), lit(self.n_slots * width), lit(width))
        matching_slots = F.filter(
            starts,
            lambda start: substring(a, start, width) == substring(b, start, width),
        )
        return size(matching_slots) / self.n_slots


def fingerprint_documents(
    documents: DataFrame, sketch: OrderMinHash | None = None
) -> DataFrame:
    """Return (doc_id, fingerprint) per row without a shuffle, keeping duplicates and null IDs."""
    fingerprint = (sketch or OrderMinHash()).of_column("text")
    return documents.select("doc_id", fingerprint.alias("fingerprint"))
