"""Binary shard format that bit-packs token IDs at the minimum width for the vocabulary.

All numbers are little-endian. A shard contains the following sections, in order:

header
    ``HEADER_DTYPE``: magic bytes, bits per ID, IDs per block, document count and token count.
documents
    One ``DOCUMENT_DTYPE`` per document: its ID, an ID validity flag and its first token's offset.
blocks
    One ``BLOCK`` per block: the file offset, size in bytes and CRC-32 of its data.
data
    The token IDs of each block, least significant bit first, padded to a multiple of eight IDs.

Any range of IDs can be read with one seek and unpacked with a few vectorised operations. This
module does not require a Spark session, so it can be used directly in a training loop.
"""

import zlib

import numpy as np
import pyarrow as pa

from repostnet.llm.arrays import group_offsets

MAGIC = b"TOKPACK1"
BLOCK_IDS = 4096
HEADER_DTYPE = np.dtype(
    [
        ("magic", "S8"),
        ("bits", "<u4"),
        ("block_ids", "<u4"),
        ("n_docs", "<i8"),
        ("n_ids", "<i8"),
    ]
)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("start", "<i8")])
BLOCK = np.dtype([("offset", "<i8"), ("size", "<u4"), ("crc32", "<u4")])


def bits_needed(vocab_size: int) -> int:
    """Return the minimum bit width that can represent every ID below ``vocab_size``."""
    return max(1, (vocab_size - 1).bit_length())


def _layout(bits: int) -> list[tuple[int, int, int]]:
    """Return the (slot, byte, shift) tuples that map eight IDs onto ``bits`` bytes.

    ``shift`` is the bit offset of the byte relative to the start of the ID in that slot.
    """
    if not 1 <= bits <= 32:
        raise ValueError(f"an id takes 1 to 32 bits, not {bits}")
    return [
        (slot, byte, 8 * byte - slot * bits)
        for slot in range(8)
        for byte in range(slot * bits // 8, ((slot + 1) * bits + 7) // 8)
    ]


def pack_ids(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack token IDs into a byte array using ``bits`` bits per ID."""
    if len(ids) and (int(ids.max()) >> bits or ids.min() < 0):
        raise ValueError(f"an id does not fit into {bits} bits")
    groups = np.pad(ids.astype(np.uint32, copy=False), (0, -len(ids) % 8)).reshape(
        -1, 8
    )
    packed = np.zeros((len(groups), bits), np.uint8)
    for slot, byte, shift in _layout(bits):
        part = groups[:, slot] >> shift if shift >= 0 else groups[:, slot] << -shift
        packed[:, byte] |= part.astype(np.uint8)
    return packed.ravel()


def unpack_ids(data: bytes, bits: int) -> np.ndarray:
    """Unpack token IDs from bytes, including the zero padding in the last group of eight."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    groups = np.zeros((len(packed), 8), "<u4")
    for slot, byte, shift in _layout(bits):
        part = packed[:, byte].astype(np.uint32)
        groups[:, slot] |= part << shift if shift >= 0 else part >> -shift
    groups &= (1 << bits) - 1
    return groups.ravel()


# Packing makes many passes over the IDs, so process them in chunks that fit in the CPU cache.
_IDS_PER_CHUNK = 1 << 16


def write_shard(
    sink: pa.NativeFile,
    doc_ids: pa.Array,
    n_tokens: np.ndarray,
    ids: np.ndarray,
    bits: int,
) -> None:
    """Write a shard from concatenated token ``ids`` and per-document lengths ``n_tokens``."""
    chunk_starts = range(0, len(ids), _IDS_PER_CHUNK)
    data = b"".join(
        pack_ids(ids[start : start + _IDS_PER_CHUNK], bits) for start in chunk_starts
    )
    header = np.array([(MAGIC, bits, BLOCK_IDS, len(doc_ids), len(ids))], HEADER_DTYPE)
    documents = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0)
    documents["has_id"] = doc_ids.is_valid()
    documents["start"] = group_offsets(n_tokens)[:-1]

    block_bytes = BLOCK_IDS * bits // 8
    block_starts = range(0, len(data), block_bytes)
    data_offset = header.nbytes + documents.nbytes + len(block_starts) * BLOCK.itemsize
    payloads = ((start, data[start : start + block_bytes]) for start in block_starts)
    blocks = [
        (data_offset + start, len(block), zlib.crc32(block))
        for start, block in payloads
    ]
    for section in (
        header.tobytes(),
        documents.tobytes(),
        np.array(blocks, BLOCK).tobytes(),
        data,
    ):
        sink.write(section)


class ShardReader:
    """Random-access shard reader that keeps only the document and block indexes in memory."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        magic, self.bits, self._block_ids, n_docs, self.n_ids = self._table(
            HEADER_DTYPE, 1, 0
        )[0].item()
        if magic != MAGIC:
            raise ValueError("not a token shard")
        documents = self._table(DOCUMENT_DTYPE, n_docs, HEADER_DTYPE.itemsize)
        n_blocks = -(-self.n_ids // self._block_ids)
        self._blocks = self._table(
            BLOCK, n_blocks, HEADER_DTYPE.itemsize + documents.nbytes
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.offsets = np.append(documents["start"], self.n_ids)

    def _table(self, dtype: np.dtype, n_rows: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(n_rows * dtype.itemsize, offset), dtype, n_rows
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs in ``[start, end)``. Raise ``ValueError`` on a checksum mismatch."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(f"no ids {start}:{end} in a shard of {self.n_ids}")
        if start == end:
            return np.zeros(0, "<u4")
        first_block = start // self._block_ids
        blocks = self._blocks[first_block : (end - 1) // self._block_ids + 1]
        base_offset = int(blocks["offset"][0])
        data = memoryview(self._source.read_at(int(blocks["size"].sum()), base_offset))
        for offset, size, crc32 in blocks.tolist():
            if (
                zlib.crc32(data[offset - base_offset : offset - base_offset + size])
                != crc32
            ):
                raise ValueError(f"the block at byte {offset} is damaged")
        step = _IDS_PER_CHUNK * self.bits // 8
        chunks = [
            unpack_ids(data[i : i + step], self.bits) for i in range(0, len(data), step)
        ]
        token_offset = first_block * self._block_ids
        return np.concatenate(chunks)[start - token_offset : end - token_offset]

    def document(self, index: int) -> np.ndarray:
        """Read the token IDs of the document at the given zero-based index in the shard."""
        return self.read(self.offsets[index], self.offsets[index + 1])
