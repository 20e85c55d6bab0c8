"""Encode documents into their n-best SentencePiece segmentations and decode them back to text.

A document's lattice splits into independent chunks wherever no piece can span two adjacent bytes,
which includes every word boundary. Its best path concatenates the best path of each chunk. The
n-best paths can deviate from it only in the n - 1 chunks with the smallest cost margins, so the
backward search is limited to those chunks.

Unigram model scores are log probabilities and are used directly. BPE model scores only rank the
merges, so piece probabilities are derived from rank using Zipf's law. The best path is then a
valid encoding, but may differ from the one produced by applying the merges in order.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, concat, reverse, size
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from repostnet.llm.arrays import (
    WorkerSingleton,
    group_offsets,
    slice_batches,
    utf8_bytes,
)
from repostnet.llm.corpus import select_texts
from repostnet.llm.lattice import Lattice
from repostnet.llm.words import WordCache, chunk_texts, concat_lists

N_BEST = 4
SPACE_MARK = "▁"
# Costs are integers so that sums do not depend on the order of addition.
_UNITS_PER_NAT = 1_000_000
_ENCODE_BYTES = 2 << 20
_IDS = pa.list_(pa.int32())
_CHUNK = pa.struct({"ids": _IDS, "cost": pa.int64(), "margin": pa.int64()})
_EDIT = pa.struct({"start": pa.int32(), "end": pa.int32(), "ids": _IDS})
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": _IDS,
        "segmentations": pa.list_(
            pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT)})
        ),
        "decodes_back": pa.bool_(),
    }
)


def log_probabilities(model: SentencePieceProcessor) -> list[float]:
    """Return the log probability of each piece, indexed by id."""
    scores = [model.get_score(piece_id) for piece_id in range(len(model))]
    if not all(score.is_integer() for score in scores):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(model) + 1))
    return [-math.log(rank * harmonic_sum) for rank in range(1, len(model) + 1)]


class PieceCodec:
    """Lossless SentencePiece codec. Requires a model with byte fallback and no normalisation."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self._prefix = model.normalize("a")[:-1].replace(SPACE_MARK, " ")
        pieces, byte_pieces, surfaces = {}, {}, []
        for piece_id, log_probability in enumerate(log_probabilities(model)):
            entry = (piece_id, round(-log_probability * _UNITS_PER_NAT))
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_pieces[surfaces[-1][0]] = entry
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not model.is_unused(piece_id):
                    pieces[piece] = entry
        probe = " Ａ  é\t"
        if len(byte_pieces) < 256 or model.decode(model.encode(probe)) != probe:
            raise ValueError(
                "the model must have byte fallback and leave its input as it is"
            )

        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lattice = Lattice(pieces, [byte_pieces[byte] for byte in range(256)])
        self._memo = WordCache(
            lambda chunks: pa.array(map(self._lattice.best, chunks), _CHUNK)
        )
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in pieces for pair in pairwise(piece.encode())
        }:
            separable[first, second] = False
        self._separable = separable.ravel()

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._separable[np.roll(data, 1).astype(np.uint16) << 8 | data]

    def encode(
        self, texts: pa.Array, n_best: int
    ) -> tuple[pa.ListArray, list[list[dict]]]:
        """Return each text's best token ids and its ``n_best`` segmentations as edits to them."""
        prefix, separator = (pa.scalar(text, texts.type) for text in (self._prefix, ""))
        prefixed = pc.binary_join_element_wise(prefix, texts, separator)
        chunks, offsets = chunk_texts(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), self._may_cut
        )
        ids, costs, margins = self._memo(chunks).flatten()
        id_offsets, costs, margins = (
            ids.offsets.to_numpy(),
            costs.to_numpy(),
            margins.to_numpy(),
        )

        def iter_segmentations(start: int, end: int) -> Iterator[dict]:
            search_indices = (
                start + _smallest(margins[start:end], n_best - 1)
            ).tolist()
            fixed_cost = int(costs[start:end].sum() - costs[search_indices].sum())
            path_iter = self._lattice.paths([chunks[i].as_py() for i in search_indices])
            paths = list(islice(path_iter, n_best))
            spans = [
                (id_offsets[i : i + 2] - id_offsets[start]).tolist()
                for i in search_indices
            ]
            for cost, ids_by_chunk in paths:
                aligned = zip(spans, ids_by_chunk, paths[0][1])
                edits = [
                    (*span, new_ids)
                    for span, new_ids, best_ids in aligned
                    if new_ids != best_ids
                ]
                yield {"score": -(fixed_cost + cost) / _UNITS_PER_NAT, "edits": edits}

        segmentations = [
            list(iter_segmentations(*bounds)) for bounds in pairwise(offsets.tolist())
        ]
        return concat_lists(ids, offsets), segmentations

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, byte_offsets = utf8_bytes(
            self._surfaces.take(ids.flatten()).fill_null(b"")
        )
        bounds = pairwise(
            byte_offsets[group_offsets(ids.value_lengths().fill_null(0))].tolist()
        )
        decoded = (str(data[start:end], "utf-8", "replace") for start, end in bounds)
        return [text.removeprefix(self._prefix) for text in decoded]


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the ``n`` smallest values, breaking ties by lowest index."""
    threshold = np.partition(values, n)[n] if n < len(values) else values.max(initial=0)
    candidates = np.flatnonzero(values <= threshold)
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:n]])


def _codec(df: DataFrame, model_path: str) -> WorkerSingleton:
    return WorkerSingleton(df.sparkSession, PieceCodec, Path(model_path).read_bytes())


def encode_documents(
    documents: DataFrame, model_path: str, n_best: int = N_BEST
) -> DataFrame:
    """Encode every row as (doc_id, ids, segmentations, decodes_back) without a shuffle.

    ``ids`` is the best segmentation of the full text. ``segmentations`` holds up to ``n_best`` top
    segmentations, each with its log probability ``score``. They differ in only a few pieces, so
    each is stored as ``edits`` that replace the range [``start``, ``end``) of ``ids``; use
    ``apply_edits`` to reconstruct one. Ties are broken deterministically. A null or empty text has
    a single empty segmentation. ``decodes_back`` is true if ``ids`` decodes to the original text.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    codec = _codec(documents, model_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _ENCODE_BYTES):
            ids, segmentations = codec.get().encode(batch["text"], n_best)
            round_trips = pc.equal(
                pa.array(codec.get().decode(ids), pa.string()), batch["text"]
            )
            yield pa.record_batch(
                [batch["doc_id"], ids, segmentations, round_trips], _ENCODED_SCHEMA
            )

    return select_texts(documents).mapInArrow(
        encode_batches, from_arrow_schema(_ENCODED_SCHEMA)
    )


def apply_edits(ids: Column | str, edits: Column | str) -> Column:
    """Reconstruct a segmentation's token ids by applying ``edits`` to the best ``ids``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["end"] + 1, size(acc))
        return concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(reverse(edits), ids, apply_edit)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode (doc_id, ids) to (doc_id, text). Null ids give empty text; out-of-range ids raise."""
    codec = _codec(encoded, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(codec.get().decode(ids), pa.string())

    return encoded.select("doc_id", decode("ids").alias("text"))
