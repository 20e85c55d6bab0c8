"""Store a tokenised corpus as bit-packed shards in document order, plus a manifest.

``shards/`` contains files in the ``token_shards`` format. ``manifest`` is a Parquet table with one
row (file, start, n_ids, n_docs, first_doc_id, last_doc_id) per shard, where ``start`` is the
shard's global token offset.

Each task attempt writes to unique file names, and Spark commits the manifest rows of only one
attempt per task. A lost executor can therefore leave orphaned files, but the manifest never lists a
partial or duplicate shard. Any file system accessible to both Spark and PyArrow is supported.
"""

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from repostnet.graph.kernels import bounded_tables
from repostnet.llm.arrays import WorkerSingleton, run_starts, slice_batches
from repostnet.llm.byte_pairs import TextEncoder
from repostnet.llm.corpus import select_texts
from repostnet.llm.token_shards import ShardReader, bits_needed, write_shard
from repostnet.scratch import materialize
from repostnet.session import MAX_PARTITIONS
from repostnet.sources import files
from repostnet.sources.sinks import write_table

IDS_PER_SHARD = 1 << 22
_ENCODE_BATCH_BYTES = 2 << 20
_READ_BATCH_IDS = 1 << 20
_SHARD_METADATA_SCHEMA = (
    "task BIGINT, number BIGINT, file STRING, n_ids BIGINT, n_docs BIGINT, "
    "first_doc_id BIGINT, last_doc_id BIGINT"
)


def write_token_store(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    eos_id: int,
    shard_ids: int = IDS_PER_SHARD,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and write the token IDs in ascending ``doc_id`` order.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. A null or empty text is stored as just
    the EOS token, and duplicate rows are preserved. Null document IDs sort first, and ties are
    broken by a hash of the text. Raises ``FileExistsError`` if ``folder`` already contains a store.
    Returns the manifest, which is empty for empty input.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder!r} already holds a token store")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bits = bits_needed(max(TextEncoder(tokenizer_json).n_ids, eos_id + 1))
    encoder = WorkerSingleton(spark, TextEncoder, tokenizer_json)
    shards_uri = _shard_uri(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = pyarrow.fs.FileSystem.from_uri(shards_uri)
        file_system.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        sliced_batches = slice_batches(batches, min(_ENCODE_BATCH_BYTES, shard_ids))
        encoded = (_encode(batch, encoder.get(), eos_id) for batch in sliced_batches)
        for index, shard in enumerate(bounded_tables(encoded, 4 * shard_ids)):
            doc_ids, ids = (column.combine_chunks() for column in shard.columns)
            name = f"{partition_id:06d}-{index:04d}-{attempt_id}.tokens"
            with file_system.open_output_stream(f"{path}/{name}") as sink:
                write_shard(
                    sink, doc_ids, np.diff(ids.offsets), ids.flatten().to_numpy(), bits
                )
            row = {
                "task": partition_id,
                "number": index,
                "file": name,
                "n_ids": len(ids.flatten()),
            }
            metadata = {
                key: [value] for key, value in {**row, "n_docs": len(shard)}.items()
            }
            yield pa.record_batch(
                {**metadata, "first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
            )

    sorted_docs = select_texts(documents).orderBy("doc_id", xxhash64("text"))
    shards = materialize(
        sorted_docs.mapInArrow(write_partition, _SHARD_METADATA_SCHEMA)
    )
    # This unpartitioned window is the only sequential step, and it has just one row per shard.
    start = F.sum("n_ids").over(Window.orderBy("task", "number")) - col("n_ids")
    manifest = shards.select(
        "file", start.alias("start"), "n_ids", "n_docs", "first_doc_id", "last_doc_id"
    )
    return write_table(manifest, f"{folder}/manifest")


def _encode(
    documents: pa.RecordBatch, encoder: TextEncoder, eos_id: int
) -> pa.RecordBatch:
    ids = encoder(documents["text"])
    offsets = ids.offsets.to_numpy()
    with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_id)
    id_lists = pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), with_eos
    )
    return pa.record_batch({"doc_id": documents["doc_id"], "ids": id_lists})


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, ids) per document, where ``start`` is its global token offset."""
    return _scan(spark, folder, lambda batch: batch, "ids ARRAY<INT>")


def describe_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32) per document, for comparing stores.

    This unpacks all token IDs. The checksum covers their little-endian 32-bit representation.
    """

    def describe_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = batch["ids"].offsets.to_numpy().astype(np.int64)
        checksums = map(
            zlib.crc32, np.split(batch["ids"].values.to_numpy(), offsets[1:-1])
        )
        summary = batch.drop_columns("ids").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )
        return summary.append_column("ids_crc32", pa.array(checksums, pa.int64()))

    return _scan(spark, folder, describe_batch, "n_tokens BIGINT, ids_crc32 BIGINT")


def _scan(
    spark: SparkSession,
    folder: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    columns: str,
) -> DataFrame:
    shards_uri = _shard_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = pyarrow.fs.FileSystem.from_uri(shards_uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as source:
                yield from map(
                    transform,
                    _iter_document_batches(ShardReader(source), entry["start"]),
                )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    n_partitions = min(max(1, manifest.count()), MAX_PARTITIONS)
    schema = f"doc_id BIGINT, start BIGINT, {columns}"
    return manifest.repartition(n_partitions).mapInArrow(read_partition, schema)


def _iter_document_batches(
    shard: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    batch_starts = run_starts(shard.offsets[:-1] // _READ_BATCH_IDS)
    for start, end in pairwise([*batch_starts, len(shard.doc_ids)]):
        offsets = shard.offsets[start : end + 1]
        ids = shard.read(offsets[0], offsets[-1]).view(np.int32)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:end],
                "start": shard_start + offsets[:-1],
                "ids": pa.ListArray.from_arrays(
                    (offsets - offsets[0]).astype(np.int32), ids
                ),
            }
        )


def _shard_uri(spark: SparkSession, folder: str) -> str:
    """Return the shard directory as a PyArrow-compatible URI."""
    qualified_path = files.resolve_path(spark, f"{folder}/shards")[1].toString()
    return quote(qualified_path, safe="/:@").replace("s3a://", "s3://", 1)
