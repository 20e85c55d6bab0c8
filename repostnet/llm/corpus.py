"""Text corpus table schemas and helpers for joining results back to documents."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

from repostnet.scratch import create_snapshot
from repostnet.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
# This many ids or row keys take about 64 MB as a hash table.
MAX_BROADCAST_KEYS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def sanitize_column(column: str) -> Column:
    """Apply ``sanitize_text`` to a column, preserving its name."""
    return sanitize_text(col(column)).alias(column)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to BIGINT."""
    return col("doc_id").cast("bigint").alias("doc_id")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select (doc_id, text), with the text sanitized so it is never null."""
    return documents.select(doc_id(), sanitize_column("text"))


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return xxhash64(sanitize_column("text")).alias("text_hash")


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str
) -> DataFrame:
    """Join documents to their results on ``doc_id`` (null-safe) and ``text_hash``."""
    document_hash = xxhash64(sanitize_text(documents["text"]))
    same_id = documents["doc_id"].eqNullSafe(results["doc_id"])
    return documents.join(
        results, (document_hash == results["text_hash"]) & same_id, how
    )


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize a narrow key table, adding a broadcast hint if its row count allows.

    A broadcast join avoids shuffling the document texts. Larger tables use a shuffle join.
    """
    snapshot = create_snapshot(keys)
    return (
        broadcast(snapshot.frame)
        if snapshot.n_rows <= MAX_BROADCAST_KEYS
        else snapshot.frame
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents against ``exclusions`` on ``doc_id`` and ``text_hash``."""
    return join_document_results(
        documents, materialize_keys(exclusions.select("doc_id", "text_hash")), "anti"
    )
