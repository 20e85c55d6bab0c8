"""Predefined queries that run the operators over a corpus. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from repostnet.llm.corpus import read_table, tokenizer_file
from repostnet.llm.decontamination import find_leaks
from repostnet.llm.extraction import extract_main_text
from repostnet.llm.language_id import identify_languages, train_text_model
from repostnet.llm.pieces import encode_documents
from repostnet.llm.pii import find_personal_data
from repostnet.llm.pii_labelers import KINDS
from repostnet.llm.quality import score_quality, trusted_documents
from repostnet.llm.simhash import near_duplicate_groups
from repostnet.llm.token_store import describe_token_store, write_token_store
from repostnet.scratch import scratch_path

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2


def packed_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids and summarise each from the written files.

    Returns (doc_id, start, n_tokens, ids_crc32): the start offset, the token count including the
    end-of-document token, and the CRC-32 of the ids as little-endian 32-bit integers.
    """
    documents = read_table(spark, data_dir, "documents")
    store_dir = scratch_path(spark, "tokens")
    write_token_store(
        documents, tokenizer_file(BYTE_PAIR_VOCABULARY), store_dir, END_OF_DOCUMENT_ID
    )
    return describe_token_store(spark, store_dir)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group: (doc_id, fingerprint, component_id, group_size)."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (doc_id, item_id, cosine, lcs_share, has_answer) per benchmark item in a document."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_leaks(documents, benchmark).drop("text_hash")


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the n-best SentencePiece encodings as (doc_id, ids, segmentations, decodes_back)."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL)
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (doc_id, lang, n_words, perplexity, threshold, keep), training on texts labelled good."""
    documents = read_table(spark, data_dir, "documents")
    trusted = trusted_documents(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, trusted).drop("text_hash")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as (page_id, url, text, n_chars, path, by_consensus)."""
    n_chars = length("text").cast("bigint").alias("n_chars")
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's language and supporting evidence, using a model trained on documents."""
    model = train_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: base span counts by kind, the base spans' SHA-256, and all ``spans``.

    Spans are serialised as comma-separated kind:start:end entries, ordered by kind and then start.
    """
    documents = read_table(spark, data_dir, "documents")
    kind_order = array_position(lit(list(KINDS)), col("kind"))
    span = struct(kind_order, "start", "end", "kind", "is_base")
    spans_by_doc = (
        find_personal_data(documents)
        .groupBy("doc_id")
        .agg(collect_list(span).alias("found"))
    )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    all_spans = coalesce(sort_array("found"), array())
    base_spans = F.filter(all_spans, lambda s: s["is_base"])
    return (
        documents.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *map(count_base_spans, ("email", "ip", "card", "phone")),
            sha2(format_spans(base_spans), 256).alias("base_sha256"),
            format_spans(all_spans).alias("spans"),
        )
    )
