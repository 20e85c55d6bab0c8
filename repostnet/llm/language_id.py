"""Language identification for web pages from their text, declared language and host.

    P(language | page)  ∝  P(text | language) · P(declared | language) · P(language | host)

The first factor is a character n-gram model. The other two are estimated from the crawl itself by
summing the text-only predictions as soft votes. The host prior is smoothed hierarchically: towards
the rest of its domain, then the rest of its domain suffix, then the whole crawl and the suffix's
country. A page is excluded from its own prior (leave-one-out). As a result, a long text overrides
an incorrect declaration, and a page with few words falls back to the language of its site.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from repostnet.llm.addresses import domain_of, host_of, suffix_of
from repostnet.llm.arrays import WorkerSingleton, code_points, slice_batches
from repostnet.llm.corpus import evaluate_once, sanitize_column
from repostnet.llm.markup import Page
from repostnet.operators.skew import join_lookup, with_group_aggregates
from repostnet.scratch import materialize

MAX_LANGUAGES = 256
NGRAM_ORDER = 3
# Overlapping n-grams are correlated, so their log likelihoods are scaled down by this factor.
TEXT_WEIGHT = 0.2
# Pseudo-count, in pages, given to the parent level when smoothing a prior.
SMOOTHING = 4.0
# Prior probability that a declared language is correct, and likewise for a country suffix.
DECLARATION_TRUST, COUNTRY_TRUST = 0.9, 0.7
# Country-code suffixes in which each language is dominant.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_BUCKET_BITS = 16
_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight of the pooled n-gram distribution in each language's distribution.
_POOLED_SHARE = 0.01
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_EVIDENCE_TYPE = pa.struct(
    {
        "declared": pa.string(),
        "text_likelihood": _FLOAT_LIST_TYPE,
        "text_vote": _FLOAT_LIST_TYPE,
    }
)


class _NgramHasher:
    """Hash each lowercased n-gram up to ``NGRAM_ORDER`` that contains a letter to a bucket."""

    def __init__(self):
        all_code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letter_or_zero = all_code_points * np.strings.isalpha(
            all_code_points.view("U1")
        )

    def __call__(self, text: str) -> np.ndarray:
        letters = self._letter_or_zero.take(code_points(f" {text.lower()} "))
        hashes = np.zeros(len(letters) + 1, np.uint32)
        buckets = []
        for shift in range(NGRAM_ORDER):
            hashes = (hashes[:-1] + letters[shift:]) * (
                _MULTIPLIER + np.uint32(2 * shift)
            )
            buckets.append(hashes[hashes != 0] >> (32 - _BUCKET_BITS))
        return np.concatenate(buckets)


@dataclass(frozen=True)
class TextModel:
    """Sorted language codes and the log probability of each n-gram bucket per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_text_model(documents: DataFrame) -> TextModel:
    """Train an n-gram model on (text, lang) rows, ignoring rows that lack either value."""
    labelled_df = documents.where(col("lang").isNotNull()).select(
        "lang", sanitize_column("text")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    hasher = WorkerSingleton(documents.sparkSession, _NgramHasher)
    n_buckets = 1 << _BUCKET_BITS

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(int)
        for batch in slice_batches(batches):
            texts_by_language = defaultdict(list)
            for row in batch.to_pylist():
                texts_by_language[row["lang"]].append(row["text"])
            for language, texts in texts_by_language.items():
                counts[language] += np.bincount(
                    hasher.get()(" ".join(texts)), minlength=n_buckets
                )
        for language, bucket_counts in counts.items():
            nonzero = np.flatnonzero(bucket_counts)
            labels = pa.repeat(language, len(nonzero))
            yield pa.record_batch(
                {"lang": labels, "bucket": nonzero, "n": bucket_counts[nonzero]}
            )

    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang STRING, bucket BIGINT, n BIGINT"
    )
    labels, buckets, totals = (
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n")).toArrow().columns
    )
    languages, language_indices = np.unique(labels.to_numpy(), return_inverse=True)
    frequencies = np.zeros((n_buckets, len(languages)))
    frequencies[buckets.to_numpy(), language_indices] = totals.to_numpy()
    frequencies /= frequencies.sum(axis=0)
    pooled = (frequencies.sum(axis=1, keepdims=True) + 1 / n_buckets) / (
        len(languages) + 1
    )
    smoothed = (1 - _POOLED_SHARE) * frequencies + _POOLED_SHARE * pooled
    return TextModel(languages.tolist(), np.log(smoothed).astype(np.float32))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return (page_id, url, lang, probability, text_lang, declared_lang, host_lang) for each row.

    The last three columns are the predictions from each signal alone. If the text, declaration or
    URL is missing, the remaining signals are used; if all three are missing, the page gets the
    crawl's most common language. A declared language unknown to the model is treated as missing.
    Ties are broken alphabetically by language code. A model with no languages predicts null.
    """
    language_codes = lit(model.languages).cast("array<string>")
    declared_index = coalesce(
        array_position(language_codes, col("declared")), lit(0)
    ).cast("int")
    evidence_df = materialize(
        _extract_page_evidence(pages, model).withColumn("claim", declared_index)
    )
    votes_by_declaration = _sum_votes_by_declaration(evidence_df, len(model.languages))
    priors_df = materialize(
        _domain_priors(evidence_df, model.languages, votes_by_declaration.sum(axis=0))
    )

    def argmax_language(weights: str) -> Column:
        return get(
            language_codes,
            (array_position(weights, array_max(weights)) - 1).cast("int"),
        )

    declared_likelihood = _matrix_literal(
        _declaration_likelihoods(votes_by_declaration)
    )[col("claim")]
    joint = _elementwise_product(
        _elementwise_product(col("host_prior"), declared_likelihood),
        col("text_likelihood"),
    )
    return (
        join_lookup(evidence_df, priors_df, "host")
        .withColumn(
            "host_prior", _smooth_votes("in_host", "text_vote", col("domain_prior"))
        )
        .withColumn("posterior", _normalize(joint))
        .select(
            "page_id",
            "url",
            argmax_language("posterior").alias("lang"),
            array_max("posterior").alias("probability"),
            when(array_max("text_vote") > 0, argmax_language("text_vote")).alias(
                "text_lang"
            ),
            col("declared").alias("declared_lang"),
            argmax_language("host_prior").alias("host_lang"),
        )
    )


def _extract_page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return (page_id, url, host, declared, text_likelihood, text_vote) for each page.

    Both arrays have one entry per language. Likelihoods are scaled so that the maximum is 1.
    Votes sum to 1, or to 0 if the page has no text.
    """
    hasher = WorkerSingleton(pages.sparkSession, _NgramHasher)
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_page(source: str) -> tuple:
        page = Page(source)
        buckets, counts = np.unique(
            hasher.get()(page.text(page.choose())), return_counts=True
        )
        log_likelihood = TEXT_WEIGHT * (counts @ broadcast_log_probs.value[buckets])
        likelihood = np.exp(log_likelihood - log_likelihood.max(initial=-np.inf))
        vote = likelihood / likelihood.sum() * (len(buckets) > 0)
        return page.declared_language or None, likelihood, vote

    @arrow_udf(from_arrow_type(_EVIDENCE_TYPE))
    def extract_evidence(sources: pa.Array) -> pa.Array:
        return pa.array(
            [score_page(source.as_py()) for source in sources], _EVIDENCE_TYPE
        )

    evidence_df = pages.select(
        "page_id", "url", extract_evidence(sanitize_column("html")).alias("found")
    )
    return evidence_df.select("page_id", "url", host_of("url").alias("host"), "found.*")


def _sum_votes_by_declaration(evidence_df: DataFrame, n_languages: int) -> np.ndarray:
    """Sum text votes into one row per declared language. Row 0 is for pages that declare none."""
    totals = np.zeros((n_languages + 1, n_languages))
    for declared_index, votes in (
        evidence_df.groupBy("claim")
        .agg(_elementwise_sum("text_vote", n_languages))
        .collect()
    ):
        totals[declared_index] = votes
    return totals


def _declaration_likelihoods(votes_by_declaration: np.ndarray) -> np.ndarray:
    """Estimate P(declared | language), with declarations as rows and languages as columns."""
    n = votes_by_declaration.shape[1]
    declaration_prior = (
        DECLARATION_TRUST * np.eye(n) + np.full((n, n), 1 - DECLARATION_TRUST) / n
    )
    smoothed = votes_by_declaration + SMOOTHING * np.vstack(
        [np.ones(n), declaration_prior]
    )
    return smoothed / smoothed.sum(axis=0)


def _domain_priors(
    evidence_df: DataFrame, languages: list[str], total_votes: np.ndarray
) -> DataFrame:
    """Return (host, in_host, domain_prior): each host's vote totals and a prior excluding them."""
    n, host = len(languages), col("host")
    hosts_df = evidence_df.groupBy("host").agg(
        _elementwise_sum("text_vote", n).alias("in_host")
    )
    hosts_df = materialize(
        hosts_df.withColumns({"domain": domain_of(host), "suffix": suffix_of(host)})
    )
    hosts_df = with_group_aggregates(
        hosts_df, "domain", in_domain=_elementwise_sum("in_host", n)
    )
    hosts_df = with_group_aggregates(
        hosts_df, "suffix", in_suffix=_elementwise_sum("in_host", n)
    )

    crawl_prior = (total_votes + 1) / (total_votes + 1).sum()
    country_priors = np.vstack(
        [crawl_prior, COUNTRY_TRUST * np.eye(n) + (1 - COUNTRY_TRUST) * crawl_prior]
    )
    prior_index = lit(0)
    for index, language in enumerate(languages, start=1):
        if suffixes := COUNTRY_SUFFIXES.get(language):
            prior_index = when(col("suffix").isin(suffixes.split()), index).otherwise(
                prior_index
            )
    suffix_prior = _smooth_votes(
        "in_suffix", "in_domain", _matrix_literal(country_priors)[prior_index]
    )
    domain_prior = _smooth_votes("in_domain", "in_host", suffix_prior)
    return hosts_df.select("host", "in_host", domain_prior.alias("domain_prior"))


def _smooth_votes(total_column: str, excluded_column: str, prior: Column) -> Column:
    """Subtract one member's votes from its group's total, smooth with the prior and normalize."""
    other_votes = zip_with(
        total_column,
        excluded_column,
        lambda total, own: greatest(total - own, lit(0.0)),
    )
    return _normalize(
        zip_with(
            other_votes,
            prior,
            lambda votes, probability: votes + SMOOTHING * probability,
        )
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return evaluate_once(
            sum_expr, lambda total: transform(values, lambda value: value / total)
        )

    return evaluate_once(weights, divide_by_sum)


def _elementwise_product(a: Column, b: Column) -> Column:
    return zip_with(a, b, lambda x, y: x * y)


def _elementwise_sum(column: str, length: int) -> Column:
    return array(*(F.sum(col(column)[i]) for i in range(length))).cast("array<double>")


def _matrix_literal(matrix: np.ndarray) -> Column:
    return from_json(lit(json.dumps(matrix.tolist())), "array<array<double>>")
