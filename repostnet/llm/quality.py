"""Filter low-quality documents by perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    exp,
    lit,
    log,
    percentile,
    pmod,
    sqrt,
    struct,
    when,
)

from repostnet.graph.iteration import union_all
from repostnet.llm.corpus import doc_id, materialize_keys, text_hash, exclude_documents
from repostnet.llm.kneser_ney import train_kneser_ney
from repostnet.operators.skew import join_lookup
from repostnet.scratch import materialize, create_snapshot

QUANTILE = 0.95
TOLERANCE = 2.0
HELD_OUT_ONE_IN = 8
# Minimum held-out texts to calibrate a language from one fold, and overall to set any threshold.
MIN_HELD_OUT, MIN_HELD_OUT_OVERALL = 20, 5
# Two standard deviations of the mean log loss over n words are about this many nats / sqrt(n).
_SAMPLING_NOISE = 9.0


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have quality 1 in ``labels`` and are not flagged as toxic."""
    trusted_labels = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return documents.join(
        materialize_keys(trusted_labels.select("doc_id")), "doc_id", "semi"
    )


def _fold() -> Column:
    return pmod(text_hash(), HELD_OUT_ONE_IN)


def _perplexity_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Return (language, level, n_texts) with the log-perplexity quantile over distinct texts."""
    # Round to 0.01 nat to keep each language's percentile histogram small.
    quantile_col = percentile(F.round(log("perplexity"), 2), quantile).alias("level")
    deduplicated = scores.filter("n_words > 0").dropDuplicates(["lang", "text_hash"])
    by_language = deduplicated.groupBy(struct("lang").alias("language"))
    return materialize(by_language.agg(quantile_col, count("*").alias("n_texts")))


def _out_of_fold_quantiles(
    trusted: DataFrame, first_fold_scores: DataFrame, quantile: float
) -> DataFrame:
    """Compute ``_perplexity_quantiles`` on fold 0, or all folds for languages with too few texts."""
    quantiles = _perplexity_quantiles(first_fold_scores, quantile)
    calibrated_languages = materialize_keys(
        quantiles.filter(col("n_texts") >= MIN_HELD_OUT).select("language")
    )
    other_folds = trusted.filter(_fold() != 0).select(text_hash(), "lang", "text")
    low_resource_texts = other_folds.join(
        calibrated_languages, struct("lang") == col("language"), "anti"
    )
    snapshot = create_snapshot(low_resource_texts, folds=collect_set(_fold()))
    if not snapshot.n_rows:
        return quantiles
    scores = [first_fold_scores.select("text_hash", "lang", "n_words", "perplexity")]
    for fold in sorted(snapshot.figures["folds"]):
        model = train_kneser_ney(trusted.filter(_fold() != fold))
        scores.append(model.score(snapshot.frame.filter(_fold() == fold)))
    return _perplexity_quantiles(union_all(scores), quantile)


def score_quality(
    documents: DataFrame,
    trusted: DataFrame,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return (doc_id, text_hash, lang, n_words, perplexity, threshold, keep) for every row.

    Both inputs need ``text`` and ``lang``. A Kneser-Ney model is trained on the trusted texts, with
    one in ``HELD_OUT_ONE_IN`` held out to measure the perplexity of unseen high-quality text. Each
    language's threshold is the ``quantile`` of its held-out perplexities times ``tolerance``. The
    threshold is raised for short texts, whose perplexity has higher variance.

    If a language has too few held-out texts, all of its trusted texts are scored out of fold, so
    every language with trusted text gets its own quantile. A language with no trusted text cannot
    be calibrated, so its threshold is null and its documents are kept; only a null language falls
    back to the most lenient threshold instead. With fewer than ``MIN_HELD_OUT_OVERALL`` trusted
    texts in total, there is too little training data and every threshold is null. Texts without
    words are always rejected.
    """
    is_held_out = _fold() == 0
    model = train_kneser_ney(trusted.filter(~is_held_out))
    candidates = documents.select(doc_id(), text_hash(), "lang", "text")
    held_out = trusted.filter(is_held_out).select(text_hash(), "lang", "text")
    combined = candidates.withColumn("is_held_out", lit(False)).unionByName(
        held_out.withColumn("is_held_out", lit(True)), allowMissingColumns=True
    )
    scores = materialize(model.score(combined)).withColumn("language", struct("lang"))

    quantiles = _out_of_fold_quantiles(trusted, scores.filter("is_held_out"), quantile)
    has_enough_texts = F.sum("n_texts") >= MIN_HELD_OUT_OVERALL
    (max_quantile,) = quantiles.agg(when(has_enough_texts, F.max("level"))).first()
    language_quantile = when(lit(max_quantile is not None), col("level"))
    fallback_quantile = when(col("lang").isNull(), lit(max_quantile))

    noise_margin = _SAMPLING_NOISE / sqrt(col("n_words") + 1)
    threshold = tolerance * exp(
        coalesce(language_quantile, fallback_quantile) + noise_margin
    )
    within_threshold = coalesce(col("perplexity") <= threshold, lit(True))
    filter_cols = {
        "threshold": threshold,
        "keep": within_threshold & (col("n_words") > 0),
    }
    joined = join_lookup(
        scores.filter("NOT is_held_out"), quantiles, "language", "left"
    )
    columns = ["doc_id", "text_hash", "lang", "n_words", "perplexity", *filter_cols]
    return joined.withColumns(filter_cols).select(columns)


def drop_low_quality(documents: DataFrame, trusted: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents rejected by ``score_quality``, forwarding ``kwargs`` to it."""
    return exclude_documents(
        documents, score_quality(documents, trusted, **kwargs).filter("NOT keep")
    )
