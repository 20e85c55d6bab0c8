"""Test the sharded Kneser-Ney model against a reference implementation and held-out labels."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, when

from repostnet.llm import kneser_ney, packets, quality
from repostnet.llm.corpus import read_table, text_hash
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


class ReferenceNgramModel:
    """In-memory modified Kneser-Ney model (Chen and Goodman) for lowercase, space-separated text.

    Special tokens: "?" is an unknown word, "!" replaces the third and later consecutive
    occurrences of a word, and "|" marks the start or end of a text.
    """

    def __init__(self, texts):
        self.counts = Counter(word for text in texts for word in text.split())
        self.words = {"?", "!", "|"} | {
            word for word, n in self.counts.items() if n > 1
        }
        ngram_counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for context_length in (2, 1, 0):
            for (*context, word), count in ngram_counts.items():
                self.followers[tuple(context)][word] = count
            n = Counter(ngram_counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[context_length] = [
                0,
                *(c - (c + 1) * y * n[c + 1] / n[c] for c in (1, 2, 3)),
            ]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def trigrams(self, text):
        words = text.split()
        tokens = [word if self.counts[word] > 1 else "?" for word in words]
        for i in range(2, len(words)):
            if words[i - 2] == words[i - 1] == words[i]:
                tokens[i] = "!"
        padded = ["|", "|", *tokens, "|"]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word) if context else 1 / len(self.words)
        )
        if not (follower_counts := self.followers.get(context)):
            return lower_order_prob
        discounts = {
            follower: self.discounts[len(context)][min(n, 3)]
            for follower, n in follower_counts.items()
        }
        discounted_count = follower_counts.get(word, 0) - discounts.get(word, 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            follower_counts.values()
        )

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        neg_log_likelihood = -sum(
            math.log(self.probability(ngram[:2], ngram[2])) for ngram in ngrams
        )
        n_unknown = sum(ngram[2] in ("?", "!") for ngram in ngrams)
        return math.exp(
            (neg_log_likelihood + n_unknown * math.log(len(self.counts))) / len(ngrams)
        )


def inject_frequent_word(text):
    return " ".join(
        "the" if i % 3 == 0 else word for i, word in enumerate(text.split())
    )


TRAINING_TEXTS = [
    inject_frequent_word(generate_text(seed, 40 + seed)) for seed in range(120)
] + [""]


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceNgramModel(TRAINING_TEXTS)
    for context in [("|", "|"), ("?", "the"), ("never", "seen")]:
        assert sum(
            reference.probability(context, word) for word in reference.words
        ) == pytest.approx(1)


def test_sharded_perplexities_match_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_TASK", 150)
    monkeypatch.setattr(kneser_ney, "_BLOCK_BYTES", 4000)
    model = kneser_ney.train_kneser_ney(make_documents_df(spark, TRAINING_TEXTS))
    assert model.trigrams.totals.max() < 0.25 * model.trigrams.totals.sum()

    unseen_texts = [
        inject_frequent_word(generate_text(seed, 200)) for seed in range(500, 505)
    ]
    texts = [
        *TRAINING_TEXTS[:3],
        *unseen_texts,
        unseen_texts[0],
        "",
        None,
        "the the the the",
        "wholly new words",
    ]
    reference = ReferenceNgramModel(TRAINING_TEXTS)
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, texts).select("doc_id", "text"))
    ) == [
        (doc_id, len(text.split()), pytest.approx(reference.perplexity(text), rel=1e-4))
        for doc_id, text in enumerate(text or "" for text in texts)
    ]


def test_batched_scoring_matches_single_pass_and_cleans_up_shuffle_files(
    spark, monkeypatch
):
    model = kneser_ney.train_kneser_ney(make_documents_df(spark, TRAINING_TEXTS))
    documents_df = make_documents_df(
        spark, [generate_text(seed, 500) for seed in range(200)]
    ).select("doc_id", "text")
    expected = collect_sorted_rows(model.score(documents_df))
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    monkeypatch.setattr(kneser_ney, "MAX_BYTES_AT_ONCE", 0)
    files_before = list_shuffle_files()
    assert collect_sorted_rows(model.score(documents_df)) == expected
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < 50_000
    )


def test_large_vocabulary_includes_every_repeated_word(spark):
    vocab_texts = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    training_texts = [*TRAINING_TEXTS, *vocab_texts, *vocab_texts]
    texts = [
        *vocab_texts[::50],
        TRAINING_TEXTS[0],
        " ".join(f"never{n}" for n in range(100)),
    ]
    model = kneser_ney.train_kneser_ney(make_documents_df(spark, training_texts))
    reference = ReferenceNgramModel(training_texts)
    assert len(model.unigrams) == len(reference.words) > 70_000
    scores = collect_sorted_rows(
        model.score(make_documents_df(spark, texts).select("doc_id", "text"))
    )
    expected = [pytest.approx(reference.perplexity(text), rel=1e-4) for text in texts]
    assert [perplexity for *_, perplexity in scores] == expected


def test_packet_trigram_keys_do_not_collide_with_billion_word_vocabulary():
    middle, first, last = np.random.default_rng(0).choice(
        [0, 1, 65_536, 10**9 - 1], (3, 500)
    )
    keys = np.stack([middle * 10**9 + first, last])
    routed_packets = [
        packet
        for key_batch in np.hsplit(keys, 2)
        for packet in packets.route(
            *packets.count(key_batch), np.array([10**9, 10**17])
        )
    ]
    distinct_keys, counts = packets.sum_by_key(map(packets.unpack, routed_packets))
    assert list(zip(zip(*distinct_keys), counts)) == sorted(Counter(zip(*keys)).items())


def test_hot_key_only_in_scoring_data_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_BLOCK_BYTES", 4000)
    model = kneser_ney.train_kneser_ney(make_documents_df(spark, TRAINING_TEXTS))
    assert model.tasks_per_shard(make_documents_df(spark, TRAINING_TEXTS)).max() <= 2
    assert model.tasks_per_shard(make_documents_df(spark, [])).max() == 1

    texts = [*TRAINING_TEXTS[:20], *["spam " * 300] * 20]
    skewed_df = make_documents_df(spark, texts).select("doc_id", "text")
    reference = ReferenceNgramModel(TRAINING_TEXTS)
    assert model.tasks_per_shard(skewed_df).max() >= 6
    expected = [pytest.approx(reference.perplexity(text), rel=1e-4) for text in texts]
    assert [
        perplexity for *_, perplexity in collect_sorted_rows(model.score(skewed_df))
    ] == expected


def test_quality_predictions_match_held_out_labels(spark, crawl):
    documents_df, labels_df = (
        read_table(spark, crawl, table) for table in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    trusted_df = quality.trusted_documents(documents_df, labels_df.filter(~is_held_out))
    scored_df = quality.score_quality(documents_df, trusted_df).join(
        labels_df, "doc_id"
    )
    eval_df = scored_df.filter(is_held_out | (col("quality") == 0))
    (_, low_quality_keep_rate), (_, high_quality_keep_rate) = collect_sorted_rows(
        eval_df.groupBy("quality").agg(expr("avg(int(keep))"))
    )
    assert high_quality_keep_rate >= 0.98
    assert low_quality_keep_rate <= 0.2


def test_thresholds_are_computed_per_language(spark, monkeypatch):
    monkeypatch.setattr(quality, "MIN_HELD_OUT", 5)
    varied_texts = [generate_text(seed, 150) for seed in range(100)]
    repetitive_texts = ["one two three four " * (30 + n) for n in range(100)]
    lang_col = when(col("doc_id") < 100, "xx").when(
        col("doc_id") > 500, "never trusted"
    )
    trusted_df = make_documents_df(spark, varied_texts + repetitive_texts).withColumn(
        "lang", lang_col
    )
    unseen_text = generate_text(777, 150)
    high_quality_rows = [
        (0, unseen_text),
        (0, unseen_text),
        (101, repetitive_texts[0]),
        (None, repetitive_texts[1]),
        (999, "совсем другой язык"),
    ]
    low_quality_rows = [
        (1, "### !!! " * 50),
        (2, None),
        (3, "babeba " * 99),
        (100, unseen_text),
    ]
    ids, texts = zip(*high_quality_rows, *low_quality_rows)
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids).withColumn("lang", lang_col)
    )
    filtered_df = quality.drop_low_quality(documents_df, trusted_df)
    assert filtered_df.columns == documents_df.columns
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [
        None,
        0,
        0,
        101,
        999,
    ]


def test_languages_with_few_or_no_held_out_texts_get_separate_thresholds(spark):
    def make_language_df(lang, texts):
        return make_documents_df(spark, texts).withColumn("lang", lit(lang))

    fold = pmod(text_hash(), quality.HELD_OUT_ONE_IN)
    unseen_text = generate_text(777, 150)
    trusted_df = make_language_df(
        "varied", [generate_text(seed, 150) for seed in range(60)]
    ).filter(fold < 2)
    documents_df = make_language_df("varied", [unseen_text])
    for lang, phrase, folds in [
        ("few", "one two six ", [0, 1]),
        ("none", "un deux dix ", [1, 2]),
    ]:
        repetitive_df = make_language_df(lang, [phrase * (40 + n) for n in range(40)])
        trusted_df = trusted_df.union(repetitive_df.filter(fold.isin(folds)))
        documents_df = documents_df.union(
            make_language_df(lang, [phrase * 90, unseen_text])
        )
    scored_df = quality.score_quality(
        documents_df.localCheckpoint(), trusted_df.localCheckpoint()
    )
    assert collect_sorted_rows(
        scored_df.filter("NOT keep").select("lang", "doc_id")
    ) == [("few", 1), ("none", 1)]
    assert scored_df.filter("threshold IS NULL").isEmpty()


def test_empty_trusted_corpus_rejects_only_blank_texts(spark):
    scored_df = quality.score_quality(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_documents_df(spark, [])
    )
    expected = [
        (doc_id, None, bool((text or "").strip()))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_sorted_rows(scored_df.select("doc_id", "threshold", "keep")) == expected
    )
