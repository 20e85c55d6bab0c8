"""A sharded word trigram model with interpolated modified Kneser-Ney smoothing.

The smoothing follows Chen and Goodman (1998): three discounts per order, with lower orders using
continuation counts (distinct predecessors) instead of raw counts. Only the vocabulary and its unigram
distribution are broadcast, at 16 bytes per word. Trigram and bigram counts grow much faster with the
training data, so they stay sharded and document trigrams are joined to them.

Contexts are range-partitioned by (middle word, first word) into shards of roughly equal size. All
counts needed for one probability are therefore colocated, while a frequent word spans many shards.
Only its bigram counts, at most one per vocabulary word, are replicated across those shards. Hot keys
can differ between the scored text and the training text, so scoring first measures the load on each
shard and replicates hot shards across multiple tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, split, xxhash64

from repostnet.graph.iteration import union_all
from repostnet.llm import packets
from repostnet.llm.arrays import (
    WorkerSingleton,
    lookup_sorted,
    group_offsets,
    group_indices,
    run_starts,
    slice_batches,
)
from repostnet.llm.corpus import sanitize_column
from repostnet.llm.words import WordHasher
from repostnet.scratch import (
    materialize,
    materialize_with_shuffle_cleanup,
    create_snapshot,
)
from repostnet.session import MAX_PARTITIONS, get_shuffle_partitions

UNKNOWN, NOISE, BOUNDARY, FIRST_RANK = range(4)
# Used when the training text is too small or too regular to estimate discounts.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
TOKENS_PER_SHARD = 1 << 21
TOKENS_PER_TASK = 1 << 24
# Shuffled trigrams are larger than the compressed text. Above this size, score in multiple waves.
MAX_BYTES_AT_ONCE, N_WAVES = 64 << 20, 2

# Costs are summed as fixed-point integers so the result does not depend on shard order.
_UNITS_PER_NAT = 1 << 16
_BLOCK_BYTES = 4 << 20
_COUNTS_SCHEMA = f"shard INT, {packets.WIDE_COLUMNS}"
_BLOCK_SCHEMA = "block BIGINT, roster BINARY"
_EMPTY_COUNTS = np.zeros((2, 0), np.int64), np.zeros(0, np.int64)


class Vocabulary:
    """Encodes texts as trigram keys. Words are lowercased, and a run of symbols counts as a word.

    Unknown words are common in high-quality text but unknown symbols are not, so the latter map to
    ``NOISE``. So does a word identical to the previous two; otherwise "the the the" would be among
    the most probable texts.

    Keys are wide (two components): the context, encoded as middle word * ``n_ids`` + first word,
    followed by the last word. Bigram keys use 0 for the first word.
    """

    def __init__(self, hashes: np.ndarray):
        self._hash_words = WordHasher(symbols=True)
        self._hashes = pd.Index(hashes)
        self.n_ids = FIRST_RANK + len(hashes)

    def trigrams(self, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a trigram key for each word and end-of-text marker, and the key count per text."""
        return tuple(map(np.hstack, zip(*map(self._trigrams, slice_batches([texts])))))

    def _trigrams(self, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = self._hash_words(texts["text"].to_pylist())
        ranks = self._hashes.get_indexer(hashes)
        ids = np.where(
            ranks < 0, np.where(hashes & 1, NOISE, UNKNOWN), ranks + FIRST_RANK
        )
        text_indices = group_indices(offsets)
        is_repeat = (hashes[1:] == hashes[:-1]) & (
            text_indices[1:] == text_indices[:-1]
        )
        ids[2:][is_repeat[1:] & is_repeat[:-1]] = NOISE

        last = np.insert(ids, offsets[1:], BOUNDARY)
        middle = np.roll(last, 1)
        first = np.where(middle == BOUNDARY, BOUNDARY, np.roll(last, 2))
        return np.stack([middle * self.n_ids + first, last]), np.diff(offsets) + 1


def _backoff_keys(keys: np.ndarray, n_ids: int) -> np.ndarray:
    contexts, words = keys
    return np.stack([contexts // n_ids * n_ids, words])


def estimate_discounts(n_with_count: Iterable[int]) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n1, n2, n3, n4 = n_with_count
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        discounts = np.array(
            [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        )
        if discounts[1:].min() > 0:
            return discounts
    return np.array(FALLBACK_DISCOUNTS)


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5].tolist()


class _NgramProbabilities:
    """Smoothed probabilities for one n-gram order. Requires the complete counts of each context."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray, n_ids: int
    ):
        contexts, words = keys
        starts = run_starts(contexts)
        context_indices = group_indices(np.append(starts, len(counts)))
        totals = np.add.reduceat(counts, starts)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        self._grams = context_indices * n_ids + words
        self._contexts = contexts[starts]
        self._n_ids = n_ids
        # The appended values are the defaults for an unseen n-gram and an unseen context.
        self._own = np.append((counts - ngram_discounts) / totals[context_indices], 0)
        self._left_over = np.append(
            np.add.reduceat(ngram_discounts, starts) / totals, 1
        )

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        contexts, words = keys
        context_indices = lookup_sorted(self._contexts, contexts)
        discounted_probs = self._own[
            lookup_sorted(self._grams, context_indices * self._n_ids + words)
        ]
        return discounted_probs + self._left_over[context_indices] * lower_order_probs


@dataclass(frozen=True)
class _ShardedCounts:
    """Materialized counts for one n-gram order. Each row applies to shards ``shard`` to ``last_shard``."""

    shards: DataFrame
    totals: np.ndarray
    discounts: np.ndarray


def _aggregate_shard_counts(
    partial_counts: DataFrame, bounds: np.ndarray, contexts_per_key: int
) -> _ShardedCounts:
    """Sum partial counts per shard. Each key covers ``contexts_per_key`` contexts, starting at its own."""

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for shard, rows in groupby(packets.records(batches), itemgetter("shard")):
            keys, counts = packets.sum_by_key(map(packets.unpack, rows))
            yield {
                "shard": shard,
                **packets.pack(keys, counts),
                "last_shard": int(
                    np.searchsorted(bounds, keys[0, -1] + contexts_per_key)
                ),
                "total": int(counts.sum()),
                "n_with_count": _count_of_counts(counts),
            }

    by_shard = partial_counts.repartition(
        len(bounds) + 1, "shard"
    ).sortWithinPartitions("shard")
    schema = (
        f"{_COUNTS_SCHEMA}, last_shard INT, total BIGINT, n_with_count ARRAY<BIGINT>"
    )
    shards = materialize(packets.map_in_arrow_rows(by_shard, merge_counts, schema))
    totals = np.zeros(len(bounds) + 1, np.int64)
    n_with_count = np.zeros(4, np.int64)
    for row in shards.select("shard", "total", "n_with_count").collect():
        totals[row.shard] = row.total
        n_with_count += row.n_with_count
    return _ShardedCounts(shards, totals, estimate_discounts(n_with_count))


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. Its shards are scratch tables, valid until ``clear_scratch`` is called."""

    vocabulary: WorkerSingleton
    bounds: np.ndarray
    trigrams: _ShardedCounts
    bigrams: _ShardedCounts
    unigrams: np.ndarray
    n_word_types: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Score every row, replacing the ``text`` column with ``n_words`` and ``perplexity``.

        The end-of-text marker is also scored, so empty and null texts have a perplexity. The
        unknown-word probability is divided by the number of distinct words in the training text.
        All other columns pass through two shuffles, so keep them small.

        Large inputs are scored and materialized in waves, so only one wave's shuffled trigrams are
        on disk at a time.
        """
        loads = self._loads(documents)
        task_offsets = group_offsets(self._tasks_for(*loads)).tolist()
        if loads[-1].sum() <= MAX_BYTES_AT_ONCE:
            return self._score_wave(documents, task_offsets)
        wave = pmod(xxhash64(*documents.columns), N_WAVES)
        scores = (
            self._score_wave(documents.where(wave == n), task_offsets)
            for n in range(N_WAVES)
        )
        return union_all(
            [materialize_with_shuffle_cleanup(scored) for scored in scores]
        )

    def _score_wave(self, documents: DataFrame, task_offsets: list[int]) -> DataFrame:
        offsets = split(lit(",".join(map(str, task_offsets))), ",").cast("array<int>")
        task_ids = explode(
            sequence(offsets[col("shard")], offsets[col("last_shard") + 1] - 1)
        )
        combined = self._postings(documents, task_offsets)
        for order, counts in ((2, self.bigrams), (3, self.trigrams)):
            replicas = counts.shards.select(
                task_ids.alias("task"), "keys", "values", "low_keys"
            )
            tagged_replicas = replicas.withColumn("order", lit(order))
            combined = combined.unionByName(tagged_replicas, allowMissingColumns=True)
        partitioned = combined.repartitionById(task_offsets[-1], "task")
        counts_first = partitioned.sortWithinPartitions(
            "task", col("order").asc_nulls_last()
        )
        return _document_perplexities(self._costs(counts_first), documents.drop("text"))

    def tasks_per_shard(self, documents: DataFrame) -> np.ndarray:
        """Return the task count per shard that balances the documents' trigrams and bytes."""
        return self._tasks_for(*self._loads(documents))

    def _loads(self, documents: DataFrame) -> list[np.ndarray]:
        """Return the shards these documents use, with the trigram and byte counts for each."""
        vocabulary, bounds = self.vocabulary, self.bounds

        def measure_loads(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loads = np.zeros((len(bounds) + 1, 2), np.int64)
            for texts in slice_batches(batches, _BLOCK_BYTES):
                for packet in _pack_trigrams_with_text_index(
                    *vocabulary.get().trigrams(texts), bounds
                ):
                    n_bytes = (
                        len(packet["keys"])
                        + len(packet["low_keys"])
                        + len(packet["values"])
                    )
                    loads[packet["shard"]] += packet["n_pairs"], n_bytes
            used_shards = np.flatnonzero(loads[:, 0])
            yield pa.record_batch(
                [used_shards, *loads[used_shards].T], ["shard", "n_tokens", "n_bytes"]
            )

        schema = "shard BIGINT, n_tokens BIGINT, n_bytes BIGINT"
        partial_loads = documents.select(sanitize_column("text")).mapInArrow(
            measure_loads, schema
        )
        loads = partial_loads.groupBy("shard").sum("n_tokens", "n_bytes").toArrow()
        return [column.to_numpy() for column in loads.columns]

    def _tasks_for(
        self, shards: np.ndarray, n_tokens: np.ndarray, n_bytes: np.ndarray
    ) -> np.ndarray:
        n_tasks = np.ones(len(self.bounds) + 1, np.int64)
        if len(shards):
            tasks_by_tokens = n_tokens / min(
                TOKENS_PER_TASK, n_tokens.sum() / len(n_tasks)
            )
            tasks_by_bytes = n_bytes / (n_bytes.sum() / len(n_tasks))
            n_tasks[shards] = np.rint(np.maximum(tasks_by_tokens, tasks_by_bytes)).clip(
                1
            )
        return n_tasks

    def _postings(self, documents: DataFrame, task_offsets: list[int]) -> DataFrame:
        """Build packets of (trigram, document index within the block).

        The first packet of each block stores the block's document metadata in ``roster``.
        """
        vocabulary, bounds = self.vocabulary, self.bounds

        def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
            partition_id = TaskContext.get().partitionId()
            for block_idx, texts in enumerate(slice_batches(batches, _BLOCK_BYTES)):
                keys, sizes = vocabulary.get().trigrams(texts)
                metadata = texts.drop_columns("text").append_column(
                    "n_words", pa.array(sizes - 1)
                )
                for packet_idx, packet in enumerate(
                    _pack_trigrams_with_text_index(keys, sizes, bounds)
                ):
                    tasks = range(
                        task_offsets[packet["shard"]], task_offsets[packet["shard"] + 1]
                    )
                    yield {
                        **packet,
                        "task": tasks[(partition_id + block_idx) % len(tasks)],
                        "block": partition_id << 32 | block_idx,
                        "roster": None if packet_idx else _serialize(metadata),
                    }

        # Sort deterministically so that a retried task produces the same blocks.
        sanitized = documents.withColumn("text", sanitize_column("text"))
        ordered = sanitized.sortWithinPartitions(xxhash64(*sanitized.columns))
        schema = f"task INT, {_BLOCK_SCHEMA}, {packets.WIDE_COLUMNS}"
        return packets.map_in_arrow_rows(ordered, emit_postings, schema)

    def _costs(self, counts_and_postings: DataFrame) -> DataFrame:
        """Sum the negative log probabilities per document for each postings packet."""
        discounts = {2: self.bigrams.discounts, 3: self.trigrams.discounts}
        unigrams = self.unigrams
        unknown_cost = math.log(max(1, self.n_word_types))
        n_ids = len(unigrams)

        def score_packet(
            packet: dict, bigrams: _NgramProbabilities, trigrams: _NgramProbabilities
        ) -> dict:
            keys, doc_indices = packets.unpack(packet)
            _, words = keys
            bigram_probs = bigrams.interpolate(
                _backoff_keys(keys, n_ids), unigrams[words]
            )
            nats = unknown_cost * (words < BOUNDARY) - np.log(
                trigrams.interpolate(keys, bigram_probs)
            )
            doc_costs = np.bincount(doc_indices, np.rint(nats * _UNITS_PER_NAT)).astype(
                np.int64
            )
            nonzero_indices = np.flatnonzero(doc_costs)
            return {
                **packet,
                **packets.pack(nonzero_indices, doc_costs[nonzero_indices]),
            }

        def compute_costs(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
            for _, rows in groupby(packets.records(batches), itemgetter("task")):
                counts = dict.fromkeys(discounts, _EMPTY_COUNTS)
                for order, group in groupby(rows, itemgetter("order")):
                    if order:
                        counts[order] = packets.sum_by_key(map(packets.unpack, group))
                    else:
                        prob_tables = [
                            _NgramProbabilities(*counts[n], discounts[n], n_ids)
                            for n in (2, 3)
                        ]
                        yield from (
                            score_packet(packet, *prob_tables) for packet in group
                        )

        return packets.map_in_arrow_rows(
            counts_and_postings, compute_costs, f"{_BLOCK_SCHEMA}, {packets.COLUMNS}"
        )


def _pack_trigrams_with_text_index(
    keys: np.ndarray, sizes: np.ndarray, bounds: np.ndarray
) -> Iterator[dict]:
    """Build packets of (trigram, text index). ``sizes`` holds the trigram count of each text."""
    order = np.argsort(packets.to_sort_keys(keys), kind="stable")
    return packets.route(
        keys.take(order, axis=1), group_indices(group_offsets(sizes))[order], bounds
    )


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _document_perplexities(costs: DataFrame, passthrough: DataFrame) -> DataFrame:
    def compute_perplexities(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(packets.records(batches), itemgetter("block")):
            rows = list(group)
            (metadata,) = pa.ipc.open_stream(
                next(row["roster"] for row in rows if row["roster"])
            )
            doc_costs = np.bincount(
                *packets.sum_by_key(map(packets.unpack, rows)), minlength=len(metadata)
            )
            mean_nats = (
                doc_costs / _UNITS_PER_NAT / (metadata["n_words"].to_numpy() + 1)
            )
            yield metadata.append_column("perplexity", pa.array(np.exp(mean_nats)))

    schema = f"{passthrough.schema.toDDL()}, n_words BIGINT, perplexity DOUBLE".lstrip(
        ", "
    )
    return (
        costs.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(compute_perplexities, schema)
    )


def train_kneser_ney(texts: DataFrame) -> KneserNeyModel:
    """Train a model on all trigrams in the ``text`` column. Empty input gives a uniform model.

    The vocabulary contains every word that occurs more than once. Singletons are treated as unknown
    words, so the model learns the contexts in which those appear.
    """
    spark = texts.sparkSession
    texts = texts.select(sanitize_column("text"))
    n_texts = texts.count()
    word_counts = create_snapshot(_word_counts(texts), n_words=F.sum("n"))
    vocab_counts = word_counts.frame.where("n > 1").toArrow()
    ranked = vocab_counts.sort_by([("n", "descending"), ("word", "ascending")])
    hashes, counts = (column.to_numpy() for column in ranked.columns)
    n_unknown = (word_counts.figures["n_words"] or 0) - counts.sum()
    frequencies = np.concatenate([[n_unknown, 0, n_texts], counts])
    n_shards = max(frequencies.sum() // TOKENS_PER_SHARD, get_shuffle_partitions(spark))
    bounds = _shard_bounds(frequencies + 1, min(n_shards, MAX_PARTITIONS))
    vocabulary = WorkerSingleton(spark, Vocabulary, hashes.view(np.uint64))
    n_ids = len(frequencies)

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for block in slice_batches(batches, _BLOCK_BYTES):
            keys, _ = vocabulary.get().trigrams(block)
            yield from packets.route(*packets.count(keys), bounds)

    def count_continuations(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for keys, _ in map(packets.unpack, packets.records(batches)):
            yield from packets.route(*packets.count(_backoff_keys(keys, n_ids)), bounds)

    trigrams = _aggregate_shard_counts(
        packets.map_in_arrow_rows(texts, count_trigrams, _COUNTS_SCHEMA), bounds, 1
    )
    continuation_counts = packets.map_in_arrow_rows(
        trigrams.shards, count_continuations, _COUNTS_SCHEMA
    )
    bigrams = _aggregate_shard_counts(continuation_counts, bounds, n_ids)
    unigrams = _unigram_distribution(bigrams.shards, n_ids)
    return KneserNeyModel(
        vocabulary, bounds, trigrams, bigrams, unigrams, word_counts.n_rows
    )


def _word_counts(texts: DataFrame) -> DataFrame:
    hasher = WorkerSingleton(texts.sparkSession, WordHasher, True)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, 4 * _BLOCK_BYTES):
            hashes = [
                hasher.get()(batch["text"].to_pylist())[0]
                for batch in slice_batches([block])
            ]
            words, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    partial_counts = texts.mapInArrow(count_words, "word BIGINT, n BIGINT")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _shard_bounds(frequencies: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute context range boundaries so that no shard exceeds twice its share of tokens or bytes.

    Byte size is estimated from information content, since rare words compress less well.
    """
    information = frequencies * np.log(frequencies.sum() / frequencies)
    shares = (frequencies / frequencies.sum() + information / information.sum()) / 2
    share_offsets = np.cumsum(shares) - shares
    quantiles = np.arange(1, n_shards) / n_shards
    middle = np.searchsorted(share_offsets, quantiles, side="right") - 1
    first = (
        np.searchsorted(
            share_offsets,
            (quantiles - share_offsets[middle]) / shares[middle],
            side="right",
        )
        - 1
    )
    return np.unique(middle * len(frequencies) + first)


def _unigram_distribution(bigram_shards: DataFrame, n_ids: int) -> np.ndarray:
    """Return each word's continuation probability, interpolated with the uniform distribution."""

    def count_continuations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for (_, words), _ in map(packets.unpack, packets.records(batches)):
            np.add.at(counts, words, 1)
        yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = bigram_shards.mapInArrow(
        count_continuations, "word BIGINT, n BIGINT"
    )
    total_counts = (
        partial_counts.groupBy("word").agg(F.sum("n")).toArrow().sort_by("word")
    )
    words, counts = (column.to_numpy() for column in total_counts.columns)
    keys = np.stack([np.zeros(n_ids, np.int64), np.arange(n_ids)])
    unigrams = _NgramProbabilities(
        keys[:, words], counts, estimate_discounts(_count_of_counts(counts)), n_ids
    )
    return unigrams.interpolate(keys, 1 / n_ids)
