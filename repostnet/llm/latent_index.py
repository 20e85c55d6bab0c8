"""Latent semantic indexing (LSI) to search a corpus for a bounded set of query passages.

Passages are sliding windows of ``PASSAGE_WORDS`` words with 50% overlap, represented as TF-IDF
vectors using corpus-wide document frequencies. The latent space is spanned by the leading singular
vectors of the queries and a corpus sample, with equal total weight given to each set. It therefore
preserves the differences between queries, while words that occur in similar contexts in the corpus
get similar vectors (Deerwester et al., 1990).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from repostnet.llm.arrays import (
    WorkerSingleton,
    group_offsets,
    group_indices,
    run_starts,
    slice_batches,
)
from repostnet.llm.svd import randomized_svd
from repostnet.llm.words import WordHasher
from repostnet.scratch import Snapshot, create_snapshot

PASSAGE_WORDS = 32
RANK = 256
FIT_PASSAGES = 16_384
# The vocabulary is the query terms plus this many terms with the highest document frequency.
COMMON_TERMS = 4096

_STRIDE = PASSAGE_WORDS // 2
_TERM_BITS = 18
_PADDING = 1 << _TERM_BITS
_PASSAGES_PER_TASK = 4096
_PASSAGES_PER_STEP = 256
_SAMPLE_STEPS = 1 << 62


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term ID."""
    return (hashes >> (64 - _TERM_BITS)).view(np.int64)


def tfidf_vector(terms: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms of a non-empty passage and their L2-normalized TF-IDF weights."""
    distinct_terms, counts = np.unique(terms, return_counts=True)
    weights = counts.astype(np.float32) * idf[distinct_terms]
    return distinct_terms, weights / np.sqrt(weights @ weights)


def _sparse_rows(vectors: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    columns = pa.array([terms for terms, _ in vectors], pa.list_(pa.int64()))
    values = pa.array([weights for _, weights in vectors], pa.list_(pa.float32()))
    return pa.table({"columns": columns, "values": values})


@dataclass(frozen=True)
class CorpusProfile:
    """The inverse document frequency of every term, and a sample of passages as unit vectors."""

    idf: np.ndarray
    sample: Snapshot


def profile_corpus(
    documents: DataFrame, fit_passages: int = FIT_PASSAGES
) -> CorpusProfile:
    """Compute IDF over all (doc_id, text) rows and sample at most ``fit_passages`` passages."""
    spark = documents.sparkSession
    n_documents = documents.count()
    hasher = WorkerSingleton(spark, WordHasher)

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_PADDING, np.int64)
        for batch in slice_batches(batches):
            hashes, offsets = hasher.get()(batch["text"].to_pylist())
            # Sliced batches are small enough to pack the row index and term ID into 32 bits.
            pairs = np.sort(
                (
                    group_indices(offsets) << _TERM_BITS | hashes_to_term_ids(hashes)
                ).astype(np.uint32)
            )
            counts += np.bincount(
                pairs[run_starts(pairs)] & (_PADDING - 1), minlength=_PADDING
            )
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = documents.select("text").mapInArrow(
        count_document_frequencies, "term BIGINT, n BIGINT"
    )
    terms, counts = partial_counts_df.groupBy("term").agg(F.sum("n")).toArrow().columns
    frequencies = np.bincount(terms.to_numpy(), counts.to_numpy(), minlength=_PADDING)
    idf = np.append(1 + np.log((1 + n_documents) / (1 + frequencies)), 0).astype(
        np.float32
    )

    def sample_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = hasher.get()(batch["text"].to_pylist())
            vectors = []
            for words in filter(len, np.split(hashes, offsets[1:-1])):
                start = int(words.sum()) % max(1, len(words) - PASSAGE_WORDS)
                vectors.append(
                    tfidf_vector(
                        hashes_to_term_ids(words[start : start + PASSAGE_WORDS]), idf
                    )
                )
            yield from _sparse_rows(vectors).to_batches()

    # Sample slightly below the target so that the limit rarely has to drop rows.
    sample_fraction = min(1, 0.9 * fit_passages / max(1, n_documents))
    sample_key = pmod(xxhash64("doc_id"), _SAMPLE_STEPS)
    sampled_df = documents.filter(sample_key < int(sample_fraction * _SAMPLE_STEPS))
    passages_df = sampled_df.select("text").mapInArrow(
        sample_passages, "columns ARRAY<BIGINT>, values ARRAY<FLOAT>"
    )
    return CorpusProfile(
        idf,
        create_snapshot(passages_df.orderBy(xxhash64("columns")).limit(fit_passages)),
    )


@dataclass(frozen=True)
class LatentIndex:
    """Query embeddings and the term vectors needed to project a passage into the latent space.

    ``term_vectors[row_of[term]]`` is the contribution of one occurrence of a term to a passage.
    ``directions`` holds a unit vector per query, and ``own_cosines`` holds the cosine similarity
    scored by an exact copy of each query.
    """

    idf: np.ndarray
    row_of: np.ndarray
    term_vectors: np.ndarray
    directions: np.ndarray
    own_cosines: np.ndarray

    def cosine(self, hashes: np.ndarray, query_index: int) -> float:
        """Return the cosine similarity of a non-empty passage to a query, as in ``search``."""
        terms, counts = np.unique(hashes_to_term_ids(hashes), return_counts=True)
        projection = counts @ self.term_vectors[self.row_of[terms]]
        return float(
            projection
            @ self.directions[query_index]
            / np.linalg.norm(counts * self.idf[terms])
        )

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray, min_cosines: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, word offset, query index, cosine) for matches meeting ``min_cosines``.

        Cosine similarity is measured between the full passage vector and the query's projection
        onto the latent space, so out-of-vocabulary words lower the score instead of being ignored.
        """
        n_half_windows = np.maximum(2, -(-np.diff(offsets) // _STRIDE))
        half_offsets = group_offsets(n_half_windows)
        half_windows = np.full((half_offsets[-1], _STRIDE), _PADDING)
        shift = np.repeat(_STRIDE * half_offsets[:-1] - offsets[:-1], np.diff(offsets))
        half_windows.ravel()[np.arange(len(hashes)) + shift] = hashes_to_term_ids(
            hashes
        )
        text_indices = group_indices(half_offsets)
        term_rows = self.row_of[half_windows.T]

        # Repeated terms only increase the norm, so this lower bound avoids most exact norm computations.
        squared_norms = np.square(self.idf[half_windows]).sum(axis=1)
        min_norms = np.where(
            text_indices[:-1] == text_indices[1:],
            np.sqrt(squared_norms[:-1] + squared_norms[1:]),
            np.inf,
        )
        scaled_queries = np.ascontiguousarray(
            self.directions.T / min_cosines, np.float32
        )
        for start in range(0, len(half_windows) - 1, _PASSAGES_PER_STEP):
            first_words, *other_words = term_rows[
                :, start : start + _PASSAGES_PER_STEP + 1
            ]
            projections = self.term_vectors.take(first_words, axis=0)
            for words in other_words:
                projections += self.term_vectors.take(words, axis=0)
            scaled_scores = (projections[:-1] + projections[1:]) @ scaled_queries
            is_candidate = (
                scaled_scores.max(axis=1)
                > min_norms[start : start + len(scaled_scores)]
            )
            for passage_index in (start + np.flatnonzero(is_candidate)).tolist():
                terms, counts = np.unique(
                    half_windows[passage_index : passage_index + 2], return_counts=True
                )
                norm = np.linalg.norm(counts * self.idf[terms])
                cosines = scaled_scores[passage_index - start] * min_cosines / norm
                word_offset = _STRIDE * int(
                    passage_index - half_offsets[text_indices[passage_index]]
                )
                for query_index in np.flatnonzero(cosines >= min_cosines).tolist():
                    yield int(
                        text_indices[passage_index]
                    ), word_offset, query_index, float(cosines[query_index])


def build_index(
    corpus: CorpusProfile, queries: list[np.ndarray], rank: int = RANK
) -> LatentIndex:
    """Fit the latent space and project the queries, each an array of word hashes, into it."""
    idf = corpus.idf
    query_vectors = [tfidf_vector(hashes_to_term_ids(words), idf) for words in queries]
    common_terms = np.argsort(idf[:_PADDING], kind="stable")[:COMMON_TERMS]
    vocabulary = np.unique(
        np.concatenate([common_terms, *(terms for terms, _ in query_vectors)])
    )
    term_to_row = np.full(len(idf), len(vocabulary), np.int32)
    term_to_row[vocabulary] = np.arange(len(vocabulary))

    _, basis = randomized_svd(
        _build_fit_matrix(corpus, query_vectors, term_to_row), len(vocabulary) + 1, rank
    )
    basis[-1] = 0

    projections = np.array(
        [weights @ basis[term_to_row[terms]] for terms, weights in query_vectors]
    )
    norms = np.maximum(np.linalg.norm(projections, axis=1), 1e-9)
    term_vectors = np.ascontiguousarray(
        basis * np.append(idf[vocabulary], 0)[:, None], np.float32
    )
    return LatentIndex(
        idf, term_to_row, term_vectors, projections / norms[:, None], norms
    )


def _build_fit_matrix(
    corpus: CorpusProfile, query_vectors: list[tuple], term_to_column: np.ndarray
) -> DataFrame:
    """Build the SVD input matrix. Out-of-vocabulary terms map to the last column with value 0."""
    oov_column = term_to_column[_PADDING]

    def reindex_and_weight(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = group_offsets(batch["columns"].value_lengths()).astype(np.int32)
            columns = term_to_column[batch["columns"].flatten()]
            weights = batch["weight"].to_numpy()[group_indices(offsets)] * (
                columns != oov_column
            )
            values = batch["values"].flatten().to_numpy() * weights
            list_arrays = [
                pa.ListArray.from_arrays(offsets, flat) for flat in (columns, values)
            ]
            yield pa.record_batch(list_arrays, ["columns", "values"])

    sample_df = corpus.sample.frame
    queries_df = sample_df.sparkSession.createDataFrame(_sparse_rows(query_vectors))
    sample_weight = min(1, len(query_vectors) / max(1, corpus.sample.n_rows)) ** 0.5
    weighted_df = sample_df.withColumn(
        "weight", lit(sample_weight).cast("float")
    ).union(queries_df.withColumn("weight", lit(1).cast("float")))
    snapshot = create_snapshot(
        weighted_df.mapInArrow(
            reindex_and_weight, "columns ARRAY<INT>, values ARRAY<FLOAT>"
        )
    )
    return snapshot.frame.repartition(-(-snapshot.n_rows // _PASSAGES_PER_TASK))
