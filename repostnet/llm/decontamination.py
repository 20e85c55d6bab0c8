"""Benchmark decontamination: find documents that quote or paraphrase a benchmark item.

Latent semantic search generates candidate passages that are similar to an item. The text around each
candidate is verified by word-level longest common subsequence (LCS), which tolerates substitutions,
insertions and deletions but not arbitrary reordering. A lower threshold applies if the item's answer
appears nearby.

Partial quotes are detected at any offset in the item. Long verbatim matches also become candidates
through n-gram hashing, so detecting them does not depend on the latent space.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from repostnet.graph.iteration import union_all
from repostnet.llm.arrays import WorkerSingleton, slice_batches
from repostnet.llm.corpus import (
    sanitize_column,
    text_hash,
    select_texts,
    exclude_documents,
)
from repostnet.llm.latent_index import (
    FIT_PASSAGES,
    PASSAGE_WORDS,
    RANK,
    CorpusProfile,
    LatentIndex,
    build_index,
    profile_corpus,
)
from repostnet.llm.words import SpanHasher, WordHasher
from repostnet.scratch import materialize

# Larger benchmarks are searched in multiple groups to keep the broadcast size bounded.
GROUP_CHARACTERS = 1 << 20
MIN_ITEM_WORDS = 5
CLOSING_WORDS = 5
# Lengths of the item windows (about one passage each) that count as a partial quote.
WINDOW_WORD_COUNTS = range(PASSAGE_WORDS * 3 // 4, PASSAGE_WORDS * 5 // 4 + 1)
_PREFILTER_BITS = 23
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    A passage is a candidate if its cosine similarity reaches ``min_cosine`` times that of a verbatim
    copy. It is a leak if the surrounding text contains ``min_share`` of the item's words in order,
    or ``min_share_with_answer`` of them plus the answer, or ``min_part_share`` of any item window
    whose length is in ``WINDOW_WORD_COUNTS``.
    """

    min_cosine: float = 0.4
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    min_part_share: float = 0.9


def lcs_length(query: Sequence[int], words: Iterable[int]) -> int:
    """Return the LCS length, using a bit-parallel algorithm with one bit per query word."""
    position_masks = defaultdict(int)
    for position, word in enumerate(query):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(query)) - 1
    for mask in filter(None, map(position_masks.get, words)):
        matches = unmatched & mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(query) - unmatched.bit_count()


def _best_span(
    query: list[int], words: list[int], anchors: Iterable[int]
) -> tuple[float, slice]:
    """Return the highest LCS share and its span, among spans about 1.5 times the query length.

    Only considers spans in which the query would start within two passages of an anchor.
    """
    step = max(2, len(query) // 4)
    width = len(query) + 2 * step
    radius = 2 * PASSAGE_WORDS + step
    starts = {
        step * i
        for anchor in anchors
        for i in range(
            max(0, anchor - radius) // step, max(0, anchor + radius) // step + 1
        )
    }
    length, start = max(
        (lcs_length(query, words[pos : pos + width]), pos) for pos in starts
    )
    return length / len(query), slice(start, start + width)


def _has_matching_span(query: list[int], words: list[int], min_share: float) -> bool:
    """Check whether a span 1.5 times the query length contains ``min_share`` of the query in order."""
    min_matches = math.ceil(min_share * len(query))
    width = len(query) * 3 // 2
    query_words = set(query)
    spans = (
        words[pos : pos + width]
        for pos, word in enumerate(words)
        if word in query_words
    )
    return lcs_length(query, words) >= min_matches and any(
        lcs_length(query, span) >= min_matches for span in spans
    )


def _matches_item_window(
    item: list[int], start: int, end: int, words: list[int], min_share: float
) -> bool:
    """Check whether ``words`` matches any item window that overlaps ``item[start:end]``."""
    min_size = WINDOW_WORD_COUNTS[0]
    max_size = WINDOW_WORD_COUNTS[-1]
    pos = max(0, start - max_size + 1)
    while pos < min(end, len(item) - min_size + 1):
        n_missing = math.ceil(min_share * min_size) - lcs_length(
            item[pos : pos + max_size], words
        )
        windows = (
            item[pos : pos + size]
            for size in WINDOW_WORD_COUNTS
            if pos + size <= len(item)
        )
        if n_missing <= 0 and any(
            _has_matching_span(window, words, min_share) for window in windows
        ):
            return True
        # Sliding the window by one word adds at most one match, so it is safe to skip ahead.
        pos += max(1, n_missing)
    return False


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    starts = (pos for pos, word in enumerate(words) if word == phrase[0])
    return any(words[pos : pos + len(phrase)] == phrase for pos in starts)


class _NgramIndex:
    """Maps each n-gram of ``size`` words in an item to the nearest part of that item."""

    def __init__(self, items: list[tuple], parts: list[tuple], size: int):
        self._size = size
        self._hash_spans = SpanHasher()
        midpoints_by_item = defaultdict(list)
        for part_idx, (item_idx, start, end) in enumerate(parts):
            midpoints_by_item[item_idx].append((part_idx, (start + end) // 2))
        ngrams, nearest_parts = [], []
        for item_idx, (_, words, _) in enumerate(items):
            item_ngrams, starts = np.unique(
                self._hash_runs(np.array(words, np.uint64)), return_index=True
            )
            part_indices, midpoints = np.array(midpoints_by_item[item_idx]).T
            ngrams.append(item_ngrams)
            nearest_parts.append(
                part_indices[
                    np.searchsorted(midpoints[:-1] + midpoints[1:], 2 * starts + size)
                ]
            )
        ngrams = np.concatenate(ngrams)
        nearest_parts = np.concatenate(nearest_parts)
        order = np.argsort(ngrams, kind="stable")
        self._runs = ngrams[order]
        self._parts = nearest_parts[order]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[ngrams >> (64 - _PREFILTER_BITS)] = True

    def _hash_runs(self, hashes: np.ndarray) -> np.ndarray:
        starts = np.arange(len(hashes) - self._size + 1)
        return self._hash_spans(hashes, starts, starts + self._size)

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Map each (text, part) pair that shares an n-gram to the word offset of its first match."""
        ngrams = self._hash_runs(hashes)
        first_matches = {}
        starts = np.flatnonzero(self._sieve[ngrams >> (64 - _PREFILTER_BITS)])
        rows = np.searchsorted(offsets, starts, side="right") - 1
        lows, highs = (
            np.searchsorted(self._runs, ngrams[starts], side)
            for side in ("left", "right")
        )
        is_match = (lows < highs) & (starts + self._size <= offsets[rows + 1])
        matches = np.column_stack([rows, starts - offsets[rows], lows, highs])[is_match]
        for row, word_offset, low, high in matches.tolist():
            for part_idx in self._parts[low:high].tolist():
                first_matches.setdefault((row, part_idx), word_offset)
        return first_matches


class _LeakSearcher:
    """Searches documents for ``items`` (id, words, answer), split into ``parts`` (item, start, end)."""

    def __init__(
        self, index: dict, rules: dict, items: list[tuple], parts: list[tuple]
    ):
        self._index = LatentIndex(**index)
        self._rules = LeakRules(**rules)
        self._items = items
        self._parts = parts
        self._hash_words = WordHasher()
        sizes = np.array([end - start for _, start, end in parts])
        overlap = np.minimum(sizes, PASSAGE_WORDS) / np.maximum(sizes, PASSAGE_WORDS)
        self._least_cosines = (
            self._rules.min_cosine * np.sqrt(overlap) * self._index.own_cosines
        )
        self._runs = _NgramIndex(
            items, parts, math.ceil(self._rules.min_part_share * WINDOW_WORD_COUNTS[0])
        )

    def _proposals(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (text, word offset, part, cosine) for candidate passages that resemble or quote a part."""
        yield from self._index.search(hashes, offsets, self._least_cosines)
        for (row, part_idx), word_offset in self._runs.search(hashes, offsets).items():
            passage = hashes[offsets[row] : offsets[row + 1]][
                word_offset : word_offset + PASSAGE_WORDS
            ]
            yield row, word_offset, part_idx, self._index.cosine(passage, part_idx)

    def leaks(self, documents: pa.RecordBatch) -> Iterator[dict]:
        hashes, offsets = self._hash_words(documents["text"].to_pylist())
        candidates = defaultdict(lambda: defaultdict(list))
        for row, word_offset, part_idx, cosine in self._proposals(hashes, offsets):
            item_idx, start, end = self._parts[part_idx]
            candidates[row][item_idx].append((cosine, word_offset, start, end))
        for row, hits_by_item in candidates.items():
            words = hashes[offsets[row] : offsets[row + 1]].tolist()
            doc_key = {
                name: documents[name][row].as_py() for name in ("doc_id", "text_hash")
            }
            for item_idx, hits in hits_by_item.items():
                if evidence := self._verify(words, *self._items[item_idx], hits):
                    yield doc_key | evidence

    def _verify(
        self,
        words: list[int],
        item_id: int,
        item: list[int],
        answer: list[int],
        hits: list[tuple],
    ) -> dict | None:
        lcs_share, span = _best_span(
            item, words, {pos - start for _, pos, start, _ in hits}
        )
        margin = PASSAGE_WORDS + len(answer)
        has_answer = _contains_phrase(
            words[max(0, span.start - margin) : span.stop + margin], answer
        )
        rules, radius = self._rules, 4 * PASSAGE_WORDS
        hit_contexts = (
            (*part_bounds, words[max(0, pos - radius) : pos + radius])
            for _, pos, *part_bounds in hits
        )
        window_matches = (
            _matches_item_window(item, *context, rules.min_part_share)
            for context in hit_contexts
        )
        min_share = rules.min_share_with_answer if has_answer else rules.min_share
        if lcs_share < min_share and not any(window_matches):
            return None
        cosine = round(max(hits)[0], 3)
        return {
            "item_id": item_id,
            "cosine": cosine,
            "lcs_share": lcs_share,
            "has_answer": has_answer,
        }


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules | None = None,
    rank: int = RANK,
    fit_passages: int = FIT_PASSAGES,
) -> DataFrame:
    """Return (doc_id, text_hash, item_id, cosine, lcs_share, has_answer) per document and leaked item.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``, which defaults
    to the item's last words. Case and punctuation are ignored. Items with fewer than
    ``MIN_ITEM_WORDS`` words would match by chance and are skipped. Items are deduplicated, but
    duplicate documents are reported once per occurrence. Null and empty texts never match.

    Every passage of every document is searched. Sampling is only used to fit the ``rank``-dimensional
    latent space, on at most ``fit_passages`` passages in addition to the benchmark's own.
    """
    answer = (
        sanitize_column("answer")
        if "answer" in benchmark.columns
        else lit("").alias("answer")
    )
    items = benchmark.select("item_id", sanitize_column("text"), answer).distinct()
    (n_characters,) = items.agg(
        F.sum(F.length("text") + F.length("answer") + 1)
    ).first()
    n_groups = -(-(n_characters or 0) // GROUP_CHARACTERS)
    texts = select_texts(documents)
    leak_dfs = [
        documents.sparkSession.createDataFrame(
            [], from_arrow_schema(_LEAK_SCHEMA)
        ).limit(0)
    ]
    corpus_profile = profile_corpus(texts, fit_passages) if n_groups else None
    for group in range(n_groups):
        group_items = items.where(pmod(xxhash64("*"), n_groups) == group).collect()
        leaks = _find_group_leaks(
            texts,
            corpus_profile,
            sorted(group_items, key=str),
            rules or LeakRules(),
            rank,
        )
        if leaks is not None:
            leak_dfs.append(materialize(leaks))
    return union_all(leak_dfs)


def _find_group_leaks(
    documents: DataFrame,
    corpus_profile: CorpusProfile,
    group: list[Row],
    rules: LeakRules,
    rank: int,
) -> DataFrame | None:
    """Return the leaks for one group of items, or None if all items are too short."""
    hashes, offsets = WordHasher()(
        [text for row in group for text in (row.text, row.answer)]
    )
    fields = np.split(hashes, offsets[1:-1])
    items, parts, queries = [], [], []
    for row, words, answer in zip(group, fields[::2], fields[1::2]):
        if len(words) < MIN_ITEM_WORDS:
            continue
        # Item parts overlap by 50%, like document passages.
        n_halves = 2 * max(1, round(len(words) / PASSAGE_WORDS))
        bounds = np.linspace(0, len(words), n_halves + 1, dtype=int).tolist()
        for start, end in zip(bounds, bounds[2:]):
            parts.append((len(items), start, end))
            queries.append(words[start:end])
        effective_answer = answer if len(answer) else words[-CLOSING_WORDS:]
        items.append((row.item_id, words.tolist(), effective_answer.tolist()))
    if not items:
        return None
    index = vars(build_index(corpus_profile, queries, rank))
    searcher = WorkerSingleton(
        documents.sparkSession, _LeakSearcher, index, asdict(rules), items, parts
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pylist(
                list(searcher.get().leaks(batch)), _LEAK_SCHEMA
            )

    return documents.select("*", text_hash()).mapInArrow(
        search_partition, from_arrow_schema(_LEAK_SCHEMA)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, forwarding ``kwargs`` to it."""
    return exclude_documents(documents, find_leaks(documents, benchmark, **kwargs))
