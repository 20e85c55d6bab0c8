"""Main text extraction from web pages using per-host consensus.

When a page is scored in isolation, longer boilerplate can outscore a short article. Pages on the same
host share templates, so each page scores its containers and votes for the path of the best one.
Votes are aggregated per host, and a second pass extracts each page using the consensus paths.

A small set of consensus paths is broadcast to avoid shuffling the HTML. Otherwise the paths are first
joined to the votes, so each page is joined only to the paths it contains. Both strategies produce the
same text, and support any number of templates per host and any amount of host skew.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from repostnet.llm.addresses import host_of
from repostnet.llm.arrays import slice_batches
from repostnet.llm.corpus import MAX_BROADCAST_KEYS, sanitize_column
from repostnet.llm.markup import Page
from repostnet.operators.skew import join_lookup
from repostnet.scratch import materialize, create_snapshot

# The broadcast join attaches all of a host's consensus paths to each page, so it only suits short lists.
MAX_BROADCAST_TEMPLATES = 32
_PAGE_KEYS = ["host", "page_hash"]
_VOTE_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "page_hash": pa.int64(),
        "path": pa.int64(),
        "is_best": pa.bool_(),
        "is_blank": pa.bool_(),
    }
)


def _with_page_keys(pages: DataFrame) -> DataFrame:
    pages_with_host = pages.select(
        "page_id", "url", host_of("url").alias("host"), sanitize_column("html")
    )
    host_hash = when(col("host") != "", xxhash64("host"))
    return pages_with_host.withColumns(
        {"host": host_hash, "page_hash": xxhash64("page_id", "html")}
    )


def _emit_path_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in slice_batches(batches, column="html"):
        votes = []
        for row in pages.to_pylist():
            page = Page(row.pop("html"))
            best_path = page.choose()
            votes += [
                row
                | {
                    "path": path,
                    "is_best": path == best_path,
                    "is_blank": path not in page.scores,
                }
                for path in page.blank_paths().union(page.scores)
            ]
        yield pa.RecordBatch.from_pylist(votes, _VOTE_SCHEMA)


def _with_consensus_paths(pages: DataFrame) -> DataFrame:
    """Add a ``paths`` column of the host's consensus paths, sorted by descending vote count.

    It includes at least the consensus paths present in the page. A path reaches consensus if it
    scores best on at least two pages, and on a majority of the pages where it contains text.
    """
    pages_with_host = pages.where(col("host").isNotNull()).select(*_PAGE_KEYS, "html")
    votes = materialize(
        pages_with_host.mapInArrow(_emit_path_votes, from_arrow_schema(_VOTE_SCHEMA))
    )
    by_path = votes.where("NOT is_blank").groupBy("host", "path")
    vote_counts = by_path.agg(
        count_if("is_best").alias("n_votes"), count("*").alias("n_pages")
    )
    consensus = create_snapshot(
        vote_counts.where("n_votes >= 2 AND 2 * n_votes > n_pages")
    )
    paths = sort_array(collect_set(struct(-col("n_votes"), "path")))["path"].alias(
        "paths"
    )

    by_host = consensus.frame.groupBy("host")
    hosts_over_limit = by_host.count().where(col("count") > MAX_BROADCAST_TEMPLATES)
    if consensus.n_rows <= MAX_BROADCAST_KEYS and hosts_over_limit.isEmpty():
        return pages.join(broadcast(by_host.agg(paths)), "host", "left")
    paths_per_page = (
        join_lookup(votes, consensus.frame, ["host", "path"])
        .groupBy(_PAGE_KEYS)
        .agg(paths)
    )
    return join_lookup(pages, materialize(paths_per_page), _PAGE_KEYS, "left")


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    result_type = pa.struct(
        {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
    )
    for pages in slice_batches(batches, column="html"):
        results = []
        for html, consensus_paths in zip(
            pages["html"].to_pylist(), pages["paths"].to_pylist()
        ):
            page = Page(html)
            path = page.choose(consensus_paths or ())
            results.append(
                (page.text(path), page.describe(path), path in (consensus_paths or ()))
            )
        yield pa.record_batch(
            {"page": pages["page"], "found": pa.array(results, result_type)}
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, path, by_consensus) for every input row, including duplicates.

    ``text`` contains the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed. It is empty, and ``path`` is null, if the HTML is null, contains
    only boilerplate and links, or has a blank consensus container. A page with no host or no
    consensus path falls back to its own highest-scoring container, choosing the last one on a tie.
    """
    pages_with_paths = _with_consensus_paths(_with_page_keys(pages)).select(
        struct("page_id", "url").alias("page"), "html", "paths"
    )
    page_type = pages_with_paths.schema["page"].dataType.simpleString()
    schema = f"page {page_type}, found STRUCT<text: STRING, path: STRING, by_consensus: BOOLEAN>"
    return pages_with_paths.mapInArrow(_extract, schema).select("page.*", "found.*")
