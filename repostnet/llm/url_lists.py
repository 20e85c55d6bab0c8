"""Point-in-time evaluation of page captures against URL blocklists and allowlists.

An *entry* (list_name, pattern, action, effective_at) records that a list blocks, allows or removes
a pattern from that time on. A pattern is a host with an optional path. It matches that host and its
subdomains, and that path and its subpaths.

Entries are converted to validity intervals, which are range-joined to captures on fetch time.
Joining on the pattern alone would pair every capture of a hot host with its entire history, so each
interval is assigned to time bins of roughly its own length, and a capture probes one bin for each
bin width used by the pattern. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    flatten,
    lead,
    least,
    lit,
    log2,
    lower,
    nullif,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    unix_micros,
)

from repostnet.llm.addresses import host_labels, host_of, path_segments
from repostnet.operators.skew import join_lookup
from repostnet.scratch import Snapshot, materialize, create_snapshot

# In ascending order of precedence, for breaking ties between entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

# Sentinels for open bounds, in microseconds: before and after any possible crawl or list date.
_ALWAYS, _FOREVER = -(1 << 59), 1 << 59
# 2**36 microseconds is roughly one day. A bin's ``width`` is also a base-2 exponent.
_DAY_BITS = 36
_BITS_PER_WIDTH = 3


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return (list_name, pattern, action, valid_from, valid_to) for each block or allow entry.

    An interval includes its start and ends at the list's next entry for the same pattern. A null
    bound means unbounded; undated entries get a null start. Entries are deduplicated, and those
    with no host or with an action not in ``ACTIONS`` are ignored.
    """
    start, end = (
        timestamp_micros(nullif(col(name), lit(sentinel)))
        for name, sentinel in (("start", _ALWAYS), ("end", _FOREVER))
    )
    return _intervals(entries).select(
        "list_name",
        "pattern",
        "action",
        start.alias("valid_from"),
        end.alias("valid_to"),
    )


def _intervals(entries: DataFrame) -> DataFrame:
    host = regexp_replace(host_of("pattern"), r"^\*?\.", "")
    pattern = concat_ws("/", host, path_segments("pattern")).alias("pattern")
    start = coalesce(unix_micros(col("effective_at").cast("timestamp")), lit(_ALWAYS))
    precedence = array_position(lit(list(ACTIONS)), lower("action")).cast("int")
    changes = (
        entries.filter((host != "") & (precedence > 0))
        .groupBy(struct("list_name", pattern).alias("key"), start.alias("start"))
        .agg(element_at(lit(list(ACTIONS)), F.max(precedence)).alias("action"))
        .withColumn("day", shiftright("start", _DAY_BITS))
    )

    # Partition each history by day so that no single task has to sort all entries of a pattern.
    next_day = lead(F.min("start"), 1, _FOREVER).over(
        Window.partitionBy("key").orderBy("day")
    )
    days = changes.groupBy("key", "day").agg(next_day.alias("next_day"))
    next_start_in_day = lead("start").over(
        Window.partitionBy("key", "day").orderBy("start")
    )
    end = coalesce(next_start_in_day, "next_day").alias("end")
    intervals = changes.join(days, ["key", "day"]).select(
        "key.*", "action", "start", end
    )
    return intervals.filter(col("action") != "remove")


def _fetch_time(captures: DataFrame) -> Column:
    return coalesce(
        unix_micros(captures["fetched_at"].cast("timestamp")), lit(_FOREVER - 1)
    )


def _covering_patterns(max_labels: int, max_depth: int) -> Column:
    """Return all patterns that match the URL, up to the given host label count and path depth."""
    labels = col("labels")
    segments = col("segments")
    label_counts = sequence(lit(1), least(size(labels), lit(max_labels)))
    depths = sequence(lit(0), least(size(segments), lit(max_depth)))

    def build_domain_patterns(n_labels: Column) -> Column:
        domain = array_join(F.slice(labels, -n_labels, n_labels), ".")
        return transform(
            depths, lambda n: concat_ws("/", domain, F.slice(segments, 1, n))
        )

    return flatten(transform(label_counts, build_domain_patterns))


def _snapshot_binned_intervals(entries: DataFrame) -> Snapshot:
    """Snapshot the intervals with their pattern's ``n_labels`` and ``depth``, and bin ``width``."""
    pattern = col("pattern")
    width = _BITS_PER_WIDTH * ceil(log2(col("end") - col("start")) / _BITS_PER_WIDTH)
    derived_columns = {
        "n_labels": size(host_labels(substring_index(pattern, "/", 1))),
        "depth": size(split(pattern, "/")) - 1,
        "width": least(width, lit(60)).cast("int"),
    }
    intervals = _intervals(entries).withColumns(derived_columns)
    return create_snapshot(intervals, n_labels=F.max("n_labels"), depth=F.max("depth"))


def _build_probe_keys(captures: DataFrame, intervals: Snapshot) -> DataFrame:
    """Return (address, time, pattern, width, bin) for each bin that may match a capture."""
    widths = intervals.frame.groupBy("pattern").agg(
        collect_set("width").alias("widths")
    )
    limits = intervals.figures["n_labels"] or 1, intervals.figures["depth"] or 0
    candidate_patterns = (
        captures.select(
            col("url").alias("address"), _fetch_time(captures).alias("time")
        )
        .distinct()
        .withColumn("labels", host_labels(host_of("address")))
        .withColumn("segments", path_segments("address"))
        .select(
            "address", "time", explode(_covering_patterns(*limits)).alias("pattern")
        )
    )
    matched_patterns = join_lookup(candidate_patterns, materialize(widths), "pattern")
    by_width = matched_patterns.withColumn("width", explode("widths")).drop("widths")
    return by_width.withColumn("bin", expr("shiftright(time, width)"))


def _match_active_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return (address, time, n_active, decisive) for each URL and time matching an active entry."""
    intervals = _snapshot_binned_intervals(entries)
    bins = expr("sequence(shiftright(start, width), shiftright(end - 1, width))")
    binned = intervals.frame.withColumn("bin", explode(bins))
    candidates = join_lookup(
        _build_probe_keys(captures, intervals), binned, ["pattern", "width", "bin"]
    )
    is_block = (col("action") == "block").alias("blocks")
    precedence = struct("depth", "n_labels", is_block, "list_name", "pattern", "start")
    active = candidates.filter("start <= time AND time < end").groupBy(
        "address", "time"
    )
    return active.agg(count("*").alias("n_active"), F.max(precedence).alias("decisive"))


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each row (page_id, url, fetched_at) as of its fetch time, preserving duplicates.

    Adds ``keep``, the count ``n_active`` of matching active entries, and the ``list_name``,
    ``pattern`` and start time ``listed_since`` of the highest-precedence entry. Precedence goes to
    the longest path, then the longest host, then block over allow. Captures with no fetch time are
    evaluated against the final state of the lists, and captures with no URL are kept.
    """
    keys = {"address": col("url"), "time": _fetch_time(captures)}
    keyed = captures.select("page_id", "url", "fetched_at").withColumns(keys)
    return join_lookup(
        keyed, _match_active_entries(captures, entries), list(keys), "left"
    ).select(
        "page_id",
        "url",
        "fetched_at",
        (~col("decisive.blocks").eqNullSafe(True)).alias("keep"),
        coalesce("n_active", lit(0)).alias("n_active"),
        "decisive.list_name",
        "decisive.pattern",
        timestamp_micros(nullif(col("decisive.start"), lit(_ALWAYS))).alias(
            "listed_since"
        ),
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out the captures that ``evaluate_captures`` would block, preserving all columns."""
    matches = (
        _match_active_entries(captures, entries)
        .filter("decisive.blocks")
        .select("address", "time")
    )
    blocked = materialize(matches)
    is_blocked = (captures["url"] == blocked["address"]) & (
        _fetch_time(captures) == blocked["time"]
    )
    return captures.join(blocked, is_blocked, "anti")
