"""Operators over each account's time-ordered events.

A window partitioned only by account would put a hot key into a single task. To avoid this, each
operator processes time buckets first, then sorts only one summary row per bucket by account.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from repostnet.functions.fields import total
from repostnet.functions.times import MICROS_PER_MINUTE, time_bucket

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def build_name_versions(
    observations: DataFrame, latest_versions: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 name history from (id, seen_at, event_id, name_key) observations.

    Returns (id, version_no, name_key, valid_from, valid_to), one row per consecutive run of the
    same key. Duplicate events have no effect. ``latest_versions`` has the output schema and holds
    each id's last version that began before all of the observations. The history continues from
    that version, which is returned again with an updated ``valid_to``.
    """
    seed_events = latest_versions.select(
        "id",
        col("valid_from").alias("seen_at"),
        "name_key",
        col("version_no").alias("step"),
    )
    events = observations.withColumn("step", lit(1)).unionByName(
        seed_events, allowMissingColumns=True
    )

    bucket_window = Window.partitionBy("id", "slice").orderBy("seen_at", "event_id")
    runs = (
        events.withColumn("slice", time_bucket("seen_at", MICROS_PER_MINUTE))
        .withColumn(
            "same", lag("name_key").over(bucket_window).eqNullSafe(col("name_key"))
        )
        .filter(~col("same"))
        .withColumn(
            "run_no", F.sum("step").over(bucket_window.rowsBetween(*_CUMULATIVE_FRAME))
        )
        .withColumn("run_end", lead("seen_at").over(bucket_window))
    )
    bucket_summaries = runs.groupBy("id", "slice").agg(
        F.max("run_no").alias("n_runs"),
        min_by(struct("name_key", "seen_at", "run_end"), "run_no").alias("first"),
        max_by("name_key", "run_no").alias("last_key"),
    )

    asc_window = Window.partitionBy("id").orderBy("slice")
    desc_window = Window.partitionBy("id").orderBy(desc("slice"))
    # A run that continues from the previous bucket does not start a new version.
    is_continuation = col("goes_on")
    n_new_versions = col("n_runs") - is_continuation.cast("int")
    cumulative_versions = F.sum(n_new_versions).over(
        asc_window.rowsBetween(*_CUMULATIVE_FRAME)
    )
    first_start = when(is_continuation, col("first.run_end")).otherwise(
        col("first.seen_at")
    )
    bucket_offsets = bucket_summaries.withColumn(
        "goes_on", lag("last_key").over(asc_window).eqNullSafe(col("first.name_key"))
    ).select(
        "id",
        "slice",
        "goes_on",
        (cumulative_versions - col("n_runs")).alias("base"),
        F.min(first_start)
        .over(desc_window.rowsBetween(*_PRECEDING_ROWS_FRAME))
        .alias("next_start"),
    )
    version_starts = runs.join(bucket_offsets, ["id", "slice"]).filter(
        ~is_continuation | (col("run_no") > 1)
    )
    return version_starts.select(
        "id",
        (col("base") + col("run_no")).cast("int").alias("version_no"),
        "name_key",
        col("seen_at").alias("valid_from"),
        coalesce("run_end", "next_start").alias("valid_to"),
    )


def aggregate_activity_spans(events: DataFrame, max_gap: int) -> DataFrame:
    """Aggregate reposts into (tail_key, first_seen, last_seen, n_events, cnt) per time bucket.

    A bucket is ``max_gap`` microseconds long, so its events always belong to the same burst.
    """
    grouped = events.groupBy("tail_key", time_bucket("seen_at", max_gap).alias("slice"))
    return grouped.agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        count("*").alias("n_events"),
        total("cnt").alias("cnt"),
    ).drop("slice")


def with_burst_start(spans: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize spans by adding ``burst_start``. A gap over ``max_gap`` starts a new burst."""
    account_window = Window.partitionBy("tail_key").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        account_window.rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    is_continuation = unix_micros("first_seen") - unix_micros(previous_end) <= max_gap
    new_burst_start = when(is_continuation, None).otherwise(col("first_seen"))
    return spans.withColumn("burst_start", new_burst_start).withColumn(
        "burst_start",
        F.max("burst_start").over(account_window.rowsBetween(*_CUMULATIVE_FRAME)),
    )


def assign_time_buckets(events: DataFrame, tolerance: int) -> DataFrame:
    """Add the time bucket ``cell`` used to match query rows to observations.

    A query row (null ``id``) stays in its own bucket; an observation is also replicated to both
    adjacent buckets.
    """
    bucket = time_bucket("seen_at", tolerance)
    radius = col("id").isNotNull().cast("int")
    return events.withColumn(
        "cell", explode(sequence(bucket - radius, bucket + radius))
    )


def match_nearest_observations(bucketed_events: DataFrame, tolerance: int) -> DataFrame:
    """Return (name_key, seen_at, post_event_id, found_id) for each queried key and timestamp.

    Matches query rows (null ``id``) to the nearest observation of the same key within
    ``tolerance`` microseconds, breaking ties by smallest event id. Sorted windows avoid joining
    each query row to every observation.
    """
    observation = when(col("id").isNotNull(), struct("event_id", "id", "seen_at"))
    events_by_time = bucketed_events.groupBy("name_key", "cell", "seen_at").agg(
        F.min(observation).alias("sighting"), bool_or(col("id").isNull()).alias("asked")
    )

    def get_last_observation(order_by: Column) -> Column:
        window = (
            Window.partitionBy("name_key", "cell")
            .orderBy(order_by)
            .rowsBetween(*_CUMULATIVE_FRAME)
        )
        return last("sighting", ignorenulls=True).over(window)

    def build_sort_key(direction: str) -> Column:
        distance = F.abs(unix_micros(f"{direction}.seen_at") - unix_micros("seen_at"))
        fields = distance.alias("distance"), f"{direction}.event_id", f"{direction}.id"
        return when(distance <= tolerance, struct(*fields))

    candidates = {
        "before": get_last_observation(asc("seen_at")),
        "after": get_last_observation(desc("seen_at")),
    }
    nearest = least(build_sort_key("before"), build_sort_key("after"))
    return (
        events_by_time.withColumns(candidates)
        .filter("asked")
        .select(
            "name_key",
            "seen_at",
            nearest["event_id"].alias("post_event_id"),
            nearest["id"].alias("found_id"),
        )
    )
