"""Streaming jobs that maintain hourly weights, repost bursts and connected components."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from repostnet.functions.fields import total
from repostnet.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    hour_start,
    utc_day,
)
from repostnet.operators.links import ends, to_links
from repostnet.operators.timelines import aggregate_activity_spans, with_burst_start
from repostnet.plans.maintenance import ComponentLabels
from repostnet.sources.feeds import EventLog
from repostnet.sources.versioned import PART, VersionedTable
from repostnet.streaming.job import StreamJob

_REPOST_SCHEMA = (
    "event_id BIGINT, logged_at TIMESTAMP, seen_at TIMESTAMP, head_key STRING, tail_key STRING,"
    " cnt BIGINT"
)


def _extract_reposts(feed_df: DataFrame) -> DataFrame:
    columns = ["event_id", "logged_at", "seen_at", "head_key", "tail_key", "cnt"]
    return to_links(feed_df).select(*columns, utc_day("logged_at").alias("log_day"))


def _build_day_filter(events_df: DataFrame, time_col: str, margin: int = 0) -> Column:
    """Build a day partition filter starting ``margin`` microseconds before the earliest event."""
    (min_day,) = events_df.agg(
        utc_day(timestamp_micros(F.min(unix_micros(time_col)) - margin))
    ).first()
    return col(PART) >= lit(min_day)


class HourlyWeights(StreamJob):
    """Maintain each account's relation weight per UTC hour of event time in the ``hours`` table.

    Events with no event time, or logged more than ``allowed_delay`` microseconds after it, go to
    ``set_aside``. Unlike a watermark, this check depends only on the event itself, so arrival
    order does not affect the result.
    """

    def __init__(
        self, spark: SparkSession, output: str, allowed_delay: int = MICROS_PER_DAY
    ):
        super().__init__(spark, output)
        self.allowed_delay = allowed_delay
        self._events = EventLog(spark, f"{output}/events", _REPOST_SCHEMA)
        self.set_aside = EventLog(spark, f"{output}/set_aside", _REPOST_SCHEMA)
        self.hours = VersionedTable(
            spark,
            f"{output}/hours",
            "hour_start TIMESTAMP, name_key STRING, n_ends BIGINT, weight BIGINT",
            ["hour_start", "name_key"],
            layout=utc_day("hour_start"),
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return _extract_reposts(feed_df)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in self.hours.deliveries():
            return
        new_df = self._events.append_new(batch_df, batch_id)
        delay = unix_micros("logged_at") - unix_micros("seen_at")
        is_on_time = (delay <= self.allowed_delay).eqNullSafe(True)
        self.set_aside.append(new_df.filter(~is_on_time), batch_id)

        key_cols = self.hours.key
        on_time_df = new_df.filter(is_on_time).withColumn(
            "hour_start", hour_start("seen_at")
        )
        by_hour = ends(on_time_df, "name_key", keep=["hour_start", "cnt"]).groupBy(
            key_cols
        )
        delta_df = by_hour.agg(count("*").alias("n_ends"), total("cnt").alias("weight"))
        stored_df = self.hours.rows_for(
            delta_df.select(key_cols),
            within=_build_day_filter(on_time_df, "hour_start"),
        )
        sums = (F.sum(metric).alias(metric) for metric in ("n_ends", "weight"))
        self.hours.merge(
            delta_df.unionByName(stored_df).groupBy(key_cols).agg(*sums), batch_id
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class RepostBursts(StreamJob):
    """Sessionize reposts of each account into bursts with no gap over ``max_gap`` microseconds.

    The ``bursts`` table also holds sessions with fewer than ``min_events`` events. No session is
    ever final, because a late event may extend one or merge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_gap: int = 30 * MICROS_PER_MINUTE,
        min_events: int = 3,
    ):
        super().__init__(spark, output)
        self.max_gap = max_gap
        self.min_events = min_events
        self._events = EventLog(spark, f"{output}/events", _REPOST_SCHEMA)
        self.bursts = VersionedTable(
            spark,
            f"{output}/bursts",
            "tail_key STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, n_events BIGINT,"
            " cnt BIGINT",
            ["tail_key", "first_seen"],
            layout=utc_day("last_seen"),
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return _extract_reposts(feed_df).dropna(subset="seen_at")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in self.bursts.deliveries():
            return
        new_df = self._events.append_new(batch_df, batch_id)
        new_spans_df = aggregate_activity_spans(new_df, self.max_gap)
        day_filter = _build_day_filter(new_df, "seen_at", margin=self.max_gap)
        stored_df = self.bursts.rows_for(new_df.select("tail_key"), within=day_filter)
        spans_df = new_spans_df.withColumn("is_new", lit(True)).unionByName(
            stored_df.withColumn("is_new", lit(False))
        )
        spans_df = with_burst_start(spans_df, self.max_gap)
        merged_df = spans_df.groupBy(
            "tail_key", col("burst_start").alias("first_seen")
        ).agg(
            F.max("last_seen").alias("last_seen"),
            F.sum("n_events").alias("n_events"),
            F.sum("cnt").alias("cnt"),
            bool_or("is_new").alias("changed"),
        )
        superseded_df = spans_df.filter(
            ~col("is_new") & (col("first_seen") != col("burst_start"))
        )
        self.bursts.merge(merged_df.filter("changed"), batch_id, deleted=superseded_df)

    def result(self) -> DataFrame:
        return self.bursts.read().filter(col("n_events") >= self.min_events)


class LiveComponents(StreamJob):
    """Update the component ``labels`` incrementally. Reapplying a redelivered link is a no-op."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.labels = ComponentLabels(spark, f"{output}/labels")

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.select("head_name", "tail_name")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.labels.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.labels.with_sizes()
