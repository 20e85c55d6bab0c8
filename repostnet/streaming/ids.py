"""Streaming jobs that resolve the names on incoming relations to account ids."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from repostnet.functions.names import nullify_unknown_id
from repostnet.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day
from repostnet.operators.links import SIDES, ends, with_name_key, to_links
from repostnet.operators.recovery import build_id_lookup
from repostnet.operators.skew import join_lookup
from repostnet.operators.timelines import (
    assign_time_buckets,
    match_nearest_observations,
)
from repostnet.scratch import materialize
from repostnet.sources.feeds import EventLog, collect_distinct_days
from repostnet.sources.versioned import VersionedTable
from repostnet.streaming.job import StreamJob


class RecoverIds(StreamJob):
    """Repair the ids of incoming relations from the vertex table ``posts``.

    Appends them to ``relations``, and the endpoints with no id in ``posts`` to ``unresolved``.
    """

    def __init__(self, spark: SparkSession, output: str, posts: DataFrame):
        super().__init__(spark, output)
        self._ids = materialize(build_id_lookup(posts).dropna())
        self.relations = EventLog(
            spark,
            f"{output}/relations",
            "event_id BIGINT, md5 STRING, head_key STRING, head_id STRING, head_found BOOLEAN,"
            " tail_key STRING, tail_id STRING, tail_found BOOLEAN, cnt BIGINT",
        )
        self.unresolved = EventLog(
            spark,
            f"{output}/unresolved",
            "event_id BIGINT, side STRING, name_key STRING, id STRING",
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        links_df = to_links(feed_df).withColumn("log_day", utc_day("logged_at"))
        return links_df.drop("head_name", "tail_name", "logged_at", "seen_at")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        for side in SIDES:
            resolved_cols = {
                f"{side}_id": coalesce("listed_id", f"{side}_id"),
                f"{side}_found": col("listed_id").isNotNull(),
            }
            joined_df = join_lookup(
                batch_df,
                self._ids.toDF(f"{side}_key", "listed_id"),
                f"{side}_key",
                "left",
            )
            batch_df = joined_df.withColumns(resolved_cols).drop("listed_id")
        new_df = self.relations.append_new(batch_df, batch_id)
        endpoints_df = ends(
            new_df, "side", "name_key", "id", "found", keep=["event_id", "log_day"]
        )
        self.unresolved.append(
            endpoints_df.filter(~col("found")).drop("found"), batch_id
        )

    def result(self) -> DataFrame:
        return self.relations.read().drop("log_day", "batch")


class NewVertices(StreamJob):
    """Record in ``vertices`` the first occurrence of each linked account missing from ``posts``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, posts: DataFrame):
        super().__init__(spark, output)
        self._listed = materialize(with_name_key(posts).select("name_key").distinct())
        self.vertices = VersionedTable(
            spark,
            f"{output}/vertices",
            "name_key STRING, first_event_id BIGINT, first_logged_at TIMESTAMP",
            ["name_key"],
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        endpoints_df = ends(
            to_links(feed_df), "name_key", keep=["logged_at", "event_id"]
        )
        return endpoints_df.groupBy("name_key").agg(
            min_by("event_id", struct("logged_at", "event_id")).alias("first_event_id"),
            F.min("logged_at").alias("first_logged_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        # Join after aggregating, so that a hot account is a single row and cannot skew the join.
        self.vertices.merge(
            batch_df.join(self._listed, "name_key", "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self.vertices.read()


class MatchIds(StreamJob):
    """Resolve unknown head ids from the post with the same name that is nearest in event time.

    A relation without a head id is a lookup request, and a post with a known id is an observation.
    A stream-stream join would drop those that fall behind its watermark. Instead both are logged
    by day, and each micro-batch rematches the requests near its events and upserts the results
    into the ``matches`` table.
    """

    def __init__(
        self, spark: SparkSession, output: str, tolerance: int = MICROS_PER_HOUR
    ):
        if not 0 < tolerance <= MICROS_PER_DAY // 2:
            raise ValueError("the tolerance must be positive and at most twelve hours")
        super().__init__(spark, output)
        self.tolerance = tolerance
        self._events = EventLog(
            spark,
            f"{output}/events",
            "feed STRING, event_id BIGINT, seen_at TIMESTAMP, name_key STRING, id STRING",
            day="seen_day",
            identity=["feed", "event_id"],
        )
        self.matches = VersionedTable(
            spark,
            f"{output}/matches",
            "event_id BIGINT, head_key STRING, post_event_id BIGINT, found_id STRING",
            ["event_id"],
        )

    def prepare(
        self, relation_feed_df: DataFrame, post_feed_df: DataFrame
    ) -> DataFrame:
        requests_df = relation_feed_df.filter(
            nullify_unknown_id("head_id").isNull()
        ).withColumns(
            {
                "feed": lit("relation"),
                "name": col("head_name"),
                "id": nullify_unknown_id("head_id"),
            }
        )
        observations_df = post_feed_df.filter(
            nullify_unknown_id("id").isNotNull()
        ).withColumn("feed", lit("post"))
        columns = ["feed", "event_id", "seen_at", "name_key", "id"]
        events_df = (
            with_name_key(requests_df)
            .select(columns)
            .unionByName(with_name_key(observations_df).select(columns))
        )
        return events_df.dropna(subset="seen_at").withColumn(
            "seen_day", utc_day("seen_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = self._events.append_new(batch_df, batch_id)
        nearby_days = {
            str(date.fromisoformat(day) + timedelta(days=offset))
            for day in collect_distinct_days(new_df.select("seen_day"))
            for offset in (-1, 0, 1)
        }
        join_keys = ["name_key", "cell"]
        is_request = col("id").isNull()
        logged_df = assign_time_buckets(self._events.read(nearby_days), self.tolerance)
        affected_keys_df = (
            assign_time_buckets(new_df, self.tolerance).select(join_keys).distinct()
        )
        requests_df = materialize(
            join_lookup(
                logged_df.filter(is_request), affected_keys_df, join_keys, "left_semi"
            )
        )
        request_keys_df = requests_df.select(join_keys).distinct()
        observations_df = join_lookup(
            logged_df.filter(~is_request), request_keys_df, join_keys, "left_semi"
        )

        nearest_df = match_nearest_observations(
            requests_df.unionByName(observations_df), self.tolerance
        )
        matched_df = join_lookup(requests_df, nearest_df, ["name_key", "seen_at"])
        self.matches.merge(
            matched_df.withColumnRenamed("name_key", "head_key"), batch_id
        )

    def result(self) -> DataFrame:
        return self.matches.read()
