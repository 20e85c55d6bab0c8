"""Streaming jobs that ingest raw files and feed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from repostnet.concurrency import run_concurrently
from repostnet.functions.times import MICROS_PER_HOUR, utc_day
from repostnet.operators.links import with_endpoint_keys
from repostnet.sources.feeds import EventLog
from repostnet.sources.lines import (
    VERTICES,
    validate_lines,
    get_rejected_lines,
    parse_valid_records,
)
from repostnet.sources.tables import VERTEX_SCHEMA
from repostnet.sources.versioned import VersionedTable
from repostnet.streaming.job import StreamJob


class CleanVertexFiles(StreamJob):
    """Aggregate incoming vertex files by id into ``vertices``, and quarantine invalid lines.

    Running totals are kept in Spark's state store, so a micro-batch writes only the ids it updated.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"{VERTEX_SCHEMA}, n_lines BIGINT"
        self.vertices = VersionedTable(spark, f"{output}/vertices", schema, ["id"])

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        by_id = parse_valid_records(lines_df, VERTICES).groupBy("id")
        return by_id.agg(
            F.min("name").alias("name"),
            F.sum("cnt").alias("cnt"),
            count("*").alias("n_lines"),
        )

    def writers(self, lines_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = get_rejected_lines(
            validate_lines(lines_df, VERTICES)
        ).writeStream.format("parquet")
        quarantine_writer = writer.option("path", f"{self.output}/quarantine")
        return {**super().writers(lines_df), "quarantine": quarantine_writer}

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.vertices.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.vertices.read()


class IngestRelations(StreamJob):
    """Deduplicate the relation feed and route each event to ``events`` or ``quarantine``.

    An event is marked late if it was logged more than ``allowed_delay`` microseconds after its
    event time. It is quarantined if it is missing a name, a count or an event time.
    """

    _SCHEMA = (
        "event_id BIGINT, status STRING, md5 STRING, head_key STRING, tail_key STRING, cnt BIGINT,"
        " head_id STRING, head_name STRING, tail_id STRING, tail_name STRING,"
        " logged_at TIMESTAMP, seen_at TIMESTAMP"
    )

    def __init__(
        self, spark: SparkSession, output: str, allowed_delay: int = MICROS_PER_HOUR
    ):
        super().__init__(spark, output)
        self.allowed_delay = allowed_delay
        self.events = EventLog(spark, f"{output}/events", self._SCHEMA)
        self.quarantine = EventLog(spark, f"{output}/quarantine", self._SCHEMA)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        has_names = (col("head_key") != "") & (col("tail_key") != "")
        delay = unix_micros("logged_at") - unix_micros("seen_at")
        status = (
            when(~has_names.eqNullSafe(True), "empty_name")
            .when(col("cnt").isNull(), "no_count")
            .when(col("seen_at").isNull(), "no_time")
            .when(delay > self.allowed_delay, "late")
            .otherwise("on_time")
        )
        return with_endpoint_keys(feed_df).withColumns(
            {"status": status, "log_day": utc_day("logged_at")}
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        is_valid = col("status").isin("on_time", "late")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.events.append_new(batch_df.filter(is_valid), batch_id),
            lambda: self.quarantine.append_new(batch_df.filter(~is_valid), batch_id),
        )

    def result(self) -> DataFrame:
        all_events_df = self.events.read().unionByName(self.quarantine.read())
        return all_events_df.select(
            "event_id", "log_day", "status", "md5", "head_key", "tail_key", "cnt"
        )
