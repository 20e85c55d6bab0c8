"""Read at-least-once feeds as streams or daily batches, and store them in a deduplicated log."""

from collections.abc import Collection, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from repostnet.functions.times import utc_day
from repostnet.sources import files
from repostnet.sources.sinks import save
from repostnet.sources.tables import SCHEMAS

# Cap the micro-batch size so that a restart during a backlog reprocesses little data.
BATCH_LIMIT = {"maxBytesPerTrigger": str(64 << 30)}


def stream_feed(
    spark: SparkSession, path: str, feed_name: str, **rate_limit: str
) -> DataFrame:
    """Stream "post_feed" or "relation_feed" from a Parquet file or a landing directory."""
    fs, hadoop_path = files.resolve_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return (
        spark.readStream.schema(SCHEMAS[feed_name])
        .options(**(rate_limit or BATCH_LIMIT))
        .parquet(path)
    )


def day_start(day: str) -> datetime:
    """Return midnight UTC for a YYYY-MM-DD date string."""
    return datetime.fromisoformat(day).replace(tzinfo=UTC)


def collect_distinct_days(days_df: DataFrame) -> list[str]:
    """Collect the sorted distinct days of a single column. One row per day fits on the driver."""
    return sorted(day for (day,) in days_df.distinct().collect())


def split_daily_deliveries(
    feed_df: DataFrame, applied: Collection[str]
) -> tuple[DataFrame, list[str]]:
    """Split a feed into batches by UTC day of ``logged_at``, skipping the ids in ``applied``.

    Returns the pending events with their batch id in ``batch``, and the pending batch ids, oldest
    first. A batch id combines the day and its row count, so a day that has gained rows since it
    was last applied becomes a new batch and its late-arriving events are not lost.
    """
    log_day = utc_day("logged_at")
    batch_ids = {
        date: f"{date}_{n}"
        for date, n in sorted(feed_df.groupBy(log_day).count().collect())
    }
    pending = {
        date: batch_id
        for date, batch_id in batch_ids.items()
        if batch_id not in applied
    }
    if not pending:
        return feed_df.limit(0), []
    batch_col = map_from_arrays(lit(list(pending)), lit(list(pending.values())))[
        log_day
    ]
    recent_df = feed_df.filter(col("logged_at") >= day_start(min(pending)))
    return recent_df.withColumn("batch", batch_col).dropna(subset="batch"), list(
        pending.values()
    )


class EventLog:
    """An append-only Parquet table, partitioned as ``<day>=YYYY-MM-DD/batch=<batch_id>``.

    Deduplicates redelivered events however late they arrive. A watermark cannot guarantee that,
    and a state store would grow without bound. A redelivery repeats the whole row, so the original
    must be in the same day partition, and only those partitions are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str = "log_day",
        identity: Sequence[str] = ("event_id",),
    ):
        self.spark = spark
        self.path = path
        self.day = day
        self.identity = list(identity)
        self._stored_schema = f"{schema}, {day} STRING, batch STRING"

    def days(self) -> set[str]:
        """Return the days that have a partition."""
        prefix = f"{self.day}="
        names = files.list_names(self.spark, self.path)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given day partitions, or all of them by default."""
        selected_days = self.days() if days is None else self.days().intersection(days)
        reader = self.spark.read.schema(self._stored_schema)
        if not selected_days:
            # limit(0) tells the optimiser the relation is empty, so it eliminates joins with it.
            return reader.parquet().limit(0)
        partition_paths = (
            f"{self.path}/{self.day}={day}" for day in sorted(selected_days)
        )
        return reader.option("basePath", self.path).parquet(*partition_paths)

    def write(self, df: DataFrame) -> None:
        """Write rows that have day and ``batch`` columns, overwriting the matching partitions."""
        save(
            df,
            self.path,
            partitionBy=[self.day, "batch"],
            partitionOverwriteMode="dynamic",
        )

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append one batch idempotently."""
        self.write(df.withColumn("batch", lit(batch_id)))

    def append_new(self, events_df: DataFrame, batch_id: str) -> DataFrame:
        """Deduplicate events within and across batches, then append and return the new ones."""
        # Collecting the days costs a pass over the events; an empty log has no partitions to prune.
        days = (
            collect_distinct_days(events_df.select(self.day)) if self.days() else None
        )
        existing_df = self.read(days).filter(col("batch") != batch_id)
        self.append(
            events_df.distinct().join(existing_df, self.identity, "left_anti"), batch_id
        )
        return self.read(days).filter(col("batch") == batch_id).drop("batch")
