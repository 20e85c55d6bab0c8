"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from repostnet.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables under ``output``.

    Spark replays an interrupted micro-batch on restart, and ``apply`` is idempotent, so input is
    neither lost nor counted twice. Checkpoints are stored in ``<output>/_checkpoints`` because
    they are only valid together with the output tables.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the stored tables with one micro-batch of ``prepare``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result for all input processed so far from the stored tables."""

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name, without starting them."""
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        return {"main": writer.foreachBatch(self._apply_batch)}

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, str(batch_id))

    def start(self, *streams: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job, with a trigger such as ``processingTime="5 minutes"``."""
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output}/_checkpoints/{name}"
            )
            for name, writer in self.writers(*streams).items()
        ]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all new input since the last run, stop the queries, and return the result."""
        queries = self.start(*streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()
