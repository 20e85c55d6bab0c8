"""Shared infrastructure for jobs that process raw crawl files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when

from repostnet.concurrency import ActionSubmitter, side_work
from repostnet.scratch import materialize, scratch_scope
from repostnet.sources.files import validate_paths
from repostnet.sources.lines import (
    VALID,
    LineLayout,
    validate_lines,
    read_lines,
    write_quarantine,
)
from repostnet.sources.reports import validate_cluster_lines

# Input columns required by the graph jobs.
ENDPOINT_NAME_COLUMNS = ("head_name", "tail_name")
REPOST_COUNT_COLUMNS = (*ENDPOINT_NAME_COLUMNS, "cnt")
POST_COUNT_COLUMNS = ("name", "cnt")


@dataclass(frozen=True)
class FileJob:
    """A running job that owns the ``output`` directory. Created by ``file_job``.

    ``meanwhile`` submits a background write that does not block the job's next step. Each input is
    read and parsed once into a scratch table, which supplies both its valid and quarantined rows.
    """

    spark: SparkSession
    output: str
    meanwhile: ActionSubmitter

    def records(
        self,
        path: str,
        layout: LineLayout,
        name: str | None = None,
        distinct_lines: bool = False,
        fields: Sequence[str] = (),
    ) -> DataFrame:
        """Return the valid records of an input, optionally selecting only ``fields``.

        Invalid lines are written to ``quarantine/<name>``. With ``distinct_lines``, valid lines
        that are identical before trimming are deduplicated.
        """
        validated = validate_lines(read_lines(self.spark, path), layout)
        return self._accept(
            validated, name or layout.kind, fields or layout.fields, distinct_lines
        )

    def cluster_lists(self, path: str) -> DataFrame:
        """Return each valid cluster line's ``ids`` and write the rest to ``quarantine/clusters``."""
        return self._accept(
            validate_cluster_lines(read_lines(self.spark, path)), "clusters", ["ids"]
        )

    def _accept(
        self,
        validated: DataFrame,
        name: str,
        fields: Sequence[str],
        distinct_lines: bool = False,
    ) -> DataFrame:
        is_rejected = col("status") != VALID
        source_file = when(is_rejected, col("file_name")).alias("file_name")
        lines = validated.select("status", source_file, "line", *fields)
        if distinct_lines:
            # Give each rejected line a unique id so that duplicates are kept in the quarantine.
            rejected_row_id = when(is_rejected, monotonically_increasing_id())
            lines = (
                lines.withColumn("serial", rejected_row_id).distinct().drop("serial")
            )
        materialized = materialize(
            lines.withColumn("line", when(is_rejected, col("line")))
        )
        self.meanwhile(
            lambda: write_quarantine(materialized, f"{self.output}/quarantine/{name}")
        )
        return materialized.filter(~is_rejected).select(*fields)


@contextmanager
def file_job(spark: SparkSession, inputs: list[str], output: str) -> Iterator[FileJob]:
    """Validate paths and yield a job. On exit, await background writes and delete scratch data."""
    validate_paths(spark, inputs, output)
    with scratch_scope(spark), side_work(spark) as submit_action:
        yield FileJob(spark, output, submit_action)
