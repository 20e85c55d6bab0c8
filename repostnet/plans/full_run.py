"""End-to-end pipeline: clean both raw files, recover ids and report connected components."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from repostnet.concurrency import run_concurrently
from repostnet.plans import cleaning
from repostnet.plans.job import file_job
from repostnet.plans.progress import ProgressTracker, invalidate_interrupted_run
from repostnet.sources.lines import RELATIONS, VERTICES
from repostnet.sources.tables import RELATION_SCHEMA, VERTEX_SCHEMA

STAGES = ("clean_vertices", "clean_relations", "recover_ids", "report")
WEIGHT_SOURCES = ("edges", "posts")

# The columns that the summaries read from the stage output tables.
_MEMBER_SCHEMA = "name_key STRING, label_name STRING, n_members BIGINT, total_weight BIGINT, weight BIGINT"
_ACCOUNT_SCHEMA = "name_key STRING, id STRING, listed BOOLEAN, n_ends BIGINT"


@dataclass(frozen=True)
class PipelineRun:
    """The stages of a pipeline run and summaries of their outputs.

    Only the two cleaning stages read text. They write typed tables for the two downstream stages.
    """

    spark: SparkSession
    vertex_path: str
    relation_path: str
    output: str
    weights: str

    @property
    def _clean_tables(self) -> list[str]:
        return [f"{self.output}/{stage}/table" for stage in STAGES[:2]]

    def _cleaned(self) -> list[DataFrame]:
        tables = zip(self._clean_tables, (VERTEX_SCHEMA, RELATION_SCHEMA))
        return [self.spark.read.schema(schema).parquet(path) for path, schema in tables]

    def clean_vertices(self) -> None:
        """Merge the raw vertex lines by id."""
        stage_dir = f"{self.output}/clean_vertices"
        cleaning.clean_for_later(self.spark, self.vertex_path, VERTICES, stage_dir)

    def clean_relations(self) -> None:
        """Merge the raw relation lines by digest."""
        stage_dir = f"{self.output}/clean_relations"
        cleaning.clean_for_later(self.spark, self.relation_path, RELATIONS, stage_dir)

    def recover_ids(self) -> None:
        """Repair the ids of the cleaned relations using the cleaned vertices."""
        with file_job(
            self.spark, self._clean_tables, f"{self.output}/recover_ids"
        ) as job:
            cleaning.write_recovered(job, *self._cleaned())

    def report(self) -> None:
        """Write the connected components report.

        Id recovery does not change the graph structure, so the two stages can run concurrently.
        """
        with file_job(self.spark, self._clean_tables, f"{self.output}/report") as job:
            vertices, relations = self._cleaned()
            posts = vertices if self.weights == "posts" else None
            components.write_component_report(relations, posts, job.output)

    def _members(self) -> DataFrame:
        members = self.spark.read.schema(_MEMBER_SCHEMA).parquet(
            f"{self.output}/report/members"
        )
        accounts = self.spark.read.schema(_ACCOUNT_SCHEMA).parquet(
            f"{self.output}/recover_ids/accounts"
        )
        return members.join(accounts, "name_key")

    def accounts(self) -> DataFrame:
        """Return each account's recovered id, weight and component statistics."""
        columns = [
            "label_name",
            "n_members",
            "total_weight",
            "name_key",
            "id",
            "weight",
        ]
        return self._members().select(columns)

    def components(self) -> DataFrame:
        """Return member, unresolved member and relation counts and total weight per component."""
        by_component = self._members().groupBy("label_name")
        return by_component.agg(
            count("*").alias("n_members"),
            count_if(~col("listed")).alias("n_unresolved"),
            expr("sum(n_ends) DIV 2").alias("n_relations"),
            F.sum("weight").alias("total_weight"),
        )


def full_run(
    spark: SparkSession,
    vertex_path: str,
    relation_path: str,
    output: str,
    weights: str = "edges",
    stage: str | None = None,
    fresh: bool = False,
) -> PipelineRun:
    """Clean both raw files, recover the ids and report the connected components.

    Each stage writes to ``<output>/<stage>`` and reads the output of upstream stages. ``weights``
    selects whether accounts are weighted by their "edges" or their "posts". After an interruption,
    the same call resumes from the last completed stage unless ``fresh`` is set. If ``stage`` is
    given, only that stage runs, and an interrupted run in the same directory will restart from the
    beginning, because its results may have changed.
    """
    if weights not in WEIGHT_SOURCES:
        raise ValueError(
            f"weights must be one of {', '.join(WEIGHT_SOURCES)}, not {weights!r}"
        )
    if stage is not None and stage not in STAGES:
        raise ValueError(f"the stage must be one of {', '.join(STAGES)}, not {stage!r}")
    run = PipelineRun(spark, vertex_path, relation_path, output, weights)
    if stage is not None:
        invalidate_interrupted_run(spark, output)
        getattr(run, stage)()
        return run

    progress = ProgressTracker(
        spark, [vertex_path, relation_path], output, weights, fresh
    )
    for concurrent_stages in (STAGES[:2], STAGES[2:]):
        run_concurrently(
            spark,
            *(partial(progress.stage, s, getattr(run, s)) for s in concurrent_stages),
        )
    progress.finish()
    return run
