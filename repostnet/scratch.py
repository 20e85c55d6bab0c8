"""Intermediate tables in the cluster's shared checkpoint folder.

Iterative jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. A
materialized table survives executor loss and gives the optimiser accurate size statistics, so
Spark broadcasts it only if it is actually small.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from repostnet.sources import files
from repostnet.sources.sinks import write_table_with_metrics, write_table

# Scratch columns are mostly unique keys, so dictionary encoding only adds overhead.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RUN_FOLDER_NAME = f"repostnet-{uuid.uuid4().hex}"
_run_folders: set[str] = set()
_scope_folder: ContextVar[str] = ContextVar("scope_folder")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="repostnet-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path under this run's subfolder of the shared checkpoint folder."""
    run_folder = f"{get_checkpoint_folder(spark)}/{_RUN_FOLDER_NAME}"
    _run_folders.add(run_folder)
    return f"{_scope_folder.get(run_folder)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block.

    Use this for work that writes its results elsewhere. Without it, a streaming query would leak
    scratch tables on every micro-batch.
    """
    scope_path = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        remove_owned_folder(spark, scope_path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables, invalidating any DataFrames that read them."""
    while _run_folders:
        remove_owned_folder(spark, _run_folders.pop())


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this process."""
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class BucketedTable:
    """A scratch table bucketed by ``keys``, so joins and aggregations on them do not shuffle it."""

    spark: SparkSession
    keys: Sequence[str]
    n_buckets: int
    _name: str
    _path: str

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Repartition it by the keys first, or each task writes to every bucket."""
        writer = df.write.bucketBy(self.n_buckets, *self.keys).sortBy(*self.keys)
        writer.saveAsTable(
            self._name, "parquet", "append", path=self._path, compression="zstd"
        )

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self.spark.table(self._name)


@contextmanager
def bucketed_table(
    spark: SparkSession, keys: Sequence[str], n_buckets: int
) -> Iterator[BucketedTable]:
    """Yield a temporary bucketed table, removing its catalog entry and files on exit."""
    table_name = f"repostnet_{uuid.uuid4().hex}"
    path = scratch_path(spark, "buckets")
    # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
    fs, hadoop_path = files.resolve_path(spark, path)
    path = fs.makeQualified(hadoop_path).toString()
    try:
        yield BucketedTable(spark, keys, n_buckets, table_name, path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        remove_owned_folder(spark, path)


@dataclass(frozen=True)
class Snapshot:
    """A scratch table and the metrics collected while writing it."""

    frame: DataFrame
    figures: dict[str, Any]
    _path: str

    @property
    def n_rows(self) -> int:
        return self.figures["n_rows"]


def create_snapshot(
    df: DataFrame, replaces: Snapshot | None = None, **metrics: Column
) -> Snapshot:
    """Write ``df`` to a scratch table, collecting its row count and the given ``metrics``.

    The ``replaces`` snapshot is deleted after the write, so a loop keeps one copy of its state.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    snapshot_df, metric_values = write_table_with_metrics(
        df, path, {"n_rows": count("*"), **metrics}, **_NO_DICTIONARY_OPTIONS
    )
    if replaces is not None:
        remove_owned_folder(spark, replaces._path)
    return Snapshot(snapshot_df, metric_values, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it."""
    return write_table(df, scratch_path(df.sparkSession), **_NO_DICTIONARY_OPTIONS)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files as soon as the write completes."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
