"""File utilities for any Hadoop file system: local disk, HDFS or an object store."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = resolve_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob."""
    return len(_glob_status(spark, pattern)) > 0


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or [] if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_hadoop_class(spark, "fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so readers never see a partial write."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def describe(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of each match, for input change detection."""
    fs, _ = resolve_path(spark, pattern)
    return [
        (
            status.getPath().toString(),
            fs.getContentSummary(status.getPath()).getLength(),
            status.getModificationTime(),
        )
        for status in _glob_status(spark, pattern)
    ]


def validate_paths(spark: SparkSession, inputs: Iterable[str], output: str) -> None:
    """Raise ValueError if an input is missing, or the output path is empty or overlaps an input.

    An overlapping output would overwrite the input or be read as part of it.
    """
    if not output:
        raise ValueError("the output path is empty")
    output_prefix = _as_prefix(resolve_path(spark, output)[1])
    for path in inputs:
        matches = _glob_status(spark, path) if path else []
        if not matches:
            raise ValueError(f"input not found: {path!r}")
        for input_prefix in (_as_prefix(status.getPath()) for status in matches):
            if input_prefix.startswith(output_prefix) or output_prefix.startswith(
                input_prefix
            ):
                raise ValueError(f"output {output!r} overlaps input {path!r}")


def _as_prefix(hadoop_path) -> str:
    return hadoop_path.toString().rstrip("/") + "/"
