"""DataFrame writers. Every write uses overwrite mode."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, concat_ws, lit


def save(
    df: DataFrame, path: str, file_format: str = "parquet", **options: Any
) -> None:
    """Write ``df`` to the directory ``path``."""
    df.write.save(path, file_format, mode="overwrite", **options)


def write_table(df: DataFrame, path: str, **options: Any) -> DataFrame:
    """Write Parquet and return a DataFrame that reads it."""
    save(df, path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_with_metrics(
    df: DataFrame, path: str, metrics: dict[str, Column], **options: Any
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``write_table``, but also compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return write_table(observed_df, path, **options), observation.get


def write_lines(df: DataFrame, path: str) -> None:
    """Write each row as a comma-separated line without quoting. Nulls become empty fields."""
    fields = (coalesce(df[name].cast("string"), lit("")) for name in df.columns)
    save(df.select(concat_ws(",", *fields)), path, "text")
