"""Schemas and readers for the Parquet tables of a crawl warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from repostnet.scratch import scratch_path
from repostnet.sources.sinks import save

VERTEX_SCHEMA = "id STRING, name STRING, cnt BIGINT"
RELATION_SCHEMA = "md5 STRING, head_id STRING, head_name STRING, tail_id STRING, tail_name STRING, cnt BIGINT"
_EVENT_SCHEMA = "event_id BIGINT, logged_at TIMESTAMP, seen_at TIMESTAMP"
_LINE_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"

SCHEMAS = {
    "post_lines": _LINE_SCHEMA,
    "prior_post_lines": _LINE_SCHEMA,
    "relation_lines": _LINE_SCHEMA,
    "cluster_lines": _LINE_SCHEMA,
    "posts": VERTEX_SCHEMA,
    "relations": RELATION_SCHEMA,
    "post_feed": f"{_EVENT_SCHEMA}, {VERTEX_SCHEMA}",
    "relation_feed": f"{_EVENT_SCHEMA}, {RELATION_SCHEMA}",
    "account_reviews": "review_id BIGINT, name STRING, is_spam BOOLEAN, holdout BOOLEAN",
    "watchlist": "watch_id BIGINT, name STRING",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a warehouse table, which is a Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def restore_files(
    spark: SparkSession, data_dir: str, table: str, by_name: bool = False
) -> str:
    """Export a table of archived crawl lines to text files and return their scratch directory.

    With ``by_name`` the output is partitioned by ``file_name``, for jobs that need each line's
    source file. This requires a shuffle.
    """
    output_dir = scratch_path(spark, table)
    line = col("line")
    # Readers strip one trailing carriage return as part of the line ending, so add one to keep it.
    text = (
        when(line.endswith("\r"), concat(line, lit("\r"))).otherwise(line).alias("line")
    )
    lines_df = read_table(spark, data_dir, table).select("file_name", text)
    if by_name:
        save(
            lines_df.hint("rebalance", "file_name"),
            output_dir,
            "text",
            partitionBy="file_name",
        )
    else:
        save(lines_df.drop("file_name"), output_dir, "text")
    return output_dir
