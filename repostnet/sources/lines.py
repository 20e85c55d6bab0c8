"""Parse and validate crawl files: headerless comma-separated text without quoting.

Spark's CSV reader skips blank lines, turns empty fields into nulls and cannot report why a line is
malformed. Files are therefore read as text and split with column expressions, and every line gets
a validation status.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    left,
    length,
    size,
    split,
    struct,
    when,
)

from repostnet.functions.fields import parse_integer, strip_padding
from repostnet.sources.sinks import save

VALID = "valid"
# Validation statuses, in order of precedence.
STATUSES = ("blank", "field_count", "bad_count", "empty_name", VALID)

# A lone carriage return is padding, not a line separator.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class LineLayout:
    """The schema of a line type. The last field is the count; ``names`` must be non-empty."""

    kind: str
    fields: tuple[str, ...]
    names: tuple[str, ...]

    @cached_property
    def record(self) -> Column:
        """A struct of the typed fields parsed from ``_parts``. Missing fields are null."""
        values = {
            name: strip_padding(get("_parts", i)) for i, name in enumerate(self.fields)
        }
        values["cnt"] = parse_integer(values["cnt"])
        return struct(*(value.alias(name) for name, value in values.items()))

    @cached_property
    def status(self) -> Column:
        """The validation status of a line, based on its text, ``_parts`` and typed fields."""
        malformed_status = when(strip_padding(col("line")) == "", "blank").otherwise(
            "field_count"
        )
        return (
            when(size("_parts") != len(self.fields), malformed_status)
            .when(col("cnt").isNull(), "bad_count")
            .when(reduce(or_, (col(name) == "" for name in self.names)), "empty_name")
            .otherwise(VALID)
        )


VERTICES = LineLayout("vertices", ("id", "name", "cnt"), ("name",))
RELATIONS = LineLayout(
    "relations",
    ("md5", "head_id", "head_name", "tail_id", "tail_name", "cnt"),
    ("head_name", "tail_name"),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob as (file_name, line)."""
    return _with_source_file(spark.read.options(**_TEXT_OPTIONS).text(path))


def stream_lines(spark: SparkSession, landing_dir: str, **options: str) -> DataFrame:
    """Read each text file in a landing directory once, as a stream of (file_name, line)."""
    return _with_source_file(
        spark.readStream.options(**_TEXT_OPTIONS, **options).text(landing_dir)
    )


def _with_source_file(text_df: DataFrame) -> DataFrame:
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return text_df.select(
        col("_metadata.file_path").alias("file_name"), line.alias("line")
    )


def _parse_lines(lines_df: DataFrame, layout: LineLayout) -> DataFrame:
    split_df = lines_df.withColumn("_parts", split("line", ","))
    # Spark would inline the field expressions into every downstream filter, until the generated
    # method is too long for the JVM to compile. A generator blocks that predicate pushdown, so
    # each line is parsed once.
    return split_df.select("*", inline(array(layout.record))).withColumn(
        "status", layout.status
    )


def validate_lines(lines_df: DataFrame, layout: LineLayout) -> DataFrame:
    """Add a ``status`` and the layout's typed fields, which are null unless the line is valid."""
    is_valid = col("status") == VALID
    fields = (when(is_valid, col(field)).alias(field) for field in layout.fields)
    return _parse_lines(lines_df, layout).select(*lines_df.columns, "status", *fields)


def parse_valid_records(lines_df: DataFrame, layout: LineLayout) -> DataFrame:
    """Return the typed fields of the valid lines."""
    return (
        _parse_lines(lines_df, layout)
        .filter(col("status") == VALID)
        .select(*layout.fields)
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines as (file_name, line, reason)."""
    rejected_df = validated_df.filter(col("status") != VALID)
    return rejected_df.select("file_name", "line", col("status").alias("reason"))


def write_quarantine(validated_df: DataFrame, path: str) -> None:
    """Write the invalid lines as Parquet, overwriting any previous output."""
    save(get_rejected_lines(validated_df), path)


def read_records(spark: SparkSession, path: str, layout: LineLayout) -> DataFrame:
    """Read the valid records from a crawl file."""
    return parse_valid_records(read_lines(spark, path), layout)
