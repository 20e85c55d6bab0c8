"""Helpers for building small inputs and comparing results."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repostnet.operators.links import to_links
from repostnet.sources.tables import RELATION_SCHEMA, SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the warehouse tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(query).to_arrow_table()


def in_order(records: Iterable[Iterable]) -> list[tuple]:
    """Return the records as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, records), key=lambda row: [(v is not None, v) for v in row]
    )


def _to_arrow(df: DataFrame | pa.Table) -> pa.Table:
    return df if isinstance(df, pa.Table) else df.toArrow()


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as sorted tuples."""
    return in_order(zip(*(column.to_pylist() for column in _to_arrow(df).columns)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-10, abs=0) if isinstance(value, float) else value


def assert_matches_sql(df: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    actual = _to_arrow(df)
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert collect_sorted_rows(actual) == [
        tuple(map(_approx_if_float, row)) for row in collect_sorted_rows(expected)
    ]


def make_df(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema.

    Uses Arrow to create a local relation, which Spark scans much faster than a list
    deserialized by Python tasks.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        dict(zip(arrow_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def make_relations_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    """Build a relations DataFrame from (head, tail) or (head, tail, cnt) tuples."""
    records = [
        (f"m{i}", "0", str(head), "0", str(tail), *(count or [1]))
        for i, (head, tail, *count) in enumerate(edges)
    ]
    return make_df(spark, records, RELATION_SCHEMA)


def make_links_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return to_links(make_relations_df(spark, edges))


@contextmanager
def at_most_jobs(spark: SparkSession, limit: int) -> Iterator[None]:
    """Assert that the block triggers at least one and at most ``limit`` Spark jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group_id)) <= limit


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the session's tasks while ``action`` runs."""
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_sc.listenerBus().waitUntilEmpty(120_000)
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def write_text_file(path: Path, *lines: str) -> str:
    """Write lines to a file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from a Spark text output directory in part-file order."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]
