"""Registry of queries by name, used by the CLI."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from repostnet.queries import (
    accounts,
    crawl_files,
    estimates,
    groups,
    models,
    streams,
    structure,
    updates,
)
from repostnet.sources.files import validate_paths
from repostnet.sources.sinks import write_table

QUERIES = {
    name: function
    for module in (
        accounts,
        crawl_files,
        estimates,
        groups,
        models,
        streams,
        structure,
        updates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a query on the warehouse in ``data_dir`` and write the ``result`` table."""
    validate_paths(spark, [data_dir], output)
    return write_table(QUERIES[name](spark, data_dir), f"{output}/result")
