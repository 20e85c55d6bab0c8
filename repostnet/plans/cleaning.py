"""Jobs that load, clean, repair and compare raw crawl files.

Each job writes to its own directories under ``output`` and overwrites them on a rerun. Invalid
lines never fail a job: they are written to ``quarantine/<input>`` with their source file, text and
rejection reason. Each job returns its main result, read back from its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from repostnet.concurrency import run_concurrently
from repostnet.operators import cleaning, diff, recovery
from repostnet.operators.links import to_links
from repostnet.plans.job import FileJob, file_job
from repostnet.sources.lines import (
    RELATIONS,
    VERTICES,
    LineLayout,
    read_lines,
    read_records,
)
from repostnet.sources.sinks import write_lines, write_table


def load_vertex_file(spark: SparkSession, vertex_path: str, output: str) -> DataFrame:
    """Load every valid line of a raw vertex file into the typed table ``vertices``."""
    with file_job(spark, [vertex_path], output) as job:
        return write_table(job.records(vertex_path, VERTICES), f"{output}/vertices")


def load_relation_file(
    spark: SparkSession, relation_path: str, output: str
) -> DataFrame:
    """Load the distinct records of a raw relation file into the typed table ``relations``."""
    with file_job(spark, [relation_path], output) as job:
        records = job.records(relation_path, RELATIONS)
        return write_table(cleaning.deduplicate_records(records), f"{output}/relations")


def clean_vertex_file(spark: SparkSession, vertex_path: str, output: str) -> DataFrame:
    """Merge records with duplicate account ids and write id,name,cnt lines to ``vertices``."""
    with file_job(spark, [vertex_path], output) as job:
        records = job.records(vertex_path, VERTICES)
        write_lines(cleaning.clean_vertices(records), f"{output}/vertices")
        return read_records(spark, f"{output}/vertices", VERTICES)


def clean_relation_file(
    spark: SparkSession, relation_path: str, output: str
) -> DataFrame:
    """Merge records with duplicate digests and write six-field lines to ``relations``."""
    with file_job(spark, [relation_path], output) as job:
        records = job.records(relation_path, RELATIONS)
        write_lines(cleaning.clean_relations(records), f"{output}/relations")
        return read_records(spark, f"{output}/relations", RELATIONS)


def clean_for_later(
    spark: SparkSession, path: str, layout: LineLayout, output: str
) -> None:
    """Clean a raw file and write it both as text and as a typed ``table`` for downstream jobs."""
    clean_records = (
        cleaning.clean_vertices if layout is VERTICES else cleaning.clean_relations
    )
    with file_job(spark, [path], output) as job:
        cleaned = write_table(
            clean_records(job.records(path, layout)), f"{output}/table"
        )
        write_lines(cleaned, f"{output}/{layout.kind}")


def _load_vertices_and_relations(
    job: FileJob, vertex_path: str, relation_path: str
) -> list[DataFrame]:
    return run_concurrently(
        job.spark,
        lambda: job.records(vertex_path, VERTICES),
        lambda: job.records(relation_path, RELATIONS),
    )


def write_recovered(job: FileJob, vertices: DataFrame, relations: DataFrame) -> None:
    """Write the outputs of ``recover_relation_ids`` for records that are already parsed."""
    links = to_links(relations)
    resolved = write_table(
        recovery.resolve_vertices(vertices, links), f"{job.output}/accounts"
    )
    unresolved = recovery.unresolved_vertices(resolved).drop("name_key")
    job.meanwhile(lambda: write_lines(unresolved, f"{job.output}/unresolved"))
    write_lines(recovery.recover_ids(links, resolved), f"{job.output}/relations")


def recover_relation_ids(
    spark: SparkSession, vertex_path: str, relation_path: str, output: str
) -> DataFrame:
    """Repair the ids of every relation from the vertex file, matching by name key.

    Writes the repaired lines to ``relations``, the accounts missing from the vertex file to
    ``unresolved`` as id,name,0, and the id and name chosen for each key to the table ``accounts``.
    """
    with file_job(spark, [vertex_path, relation_path], output) as job:
        write_recovered(
            job, *_load_vertices_and_relations(job, vertex_path, relation_path)
        )
        return read_records(spark, f"{output}/relations", RELATIONS)


def fill_relation_ids(
    spark: SparkSession, vertex_path: str, relation_path: str, output: str
) -> DataFrame:
    """Fill a relation file's unknown ids by exact name and write the result to ``relations``."""
    with file_job(spark, [vertex_path, relation_path], output) as job:
        vertices, relations = _load_vertices_and_relations(
            job, vertex_path, relation_path
        )
        write_lines(
            recovery.fill_missing_ids(vertices, relations), f"{output}/relations"
        )
        return read_records(spark, f"{output}/relations", RELATIONS)


def diff_vertex_files(
    spark: SparkSession, first_path: str, second_path: str, output: str
) -> DataFrame:
    """Compare two vertex files by exact name and write name,code lines to ``diff``.

    The code is 0 for a name found only in the first file, -1 for a name found only in the second,
    and k for a shared name that appears on k > 1 lines of the first file.
    """
    with file_job(spark, [first_path, second_path], output) as job:
        first_df, second_df = run_concurrently(
            spark,
            lambda: job.records(first_path, VERTICES, "first", fields=["name"]),
            lambda: job.records(second_path, VERTICES, "second", fields=["name"]),
        )
        write_lines(diff.diff_by_name(first_df, second_df), f"{output}/diff")
    fields = split("line", ",")
    diff_lines = read_lines(spark, f"{output}/diff")
    return diff_lines.select(
        fields[0].alias("name"), fields[1].cast("bigint").alias("code")
    )
