"""Jobs for legacy outputs, whose vertex ids were 32-bit hashes of the name key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from repostnet.graph import legacy
from repostnet.operators.links import to_links
from repostnet.plans.job import ENDPOINT_NAME_COLUMNS, POST_COUNT_COLUMNS, file_job
from repostnet.sources.lines import RELATIONS, VERTICES
from repostnet.sources.reports import (
    explode_cluster_members,
    merge_overlapping_clusters,
    write_cluster_lists,
    write_lists,
    write_report,
)
from repostnet.sources.sinks import write_lines, write_table


def audit_cluster_lists(
    spark: SparkSession, relation_path: str, cluster_path: str, output: str
) -> DataFrame:
    """Validate 32-bit cluster lists against a relation file and write the ``findings`` table.

    Lists from an unconverged run produce accounts in multiple clusters and links between clusters.
    Lists from a different crawl also produce accounts with no cluster.
    """
    with file_job(spark, [relation_path, cluster_path], output) as job:
        links = to_links(
            job.records(relation_path, RELATIONS, fields=ENDPOINT_NAME_COLUMNS)
        )
        findings = legacy.audit_clusters(
            links, explode_cluster_members(job.cluster_lists(cluster_path))
        )
        return write_table(findings, f"{output}/findings")


def repair_cluster_lists(
    spark: SparkSession,
    vertex_path: str,
    relation_path: str,
    cluster_path: str,
    output: str,
) -> DataFrame:
    """Repair unconverged 32-bit cluster lists by merging all lists that share an id.

    Writes the merged lists to ``clusters``, along with a ``report`` and a typed ``members`` table.
    """
    with file_job(spark, [vertex_path, relation_path, cluster_path], output) as job:
        named_members = legacy.name_members(
            merge_overlapping_clusters(job.cluster_lists(cluster_path)),
            to_links(
                job.records(relation_path, RELATIONS, fields=ENDPOINT_NAME_COLUMNS)
            ),
            job.records(vertex_path, VERTICES, fields=POST_COUNT_COLUMNS),
        )
        members = write_table(named_members, f"{output}/members")
        job.meanwhile(lambda: write_cluster_lists(members, f"{output}/clusters"))
        report_df = members.withColumnsRenamed(
            {"cluster_id": "label_name", "vid": "name_key"}
        )
        write_report(report_df, f"{output}/report", ["n_members"])
        return members


def export_numeric_components(
    spark: SparkSession, relation_path: str, output: str
) -> DataFrame:
    """Export the connected components of a relation file for tools that expect 32-bit ids.

    Writes ``labels`` (one name,label line per vertex), ``edges`` (lines with a label, its vertex
    count and every head-->tail edge) and ``links`` (the same data as a typed table). Identical
    lines are deduplicated, and names that hash to the same id are treated as one vertex.
    """
    with file_job(spark, [relation_path], output) as job:
        relations = job.records(
            relation_path, RELATIONS, distinct_lines=True, fields=ENDPOINT_NAME_COLUMNS
        )
        vertices, labelled_links = legacy.numeric_components(to_links(relations))
        job.meanwhile(
            lambda: write_lines(vertices.select("name", "label"), f"{output}/labels")
        )
        links = write_table(labelled_links, f"{output}/links")
        edge_col = concat_ws("-->", "head_vid", "tail_vid")
        write_lists(
            links, f"{output}/edges", ["label", "n_vertices"], edge_col, "n_edges"
        )
        return links
