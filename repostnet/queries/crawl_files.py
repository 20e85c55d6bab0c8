"""Queries that run the file jobs on raw crawl files, archived line by line in the warehouse."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from repostnet.concurrency import run_concurrently
from repostnet.operators.cleaning import reconcile
from repostnet.operators.diff import diff_by_id
from repostnet.plans import cleaning, components, legacy
from repostnet.plans.full_run import full_run
from repostnet.queries import sql_parts as sql
from repostnet.scratch import scratch_path, scratch_scope
from repostnet.sources.lines import (
    RELATIONS,
    VERTICES,
    validate_lines,
    parse_valid_records,
)
from repostnet.sources.tables import read_table, restore_files

Result = TypeVar("Result")

_RAW_LINE_TABLES = ("post_lines", "relation_lines")


def _run_file_job(
    job: Callable[..., Result],
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    by_name: bool = False,
) -> Result:
    """Restore ``tables`` to temporary text files, run a file job on them, then delete the files."""
    output = scratch_path(spark, "output")
    with scratch_scope(spark):
        restore_tasks = (
            partial(restore_files, spark, data_dir, table, by_name) for table in tables
        )
        return job(spark, *run_concurrently(spark, *restore_tasks), output)


def load_vertex_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw vertex files into a typed table and return each line's validation status.

    Returns (line_id, status, id, name, cnt) for every line. The status is "blank", "field_count",
    "bad_count", "empty_name" or "valid", and fields are null for invalid lines. Statuses match the
    load's, but are computed from the archived lines because the text files have no line ids.
    """
    _run_file_job(
        cleaning.load_vertex_file, spark, data_dir, "post_lines", by_name=True
    )
    lines = read_table(spark, data_dir, "post_lines")
    return validate_lines(lines, VERTICES).drop("file_name", "line")


LOAD_VERTEX_LINES_SQL = f"""
WITH {sql.POST_LINES}
SELECT line_id, status, if(status = 'valid', id, NULL) AS id,
       if(status = 'valid', name, NULL) AS name, if(status = 'valid', cnt, NULL) AS cnt
FROM post_lines_judged"""


def load_relation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw relation files into a typed, deduplicated table.

    Records are compared after trimming and casting the count to a number. ``n_lines`` is the number
    of source lines per record; their counts are not summed.
    """
    return _run_file_job(
        cleaning.load_relation_file, spark, data_dir, "relation_lines", by_name=True
    )


LOAD_RELATION_LINES_SQL = f"""
WITH {sql.RELATION_LINES}
SELECT * EXCLUDE (line), count(*) AS n_lines FROM relation_lines_valid GROUP BY ALL"""


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected lines in each raw file, broken down by rejection reason.

    Returns one row per table and file, with a line count for each validation status. ``valid_cnt``
    is the control total that the cleaned output must sum to.
    """
    vertices, relations = (
        reconcile(validate_lines(read_table(spark, data_dir, table), layout)).select(
            lit(table).alias("table_name"), "*"
        )
        for table, layout in (("post_lines", VERTICES), ("relation_lines", RELATIONS))
    )
    return vertices.unionByName(relations)


CLEANING_RECONCILIATION_SQL = f"""
WITH {sql.POST_LINES}, {sql.RELATION_LINES}
SELECT table_name, file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'field_count') AS n_field_count,
       count(*) FILTER (status = 'bad_count') AS n_bad_count,
       count(*) FILTER (status = 'empty_name') AS n_empty_name,
       count(*) FILTER (status = 'valid') AS n_valid,
       sum(if(status = 'valid', cnt, 0))::BIGINT AS valid_cnt
FROM (SELECT 'post_lines' AS table_name, file_name, status, cnt FROM post_lines_judged
      UNION ALL
      SELECT 'relation_lines', file_name, status, cnt FROM relation_lines_judged)
GROUP BY ALL"""


def clean_vertex_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw vertex files by account id, summing post counts.

    Returns (id, name, cnt). Each id keeps its smallest name. The empty id and "0" are aggregated
    like any other id.
    """
    return _run_file_job(cleaning.clean_vertex_file, spark, data_dir, "post_lines")


CLEAN_VERTEX_FILE_SQL = f"""
WITH {sql.POST_LINES}
SELECT id, min(name) AS name, sum(cnt)::BIGINT AS cnt FROM post_lines_valid GROUP BY id"""


def clean_relation_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw relation files by digest, summing counts.

    Returns the six relation fields. Both ids and both names come from the same source line, so an
    output row never mixes the endpoints of two relations.
    """
    return _run_file_job(
        cleaning.clean_relation_file, spark, data_dir, "relation_lines"
    )


CLEAN_RELATION_FILE_SQL = f"""
WITH {sql.RELATION_LINES}
SELECT * EXCLUDE (line, cnt), (sum(cnt) OVER (PARTITION BY md5))::BIGINT AS cnt
FROM relation_lines_valid
QUALIFY row_number() OVER (PARTITION BY md5 ORDER BY head_id, head_name, tail_id, tail_name) = 1"""


def recover_relation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover both ids of every raw relation from the raw vertex files, joining on name key.

    Returns every valid relation, including duplicates. Each endpoint gets the smallest known id for
    its key in the vertex files, falling back to the smallest in the relations, then to "0". All
    endpoints with the same key get the same spelling.
    """
    return _run_file_job(
        cleaning.recover_relation_ids, spark, data_dir, *_RAW_LINE_TABLES
    )


RECOVER_RELATION_IDS_SQL = f"""
WITH {sql.POST_LINES}, {sql.RELATION_LINES}, {sql.build_graph_ctes("relation_lines_valid")},
{sql.accounts("post_lines_valid")}, {sql.RESOLVED}
SELECT md5, head.id AS head_id, head.name AS head_name, tail.id AS tail_id, tail.name AS tail_name,
       cnt
FROM links
JOIN resolved head ON head.name_key = head_key
JOIN resolved tail ON tail.name_key = tail_key"""


def diff_vertex_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current vertex export with the prior one by exact name.

    Returns (name, code): 0 if only the current export has the name, -1 if only the prior one has
    it, and k if both do and the current one has it on k > 1 lines.
    """
    return _run_file_job(
        cleaning.diff_vertex_files, spark, data_dir, "post_lines", "prior_post_lines"
    )


DIFF_VERTEX_FILES_SQL = f"""
WITH {sql.POST_LINES}, {sql.PRIOR_POST_LINES}
SELECT name, CASE WHEN n_a IS NULL THEN -1 WHEN n_b IS NULL THEN 0 ELSE n_a END AS code
FROM (SELECT name, count(*) AS n_a FROM post_lines_valid GROUP BY name)
FULL JOIN (SELECT name, count(*) AS n_b FROM prior_post_lines_valid GROUP BY name) USING (name)
WHERE code <> 1"""


def export_changes_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts added, removed, renamed or with a changed count since the prior vertex export.

    Returns (id, outcome, old_cnt, new_cnt) for known ids that changed. An id counts as renamed if
    its set of name keys differs, so changes in case or whitespace are ignored.
    """
    prior_vertices = parse_valid_records(
        read_table(spark, data_dir, "prior_post_lines"), VERTICES
    )
    current_vertices = parse_valid_records(
        read_table(spark, data_dir, "post_lines"), VERTICES
    )
    return diff_by_id(prior_vertices, current_vertices)


_EXPORT = f"""
    SELECT id, sum(cnt)::BIGINT, list_sort(list(DISTINCT {sql.key("name")}))
    FROM {{}} WHERE id NOT IN ('', '0') GROUP BY id"""

EXPORT_CHANGES_BY_ID_SQL = f"""
WITH {sql.POST_LINES}, {sql.PRIOR_POST_LINES},
earlier(id, old_cnt, old_keys) AS ({_EXPORT.format("prior_post_lines_valid")}),
later(id, new_cnt, new_keys) AS ({_EXPORT.format("post_lines_valid")})
SELECT id,
       CASE WHEN old_cnt IS NULL THEN 'added' WHEN new_cnt IS NULL THEN 'removed'
            WHEN old_keys <> new_keys THEN 'renamed' WHEN old_cnt <> new_cnt THEN 'recounted'
       END AS outcome,
       old_cnt, new_cnt
FROM earlier FULL JOIN later USING (id) WHERE outcome IS NOT NULL"""


def label_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every account in the raw relation files with its connected component.

    Returns (name_key, name, label_name), where the label is the smallest key in the component.
    """
    return _run_file_job(components.label_components, spark, data_dir, "relation_lines")


LABEL_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.RELATION_LINES}, {sql.build_graph_ctes("relation_lines_valid")}, {sql.LABELS}
SELECT name_key, name, label_name FROM vertices JOIN labels USING (name_key)"""


def component_report_by_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the connected components of the raw relation files, weighted by relation counts.

    Returns one row per account with its name and weight, and its component's label, size and total
    weight. A relation's count is added to both endpoints. Identical lines are deduplicated.
    """
    return _run_file_job(
        components.report_components, spark, data_dir, "relation_lines"
    )


_DISTINCT_LINE_GRAPH = sql.build_graph_ctes(
    "(SELECT DISTINCT * FROM relation_lines_valid)"
)
_TOTAL_WEIGHT = "(sum(weight) OVER (PARTITION BY label_name))::BIGINT AS total_weight"

COMPONENT_REPORT_BY_EDGES_SQL = f"""
WITH RECURSIVE {sql.RELATION_LINES}, {_DISTINCT_LINE_GRAPH}, {sql.LABELS}
SELECT label_name, n_members, {_TOTAL_WEIGHT}, name_key, name, weight
FROM (SELECT name_key, min(name) AS name, sum(cnt)::BIGINT AS weight FROM ends GROUP BY name_key)
JOIN labels USING (name_key)"""


def component_report_by_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the connected components of the raw relation files, weighted by post counts.

    Returns the same columns as ``component_report_by_edges``. Accounts without posts have weight 0,
    accounts without relations are excluded, and identical lines are deduplicated.
    """

    def run_report(
        spark: SparkSession, vertex_path: str, relation_path: str, output: str
    ) -> DataFrame:
        return components.report_components(
            spark, relation_path, output, vertex_path=vertex_path
        )

    return _run_file_job(run_report, spark, data_dir, *_RAW_LINE_TABLES)


COMPONENT_REPORT_BY_POSTS_SQL = f"""
WITH RECURSIVE {sql.POST_LINES}, {sql.RELATION_LINES}, {_DISTINCT_LINE_GRAPH}, {sql.LABELS},
{sql.accounts("(SELECT DISTINCT * FROM post_lines_valid)")}, {sql.RESOLVED}
SELECT label_name, n_members, {_TOTAL_WEIGHT}, name_key, name, weight
FROM (SELECT *, posted AS weight FROM resolved) JOIN labels USING (name_key)"""


def build_cluster_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the connected components of the raw relation files as lists of numeric ids.

    Returns (cluster_id, vid, name_key, label_name, n_members), where a cluster's id is its smallest
    member id. Accounts with only self-loops are excluded.
    """
    return _run_file_job(
        components.build_cluster_lists, spark, data_dir, "relation_lines"
    )


def report_from_cluster_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cluster lists, then read them back and report their members' names and post counts.

    Returns (label_name, n_members, name_key, name, weight). Unlike in the component report,
    duplicate vertex lines all count towards the weight.
    """

    def build_and_report(
        spark: SparkSession, vertex_path: str, relation_path: str, output: str
    ) -> DataFrame:
        cluster_path = scratch_path(spark, "clusters")
        components.build_cluster_lists(spark, relation_path, cluster_path)
        return components.report_cluster_lists(
            spark, vertex_path, relation_path, cluster_path, output
        )

    return _run_file_job(build_and_report, spark, data_dir, *_RAW_LINE_TABLES)


REPORT_FROM_CLUSTER_LISTS_SQL = f"""
WITH RECURSIVE {sql.POST_LINES}, {sql.RELATION_LINES}, {sql.build_graph_ctes("relation_lines_valid")},
{sql.components("labels", "SELECT key_a, key_b FROM pairs")},
{sql.accounts("post_lines_valid")}, {sql.RESOLVED}
SELECT label_name, n_members, name_key, name, posted AS weight
FROM labels JOIN resolved USING (name_key)"""


def audit_cluster_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archived 32-bit cluster lists against the raw relation files.

    Returns (finding, name_key, other_key, n_clusters). The finding is "no_cluster" or
    "several_clusters" for a linked account, or "split_link" for a link between different clusters.
    """
    return _run_file_job(
        legacy.audit_cluster_lists, spark, data_dir, "relation_lines", "cluster_lines"
    )


def repair_cluster_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and report the archived 32-bit cluster lists, preserving every member.

    Returns (cluster_id, n_members, vid, name, weight) for every listed id. Lines that share an id
    are merged into one cluster. Relations only supply names, and vertex files only post counts.
    """
    return _run_file_job(
        legacy.repair_cluster_lists, spark, data_dir, *_RAW_LINE_TABLES, "cluster_lines"
    )


def export_numeric_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the components of the raw relation files with the 32-bit ids that legacy tools expect.

    Returns each directed link with its endpoint ids and names, its number of distinct lines, and
    its component's numeric label, vertex count and line count.
    """
    return _run_file_job(
        legacy.export_numeric_components, spark, data_dir, "relation_lines"
    )


def full_run_by_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning, id recovery and reporting, weighted by relation counts.

    Returns one row per component with its label, member count, number of members missing from the
    vertex files, number of cleaned relations and total weight.
    """
    return _run_file_job(
        partial(full_run, weights="edges"), spark, data_dir, *_RAW_LINE_TABLES
    ).components()


_CLEAN_GRAPH = f"""
{sql.build_graph_ctes(f"({CLEAN_RELATION_FILE_SQL})")}, {sql.LABELS},
{sql.accounts(f"({CLEAN_VERTEX_FILE_SQL})")}, {sql.RESOLVED}"""

FULL_RUN_BY_EDGES_SQL = f"""
WITH RECURSIVE {_CLEAN_GRAPH}
SELECT *
FROM (SELECT label_name, n_members, count(*) FILTER (unresolved) AS n_unresolved
      FROM labels JOIN resolved USING (name_key) GROUP BY ALL)
JOIN (SELECT label_name, count(*) AS n_relations, (2 * sum(cnt))::BIGINT AS total_weight
      FROM labels JOIN links ON name_key = head_key GROUP BY ALL) USING (label_name)"""


def full_run_by_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning, id recovery and reporting, weighted by post counts.

    Returns one row per account with its recovered id and weight, and its component's label, size
    and total weight.
    """
    return _run_file_job(
        partial(full_run, weights="posts"), spark, data_dir, *_RAW_LINE_TABLES
    ).accounts()


FULL_RUN_BY_POSTS_SQL = f"""
WITH RECURSIVE {_CLEAN_GRAPH}
SELECT label_name, n_members, {_TOTAL_WEIGHT}, name_key, id, weight
FROM (SELECT *, posted AS weight FROM resolved) JOIN labels USING (name_key)"""
