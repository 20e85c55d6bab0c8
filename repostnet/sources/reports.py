"""Text formats that list a component's members on a line: reports and cluster lists.

The largest component holds most of the graph and would not fit into one row or one task. Each
component is therefore split across as many consecutive lines as needed, all with the same leading
fields. Member lists are never truncated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    get,
    isnull,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from repostnet.functions.fields import parse_integer, strip_padding
from repostnet.graph.components import connected_components
from repostnet.operators.skew import compute_salt
from repostnet.sources.lines import VALID
from repostnet.sources.sinks import write_lines

MEMBERS_PER_LINE = 1000


def build_report_lines(
    members_df: DataFrame,
    metric_cols: Sequence[str],
    members_per_line: int = MEMBERS_PER_LINE,
) -> DataFrame:
    """Aggregate members into (label_name, part, ``metric_cols``, members), by ascending size.

    ``members`` is an array of (name, weight), sorted by descending weight. ``metric_cols`` must
    include ``n_members``.
    """
    sort_cols = ["n_members", "label_name", "part"]
    salted_df = members_df.withColumn(
        "part", compute_salt("n_members", members_per_line, "name_key")
    )
    entry = struct(bitwise_not("weight"), struct("name", "weight").alias("member"))
    sorted_members = sort_array(collect_list(entry))["member"]
    # A single range shuffle serves both the aggregation and the output order.
    grouped = salted_df.repartitionByRange(*sort_cols).groupBy(
        "label_name", "part", *metric_cols
    )
    return grouped.agg(sorted_members.alias("members")).sortWithinPartitions(sort_cols)


def write_report(members_df: DataFrame, path: str, metric_cols: Sequence[str]) -> None:
    """Write lines of ``metric_cols`` and "name:weight" entries, by ascending component size."""
    entries = transform(
        "members", lambda entry: concat_ws(":", entry["name"], entry["weight"])
    )
    write_lines(
        build_report_lines(members_df, metric_cols).select(
            *metric_cols, _format_entries(entries)
        ),
        path,
    )


def _format_entries(entries: Column) -> Column:
    return array_join(entries.cast("array<string>"), ",").alias("entries")


def write_lists(
    df: DataFrame, path: str, group_cols: Sequence[str], entry: Column, size_col: str
) -> None:
    """Write lines of ``group_cols`` and entries. ``size_col`` bounds each group's entry count."""
    grouped = df.groupBy(
        *group_cols, compute_salt(size_col, MEMBERS_PER_LINE, entry).alias("part")
    )
    write_lines(
        grouped.agg(_format_entries(sort_array(collect_list(entry)))).drop("part"), path
    )


def write_cluster_lists(members_df: DataFrame, path: str) -> None:
    """Write (cluster_id, vid, n_members) rows as lines of a cluster id and member ids."""
    write_lists(members_df, path, ["cluster_id"], col("vid"), "n_members")


def validate_cluster_lines(lines_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` and the parsed ``ids`` array to cluster list lines."""
    ids = transform(
        split("line", ","), lambda field: parse_integer(strip_padding(field))
    )
    # As with crawl lines, the generator stops downstream filters from reparsing each line.
    parsed_df = lines_df.select("*", explode(array(ids)).alias("ids"))
    status = (
        when(strip_padding(col("line")) == "", "blank")
        .when(size("ids") < 2, "field_count")
        .when(exists("ids", isnull), "bad_id")
        .otherwise(VALID)
    )
    return parsed_df.withColumn("status", status)


def merge_overlapping_clusters(clusters_df: DataFrame) -> DataFrame:
    """Return (vid, component) for every id in ``ids``, merging lines that share an id.

    This preserves converged clusters and completes those from a run that stopped early.
    """
    edges_df = clusters_df.select(
        get("ids", 0).alias("first"), explode("ids").alias("member")
    )
    return connected_components(edges_df, "member", "first", vertex="vid")


def explode_cluster_members(clusters_df: DataFrame) -> DataFrame:
    """Return (vid, cluster_id) pairs without merging, so a vertex may be in several clusters.

    A line holds a cluster id followed by its members. A line whose first id is greater than its
    second is only a pointer from a member to its cluster, and is skipped.
    """
    cluster_id = get("ids", 0)
    members = F.slice("ids", 2, size("ids"))
    member_lists_df = clusters_df.filter(cluster_id <= get("ids", 1))
    return member_lists_df.select(
        explode(members).alias("vid"), cluster_id.alias("cluster_id")
    ).distinct()
