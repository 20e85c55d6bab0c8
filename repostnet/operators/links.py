"""Graph views of relation records, with name keys as vertices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from repostnet.functions.fields import total
from repostnet.functions.names import has_key, name_key

SIDES = ("head", "tail")


def with_name_key(records: DataFrame) -> DataFrame:
    """Drop records with a blank ``name`` and add ``name_key`` to the rest."""
    return records.filter(has_key("name")).withColumn("name_key", name_key("name"))


def with_endpoint_keys(relations: DataFrame) -> DataFrame:
    """Add ``head_key`` and ``tail_key`` to every relation."""
    return relations.withColumns(
        {f"{side}_key": name_key(f"{side}_name") for side in SIDES}
    )


def to_links(relations: DataFrame) -> DataFrame:
    """Drop relations with a blank endpoint name and add ``head_key`` and ``tail_key``."""
    return with_endpoint_keys(
        relations.filter(has_key("head_name") & has_key("tail_name"))
    )


def drop_self_loops(links: DataFrame) -> DataFrame:
    """Keep only links between two different accounts."""
    return links.filter(col("head_key") != col("tail_key"))


def ends(links: DataFrame, *fields: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each link into one row per endpoint, with its ``fields`` and the ``keep`` columns.

    A field is "side", "name_key", or the suffix of a head/tail column pair, such as "id" or "name".
    """

    def get_field(side: str, field: str) -> Column:
        if field == "side":
            return lit(side)
        return col(f"{side}_key" if field == "name_key" else f"{side}_{field}")

    endpoints = (
        struct(*(get_field(side, field).alias(field) for field in fields))
        for side in SIDES
    )
    return links.select(inline(array(*endpoints)), *keep)


def vertex_keys(links: DataFrame) -> DataFrame:
    """Return the distinct ``name_key`` values across all link endpoints."""
    return ends(links, "name_key").distinct()


def aggregate_directed_links(links: DataFrame) -> DataFrame:
    """Return the row count and summed ``cnt`` for each (head_key, tail_key)."""
    return links.groupBy("head_key", "tail_key").agg(
        count("*").alias("n_rows"), total("cnt").alias("cnt")
    )


def ties(links: DataFrame) -> DataFrame:
    """Aggregate links into undirected edges, one row per key pair with ``key_a <= key_b``.

    ``has_ab`` and ``cnt_ab`` describe the links from a to b; ``has_ba`` and ``cnt_ba`` describe
    the reverse direction. Self-loops are kept, so every vertex appears in at least one row.
    """
    is_forward = col("head_key") <= col("tail_key")
    grouped = links.groupBy(
        least("head_key", "tail_key").alias("key_a"),
        greatest("head_key", "tail_key").alias("key_b"),
    )
    return grouped.agg(
        bool_or(is_forward).alias("has_ab"),
        bool_or(~is_forward).alias("has_ba"),
        total("cnt", where=is_forward).alias("cnt_ab"),
        total("cnt", where=~is_forward).alias("cnt_ba"),
        total("cnt").alias("weight"),
    )


def pairs(links: DataFrame) -> DataFrame:
    """Return weighted undirected edges without self-loops; ``mutual`` flags reciprocal links."""
    is_mutual = (col("has_ab") & col("has_ba")).alias("mutual")
    return ties(drop_self_loops(links)).select(
        "key_a", "key_b", "cnt_ab", "cnt_ba", "weight", is_mutual
    )


def symmetrize_edges(
    edges: DataFrame, src_col: str = "src", dst_col: str = "dst"
) -> DataFrame:
    """Emit each edge in both directions as (src, dst) rows, preserving the other columns."""
    directed_edges = array(
        struct(col(src_col).alias("src"), col(dst_col).alias("dst")),
        struct(col(dst_col).alias("src"), col(src_col).alias("dst")),
    )
    return edges.select(
        inline(directed_edges),
        *(name for name in edges.columns if name not in (src_col, dst_col)),
    )
