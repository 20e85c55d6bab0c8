"""Collision-free numeric ids for name keys, and the graph encoded with those ids."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from repostnet.functions.names import name_key
from repostnet.graph.iteration import Router
from repostnet.operators.links import (
    symmetrize_edges,
    aggregate_directed_links,
    ends,
    ties,
)
from repostnet.operators.skew import join_lookup
from repostnet.scratch import materialize, create_snapshot


def with_vids(accounts: DataFrame) -> DataFrame:
    """Add a ``vid`` to a table with one row per ``name_key``. Materialize the result before use.

    The ids are unique, non-negative and ordered by key, so the smallest id identifies the smallest
    key. They are not consecutive and may change between evaluations.
    """
    return accounts.orderBy("name_key").withColumn("vid", monotonically_increasing_id())


def vertex_dictionary(links: DataFrame) -> DataFrame:
    """Return (name_key, vid, name, n_spellings, n_ends) per linked key. Materialize before use."""
    spellings = (
        ends(links, "name")
        .groupBy("name")
        .count()
        .withColumn("name_key", name_key("name"))
    )
    # Range partitioning lets the aggregation and the id ordering share one shuffle.
    by_key = spellings.repartitionByRange("name_key").groupBy("name_key")
    accounts = by_key.agg(
        F.min("name").alias("name"),
        count("*").alias("n_spellings"),
        F.sum("count").alias("n_ends"),
    )
    return with_vids(accounts).select(
        "name_key", "vid", "name", "n_spellings", "n_ends"
    )


@dataclass(frozen=True)
class Graph:
    """A repost graph with numeric ids, which iterative algorithms shuffle and compare cheaply.

    ``vertices`` is a materialized (name_key, vid) table. Edge tables are materialized on first use.
    """

    links: DataFrame
    vertices: DataFrame
    n_vertices: int
    router: Router

    @classmethod
    def from_links(cls, links: DataFrame) -> "Graph":
        """Build a graph by assigning a vertex id to each key in ``links``."""
        dictionary = vertex_dictionary(links).select("name_key", "vid", "n_ends")
        snapshot = create_snapshot(dictionary, **Router.figures("n_ends"))
        return cls(
            links,
            snapshot.frame.drop("n_ends"),
            snapshot.n_rows,
            Router.for_vertices(snapshot),
        )

    @cached_property
    def edges(self) -> DataFrame:
        """Directed edges (src, dst, weight) without self-loops, weighted by summed link count."""
        return self._numbered(
            aggregate_directed_links(self.links).select("head_key", "tail_key", "cnt")
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Undirected edges (src, dst, weight) with ``src < dst``, combining both directions."""
        return self._numbered(ties(self.links).select("key_a", "key_b", "weight"))

    def neighbours(self) -> DataFrame:
        """Return (src, dst) for each vertex and each of its distinct neighbours."""
        return symmetrize_edges(self.pairs.drop("weight"))

    def self_loops(self) -> DataFrame:
        """Return a self-loop (src, dst) per vertex, used to carry its state to the next step."""
        return self.vertices.select(col("vid").alias("src"), col("vid").alias("dst"))

    def with_keys(self, df: DataFrame, **key_columns: str) -> DataFrame:
        """Decode ids to keys: ``name_key="vid"`` replaces the column ``vid`` with ``name_key``."""
        for key_col, vid_col in key_columns.items():
            df = join_lookup(df, self.vertices.toDF(key_col, vid_col), vid_col).drop(
                vid_col
            )
        return df

    def _numbered(self, weighted_links: DataFrame) -> DataFrame:
        edges = weighted_links.toDF("src_key", "dst_key", "weight")
        for endpoint in ("src", "dst"):
            edges = join_lookup(
                edges,
                self.vertices.toDF(f"{endpoint}_key", endpoint),
                f"{endpoint}_key",
            )
        return materialize(
            edges.filter(col("src") != col("dst")).select("src", "dst", "weight")
        )
