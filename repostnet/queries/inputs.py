"""Readers for the warehouse tables used by most queries."""

from pyspark.sql import DataFrame, SparkSession

from repostnet.graph.dictionary import Graph
from repostnet.operators.links import to_links
from repostnet.sources.tables import read_table


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vertex records."""
    return read_table(spark, data_dir, "posts")


def relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the relation records."""
    return read_table(spark, data_dir, "relations")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the moderators' account reviews."""
    return read_table(spark, data_dir, "account_reviews")


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read relation records that have both endpoint names, and add their name keys."""
    return to_links(relations(spark, data_dir))


def feed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read relation feed events that have both endpoint names, and add their name keys."""
    return to_links(read_table(spark, data_dir, "relation_feed"))


def load_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a graph with numeric vertex ids from the relation records."""
    return Graph.from_links(links(spark, data_dir))
