"""Approximate metrics whose exact computation would be much more expensive on a large crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from repostnet.graph.similarity import similar_accounts
from repostnet.operators import sketches
from repostnet.operators.links import with_name_key
from repostnet.queries.inputs import feed_links, load_graph, links
from repostnet.sources.tables import read_table

_NAME_COLUMNS_BY_TABLE = {
    "post_feed": ["name"],
    "posts": ["name"],
    "relation_feed": ["head_name", "tail_name"],
    "relations": ["head_name", "tail_name"],
}


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reposters per account across the export and the feed.

    Returns (tail_key, audience), with a standard error of 1.6%.
    """
    export_df = links(spark, data_dir)
    feed_df = feed_links(spark, data_dir)
    return sketches.estimate_audience_sizes(
        export_df.unionByName(feed_df.select(export_df.columns))
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degree and edge weight percentiles, for choosing hub and weight thresholds.

    Returns (metric, pct, estimate). Each estimate is an observed value with a rank error of at
    most 0.01%.
    """
    return sketches.estimate_weight_quantiles(links(spark, data_dir))


def approx_hot_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that make up at least 0.1% of all relation endpoints, with estimated counts.

    Returns (name_key, est_ends, total_ends). These are the hot keys that cause join skew.
    """
    return sketches.find_hot_vertices(links(spark, data_dir), min_share=0.001)


def approx_name_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate name overlap across the exports and feeds, to check coverage before id recovery.

    Returns one row per pair of the four tables, with the cardinality of each key set, their union
    and their intersection. The standard error is below 1% of the union size.
    """

    def read_name_keys(table: str) -> DataFrame:
        name_col = explode(array(*_NAME_COLUMNS_BY_TABLE[table])).alias("name")
        return with_name_key(read_table(spark, data_dir, table).select(name_col))

    return sketches.estimate_key_overlap(
        {table: read_name_keys(table) for table in _NAME_COLUMNS_BY_TABLE}
    )


def approx_three_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts each account's posts can reach within three repost hops.

    Returns (name_key, reach). Reach includes the account itself and has a standard error of 4.6%.
    """
    return sketches.reach(links(spark, data_dir), hops=3)


def approx_similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with similar repost targets, typical of repost rings and aliases.

    Returns (key_a, key_b, n_shared, similarity) for accounts with at least five targets and a
    Jaccard similarity of at least 0.7. There are no false negatives, and the metrics are exact.
    """
    return similar_accounts(load_graph(spark, data_dir))
