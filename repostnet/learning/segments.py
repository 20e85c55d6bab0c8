"""Cluster accounts into behavioural segments."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, lit

from repostnet.functions.fields import log_scale
from repostnet.graph.neighbours import vertex_degrees
from repostnet.operators.weights import with_post_weight
from repostnet.scratch import materialize, create_snapshot
from repostnet.sources.sinks import write_table

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("out_degree", "in_degree", "post_weight")
MAX_ITERATIONS = 300


def with_segment(
    df: DataFrame, features: Column, n_segments: int, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column by running k-means on ``features``, a numeric array column.

    Centroids are fitted to all rows, with each distinct point weighted by its frequency.
    """
    if n_segments < 1:
        raise ValueError(f"there must be at least one segment, not {n_segments}")
    points = create_snapshot(df.groupBy(features.alias("point")).count())
    if min(n_segments, points.n_rows) < 2:
        return df.withColumn("segment", lit(0))
    k_means = KMeans(
        k=n_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=MAX_ITERATIONS,
        seed=seed,
    )
    model = k_means.fit(points.frame.withColumn("features", array_to_vector("point")))
    if model.summary.numIter == MAX_ITERATIONS:
        log.warning("the centres were still moving after %d iterations", MAX_ITERATIONS)
    return model.transform(df.withColumn("features", array_to_vector(features))).drop(
        "features"
    )


def segment_accounts(
    links: DataFrame, posts: DataFrame, output: str, n_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each linked account a ``segment`` based on out-degree, in-degree and post weight.

    Features are log-scaled before clustering. Writes ``accounts``, and ``segments`` with each
    segment's size and log-scale centroid.
    """
    features = with_post_weight(vertex_degrees(links), posts, "post_weight")
    log_features = {f"log_{name}": log_scale(name) for name in FEATURE_COLUMNS}
    accounts = materialize(features.select("name_key", *FEATURE_COLUMNS))
    assigned = with_segment(accounts, array(*log_features.values()), n_segments, seed)
    segmented = write_table(assigned, f"{output}/accounts")

    means = (avg(value).alias(name) for name, value in log_features.items())
    summary = segmented.groupBy("segment").agg(count("*").alias("n_accounts"), *means)
    write_table(summary, f"{output}/segments")
    return segmented
