"""Spark session creation and the default configuration that the jobs are tuned for.

The configuration is applied once, when a session is built. It does not affect results.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from repostnet.sources import files

DEFAULT_SPARK_CONF = {
    # Split a partition skewed by a hot account once it is twice the median size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Join links with a shuffled hash join (no sort) when every account partition is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Inferred null checks would compute each name key twice and prevent shuffle reuse.
    "spark.sql.constraintPropagation.enabled": "false",
    # Loop iterations generate identical code. This lets them share one codegen cache entry.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Running totals per account outgrow the heap; RocksDB keeps them on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reuse compiled code across queries and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Describing every plan and recording a call site for every column slows down long plans.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

INPUT_BYTES_PER_PARTITION = 128 << 20
# Spark tracks every pair of map and reduce tasks; beyond this, the overhead outweighs the gain.
MAX_PARTITIONS = 100_000
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("repostnet")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(overrides or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def tune_shuffle_partitions(spark: SparkSession, inputs: Iterable[str]) -> None:
    """Raise the initial shuffle partition count to fit the input size, unless it is already set.

    Adaptive execution coalesces small partitions, but does not split those of an aggregation.
    """
    input_bytes = sum(
        size for path in inputs for _, size, _ in files.describe(spark, path)
    )
    n_partitions = min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS)
    if (
        n_partitions > get_shuffle_partitions(spark)
        and spark.conf.get(_INITIAL_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, str(n_partitions))
