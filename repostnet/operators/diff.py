"""Compare two vertex exports using a union and aggregation instead of a join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, when

from repostnet.functions.names import nullify_unknown_id
from repostnet.operators.links import with_name_key

# Name diff codes. A code k > 1 means the name is in both exports and occurs k times in the first.
ONLY_IN_SECOND = -1
ONLY_IN_FIRST = 0


def _union_with_source_flag(first: DataFrame, second: DataFrame) -> DataFrame:
    tagged = first.withColumn("in_first", lit(True))
    return tagged.unionByName(second.withColumn("in_first", lit(False)))


def diff_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return (name, code) for exact names found in only one export or duplicated in the first."""
    by_name = _union_with_source_flag(
        first.select("name"), second.select("name")
    ).groupBy("name")
    name_counts = by_name.agg(
        count_if("in_first").alias("n_first"), bool_and("in_first").alias("only_first")
    )
    code = (
        when(col("n_first") == 0, ONLY_IN_SECOND)
        .when(col("only_first"), ONLY_IN_FIRST)
        .otherwise(col("n_first"))
    )
    return name_counts.select("name", code.alias("code")).filter(col("code") != 1)


def diff_by_id(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return (id, outcome, old_cnt, new_cnt) for known IDs added, removed, renamed or recounted."""
    records = with_name_key(_union_with_source_flag(old, new)).filter(
        nullify_unknown_id("id").isNotNull()
    )
    is_old = col("in_first")
    old_cnt = col("old_cnt")
    new_cnt = col("new_cnt")
    # Compare per name key to avoid collecting a potentially very large set of names for one ID.
    per_name = records.groupBy("id", "name_key").agg(
        F.sum(when(is_old, col("cnt"))).alias("old_cnt"),
        F.sum(when(~is_old, col("cnt"))).alias("new_cnt"),
        (bool_and(is_old) | bool_and(~is_old)).alias("one_sided"),
    )
    per_id = per_name.groupBy("id").agg(
        F.sum(old_cnt).alias("old_cnt"),
        F.sum(new_cnt).alias("new_cnt"),
        bool_or("one_sided").alias("renamed"),
    )
    outcome = (
        when(old_cnt.isNull(), "added")
        .when(new_cnt.isNull(), "removed")
        .when(col("renamed"), "renamed")
        .when(old_cnt != new_cnt, "recounted")
    )
    return per_id.select("id", outcome.alias("outcome"), old_cnt, new_cnt).dropna(
        subset="outcome"
    )
