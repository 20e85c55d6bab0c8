"""Record deduplication, with reconciliation reports on the data that cleaning keeps and drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from repostnet.functions.fields import total
from repostnet.functions.names import has_key
from repostnet.operators.links import aggregate_directed_links, to_links
from repostnet.operators.skew import with_group_aggregates
from repostnet.scratch import materialize
from repostnet.sources.lines import STATUSES

ENDPOINT_FIELDS = ("head_id", "head_name", "tail_id", "tail_name")


def filter_named_vertices(vertices: DataFrame) -> DataFrame:
    """Keep vertex records that have a name, filling null IDs with an empty string."""
    return vertices.filter(has_key("name")).fillna({"id": ""})


def filter_named_relations(relations: DataFrame) -> DataFrame:
    """Keep relations that have both endpoint names, filling null digests with an empty string."""
    return relations.filter(has_key("head_name") & has_key("tail_name")).fillna(
        {"md5": ""}
    )


def clean_vertices(vertices: DataFrame) -> DataFrame:
    """Drop unnamed vertices and deduplicate by ID, keeping the minimum name and summing counts."""
    by_id = filter_named_vertices(vertices).groupBy("id")
    return by_id.agg(F.min("name").alias("name"), total("cnt").alias("cnt"))


def clean_relations(relations: DataFrame) -> DataFrame:
    """Drop relations with a missing name and deduplicate by digest, summing counts.

    All four endpoint fields come from the same row, the minimum, so the result is deterministic.
    """
    by_digest = filter_named_relations(relations).groupBy("md5")
    merged = by_digest.agg(
        F.min(struct(*ENDPOINT_FIELDS)).alias("ends"), total("cnt").alias("cnt")
    )
    return merged.select("md5", "ends.*", "cnt")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, adding the number of source lines for each as ``n_lines``."""
    return records.groupBy(*records.columns).agg(count("*").alias("n_lines"))


def reconcile(validated_lines: DataFrame) -> DataFrame:
    """Return each file's line counts by status and the total count that cleaning must preserve."""
    return validated_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        ),
        total("cnt").alias("valid_cnt"),
    )


def conflicting_digests(links: DataFrame) -> DataFrame:
    """Find account pairs that share a digest. Deduplicating by digest would keep only one."""
    pair_counts = materialize(
        links.fillna({"md5": ""})
        .groupBy("md5", "head_key", "tail_key")
        .agg(count("*").alias("n_rows"), total("cnt").alias("cnt"))
    )
    return with_group_aggregates(pair_counts, "md5", n_pairs=count("*")).filter(
        col("n_pairs") > 1
    )


def find_lost_links(relations: DataFrame) -> DataFrame:
    """Return (head_key, tail_key, n_rows, cnt) for links missing from the cleaned relations."""
    retained = (
        to_links(clean_relations(relations)).select("head_key", "tail_key").distinct()
    )
    return aggregate_directed_links(to_links(relations)).join(
        retained, retained.columns, "left_anti"
    )
