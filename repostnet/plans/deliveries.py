"""Daily jobs that incrementally update stored tables from warehouse feeds and account reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from repostnet.plans.maintenance import (
    EXPORT,
    CleanRelations,
    CleanVertices,
    ComponentLabels,
    NameHistory,
    StoredGraph,
)
from repostnet.sources.files import validate_paths
from repostnet.sources.tables import read_table, table_path

# Maps each stored table to its source feed.
FEED_BY_TABLE = {
    "vertices": "post_feed",
    "names": "post_feed",
    "relations": "relation_feed",
    "labels": "relation_feed",
}


def update_table(
    spark: SparkSession, table: str, data_dir: str, output: str
) -> DataFrame:
    """Apply unprocessed feed events to the table stored in ``output``.

    The first run initializes the table from the export. The feed is applied in daily batches, and
    a previously incomplete day is reprocessed when more of its events arrive.
    """
    if table not in FEED_BY_TABLE:
        raise ValueError(
            f"the table must be one of {', '.join(FEED_BY_TABLE)}, not {table!r}"
        )
    validate_paths(spark, [table_path(data_dir, FEED_BY_TABLE[table])], output)
    if table == "vertices":
        target_table = CleanVertices(spark, output)
        target_table.start_from(read_table(spark, data_dir, "posts"))
    elif table == "relations":
        target_table = CleanRelations(spark, output)
        target_table.start_from(read_table(spark, data_dir, "relations"))
    elif table == "labels":
        target_table = ComponentLabels(spark, output)
        target_table.apply(read_table(spark, data_dir, "relations"), EXPORT)
    else:
        target_table = NameHistory(spark, output)
    target_table.apply_by_day(read_table(spark, data_dir, FEED_BY_TABLE[table]))
    return target_table.read()


def remove_spam(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Delete the accounts flagged as spam from the graph stored in ``output``.

    The first run stores the export's relations and their labels. Returns each remaining account
    with its label before and after this run, and the size of its component.
    """
    validate_paths(spark, [table_path(data_dir, "account_reviews")], output)
    graph = StoredGraph(spark, output)
    graph.start_from(read_table(spark, data_dir, "relations"))
    previous_labels = graph.labels.read().toDF("name_key", "previous_label")

    spam_reviews = read_table(spark, data_dir, "account_reviews").filter("is_spam")
    # The batch id is a hash of the spam reviews, so rerunning with the same reviews is a no-op.
    (digest,) = spam_reviews.agg(F.hex(bit_xor(xxhash64("review_id", "name")))).first()
    graph.remove(spam_reviews, f"spam_{digest}")
    return previous_labels.join(graph.labels.with_sizes(), "name_key")
