"""Machine learning queries over the accounts in the repost graph."""

from pyspark.sql import DataFrame, SparkSession

from repostnet.learning import embeddings, recommend, segments, spam
from repostnet.queries.inputs import feed_links, load_graph, links, posts, reviews
from repostnet.scratch import scratch_path


def classify_spam_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam classifier on moderator labels and score every account.

    Returns (name_key, verdict, held_out, spam_score). Held-out labels are used only for evaluation.
    """
    inputs = links(spark, data_dir), posts(spark, data_dir), reviews(spark, data_dir)
    return spam.classify_spam(*inputs, scratch_path(spark))


def recommend_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new accounts to each reposter. The feed is used only for evaluation.

    Returns (head_key, place, tail_key, score). Accounts reposted by the reposter's community score
    higher.
    """
    train_df = links(spark, data_dir)
    test_df = feed_links(spark, data_dir)
    return recommend.recommend_tails(train_df, test_df, scratch_path(spark), k=10)


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight segments by reposts made, reposts received and posts.

    Returns each account's three features and its ``segment``, assigned by k-means on the
    log-transformed features.
    """
    inputs = links(spark, data_dir), posts(spark, data_dir)
    return segments.segment_accounts(*inputs, scratch_path(spark), n_segments=8)


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute embeddings that place accounts with similar neighbourhoods close together.

    Returns (name_key, embedding), where the embedding is a 24-dimensional unit vector for
    similarity search or model features.
    """
    return embeddings.vertex_embeddings(load_graph(spark, data_dir))
