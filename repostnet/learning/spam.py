"""Classify spam accounts using moderator verdicts as training labels."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, try_divide, when

from repostnet.functions.fields import log_scale
from repostnet.functions.names import nullify_unknown_id
from repostnet.graph.neighbours import degrees
from repostnet.operators.links import ends, with_name_key, ties
from repostnet.scratch import create_snapshot
from repostnet.sources import files
from repostnet.sources.sinks import write_lines, write_table

log = logging.getLogger(__name__)


def account_features(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Build numeric graph, repost and post features for each ``name_key``."""
    account_degrees = degrees(ties(links))
    is_head = col("side") == "head"
    repost_features = (
        ends(links, "side", "name_key", "id", keep=["cnt"])
        .groupBy("name_key")
        .agg(
            log_scale(count_if(is_head)).alias("head_rows"),
            log_scale(count_if(~is_head)).alias("tail_rows"),
            avg(when(is_head, log_scale("cnt"))).alias("usual_repost_count"),
            avg(nullify_unknown_id("id").isNull().cast("int")).alias(
                "unknown_id_share"
            ),
        )
    )
    post_features = (
        with_name_key(posts)
        .groupBy("name_key")
        .agg(
            lit(1).alias("is_listed"),
            log_scale(F.count("*")).alias("post_rows"),
            avg(log_scale("cnt")).alias("usual_post_count"),
        )
    )
    graph_features = account_degrees.select(
        "name_key",
        *(
            log_scale(name).alias(name)
            for name in ("out_degree", "in_degree", "mutual_degree")
        ),
        try_divide("out_degree", "degree").alias("outgoing_share"),
    )
    return (
        graph_features.join(repost_features, "name_key")
        .join(post_features, "name_key", "left")
        .fillna(0)
    )


def aggregate_verdicts(reviews: DataFrame) -> DataFrame:
    """Return (name_key, verdict, held_out), where each flag is true if any review sets it."""
    by_key = with_name_key(reviews).groupBy("name_key")
    return by_key.agg(
        F.max("is_spam").alias("verdict"), F.max("holdout").alias("held_out")
    )


def _count_verdicts(held_out: bool, verdict: bool) -> Column:
    return count_if((col("held_out") == held_out) & (col("verdict") == verdict))


def train(train_df: DataFrame, feature_names: list[str]) -> PipelineModel:
    """Fit a regularised logistic regression to accounts that have a ``verdict``."""
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    classifier = LogisticRegression(regParam=0.02, maxIter=50, tol=1e-5)
    labelled = train_df.withColumn("label", col("verdict").cast("double"))
    return Pipeline(stages=[assembler, classifier]).fit(labelled)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to the output of ``account_features``, adding ``spam_score``."""
    if not files.exists(features.sparkSession, f"{model_path}/metadata"):
        raise ValueError(f"there is no model in {model_path!r}")
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select(
        *features.columns, vector_to_array("probability")[1].alias("spam_score")
    )


def score_accounts(
    links: DataFrame, posts: DataFrame, output: str, model_path: str
) -> DataFrame:
    """Score the accounts of a later crawl with a saved model, and write the ``scores`` table."""
    scored = score(account_features(links, posts), model_path)
    return write_table(scored.select("name_key", "spam_score"), f"{output}/scores")


def classify_spam(
    links: DataFrame, posts: DataFrame, reviews: DataFrame, output: str
) -> DataFrame:
    """Train a spam classifier and return (name_key, verdict, held_out, spam_score) per account.

    Writes ``model``, ``scores`` and ``quality`` (metrics on the holdout set). Holdout labels are
    used only for evaluation. If the training set lacks either class, training is skipped, every
    account scores 0.5, and any existing model is overwritten with an explanatory note.
    """
    features = account_features(links, posts)
    accounts = create_snapshot(
        features.join(aggregate_verdicts(reviews), "name_key", "left").fillna(
            {"held_out": False}
        ),
        training_spam=_count_verdicts(held_out=False, verdict=True),
        training_other=_count_verdicts(held_out=False, verdict=False),
        held_out_spam=_count_verdicts(held_out=True, verdict=True),
        held_out_other=_count_verdicts(held_out=True, verdict=False),
    )
    counts = accounts.figures
    is_labelled = col("verdict").isNotNull()
    if counts["training_spam"] and counts["training_other"]:
        train_df = accounts.frame.filter(is_labelled & ~col("held_out"))
        train(train_df, features.columns[1:]).write().overwrite().save(
            f"{output}/model"
        )
        scored = score(accounts.frame, f"{output}/model")
    else:
        note = "no model was trained, because the reviews lack one of the two verdicts"
        log.warning(note)
        note_df = links.sparkSession.range(1).select(lit(note).alias("note"))
        write_lines(note_df, f"{output}/model")
        scored = accounts.frame.withColumn("spam_score", lit(0.5))
    columns = ["name_key", "verdict", "held_out", "spam_score"]
    scores = write_table(scored.select(columns), f"{output}/scores")

    auc = None
    if counts["held_out_spam"] and counts["held_out_other"]:
        holdout_df = scores.filter(is_labelled & col("held_out"))
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="spam_score", numBins=0
        )
        auc = evaluator.evaluate(
            holdout_df.withColumn("label", col("verdict").cast("double"))
        )
    log.info("area under the ROC curve on held-out accounts: %s", auc)
    metrics = links.sparkSession.range(1).select(
        lit(auc).cast("double").alias("area_under_roc"),
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
    )
    write_table(metrics, f"{output}/quality")
    return scores
