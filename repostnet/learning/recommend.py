"""Recommend the accounts that each account is likely to repost next.

Accounts tend to repost what their community reposts. A tail's score for a head is the share of
links from the head's community that point to that tail, smoothed towards the tail's share of all
links. Every tail therefore has a score, and small communities fall back on global popularity.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    when,
)

from repostnet.concurrency import run_concurrently
from repostnet.functions.fields import total
from repostnet.graph.communities import propagate_labels
from repostnet.graph.dictionary import Graph
from repostnet.graph.iteration import is_self_loop, send
from repostnet.operators.skew import (
    join_lookup,
    compute_salt,
    top_k_per_group,
    with_rank,
    with_group_aggregates,
)
from repostnet.scratch import materialize, create_snapshot
from repostnet.session import MAX_PARTITIONS, get_shuffle_partitions
from repostnet.sources.sinks import write_table

log = logging.getLogger(__name__)

# Approximate number of (head, tail) pairs that each task scores and sorts.
CANDIDATES_PER_TASK = 1 << 20

# Sentinel label for the global ranking. Community labels are vertex ids, so never negative.
_GLOBAL_LABEL = -1
_PAGE_SIZE = 16
_PAGES_PER_ROW = 1 << 16


def suggestions(graph: Graph, k: int = 10, smoothing: float = 100.0) -> DataFrame:
    """Return each head's top ``k`` new tails as (method, head_key, place, tail_key, score).

    ``method`` is "model", or "baseline" for the most reposted tails. The top ``k`` are exact even
    though not all pairs are scored. Tails are ranked once per community and once globally, and a
    head that must exclude n tails reads the first n + k entries of each ranking.
    """
    labels, edges = run_concurrently(
        graph.links.sparkSession,
        lambda: propagate_labels(graph, damp_hubs=True),
        lambda: graph.edges,
    )
    rankings = graph.with_keys(
        _build_rankings(edges, labels, smoothing).withColumn("tail", col("dst")),
        tail_key="tail",
    )
    out_degrees = edges.groupBy("src").agg(count("*").alias("n_own"))
    heads = create_snapshot(
        with_group_aggregates(
            send(out_degrees, labels), "label", n_links=F.sum("n_own")
        ),
        n_links=total("n_own"),
    )
    # Candidates compress so well that sizing by shuffle bytes would give Spark too few tasks.
    n_candidates = 3 * heads.figures["n_links"] + 2 * (k + _PAGE_SIZE) * heads.n_rows
    n_tasks = max(
        get_shuffle_partitions(edges.sparkSession), n_candidates // CANDIDATES_PER_TASK
    )
    n_tasks = min(n_tasks, MAX_PARTITIONS)

    candidates = join_lookup(
        _candidate_pages(heads.frame, k), rankings, ["label", "page"]
    ).filter(~is_self_loop())
    salt = compute_salt("n_own", CANDIDATES_PER_TASK // 8, "dst").alias("part")
    candidate_scores = candidates.select(
        "src",
        salt,
        "dst",
        "tail_key",
        (col("support") / (col("n_links") + smoothing)).alias("model"),
        when(col("label") == _GLOBAL_LABEL, col("support") / smoothing).alias(
            "baseline"
        ),
    )
    existing_edges = join_lookup(edges, heads.frame, "src").select(
        "src", salt, "dst", lit(True).alias("is_own")
    )
    partitioned = candidate_scores.unionByName(
        existing_edges, allowMissingColumns=True
    ).repartition(n_tasks, "src", "part")
    scored = partitioned.groupBy("src", "part", "dst").agg(
        *(
            F.max(name).alias(name)
            for name in ("tail_key", "model", "baseline", "is_own")
        )
    )
    new_edges = scored.filter(col("is_own").isNull())
    # Unlike unpivot, stack preserves the existing partitioning.
    scores = expr("stack(2, 'model', model, 'baseline', baseline) AS (method, score)")
    by_method = new_edges.select("src", "part", "dst", "tail_key", scores).dropna()
    order = [desc("score"), "dst"]
    partial_top_k = top_k_per_group(
        by_method, ["src", "part", "method"], order, k
    ).drop("place")
    top_k = top_k_per_group(
        partial_top_k.repartition(n_tasks, "src"), ["src", "method"], order, k
    )
    with_head_keys = top_k.join(graph.vertices.toDF("head_key", "src"), "src")
    return with_head_keys.select("method", "head_key", "place", "tail_key", "score")


def _candidate_pages(heads: DataFrame, k: int) -> DataFrame:
    """Return one row per head, ranking ``label`` and ``page`` that may contain a top-``k`` tail."""
    last_page = floor((col("n_own") + k) / _PAGE_SIZE)
    first_pages = sequence(lit(0), last_page, lit(_PAGES_PER_ROW))
    pages = sequence("page", least(last_page, col("page") + _PAGES_PER_ROW - 1))
    # Each head expands to dozens of candidates, so Spark must not coalesce these small partitions.
    partitioned = heads.repartition(get_shuffle_partitions(heads.sparkSession), "src")
    # Explode in two steps to keep the page array small even for a head with a huge out-degree.
    return (
        partitioned.withColumn("label", explode(array("label", lit(_GLOBAL_LABEL))))
        .withColumn("page", explode(first_pages))
        .withColumn("page", explode(pages))
    )


def _build_rankings(edges: DataFrame, labels: DataFrame, smoothing: float) -> DataFrame:
    """Return paginated tail rankings (label, page, dst, support), by descending support."""
    prior = smoothing * count("*") / max(edges.count(), 1)
    priors = edges.groupBy("dst").agg(prior.alias("support"))
    community_counts = send(edges, labels).groupBy("label", "dst").count()
    smoothed = join_lookup(community_counts, priors, "dst").select(
        "label", "dst", (col("count") + col("support")).alias("support")
    )
    entries = smoothed.unionByName(priors.withColumn("label", lit(_GLOBAL_LABEL)))
    ranked = with_rank(entries, "label", [desc("support"), "dst"])
    return ranked.withColumn("page", floor((col("rank") - 1) / _PAGE_SIZE)).drop("rank")


def count_hits(recommendations: DataFrame, later_links: DataFrame) -> DataFrame:
    """Count the recommendations that later became links, as (method, n_suggestions, n_hits)."""
    join_keys = ["head_key", "tail_key"]
    ground_truth = later_links.select(*join_keys, lit(True).alias("hit")).distinct()
    by_method = recommendations.join(ground_truth, join_keys, "left").groupBy("method")
    return by_method.agg(
        count("*").alias("n_suggestions"), count("hit").alias("n_hits")
    )


def recommend_tails(
    links: DataFrame, later_links: DataFrame, output: str, k: int = 10
) -> DataFrame:
    """Recommend ``k`` new tails for each head, training only on ``links``.

    Writes ``suggestions``, and ``quality`` with model and baseline hit counts on ``later_links``.
    """
    all_suggestions = materialize(suggestions(Graph.from_links(links), k))
    model_suggestions = all_suggestions.filter(col("method") == "model").drop("method")
    recommendations, metrics = run_concurrently(
        links.sparkSession,
        lambda: write_table(model_suggestions, f"{output}/suggestions"),
        lambda: write_table(
            count_hits(all_suggestions, later_links), f"{output}/quality"
        ),
    )
    for row in metrics.collect():
        log.info("%s: %d suggestions, %d hits", *row)
    return recommendations
