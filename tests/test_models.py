"""Test the ML models and evaluate them on held-out data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, spark_partition_id, when

from repostnet.graph.dictionary import Graph
from repostnet.learning import embeddings, recommend, segments, spam
from repostnet.queries import inputs, models
from repostnet.sources.tables import read_table
from tests import brute_force
from tests.support import make_links_df, collect_sorted_rows, measure_shuffle_bytes


@pytest.fixture(scope="module")
def result_of(on_every_warehouse):
    # Embeddings run separately because Spark's pure-Java LAPACK is not thread-safe.
    return on_every_warehouse(models.classify_spam_accounts, models.recommend_tails)


def test_every_account_has_verdict_and_spam_score(result_of, warehouse):
    reviews = {}
    for review in brute_force.records(warehouse, "account_reviews"):
        reviews.setdefault(brute_force.key(review["name"]), []).append(review)
    expected = [
        (
            key,
            max({r["is_spam"] for r in reviews.get(key, [])} - {None}, default=None),
            any(r["holdout"] for r in reviews.get(key, [])),
        )
        for key in sorted(brute_force.vertices(brute_force.read_links(warehouse)))
    ]
    actual = collect_sorted_rows(result_of(models.classify_spam_accounts, warehouse))
    assert [row[:3] for row in actual] == expected
    assert all(0 <= row[3] <= 1 for row in actual)


def test_spam_model_generalizes_without_holdout_leakage(spark, crawl, tmp_path):
    links = inputs.links(spark, crawl)
    posts = inputs.posts(spark, crawl)
    reviews = read_table(spark, crawl, "account_reviews")
    scored = collect_sorted_rows(
        spam.classify_spam(links, posts, reviews, str(tmp_path / "a"))
    )
    holdout_scores = [
        [s for _, v, held_out, s in scored if held_out and v is label]
        for label in (True, False)
    ]
    auc = brute_force.area_under_roc(*holdout_scores)
    assert auc >= 0.85
    metrics = spark.read.parquet(str(tmp_path / "a/quality")).first()
    assert metrics.area_under_roc == pytest.approx(auc)

    flipped_reviews = spam.aggregate_verdicts(reviews).select(
        col("name_key").alias("name"),
        when(col("held_out"), ~col("verdict"))
        .otherwise(col("verdict"))
        .alias("is_spam"),
        col("held_out").alias("holdout"),
    )
    rescored = collect_sorted_rows(
        spam.classify_spam(links, posts, flipped_reviews, str(tmp_path / "b"))
    )
    assert [row[3] for row in rescored] == pytest.approx([row[3] for row in scored])


def test_segments_explain_most_of_the_variance(spark, warehouse, tmp_path):
    links = brute_force.read_links(warehouse)
    tails, heads = map(
        brute_force.successors, (links, brute_force.reversed_links(links))
    )
    post_counts = Counter()
    for post in brute_force.records(warehouse, "posts"):
        post_counts[brute_force.key(post["name"])] += post["cnt"] or 0
    tables = inputs.links(spark, warehouse), inputs.posts(spark, warehouse)
    actual = collect_sorted_rows(segments.segment_accounts(*tables, str(tmp_path)))
    assert [row[:4] for row in actual] == [
        (key, len(tails[key]), len(heads[key]), post_counts[key])
        for key in sorted(brute_force.vertices(links))
    ]

    points = np.log1p(np.maximum([row[1:4] for row in actual], 0))
    assignments = np.array([row[4] for row in actual])
    inertia = 0
    summary = collect_sorted_rows(spark.read.parquet(str(tmp_path / "segments")))
    assert [row[0] for row in summary] == (list(range(8)) if links else [])
    for segment, size, *centroid in summary:
        members = points[assignments == segment]
        assert (size, centroid) == (len(members), pytest.approx(members.mean(axis=0)))
        inertia += ((members - centroid) ** 2).sum()
    if links:
        assert inertia <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()


def test_segments_recover_well_separated_clusters_of_unequal_size(spark):
    rng = np.random.default_rng(9)
    points = [
        (cluster, point)
        for cluster, n in enumerate([900, 5, 60, 9])
        for point in rng.normal(
            [200 * cluster, 300 * (cluster % 2)], 1, (n, 2)
        ).tolist()
    ]
    df = spark.createDataFrame(points, "cloud INT, point ARRAY<DOUBLE>")
    actual = collect_sorted_rows(
        segments.with_segment(df, col("point"), 4).drop("point").distinct()
    )
    assert (
        [cluster for cluster, _ in actual]
        == sorted(segment for _, segment in actual)
        == [0, 1, 2, 3]
    )


def test_segment_count_does_not_exceed_distinct_points(spark):
    points = spark.createDataFrame(
        [(1.0, 5.0), (1.0, 5.0), (1.001, 5.0)], "x DOUBLE, y DOUBLE"
    )
    first, second, third = collect_sorted_rows(
        segments.with_segment(points, array("x", "y"), 8)
    )
    assert first[2] == second[2] != third[2]


def test_stale_model_is_rejected_when_retraining_is_skipped(spark, awkward, tmp_path):
    tables = inputs.links(spark, awkward), inputs.posts(spark, awkward)
    reviews = inputs.reviews(spark, awkward)
    output_dir = str(tmp_path)
    spam.classify_spam(*tables, reviews, output_dir)
    spam.classify_spam(*tables, reviews.filter("is_spam"), output_dir)
    with pytest.raises(ValueError, match="no model"):
        spam.score_accounts(*tables, f"{output_dir}/later", f"{output_dir}/model")


def test_recommends_ten_new_tails_per_head_by_descending_score(result_of, warehouse):
    existing_tails = brute_force.successors(brute_force.read_links(warehouse))
    all_tails = set().union(*existing_tails.values())
    recommendations = {}
    for head, rank, tail, score in collect_sorted_rows(
        result_of(models.recommend_tails, warehouse)
    ):
        recommendations.setdefault(head, []).append((rank, tail, score))
    assert recommendations.keys() == existing_tails.keys()
    for head, entries in recommendations.items():
        ranks, tails, scores = map(list, zip(*entries))
        assert ranks == list(range(1, 11))
        assert len(set(tails) & all_tails - existing_tails[head] - {head}) == 10
        assert scores == sorted(scores, reverse=True)
        assert np.isfinite(scores).all()


def test_recommends_all_remaining_tails_when_few_candidates_exist(spark):
    edges = [
        (f"fan{fan}", f"t{tail:02}")
        for fan in range(5)
        for tail in range(70 - 10 * fan)
    ]
    recommendations = recommend.suggestions(
        Graph.from_links(make_links_df(spark, edges + [("fan4", "rare")]))
    )
    model_recs = recommendations.filter("method = 'model'")
    assert collect_sorted_rows(
        model_recs.filter("head_key = 'fan0'").select("place", "tail_key")
    ) == [(1, "rare")]
    assert model_recs.filter("head_key = 'fan1'").count() == 10


def test_ranking_parallelism_scales_with_candidate_count(spark, monkeypatch):
    edges = [
        (f"fan{fan}", f"t{fan * tail % 90}") for fan in range(60) for tail in (1, 7)
    ]
    edges += [("greedy", f"t{tail}") for tail in range(5, 90)]
    graph = Graph.from_links(make_links_df(spark, edges))
    expected = collect_sorted_rows(recommend.suggestions(graph))
    monkeypatch.setattr(recommend, "CANDIDATES_PER_TASK", 100)
    actual = collect_sorted_rows(
        recommend.suggestions(graph).withColumn("task", spark_partition_id())
    )
    assert [row[:-1] for row in actual] == expected
    assert len({row[-1] for row in actual}) > 16


def test_recommendations_outperform_popularity_baseline(spark, crawl, tmp_path):
    existing_tails = brute_force.successors(brute_force.read_links(crawl))
    future_tails = brute_force.successors(
        brute_force.read_links(crawl, "relation_feed")
    )
    n_heads = Counter(tail for tails in existing_tails.values() for tail in tails)
    ranked_tails = sorted(n_heads, key=lambda tail: (-n_heads[tail], tail))
    baseline_hits = sum(
        len(
            future_tails[head].intersection(
                [t for t in ranked_tails if t != head and t not in tails][:10]
            )
        )
        for head, tails in existing_tails.items()
    )
    tables = inputs.links(spark, crawl), inputs.feed_links(spark, crawl)
    recommendations = collect_sorted_rows(
        recommend.recommend_tails(*tables, str(tmp_path))
    )
    model_hits = sum(tail in future_tails[head] for head, _, tail, _ in recommendations)
    assert model_hits > 1.4 * baseline_hits
    metrics = spark.read.parquet(str(tmp_path / "quality")).select("method", "n_hits")
    assert collect_sorted_rows(metrics) == [
        ("baseline", baseline_hits),
        ("model", model_hits),
    ]


def test_every_account_has_unit_norm_embedding(spark, warehouse):
    actual = collect_sorted_rows(models.vertex_embeddings(spark, warehouse))
    keys = brute_force.vertices(brute_force.read_links(warehouse))
    assert [key for key, _ in actual] == sorted(keys)
    assert all(
        np.linalg.norm(vector) == pytest.approx(1, abs=1e-5) for _, vector in actual
    )


def test_embeddings_shuffle_less_than_one_vector_per_account_per_hop(spark, many_tasks):
    rng, n, hops = random.Random(5), 4000, 4
    community_edges = [
        (a, a - a % 20 + rng.randrange(20)) for a in range(n) for _ in range(4)
    ]
    noise_edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(n // 10)]
    graph = Graph.from_links(
        make_links_df(
            spark, [*community_edges, *noise_edges, *((0, a) for a in range(n))]
        )
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(embeddings.vertex_embeddings(graph, hops=hops)),
    )
    assert shuffle_bytes < n * hops * embeddings.N_SIGNALS * 8


def test_embeddings_predict_held_out_edges(spark, crawl):
    rng = random.Random(8)
    edges = sorted(brute_force.pair_weights(brute_force.read_links(crawl)))
    rng.shuffle(edges)
    test_edges, train_edges = edges[:600], edges[600:]
    vectors = dict(
        collect_sorted_rows(
            embeddings.vertex_embeddings(
                Graph.from_links(make_links_df(spark, train_edges))
            )
        )
    )
    test_edges = [
        edge for edge in test_edges if all(endpoint in vectors for endpoint in edge)
    ]
    # Sample negatives by randomly pairing the same endpoints to control for popularity bias.
    endpoints = [endpoint for edge in test_edges for endpoint in edge]
    rng.shuffle(endpoints)

    def score_pairs(pairs):
        return [float(np.dot(vectors[a], vectors[b])) for a, b in pairs if a != b]

    auc = brute_force.area_under_roc(
        score_pairs(test_edges), score_pairs(zip(endpoints[::2], endpoints[1::2]))
    )
    assert auc > 0.75
