"""Test stored tables with duplicate, out-of-order and interrupted batches."""

from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from repostnet.plans import maintenance
from repostnet.plans.deliveries import update_table
from repostnet.queries import inputs, updates
from repostnet.sources import files, versioned
from repostnet.sources.tables import SCHEMAS, read_table
from repostnet.sources.versioned import VersionedTable
from repostnet.streaming.activity import RepostBursts
from tests import brute_force
from tests.awkward import START
from tests.support import (
    assert_matches_sql,
    make_relations_df,
    collect_sorted_rows,
    run_sql,
)

SCHEMA = "id STRING, cnt BIGINT"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, ["id"])


def test_merge_updates_inserts_and_deletes(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    assert collect_sorted_rows(table.read()) == []
    expected = {}
    batches = [
        ({"a": 1, "b": 2}, ""),
        ({"b": 3, "c": 4}, "a"),
        ({}, "c"),
        ({"a": 5}, ""),
        ({}, "b"),
    ]
    for batch_id, (upserts, deletes) in enumerate(batches):
        previous_df = table.read()
        previous_rows = sorted(expected.items())
        delete_keys = spark.createDataFrame([(key,) for key in deletes], "id STRING")
        table.merge(
            spark.createDataFrame(upserts.items(), SCHEMA),
            f"day: {batch_id}/x.y",
            delete_keys,
        )
        expected = {
            key: cnt
            for key, cnt in {**expected, **upserts}.items()
            if key not in deletes
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(previous_df) == previous_rows
        lookup_keys = spark.createDataFrame([("a",), ("c",)], "id STRING")
        assert collect_sorted_rows(table.rows_for(lookup_keys)) == sorted(
            row for row in expected.items() if row[0] != "b"
        )
    assert table.deliveries() == {f"day: {batch_id}/x.y" for batch_id in range(5)}


def test_small_changes_are_compacted_without_full_rewrite(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    table.merge(
        spark.range(20_000).selectExpr("md5(string(id)) AS id", "id AS cnt"), "export"
    )
    for batch_id in range(9):
        delete_keys = spark.range(batch_id, batch_id + 1).selectExpr(
            "md5(string(id)) AS id"
        )
        table.merge(
            spark.range(1).selectExpr("'a' AS id", f"{batch_id}L AS cnt"),
            str(batch_id),
            delete_keys,
        )
    assert any("/versions/000000000/" in path for path in table.read().inputFiles())
    assert table.read().count() == 20_000 - 9 + 1
    assert collect_sorted_rows(table.read().filter("cnt < 9")) == [("a", 8)]
    # Only the files replaced by the last compaction are retained, so active readers can finish.
    assert 2 <= len(table.obsolete_folders()) <= 3
    assert len(list(tmp_path.glob("versions/*"))) <= 6


@contextmanager
def unreadable(folder, pattern):
    """Temporarily corrupt the matching Parquet files so that any scan of them fails."""
    contents = {path: path.read_bytes() for path in folder.glob(f"{pattern}/*.parquet")}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def test_upsert_does_not_scan_target_table(spark, awkward, tmp_path):
    target = maintenance.CleanRelations(spark, str(tmp_path))
    target.start_from(inputs.relations(spark, awkward))
    with unreadable(tmp_path, "table/versions/*"):
        target.apply_by_day(read_table(spark, awkward, "relation_feed"))
    assert_matches_sql(target.read(), updates.UPSERT_RELATIONS_SQL, awkward)


def test_batch_does_not_scan_expired_name_versions(spark, tmp_path):
    days = [START + timedelta(days=day) for day in range(3)]
    events = [
        (event_id, day, day, "7", "abc"[event_id], 1)
        for event_id, day in enumerate(days)
    ]
    target = maintenance.NameHistory(spark, str(tmp_path))
    target.apply_by_day(spark.createDataFrame(events[:2], SCHEMAS["post_feed"]))
    with unreadable(tmp_path, "table/versions/*/part=2024-03-05"):
        target.apply_by_day(spark.createDataFrame(events, SCHEMAS["post_feed"]))
    assert collect_sorted_rows(target.read()) == list(
        zip("777", (1, 2, 3), "abc", days, [*days[1:], None])
    )


def test_batch_does_not_scan_bursts_from_earlier_days(spark, tmp_path):
    job = RepostBursts(spark, str(tmp_path), min_events=1)

    def apply_batch(day):
        event = (day, *[START + timedelta(days=day)] * 2, "m", "0", "a", "0", "b", 1)
        job.apply(
            job.prepare(spark.createDataFrame([event], SCHEMAS["relation_feed"])),
            str(day),
        )

    apply_batch(0)
    with unreadable(tmp_path, "bursts/versions/*/*"):
        apply_batch(1)
    assert job.result().count() == 2


def test_new_min_key_does_not_rewrite_component(spark, tmp_path):
    labels = maintenance.ComponentLabels(spark, str(tmp_path))
    labels.apply(
        make_relations_df(spark, [(f"fan{i}", "star") for i in range(500)]), "export"
    )
    labels.apply(make_relations_df(spark, [("a", "fan7")]), "newcomer")
    assert spark.read.parquet(f"{tmp_path}/versions/000000001").count() == 2
    assert collect_sorted_rows(labels.read().groupBy("label_name").count()) == [
        ("a", 502)
    ]


def test_removal_writes_only_deleted_and_relabeled_rows(spark, tmp_path):
    graph = maintenance.StoredGraph(spark, str(tmp_path))
    hub_edges = [(f"fan{i}", "star") for i in range(500)]
    graph.start_from(make_relations_df(spark, [*hub_edges, ("a", "star"), ("a", "b")]))
    graph.remove(spark.createDataFrame([("a",)], "name STRING"), "spam")
    assert spark.read.parquet(f"{tmp_path}/relations/versions/000000001").count() == 2
    assert spark.read.parquet(f"{tmp_path}/labels/versions/000000001").count() == 4
    graph.labels.apply(make_relations_df(spark, [("a", "c")]), "return")
    assert collect_sorted_rows(graph.labels.read().groupBy("label_name").count()) == [
        ("a", 2),
        ("b", 1),
        ("fan0", 501),
    ]


def test_reader_sees_subsequent_commits(spark, table):
    reader = VersionedTable(spark, table.path, SCHEMA, ["id"])
    for cnt in (1, 2, 3):
        table.merge(spark.createDataFrame([("a", cnt)], SCHEMA), f"delivery {cnt}")
        assert collect_sorted_rows(reader.read()) == [("a", cnt)]


def test_uncommitted_version_is_never_read(spark, table, monkeypatch):
    table.merge(spark.createDataFrame([("a", 1)], SCHEMA), "first")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "touch", stop)
        table.merge(spark.createDataFrame([("a", 2), ("b", 2)], SCHEMA), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.merge(spark.createDataFrame([("c", 3)], SCHEMA), "third")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", 3)]


def apply_feed_with_faults(target, feed, monkeypatch):
    """Apply a feed as overlapping, out-of-order batches, including one crash and one replay."""
    bucket = col("event_id") % 3
    batches = {
        "x": feed.filter(bucket == 2),
        "y": feed.filter(bucket != 0),
        "z": feed.filter(bucket == 0),
    }
    target.apply(batches["z"], "z")
    before = collect_sorted_rows(target.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "touch", stop)
        target.apply(batches["y"], "y")
    assert collect_sorted_rows(target.read()) == before
    for batch_id in "xyz":
        target.apply(batches[batch_id], batch_id)


def test_vertices_are_independent_of_batching(spark, awkward, tmp_path, monkeypatch):
    target = maintenance.CleanVertices(spark, str(tmp_path))
    target.start_from(inputs.posts(spark, awkward))
    apply_feed_with_faults(target, read_table(spark, awkward, "post_feed"), monkeypatch)
    target.start_from(inputs.posts(spark, awkward))
    assert_matches_sql(target.read(), updates.UPSERT_VERTICES_SQL, awkward)


def test_relation_counts_are_independent_of_batching(
    spark, awkward, tmp_path, monkeypatch
):
    target = maintenance.CleanRelations(spark, str(tmp_path))
    target.start_from(inputs.relations(spark, awkward))
    apply_feed_with_faults(
        target, read_table(spark, awkward, "relation_feed"), monkeypatch
    )
    columns = ["md5", "cnt", "outcome"]
    expected = run_sql(updates.UPSERT_RELATIONS_SQL, awkward).select(columns)
    assert collect_sorted_rows(target.read().select(columns)) == collect_sorted_rows(
        expected
    )


def test_retried_batch_skips_events_applied_by_another_batch(
    spark, tmp_path, monkeypatch
):
    event = spark.createDataFrame(
        [(1, START, START, "7", "a", 5)], SCHEMAS["post_feed"]
    )
    target = maintenance.CleanVertices(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "touch", stop)
        target.apply(event, "first")
    target.apply(event, "second")
    target.apply(event, "first")
    assert collect_sorted_rows(target.read()) == [("7", "a", 5, "inserted")]


def test_day_with_new_events_is_reprocessed(spark, tmp_path):
    events = [(1, START, START, "7", "a", 5), (2, START, None, "7", "undated", 1)]
    target = maintenance.CleanVertices(spark, str(tmp_path))
    for feed in (events[:1], events, events, events * 2):
        target.apply_by_day(spark.createDataFrame(feed, SCHEMAS["post_feed"]))
    assert collect_sorted_rows(target.read()) == [("7", "a", 6, "inserted")]
    assert len(target.table.deliveries()) == 3


def test_late_events_split_stored_name_versions(spark, awkward, tmp_path, monkeypatch):
    target = maintenance.NameHistory(spark, str(tmp_path))
    apply_feed_with_faults(target, read_table(spark, awkward, "post_feed"), monkeypatch)
    assert_matches_sql(target.read(), updates.ACCOUNT_NAME_HISTORY_SQL, awkward)


def test_incremental_labels_match_full_recompute(spark, awkward, tmp_path):
    links = brute_force.read_links(awkward) + brute_force.read_links(
        awkward, "relation_feed"
    )
    expected = [member[:2] for member in brute_force.components(links)]
    assert (
        collect_sorted_rows(update_table(spark, "labels", awkward, str(tmp_path)))
        == expected
    )
    commits = sorted(tmp_path.glob("commits/*"))
    assert (
        collect_sorted_rows(update_table(spark, "labels", awkward, str(tmp_path)))
        == expected
    )
    assert sorted(tmp_path.glob("commits/*")) == commits


def test_account_removal_splits_component_idempotently(spark, tmp_path, monkeypatch):
    graph = maintenance.StoredGraph(spark, str(tmp_path))
    graph.start_from(make_relations_df(spark, ["ab", "bc", "cd", "xy"]))
    spam_accounts = spark.createDataFrame(
        [(" B",), (None,), ("nobody",)], "name STRING"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(maintenance, "labels_after_removing", stop)
        graph.remove(spam_accounts, "first")
    for batch_id in ("first", "first", "second"):
        graph.remove(spam_accounts, batch_id)
        edges = graph.relations.read().select("head_name", "tail_name")
        assert collect_sorted_rows(edges) == [("c", "d"), ("x", "y")]
        assert collect_sorted_rows(graph.labels.read()) == [
            tuple(pair) for pair in ["aa", "cc", "dc", "xx", "yx"]
        ]
