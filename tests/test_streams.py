"""Test that streaming results are independent of event order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from repostnet.queries import inputs, streams
from repostnet.queries import sql_parts as sql
from repostnet.sources import files
from repostnet.sources.feeds import stream_feed
from repostnet.sources.lines import stream_lines
from repostnet.streaming.activity import HourlyWeights, LiveComponents, RepostBursts
from repostnet.streaming.ids import MatchIds, NewVertices, RecoverIds
from repostnet.streaming.intake import CleanVertexFiles, IngestRelations
from tests.awkward import generate_edge_case_tables, write_rows
from tests.support import assert_matches_sql, write_text_file

N_FILES = 3


@pytest.fixture
def rough_run(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on the edge-case tables, each as three out-of-order files.

    The job stops after the first file. On the second it fails twice: before a table version is
    committed, then after the batch is applied but before Spark records it in the checkpoint.
    """
    tables = generate_edge_case_tables()

    def write_input_file(table, file_index):
        rows = tables[table][file_index::N_FILES]
        (tmp_path / table).mkdir(exist_ok=True)
        if table == "post_lines":
            write_text_file(
                tmp_path / table / f"{file_index}.csv", *(line for _, _, line in rows)
            )
        else:
            write_rows(tmp_path / table / f"{file_index}.parquet", table, rows)

    def read_stream(table):
        if table == "post_lines":
            return stream_lines(spark, str(tmp_path / table), maxFilesPerTrigger="1")
        return stream_feed(spark, str(tmp_path / table), table, maxFilesPerTrigger="1")

    def fail(*_):
        raise RuntimeError("lost")

    def run_with_faults(job_class, *job_args, feeds=("relation_feed",)):
        def run_once():
            job = job_class(spark, str(tmp_path / "out"), *job_args)
            job.catch_up(*map(read_stream, feeds))
            return job

        for file_index in range(N_FILES):
            for table in feeds:
                write_input_file(table, file_index)
            for fail_before_commit in (True, False) if file_index == 1 else ():
                with monkeypatch.context() as patch:
                    original_apply = job_class.apply
                    patch.setattr(
                        job_class, "apply", lambda *args: fail(original_apply(*args))
                    )
                    if fail_before_commit:
                        patch.setattr(files, "touch", fail)
                    with pytest.raises(StreamingQueryException, match="lost"):
                        run_once()
            completed_job = run_once()
        return completed_job

    return run_with_faults


def test_vertex_files(rough_run, spark, awkward, tmp_path):
    job = rough_run(CleanVertexFiles, feeds=["post_lines"])
    assert_matches_sql(job.result(), streams.STREAM_CLEAN_VERTEX_FILES_SQL, awkward)
    reasons = spark.read.parquet(str(tmp_path / "out/quarantine")).select("reason")
    rejected_sql = (
        "SELECT status AS reason FROM post_lines_judged WHERE status <> 'valid'"
    )
    assert_matches_sql(reasons, f"WITH {sql.POST_LINES} {rejected_sql}", awkward)


def test_ingest(rough_run, awkward, tmp_path):
    job = rough_run(IngestRelations)
    assert_matches_sql(job.result(), streams.STREAM_INGEST_RELATIONS_SQL, awkward)
    valid_events_sql = f"""
        SELECT event_id FROM ({streams.STREAM_INGEST_RELATIONS_SQL})
        WHERE status IN ('late', 'on_time')"""
    assert_matches_sql(job.events.read().select("event_id"), valid_events_sql, awkward)
    partitions = sorted(
        folder.name for folder in (tmp_path / "out/events").glob("log_day=*")
    )
    assert partitions == [f"log_day=2024-03-0{day}" for day in (4, 5, 6)]


def test_recovered_ids(rough_run, spark, awkward):
    job = rough_run(RecoverIds, inputs.posts(spark, awkward))
    assert_matches_sql(job.result(), streams.STREAM_RECOVER_IDS_SQL, awkward)
    unresolved_sql = f"""
        WITH repaired AS ({streams.STREAM_RECOVER_IDS_SQL})
        SELECT event_id, head_key AS name_key FROM repaired WHERE NOT head_found
        UNION ALL SELECT event_id, tail_key FROM repaired WHERE NOT tail_found"""
    assert_matches_sql(
        job.unresolved.read().select("event_id", "name_key"), unresolved_sql, awkward
    )


def test_matched_ids(rough_run, awkward):
    job = rough_run(MatchIds, feeds=["relation_feed", "post_feed"])
    assert_matches_sql(job.result(), streams.STREAM_MATCH_IDS_SQL, awkward)


def test_new_vertices(rough_run, spark, awkward):
    job = rough_run(NewVertices, inputs.posts(spark, awkward))
    assert_matches_sql(job.result(), streams.STREAM_NEW_VERTICES_SQL, awkward)


def test_hourly_weights(rough_run, awkward):
    job = rough_run(HourlyWeights)
    assert_matches_sql(job.result(), streams.STREAM_HOURLY_VERTEX_WEIGHT_SQL, awkward)
    excluded_events_sql = f"""
        WITH {sql.FEED_GRAPH}
        SELECT event_id FROM links
        WHERE seen_at IS NULL OR logged_at > seen_at + INTERVAL 24 HOUR"""
    assert_matches_sql(
        job.set_aside.read().select("event_id"), excluded_events_sql, awkward
    )


def test_bursts(rough_run, awkward):
    assert_matches_sql(
        rough_run(RepostBursts).result(), streams.STREAM_REPOST_BURSTS_SQL, awkward
    )


def test_components(rough_run, awkward):
    assert_matches_sql(
        rough_run(LiveComponents).result(), streams.STREAM_COMPONENTS_SQL, awkward
    )
