"""Test Spark session configuration and concurrent actions."""

from threading import Barrier

import pytest

from repostnet import session
from repostnet.concurrency import side_work, run_concurrently
from repostnet.scratch import materialize, scratch_scope
from repostnet.sources import files
from tests.support import write_text_file

SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def plain_session(spark):
    return spark.newSession()


def test_session_uses_default_conf_unless_overridden(spark):
    assert spark.conf.get(SKEW_FACTOR) == session.DEFAULT_SPARK_CONF[SKEW_FACTOR]
    assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"


def test_concurrent_writes_do_not_modify_conf(plain_session):
    plain_session.conf.unset(SKEW_FACTOR)
    before = plain_session.conf.getAll

    def write_and_get_conf():
        materialize(plain_session.range(3))
        return plain_session.conf.getAll

    assert run_concurrently(plain_session, write_and_get_conf, write_and_get_conf) == [
        before,
        before,
    ]


def test_shuffle_partitions_scale_with_input_unless_overridden(
    plain_session, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    small_file = write_text_file(tmp_path / "a", "x" * 19)
    large_file = write_text_file(tmp_path / "b", "x" * 479)
    session.tune_shuffle_partitions(plain_session, [small_file])
    assert session.get_shuffle_partitions(plain_session) == 8
    session.tune_shuffle_partitions(plain_session, [small_file, large_file])
    assert session.get_shuffle_partitions(plain_session) == 50
    plain_session.conf.set(INITIAL_PARTITIONS, "12")
    session.tune_shuffle_partitions(plain_session, [large_file])
    assert session.get_shuffle_partitions(plain_session) == 12


def test_actions_run_concurrently_and_return_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def wait_and_return(result):
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: wait_and_return("first"), lambda: wait_and_return("second")
    ) == ["first", "second"]


def test_background_action_failure_propagates(spark):
    with pytest.raises(ZeroDivisionError), side_work(spark) as submit:
        submit(lambda: 1 / 0)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert all(files.exists(spark, path) for path in unscoped_files)
    assert not any(files.exists(spark, path) for path in scoped_files)
