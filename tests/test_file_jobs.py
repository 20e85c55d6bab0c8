"""Tests for the output of the raw file jobs. All names and malformed lines are synthetic."""

import pytest
from repostnet.plans import cleaning, job
from repostnet.plans.full_run import full_run
from repostnet.queries.crawl_files import load_vertex_lines
from repostnet.sources.tables import restore_files
from tests.support import collect_sorted_rows, write_text_file, read_output_lines

VERTEX_LINES = ["1,a,7", "11,A,1", "3,c,2", "9,z,5"]
RELATION_LINES = [
    "m1,1,a,2,b,3",
    "m2,2,b,3,c,4",
    "m3,4,d,4,d,5",
    "m4,5,e,6,f,1",
    "m5,2,B,1,A,2",
]


@pytest.fixture
def vertex_file(tmp_path):
    return write_text_file(tmp_path / "vertices.csv", *VERTEX_LINES)


@pytest.fixture
def relation_file(tmp_path):
    return write_text_file(tmp_path / "relations.csv", *RELATION_LINES)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def stop(*_):
    raise KeyboardInterrupt


def read_quarantined_rows(spark, quarantine_dir):
    return collect_sorted_rows(
        spark.read.parquet(str(quarantine_dir)).select("line", "reason")
    )


def test_cleaning_merges_duplicate_ids_and_quarantines_invalid_lines(
    spark, tmp_path, out
):
    invalid_lines = {
        "": "blank",
        " \t": "blank",
        "8,abc": "field_count",
        "6,a,1,": "field_count",
        "8,abc,": "bad_count",
        "id,name,cnt": "bad_count",
        "9,,x": "bad_count",
        "9, ,5": "empty_name",
    }
    valid_lines = ["25,晚风,1", "25,\t晚风 ,+2", ',"no id",4', "0,null,-1"]
    input_path = write_text_file(tmp_path / "raw.csv", *valid_lines, *invalid_lines)
    cleaning.clean_vertex_file(spark, input_path, str(out))
    assert sorted(read_output_lines(out / "vertices")) == [
        ',"no id",4',
        "0,null,-1",
        "25,晚风,3",
    ]
    assert read_quarantined_rows(spark, out / "quarantine/vertices") == sorted(
        invalid_lines.items()
    )
    source_files = collect_sorted_rows(
        spark.read.parquet(str(out / "quarantine/vertices")).select("file_name")
    )
    assert all(name.endswith("/raw.csv") for (name,) in source_files)


def test_reads_all_files_in_directory_with_mixed_line_endings(spark, tmp_path, out):
    write_text_file(tmp_path / "raw/one.csv", "1,a,1\r", "2,b\rc,1")
    (tmp_path / "raw/two.csv").write_bytes(b"1,a,5")
    cleaned_df = cleaning.clean_vertex_file(spark, str(tmp_path / "raw"), str(out))
    assert collect_sorted_rows(cleaned_df) == [("1", "a", 6), ("2", "b\rc", 1)]


def test_deduplicated_relation_takes_all_endpoint_fields_from_one_line(
    spark, tmp_path, out
):
    lines = "m1,0,z,7,b,1", "m1,5,c,6,a,4", "m2,0,,2,b,1", "M1,,a,,b,2"
    input_path = write_text_file(tmp_path / "raw.csv", *lines)
    cleaning.clean_relation_file(spark, input_path, str(out))
    assert sorted(read_output_lines(out / "relations")) == [
        "M1,,a,,b,2",
        "m1,0,z,7,b,5",
    ]
    recleaned_df = cleaning.clean_relation_file(
        spark, str(out / "relations"), str(tmp_path / "again")
    )
    assert collect_sorted_rows(recleaned_df) == [
        ("M1", "", "a", "", "b", 2),
        ("m1", "0", "z", "7", "b", 5),
    ]


def test_rerun_overwrites_only_its_own_output(spark, tmp_path, out):
    cleaning.clean_vertex_file(
        spark, write_text_file(tmp_path / "a.csv", "1,a,1", "bad"), str(out)
    )
    write_text_file(out / "notes.txt", "mine")
    cleaning.clean_vertex_file(
        spark, write_text_file(tmp_path / "b.csv", "2,b,2"), str(out)
    )
    assert read_output_lines(out / "vertices") == ["2,b,2"]
    assert read_quarantined_rows(spark, out / "quarantine/vertices") == []
    assert (out / "notes.txt").exists()


def test_rejects_missing_and_overlapping_paths(spark, tmp_path, vertex_file):
    with pytest.raises(ValueError, match="not found"):
        cleaning.clean_vertex_file(
            spark, str(tmp_path / "nothing"), str(tmp_path / "out")
        )
    with pytest.raises(ValueError, match="overlaps"):
        cleaning.clean_vertex_file(spark, vertex_file, str(tmp_path))
    with pytest.raises(ValueError, match="overlaps"):
        cleaning.clean_vertex_file(spark, str(tmp_path), str(tmp_path / "out"))
    write_text_file(tmp_path / "monday/vertices/only-copy.csv", "1,a,1")
    with pytest.raises(ValueError, match="overlaps"):
        cleaning.clean_vertex_file(
            spark, f"{tmp_path}/*day/vertices", f"{tmp_path}/monday"
        )


def test_loading_writes_typed_tables(spark, tmp_path, out):
    cleaning.load_vertex_file(
        spark, write_text_file(tmp_path / "v.csv", "1,a,1", "1,a,1", "x"), str(out)
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(out / "vertices")))
        == [("1", "a", 1)] * 2
    )
    assert read_quarantined_rows(spark, out / "quarantine/vertices") == [
        ("x", "field_count")
    ]
    input_path = write_text_file(
        tmp_path / "r.csv", "m,1,a,2,b,7", "m, 1,a,2,b,007", "m,1,A,2,b,7"
    )
    cleaning.load_relation_file(spark, input_path, str(out))
    assert collect_sorted_rows(spark.read.parquet(str(out / "relations"))) == [
        ("m", "1", "A", "2", "b", 7, 1),
        ("m", "1", "a", "2", "b", 7, 2),
    ]


def test_loaded_table_contains_exactly_the_valid_lines(spark, warehouse, out):
    files = restore_files(spark, warehouse, "post_lines", by_name=True)
    cleaning.load_vertex_file(spark, files, str(out))
    parsed_df = load_vertex_lines(spark, warehouse)
    valid_df = parsed_df.filter("status = 'valid'").select("id", "name", "cnt")
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "vertices"))
    ) == collect_sorted_rows(valid_df)
    reasons_df = spark.read.parquet(str(out / "quarantine/vertices")).select("reason")
    assert collect_sorted_rows(reasons_df) == collect_sorted_rows(
        parsed_df.filter("status != 'valid'").select("status")
    )


@pytest.mark.parametrize("run", [cleaning.recover_relation_ids, full_run])
def test_every_raw_line_is_read_once(
    spark, vertex_file, relation_file, out, monkeypatch, run
):
    line_count = spark.sparkContext.accumulator(0)
    original_read_lines = job.read_lines

    def count_rows(batches):
        for batch in batches:
            line_count.add(len(batch))
            yield batch

    def read_and_count(session, path):
        lines_df = original_read_lines(session, path)
        return lines_df.mapInArrow(count_rows, lines_df.schema)

    monkeypatch.setattr(job, "read_lines", read_and_count)
    run(spark, vertex_file, relation_file, str(out))
    assert line_count.value == len(VERTEX_LINES) + len(RELATION_LINES)


def test_id_recovery_prefers_vertex_file_and_reports_unresolved_vertices(
    spark, tmp_path, vertex_file, out
):
    input_path = write_text_file(
        tmp_path / "r.csv", "m1,0,a,0,b,3", "m2,2,b,3x,c,4", "m3,,q,0,a,1"
    )
    cleaning.recover_relation_ids(spark, vertex_file, input_path, str(out))
    expected = ["m1,1,a,2,b,3", "m2,2,b,3,c,4", "m3,0,q,1,a,1"]
    assert sorted(read_output_lines(out / "relations")) == expected
    assert sorted(read_output_lines(out / "unresolved")) == ["0,q,0", "2,b,0"]


def test_fill_relation_ids_preserves_known_ids(spark, tmp_path, vertex_file, out):
    input_path = write_text_file(
        tmp_path / "r.csv", "m1,0,a,0,b,3", "m2,2,b,3x,c,4", "m3,0,A,0,Z,1"
    )
    cleaning.fill_relation_ids(spark, vertex_file, input_path, str(out))
    expected = ["m1,1,a,0,b,3", "m2,2,b,3x,c,4", "m3,11,A,0,Z,1"]
    assert sorted(read_output_lines(out / "relations")) == expected


def test_diff_codes(spark, tmp_path, out):
    first_path = write_text_file(
        tmp_path / "a.csv", *(f"1,{name},1" for name in "aabcee")
    )
    second_path = write_text_file(
        tmp_path / "b.csv", *(f"2,{name},1" for name in "abbd")
    )
    cleaning.diff_vertex_files(spark, first_path, second_path, str(out))
    assert sorted(read_output_lines(out / "diff")) == ["a,2", "c,0", "d,-1", "e,0"]


def test_full_run_resumes_after_last_completed_stage(
    spark, vertex_file, relation_file, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(cleaning, "write_recovered", stop)
        full_run(spark, vertex_file, relation_file, str(out))
    with monkeypatch.context() as patch:
        patch.setattr(cleaning, "clean_for_later", stop)
        summary_df = full_run(spark, vertex_file, relation_file, str(out)).components()
        assert collect_sorted_rows(summary_df) == [
            ("a", 3, 1, 3, 18),
            ("d", 1, 1, 1, 10),
            ("e", 2, 2, 1, 2),
        ]

        full_run(
            spark, vertex_file, relation_file, str(out), weights="posts", stage="report"
        )
        assert read_output_lines(out / "report/report")[-1] == "3,10,A:8,c:2,B:0"
        # The previous run completed, so this one starts from the first stage instead of resuming.
        with pytest.raises(KeyboardInterrupt):
            full_run(spark, vertex_file, relation_file, str(out))


def test_single_stage_run_on_different_input_does_not_affect_restart(
    spark, tmp_path, vertex_file, relation_file, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(cleaning, "write_recovered", stop)
        full_run(spark, vertex_file, relation_file, str(out))
    other_relation_file = write_text_file(tmp_path / "other.csv", "m,0,x,0,y,1")
    full_run(spark, vertex_file, other_relation_file, str(out), stage="clean_relations")
    summary_df = full_run(spark, vertex_file, relation_file, str(out)).components()
    assert collect_sorted_rows(summary_df) == [
        ("a", 3, 1, 3, 18),
        ("d", 1, 1, 1, 10),
        ("e", 2, 2, 1, 2),
    ]


def test_interrupted_run_is_not_resumed_when_input_changes(
    spark, tmp_path, vertex_file, relation_file, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(cleaning, "write_recovered", stop)
        full_run(spark, vertex_file, relation_file, str(out))
    write_text_file(tmp_path / "relations.csv", "m9,0,z,0,y,6")
    accounts_df = full_run(spark, vertex_file, relation_file, str(out)).accounts()
    assert collect_sorted_rows(accounts_df) == [
        ("y", 2, 12, "y", "0", 6),
        ("y", 2, 12, "z", "9", 6),
    ]
