"""Test the command-line interface."""

import inspect

import pytest

from repostnet.cli import build_parser, main
from repostnet.sources.tables import table_path
from tests.support import collect_sorted_rows, write_text_file, read_output_lines

COMMANDS = [
    "load-vertices v out",
    "load-relations r out",
    "clean-vertices v out",
    "clean-relations r out",
    "recover-ids v r out",
    "fill-ids v r out",
    "diff v w out",
    "label r out",
    "report r out --vertex-path v",
    "cluster-lists r out --max-passes 9 --fresh",
    "cluster-report v r c out --legacy-ids",
    "audit-clusters r c out",
    "repair-clusters v r c out",
    "export-numeric r out",
    "full-run v r out --weights posts --stage report",
    "update vertices data out",
    "remove-spam data out",
    "query dense_core data out",
    "stream recover-ids landing out --posts p",
]


@pytest.mark.parametrize("command", COMMANDS)
def test_parsed_arguments_match_job_signature(command):
    arguments = vars(build_parser().parse_args(command.split()))
    job = arguments.pop("job")
    assert set(arguments) - {"master", "conf"} == set(
        inspect.signature(job).parameters
    ) - {"spark"}


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("", "required"),
        ("tidy a b", "invalid choice"),
        ("clean-vertices only-one", "required: output"),
        ("diff a b c d", "unrecognized"),
        ("full-run a b c --weights likes", "invalid choice"),
        ("--conf nonsense label a b", "NAME=VALUE"),
        ("label /no/such/file /no/such/output", "input not found"),
        ("stream new-vertices a b", "needs posts"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split(), spark)
    assert exc_info.value.code != 0
    assert message in capsys.readouterr().err


def test_missing_warehouse_table_exits_with_error_message(spark, capsys, tmp_path):
    (tmp_path / "warehouse").mkdir()
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "vertex_degrees",
                str(tmp_path / "warehouse"),
                str(tmp_path / "out"),
            ],
            spark,
        )
    assert "relations.parquet" in capsys.readouterr().err


def test_file_job_writes_report(spark, tmp_path):
    input_path = write_text_file(tmp_path / "relations.csv", "m1,1,a,2,b,3")
    main(["report", input_path, str(tmp_path / "out")], spark)
    assert read_output_lines(tmp_path / "out/report") == ["2,6,a:3,b:3"]


def test_query_command_writes_result(spark, awkward, tmp_path):
    main(["query", "legacy_id_collisions", awkward, str(tmp_path / "out")], spark)
    assert ("a~", 3133, 2) in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/result"))
    )


@pytest.mark.parametrize(
    ("command", "tables"),
    [
        ("dictionary", ["dictionary", "summary"]),
        ("complete-vertices", ["vertices"]),
        ("extract-largest", ["members", "posts", "relations"]),
        ("sample --fraction 0.5 --seed 3", ["members", "relations"]),
        ("segment --n-segments 3", ["accounts", "segments"]),
        ("recommend -k 2", ["quality", "suggestions"]),
    ],
)
def test_warehouse_job_writes_all_output_tables(
    spark, awkward, tmp_path, command, tables
):
    main([*command.split(), awkward, str(tmp_path)], spark)
    assert (
        sorted(marker.parent.name for marker in tmp_path.glob("*/_SUCCESS")) == tables
    )


def test_saved_spam_model_reproduces_training_scores(spark, awkward, tmp_path):
    training_dir = tmp_path / "trained"
    scoring_dir = tmp_path / "scored"
    main(["train-spam", awkward, str(training_dir)], spark)
    main(
        [
            "score-spam",
            awkward,
            str(scoring_dir),
            "--model-path",
            f"{training_dir}/model",
        ],
        spark,
    )
    expected_df = spark.read.parquet(f"{training_dir}/scores").select(
        "name_key", "spam_score"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{scoring_dir}/scores")
    ) == collect_sorted_rows(expected_df)


def test_stream_rerun_does_not_duplicate_events(spark, awkward, tmp_path):
    feed_path = table_path(awkward, "relation_feed")
    posts_path = table_path(awkward, "posts")
    for _ in range(2):
        main(
            [
                "stream",
                "recover-ids",
                feed_path,
                str(tmp_path / "out"),
                "--posts",
                posts_path,
            ],
            spark,
        )
    event_ids = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/relations")).select("event_id")
    )
    assert len(event_ids) == len(set(event_ids)) > 0
