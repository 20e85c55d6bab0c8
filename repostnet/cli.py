"""Command-line interface: ``python -m repostnet <job> <inputs...> <output>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from repostnet.graph.components import MAX_PASSES, ConvergenceError
from repostnet.learning import recommend, segments, spam
from repostnet.plans import cleaning, components, deliveries, extracts, legacy
from repostnet.plans.full_run import STAGES, WEIGHT_SOURCES, full_run
from repostnet.queries.catalog import QUERIES, run_query
from repostnet.queries.inputs import feed_links, links, posts, relations, reviews
from repostnet.scratch import clear_scratch
from repostnet.session import build_session, tune_shuffle_partitions
from repostnet.sources.files import validate_paths
from repostnet.streaming.runner import STREAMS, run_stream

JobRegistrar = Callable[..., argparse.ArgumentParser]

_PATH_HELP = {
    "vertex_path": "a file, folder or glob of id,name,cnt lines",
    "relation_path": "a file, folder or glob of md5,head_id,head_name,tail_id,tail_name,cnt lines",
    "first_path": "the first vertex file",
    "second_path": "the vertex file to compare it with",
    "cluster_path": "lists of 32-bit ids, or for cluster-report the output of cluster-lists",
    "data_dir": "the warehouse, a folder of <table>.parquet",
    "landing_path": "the folder in which new files arrive",
    "output": "the folder below which the job writes",
}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_job(
    commands, name: str, function: Callable, /, *inputs: str, **choices
) -> argparse.ArgumentParser:
    """Add a subcommand whose argument names match the parameters of ``function``."""
    description = inspect.getdoc(function).replace("``", "")
    command = commands.add_parser(
        name, help=description.split("\n")[0], description=description
    )
    for argument, values in choices.items():
        command.add_argument(
            argument, choices=values, metavar=argument, help=", ".join(values)
        )
    for path in (*inputs, "output"):
        command.add_argument(path, help=_PATH_HELP[path])
    command.set_defaults(job=function)
    return command


def _add_file_jobs(add_job: JobRegistrar) -> None:
    add_job("load-vertices", cleaning.load_vertex_file, "vertex_path")
    add_job("load-relations", cleaning.load_relation_file, "relation_path")
    add_job("clean-vertices", cleaning.clean_vertex_file, "vertex_path")
    add_job("clean-relations", cleaning.clean_relation_file, "relation_path")
    add_job(
        "recover-ids", cleaning.recover_relation_ids, "vertex_path", "relation_path"
    )
    add_job("fill-ids", cleaning.fill_relation_ids, "vertex_path", "relation_path")
    add_job("diff", cleaning.diff_vertex_files, "first_path", "second_path")
    add_job("label", components.label_components, "relation_path")

    report_parser = add_job("report", components.report_components, "relation_path")
    report_parser.add_argument(
        "--vertex-path", help="weigh accounts by the post counts in this file"
    )

    lists_parser = add_job(
        "cluster-lists", components.build_cluster_lists, "relation_path"
    )
    lists_parser.add_argument("--max-passes", type=int, default=MAX_PASSES)
    lists_parser.add_argument(
        "--fresh", action="store_true", help="do not resume a stopped run"
    )

    paths = "vertex_path", "relation_path", "cluster_path"
    cluster_report_parser = add_job(
        "cluster-report", components.report_cluster_lists, *paths
    )
    cluster_report_parser.add_argument(
        "--legacy-ids", action="store_true", help="the lists hold 32-bit ids"
    )
    add_job(
        "audit-clusters", legacy.audit_cluster_lists, "relation_path", "cluster_path"
    )
    add_job("repair-clusters", legacy.repair_cluster_lists, *paths)
    add_job("export-numeric", legacy.export_numeric_components, "relation_path")

    full_run_parser = add_job("full-run", full_run, "vertex_path", "relation_path")
    full_run_parser.add_argument("--weights", choices=WEIGHT_SOURCES, default="edges")
    full_run_parser.add_argument("--stage", choices=STAGES, help="run only this stage")
    full_run_parser.add_argument(
        "--fresh", action="store_true", help="do not resume a stopped run"
    )


def _add_warehouse_jobs(add_job: JobRegistrar) -> None:
    def add_table_job(
        name: str, function: Callable, *readers: Callable
    ) -> argparse.ArgumentParser:
        def run(spark: SparkSession, data_dir: str, output: str, **options) -> None:
            validate_paths(spark, [data_dir], output)
            function(
                *(read(spark, data_dir) for read in readers), output=output, **options
            )

        run.__doc__ = function.__doc__
        return add_job(name, run, "data_dir")

    add_table_job("dictionary", extracts.build_dictionary, relations)
    add_table_job("complete-vertices", extracts.complete_vertex_table, posts, relations)
    add_table_job(
        "extract-largest", extracts.extract_largest_component, posts, relations
    )

    sample_parser = add_table_job("sample", extracts.sample_components, relations)
    sample_parser.add_argument("--fraction", type=float, default=0.1)
    sample_parser.add_argument("--seed", type=int, default=0)

    add_table_job("train-spam", spam.classify_spam, links, posts, reviews)
    score_parser = add_table_job("score-spam", spam.score_accounts, links, posts)
    score_parser.add_argument(
        "--model-path", required=True, help="a model that train-spam wrote"
    )

    segment_parser = add_table_job("segment", segments.segment_accounts, links, posts)
    segment_parser.add_argument("--n-segments", type=int, default=8)

    recommend_parser = add_table_job(
        "recommend", recommend.recommend_tails, links, feed_links
    )
    recommend_parser.add_argument(
        "-k", type=int, default=10, help="suggestions per account"
    )

    add_job(
        "update", deliveries.update_table, "data_dir", table=deliveries.FEED_BY_TABLE
    )
    add_job("remove-spam", deliveries.remove_spam, "data_dir")
    add_job("query", run_query, "data_dir", name=sorted(QUERIES))

    stream_parser = add_job("stream", run_stream, "landing_path", name=sorted(STREAMS))
    stream_parser.add_argument(
        "--posts", help="the vertex table, or for match-ids the post feed"
    )
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="repostnet",
        description="Clean, repair and analyse crawls of a repost network.",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    add_job = partial(
        _add_job, parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    )
    _add_file_jobs(add_job)
    _add_warehouse_jobs(add_job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job in ``spark`` or a new session. Exit with an error on invalid arguments."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job, master, settings = (arguments.pop(name) for name in ("job", "master", "conf"))
    inputs = [
        path
        for name, path in arguments.items()
        if path and name.endswith(("_path", "_dir"))
    ]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("repostnet").setLevel(logging.INFO)

    session = spark or build_session(master, dict(settings))
    try:
        tune_shuffle_partitions(session, inputs)
        job(session, **arguments)
    except (ValueError, ConvergenceError, AnalysisException) as exc:
        parser.exit(1, f"{parser.prog}: error: {exc}\n")
    finally:
        if spark is None:
            clear_scratch(session)
            session.stop()
