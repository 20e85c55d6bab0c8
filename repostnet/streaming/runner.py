"""Run a streaming job from the input and output paths given on the command line."""

from pyspark.sql import SparkSession

from repostnet.sources.feeds import BATCH_LIMIT, stream_feed
from repostnet.sources.files import validate_paths
from repostnet.sources.lines import stream_lines
from repostnet.sources.tables import VERTEX_SCHEMA
from repostnet.streaming.activity import HourlyWeights, LiveComponents, RepostBursts
from repostnet.streaming.ids import MatchIds, NewVertices, RecoverIds
from repostnet.streaming.intake import CleanVertexFiles, IngestRelations

STREAMS = {
    "clean-vertices": CleanVertexFiles,
    "ingest": IngestRelations,
    "recover-ids": RecoverIds,
    "match-ids": MatchIds,
    "new-vertices": NewVertices,
    "hourly-weights": HourlyWeights,
    "bursts": RepostBursts,
    "components": LiveComponents,
}


def run_stream(
    spark: SparkSession,
    name: str,
    landing_path: str,
    output: str,
    posts: str | None = None,
    every: str | None = None,
) -> None:
    """Process the files that have landed since the stream last ran.

    The input is vertex text files for clean-vertices, and relation feed Parquet files for all
    other streams. If ``every`` is set, the stream keeps running with that trigger interval.
    """
    job_class = STREAMS[name]
    needs_posts = job_class in (RecoverIds, NewVertices, MatchIds)
    if needs_posts != (posts is not None):
        raise ValueError(
            f"the stream {name} {'needs' if needs_posts else 'takes no'} posts"
        )
    validate_paths(
        spark, [landing_path, posts] if needs_posts else [landing_path], output
    )

    if job_class is CleanVertexFiles:
        streams = [stream_lines(spark, landing_path, **BATCH_LIMIT)]
    else:
        streams = [stream_feed(spark, landing_path, "relation_feed")]
    static_dfs = []
    if job_class is MatchIds:
        streams.append(stream_feed(spark, posts, "post_feed"))
    elif needs_posts:
        static_dfs.append(spark.read.schema(VERTEX_SCHEMA).parquet(posts))

    job = job_class(spark, output, *static_dfs)
    if every is None:
        job.catch_up(*streams)
    else:
        job.start(*streams, processingTime=every)
        spark.streams.awaitAnyTermination()
