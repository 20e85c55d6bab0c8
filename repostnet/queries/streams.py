"""Streaming jobs that run until all available data in the warehouse feeds is processed."""

from pyspark.sql import DataFrame, SparkSession

from repostnet.queries import sql_parts as sql
from repostnet.queries.inputs import posts
from repostnet.scratch import scratch_path
from repostnet.sources.feeds import BATCH_LIMIT, stream_feed
from repostnet.sources.lines import stream_lines
from repostnet.sources.tables import restore_files, table_path
from repostnet.streaming.activity import HourlyWeights, LiveComponents, RepostBursts
from repostnet.streaming.ids import MatchIds, NewVertices, RecoverIds
from repostnet.streaming.intake import CleanVertexFiles, IngestRelations


def _read_feed_stream(
    spark: SparkSession, data_dir: str, feed: str = "relation_feed"
) -> DataFrame:
    return stream_feed(spark, table_path(data_dir, feed), feed)


def stream_clean_vertex_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean vertex files arriving in a landing folder and maintain running post counts per id.

    Returns (id, name, cnt, n_lines) across all processed files. Invalid lines are quarantined.
    """
    landing_dir = restore_files(spark, data_dir, "post_lines", by_name=True)
    lines_stream = stream_lines(spark, landing_dir, **BATCH_LIMIT)
    return CleanVertexFiles(spark, scratch_path(spark)).catch_up(lines_stream)


STREAM_CLEAN_VERTEX_FILES_SQL = f"""
WITH {sql.POST_LINES}
SELECT id, min(name) AS name, sum(cnt)::BIGINT AS cnt, count(*) AS n_lines
FROM post_lines_valid GROUP BY id"""


def stream_ingest_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate relation events, flagging late ones and quarantining invalid ones.

    Returns one row per event with its UTC log date and status: "empty_name", "no_count",
    "no_time", "late" (logged more than an hour after its event time) or "on_time".
    """
    return IngestRelations(spark, scratch_path(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_INGEST_RELATIONS_SQL = f"""
SELECT DISTINCT event_id, strftime(timezone('UTC', logged_at), '%Y-%m-%d') AS log_day,
       CASE WHEN coalesce(head_key, '') = '' OR coalesce(tail_key, '') = '' THEN 'empty_name'
            WHEN cnt IS NULL THEN 'no_count'
            WHEN seen_at IS NULL THEN 'no_time'
            WHEN logged_at > seen_at + INTERVAL 1 HOUR THEN 'late'
            ELSE 'on_time' END AS status,
       md5, head_key, tail_key, cnt
FROM (SELECT *, {sql.key("head_name")} AS head_key, {sql.key("tail_name")} AS tail_key
      FROM relation_feed)"""


def stream_recover_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the endpoint ids of incoming relations by looking them up in the vertex table.

    Returns one row per event with both endpoint names. An endpoint keeps its original id if the
    table has none; ``head_found`` and ``tail_found`` indicate whether the lookup succeeded.
    """
    job = RecoverIds(spark, scratch_path(spark), posts(spark, data_dir))
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_RECOVER_IDS_SQL = f"""
WITH {sql.FEED_GRAPH}, {sql.ACCOUNTS}
SELECT event_id, md5,
       head_key, coalesce(head.listed_id, head_id) AS head_id,
       head.listed_id IS NOT NULL AS head_found,
       tail_key, coalesce(tail.listed_id, tail_id) AS tail_id,
       tail.listed_id IS NOT NULL AS tail_found, cnt
FROM links
LEFT JOIN accounts head ON head.name_key = head_key
LEFT JOIN accounts tail ON tail.name_key = tail_key"""


def stream_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve unknown head ids by joining to post events with the same name within one hour.

    Names can be reassigned, so the post event closest in time is more reliable than the vertex
    table. Returns (event_id, head_key, post_event_id, found_id), with nulls if there is no match.
    """
    feeds = _read_feed_stream(spark, data_dir), _read_feed_stream(
        spark, data_dir, "post_feed"
    )
    return MatchIds(spark, scratch_path(spark)).catch_up(*feeds)


STREAM_MATCH_IDS_SQL = f"""
WITH questions AS (
    SELECT DISTINCT event_id, seen_at, {sql.key("head_name")} AS head_key FROM relation_feed
    WHERE seen_at IS NOT NULL AND head_key <> '' AND {sql.known_id_or_null("head_id")} IS NULL),
sightings AS (SELECT *, {sql.key("name")} AS name_key FROM post_feed WHERE id NOT IN ('', '0'))
SELECT q.event_id, head_key, s.event_id AS post_event_id, s.id AS found_id
FROM questions q
LEFT JOIN sightings s
  ON name_key = head_key AND abs(epoch_us(s.seen_at) - epoch_us(q.seen_at)) <= 3600000000
QUALIFY row_number() OVER (
    PARTITION BY q.event_id
    ORDER BY abs(epoch_us(s.seen_at) - epoch_us(q.seen_at)), s.event_id) = 1"""


def stream_hourly_vertex_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's relation weight over hourly event-time windows in UTC.

    Returns (hour_start, name_key, n_ends, weight). Events that have no event time or were logged
    more than 24 hours late are excluded.
    """
    return HourlyWeights(spark, scratch_path(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_HOURLY_VERTEX_WEIGHT_SQL = f"""
WITH {sql.FEED_GRAPH}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', seen_at))) AS hour_start, name_key,
       count(*) AS n_ends, sum(coalesce(cnt, 0))::BIGINT AS weight
FROM ends WHERE logged_at <= seen_at + INTERVAL 24 HOUR GROUP BY ALL"""


def stream_new_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts in the relation feed that are missing from the vertex table.

    Returns (name_key, first_event_id, first_logged_at), one row per account, for the crawler to
    follow up.
    """
    job = NewVertices(spark, scratch_path(spark), posts(spark, data_dir))
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_NEW_VERTICES_SQL = f"""
WITH {sql.FEED_GRAPH}, {sql.ACCOUNTS}
SELECT name_key, first(event_id ORDER BY logged_at, event_id) AS first_event_id,
       min(logged_at) AS first_logged_at
FROM ends ANTI JOIN accounts USING (name_key) GROUP BY name_key"""


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update component labels and sizes from the relation stream.

    Returns (name_key, label_name, n_members) for the graph built from feed events only.
    """
    return LiveComponents(spark, scratch_path(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_COMPONENTS_SQL = (
    f"WITH RECURSIVE {sql.FEED_GRAPH}, {sql.LABELS} SELECT * FROM labels"
)


def stream_repost_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least three reposts of an account, using a 30-minute session gap.

    Returns (tail_key, first_seen, last_seen, n_events, cnt), including sessions that are still
    open.
    """
    return RepostBursts(spark, scratch_path(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_REPOST_BURSTS_SQL = f"""
WITH {sql.FEED_GRAPH},
paused AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY tail_key ORDER BY seen_at)
                        + INTERVAL 30 MINUTE AS after_pause
    FROM links WHERE seen_at IS NOT NULL)
SELECT tail_key, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS n_events,
       sum(coalesce(cnt, 0))::BIGINT AS cnt
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY tail_key ORDER BY seen_at) AS burst
      FROM paused)
GROUP BY tail_key, burst HAVING n_events >= 3"""
