"""Incremental updates to the exported tables from the feeds and moderator reviews."""

from pyspark.sql import DataFrame, SparkSession

from repostnet.graph import label_updates
from repostnet.graph.components import component_labels
from repostnet.plans import maintenance
from repostnet.plans.deliveries import remove_spam, update_table
from repostnet.queries import sql_parts as sql
from repostnet.queries.inputs import feed_links, links, relations
from repostnet.scratch import materialize, scratch_path
from repostnet.sources.tables import read_table


def upsert_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the post feed into the clean vertex table in daily batches.

    Returns (id, name, cnt, outcome), where the outcome is "inserted", "updated" or "unchanged".
    Redelivered events are deduplicated, counts are summed and the latest name by event time is kept.
    """
    return update_table(spark, "vertices", data_dir, scratch_path(spark))


_UPSERT_OUTCOME_EXPR = """CASE WHEN count(event_id) = 0 THEN 'unchanged'
            WHEN count(event_id) = count(*) THEN 'inserted' ELSE 'updated' END AS outcome"""

UPSERT_VERTICES_SQL = f"""
SELECT coalesce(id, '') AS id,
       first(name ORDER BY seen_at DESC NULLS LAST, event_id DESC NULLS LAST, name) AS name,
       sum(coalesce(cnt, 0))::BIGINT AS cnt, {_UPSERT_OUTCOME_EXPR}
FROM (FROM posts UNION ALL BY NAME SELECT DISTINCT * FROM post_feed)
WHERE replace(name, ' ', '') <> '' GROUP BY coalesce(id, '')"""


def upsert_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the relation feed into the clean relation table in daily batches.

    Returns the six relation fields and the outcome. Counts are summed by MD5 digest, and existing
    rows keep their original endpoints.
    """
    return update_table(spark, "relations", data_dir, scratch_path(spark))


UPSERT_RELATIONS_SQL = f"""
SELECT coalesce(md5, '') AS md5,
       unnest(first(struct_pack(head_id, head_name, tail_id, tail_name)
                    ORDER BY timezone('UTC', logged_at)::DATE NULLS FIRST,
                             head_id NULLS FIRST, head_name, tail_id NULLS FIRST, tail_name)),
       sum(coalesce(cnt, 0))::BIGINT AS cnt, {_UPSERT_OUTCOME_EXPR}
FROM (FROM relations UNION ALL BY NAME SELECT DISTINCT * FROM relation_feed)
WHERE replace(head_name, ' ', '') <> '' AND replace(tail_name, ' ', '') <> ''
GROUP BY coalesce(md5, '')"""


def account_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 name history for each account id in daily batches.

    Returns (id, version_no, name_key, valid_from, valid_to), with a null ``valid_to`` for the
    current name. Late events are applied by event time, even if that splits an existing version.
    """
    return update_table(spark, "names", data_dir, scratch_path(spark))


ACCOUNT_NAME_HISTORY_SQL = f"""
WITH sightings AS (
    SELECT DISTINCT id, seen_at, event_id, {sql.key("name")} AS name_key FROM post_feed
    WHERE seen_at IS NOT NULL AND name_key <> '' AND id NOT IN ('', '0')),
renames AS (
    FROM sightings
    QUALIFY name_key IS DISTINCT FROM
            lag(name_key) OVER (PARTITION BY id ORDER BY seen_at, event_id))
SELECT id, (row_number() OVER in_order)::INT AS version_no, name_key, seen_at AS valid_from,
       lead(seen_at) OVER in_order AS valid_to
FROM renames WINDOW in_order AS (PARTITION BY id ORDER BY seen_at, event_id)"""


def incremental_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored component labels from the relation feed without rescanning old relations.

    Returns (name_key, previous_label, label_name), with a null ``previous_label`` for new accounts.
    The labels match those of a full recomputation.
    """
    labels_table = maintenance.ComponentLabels(spark, scratch_path(spark))
    labels_table.apply(relations(spark, data_dir), maintenance.EXPORT)
    previous_df = labels_table.read().toDF("name_key", "previous_label")
    labels_table.apply(read_table(spark, data_dir, "relation_feed"), "feed")
    return previous_df.join(labels_table.read(), "name_key", "right")


_COMBINED_LINKS = "SELECT head_key, tail_key FROM links UNION SELECT head_key, tail_key FROM new_links"

INCREMENTAL_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.LABELS}, {sql.build_graph_ctes("relation_feed", "new_")},
{sql.components("updated", _COMBINED_LINKS)}
SELECT name_key, labels.label_name AS previous_label, updated.label_name
FROM updated LEFT JOIN labels USING (name_key)"""


def component_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify components as new, grown, merged or unchanged after applying the relation feed.

    Returns one row per resulting component, with its size, its new member count, and the count and
    maximum size of the previous components it contains.
    """
    labels_df = materialize(component_labels(links(spark, data_dir)).drop("n_members"))
    return label_updates.component_changes(labels_df, feed_links(spark, data_dir))


COMPONENT_CHANGES_SQL = f"""
WITH members AS (
    SELECT *, count(previous_label) OVER (PARTITION BY previous_label) AS old_size
    FROM ({INCREMENTAL_COMPONENTS_SQL}))
SELECT label_name,
       CASE WHEN n_old_components = 0 THEN 'new' WHEN n_old_components > 1 THEN 'merged'
            WHEN n_new_members > 0 THEN 'grown' ELSE 'same' END AS outcome,
       * EXCLUDE (label_name)
FROM (SELECT label_name, count(*) AS n_members, count(*) - count(previous_label) AS n_new_members,
             count(DISTINCT previous_label) AS n_old_components, max(old_size) AS largest_old
      FROM members GROUP BY label_name)"""


def remove_accounts_and_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete spam accounts from the stored graph and update its component labels.

    An account is deleted if any review flags it as spam. Returns (name_key, previous_label,
    label_name, n_members) for every remaining account, including those left with no edges.
    """
    return remove_spam(spark, data_dir, scratch_path(spark))


_WITHOUT_SPAM = """
    SELECT * FROM (SELECT name_key AS a, name_key AS b FROM vertices
                   UNION ALL SELECT key_a, key_b FROM pairs)
    WHERE a NOT IN (FROM spam) AND b NOT IN (FROM spam)"""

REMOVE_ACCOUNTS_AND_RELABEL_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.LABELS},
spam AS (SELECT {sql.key("name")} FROM account_reviews WHERE is_spam AND name IS NOT NULL),
{sql.components("updated", _WITHOUT_SPAM)}
SELECT name_key, labels.label_name AS previous_label, updated.label_name, updated.n_members
FROM updated JOIN labels USING (name_key)"""
