"""Queries for account ids, names and weights, and for inconsistencies between the exports."""

from pyspark.sql import DataFrame, SparkSession

from repostnet.graph import legacy
from repostnet.operators import cleaning, identity, recovery, weights
from repostnet.operators.links import to_links
from repostnet.plans import extracts
from repostnet.queries import sql_parts as sql
from repostnet.queries.inputs import links, posts, relations
from repostnet.scratch import scratch_path


def vertex_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each name key in the graph a collision-free numeric id and one display name.

    Returns (name_key, vid, name, n_spellings). Ids follow key order but are not stable across
    runs, so they are only meaningful together with the stored dictionary.
    """
    return extracts.build_dictionary(relations(spark, data_dir), scratch_path(spark))


def unresolved_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that appear in relations but are missing from the vertex table.

    Returns (name_key, id, name, cnt) vertex records with count 0, as candidates for the next crawl.
    The id is the smallest known id in the account's relations, or "0" if there is none.
    """
    resolved = recovery.resolve_vertices(posts(spark, data_dir), links(spark, data_dir))
    return recovery.unresolved_vertices(resolved)


UNRESOLVED_VERTICES_SQL = f"""
WITH {sql.GRAPH}, {sql.ACCOUNTS}, {sql.RESOLVED}
SELECT name_key, id, name, 0::BIGINT AS cnt FROM resolved WHERE unresolved"""


def fill_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill unknown relation ids by exact name match.

    This is the conservative alternative to id recovery. Every relation is returned; only ids equal
    to "0" are replaced, using the smallest known id that posted under exactly the same name.
    """
    inputs = posts(spark, data_dir), relations(spark, data_dir)
    return extracts.fill_missing_ids(*inputs, scratch_path(spark))


FILL_MISSING_IDS_SQL = f"""
WITH named AS (SELECT name, min({sql.known_id_or_null("id")}) AS id FROM posts WHERE name <> '' GROUP BY name)
SELECT md5, if(head_id = '0', coalesce(head.id, '0'), head_id) AS head_id, head_name,
       if(tail_id = '0', coalesce(tail.id, '0'), tail_id) AS tail_id, tail_name, cnt
FROM relations
LEFT JOIN named head ON head.name = head_name
LEFT JOIN named tail ON tail.name = tail_name"""


def id_recovery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run id recovery and count the endpoint ids it would keep, fill, replace or leave unknown.

    Returns (side, origin, outcome, n_ends, n_keys). ``origin`` is the source of the recovered id:
    posts, other relations or none.
    """
    return recovery.audit_recovery(posts(spark, data_dir), links(spark, data_dir))


ID_RECOVERY_AUDIT_SQL = f"""
WITH {sql.GRAPH}, {sql.ACCOUNTS}, {sql.RESOLVED}
SELECT side,
       CASE WHEN listed_id IS NOT NULL THEN 'posts' WHEN linked_id IS NOT NULL THEN 'relations'
            ELSE 'none' END AS origin,
       CASE WHEN resolved.id = '0' THEN 'unknown' WHEN {sql.known_id_or_null("ends.id")} IS NULL THEN 'filled'
            WHEN ends.id = resolved.id THEN 'kept' ELSE 'replaced' END AS outcome,
       count(*) AS n_ends, count(DISTINCT name_key) AS n_keys
FROM ends JOIN resolved USING (name_key) GROUP BY ALL"""


def complete_vertex_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the vertex table with accounts that appear only in relations.

    Returns one row per key in either table, so a join from relations always finds a match.
    ``in_posts`` and ``on_relations`` indicate which tables contain the key.
    """
    inputs = posts(spark, data_dir), relations(spark, data_dir)
    return extracts.complete_vertex_table(*inputs, scratch_path(spark))


COMPLETE_VERTEX_TABLE_SQL = f"""
WITH {sql.GRAPH}, {sql.ACCOUNTS}, {sql.RESOLVED}
SELECT name_key, coalesce(accounts.listed_id, id, '0') AS id, coalesce(listed_name, name) AS name,
       coalesce(accounts.posted, 0) AS cnt, listed_name IS NOT NULL AS in_posts,
       resolved.name IS NOT NULL AS on_relations
FROM accounts FULL JOIN resolved USING (name_key)"""


def isolated_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with posts but no relations, which component reports therefore omit.

    Returns (name_key, weight, n_ids): the summed post count and the number of known ids.
    """
    return identity.isolated_vertices(posts(spark, data_dir), links(spark, data_dir))


ISOLATED_VERTICES_SQL = f"""
WITH {sql.GRAPH}, {sql.ACCOUNTS}
SELECT name_key, posted AS weight, n_ids FROM accounts ANTI JOIN vertices USING (name_key)"""


def vertex_weight_from_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum post counts per name key after deduplicating identical rows.

    Returns (name_key, weight) for every key with posts. Ids that share a key are treated as one
    account.
    """
    return weights.post_weights(posts(spark, data_dir).distinct())


_DISTINCT_ACCOUNTS = sql.accounts("(SELECT DISTINCT * FROM posts)")

VERTEX_WEIGHT_FROM_POSTS_SQL = f"""
WITH {_DISTINCT_ACCOUNTS} SELECT name_key, posted AS weight FROM accounts"""


def vertex_weight_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the reposts that each account made or received.

    Returns (name_key, name, weight). Duplicate rows are included, consistent with the totals after
    cleaning; a self-loop counts twice.
    """
    return weights.edge_weights(links(spark, data_dir))


VERTEX_WEIGHT_FROM_EDGES_SQL = f"""
WITH {sql.GRAPH}
SELECT name_key, min(name) AS name, sum(coalesce(cnt, 0))::BIGINT AS weight
FROM ends GROUP BY name_key"""


def vertex_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked account's display name and weights after deduplicating identical rows.

    Returns (name_key, name, edge_weight, post_weight). The weights are the summed relation counts
    in both directions and the summed post counts, respectively.
    """
    distinct_links = to_links(relations(spark, data_dir).distinct())
    return weights.vertex_attributes(distinct_links, posts(spark, data_dir).distinct())


VERTEX_ATTRIBUTES_SQL = f"""
WITH {sql.build_graph_ctes("(SELECT DISTINCT * FROM relations)")}, {_DISTINCT_ACCOUNTS}
SELECT name_key, min(name) AS name, sum(coalesce(cnt, 0))::BIGINT AS edge_weight,
       coalesce(min(posted), 0) AS post_weight
FROM ends LEFT JOIN accounts USING (name_key) GROUP BY name_key"""


def _load_name_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.count_name_id_pairs(
        posts(spark, data_dir), relations(spark, data_dir)
    )


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name keys that map to multiple ids, which makes id recovery ambiguous.

    Returns one row per ambiguous key and known id, with the number of post rows and relation
    endpoints containing that pair and the key's number of candidate ids.
    """
    return identity.ambiguous_names(_load_name_id_counts(spark, data_dir))


_NAME_ID_PAIRS_CTE = f"""
claims AS (
    SELECT {sql.key("name")} AS name_key, id, in_posts
    FROM (SELECT id, name, true AS in_posts FROM posts
          UNION ALL SELECT head_id, head_name, false FROM relations
          UNION ALL SELECT tail_id, tail_name, false FROM relations)
    WHERE name_key <> '' AND id NOT IN ('', '0'))"""

AMBIGUOUS_NAMES_SQL = f"""
WITH {_NAME_ID_PAIRS_CTE}
SELECT name_key, id, count(*) FILTER (in_posts) AS n_post_rows,
       count(*) FILTER (NOT in_posts) AS n_relation_ends,
       count(*) OVER (PARTITION BY name_key) AS n_ids
FROM claims GROUP BY name_key, id QUALIFY n_ids > 1"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that cannot be distinguished by name because of shared names or renames.

    Returns (id, cluster_id, n_ids, n_keys) for every known id that has a name. ``cluster_id`` is
    the smallest id in the cluster.
    """
    return identity.identity_clusters(_load_name_id_counts(spark, data_dir))


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_NAME_ID_PAIRS_CTE},
{sql.components("labels", "SELECT id, min(id) OVER (PARTITION BY name_key) FROM claims")},
clusters AS (SELECT name_key AS id, label_name AS cluster_id, n_members AS n_ids FROM labels)
SELECT id, cluster_id, n_ids, n_keys
FROM clusters
JOIN (SELECT cluster_id, count(DISTINCT name_key) AS n_keys
      FROM claims JOIN clusters USING (id) GROUP BY cluster_id) USING (cluster_id)"""


def suggest_ids_by_near_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unresolved names to accounts in the vertex table at edit distance 1.

    An edit inserts, deletes or substitutes one character. Returns (name_key, match_key, match_id,
    n_matches) for every match; names with a single match are the safest to repair.
    """
    return identity.fuzzy_match_names(posts(spark, data_dir), links(spark, data_dir))


SUGGEST_IDS_BY_NEAR_NAME_SQL = f"""
WITH {sql.GRAPH}, {sql.ACCOUNTS},
missing AS (SELECT name_key FROM vertices ANTI JOIN accounts USING (name_key)),
shortened AS (
    SELECT name_key, place, left(name_key, place) || substr(name_key, place + 2) AS rest
    FROM (SELECT name_key, unnest(range(length(name_key))) AS place
          FROM (SELECT name_key FROM missing UNION SELECT name_key FROM accounts))),
near(name_key, match_key) AS (
    SELECT name_key, rest FROM shortened
    UNION SELECT rest, name_key FROM shortened
    UNION SELECT a.name_key, b.name_key FROM shortened a JOIN shortened b USING (place, rest))
SELECT near.name_key, match_key, listed_id AS match_id,
       count(*) OVER (PARTITION BY near.name_key) AS n_matches
FROM near SEMI JOIN missing USING (name_key) JOIN accounts ON accounts.name_key = match_key"""


def conflicting_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find digests shared by different account pairs, where deduplicating by digest drops links.

    Returns one row per conflicting digest and directed pair, with its row count, its summed count
    and the digest's number of pairs.
    """
    return cleaning.conflicting_digests(links(spark, data_dir))


CONFLICTING_DIGESTS_SQL = f"""
WITH {sql.GRAPH}
SELECT *, count(*) OVER (PARTITION BY md5) AS n_pairs
FROM (SELECT coalesce(md5, '') AS md5, head_key, tail_key, count(*) AS n_rows,
             sum(coalesce(cnt, 0))::BIGINT AS cnt
      FROM links GROUP BY ALL)
QUALIFY n_pairs > 1"""


def links_lost_by_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that are dropped from the graph when relations are deduplicated by digest.

    A link is lost if each of its digests is retained for a different account pair. Returns
    (head_key, tail_key, n_rows, cnt); cleaning attributes that count to the other pairs.
    """
    return cleaning.find_lost_links(relations(spark, data_dir))


LINKS_LOST_BY_CLEANING_SQL = f"""
WITH {sql.GRAPH},
kept AS (
    FROM links
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(md5, '')
        ORDER BY head_id NULLS FIRST, head_name, tail_id NULLS FIRST, tail_name) = 1)
SELECT head_key, tail_key, count(*) AS n_rows, sum(coalesce(cnt, 0))::BIGINT AS cnt
FROM links ANTI JOIN kept USING (head_key, tail_key) GROUP BY ALL"""


def legacy_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct name keys that hash to the same legacy 32-bit vertex id.

    Returns (name_key, legacy_id, n_keys) for each key involved in a collision.
    """
    return legacy.id_collisions(links(spark, data_dir))


_LEGACY_IDS_CTE = """
code_units AS (
    SELECT name_key,
           flatten([if(point < 65536, [point],
                       [55296 + (point - 65536) // 1024, 56320 + point % 1024])
                    FOR point IN [unicode(c)::BIGINT FOR c IN string_split(name_key, '')]]) AS units
    FROM vertices),
legacy AS (
    SELECT name_key,
           (list_reduce(units, lambda so_far, unit: (so_far * 31 + unit) % 4294967296)
            + 2147483648) % 4294967296 - 2147483648 AS legacy_id
    FROM code_units)"""

LEGACY_ID_COLLISIONS_SQL = f"""
WITH {sql.GRAPH}, {_LEGACY_IDS_CTE}
SELECT *, count(*) OVER (PARTITION BY legacy_id) AS n_keys FROM legacy QUALIFY n_keys > 1"""


def legacy_component_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the numeric component labels of legacy outputs to collision-free labels.

    Returns (name_key, legacy_id, legacy_label, label_name). When ids collide, one legacy label can
    span multiple actual components.
    """
    return legacy.label_mapping(links(spark, data_dir))


_LEGACY_EDGES = """
    SELECT head.legacy_id, tail.legacy_id FROM links
    JOIN legacy head ON head.name_key = head_key JOIN legacy tail ON tail.name_key = tail_key"""

LEGACY_COMPONENT_LABELS_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.LABELS}, {_LEGACY_IDS_CTE}, {sql.components("hashed", _LEGACY_EDGES)}
SELECT legacy.name_key, legacy_id, hashed.label_name AS legacy_label, labels.label_name
FROM legacy JOIN labels USING (name_key) JOIN hashed ON hashed.name_key = legacy_id"""
