"""Queries over the connected components of the repost graph."""

from pyspark.sql import DataFrame, SparkSession

from repostnet.graph import component_views
from repostnet.plans import extracts
from repostnet.queries import sql_parts as sql
from repostnet.queries.inputs import links, posts, relations
from repostnet.scratch import materialize, scratch_path
from repostnet.sources.reports import build_report_lines


def component_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the component report with one row per line, smallest component first.

    Returns (label_name, part, n_members, total_weight, members), where ``members`` is an array of
    (name, weight) sorted by relation weight. Large components are split into parts of about 1,000
    members.
    """
    members_df = materialize(component_views.weighted_members(links(spark, data_dir)))
    return build_report_lines(members_df, ["n_members", "total_weight"])


def component_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct edges of each component, with the component's vertex and edge counts.

    Returns one row per directed edge, including self-loops. ``n_rows`` counts the relation records
    for that edge, and ``n_edges`` counts them for the whole component.
    """
    return component_views.component_edges(links(spark, data_dir))


COMPONENT_EDGES_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.LABELS}
SELECT label_name, head_key, tail_key, n_rows, n_members AS n_vertices,
       (sum(n_rows) OVER (PARTITION BY label_name))::BIGINT AS n_edges
FROM (SELECT head_key, tail_key, count(*) AS n_rows FROM links GROUP BY ALL)
JOIN labels ON name_key = head_key"""


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of accounts by component size.

    Returns (n_members, n_components, n_vertices, vertex_share). The share at the largest size
    indicates how well connected the crawl is.
    """
    return component_views.size_histogram(links(spark, data_dir))


COMPONENT_SIZE_HISTOGRAM_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.LABELS}
SELECT n_members, count(DISTINCT label_name) AS n_components, count(*) AS n_vertices,
       count(*) / (SELECT count(*) FROM labels) AS vertex_share
FROM labels GROUP BY n_members"""


def component_top_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by post count in each component.

    Ties are broken by key. ``n_members`` and ``total_weight`` are computed over the whole
    component.
    """
    return component_views.top_members(
        links(spark, data_dir), posts(spark, data_dir), k=10
    )


COMPONENT_TOP_MEMBERS_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.LABELS}, {sql.ACCOUNTS}
SELECT label_name,
       (row_number() OVER (PARTITION BY label_name ORDER BY weight DESC, name_key))::INT AS place,
       name_key, weight, n_members,
       (sum(weight) OVER (PARTITION BY label_name))::BIGINT AS total_weight
FROM (SELECT *, coalesce(posted, 0) AS weight FROM labels LEFT JOIN accounts USING (name_key))
QUALIFY place <= 10"""


def component_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each component's size, undirected edge count, density and highest-degree account.

    Density is the fraction of possible pairs that are linked, or null for a singleton. It
    distinguishes stars and chains from densely connected groups.
    """
    return component_views.profiles(links(spark, data_dir))


COMPONENT_PROFILES_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.LABELS}, {sql.DEGREES}
SELECT label_name, n_members, (sum(degree) // 2)::BIGINT AS n_pairs,
       sum(degree) / nullif(n_members * (n_members - 1), 0) AS density,
       first(name_key ORDER BY degree DESC, name_key) AS hub_key, max(degree) AS hub_degree
FROM labels JOIN degrees USING (name_key) GROUP BY label_name, n_members"""


def extract_largest_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the largest component as a standalone dataset and return its relations.

    The component's posts are also written. Both tables preserve the source rows and schemas, so
    they are valid input for every other job.
    """
    inputs = posts(spark, data_dir), relations(spark, data_dir)
    return extracts.extract_largest_component(*inputs, scratch_path(spark))


EXTRACT_LARGEST_COMPONENT_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.LABELS}
SELECT label_name, md5, head_id, head_name, tail_id, tail_name, cnt
FROM links JOIN labels ON name_key = head_key
WHERE label_name = (SELECT label_name FROM labels ORDER BY n_members DESC, label_name LIMIT 1)"""


def sample_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of whole components and return their members.

    Row-level sampling would fragment the graph. The output relations preserve every edge of the
    sampled components.
    """
    return extracts.sample_components(
        relations(spark, data_dir), scratch_path(spark), fraction=0.1
    )


def components_by_tie_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connected components at minimum edge weights of 2, 5 and 10.

    Returns (min_weight, name_key, label_name, n_members) for every account at each threshold. Edge
    weight is the repost count summed over both directions.
    """
    return component_views.components_by_strength(
        links(spark, data_dir), min_weights=(2, 5, 10)
    )


_VERTICES_AND_PAIRS = """
    SELECT name_key, name_key FROM vertices UNION ALL SELECT key_a, key_b FROM pairs WHERE {}"""

COMPONENTS_BY_TIE_STRENGTH_SQL = f"""
WITH RECURSIVE {sql.GRAPH},
{sql.components("from_2", _VERTICES_AND_PAIRS.format("weight >= 2"))},
{sql.components("from_5", _VERTICES_AND_PAIRS.format("weight >= 5"))},
{sql.components("from_10", _VERTICES_AND_PAIRS.format("weight >= 10"))}
SELECT 2 AS min_weight, * FROM from_2
UNION ALL SELECT 5, * FROM from_5
UNION ALL SELECT 10, * FROM from_10"""


def components_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connected components after dropping the edges of hubs (degree above 50).

    Returns (name_key, is_hub, label_name, n_members). Hubs are identified once, on the full graph,
    and remain as singleton components.
    """
    return component_views.components_without_hubs(
        links(spark, data_dir), max_degree=50
    )


_NON_HUB_PREDICATE = "key_a NOT IN (FROM hubs) AND key_b NOT IN (FROM hubs)"

COMPONENTS_WITHOUT_HUBS_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.DEGREES},
hubs AS (SELECT name_key FROM degrees WHERE degree > 50),
{sql.components("labels", _VERTICES_AND_PAIRS.format(_NON_HUB_PREDICATE))}
SELECT name_key, degree > 50 AS is_hub, label_name, n_members
FROM labels JOIN degrees USING (name_key)"""
