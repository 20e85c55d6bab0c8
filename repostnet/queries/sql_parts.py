"""DuckDB common table expressions (CTEs) shared by the queries' ``_SQL`` statements."""


def key(name_col: str) -> str:
    """Return a SQL expression that normalises a name into its join key."""
    return f"replace(lower({name_col}), ' ', '')"


def known_id_or_null(id_col: str) -> str:
    """Return a SQL expression that replaces placeholder ids ('' and '0') with null."""
    return f"nullif(nullif({id_col}, ''), '0')"


def _build_parse_ctes(table: str, fields: list[str]) -> str:
    field_exprs = ", ".join(
        rf"regexp_replace(parts[{position}], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS {field}"
        for position, field in enumerate([*fields, "cnt_text"], start=1)
    )
    empty_name_predicate = " OR ".join(
        f"{field} = ''" for field in fields if field.endswith("name")
    )
    return rf"""
{table}_judged AS (
    SELECT *, {field_exprs},
           CASE WHEN regexp_full_match(cnt_text, '[+-]?[0-9]+')
                THEN try_cast(cnt_text AS BIGINT) END AS cnt,
           CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
                WHEN len(parts) <> {len(fields) + 1} THEN 'field_count'
                WHEN cnt IS NULL THEN 'bad_count'
                WHEN {empty_name_predicate} THEN 'empty_name'
                ELSE 'valid' END AS status
    FROM (SELECT *, string_split(line, ',') AS parts FROM {table})),
{table}_valid AS (
    SELECT line, {", ".join(fields)}, cnt FROM {table}_judged WHERE status = 'valid')"""


# Each defines <table>_judged (every line with its validation status) and <table>_valid.
POST_LINES = _build_parse_ctes("post_lines", ["id", "name"])
PRIOR_POST_LINES = _build_parse_ctes("prior_post_lines", ["id", "name"])
RELATION_LINES = _build_parse_ctes(
    "relation_lines", ["md5", "head_id", "head_name", "tail_id", "tail_name"]
)


def build_graph_ctes(source: str, prefix: str = "") -> str:
    """Build the ``links``, ``ends``, ``vertices``, weighted ``pairs`` and ``neighbours`` CTEs."""
    return f"""
{prefix}links AS (
    SELECT *, {key("head_name")} AS head_key, {key("tail_name")} AS tail_key
    FROM {source} WHERE head_key <> '' AND tail_key <> ''),
{prefix}ends AS (
    SELECT 'head' AS side, head_key AS name_key, head_id AS id, head_name AS name, *
    FROM {prefix}links
    UNION ALL
    SELECT 'tail', tail_key, tail_id, tail_name, * FROM {prefix}links),
{prefix}vertices AS (SELECT name_key, min(name) AS name FROM {prefix}ends GROUP BY name_key),
{prefix}pairs AS (
    SELECT least(head_key, tail_key) AS key_a, greatest(head_key, tail_key) AS key_b,
           sum(coalesce(cnt, 0))::BIGINT AS weight
    FROM {prefix}links WHERE head_key <> tail_key GROUP BY ALL),
{prefix}neighbours AS (
    SELECT key_a AS name_key, key_b AS neighbour_key, weight FROM {prefix}pairs
    UNION ALL
    SELECT key_b, key_a, weight FROM {prefix}pairs)"""


def components(
    cte_name: str = "labels", edges_sql: str = "SELECT head_key, tail_key FROM links"
) -> str:
    """Build a components CTE (name_key, label_name, n_members) using min-label propagation."""
    return f"""
{cte_name}_edges(a, b) AS ({edges_sql}),
{cte_name}_arcs AS (SELECT a, b FROM {cte_name}_edges UNION SELECT b, a FROM {cte_name}_edges),
{cte_name}_smallest(name_key, label_name) USING KEY (name_key) AS (
    SELECT DISTINCT a, a FROM {cte_name}_arcs
    UNION ALL
    SELECT arc.b, min(sender.label_name)
    FROM {cte_name}_smallest sender
    JOIN {cte_name}_arcs arc ON arc.a = sender.name_key
    JOIN recurring.{cte_name}_smallest receiver ON receiver.name_key = arc.b
    WHERE sender.label_name < receiver.label_name
    GROUP BY arc.b),
{cte_name} AS (SELECT *, count(*) OVER (PARTITION BY label_name) AS n_members FROM {cte_name}_smallest)"""


def accounts(source: str = "posts") -> str:
    """Build the ``accounts`` CTE: the minimum known id, a name and the total post count per key."""
    return f"""
accounts AS (
    SELECT name_key, min({known_id_or_null("id")}) AS listed_id, min(name) AS listed_name,
           count(DISTINCT {known_id_or_null("id")}) AS n_ids, sum(coalesce(cnt, 0))::BIGINT AS posted
    FROM (SELECT *, {key("name")} AS name_key FROM {source})
    WHERE name_key <> '' GROUP BY name_key)"""


GRAPH = build_graph_ctes("relations")
FEED_GRAPH = build_graph_ctes("(SELECT DISTINCT * FROM relation_feed)")
LABELS = components()
ACCOUNTS = accounts()

# Requires the ``ends`` and ``accounts`` CTEs.
RESOLVED = f"""
resolved AS (
    SELECT name_key, name, listed_id, linked_id, coalesce(listed_id, linked_id, '0') AS id,
           listed_name IS NULL AS unresolved, coalesce(posted, 0) AS posted
    FROM (SELECT name_key, min(name) AS name, min({known_id_or_null("id")}) AS linked_id
          FROM ends GROUP BY name_key)
    LEFT JOIN accounts USING (name_key))"""

# Requires the ``vertices`` and ``neighbours`` CTEs.
DEGREES = """
degrees AS (
    SELECT name_key, count(neighbour_key) AS degree
    FROM vertices LEFT JOIN neighbours USING (name_key) GROUP BY name_key)"""

# Requires the ``links`` CTE.
ARCS = """
arcs AS (
    SELECT head_key, tail_key, sum(coalesce(cnt, 0))::BIGINT AS cnt
    FROM links WHERE head_key <> tail_key GROUP BY ALL)"""
