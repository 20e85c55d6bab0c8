"""Structural queries on the repost graph: edges, influence, distances and communities."""

from pyspark.sql import DataFrame, SparkSession

from repostnet.graph import (
    backbone,
    bridges,
    cohesion,
    communities,
    influence,
    neighbours,
    strong,
)
from repostnet.graph.distances import shortest_hop_distances
from repostnet.operators.links import pairs
from repostnet.queries import sql_parts as sql
from repostnet.queries.inputs import load_graph, links
from repostnet.sources.tables import read_table


def collapse_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links into one weighted, undirected edge per account pair and flag mutual edges.

    Returns (key_a, key_b, cnt_ab, cnt_ba, weight, mutual) with the smaller key first. Self-loops
    are excluded.
    """
    return pairs(links(spark, data_dir))


COLLAPSE_TO_PAIRS_SQL = f"""
WITH {sql.GRAPH}, {sql.ARCS}
SELECT key_a, key_b, coalesce(ab.cnt, 0) AS cnt_ab, coalesce(ba.cnt, 0) AS cnt_ba, weight,
       ab.cnt IS NOT NULL AND ba.cnt IS NOT NULL AS mutual
FROM pairs
LEFT JOIN arcs ab ON ab.head_key = key_a AND ab.tail_key = key_b
LEFT JOIN arcs ba ON ba.head_key = key_b AND ba.tail_key = key_a"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted and weighted degrees of each account.

    Returns out-degree, in-degree, mutual degree, and outgoing and incoming weight. Self-loops are
    excluded from all of them.
    """
    return neighbours.vertex_degrees(links(spark, data_dir))


VERTEX_DEGREES_SQL = f"""
WITH {sql.GRAPH}, {sql.ARCS}
SELECT name_key,
       (SELECT count(*) FROM arcs WHERE head_key = name_key) AS out_degree,
       (SELECT count(*) FROM arcs WHERE tail_key = name_key) AS in_degree,
       (SELECT count(*) FROM arcs a JOIN arcs b ON a.head_key = b.tail_key
        WHERE a.tail_key = b.head_key AND a.head_key = name_key) AS mutual_degree,
       (SELECT coalesce(sum(cnt), 0)::BIGINT FROM arcs WHERE head_key = name_key) AS out_weight,
       (SELECT coalesce(sum(cnt), 0)::BIGINT FROM arcs WHERE tail_key = name_key) AS in_weight
FROM vertices"""


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's top five neighbours by edge weight.

    Returns (name_key, place, neighbour_key, weight). Weights are summed over both directions, and
    ties are broken by key.
    """
    return neighbours.top_neighbours(links(spark, data_dir), k=5)


TOP_NEIGHBOURS_SQL = f"""
WITH {sql.GRAPH}
SELECT name_key, (row_number() OVER by_weight)::INT AS place, neighbour_key, weight
FROM neighbours
WINDOW by_weight AS (PARTITION BY name_key ORDER BY weight DESC, neighbour_key)
QUALIFY place <= 5"""


def watchlist_ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each watchlist account's ego network: all edges among it and its neighbours.

    Returns (watch_key, head_key, tail_key, cnt). An edge appears once per ego network that
    contains it.
    """
    return neighbours.ego_networks(
        links(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


_WATCHLIST_CTE = f"""
watched AS (SELECT name_key FROM vertices INTERSECT SELECT {sql.key("name")} FROM watchlist)"""

WATCHLIST_EGO_NETWORKS_SQL = f"""
WITH {sql.GRAPH}, {_WATCHLIST_CTE},
circles(watch_key, member) AS (
    SELECT name_key, name_key FROM watched
    UNION SELECT name_key, neighbour_key FROM watched JOIN neighbours USING (name_key))
SELECT a.watch_key, head_key, tail_key, sum(coalesce(cnt, 0))::BIGINT AS cnt
FROM links
JOIN circles a ON a.member = head_key
JOIN circles b ON b.member = tail_key AND b.watch_key = a.watch_key
GROUP BY ALL"""


def hops_from_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's nearest watchlist account and the hop distance to it.

    Returns (name_key, hops, nearest_key) for every account, with nulls where no path exists.
    Edges are treated as undirected.
    """
    return shortest_hop_distances(
        load_graph(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


HOPS_FROM_WATCHLIST_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {_WATCHLIST_CTE},
reached(name_key, hops, nearest_key) USING KEY (name_key) AS (
    SELECT name_key, 0, name_key FROM watched
    UNION ALL
    SELECT neighbour_key, min(hops) + 1, min(nearest_key)
    FROM reached JOIN neighbours USING (name_key)
    WHERE neighbour_key NOT IN (SELECT name_key FROM recurring.reached)
    GROUP BY neighbour_key)
SELECT name_key, hops, nearest_key FROM vertices LEFT JOIN reached USING (name_key)"""


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score account influence by running PageRank on the repost graph.

    Returns (name_key, score) after 20 iterations with a damping factor of 0.85. Each distinct edge
    counts once, and the scores sum to 1.
    """
    return influence.influence_rank(
        load_graph(spark, data_dir), iterations=20, damping=0.85
    )


INFLUENCE_RANK_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.ARCS},
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY head_key) AS share FROM arcs),
steps(step, name_key, score) AS (
    SELECT 0, name_key, 1 / count(*) OVER () FROM vertices
    UNION ALL
    SELECT step + 1, name_key,
           (0.15 + 0.85 * sum(if(name_key IN (SELECT head_key FROM arcs), 0, score)) OVER ())
           / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM steps
    LEFT JOIN (SELECT tail_key, sum(score * share) AS received
               FROM steps JOIN shares ON head_key = name_key GROUP BY tail_key)
           ON tail_key = name_key
    WHERE step < 20)
SELECT name_key, score FROM steps WHERE step = 20"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strongly connected components of the repost graph.

    Returns (name_key, label_name, n_members). Accounts not on any cycle are singleton components.
    """
    return strong.strongly_connected_components(load_graph(spark, data_dir))


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core (k=5), in which every account has at least five neighbours.

    Returns (name_key, degree, core_degree): each member's degree in the full graph and within
    the core.
    """
    return cohesion.dense_core(load_graph(spark, data_dir), k=5)


DENSE_CORE_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.DEGREES},
peeled(name_key, core_degree, falls) USING KEY (name_key) AS (
    SELECT name_key, degree, degree < 5 FROM degrees
    UNION ALL
    SELECT other.name_key, other.core_degree - count(*), other.core_degree - count(*) < 5
    FROM peeled JOIN neighbours USING (name_key)
    JOIN recurring.peeled other ON other.name_key = neighbour_key
    WHERE peeled.falls AND NOT other.falls
    GROUP BY other.name_key, other.core_degree)
SELECT name_key, degree, core_degree FROM peeled JOIN degrees USING (name_key) WHERE NOT falls"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's triangle count and local clustering coefficient.

    Returns (name_key, degree, n_triangles, clustering), where ``clustering`` is the fraction of the
    account's neighbour pairs that share an edge.
    """
    return cohesion.triangle_counts(load_graph(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""
WITH {sql.GRAPH}, {sql.DEGREES},
corners AS (
    SELECT unnest([ab.key_a, ab.key_b, bc.key_b]) AS corner
    FROM pairs ab
    JOIN pairs bc ON bc.key_a = ab.key_b
    JOIN pairs ac ON ac.key_a = ab.key_a AND ac.key_b = bc.key_b)
SELECT name_key, degree, count(corner) AS n_triangles,
       if(degree < 2, 0, n_triangles / (degree * (degree - 1) / 2)) AS clustering
FROM degrees LEFT JOIN corners ON corner = name_key GROUP BY name_key, degree"""


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with five iterations of label propagation.

    Returns (name_key, community, n_members). Ties are broken by the smallest label, so the result
    is deterministic.
    """
    return communities.label_propagation(load_graph(spark, data_dir), iterations=5)


LABEL_PROPAGATION_COMMUNITIES_SQL = f"""
WITH RECURSIVE {sql.GRAPH},
voters AS (
    SELECT name_key, neighbour_key FROM neighbours UNION SELECT name_key, name_key FROM vertices),
steps(step, name_key, community) AS (
    SELECT 0, name_key, name_key FROM vertices
    UNION ALL
    SELECT step + 1, neighbour_key, first(community ORDER BY votes DESC, community)
    FROM (SELECT step, neighbour_key, community, count(*) AS votes
          FROM steps JOIN voters USING (name_key) WHERE step < 5 GROUP BY ALL)
    GROUP BY step, neighbour_key)
SELECT name_key, community, count(*) OVER (PARTITION BY community) AS n_members
FROM steps WHERE step = 5"""


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hierarchical communities with the Louvain method and report them like components.

    This makes the giant component easier to interpret. Returns one row per level and account, with
    the community's label, parent, size and total weight, and the level's modularity. Reported
    weights are raw counts, but modularity uses the bit length of each edge weight.
    """
    return communities.louvain_communities(load_graph(spark, data_dir))


def strongest_tie_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each component's backbone as a maximum spanning tree.

    Returns (key_a, key_b, weight), with n - 1 edges for a component of n accounts.
    """
    return backbone.extract_backbone(load_graph(spark, data_dir))


def bridge_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bridges: edges whose removal disconnects a component.

    Returns (key_a, key_b, weight, label_name, n_side_a, n_side_b), where the side columns count the
    accounts still connected to each endpoint if only that edge is removed.
    """
    return bridges.bridge_ties(load_graph(spark, data_dir))
