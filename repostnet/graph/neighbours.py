"""One-hop neighbourhood queries: degrees, top neighbours and ego networks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, desc, explode, inline, struct

from repostnet.functions.fields import total
from repostnet.operators.links import symmetrize_edges, with_name_key, pairs, ties
from repostnet.operators.skew import join_lookup, top_k_per_group
from repostnet.scratch import materialize


def degrees(ties_df: DataFrame) -> DataFrame:
    """Compute degrees and weights for each vertex of ``ties(links)``, not counting self-loops."""
    endpoint_fields = ("name_key", "outgoing", "incoming", "sent", "received")
    endpoint_cols = (
        ("key_a", "has_ab", "has_ba", "cnt_ab", "cnt_ba"),
        ("key_b", "has_ba", "has_ab", "cnt_ba", "cnt_ab"),
    )
    endpoint_structs = array(
        *(
            struct(*(col(c).alias(f) for c, f in zip(cols, endpoint_fields)))
            for cols in endpoint_cols
        )
    )
    endpoints = ties_df.select(
        inline(endpoint_structs), (col("key_a") != col("key_b")).alias("other")
    )
    not_self_loop = col("other")
    outgoing = col("outgoing")
    incoming = col("incoming")
    return endpoints.groupBy("name_key").agg(
        count_if(not_self_loop).alias("degree"),
        count_if(not_self_loop & outgoing).alias("out_degree"),
        count_if(not_self_loop & incoming).alias("in_degree"),
        count_if(not_self_loop & outgoing & incoming).alias("mutual_degree"),
        total("sent", where=not_self_loop).alias("out_weight"),
        total("received", where=not_self_loop).alias("in_weight"),
    )


def vertex_degrees(links: DataFrame) -> DataFrame:
    """Return each account's out-degree, in-degree, mutual degree and repost weights."""
    return degrees(ties(links)).drop("degree")


def top_neighbours(links: DataFrame, k: int = 5) -> DataFrame:
    """Return (name_key, place, neighbour_key, weight) for each account's top ``k`` by weight."""
    weighted = pairs(links).select("key_a", "key_b", "weight")
    neighbours = symmetrize_edges(weighted, "key_a", "key_b").toDF(
        "name_key", "neighbour_key", "weight"
    )
    top_k = top_k_per_group(
        neighbours, "name_key", [desc("weight"), "neighbour_key"], k
    )
    return top_k.select("name_key", "place", "neighbour_key", "weight")


def ego_networks(links: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the links (watch_key, head_key, tail_key, cnt) in each watched account's ego network.

    Links are filtered by membership: the account itself and its neighbours. Neighbour pairs are
    never enumerated, because a hub's neighbourhood covers a large part of the graph.
    """
    watched = with_name_key(watchlist).select(col("name_key").alias("src")).distinct()
    arcs = symmetrize_edges(
        links.select("head_key", "tail_key"), "head_key", "tail_key"
    )
    members = join_lookup(arcs, watched, "src", "left_semi").select(
        col("src").alias("watch_key"), explode(array("src", "dst")).alias("member")
    )
    neighbourhoods = materialize(members.distinct())
    member_links = join_lookup(
        links, neighbourhoods.toDF("watch_key", "head_key"), "head_key"
    )
    internal_links = join_lookup(
        member_links,
        neighbourhoods.toDF("watch_key", "tail_key"),
        ["watch_key", "tail_key"],
        "left_semi",
    )
    return internal_links.groupBy("watch_key", "head_key", "tail_key").agg(
        total("cnt").alias("cnt")
    )
