"""Strongly connected components (SCCs), by contraction and colouring.

Colours propagate one hop per Spark iteration, so each pass first shortens paths by contracting
mutually linked vertices and chains of vertices with in-degree and out-degree 1. It then computes
the minimum upstream and downstream colour of each vertex (after Slota, Rajamanickam and Madduri,
2014). If the two match, the vertex is in the SCC of that colour's root. An arc whose endpoints
have different colours cannot be on a cycle, and the next pass processes the remaining arcs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from repostnet.graph.components import connected_components, label_members
from repostnet.graph.dictionary import Graph
from repostnet.graph.iteration import (
    induced_subgraph,
    is_self_loop,
    remap_endpoints,
    send_frontier,
)
from repostnet.operators.skew import join_lookup, with_group_aggregates
from repostnet.scratch import Snapshot, materialize, create_snapshot

_LOWEST_COLOUR = -(1 << 63)
_DIRECTIONS = ["up", "down"]


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return (name_key, label_name, n_members) for groups of mutually reachable accounts."""
    arcs = graph.edges.select("src", "dst")
    # These pairs of vertices are known to share a component.
    scc_pairs = graph.self_loops()
    while not arcs.isEmpty():
        merged = _merge_mutual(arcs)
        arcs = materialize(
            remap_endpoints(arcs, merged).filter(~is_self_loop()).distinct()
        )
        scc_pairs = scc_pairs.union(merged)
        active_vertices = _trim_vertices(arcs)
        if not active_vertices.n_rows:
            break
        components, arcs = _colour_pass(
            materialize(induced_subgraph(arcs, active_vertices.frame)), active_vertices
        )
        scc_pairs = scc_pairs.union(components)
    members = connected_components(scc_pairs, "src", "dst", vertex="vid")
    return label_members(materialize(graph.with_keys(members, name_key="vid")))


def _merge_mutual(arcs: DataFrame) -> DataFrame:
    """Return (vid, component) for groups of vertices connected by reciprocal arcs."""
    pairs = arcs.groupBy(
        least("src", "dst").alias("a"), greatest("src", "dst").alias("b")
    )
    mutual = pairs.agg((F.min("src") != F.max("src")).alias("is_mutual")).filter(
        "is_mutual"
    )
    return connected_components(mutual, "a", "b", vertex="vid")


def _trim_vertices(arcs: DataFrame) -> Snapshot:
    """Return (vid, n_paths) for vertices with both incoming and outgoing arcs.

    ``n_paths`` is in-degree times out-degree, and ``pivot`` is the vertex that maximises it.
    """
    endpoints = arcs.select(posexplode(array("src", "dst")).alias("is_tail", "vid"))
    n_paths = F.sum("is_tail").cast("double") * F.sum(1 - col("is_tail"))
    vertices = (
        endpoints.groupBy("vid").agg(n_paths.alias("n_paths")).filter("n_paths > 0")
    )
    return create_snapshot(vertices, pivot=max_by("vid", struct("n_paths", "vid")))


def _colour_pass(arcs: DataFrame, vertices: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return the SCCs (vid, component) found in one pass, and other arcs that may be on a cycle."""
    chain_arcs = induced_subgraph(arcs, vertices.frame.filter("n_paths = 1"))
    chains = connected_components(chain_arcs, "src", "dst", vertex="vid")
    contracted_arcs = materialize(remap_endpoints(arcs, chains).filter(~is_self_loop()))
    representatives = vertices.frame.join(chains, "vid", "left").select(
        "vid", coalesce("component", "vid").alias("stand_in")
    )
    # The hash is collision-free for 64-bit ids. Giving the pivot the lowest colour ensures that its
    # component, likely the giant one, is found in the first pass.
    is_pivot = col("vid") == vertices.figures["pivot"]
    colour = when(is_pivot, _LOWEST_COLOUR).otherwise(xxhash64("vid")).alias("colour")
    propagated = _propagate_colours(
        contracted_arcs, representatives.filter("vid = stand_in").select("vid", colour)
    )
    propagated = with_group_aggregates(
        propagated, "colours", component=F.min("vid"), size=count("*")
    )
    by_representative = propagated.withColumnRenamed("vid", "stand_in")
    coloured = materialize(join_lookup(representatives, by_representative, "stand_in"))

    is_resolved = col("colours.up") == col("colours.down")
    components = coloured.filter(is_resolved & (col("size") > 1)).select(
        "vid", "component"
    )
    # A chain with as many internal arcs as vertices is a cycle and forms its own component.
    links = chains.join(chain_arcs.withColumnRenamed("src", "vid"), "vid", "left")
    cycles = with_group_aggregates(
        links, "component", is_ring=count("dst") == count("*")
    ).filter("is_ring")

    unresolved = coloured.filter(~is_resolved & (col("size") > 1)).select(
        "vid", "colours"
    )
    for endpoint in ("src", "dst"):
        arcs = join_lookup(
            arcs, unresolved.toDF(endpoint, f"{endpoint}_colours"), endpoint
        )
    remaining_arcs = arcs.filter(col("src_colours") == col("dst_colours")).select(
        "src", "dst"
    )
    return materialize(
        components.union(cycles.select("vid", "component"))
    ), materialize(remaining_arcs)


def _propagate_colours(arcs: DataFrame, colours: DataFrame) -> DataFrame:
    """Return (vid, colours) with each vertex's minimum upstream and downstream colour.

    Each iteration propagates only the colours that changed.
    """
    routes = arcs.select("src", "dst", lit("up").alias("route")).union(
        arcs.select("dst", "src", lit("down"))
    )
    directions = explode(lit(_DIRECTIONS)).alias("way")
    state = colours.select("vid", directions, "colour", lit(True).alias("is_new"))
    snapshot = None
    while True:
        snapshot = create_snapshot(state, replaces=snapshot, n_new=count_if("is_new"))
        if not snapshot.figures["n_new"]:
            break
        sent = send_frontier(
            routes, snapshot.frame.filter("is_new"), snapshot.figures["n_new"]
        )
        messages = sent.filter("way = route").select(
            col("dst").alias("vid"), "way", "colour"
        )
        current = snapshot.frame.select(
            "vid", "way", "colour", col("colour").alias("old")
        )
        by_vertex = current.unionByName(messages, allowMissingColumns=True).groupBy(
            "vid", "way"
        )
        min_colour = F.min("colour")
        state = by_vertex.agg(
            min_colour.alias("colour"), (min_colour < F.min("old")).alias("is_new")
        )
    min_colour = (
        F.min(when(col("way") == direction, col("colour"))).alias(direction)
        for direction in _DIRECTIONS
    )
    return snapshot.frame.groupBy("vid").agg(struct(*min_colour).alias("colours"))
