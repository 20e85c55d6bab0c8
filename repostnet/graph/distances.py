"""Multi-source shortest paths from a set of accounts.

The search takes one Spark step per edge of the longest path. To reduce the number of steps, chains
are repeatedly contracted to single weighted edges and dead ends are pruned, which also removes
trees. A frontier-based search runs on the remaining graph, and the distances of the removed
vertices are then derived from the endpoints of their chains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from repostnet.graph.chains import follow_chains
from repostnet.graph.dictionary import Graph
from repostnet.graph.iteration import is_self_loop, send, send_frontier
from repostnet.operators.links import with_name_key
from repostnet.operators.skew import join_lookup
from repostnet.scratch import Snapshot, materialize, create_snapshot

# Stop contracting once a round removes less than this fraction of vertices. Does not affect results.
MIN_CONTRACTION_RATIO = 0.1


def shortest_hop_distances(graph: Graph, accounts: DataFrame) -> DataFrame:
    """Return (name_key, hops, nearest_key): each vertex's distance to the nearest source account.

    Sources come from the ``name`` column of ``accounts``. Links are treated as undirected, and ties
    are broken by the smallest key. ``hops`` and ``nearest_key`` are null for unreachable vertices.
    There is no limit on the distance.
    """
    sources = graph.vertices.join(
        with_name_key(accounts).select("name_key"), "name_key", "left_semi"
    )
    sources = materialize(sources)
    edges = graph.neighbours().withColumn("length", lit(1))
    levels = []
    while True:
        vertices = _mark_inner(edges, sources)
        if not vertices.figures["n_inner"]:
            break
        edges, endpoint_edges = _contract_chains(
            edges, vertices.frame.filter("is_inner")
        )
        levels.append(endpoint_edges)
        if vertices.figures["n_inner"] < MIN_CONTRACTION_RATIO * vertices.n_rows:
            break

    distances = _propagate_distances(
        edges, sources.select("vid", _distance_struct(lit(0), col("vid")))
    )
    for endpoint_edges in reversed(levels):
        distances = materialize(
            distances.unionByName(
                _min_distances(_candidate_distances(send(endpoint_edges, distances)))
            )
        )
    decoded = join_lookup(
        distances.select("vid", "way.*"),
        sources.toDF("nearest_key", "nearest"),
        "nearest",
    )
    return graph.vertices.join(decoded, "vid", "left").select(
        "name_key", "hops", "nearest_key"
    )


def _distance_struct(hops: Column, nearest: Column) -> Column:
    return struct(hops.cast("int").alias("hops"), nearest.alias("nearest")).alias("way")


def _candidate_distances(messages: DataFrame) -> DataFrame:
    candidate = _distance_struct(col("way.hops") + col("length"), col("way.nearest"))
    return messages.select(col("dst").alias("vid"), candidate)


def _min_distances(candidates: DataFrame, *aggregates: Column) -> DataFrame:
    return candidates.groupBy("vid").agg(F.min("way").alias("way"), *aggregates)


def _mark_inner(edges: DataFrame, sources: DataFrame) -> Snapshot:
    """Snapshot (vid, low, high, is_inner), flagging non-source vertices of degree 1 or 2."""
    neighbour_stats = edges.groupBy(col("src").alias("vid")).agg(
        F.min("dst").alias("low"),
        F.max("dst").alias("high"),
        count("*").alias("degree"),
    )
    is_inner = (col("degree") <= 2) & col("name_key").isNull()
    flagged = neighbour_stats.join(sources, "vid", "left").withColumn(
        "is_inner", is_inner
    )
    return create_snapshot(
        flagged.drop("degree", "name_key"), n_inner=count_if("is_inner")
    )


def _contract_chains(
    edges: DataFrame, inner_vertices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the contracted graph's edges, and edges from chain endpoints to inner vertices."""
    src, dst, low, high = map(col, ("src", "dst", "low", "high"))
    next_edge = struct(
        dst.alias("src"), when(low == src, high).otherwise(low).alias("dst")
    )
    neighbours = inner_vertices.select(col("vid").alias("dst"), "low", "high")
    inner_src = inner_vertices.select(col("vid").alias("src"))
    chain_edges = join_lookup(
        join_lookup(edges, inner_src, "src", "left_semi"), neighbours, "dst", "left"
    )
    paths = follow_chains(
        chain_edges.select(
            struct(src, dst).alias("element"),
            when(low != high, next_edge).alias("next"),
            "length",
        )
    )
    path_ends = paths.select(
        col("last.dst").alias("src"), col("element.src").alias("dst"), "length"
    )
    endpoint_edges = join_lookup(path_ends, inner_src, "src", "left_anti")

    chain_spans = (
        endpoint_edges.groupBy("dst")
        .agg(F.min("src"), F.max("src"), F.sum("length"))
        .drop("dst")
    )
    shortcuts = chain_spans.toDF("src", "dst", "length")
    direct_edges = join_lookup(
        join_lookup(edges, inner_src, "src", "left_anti"),
        neighbours,
        "dst",
        "left_anti",
    )
    all_edges = direct_edges.unionByName(shortcuts).unionByName(
        shortcuts.toDF("dst", "src", "length")
    )
    shortest_edges = (
        all_edges.filter(~is_self_loop())
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )
    return materialize(shortest_edges), endpoint_edges


def _propagate_distances(edges: DataFrame, initial_distances: DataFrame) -> DataFrame:
    """Return (vid, way) per reachable vertex, relaxing only edges from newly improved vertices."""
    state = initial_distances.withColumn("is_new", lit(True))
    snapshot = None
    while True:
        snapshot = create_snapshot(state, replaces=snapshot, n_new=count_if("is_new"))
        distances = snapshot.frame.drop("is_new")
        if not snapshot.figures["n_new"]:
            return distances
        candidates = _candidate_distances(
            send_frontier(
                edges, snapshot.frame.filter("is_new"), snapshot.figures["n_new"]
            )
        )
        combined = candidates.unionByName(
            distances.withColumn("old", col("way")), allowMissingColumns=True
        )
        state = _min_distances(
            combined, (~F.min("way").eqNullSafe(F.min("old"))).alias("is_new")
        )
