"""Find bridges: edges whose removal disconnects a component.

The graph is contracted first. The edges are split into two halves; vertices connected in both
halves have no bridge between them and are merged into one group. A group with a single neighbour is
a leaf, which is handled separately and only adds to that neighbour's size.

In the remaining graph, a bridge is a spanning forest edge with no other edge leaving the subtree
below it. An Euler tour visits each subtree contiguously (Tarjan and Vishkin, 1985), so a subtree is
a range of positions, and its size is half the length of that range. Each non-tree edge connects two
positions. A subtree has an external edge if the minimum or maximum position of its vertices'
non-tree neighbours lies outside its range. No step depends on tree depth or vertex degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    shiftright,
    struct,
    when,
    xxhash64,
)

from repostnet.concurrency import run_concurrently
from repostnet.graph.backbone import maximum_spanning_forest
from repostnet.graph.chains import follow_chains
from repostnet.graph.components import connected_components
from repostnet.graph.dictionary import Graph
from repostnet.graph.iteration import induced_subgraph, is_self_loop, remap_endpoints
from repostnet.operators.links import symmetrize_edges
from repostnet.operators.skew import join_lookup, with_rank, with_group_aggregates
from repostnet.scratch import materialize, create_snapshot

# Position ranges are aggregated in a hierarchy of blocks with a fan-out of 2 ** _BLOCK_BITS.
_BLOCK_BITS = 4


def bridge_ties(graph: Graph) -> DataFrame:
    """Return the exact set of bridges as (key_a, key_b, weight, label_name, n_side_a, n_side_b)."""
    vertex_groups = _merged_vertices(graph)
    edges = _inter_group_edges(graph.pairs, vertex_groups)
    groups = _group_stats(edges, vertex_groups)
    inner_sides, members = run_concurrently(
        edges.sparkSession,
        lambda: _inner_bridge_sizes(edges, groups),
        lambda: connected_components(edges, "src", "dst", vertex="vid"),
    )
    leaf_sides = groups.filter("degree = 1").select("vid", "neighbour", "size")
    components = with_group_aggregates(
        groups.join(members, "vid"),
        "component",
        root=F.min("vid"),
        n_members=F.sum("size"),
    )
    sides = leaf_sides.union(inner_sides).join(
        components.select("vid", "root", "n_members"), "vid"
    )
    endpoints = {"src": least("vid", "neighbour"), "dst": greatest("vid", "neighbour")}
    bridges = sides.withColumns(endpoints).join(
        edges.filter("n_ties = 1"), ["src", "dst"]
    )

    n_other_side = col("n_members") - col("size")
    n_side_a = when(col("group_a") == col("vid"), col("size")).otherwise(n_other_side)
    with_sizes = bridges.withColumns(
        {"n_side_a": n_side_a, "n_side_b": col("n_members") - n_side_a}
    )
    # Deduplicate: an edge between two leaves is found from both endpoints.
    deduplicated = with_sizes.select(
        "src", "dst", "a", "b", "weight", "root", "n_side_a", "n_side_b"
    ).distinct()
    keyed_bridges = graph.with_keys(
        deduplicated, key_a="a", key_b="b", label_name="root"
    )
    return keyed_bridges.select(
        "key_a", "key_b", "weight", "label_name", "n_side_a", "n_side_b"
    )


def _merged_vertices(graph: Graph) -> DataFrame:
    """Return (vid, group) for vertices connected to a smaller vid, ``group``, in both halves."""
    in_first_half = xxhash64("dst", "src") < 0
    first_half, second_half = (
        graph.pairs.filter(predicate) for predicate in (in_first_half, ~in_first_half)
    )
    first_labels, second_labels = run_concurrently(
        first_half.sparkSession,
        lambda: connected_components(first_half, "src", "dst").toDF("vid", "first"),
        lambda: connected_components(second_half, "src", "dst").toDF("vid", "second"),
    )
    grouped = with_group_aggregates(
        first_labels.join(second_labels, "vid"), ["first", "second"], group=F.min("vid")
    )
    return materialize(
        grouped.filter(col("vid") != col("group")).select("vid", "group")
    )


def _inter_group_edges(edges: DataFrame, vertex_groups: DataFrame) -> DataFrame:
    """Return (src, dst, n_ties) for each pair of adjacent groups.

    When ``n_ties`` is 1, (a, b, weight) is the original edge, with ``a`` in ``group_a``.
    """
    remapped = remap_endpoints(
        edges.withColumns({"a": col("src"), "b": col("dst")}), vertex_groups
    )
    grouped = remapped.filter(~is_self_loop()).groupBy(
        least("src", "dst"), greatest("src", "dst")
    )
    edge_counts = grouped.agg(count("*"), *map(F.min, ("a", "b", "weight", "src")))
    return materialize(
        edge_counts.toDF("src", "dst", "n_ties", "a", "b", "weight", "group_a")
    )


def _group_stats(edges: DataFrame, vertex_groups: DataFrame) -> DataFrame:
    """Return (vid, degree, neighbour, size) per non-isolated group, with its smallest neighbour."""
    degrees = symmetrize_edges(edges).groupBy("src").agg(count("*"), F.min("dst"))
    sizes = vertex_groups.groupBy("group").agg(count("*") + 1).toDF("vid", "size")
    stats = degrees.toDF("vid", "degree", "neighbour").join(sizes, "vid", "left")
    return materialize(stats.fillna({"size": 1}))


def _inner_bridge_sizes(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return (vid, neighbour, size of the ``vid`` side) for bridges between non-leaf groups."""
    merge_target = when(col("degree") == 1, col("neighbour")).otherwise(col("vid"))
    sizes = groups.groupBy(merge_target.alias("src")).agg(F.sum("size").alias("size"))
    inner_edges = materialize(
        induced_subgraph(edges, groups.filter("degree > 1")).select("src", "dst")
    )
    forest = materialize(
        maximum_spanning_forest(inner_edges.withColumn("weight", lit(0))).drop("weight")
    )
    tour = create_snapshot(_build_euler_tour(forest, sizes), longest=F.max("after"))
    subtrees = materialize(_subtree_ranges(tour.frame))
    non_tree_edges = inner_edges.join(
        forest.toDF("src", "dst"), ["src", "dst"], "left_anti"
    )
    non_bridges = _subtrees_with_external_edges(
        subtrees,
        _neighbour_position_bounds(tour.frame, non_tree_edges),
        tour.figures["longest"] or 0,
    )
    return subtrees.join(non_bridges, ["a", "b"], "left_anti").select(
        when(col("a") == col("parent"), col("b")).otherwise(col("a")).alias("vid"),
        col("parent").alias("neighbour"),
        shiftright(col("end") - col("start") + 1, 1).alias("size"),
    )


def _build_euler_tour(forest: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return (src, dst, root, position, after) for both directions of each forest edge.

    The tour starts at a tree's smallest vertex and leaves each vertex by the edge ranked after the
    incoming edge. Each step spans ``position`` to ``after``. One step per vertex is extended by two
    for every additional account that the vertex represents in ``sizes``.
    """
    members = connected_components(forest, "a", "b", vertex="src").join(sizes, "src")
    trees = with_group_aggregates(
        members, "component", root=F.min("src"), n_members=F.sum("size")
    )
    arcs = symmetrize_edges(forest, "a", "b")
    vertices = trees.join(arcs.groupBy("src").agg(count("*").alias("degree")), "src")
    ranked = materialize(
        join_lookup(with_rank(arcs, "src", ["dst"]), vertices.drop("component"), "src")
    )

    src, rank, degree = map(col, ("src", "rank", "degree"))
    is_tour_end = (src == col("root")) & (rank == degree)
    next_arc = when(~is_tour_end, struct(src, (rank % degree + 1).alias("rank")))
    successors = ranked.select("dst", "src", next_arc).toDF("src", "dst", "next")
    element = struct(src, rank).alias("element")
    step_length = when(rank == 1, 2 * col("size") - 1).otherwise(1)
    steps = ranked.join(successors, ["src", "dst"]).select(
        element, "next", step_length.alias("length")
    )
    position = 2 * (col("n_members") - 1) - col("length")
    with_distances = ranked.join(
        follow_chains(steps).select("element.*", "length"), ["src", "rank"]
    )
    return with_distances.select(
        "src",
        "dst",
        "root",
        position.alias("position"),
        (position + step_length).alias("after"),
    )


def _subtree_ranges(tour: DataFrame) -> DataFrame:
    """Return the ``parent`` endpoint and subtree range ``start`` to ``end`` of each edge (a, b)."""
    endpoints = least("src", "dst").alias("a"), greatest("src", "dst").alias("b")
    return tour.groupBy("root", *endpoints).agg(
        min_by("src", "position").alias("parent"),
        F.min("after").alias("start"),
        F.max("after").alias("end"),
    )


def _neighbour_position_bounds(tour: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (root, position, low, high) for each endpoint of ``edges``.

    ``position`` is where the tour first leaves the vertex. ``low`` and ``high`` are the minimum and
    maximum of that position over its neighbours.
    """
    positions = tour.groupBy("src", "root").agg(F.min("position").alias("position"))
    neighbours = join_lookup(
        symmetrize_edges(edges),
        positions.select("src", "position").toDF("dst", "other"),
        "dst",
    )
    bounds = neighbours.groupBy("src").agg(
        F.min("other").alias("low"), F.max("other").alias("high")
    )
    return positions.join(bounds, "src").drop("src")


def _subtrees_with_external_edges(
    subtrees: DataFrame, bounds: DataFrame, longest: int
) -> DataFrame:
    """Return (a, b) for subtrees with a non-tree edge to a position outside their range.

    At each level, a range checks the fully contained children of the two parent blocks at its ends.
    """
    shifts = explode(lit(list(range(0, longest.bit_length() + 1, _BLOCK_BITS)))).alias(
        "shift"
    )
    blocks = (
        bounds.select("*", shifts)
        .groupBy("root", "shift", expr("shiftright(position, shift)").alias("block"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .groupBy("root", "shift", shiftright("block", _BLOCK_BITS).alias("larger"))
        .agg(collect_list(struct("block", "low", "high")).alias("blocks"))
    )
    boundary_blocks = (
        expr(f"shiftright({boundary}, shift + {_BLOCK_BITS})")
        for boundary in ("start", "end - 1")
    )
    levels = subtrees.select("*", shifts).filter("shiftright(end - start, shift) > 0")
    probes = levels.withColumn(
        "larger", explode(array_distinct(array(*boundary_blocks)))
    )
    has_external_edge = """exists(blocks, part ->
        shiftleft(part.block, shift) >= start AND shiftleft(part.block + 1, shift) <= end
        AND (part.low < start OR part.high >= end))"""
    return (
        join_lookup(probes, blocks, ["root", "shift", "larger"])
        .filter(has_external_edge)
        .select("a", "b")
    )
