"""Graph cohesion metrics: k-core and triangle counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    size,
    try_divide,
    when,
)

from repostnet.functions.fields import null_to_zero
from repostnet.graph.dictionary import Graph
from repostnet.graph.iteration import send_frontier
from repostnet.operators.links import symmetrize_edges
from repostnet.operators.skew import join_lookup
from repostnet.scratch import materialize, create_snapshot


def _count_in_degrees(arcs: DataFrame, output_col: str) -> DataFrame:
    return arcs.groupBy(col("dst").alias("vid")).agg(count("*").alias(output_col))


def dense_core(graph: Graph, k: int = 5) -> DataFrame:
    """Return (name_key, degree, core_degree) for each vertex in the k-core.

    Vertices with fewer than ``k`` remaining neighbours are removed iteratively until convergence.
    Only the removed vertices send messages along their arcs.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    members = _count_in_degrees(graph.neighbours(), "degree").withColumn(
        "core_degree", col("degree")
    )
    is_below_k, core = col("core_degree") < k, None
    while True:
        core = create_snapshot(members, replaces=core, n_leaving=count_if(is_below_k))
        if not core.figures["n_leaving"]:
            return graph.vertices.join(core.frame, "vid").drop("vid")
        removed = core.frame.filter(is_below_k).select("vid")
        messages = send_frontier(graph.neighbours(), removed, core.figures["n_leaving"])
        remaining = core.frame.filter(~is_below_k).join(
            _count_in_degrees(messages, "n_lost"), "vid", "left"
        )
        members = remaining.withColumn(
            "core_degree", col("core_degree") - null_to_zero("n_lost")
        )
        members = members.drop("n_lost")


def triangle_counts(graph: Graph) -> DataFrame:
    """Return (name_key, degree, n_triangles, clustering) for every vertex, with exact counts.

    Each edge is stored only at its lower-degree endpoint. With m edges, no adjacency list exceeds
    sqrt(2m) entries, and those of hubs are nearly empty. Each triangle is found once, by
    intersecting the lists of its two lower-degree vertices (Suri and Vassilvitskii, "Counting
    Triangles and the Curse of the Last Reducer", 2011).
    """
    edges = graph.pairs.drop("weight")
    degrees = materialize(_count_in_degrees(symmetrize_edges(edges), "degree"))
    for endpoint in ("src", "dst"):
        edges = join_lookup(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    is_src_lower = col("src_degree") <= col("dst_degree")
    low = when(is_src_lower, col("src")).otherwise(col("dst"))
    high = when(is_src_lower, col("dst")).otherwise(col("src"))
    adjacency = materialize(
        edges.groupBy(low.alias("low")).agg(collect_list(high).alias("above"))
    )

    candidate_edges = adjacency.filter(size("above") > 1).withColumn(
        "middle", explode("above")
    )
    triangles = join_lookup(
        candidate_edges, adjacency.toDF("middle", "above_middle"), "middle"
    ).select(
        "low", "middle", explode(array_intersect("above", "above_middle")).alias("top")
    )
    triangle_vertices = triangles.select(
        explode(array("low", "middle", "top")).alias("dst")
    )

    vertex_stats = graph.vertices.join(degrees, "vid", "left").join(
        _count_in_degrees(triangle_vertices, "n_triangles"), "vid", "left"
    )
    degree = null_to_zero("degree")
    n_triangles = null_to_zero("n_triangles")
    return vertex_stats.select(
        "name_key",
        degree.alias("degree"),
        n_triangles.alias("n_triangles"),
        null_to_zero(try_divide(n_triangles, degree * ((degree - 1) / 2))).alias(
            "clustering"
        ),
    )
