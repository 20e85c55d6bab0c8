"""Maximum spanning forest of the undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count_if, struct

from repostnet.graph import kernels
from repostnet.graph.components import connected_components
from repostnet.graph.dictionary import Graph
from repostnet.graph.iteration import remap_endpoints, union_all
from repostnet.operators.links import symmetrize_edges
from repostnet.scratch import materialize, create_snapshot


def extract_backbone(graph: Graph) -> DataFrame:
    """Return (key_a, key_b, weight) for the edges of each component's maximum spanning tree."""
    keyed_edges = graph.with_keys(
        maximum_spanning_forest(graph.pairs), key_a="a", key_b="b"
    )
    return keyed_edges.select("key_a", "key_b", "weight")


def maximum_spanning_forest(pairs: DataFrame) -> DataFrame:
    """Return the maximum spanning forest (a, b, weight) of edges (src, dst, weight), ``src < dst``.

    Equal weights are ordered by key, which makes the forest unique. Uses Boruvka's algorithm: each
    component selects its heaviest outgoing edge, so each pass at least halves the component count.
    Between passes, each task drops edges that form a cycle with heavier edges in the same batch.
    """
    # a and b are an edge's original endpoints; src and dst are their current components.
    edges = pairs.withColumns({"a": col("src"), "b": col("dst")})
    sort_key = struct(bitwise_not("weight"), "a", "b", "weight", "dst")
    forest_parts, snapshot = [], None
    while True:
        heaviest_edges = (
            symmetrize_edges(edges).groupBy("src").agg(F.min(sort_key).alias("tie"))
        )
        selected = materialize(
            heaviest_edges.select("src", "tie.dst", "tie.a", "tie.b", "tie.weight")
        )
        forest_parts.append(selected.select("a", "b", "weight").distinct())

        edges = remap_endpoints(edges, connected_components(selected, "src", "dst"))
        cross_edges = edges.filter(col("src") != col("dst")).select(
            "a", "b", "weight", "src", "dst"
        )
        pruned_edges = cross_edges.hint("rebalance", "src").mapInArrow(
            kernels.drop_cycle_closers,
            f"{cross_edges.schema.toDDL()}, opens_batch BOOLEAN",
        )
        snapshot = create_snapshot(
            pruned_edges, replaces=snapshot, n_batches=count_if("opens_batch")
        )
        edges = snapshot.frame.drop("opens_batch")
        # Cycles can only remain among edges that were processed in different batches.
        if snapshot.figures["n_batches"] <= 1:
            break

    return union_all([*forest_parts, edges.select("a", "b", "weight")])
