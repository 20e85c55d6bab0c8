"""Building blocks for iterative message-passing graph algorithms.

Each step reads the previous state exactly once, so several steps fit into one Spark query without
the plan branching. Within a query Spark shuffles the edge table once and reuses it in every step.
A vertex retains its state by sending it to itself along a self-loop.

Traversals, which update few vertices at a time, materialize each step and send only their frontier.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col

from repostnet.functions.fields import null_to_zero, total
from repostnet.operators.skew import join_lookup
from repostnet.scratch import Snapshot, create_snapshot
from repostnet.session import get_shuffle_partitions

STEPS_PER_QUERY = 5
# With a few numeric columns per vertex, a frontier of this size broadcasts as several megabytes.
MAX_BROADCAST_FRONTIER = 200_000
# A vertex below this degree cannot cause a straggler task, regardless of its share of the edges.
MIN_HUB_DEGREE = 100_000
# Maximum number of vertex states per task in a hash join table, which cannot spill to disk.
MAX_HASHED_VERTICES = 500_000


def is_self_loop() -> Column:
    """Return a predicate that is true for edges whose ``src`` equals ``dst``."""
    return col("src") == col("dst")


def send(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Join each edge to the state of its ``src``. ``state`` has one row per ``vid``."""
    return join_lookup(edges, state.withColumnRenamed("vid", "src"), "src")


def send_frontier(edges: DataFrame, frontier: DataFrame, n_rows: int) -> DataFrame:
    """Like ``send``, for updated vertices only. Broadcast a small frontier to avoid a shuffle."""
    if n_rows > MAX_BROADCAST_FRONTIER:
        return send(edges, frontier)
    return edges.join(broadcast(frontier.withColumnRenamed("vid", "src")), "src")


@dataclass(frozen=True)
class Router:
    """Sends state along edges using the cheapest join strategy for the graph's degree statistics.

    In a balanced graph (``is_even``), all edges of a vertex fit in one task. Edges and state then
    stay partitioned by vertex, and each step takes a single shuffle. Otherwise each step takes
    extra shuffles, which let Spark spread a hub's edges over many tasks.
    """

    is_even: bool

    @staticmethod
    def figures(degree: str) -> dict[str, Column]:
        """Return the metrics ``for_vertices`` needs, given a column that bounds vertex degree."""
        return {"n_arcs": total(degree), "max_degree": null_to_zero(F.max(degree))}

    @classmethod
    def for_vertices(cls, vertices: Snapshot) -> "Router":
        """Build a router, balanced if no vertex doubles a task's load and state fits in memory."""
        n_partitions = get_shuffle_partitions(vertices.frame.sparkSession)
        edges_per_partition = vertices.figures["n_arcs"] / n_partitions
        has_hub = vertices.figures["max_degree"] > max(
            edges_per_partition, MIN_HUB_DEGREE
        )
        return cls(
            not has_hub and vertices.n_rows / n_partitions <= MAX_HASHED_VERTICES
        )

    def send(self, edges: DataFrame, state: DataFrame) -> DataFrame:
        """Join each edge to the state of its ``src``. ``state`` has one row per ``vid``."""
        if not self.is_even:
            return send(edges, state)
        return edges.join(
            state.withColumnRenamed("vid", "src").hint("shuffle_hash"), "src"
        )

    def gather(self, messages: DataFrame) -> DataFrame:
        """Repartition by ``dst`` if balanced, so groupings that include it share one shuffle."""
        return messages.repartition("dst") if self.is_even else messages


def induced_subgraph(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in the ``vid`` column of ``vertices``."""
    for endpoint in ("src", "dst"):
        edges = join_lookup(
            edges, vertices.select("vid").toDF(endpoint), endpoint, "left_semi"
        )
    return edges


def remap_endpoints(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap both endpoints using (old, new) pairs in ``id_mapping``. Unmapped ids are unchanged."""
    for endpoint in ("src", "dst"):
        joined = join_lookup(edges, id_mapping.toDF(endpoint, "_new"), endpoint, "left")
        edges = joined.withColumn(endpoint, coalesce("_new", endpoint)).select(
            edges.columns
        )
    return edges


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    iterations: int,
    steps_per_query: int = STEPS_PER_QUERY,
) -> DataFrame:
    """Apply ``step(state, iteration)`` ``iterations`` times, materializing state periodically."""
    snapshot = None
    for iteration in range(1, iterations + 1):
        state = step(state, iteration)
        if iteration % steps_per_query == 0 or iteration == iterations:
            snapshot = create_snapshot(state, replaces=snapshot)
            state = snapshot.frame
    return state
