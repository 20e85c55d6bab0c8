"""Community detection with label propagation and the Louvain method."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log1p,
    max_by,
    posexplode,
    struct,
    when,
)

from repostnet.functions.fields import total
from repostnet.graph.components import ConvergenceError
from repostnet.graph.dictionary import Graph
from repostnet.graph.iteration import Router, is_self_loop, iterate, remap_endpoints
from repostnet.graph.local_moves import BUCKET_KEYS, LocalMoves
from repostnet.operators.links import symmetrize_edges
from repostnet.operators.skew import join_lookup
from repostnet.scratch import bucketed_table, materialize, create_snapshot
from repostnet.session import MAX_PARTITIONS

MIN_GAIN = 0.005
# Stop a level when the total gain over this many sweeps is too small, and keep its best sweep.
MAX_STALLED_ROUNDS = 3
MAX_SWEEPS = 500
# Buckets shrink below the upper bound only to provide one bucket per core.
_MIN_BUCKET_ARCS = 20_000
_MAX_BUCKET_ARCS = 500_000


def propagate_labels(
    graph: Graph, iterations: int = 5, damp_hubs: bool = False
) -> DataFrame:
    """Return (vid, label) after ``iterations`` rounds of synchronous label propagation.

    Each vertex adopts the most frequent label among itself and its neighbours, breaking ties by the
    smallest label. ``damp_hubs`` down-weights votes from high-degree vertices, which prevents a
    hub's label from dominating the graph.
    """
    arcs = graph.neighbours().union(graph.self_loops())
    # Use integer vote weights so the result does not depend on summation order.
    vote_weight = ceil(1000 / log1p(F.sum("n_voters"))) if damp_hubs else lit(1)
    top_label = max_by("label", struct("votes", -col("label")))

    def update_labels(labels: DataFrame, _: int) -> DataFrame:
        messages = graph.router.gather(graph.router.send(arcs, labels))
        votes = messages.groupBy("dst", "label").agg(
            F.sum("say").alias("votes"), count("*").alias("n_voters")
        )
        return (
            votes.groupBy("dst").agg(top_label, vote_weight).toDF("vid", "label", "say")
        )

    arcs_by_src = arcs.withColumn("n_voters", lit(1)).groupBy("src")
    initial_labels = arcs_by_src.agg(col("src"), vote_weight).toDF(
        "vid", "label", "say"
    )
    return iterate(initial_labels, update_labels, iterations).drop("say")


def label_propagation(graph: Graph, iterations: int = 5) -> DataFrame:
    """Return (name_key, community, n_members), naming each community by its seed vertex's key."""
    labels = propagate_labels(graph, iterations)
    sizes = labels.groupBy("label").agg(count("*").alias("n_members"))
    communities = sizes.join(graph.vertices.toDF("community", "label"), "label")
    members = join_lookup(labels.join(graph.vertices, "vid"), communities, "label")
    return members.select("name_key", "community", "n_members")


@dataclass(frozen=True)
class _Level:
    """One Louvain level: a graph whose vertices are the communities of the previous level.

    ``arcs`` is (src, dst, strength) in both directions, with a self-loop holding each vertex's
    internal strength. ``vertices`` is (vid, volume, degree), its total arc strength and arc count.
    """

    arcs: DataFrame
    vertices: DataFrame
    n_arcs: int
    max_degree: int
    volume: float
    modularity: float

    @classmethod
    def of(cls, arcs: DataFrame) -> "_Level":
        """Materialize the arcs and compute the modularity of singleton communities."""
        arcs = materialize(arcs)
        vertices = create_snapshot(
            arcs.groupBy(col("src").alias("vid")).agg(
                F.sum("strength").alias("volume"),
                total("strength", where=is_self_loop()).alias("inside"),
                count("*").alias("degree"),
            ),
            volume=total("volume"),
            inside=total("inside"),
            squares=total(F.pow("volume", 2)),
            **Router.figures("degree"),
        )
        volume = vertices.figures["volume"] or 1.0
        expected_strength = vertices.figures["squares"] / volume
        modularity = (vertices.figures["inside"] - expected_strength) / volume
        n_arcs = vertices.figures["n_arcs"]
        max_degree = vertices.figures["max_degree"]
        return cls(
            arcs, vertices.frame.drop("inside"), n_arcs, max_degree, volume, modularity
        )

    def find_communities(
        self, min_gain: float, start: DataFrame | None = None
    ) -> DataFrame:
        """Return (vid, community) after local moves converge from ``start`` or from singletons."""
        spark = self.arcs.sparkSession
        parallelism = min(
            spark.sparkContext.defaultParallelism, self.n_arcs // _MIN_BUCKET_ARCS
        )
        n_buckets = min(
            max(parallelism, self.n_arcs // _MAX_BUCKET_ARCS + 1), MAX_PARTITIONS
        )
        with bucketed_table(spark, BUCKET_KEYS, n_buckets) as table:
            moves = LocalMoves(table, self.vertices, self.volume, self.max_degree)
            moves.start(self.arcs, start)
            communities, scores = None, []
            for sweep in range(1, MAX_SWEEPS + 1):
                communities = moves.measure(sweep, replaces=communities)
                scores.append(communities.figures["merit"])
                if (
                    sweep > MAX_STALLED_ROUNDS
                    and max(scores) - max(scores[:-MAX_STALLED_ROUNDS]) <= min_gain
                ):
                    return materialize(
                        moves.members(after_sweep=scores.index(max(scores)))
                    )
                moves.sweep(communities.frame)
        raise ConvergenceError(
            f"communities were still improving after {MAX_SWEEPS} sweeps"
        )

    def merged(self, communities: DataFrame) -> "_Level":
        """Build the next level by contracting each community into a single vertex."""
        # Remap one direction of each edge only; it accounts for both directions.
        two_way_strength = col("strength") * when(is_self_loop(), 1).otherwise(2)
        undirected = self.arcs.filter("src <= dst").withColumn("both", two_way_strength)
        endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        strength = when(is_self_loop(), col("both")).otherwise(col("strength"))
        edges = (
            remap_endpoints(undirected, communities)
            .groupBy(*endpoints)
            .agg(F.sum(strength).alias("strength"))
        )
        arcs = edges.withColumn("end", explode(array_distinct(array("src", "dst"))))
        neighbour = when(col("end") == col("src"), col("dst")).otherwise(col("src"))
        return _Level.of(
            arcs.select("end", neighbour, "strength").toDF("src", "dst", "strength")
        )


def logarithmic_strength(weight: Column) -> Column:
    """Return the bit length of the edge weight, so that outliers do not dominate."""
    return length(F.bin(linear_strength(weight))).cast("bigint")


def linear_strength(weight: Column) -> Column:
    """Clamp the edge weight to at least 1, since modularity requires positive strengths."""
    return greatest(weight, lit(1))


def louvain_communities(
    graph: Graph,
    strength_fn: Callable[[Column], Column] = logarithmic_strength,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Detect hierarchical communities using Louvain (Blondel et al., 2008) with parallel moves.

    Returns one row per ``level`` and ``name_key``. Level 1 is the finest; ``parent_label`` is the
    enclosing community at the next level. As in a component report, ``label_name`` is the smallest
    key, and ``total_weight`` sums the members' ``weight``, which is their weighted degree.

    ``modularity`` is computed on the integer strengths that ``strength_fn`` derives from edge
    weights. Sweeps within a level, and then levels, stop once their gain is at most ``min_gain``.
    """
    arcs = symmetrize_edges(graph.pairs)
    self_loops = graph.self_loops().withColumn("strength", lit(0))
    level = _Level.of(
        self_loops.union(arcs.select("src", "dst", strength_fn(col("weight"))))
    )
    weights = arcs.groupBy(col("src").alias("vid")).agg(F.sum("weight").alias("weight"))
    accounts = graph.vertices.join(weights, "vid", "left").fillna({"weight": 0})
    accounts = accounts.withColumn("path", array().cast("array<bigint>"))
    next_level_cols = {
        "vid": col("community"),
        "path": array_append("path", col("community")),
    }

    scores = []
    while True:
        communities = level.find_communities(min_gain)
        previous_level = level
        level = level.merged(communities)
        gain = level.modularity - previous_level.modularity
        if gain > 0 or not scores:
            scores.append(level.modularity)
            accounts = (
                join_lookup(accounts, communities, "vid")
                .withColumns(next_level_cols)
                .drop("community")
            )
        if gain <= min_gain:
            return _explode_levels(materialize(accounts), scores)


def _explode_levels(accounts: DataFrame, scores: list[float]) -> DataFrame:
    """Explode each account's community ``path`` (finest first) into one labelled row per level."""
    members = accounts.select("*", posexplode("path").alias("depth", "community"))
    communities = members.groupBy("depth", "community").agg(
        F.min("name_key").alias("label_name"),
        count("*").alias("n_members"),
        F.sum("weight").alias("total_weight"),
        F.min(get("path", col("depth") + 1)).alias("parent"),
    )
    parents = communities.select(col("depth") - 1, "community", "label_name")
    hierarchy = join_lookup(
        communities,
        parents.toDF("depth", "parent", "parent_label"),
        ["depth", "parent"],
        "left",
    )
    return join_lookup(members, hierarchy, ["depth", "community"]).select(
        (col("depth") + 1).alias("level"),
        "label_name",
        "parent_label",
        "n_members",
        "total_weight",
        "name_key",
        "weight",
        get(lit(scores), "depth").alias("modularity"),
    )
