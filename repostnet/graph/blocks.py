"""Average high-dimensional vectors over neighbours without shuffling one vector per arc.

Nearby vertices are assigned to the same *block*, which is small enough for a task to sum its
vectors in memory. A cross-block edge is stored with its lower-degree endpoint and points to a
*ghost vertex* for the other endpoint, paired with a ghost in that endpoint's block. On each hop,
paired ghosts exchange their neighbour sums. A hub therefore exchanges one vector per block,
regardless of how many edges it has there, and no task processes all of its edges.

Partitioning affects only shuffle volume, which is at most one vector per arc per hop. The result is
the same for any partitioning.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from repostnet.functions.fields import total
from repostnet.graph import kernels
from repostnet.graph.dictionary import Graph
from repostnet.graph.iteration import iterate
from repostnet.operators.links import symmetrize_edges
from repostnet.operators.skew import join_lookup, compute_salt, with_group_aggregates
from repostnet.scratch import materialize, create_snapshot
from repostnet.session import MAX_PARTITIONS, get_shuffle_partitions

ARCS_PER_BLOCK = 50_000
# Exclude hubs above this degree from label propagation; their labels would spread everywhere.
MAX_VOTER_DEGREE = 100
_LABEL_PROPAGATION_ROUNDS = 4
# Aim for at least this many neighbourhoods or salted splits per block to balance block sizes.
_PARTS_PER_BLOCK = 8
_BLOCKS_PER_TASK = 4
# The query plan doubles in size with every hop.
_HOPS_PER_QUERY = 4
_MESSAGE_SCHEMA = "block INT, far_block INT, sums BINARY"
_STATE_SCHEMA = (
    "block INT, vid BIGINT, name_key STRING, degree BIGINT, signals ARRAY<DOUBLE>"
)


@dataclass(frozen=True)
class Blocks:
    """A graph partitioned into blocks of about ``ARCS_PER_BLOCK`` arcs.

    ``vertices`` is (vid, degree, block), where the degree includes a self-loop. ``ties`` is
    (block, src, dst, far_block); ``dst`` is a ghost vertex when the two blocks differ.
    """

    vertices: DataFrame
    ties: DataFrame
    n_tasks: int

    @classmethod
    def from_graph(cls, graph: Graph) -> "Blocks":
        """Partition vertices by neighbourhood, salting neighbourhoods that are too large."""
        spark = graph.vertices.sparkSession
        arcs = graph.neighbours().union(graph.self_loops())
        arc_counts = arcs.groupBy("src").count().toDF("vid", "degree")
        degrees = create_snapshot(arc_counts, n_arcs=total("degree"))
        min_blocks = ceil(degrees.figures["n_arcs"] / ARCS_PER_BLOCK)
        n_blocks = max(min_blocks, spark.sparkContext.defaultParallelism)
        min_tasks = min(ceil(n_blocks / _BLOCKS_PER_TASK), MAX_PARTITIONS)
        n_tasks = max(min_tasks, min(n_blocks, get_shuffle_partitions(spark)))

        members = _label_neighbourhoods(graph, degrees.frame, n_tasks).join(
            degrees.frame, "vid"
        )
        with_sizes = with_group_aggregates(members, "label", n_arcs=F.sum("degree"))
        salt = compute_salt("n_arcs", ARCS_PER_BLOCK // _PARTS_PER_BLOCK, "vid")
        block = pmod(xxhash64("label", salt), lit(n_blocks)).cast("int")
        vertices = materialize(with_sizes.select("vid", "degree", block.alias("block")))
        return cls(vertices, _assign_edges_to_blocks(graph, vertices), n_tasks)

    def smooth(self, accounts: DataFrame, signals: Column, hops: int) -> DataFrame:
        """Return (name_key, signals) unit vectors after ``hops`` rounds of neighbour averaging.

        Hubs are down-weighted. ``accounts`` is (vid, name_key), and ``signals`` is the initial
        vector, which must have the same length for every account.
        """
        offsets = range(0, hops, _HOPS_PER_QUERY)
        hop_batches = [min(hops - offset, _HOPS_PER_QUERY) for offset in offsets] or [0]

        def run_batch(state: DataFrame, iteration: int) -> DataFrame:
            partitioned = self._dealt(state)
            initialized = (
                partitioned.withColumn("signals", signals)
                if iteration == 1
                else partitioned
            )
            return self._after_hops(initialized, hop_batches[iteration - 1])

        initial_state = accounts.join(self.vertices, "vid")
        return iterate(
            initial_state, run_batch, len(hop_batches), steps_per_query=1
        ).select("name_key", "signals")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_tasks, "block")

    def _after_hops(self, state: DataFrame, hops: int) -> DataFrame:
        """Run ``hops`` hops, shuffling only new messages while Spark reuses earlier shuffles.

        Each block recomputes earlier hops from their messages, which is cheaper than materializing
        the intermediate vectors of all its vertices.
        """
        edges = _listed(self._dealt(self.ties), "ties")
        block_data = _listed(state, "vertices").unionByName(
            edges, allowMissingColumns=True
        )
        for hop in range(hops):
            messages = block_data.groupBy("block").applyInArrow(
                kernels.make_message_kernel(hop), _MESSAGE_SCHEMA
            )
            received = _listed(self._dealt(messages), f"parcels_{hop}")
            block_data = block_data.unionByName(received, allowMissingColumns=True)
        return block_data.groupBy("block").applyInArrow(
            kernels.make_signal_kernel(hops), _STATE_SCHEMA
        )


def _listed(df: DataFrame, name: str) -> DataFrame:
    """Collect each block's rows into one array, which transfers to Python much faster than rows."""
    fields = struct(*df.drop("block").columns)
    return df.groupBy("block").agg(collect_list(fields).alias(name))


def _label_neighbourhoods(graph: Graph, degrees: DataFrame, n_tasks: int) -> DataFrame:
    """Return (vid, label) from weighted label propagation, with hubs keeping their own labels."""
    hubs = materialize(degrees.filter(col("degree") > MAX_VOTER_DEGREE).select("vid"))
    edges = graph.pairs.drop("weight")
    for endpoint in ("src", "dst"):
        edges = join_lookup(edges, hubs.toDF(endpoint), endpoint, "left_anti")
    arcs = symmetrize_edges(edges).union(graph.self_loops()).repartition(n_tasks, "src")
    top_label = max_by("label", struct("votes", "label"))

    def vote_weight(degree: Column) -> Column:
        """Weight votes slightly in favour of higher-degree vertices to speed up convergence."""
        return (degree + MAX_VOTER_DEGREE).alias("say")

    def update_labels(labels: DataFrame, _: int) -> DataFrame:
        src_labels = labels.withColumnRenamed("vid", "src").hint("shuffle_hash")
        messages = arcs.join(src_labels, "src").repartition(n_tasks, "dst")
        votes = messages.groupBy("dst", "label").agg(
            F.sum("say").alias("votes"), count("*").alias("n_voters")
        )
        return (
            votes.groupBy("dst")
            .agg(top_label, vote_weight(F.sum("n_voters")))
            .toDF("vid", "label", "say")
        )

    initial_labels = degrees.select(
        "vid", col("vid").alias("label"), vote_weight(col("degree"))
    )
    return iterate(
        initial_labels.repartition(n_tasks, "vid"),
        update_labels,
        _LABEL_PROPAGATION_ROUNDS,
    ).drop("say")


def _assign_edges_to_blocks(graph: Graph, vertices: DataFrame) -> DataFrame:
    """Assign each edge to its lower-degree endpoint's block, adding a mirror edge per ghost."""
    edges, endpoints = graph.pairs.drop("weight"), []
    for endpoint in ("src", "dst"):
        renames = {
            "degree": f"{endpoint}_degree",
            "vid": endpoint,
            "block": f"{endpoint}_block",
        }
        edges = join_lookup(edges, vertices.withColumnsRenamed(renames), endpoint)
        endpoints.append(
            struct(*(col(name).alias(field) for field, name in renames.items()))
        )
    local = least(*endpoints)
    remote = greatest(*endpoints)
    assigned = edges.select(
        local["block"], local["vid"], remote["vid"], remote["block"]
    )
    block_edges = materialize(assigned.toDF("block", "src", "dst", "far_block"))
    ghosts = block_edges.filter(col("block") != col("far_block")).drop("src").distinct()
    return block_edges.union(
        ghosts.select("far_block", col("dst").alias("src"), "dst", "block")
    )
