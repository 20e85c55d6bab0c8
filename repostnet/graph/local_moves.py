"""Louvain local-moving phase, with sweeps that shuffle only deltas instead of the whole graph.

Each vertex chooses among its neighbouring communities (``option``) based on its total edge weight
to each (``pull``). These weights are stored in a table bucketed by vertex, so they are aggregated
without a shuffle. A vertex that moves appends a delta for each neighbour. Most candidates are
pruned by weight alone, and only the rest are shuffled to join with their community's volume.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from repostnet.functions.fields import total
from repostnet.graph.iteration import is_self_loop
from repostnet.operators.skew import join_lookup
from repostnet.scratch import BucketedTable, Snapshot, create_snapshot

# The candidates of a vertex with more arcs than this are salted across several parts.
ARCS_PER_PART = 100_000
BUCKET_KEYS = ("vid", "part")
# At most 1,000 communities exceed this share of the total volume, so they can be broadcast.
_LARGE_SHARE = 0.001
_SUM_COLUMNS = ("pull", "stays", "volume")


@dataclass(frozen=True)
class LocalMoves:
    """Community assignments for ``vertices`` (vid, volume, degree) with total volume ``volume``.

    ``table`` stores the deltas (vid, part, option, pull, stays, volume) of each ``sweep``. For a
    vertex's current community, ``stays`` sums to 1 and ``volume`` to the vertex's volume. For any
    other community, both sum to 0.
    """

    table: BucketedTable
    vertices: DataFrame
    volume: float
    max_degree: int

    def start(self, arcs: DataFrame, communities: DataFrame | None) -> None:
        """Initialise assignments from ``communities`` (vid, community), or as singletons."""
        neighbour_rows = arcs.filter(~is_self_loop()).selectExpr(
            "src AS vid",
            "dst AS option",
            "bigint(strength) AS pull",
            "0L AS stays",
            "0L AS volume",
        )
        membership_rows = self.vertices.selectExpr(
            "vid", "vid AS option", "0L", "1L", "volume"
        )
        self._append(neighbour_rows.union(membership_rows).withColumn("sweep", lit(-1)))
        if communities is not None:
            assigned = self.vertices.join(communities, "vid")
            self._record(
                assigned.withColumns({"previous": col("vid"), "sweep": lit(0)})
            )

    def members(self, after_sweep: int) -> DataFrame:
        """Return the (vid, community) assignments as of a completed sweep."""
        deltas = self.table.read().filter(
            (col("sweep") <= after_sweep) & (col("stays") != 0)
        )
        totals = deltas.groupBy("vid", "part", "option").agg(
            F.sum("stays").alias("stays")
        )
        return totals.filter("stays > 0").select(
            "vid", col("option").alias("community")
        )

    def measure(self, sweep: int, replaces: Snapshot | None = None) -> Snapshot:
        """Compute (option, option_volume, sweep) and the modularity term ``merit`` per community.

        The next ``sweep`` number is passed as a column, so all sweeps reuse the generated code.
        """
        members = self._options().filter("stays").groupBy("option")
        volume_products = F.pow(F.sum("volume"), 2) - F.sum(F.pow("volume", 2))
        communities = members.agg(
            F.sum("volume").alias("option_volume"),
            ((F.sum("pull") - volume_products / self.volume) / self.volume).alias(
                "merit"
            ),
            lit(sweep).alias("sweep"),
        )
        return create_snapshot(communities, replaces, merit=F.round(total("merit"), 9))

    def sweep(self, communities: DataFrame) -> None:
        """Move vertices to their highest-gain community, using ``communities`` from ``measure``."""
        candidates = self._contenders(communities.select("option", "option_volume"))
        with_volumes = join_lookup(candidates, communities, "option")
        share = col("option_volume") / self.volume
        is_current = col("stays")
        # Moves follow one direction in an ordering of the communities, which prevents swaps. A
        # vertex whose best move goes the other way is deferred rather than given its second best.
        # Most moves are to a larger community, so two in three sweeps favour that direction.
        size_key = when(col("sweep") % 3 != 0, share).otherwise(-share)
        order_key = struct(size_key, xxhash64("option", "sweep"), "option")
        priority = struct(self._gain(share), is_current, order_key)

        by_part = with_volumes.repartition(self.table.n_buckets, *BUCKET_KEYS)
        rank = row_number().over(
            Window.partitionBy(*BUCKET_KEYS).orderBy(priority.desc())
        )
        is_best = col("rank") == 1
        top_candidates = by_part.withColumn("rank", rank).filter(
            when(is_current, ~is_best | col("is_split")).otherwise(is_best)
        )
        best = max_by(order_key, priority)
        current = F.max(when(is_current, order_key))
        by_vertex = top_candidates.repartition(self.table.n_buckets, "vid")
        moves = by_vertex.groupBy("vid", "sweep").agg(
            current["option"].alias("previous"),
            greatest(best, current)["option"].alias("community"),
        )
        self._record(moves)

    def _gain(self, share: Column) -> Column:
        """Return the vertex's edge weight to a community's other members minus its expectation."""
        others_share = share - when(
            col("stays"), col("volume") / self.volume
        ).otherwise(0)
        return col("pull") - others_share * col("volume")

    def _options(self) -> DataFrame:
        totals = (
            self.table.read().groupBy("vid", "part", "option").agg(*_sum_expressions())
        )
        return totals.withColumn("stays", col("stays") > 0).filter("stays OR pull > 0")

    def _contenders(self, volumes: DataFrame) -> DataFrame:
        """Return the candidates that may have the highest gain, alongside the current community."""
        large_communities = broadcast(
            volumes.filter(col("option_volume") / self.volume > _LARGE_SHARE)
        )
        part_window = Window.partitionBy(*BUCKET_KEYS)
        is_current = col("stays")
        candidates = self._with_parts(self._options()).join(
            large_communities, "option", "left"
        )
        candidates = candidates.withColumn(
            "volume", coalesce("hub_volume", F.max("volume").over(part_window))
        )
        share = col("option_volume") / self.volume
        lower_bound = self._gain(coalesce(share, lit(_LARGE_SHARE)))
        upper_bound = coalesce(self._gain(share), "pull")
        bounded = candidates.withColumns(
            {
                "assured": F.max(lower_bound).over(part_window),
                "rival": F.max(when(~is_current, upper_bound)).over(part_window),
                "is_split": col("n_parts") > 1,
            }
        )
        may_move = (col("rival") >= col("assured")) | col("is_split")
        viable = bounded.filter(
            when(is_current, may_move).otherwise(upper_bound >= col("assured"))
        )
        return viable.select(
            "vid", "part", "option", "pull", "stays", "volume", "is_split"
        )

    def _record(self, moves: DataFrame) -> None:
        """Append deltas moving each (vid, sweep)'s weights from ``previous`` to ``community``."""
        parts = explode(sequence(lit(0), col("n_parts") - 1)).alias("part")
        moved_vertices = self._with_parts(moves.filter("community != previous"))
        moved_vertices = moved_vertices.select(
            "vid", parts, "previous", "community", "sweep"
        )
        # In the initial singleton state, a vertex's candidates are its neighbours and itself.
        arcs = self.table.read().filter("sweep = -1").drop("sweep")
        partitioned = moved_vertices.repartition(
            self.table.n_buckets, *BUCKET_KEYS
        ).hint("shuffle_hash")
        sign_expr = "stack(2, previous, -1, community, 1) AS (chosen, sign)"
        signed = arcs.join(partitioned, list(BUCKET_KEYS)).selectExpr("*", sign_expr)
        delta_exprs = (f"sign * {name} AS {name}" for name in _SUM_COLUMNS)
        self._append(
            signed.selectExpr(
                "option AS vid", "chosen AS option", *delta_exprs, "sweep"
            )
        )

    def _append(self, deltas: DataFrame) -> None:
        salt = pmod(xxhash64("option"), col("n_parts"))
        salted = self._with_parts(deltas).withColumn("part", salt)
        partitioned = salted.repartition(self.table.n_buckets, *BUCKET_KEYS)
        self.table.append(
            partitioned.groupBy("vid", "part", "option", "sweep").agg(
                *_sum_expressions()
            )
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        """Add ``n_parts`` for each ``vid``, and ``hub_volume`` for vertices with multiple parts."""
        if self.max_degree <= ARCS_PER_PART:
            return df.selectExpr("*", "1L AS n_parts", "bigint(NULL) AS hub_volume")
        n_parts = ceil(col("degree") / ARCS_PER_PART).alias("n_parts")
        part_counts = self.vertices.select(
            "vid", n_parts, col("volume").alias("hub_volume")
        )
        hubs = broadcast(part_counts.filter("n_parts > 1"))
        return df.join(hubs, "vid", "left").fillna({"n_parts": 1})


def _sum_expressions() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]
