"""List ranking by pointer jumping, in a logarithmic number of steps (Wyllie, 1979)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, struct, when

from repostnet.functions.fields import null_to_zero
from repostnet.operators.skew import join_lookup
from repostnet.scratch import create_snapshot

# Each query follows this many pointers in a row, so the distance covered grows by that factor.
POINTER_JUMPS_PER_QUERY = 4


def follow_chains(elements: DataFrame) -> DataFrame:
    """Resolve (element, next, length) to (element, last, length), summing to the end of the chain.

    ``next`` is null for the last element of a chain and must otherwise be unique. Elements in a
    cycle never reach an end and are dropped.
    """
    state = elements.withColumn("last", col("element"))
    snapshot = create_snapshot(state, n_open=count("next"))
    while n_unresolved := snapshot.figures["n_open"]:
        state = snapshot.frame.dropna(subset="next")
        successors = snapshot.frame.select(
            col("element").alias("at"), struct("next", "last", "length").alias("ahead")
        )
        for _ in range(POINTER_JUMPS_PER_QUERY - 1):
            # Resolved elements join to themselves to avoid skew from null join keys.
            joined = join_lookup(
                state.withColumn("at", coalesce("next", "element")), successors, "at"
            )
            state = joined.select(
                "element",
                _successor_field("next").alias("next"),
                (col("length") + null_to_zero(_successor_field("length"))).alias(
                    "length"
                ),
                coalesce(_successor_field("last"), "last").alias("last"),
            )
        next_state = state.unionByName(snapshot.frame.filter(col("next").isNull()))
        snapshot = create_snapshot(next_state, replaces=snapshot, n_open=count("next"))
        if snapshot.figures["n_open"] == n_unresolved:
            break
    return snapshot.frame.filter(col("next").isNull()).select(
        "element", "last", "length"
    )


def _successor_field(field: str) -> Column:
    return when(col("next").isNotNull(), col("ahead")[field])
