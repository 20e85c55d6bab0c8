"""PageRank over the repost links.

In each iteration an account distributes part of its score along its outgoing links, and the rest
teleports uniformly to all accounts. A naive implementation needs a global sum in every iteration.
Because the score is linear in the teleport shares, Spark instead propagates one unit of mass from
every account, several iterations per query, and the result is a weighted sum of the mass after
each iteration.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from repostnet.functions.fields import total
from repostnet.graph.dictionary import Graph
from repostnet.graph.iteration import STEPS_PER_QUERY, union_all
from repostnet.operators.skew import with_group_aggregates
from repostnet.scratch import materialize, create_snapshot


def influence_rank(
    graph: Graph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank (name_key, score) after exactly ``iterations`` steps from uniform scores.

    Each account splits a ``damping`` fraction of its score equally among the accounts it reposts.
    The remainder, and the entire score of dangling accounts (those that repost nobody), is
    redistributed uniformly. Scores sum to 1.
    """
    masses, totals = _propagate_mass(graph, iterations, damping)
    # Mass teleported ``age`` steps before the end has been propagated ``age`` times.
    share_by_age = lit(_teleport_shares(totals)[::-1])
    score = F.sum(col("mass") * get(share_by_age, "age")).alias("score")
    return graph.vertices.join(masses.groupBy("vid").agg(score), "vid").select(
        "name_key", "score"
    )


def _propagate_mass(
    graph: Graph, iterations: int, damping: float
) -> tuple[DataFrame, list[float]]:
    """Return (vid, mass, age) after 0..``iterations`` steps, and the total mass for each age."""
    edges = materialize(
        with_group_aggregates(
            graph.edges.drop("weight"), "src", part=damping / count("*")
        )
    )
    incoming_mass = F.sum(col("part") * col("mass")).alias("mass")
    state = graph.vertices.select("vid", lit(1.0).alias("mass"))
    mass_dfs = [state.withColumn("age", lit(0))]
    totals = [max(graph.n_vertices, 1)]
    for ages in batched(range(1, iterations + 1), STEPS_PER_QUERY):
        states = []
        for age in ages:
            state = (
                graph.router.send(edges, state)
                .groupBy(col("dst").alias("vid"))
                .agg(incoming_mass)
            )
            states.append(state.withColumn("age", lit(age)))
        metrics = {
            f"mass_{age}": total("mass", where=col("age") == age) for age in ages
        }
        snapshot = create_snapshot(union_all(states), **metrics)
        mass_dfs.append(snapshot.frame)
        totals += [snapshot.figures[name] for name in metrics]
        state = snapshot.frame.filter(col("age") == ages[-1]).drop("age")
    return union_all(mass_dfs), totals


def _teleport_shares(totals: list[float]) -> list[float]:
    """Compute the per-account teleport share for each step so that the scores sum to 1."""
    shares = []
    for _ in totals:
        propagated_mass = sum(
            share * mass for share, mass in zip(reversed(shares), totals[1:])
        )
        shares.append((1 - propagated_mass) / totals[0])
    return shares
