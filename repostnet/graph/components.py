"""Connected components by repeated local contraction, with one shuffle per pass.

Before the first shuffle, each task contracts its edges to *stars*: every vertex points to a single
*root* in its batch-local component. This deduplicates edges and reduces each hub to one row per
batch, which removes hot keys.

Each pass then shuffles the stars by vertex. If a vertex had different roots in different tasks,
those roots are now co-located and get merged. The merged roots form the stars of the next pass, so
the row count never grows. The algorithm converges when no roots are left to merge, and each vertex
is then resolved through its chain of roots to the final one.

Roots are selected by a hash that is reseeded on every pass. Their number therefore shrinks at the
same rate regardless of vertex naming, and even a long sorted chain takes a logarithmic number of
passes (based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018). The result is correct for any partitioning of the edges, and no task has to
hold an entire component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, xxhash64

from repostnet.graph import kernels
from repostnet.operators.skew import join_lookup, with_group_aggregates
from repostnet.scratch import materialize, scratch_path
from repostnet.sources import files
from repostnet.sources.sinks import write_table_with_metrics

MAX_PASSES = 100


class ConvergenceError(RuntimeError):
    """An iterative algorithm did not converge within its limit. No partial result is returned."""


def connected_components(
    edges: DataFrame,
    src_col: str = "head_key",
    dst_col: str = "tail_key",
    *,
    vertex: str = "name_key",
    progress_dir: str | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return one row (``vertex``, component) per distinct value in ``src_col`` and ``dst_col``.

    Vertices must be non-null strings or integers. Edge direction and duplicates are ignored, and a
    self-loop keeps an isolated vertex in the result. ``component`` is an arbitrary member of the
    component; use ``label_members`` to get a stable label. Passes checkpointed in ``progress_dir``
    by an earlier call on the same edges are reused.
    """
    spark = edges.sparkSession
    checkpoint_dir = progress_dir or scratch_path(spark, "components")
    metrics = {"n_going_on": count_if("goes_on"), "n_batches": count_if("opens_batch")}
    stars = _build_initial_stars(
        edges.select(col(src_col).alias("src"), col(dst_col).alias("dst"))
    )
    levels = []
    for pass_index in range(max_passes):
        path = f"{checkpoint_dir}/pass-{pass_index}"
        if progress_dir and files.exists(spark, f"{path}/_SUCCESS"):
            merged = spark.read.parquet(path)
            counts = merged.agg(
                *(expr.alias(name) for name, expr in metrics.items())
            ).first()
        else:
            merged, counts = write_table_with_metrics(
                _contract(stars, seed=pass_index), path, metrics
            )
        levels.append(merged.filter("is_home").select("vertex", "root"))
        # Another pass is only needed if roots were merged and there was more than one batch.
        if not counts["n_going_on"] or counts["n_batches"] == 1:
            return _resolve_roots(levels).toDF(vertex, "component")
        stars = merged.filter("goes_on").select("vertex", "root").toDF("src", "dst")
    raise ConvergenceError(f"components were still merging after {max_passes} passes")


def _sort_with_priorities(edges: DataFrame, sort_key: Column, seed: int) -> DataFrame:
    """Sort each partition by ``sort_key`` and add ``draw``, the hash priority of ``dst``.

    A task retried after an executor loss may receive its rows in a different order. Sorting keeps
    the batches, and therefore the roots, deterministic.
    """
    sorted_edges = edges.withColumn("place", sort_key).sortWithinPartitions("place")
    return sorted_edges.withColumn("draw", xxhash64("dst", lit(seed)))


def _build_initial_stars(edges: DataFrame) -> DataFrame:
    """Build edges (src, dst) from each vertex to its batch-local root, without a shuffle."""
    sorted_edges = _sort_with_priorities(edges, xxhash64("src", "dst"), seed=-1)
    return sorted_edges.drop("place").mapInArrow(kernels.edges_to_stars, edges.schema)


def _contract(stars: DataFrame, seed: int) -> DataFrame:
    """Run one contraction pass: repartition by vertex and merge roots that share a vertex."""
    id_type = stars.schema["src"].dataType.simpleString()
    schema = f"vertex {id_type}, root {id_type}, is_home BOOLEAN, goes_on BOOLEAN, opens_batch BOOLEAN"
    sorted_stars = _sort_with_priorities(
        stars.repartition("src"), xxhash64("src"), seed
    )
    return sorted_stars.mapInArrow(kernels.merge_stars, schema)


def _resolve_roots(levels: list[DataFrame]) -> DataFrame:
    """Map the first pass's vertices to their final roots, joining the smallest tables first."""
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        resolved = join_lookup(
            level, resolved.toDF("root", "last_root"), "root", "left"
        ).select("vertex", coalesce("last_root", "root").alias("root"))
    return materialize(resolved) if len(levels) > 2 else resolved


def label_members(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Replace ``component`` with ``label_name`` (its minimum key), ``n_members`` and aggregates."""
    labelled = with_group_aggregates(
        members,
        "component",
        label_name=F.min("name_key"),
        n_members=count("*"),
        **aggregates,
    )
    return labelled.drop("component")


def component_labels(
    links: DataFrame, src_col: str = "head_key", dst_col: str = "tail_key"
) -> DataFrame:
    """Return one row (name_key, label_name, n_members) per linked key."""
    return label_members(connected_components(links, src_col, dst_col))
