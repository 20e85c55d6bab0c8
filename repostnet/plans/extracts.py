"""Jobs that derive new tables from the typed exports. A rerun overwrites their output."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from repostnet.concurrency import run_concurrently
from repostnet.functions.names import has_key
from repostnet.graph import component_views, dictionary
from repostnet.operators import recovery
from repostnet.operators.links import with_name_key, to_links
from repostnet.operators.skew import join_lookup
from repostnet.sources.sinks import write_table

log = logging.getLogger(__name__)


def build_dictionary(relations: DataFrame, output: str) -> DataFrame:
    """Assign a numeric id and a display name to every name key.

    Writes the table ``dictionary``, and ``summary`` with the input and ignored row counts.
    """
    has_both_names = has_key("head_name") & has_key("tail_name")
    counts = relations.agg(
        count("*").alias("n_rows"),
        (count("*") - count_if(has_both_names)).alias("n_ignored"),
    )
    entries = dictionary.vertex_dictionary(to_links(relations)).drop("n_ends")
    dictionary_df, summary = run_concurrently(
        relations.sparkSession,
        lambda: write_table(entries, f"{output}/dictionary"),
        lambda: write_table(counts, f"{output}/summary").first(),
    )
    log.info(
        "ignored %d of %d relations for a blank name", summary.n_ignored, summary.n_rows
    )
    return dictionary_df


def fill_missing_ids(posts: DataFrame, relations: DataFrame, output: str) -> DataFrame:
    """Fill unknown ids by exact name match and write the table ``relations``."""
    return write_table(
        recovery.fill_missing_ids(posts, relations), f"{output}/relations"
    )


def complete_vertex_table(
    posts: DataFrame, relations: DataFrame, output: str
) -> DataFrame:
    """Add the accounts that appear only in relations and write the table ``vertices``."""
    vertices = recovery.complete_vertex_table(posts, to_links(relations))
    return write_table(vertices, f"{output}/vertices")


def _filter_component_relations(members: DataFrame, relations: DataFrame) -> DataFrame:
    """Return the relations within the components in ``members``, unchanged.

    The components must be complete, so that joining on the head key alone is sufficient.
    """
    head_keys = members.select(col("name_key").alias("head_key"))
    return join_lookup(to_links(relations), head_keys, "head_key", "left_semi").select(
        relations.columns
    )


def extract_largest_component(
    posts: DataFrame, relations: DataFrame, output: str
) -> DataFrame:
    """Extract the largest connected component as a standalone dataset.

    Writes ``members``, plus ``relations`` and ``posts`` in their input schemas. Returns the
    relations with the component's label.
    """
    largest_component = component_views.largest_component(to_links(relations))
    members = write_table(largest_component, f"{output}/members")
    component_posts = join_lookup(
        with_name_key(posts), members.select("name_key"), "name_key", "left_semi"
    )
    component_relations, _ = run_concurrently(
        relations.sparkSession,
        lambda: write_table(
            _filter_component_relations(members, relations), f"{output}/relations"
        ),
        lambda: write_table(component_posts.select(posts.columns), f"{output}/posts"),
    )
    label = members.select("label_name").limit(1).scalar()
    return component_relations.select(label.alias("label_name"), "*")


def sample_components(
    relations: DataFrame, output: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Randomly sample whole components to build a test dataset that preserves all their links.

    Writes ``members``, plus ``relations`` in the input schema. Returns ``members``.
    """
    sampled = component_views.sampled_components(to_links(relations), fraction, seed)
    members = write_table(sampled, f"{output}/members")
    write_table(_filter_component_relations(members, relations), f"{output}/relations")
    return members
