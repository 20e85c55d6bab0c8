"""Incremental updates to component labels as links are added and accounts are removed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    struct,
    when,
)

from repostnet.functions.fields import null_to_zero, total
from repostnet.graph.components import component_labels, connected_components
from repostnet.operators.links import vertex_keys
from repostnet.operators.skew import join_lookup, with_group_aggregates
from repostnet.scratch import materialize


@dataclass(frozen=True)
class Labels:
    """Label tables: ``accounts`` (name_key, component) and ``components`` (component, label_name).

    An account keeps its original component id. Merged components just share a label, so neither a
    merge nor a new minimum key rewrites any account row.
    """

    accounts: DataFrame
    components: DataFrame

    @classmethod
    def of(cls, labelled: DataFrame) -> "Labels":
        """Build from stored rows (name_key, label_name), using each label as the component id."""
        representatives = labelled.filter(col("name_key") == col("label_name"))
        return cls(
            labelled.select("name_key", col("label_name").alias("component")),
            representatives.select(col("name_key").alias("component"), "label_name"),
        )

    def joined(self) -> DataFrame:
        """Return (name_key, component, label_name) for every account."""
        return join_lookup(self.accounts, self.components, "component")


def _new_component_id(update_id: str) -> Column:
    """Build a component id that is unique, as keys have no spaces and update ids are not reused."""
    return concat_ws(" ", "label_name", lit(update_id))


def compute_label_updates(labels: Labels, links: DataFrame, update_id: str) -> Labels:
    """Return the rows to upsert into ``labels`` after adding ``links``.

    Each existing account in the new links is connected to its stored label, which represents its
    whole component. The search therefore scales with the new links only and needs no old links.
    """
    linked_accounts = labels.accounts.join(
        materialize(vertex_keys(links)), "name_key", "left_semi"
    )
    existing = materialize(Labels(linked_accounts, labels.components).joined())
    edges = links.select("head_key", "tail_key").union(
        existing.select("name_key", "label_name")
    )
    existing_keys = existing.withColumn(
        "name_key", explode(array("name_key", "label_name"))
    )
    component_by_key = existing_keys.groupBy("name_key").agg(
        F.min("component").alias("home")
    )
    members = connected_components(edges).join(component_by_key, "name_key", "left")
    merged = with_group_aggregates(
        members, "component", label_name=F.min("name_key"), host=F.min("home")
    )
    component_id = coalesce("host", _new_component_id(update_id))
    merged = materialize(merged.withColumn("component", component_id))

    is_label = col("name_key") == col("label_name")
    label_changes = merged.filter(~is_label).select(
        col("name_key").alias("old_label"), "label_name"
    )
    relabelled = join_lookup(
        labels.components.toDF("component", "old_label"), label_changes, "old_label"
    )
    new_components = merged.filter(is_label & col("host").isNull()).select(
        "component", "label_name"
    )
    new_accounts = merged.filter(col("home").isNull()).select("name_key", "component")
    return Labels(
        new_accounts, new_components.unionByName(relabelled.drop("old_label"))
    )


def labels_after_removing(
    labels: Labels, links: DataFrame, removed_keys: DataFrame, update_id: str
) -> Labels:
    """Return the rows to upsert into ``labels`` after deleting ``removed_keys`` from the graph.

    ``links`` holds the remaining links. Only components that lost a member are recomputed. When one
    splits, its largest fragment keeps the component id, so those account rows are unchanged.
    """
    all_accounts = labels.joined().withColumnRenamed("label_name", "old_label")
    affected_labels = (
        all_accounts.join(removed_keys, "name_key", "left_semi")
        .select("old_label")
        .distinct()
    )
    remaining = all_accounts.join(removed_keys, "name_key", "left_anti")
    affected_accounts = materialize(
        join_lookup(remaining, affected_labels, "old_label", "left_semi")
    )
    self_loops = affected_accounts.select("name_key", "name_key").toDF(
        "head_key", "tail_key"
    )
    affected_links = join_lookup(
        links, self_loops.select("head_key"), "head_key", "left_semi"
    )
    new_labels = component_labels(
        affected_links.select("head_key", "tail_key").unionByName(self_loops)
    )
    comparison = materialize(
        affected_accounts.join(new_labels.drop("n_members"), "name_key")
    )

    fragments = comparison.groupBy("component", "old_label", "label_name").count()
    label_of_largest = F.max(struct("count", "label_name"))["label_name"].alias(
        "label_name"
    )
    largest_fragments = materialize(
        fragments.groupBy("component", "old_label").agg(label_of_largest)
    )
    reassigned = join_lookup(
        comparison, largest_fragments, ["component", "label_name"], "left_anti"
    )
    reassigned = reassigned.withColumn("component", _new_component_id(update_id))
    relabelled = largest_fragments.filter("label_name != old_label").drop("old_label")
    new_components = reassigned.select("component", "label_name").distinct()
    return Labels(
        reassigned.select("name_key", "component"),
        new_components.unionByName(relabelled),
    )


def component_changes(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """Classify each component as "new", "merged", "grown" or "same" after adding ``links``."""
    old_labels = Labels.of(labelled)
    updates = compute_label_updates(old_labels, links, "added")
    old_accounts = old_labels.accounts.withColumn("old_label", col("component"))
    all_accounts = old_accounts.unionByName(updates.accounts, allowMissingColumns=True)
    sizes = all_accounts.groupBy("component", "old_label").agg(count("*").alias("size"))
    labelled_sizes = sizes.join(updates.components, "component", "left")
    labelled_sizes = labelled_sizes.withColumn(
        "label_name", coalesce("label_name", "component")
    )
    is_old = col("old_label").isNotNull()
    summary = labelled_sizes.groupBy("label_name").agg(
        F.sum("size").alias("n_members"),
        total("size", where=~is_old).alias("n_new_members"),
        count("old_label").alias("n_old_components"),
        null_to_zero(F.max(when(is_old, col("size")))).alias("largest_old"),
    )
    outcome = (
        when(col("n_old_components") == 0, "new")
        .when(col("n_old_components") > 1, "merged")
        .when(col("n_new_members") > 0, "grown")
        .otherwise("same")
    )
    return summary.select("label_name", outcome.alias("outcome"), *summary.columns[1:])
