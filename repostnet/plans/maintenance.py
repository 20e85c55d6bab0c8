"""Tables that are updated incrementally, one batch (delivery) at a time.

Updates are idempotent by batch id, and an interrupted update leaves the last committed version
readable. To recover, retry the same calls.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when

from repostnet.concurrency import side_work
from repostnet.functions.fields import total
from repostnet.functions.names import nullify_unknown_id
from repostnet.functions.times import utc_day
from repostnet.graph.components import component_labels
from repostnet.graph.label_updates import (
    Labels,
    compute_label_updates,
    labels_after_removing,
)
from repostnet.operators import cleaning
from repostnet.operators.links import ends, with_name_key, to_links
from repostnet.operators.skew import join_lookup, top_k_per_group, with_group_aggregates
from repostnet.operators.timelines import build_name_versions
from repostnet.scratch import materialize, scratch_scope
from repostnet.sources.feeds import (
    EventLog,
    split_daily_deliveries,
    day_start,
    collect_distinct_days,
)
from repostnet.sources.tables import RELATION_SCHEMA, SCHEMAS, VERTEX_SCHEMA
from repostnet.sources.versioned import PART, VersionedTable

EXPORT = "export"


class MaintainedTable(ABC):
    """Base class for a versioned table and its incremental update logic."""

    table: VersionedTable

    @abstractmethod
    def _update(self, df: DataFrame, batch_ids: Sequence[str]) -> None:
        """Commit one version per batch, in order. The ``batch`` column holds each row's batch id."""

    def apply(self, df: DataFrame, batch_id: str) -> None:
        """Apply a batch, skipping it if ``batch_id`` has already been applied."""
        if batch_id not in self.table.deliveries():
            self._update(df.withColumn("batch", lit(batch_id)), [batch_id])

    def apply_by_day(self, feed: DataFrame) -> None:
        """Apply a feed as one batch per UTC day of ``logged_at``."""
        df, batch_ids = split_daily_deliveries(feed, applied=self.table.deliveries())
        if batch_ids:
            self._update(df, batch_ids)

    def read(self) -> DataFrame:
        """Return the latest committed version."""
        return self.table.read()


class _CountingTable(MaintainedTable):
    """A table that sums counts, so events must be deduplicated across batches.

    Each batch writes only its own totals without reading the table; totals are merged on read.
    ``outcome`` records how a row has changed relative to the initial export.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, feed: str
    ):
        self.table = VersionedTable(
            spark, f"{path}/table", schema, [key], fold=self._add_up
        )
        self._log = EventLog(spark, f"{path}/events", SCHEMAS[feed])

    @abstractmethod
    def _as_records(self, events: DataFrame) -> DataFrame:
        """Return the valid events with all table columns except ``outcome``."""

    @abstractmethod
    def _kept_fields(self) -> Column:
        """Return an aggregate expression that selects the struct of fields to retain per key."""

    def _add_up(self, grouped: GroupedData) -> DataFrame:
        has_mixed_outcomes = F.min("outcome") != F.max("outcome")
        outcome = (
            when(has_mixed_outcomes, "updated")
            .otherwise(F.min("outcome"))
            .alias("outcome")
        )
        totals = grouped.agg(
            self._kept_fields().alias("kept"), total("cnt").alias("cnt"), outcome
        )
        return totals.select("*", "kept.*")

    def _start(self, df: DataFrame) -> None:
        if not self.table.deliveries():
            self.table.merge(df.withColumn("outcome", lit("unchanged")), EXPORT)

    def _update(self, df: DataFrame, batch_ids: Sequence[str]) -> None:
        records = self._as_records(self._new_events(df)).withColumn(
            "outcome", lit("inserted")
        )
        for batch_id in batch_ids:
            self.table.merge(records.filter(col("batch") == batch_id), batch_id)

    def _new_events(self, df: DataFrame) -> DataFrame:
        """Log the events and return them deduplicated, excluding any seen in an applied batch."""
        dated_events = df.withColumn("log_day", utc_day("logged_at"))
        days = collect_distinct_days(dated_events.select("log_day"))
        processed_events = self._log.read(days).filter(
            col("batch").isin(*self.table.deliveries())
        )
        self._log.write(dated_events.distinct())
        return self._log.read(days).join(processed_events, "event_id", "left_anti")


class CleanVertices(_CountingTable):
    """One row per account id, with its total post count and its latest name.

    The name's event time is also stored, so a late-arriving event cannot overwrite a newer name.
    """

    _NAMED_BY = "STRUCT<seen_at: TIMESTAMP, event_id: BIGINT>"

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{VERTEX_SCHEMA}, outcome STRING, named_by {self._NAMED_BY}"
        super().__init__(spark, path, schema, "id", "post_feed")

    def start_from(self, posts: DataFrame) -> None:
        """Initialize the table from the cleaned export if no version exists yet."""
        null_named_by = lit(None).cast(self._NAMED_BY)
        self._start(
            cleaning.clean_vertices(posts).withColumn("named_by", null_named_by)
        )

    def _as_records(self, events: DataFrame) -> DataFrame:
        ordering_key = struct("seen_at", "event_id")
        return cleaning.filter_named_vertices(events).withColumn(
            "named_by", ordering_key
        )

    def _kept_fields(self) -> Column:
        return F.max(struct("named_by", "name"))

    def read(self) -> DataFrame:
        return super().read().drop("named_by")


class CleanRelations(_CountingTable):
    """One row per digest, with its total count and the endpoints from its earliest version."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{RELATION_SCHEMA}, outcome STRING", "md5", "relation_feed"
        )

    def start_from(self, relations: DataFrame) -> None:
        """Initialize the table from the cleaned export if no version exists yet."""
        self._start(cleaning.filter_named_relations(relations))

    def _as_records(self, events: DataFrame) -> DataFrame:
        return cleaning.filter_named_relations(events)

    def _kept_fields(self) -> Column:
        return F.min(struct("_version", *cleaning.ENDPOINT_FIELDS))


class NameHistory(MaintainedTable):
    """SCD Type 2 history of each account id's name, built from the post feed.

    A late-arriving event can split a stored version, and finding where that version resumes
    requires its original events. Name observations are therefore logged by day. Each batch replays
    the observations for its ids from the day of its earliest event onward, skipping earlier days.
    Versions are partitioned by end date, so history closed before that day is pruned as well.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            f"{path}/table",
            "id STRING, version_no INT, name_key STRING, valid_from TIMESTAMP, valid_to TIMESTAMP",
            ["id", "version_no"],
            layout=utc_day("valid_to"),
        )
        self._sightings = EventLog(
            spark,
            f"{path}/sightings",
            "id STRING, seen_at TIMESTAMP, event_id BIGINT, name_key STRING",
            day="seen_day",
        )

    def _update(self, df: DataFrame, batch_ids: Sequence[str]) -> None:
        valid_events = with_name_key(df).filter(
            col("seen_at").isNotNull() & nullify_unknown_id("id").isNotNull()
        )
        seen_day = utc_day("seen_at").alias("seen_day")
        observations = valid_events.select(
            "id", "seen_at", "event_id", "name_key", seen_day, "batch"
        )
        first_day_by_batch = dict(
            observations.groupBy("batch").agg(F.min("seen_day")).collect()
        )
        self._sightings.write(observations.hint("rebalance", "seen_day", "batch"))
        for batch_id in batch_ids:
            if batch_id in first_day_by_batch:
                self._replay(batch_id, first_day_by_batch[batch_id])

    def _replay(self, batch_id: str, first_day: str) -> None:
        recent_events = self._sightings.read(
            day for day in self._sightings.days() if day >= first_day
        )
        affected_ids = (
            recent_events.filter(col("batch") == batch_id).select("id").distinct()
        )
        eligible_events = recent_events.filter(
            col("batch").isin(batch_id, *self.table.deliveries())
        )
        observations = join_lookup(eligible_events, affected_ids, "id", "left_semi")

        candidate_versions = self.table.rows_for(
            affected_ids, within=col(PART) >= first_day
        )
        prior_versions = candidate_versions.filter(
            col("valid_from") < day_start(first_day)
        )
        latest_prior_versions = top_k_per_group(
            prior_versions, "id", [desc("version_no")], 1
        )
        # Adding events never reduces the version count, so the upsert leaves no stale rows.
        self.table.merge(
            build_name_versions(observations, latest_prior_versions), batch_id
        )


class ComponentLabels(MaintainedTable):
    """The component label of every account. A batch of relations can only merge components.

    Both DataFrames of ``Labels`` are stored in one table so that they are updated atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "kind STRING, name STRING, belongs_to STRING"
        self.table = VersionedTable(
            spark, path, schema, ["kind", "name"], layout=col("kind")
        )

    def stored(self) -> Labels:
        """Return the latest committed version as ``Labels``."""
        accounts = self.table.read(within=col(PART) == "account").drop("kind")
        labels = self.table.read(within=col(PART) == "component").drop("kind")
        return Labels(
            accounts.toDF("name_key", "component"),
            labels.toDF("component", "label_name"),
        )

    def store(
        self, changes: Labels, batch_id: str, deleted_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``changes`` and delete each ``name_key`` in ``deleted_keys``."""
        upserts = changes.accounts.select(
            lit("account"), "name_key", "component"
        ).union(changes.components.select(lit("component"), "component", "label_name"))
        if deleted_keys is not None:
            deleted_keys = deleted_keys.select(lit("account"), "name_key").toDF(
                *self.table.key
            )
        self.table.merge(upserts.toDF(*self.table.columns), batch_id, deleted_keys)

    def _update(self, df: DataFrame, batch_ids: Sequence[str]) -> None:
        for batch_id in batch_ids:
            links = to_links(df.filter(col("batch") == batch_id))
            with scratch_scope(self.table.spark):
                if self.table.deliveries():
                    self.store(
                        compute_label_updates(self.stored(), links, batch_id), batch_id
                    )
                else:
                    self.store(
                        Labels.of(materialize(component_labels(links))), batch_id
                    )

    def read(self) -> DataFrame:
        return self.stored().joined().select("name_key", "label_name")

    def with_sizes(self) -> DataFrame:
        """Return the labels with ``n_members``, computed on read because every merge changes it."""
        labels_with_sizes = with_group_aggregates(
            self.read(), "label_name", n_members=count("*")
        )
        return labels_with_sizes.select("name_key", "label_name", "n_members")


class StoredGraph:
    """Stored relations and their component labels, with support for deleting accounts."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{RELATION_SCHEMA}, head_key STRING, tail_key STRING"
        # All relations between two accounts share a key, since they are only ever deleted together.
        key = ["head_key", "tail_key"]
        self.relations = VersionedTable(spark, f"{path}/relations", schema, key)
        self.labels = ComponentLabels(spark, f"{path}/labels")

    def start_from(self, relations: DataFrame) -> None:
        """Load the relations that have both endpoint names, and their labels, if not yet loaded."""
        with side_work(relations.sparkSession) as run_in_background:
            if not self.relations.deliveries():
                run_in_background(
                    lambda: self.relations.merge(to_links(relations), EXPORT)
                )
            self.labels.apply(relations, EXPORT)

    def remove(self, accounts: DataFrame, batch_id: str) -> None:
        """Delete the accounts whose ``name`` is listed, and relabel the components that split."""
        with scratch_scope(accounts.sparkSession):
            deleted_keys = materialize(
                with_name_key(accounts).select("name_key").distinct()
            )
            if batch_id not in self.relations.deliveries():
                links = self.relations.read()
                endpoints = ends(links, "name_key", keep=self.relations.key)
                deleted_links = join_lookup(
                    endpoints, deleted_keys, "name_key", "left_semi"
                ).select(self.relations.key)
                self.relations.merge(
                    links.limit(0), batch_id, deleted=deleted_links.distinct()
                )
            if batch_id not in self.labels.table.deliveries():
                labels, links = self.labels.stored(), self.relations.read()
                changes = labels_after_removing(labels, links, deleted_keys, batch_id)
                self.labels.store(changes, batch_id, deleted_keys)
