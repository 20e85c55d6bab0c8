"""A versioned Parquet table that applies each batch of upserts and deletes atomically."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from repostnet.operators.skew import join_lookup
from repostnet.scratch import remove_owned_folder
from repostnet.sources import files
from repostnet.sources.sinks import save

# Compaction runs once the base version has more than this many change sets on top of it.
MAX_CHANGE_SETS = 16
# The partition column, which holds the value of a table's ``layout`` expression.
PART = "part"


class Commit(NamedTuple):
    """A commit, as encoded in its marker file name. Covers versions ``since`` to ``version``."""

    version: int
    since: int
    delivery: str

    @property
    def marker(self) -> str:
        return f"{self.version:09d}.{self.since}.{quote(self.delivery, safe='')}"

    @classmethod
    def from_marker(cls, marker: str) -> "Commit":
        version, since, batch_id = marker.split(".", 2)
        return cls(int(version), int(since), unquote(batch_id))


class VersionedTable:
    """A merge-on-read table with a non-null ``key``, stored as a base snapshot plus change sets.

    Each version is an immutable directory, committed by an empty marker file in ``commits``.
    Readers see only committed versions, so a failure at any point leaves the last one readable,
    and an update writes only the rows it changes. Only a single writer is supported.

    Changes are upserted by key, unless ``fold`` supplies a per-key aggregation, which may use the
    ``_version`` column. ``layout`` is an optional string expression to partition by; filters on
    ``PART`` then prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold: Callable[[GroupedData], DataFrame] | None = None,
        layout: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._fold, self._layout = fold, layout
        self._stored_schema = (
            f"{schema}, _version BIGINT, _deleted BOOLEAN, {PART} STRING"
        )
        self._seen: list[Commit] = []
        self._own_folders: set[str] = set()

    def deliveries(self) -> set[str]:
        """Return the ids of the batches that have been applied."""
        return {commit.delivery for commit in self._commits()}

    def read(self, within: Column | None = None) -> DataFrame:
        """Read the latest committed snapshot. It stays valid until the table is compacted twice."""
        return (
            self._folded(self._live(), within)
            .filter("NOT _deleted")
            .select(self.columns)
        )

    def rows_for(self, keys: DataFrame, within: Column | None = None) -> DataFrame:
        """Return the current rows that match ``keys``, which holds some or all of the key columns.

        If an update moved a row outside the partition filter ``within``, its stale version is
        returned.
        """
        stored_df = self._scan(self._live(), within)
        matched_df = join_lookup(stored_df, keys.distinct(), keys.columns, "left_semi")
        return self._one_per_key(matched_df).filter("NOT _deleted").select(self.columns)

    def merge(
        self, updates_df: DataFrame, batch_id: str, deleted: DataFrame | None = None
    ) -> None:
        """Upsert rows and delete the keys in ``deleted`` in one commit, with no table scan."""
        version = len(self._commits())
        changes_df = updates_df.select(*self.columns, lit(False).alias("_deleted"))
        if self._fold:
            changes_df = self._one_per_key(
                changes_df.withColumn("_version", lit(version))
            )
        if deleted is not None and version:
            tombstones_df = deleted.select(*self.key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._publish(changes_df, version, batch_id)
        if len(self._live()) > 1 + MAX_CHANGE_SETS:
            self._compact(batch_id)

    def obsolete_folders(self) -> list[str]:
        """List directories the current version no longer needs, for a retention job to remove."""
        live_commits = self._live()
        paths = (
            self._folder(commit.version)
            for commit in self._commits()
            if commit not in live_commits
        )
        existing_names = set(files.list_names(self.spark, f"{self.path}/versions"))
        return [path for path in paths if path.rpartition("/")[2] in existing_names]

    def _compact(self, batch_id: str) -> None:
        """Merge the newest versions into one, using size-tiered compaction.

        An older version is included only once the newer ones together reach its size, so each row
        is rewritten a logarithmic number of times. Directories that this writer created and that
        an earlier compaction made obsolete are deleted.
        """
        for version_dir in self._own_folders.intersection(self.obsolete_folders()):
            remove_owned_folder(self.spark, version_dir)
            self._own_folders.remove(version_dir)
        commits = self._live()
        sizes = [
            files.describe(self.spark, self._folder(commit.version))[0][1]
            for commit in commits
        ]
        candidates = (
            i for i in range(len(commits) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        start_index = next(candidates, len(commits) - 2)
        merged_df = self._folded(commits[start_index:])
        compacted_df = merged_df if start_index else merged_df.filter("NOT _deleted")
        self._publish(compacted_df, commits[start_index].since, batch_id)

    def _commits(self) -> list[Commit]:
        """Return all commits in order. Commits are immutable, so only new ones are fetched."""
        while True:
            cached_commits = self._seen
            pattern = f"{len(cached_commits):09d}.*" if cached_commits else "*"
            markers = files.list_names(self.spark, f"{self.path}/commits", pattern)
            if not markers:
                return cached_commits
            self._seen = cached_commits + [
                Commit.from_marker(marker) for marker in markers
            ]

    def _live(self) -> list[Commit]:
        commits, live_commits = self._commits(), []
        end = len(commits)
        while end:
            live_commits.insert(0, commits[end - 1])
            end = live_commits[0].since
        return live_commits

    def _folder(self, version: int) -> str:
        return f"{self.path}/versions/{version:09d}"

    def _scan(
        self, commits: Sequence[Commit], within: Column | None = None
    ) -> DataFrame:
        """Read the stored rows. The null partition, which may hold tombstones, is never pruned."""
        reader = self.spark.read.schema(self._stored_schema)
        version_dirs = [self._folder(commit.version) for commit in commits]
        if self._layout is None or not version_dirs:
            return reader.parquet(*version_dirs)
        stored_df = reduce(DataFrame.unionByName, map(reader.parquet, version_dirs))
        return (
            stored_df
            if within is None
            else stored_df.filter(within | col(PART).isNull())
        )

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        if self._fold:
            aggregated_df = self._fold(df.groupBy(self.key))
            return aggregated_df.select(*self.columns, lit(False).alias("_deleted"))
        row_num = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_version"))
        )
        return (
            df.withColumn("_age", row_num)
            .filter("_age = 1")
            .select(*self.columns, "_deleted")
        )

    def _folded(
        self, commits: Sequence[Commit], within: Column | None = None
    ) -> DataFrame:
        """Merge consecutive versions by key, retaining tombstones."""
        base_df = self._scan(commits[:1], within).select(*self.columns, "_deleted")
        if len(commits) < 2:
            return base_df
        if self._fold:
            return self._one_per_key(self._scan(commits, within))
        changes_df = self._scan(commits[1:], within)
        return self._one_per_key(changes_df).unionByName(
            base_df.join(changes_df, self.key, "left_anti")
        )

    def _publish(self, df: DataFrame, since: int, batch_id: str) -> None:
        version = len(self._commits())
        version_dir = self._folder(version)
        versioned_df = df.withColumn("_version", lit(version).cast("bigint"))
        if self._layout is None:
            save(versioned_df, version_dir)
        else:
            save(
                versioned_df.withColumn(PART, self._layout),
                version_dir,
                partitionBy=PART,
            )
        self._own_folders.add(version_dir)
        files.touch(
            self.spark, f"{self.path}/commits/{Commit(version, since, batch_id).marker}"
        )
