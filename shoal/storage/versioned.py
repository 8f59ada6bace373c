"""A versioned Parquet table that supports overwrites, appends and upserts alongside concurrent reads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoal.operators.frames import create_empty_df
from shoal.operators.joins import null_safe_join, split_by_bloom_filter
from shoal.operators.ranking import get_latest_records
from shoal.storage.commits import Commit, CommitLog

SNAPSHOT = "snapshot"
CHANGES = "changes"
# A keyed table is compacted once the change sets since its snapshot reach both this count and half of all versions.
# Compaction therefore gets less frequent as the table grows, keeping its amortized cost per change constant.
COMPACT_AFTER = 16


class VersionedTable:
    """A merge-on-read table stored as a snapshot plus change sets, so write cost scales with the change size.

    With ``keys``, a change replaces all earlier rows with the same key, using null-safe equality.
    Without keys, changes are appended. Writing a ``version`` that the table has already reached is a no-op,
    which makes replaying a streaming batch idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ):
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self._log = CommitLog(spark, path)

    @property
    def version(self) -> int:
        """The latest version, or -1 before the first write."""
        return max((commit.number for commit in self._log.finished()), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        snapshot, change_sets = self._live_commits(version)
        if not self.keys or not change_sets:
            return self._scan(snapshot + change_sets, self.schema)
        changes_df = self._scan(
            change_sets, f"{self.schema}, _removed boolean, _version bigint"
        )
        candidates_df, unmatched_df = split_by_bloom_filter(
            self._scan(snapshot, self.schema), changes_df, self.keys
        )
        unchanged_df = unmatched_df.unionByName(
            null_safe_join(candidates_df, changes_df, self.keys, "left_anti")
        )
        if len(change_sets) > 1:
            changes_df = get_latest_records(changes_df, self.keys, ["_version"])
        return unchanged_df.unionByName(
            changes_df.filter(~F.col("_removed")).select(self.columns)
        )

    def changes(self, after: int) -> DataFrame:
        """Return all rows appended, upserted or deleted in versions later than ``after``."""
        change_sets = [
            commit
            for commit in self._log.finished()
            if commit.kind == CHANGES and commit.number > after
        ]
        return self._scan(change_sets, self.schema)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        if (commit_version := self._next_number(version)) is not None:
            self._write(rows.select(self.columns), commit_version, SNAPSHOT)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to a table without keys."""
        if self.keys:
            raise ValueError("A keyed table takes upserts, not appends")
        if (commit_version := self._next_number(version)) is not None:
            self._write(rows.select(self.columns), commit_version, CHANGES)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        remove_if: Column | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``remove_if`` delete their key instead."""
        if not self.keys:
            raise ValueError("Only a keyed table takes upserts")
        if (commit_version := self._next_number(version)) is None:
            return
        is_removed = F.lit(False) if remove_if is None else remove_if
        metadata_columns = [
            is_removed.alias("_removed"),
            F.lit(commit_version).cast("bigint").alias("_version"),
        ]
        self._write(
            rows.select(*self.columns, *metadata_columns), commit_version, CHANGES
        )
        if len(self._live_commits(commit_version)[1]) >= max(
            COMPACT_AFTER, commit_version / 2
        ):
            self._write(self.read(), commit_version, SNAPSHOT)

    def _next_number(self, version: int | None) -> int | None:
        latest = self.version
        if version is None:
            return latest + 1
        return version if version > latest else None

    def _write(self, rows: DataFrame, commit_version: int, kind: str) -> None:
        with self._log.commit(commit_version, kind) as commit_dir:
            rows.write.parquet(commit_dir)

    def _live_commits(self, version: int | None) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot as of ``version``, if any, and the change sets that follow it."""
        commits = [
            commit
            for commit in self._log.finished()
            if version is None or commit.number <= version
        ]
        snapshot = [commit for commit in commits if commit.kind == SNAPSHOT][-1:]
        snapshot_version = snapshot[0].number if snapshot else -1
        return snapshot, [
            commit for commit in commits if commit.number > snapshot_version
        ]

    def _scan(self, commits: list[Commit], schema: str) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(commit.folder for commit in commits)
        )


class RunningTotals(VersionedTable):
    """Per-key counts accumulated across batches. Each version is a full snapshot, so key cardinality should be low."""

    def __init__(
        self, spark: SparkSession, path: str, key_schema: str, counters: Sequence[str]
    ):
        super().__init__(
            spark,
            path,
            ", ".join([key_schema, *(f"{name} bigint" for name in counters)]),
        )
        self.counters = list(counters)

    def add(self, increments: DataFrame, version: int | None = None) -> None:
        """Add ``increments`` to the totals. The rows must have the table's columns and may contain duplicate keys."""
        grouped = (
            self.read()
            .unionByName(increments)
            .groupBy(self.columns[: -len(self.counters)])
        )
        self.replace(
            grouped.agg(*(F.sum(name).alias(name) for name in self.counters)), version
        )
