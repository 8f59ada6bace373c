"""Upserts into a keyed table that keep the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoal.operators.joins import null_safe_join, split_by_bloom_filter
from shoal.operators.ranking import get_latest_records
from shoal.session import run_concurrently
from shoal.sources.lines import filter_accepted, filter_rejected
from shoal.storage.scratch import materialize
from shoal.storage.versioned import VersionedTable


class UpsertTable(VersionedTable):
    """A keyed table that tracks the recency and origin of each row.

    ``recency_schema`` declares the columns that order incoming records. They are stored with each row, so a late or
    duplicate record never overwrites a newer one. The ``origin`` column gives a row's status relative to the initial
    load: 'stored' (unchanged), 'updated' or 'inserted'.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        recency_schema: str,
    ):
        super().__init__(
            spark, path, f"{schema}, {recency_schema}, origin string", keys
        )
        self._recency = StructType.fromDDL(recency_schema)

    def load(self, initial_df: DataFrame) -> None:
        """Initialize the table from ``initial_df``, unless it is already initialized."""
        null_recency_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in self._recency
        }
        self.replace(
            initial_df.withColumns({**null_recency_columns, "origin": F.lit("stored")}),
            version=0,
        )

    def newest_of(self, incoming_df: DataFrame) -> DataFrame:
        """Return the latest record for each key in ``incoming_df``."""
        columns = [name for name in self.columns if name != "origin"]
        return get_latest_records(
            incoming_df.select(columns), self.keys, self._recency.names
        )

    def merge(self, incoming_df: DataFrame, version: int | None = None) -> None:
        """Upsert the latest incoming record for each key if it is newer than any existing row with that key."""
        recency = F.struct(*self._recency.names)
        latest_df = materialize(self.newest_of(incoming_df), "winners")
        existing_df = self.read().select(
            *self.keys,
            recency.alias("held_stamp"),
            F.col("origin").alias("held_origin"),
        )
        # Shuffle only the existing rows that may match an incoming key, and deduplicate them before the join.
        candidates_df = split_by_bloom_filter(existing_df, latest_df, self.keys)[
            0
        ].distinct()
        # Rows from the initial load have null recency fields, which sort before any value.
        is_newer = F.col("held_stamp").isNull() | (recency > F.col("held_stamp"))
        upserts_df = null_safe_join(latest_df, candidates_df, self.keys, "left").filter(
            is_newer
        )
        origin = F.when(F.col("held_origin") != "inserted", "updated").otherwise(
            "inserted"
        )
        self.upsert(upserts_df.withColumn("origin", origin), version)

    def merge_or_quarantine(
        self,
        parsed_df: DataFrame,
        quarantine: VersionedTable,
        version: int | None = None,
    ) -> None:
        """Merge the accepted rows of a parsed batch and upsert the deduplicated rejected rows into ``quarantine``."""
        run_concurrently(
            self.spark,
            lambda: self.merge(filter_accepted(parsed_df), version),
            lambda: quarantine.upsert(
                filter_rejected(parsed_df).select(quarantine.columns).distinct(),
                version,
            ),
        )
