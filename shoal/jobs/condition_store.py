"""Incrementally updated stores for condition records, baskets and itemset support counts."""

from pyspark.sql import DataFrame, SparkSession

from shoal.operators.baskets.baskets import Baskets
from shoal.operators.baskets.incremental import merge_basket_updates, refresh_itemsets
from shoal.operators.baskets.itemsets import SupportRule, frequent_itemsets
from shoal.sources.conditions import parse_condition_lines, drop_headers
from shoal.sources.tables import LINE_RECENCY_SCHEMA, QUARANTINED_LINES_SCHEMA, SCHEMAS
from shoal.storage.commits import pin_settings
from shoal.storage.upsert import UpsertTable
from shoal.storage.versioned import VersionedTable


class ConditionStore:
    """Manages the ``records`` and ``quarantine`` tables under one base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.records = UpsertTable(
            spark,
            f"{path}/records",
            SCHEMAS["conditions"],
            ["patient", "encounter", "code"],
            LINE_RECENCY_SCHEMA,
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", QUARANTINED_LINES_SCHEMA, ["line_id"]
        )

    def deliver(self, lines: DataFrame) -> None:
        """Upsert new and corrected records and quarantine invalid lines. Headers are dropped."""
        self.records.merge_or_quarantine(
            parse_condition_lines(drop_headers(lines)), self.quarantine
        )


class BasketTable(VersionedTable):
    """Versioned baskets whose items are never removed. Each change lists its new items in ``added``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "basket_id string, items array<bigint>, added array<bigint>",
            ["basket_id"],
        )

    def add(self, records: DataFrame, version: int | None = None) -> None:
        """Add each record's item to its basket, ignoring items that are already present."""
        self.upsert(merge_basket_updates(self.read(), records), version)


class SupportStore:
    """Manages the ``baskets`` and ``supports`` (frequent itemsets) tables under one base path, at a fixed threshold.

    ``supports`` is committed with its source ``baskets`` version, so a refresh counts each change exactly once.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_support: int, max_size: int = 3
    ):
        pin_settings(spark, path, min_support=min_support, max_size=max_size)
        self.min_support = min_support
        self.max_size = max_size
        self.baskets = BasketTable(spark, f"{path}/baskets")
        self.supports = VersionedTable(
            spark, f"{path}/supports", "k int, items array<bigint>, support bigint"
        )

    def load(self, baskets: Baskets) -> None:
        """Initialize the store from ``baskets``. Does nothing if it is already initialized."""
        self.baskets.replace(
            baskets.rows.selectExpr("*", "cast(NULL AS array<bigint>) AS added"),
            version=0,
        )
        if self.supports.version < 0:
            self.supports.replace(
                frequent_itemsets(
                    baskets, SupportRule.fixed(self.min_support), self.max_size
                )
            )

    def deliver(self, records: DataFrame) -> DataFrame:
        """Merge records into both tables.

        Returns the frequent itemsets with their ``new_support`` and the ``old_support`` from the initial load, so
        replaying a batch returns the same rows.
        """
        self.baskets.add(records)
        processed_version = self.supports.version
        refreshed = self._refreshed_from(processed_version)
        self.supports.replace(
            refreshed.withColumnRenamed("new_support", "support"), self.baskets.version
        )
        return self._refreshed_from(0) if processed_version else refreshed

    def _refreshed_from(self, version: int) -> DataFrame:
        snapshot, updates = map(
            Baskets.measure,
            (self.baskets.read(version), self.baskets.changes(after=version)),
        )
        return refresh_itemsets(
            self.supports.read(version),
            snapshot,
            updates,
            self.min_support,
            self.max_size,
        )
