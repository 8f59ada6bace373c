"""Group records into baskets of distinct items and enumerate their subsets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.operators import joins
from shoal.session import get_shuffle_partitions
from shoal.storage.scratch import materialize_with_metrics

# A basket with more items than this has too many subsets for one task.
WIDE_BASKET = 256


def item_columns(size: int) -> list[str]:
    """Return the column names for an itemset of ``size`` items, stored in ascending order."""
    return [f"item_{position}" for position in range(1, size + 1)]


def group_baskets(records: DataFrame) -> DataFrame:
    """Group records by ``basket_id`` into sorted, distinct ``items`` and an ``n_records`` count.

    Items are deduplicated before the shuffle, so basket size is bounded by the item vocabulary.
    """
    return records.groupBy("basket_id").agg(
        F.sort_array(F.collect_set("item")).alias("items"),
        F.count("*").alias("n_records"),
    )


@dataclass(frozen=True)
class Baskets:
    """A DataFrame of ``basket_id`` and sorted, distinct ``items``.

    The number of baskets (``count``) and the maximum basket size (``widest``) are used to plan mining.
    """

    rows: DataFrame
    count: int
    widest: int

    @classmethod
    def from_records(cls, records: DataFrame) -> "Baskets":
        """Group rows of ``basket_id`` and ``item`` into baskets and materialize them."""
        return cls.store(group_baskets(records).drop("n_records"))

    @classmethod
    def store(cls, rows: DataFrame) -> "Baskets":
        """Materialize the baskets, since mining scans them once per level."""
        materialized, metrics = materialize_with_metrics(
            rows, "baskets", count=F.count("*"), widest=F.max(F.size("items"))
        )
        return cls(materialized, metrics["count"], metrics["widest"] or 0)

    @classmethod
    def measure(cls, materialized: DataFrame) -> "Baskets":
        """Wrap already materialized baskets and compute their statistics."""
        count, max_width = materialized.agg(
            F.count("*"), F.max(F.size("items"))
        ).first()
        return cls(materialized, count, max_width or 0)

    @property
    def has_wide(self) -> bool:
        """Whether any basket is too wide for one task."""
        return self.widest > WIDE_BASKET

    def by_width(self) -> tuple[DataFrame, DataFrame]:
        """Split the baskets into narrow and wide DataFrames at the ``WIDE_BASKET`` threshold."""
        is_wide = F.size("items") > WIDE_BASKET
        return self.rows.filter(~is_wide), self.rows.filter(is_wide)

    def narrowed(self, vocabulary: DataFrame) -> "Baskets":
        """Prune wide baskets to the items in ``vocabulary``, a single-column DataFrame."""
        if not self.has_wide:
            return self
        narrow, wide = self.by_width()
        # A change log may contain several versions of a basket, which must not be merged.
        fingerprint = F.xxhash64("items").alias("fingerprint")
        matched_items = (
            wide.select("basket_id", fingerprint, F.explode("items").alias("item"))
            .join(vocabulary.toDF("item"), "item", "left_semi")
            .groupBy("basket_id", "fingerprint")
            .agg(F.sort_array(F.collect_set("item")).alias("items"))
        )
        pruned = Baskets.store(
            wide.select("*", fingerprint)
            .drop("items")
            .join(matched_items, ["basket_id", "fingerprint"])
        )
        rows = narrow.unionByName(pruned.rows.drop("fingerprint"))
        return replace(self, rows=rows, widest=max(pruned.widest, WIDE_BASKET))

    @cached_property
    def hot_items(self) -> DataFrame | None:
        """The items that occur in too many baskets for one task (hot keys), if any."""
        if self.count <= joins.HOT_ROWS:
            return None
        return joins.hot_keys(self.rows.selectExpr("explode(items) AS item"), "item")

    def subsets(self, filters: Sequence[DataFrame | None]) -> DataFrame:
        """Enumerate each basket's subsets of size ``len(filters)``, replacing ``items`` with ``item_1``, ``item_2``, ...

        Subsets are extended one item at a time and semi-joined to that step's filter, a DataFrame with some of the
        item columns generated so far. Pruned subsets are never extended.
        """
        rows = self._first_items().drop("items")
        for position, allowed in enumerate(filters, start=1):
            if position > 1:
                rows = _explode_next_item(rows, position)
            if position == len(filters):
                rows = rows.drop("_rest", "_at")
            if allowed is not None:
                rows = joins.salted_join(
                    rows, allowed, allowed.columns, self.hot_items, "left_semi"
                )
        return rows

    def _first_items(self) -> DataFrame:
        """Explode baskets into one row per first item, salting wide baskets to spread them across partitions."""
        if not self.has_wide:
            return _explode_next_item(self.rows.selectExpr("*", "items AS _rest"), 1)
        narrow, wide = (df.selectExpr("*", "items AS _rest") for df in self.by_width())
        n_partitions = get_shuffle_partitions(wide.sparkSession)
        salted = wide.selectExpr(
            "*", f"explode(sequence(0, {n_partitions - 1})) AS _hand"
        )
        exploded = _explode_next_item(
            salted.repartition(n_partitions, "basket_id", "_hand"), 1
        )
        return _explode_next_item(narrow, 1).unionByName(
            exploded.filter(f"pmod(_at, {n_partitions}) = _hand").drop("_hand")
        )


def _explode_next_item(rows: DataFrame, position: int) -> DataFrame:
    exploded = rows.drop("_at").selectExpr(
        "*", f"posexplode(_rest) AS (_at, item_{position})"
    )
    return exploded.withColumn("_rest", F.expr("slice(_rest, _at + 2, size(_rest))"))
