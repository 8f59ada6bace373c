"""Incrementally update support counts as items are added to baskets, based on FUP (Cheung et al., 1996)."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.operators.baskets.baskets import Baskets, group_baskets, item_columns
from shoal.operators.baskets.counting import (
    candidates_from_level,
    generate_next_candidates,
)
from shoal.operators.baskets.itemsets import levels_to_itemsets, itemsets_to_level
from shoal.storage.scratch import materialize, materialize_with_metrics


def merge_basket_updates(existing_baskets: DataFrame, records: DataFrame) -> DataFrame:
    """Return the baskets that ``records`` creates or changes, with their merged ``items`` and newly ``added`` items."""
    incoming = group_baskets(records).selectExpr("basket_id", "items AS delivered")
    matched = existing_baskets.join(incoming, "basket_id", "left_semi").selectExpr(
        "basket_id", "items AS held"
    )
    return (
        incoming.join(matched, "basket_id", "left")
        .selectExpr("basket_id", "delivered", "coalesce(held, array()) AS held")
        .selectExpr(
            "basket_id",
            "sort_array(array_union(held, delivered)) AS items",
            "array_except(delivered, held) AS added",
        )
        .filter("size(added) > 0")
    )


def compute_support_deltas(
    changed_baskets: Baskets, levels: Sequence[DataFrame]
) -> DataFrame:
    """Compute the support increase (``gain``) of each candidate for the level after ``levels``.

    The gain is the number of changed baskets that contain the candidate now but did not before the update.
    """
    old_baskets = replace(
        changed_baskets,
        rows=changed_baskets.rows.withColumn("items", F.array_except("items", "added")),
    )
    candidates = generate_next_candidates(levels)
    negated_old_counts = candidates.count_in(old_baskets).withColumn(
        "support", -F.col("support")
    )
    grouped = (
        candidates.count_in(changed_baskets)
        .union(negated_old_counts)
        .groupBy(item_columns(len(levels) + 1))
    )
    return grouped.agg(F.sum("support").alias("gain")).filter("gain > 0")


def get_pair_confidences(itemsets: DataFrame) -> DataFrame:
    """Return the frequent pairs in ``itemsets`` with the rule confidence in each direction."""
    singletons = itemsets_to_level(itemsets, 1)
    return (
        itemsets_to_level(itemsets, 2)
        .join(singletons.toDF("item_1", "support_1"), "item_1")
        .join(singletons.toDF("item_2", "support_2"), "item_2")
        .selectExpr(
            "item_1",
            "item_2",
            "support",
            "support / support_1 AS forward",
            "support / support_2 AS backward",
        )
    )


def refresh_itemsets(
    old_itemsets: DataFrame,
    old_baskets: Baskets,
    changed_baskets: Baskets,
    min_support: int,
    max_size: int,
) -> DataFrame:
    """Return the itemsets that are frequent after an update, with their ``old_support`` and ``new_support``.

    ``old_itemsets`` holds the frequent itemsets of ``old_baskets``. Support deltas use only ``changed_baskets``.
    The old baskets are rescanned only for candidates whose support increased and that were not previously frequent.
    """
    levels = []
    for size in range(1, max_size + 1):
        if size == 2:
            old_baskets, changed_baskets = (
                baskets.narrowed(levels[0].select("item_1"))
                for baskets in (old_baskets, changed_baskets)
            )
        item_cols = item_columns(size)
        deltas = compute_support_deltas(changed_baskets, levels)
        merged, metrics = materialize_with_metrics(
            itemsets_to_level(old_itemsets, size).join(deltas, item_cols, "full"),
            "gains",
            unknown=F.expr("any(support IS NULL)"),
        )
        if metrics["unknown"]:
            uncounted = merged.filter("support IS NULL").drop("support")
            recounted = uncounted.join(
                candidates_from_level(uncounted, size).count_in(old_baskets),
                item_cols,
                "left",
            )
            merged = merged.filter("support IS NOT NULL").unionByName(recounted)
        level = merged.selectExpr(
            *item_cols,
            "coalesce(support, 0) AS old_support",
            "old_support + coalesce(gain, 0) AS new_support",
        )
        levels.append(
            materialize(level.filter(f"new_support >= {min_support}"), "level")
        )
    return levels_to_itemsets(levels)
