"""Level-wise frequent itemset mining with Apriori (Agrawal and Srikant, 1994).

Each level scans the baskets once and counts only the candidates that can still be frequent.

An *itemset table* has the columns ``k``, ``items`` and ``support``. A *level* stores itemsets of one size in the
columns ``item_1``, ``item_2``, ..., which are cheaper to use as join and grouping keys.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.numbers import hashed_uniform
from shoal.operators.baskets.baskets import Baskets, item_columns
from shoal.operators.baskets.counting import (
    candidates_from_level,
    generate_next_candidates,
)
from shoal.operators.frames import union_all
from shoal.operators.ranking import top_n_per_group
from shoal.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# The widest baskets skip subset enumeration. Each is represented by one bit in a 64-bit mask per item.
MAX_OVERSIZED_BASKETS = 64


@dataclass(frozen=True)
class SupportRule:
    """A minimum support threshold: a fraction of the basket count, rounded up and clamped to the given bounds."""

    share: Fraction
    at_least: int = 1
    at_most: int | None = None

    @classmethod
    def fixed(cls, min_support: int) -> "SupportRule":
        """Create an absolute threshold that is independent of the basket count."""
        return cls(Fraction(0), min_support)

    def threshold(self, n_baskets: int) -> int:
        """Return the minimum support count for an itemset to be frequent."""
        min_support = max(ceil(self.share * n_baskets), self.at_least)
        return min_support if self.at_most is None else min(min_support, self.at_most)


# RULE_SUPPORT is for itemsets of up to three items. The stricter PATTERN_SUPPORT keeps results small at any size.
RULE_SUPPORT = SupportRule(Fraction(1, 1000), at_least=3, at_most=1000)
PATTERN_SUPPORT = SupportRule(Fraction(1, 100), at_least=5)


def frequent_itemsets(
    baskets: Baskets, support: SupportRule, max_size: int | None = 3
) -> DataFrame:
    """Mine all frequent itemsets of up to ``max_size`` items (``None`` for no limit) into an itemset table."""
    min_support = support.threshold(baskets.count)
    levels, oversized_masks = [], None
    while max_size is None or len(levels) < max_size:
        size = len(levels) + 1
        if size == 2:
            baskets, oversized_masks = _split_oversized_baskets(
                baskets.narrowed(levels[0].select("item_1")), min_support
            )
        counts = generate_next_candidates(levels).count_in(baskets)
        if oversized_masks is not None:
            counts = _add_oversized_support(counts, oversized_masks, size, min_support)
        level, metrics = materialize_with_metrics(
            counts.filter(f"support >= {min_support}"), "level", n=F.count("*")
        )
        log.info(
            "Found %d frequent sets of size %d at support %d",
            metrics["n"],
            size,
            min_support,
        )
        levels.append(level)
        # A frequent itemset of the next size requires size + 1 frequent subsets of this size.
        if metrics["n"] <= size:
            log.info("No set of more than %d items is frequent", size)
            break
    return levels_to_itemsets(levels)


def count_itemsets(baskets: Baskets, itemsets: DataFrame, max_size: int) -> DataFrame:
    """Count the support of the given itemsets in ``baskets``, omitting those that never occur."""
    baskets = baskets.narrowed(itemsets.select(F.explode("items")))
    sizes = range(1, max_size + 1)
    return levels_to_itemsets(
        [
            candidates_from_level(itemsets_to_level(itemsets, size), size).count_in(
                baskets
            )
            for size in sizes
        ]
    )


def itemsets_to_level(
    itemsets: DataFrame, size: int, column: str = "items"
) -> DataFrame:
    """Select rows whose array ``column`` has ``size`` items and expand it into one column per item."""
    item_exprs = [
        f"get({column}, {index}) AS {name}"
        for index, name in enumerate(item_columns(size))
    ]
    return (
        itemsets.filter(f"size({column}) = {size}")
        .selectExpr(*item_exprs, "*")
        .drop(column, "k")
    )


def levels_to_itemsets(levels: Sequence[DataFrame]) -> DataFrame:
    """Union the levels for sizes 1, 2, ... into one DataFrame with ``k``, ``items`` and their remaining columns."""
    return union_all(
        level.selectExpr(
            f"{size} AS k", f"array({', '.join(item_columns(size))}) AS items", "*"
        ).drop(*item_columns(size))
        for size, level in enumerate(levels, start=1)
    )


def get_top_itemsets(itemsets: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` itemsets of each size by support, with their ``rank``. Ties sort by ascending ``items``."""
    return top_n_per_group(itemsets, ["k"], [F.desc("support"), "items"], n)


def filter_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return closed itemsets (no superset with equal support) with an ``is_maximal`` flag (no frequent superset).

    ``itemsets`` must contain the frequent itemsets of all sizes. Both checks only need the immediate supersets.
    """
    supersets = (
        itemsets.selectExpr("explode(items) AS item", "items", "support")
        .groupBy(F.expr("array_remove(items, item) AS items"))
        .agg(F.max("support").alias("superset_support"))
    )
    return (
        itemsets.join(supersets, "items", "left")
        .filter("superset_support IS DISTINCT FROM support")
        .selectExpr("k", "items", "support", "superset_support IS NULL AS is_maximal")
    )


def estimate_itemsets(
    records: DataFrame,
    sample_rate: Fraction,
    min_share: Fraction,
    seed: int,
    max_size: int = 3,
) -> DataFrame:
    """Mine a sample of whole baskets for itemsets whose support ``estimate`` reaches ``min_share`` of all baskets."""
    n_baskets = records.select("basket_id").distinct().count()
    sample = records.filter(
        hashed_uniform("basket_id", seed, "basket sample") < float(sample_rate)
    )
    sample_min_support = SupportRule(min_share * sample_rate).threshold(n_baskets)
    itemsets = frequent_itemsets(
        Baskets.from_records(sample), SupportRule.fixed(sample_min_support), max_size
    )
    estimate = F.round(F.col("support") * float(1 / sample_rate)).cast("bigint")
    return itemsets.select("k", "items", estimate.alias("estimate"))


def _split_oversized_baskets(
    baskets: Baskets, min_support: int
) -> tuple[Baskets, DataFrame | None]:
    """Remove the widest baskets and return the rest, plus a per-item bitmask of the removed baskets containing it.

    Fewer than ``min_support`` baskets are removed, so every frequent itemset still occurs in a remaining basket.
    """
    if not baskets.has_wide or min_support < 2:
        return baskets, None
    widths = baskets.by_width()[1].selectExpr("basket_id", "size(items) AS width")
    widest = widths.orderBy(F.desc("width"), "basket_id").take(
        min(MAX_OVERSIZED_BASKETS, min_support - 1)
    )
    oversized_ids = [row.basket_id for row in widest]
    is_oversized = F.col("basket_id").isin(oversized_ids)
    masks = (
        baskets.rows.filter(is_oversized)
        .select(
            F.array_position(F.lit(oversized_ids), F.col("basket_id")).alias("number"),
            "items",
        )
        .selectExpr("explode(items) AS item", "shiftleft(1L, int(number) - 1) AS bit")
        .groupBy("item")
        .agg(F.bit_or("bit").alias("mask"))
    )
    return replace(baskets, rows=baskets.rows.filter(~is_oversized)), materialize(
        masks, "giants"
    )


def _add_oversized_support(
    counts: DataFrame, masks: DataFrame, size: int, min_support: int
) -> DataFrame:
    """Increase each itemset's support by the number of oversized baskets that contain all of its items."""
    item_cols = item_columns(size)
    counts = counts.filter(f"support >= {min_support - MAX_OVERSIZED_BASKETS}")
    for item_col in item_cols:
        counts = counts.join(masks.toDF(item_col, f"{item_col}_mask"), item_col, "left")
    combined_mask = " & ".join(f"{item_col}_mask" for item_col in item_cols)
    return counts.selectExpr(
        *item_cols, f"support + coalesce(bit_count({combined_mask}), 0) AS support"
    )
