"""Generate, score, apply and evaluate association rules with a single consequent."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.kernels import suggest_top_n_items, buffer_batches
from shoal.functions.numbers import min_max_scale
from shoal.operators.baskets.baskets import Baskets, item_columns
from shoal.operators.baskets.counting import ListedCandidates, build_prefix_filters
from shoal.operators.baskets.itemsets import (
    SupportRule,
    itemsets_to_level,
    count_itemsets,
    frequent_itemsets,
)
from shoal.operators.frames import collect_if_small, union_all
from shoal.operators.joins import salted_join
from shoal.operators.ranking import top_n_per_group
from shoal.session import run_concurrently
from shoal.storage.scratch import materialize

MIN_SCALED_LIFT = 0.2
# These lift formulas differ only in floating-point rounding. With one division, equal lifts produce equal doubles;
# with three, the result is exactly the reported confidence divided by the reported prior.
LIFT_IN_ONE_STEP = (
    "(double(support) * prior_total) / (double(antecedent_support) * prior_count)"
)
LIFT_FROM_CONFIDENCE = "confidence / prior"
# Maximum number of rules to send to each task, at about 14 bytes per rule.
MAX_LISTED_RULES = 2_000_000


class MiningResult(NamedTuple):
    """An itemset table and all of its association rules with their metrics."""

    itemsets: DataFrame
    rules: DataFrame


def mine_rules(
    records: DataFrame,
    support: SupportRule,
    max_size: int = 3,
    lift: str = LIFT_IN_ONE_STEP,
) -> MiningResult:
    """Mine itemsets and rules from rows of ``basket_id`` and ``item``, using each item's record share as its prior."""
    itemsets, priors = run_concurrently(
        records.sparkSession,
        lambda: frequent_itemsets(Baskets.from_records(records), support, max_size),
        lambda: compute_record_priors(records),
    )
    return MiningResult(
        itemsets, with_lift(generate_association_rules(itemsets), priors, lift)
    )


def generate_association_rules(itemsets: DataFrame) -> DataFrame:
    """Generate one rule per item in each itemset of two or more items, with the other items as the ``antecedent``.

    ``k`` and ``support`` describe the full itemset. ``confidence`` is ``support`` divided by ``antecedent_support``.
    """
    antecedents = itemsets.selectExpr(
        "items AS antecedent", "support AS antecedent_support"
    )
    return (
        itemsets.filter("k > 1")
        .selectExpr("k", "support", "items", "explode(items) AS consequent")
        .selectExpr(
            "array_remove(items, consequent) AS antecedent",
            "consequent",
            "k",
            "support",
        )
        .join(antecedents, "antecedent")
        .selectExpr("*", "support / antecedent_support AS confidence")
    )


def compute_record_priors(records: DataFrame) -> DataFrame:
    """Compute each item's share of all records, including duplicates, as ``prior_count`` / ``prior_total``."""
    counts = materialize(
        records.groupBy("item").agg(F.count("*").alias("prior_count")), "priors"
    )
    return counts.withColumn("prior_total", counts.agg(F.sum("prior_count")).scalar())


def compute_basket_priors(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Compute each frequent item's share of all baskets, the prior used in the standard definition of lift."""
    return itemsets_to_level(itemsets, 1).selectExpr(
        "item_1 AS item", "support AS prior_count", f"{n_baskets}L AS prior_total"
    )


def with_lift(
    rules: DataFrame, priors: DataFrame, lift: str = LIFT_IN_ONE_STEP
) -> DataFrame:
    """Add the consequent's ``prior`` and the ``interest``, ``lift`` and ``scaled_lift`` metrics.

    Interest is confidence minus prior, and lift is confidence divided by prior. Scaled lift is min-max scaled to
    [0, 1] within each rule size.
    """
    scored = rules.join(
        priors.withColumnRenamed("item", "consequent"), "consequent"
    ).selectExpr(
        *rules.columns,
        "prior_count / prior_total AS prior",
        "confidence - prior AS interest",
        f"{lift} AS lift",
    )
    scored = materialize(scored, "rules")
    # One row per rule size, so the broadcast is bounded.
    lift_ranges = F.broadcast(
        scored.groupBy("k").agg(F.min("lift").alias("low"), F.max("lift").alias("high"))
    )
    scaled_lift = min_max_scale(F.col("lift"), F.col("low"), F.col("high"))
    return scored.join(lift_ranges, "k").select(
        *scored.columns, scaled_lift.alias("scaled_lift")
    )


def filter_strong_rules(
    rules: DataFrame, min_scaled_lift: float = MIN_SCALED_LIFT
) -> DataFrame:
    """Return the rules whose scaled lift is at least ``min_scaled_lift``."""
    return rules.filter(F.col("scaled_lift") >= min_scaled_lift)


def suggest_items(
    baskets: Baskets,
    rules: DataFrame,
    n: int,
    max_antecedent: int = 2,
    n_rules: int | None = None,
) -> DataFrame:
    """Recommend the top ``n`` items not already in each basket, ranked by the highest confidence of a matching rule.

    Pass the rule count as ``n_rules`` if it is known. Small rule sets are then sent to every task and baskets are
    scored map-side, without a shuffle. Otherwise a join produces one row per matching rule and basket.
    """
    if n < 1:
        raise ValueError(f"A ranking keeps at least one row, not {n}")
    if (
        n_rules
        and n_rules <= MAX_LISTED_RULES
        and (local_rules := _ListedRules.if_small(rules, max_antecedent))
    ):
        return local_rules.suggest(baskets, n)
    return _suggest_by_join(baskets, rules, n, max_antecedent)


@dataclass(frozen=True)
class _ListedRules:
    """In-memory rules in rank order, as rows of indices into a sorted ``vocabulary``: consequent, then antecedent."""

    vocabulary: np.ndarray
    sets: np.ndarray
    confidences: np.ndarray

    @classmethod
    def if_small(cls, rules: DataFrame, max_antecedent: int) -> "_ListedRules | None":
        """Collect rules to the driver, or return None if the rule set is empty, too large or has non-bigint items."""
        if dict(rules.dtypes)["consequent"] != "bigint":
            return None
        # Pad short antecedents by repeating their first item.
        item_exprs = [
            f"coalesce(get(antecedent, {index}), antecedent[0]) AS _{index}"
            for index in range(max_antecedent)
        ]
        eligible = rules.filter(F.size("antecedent").between(1, max_antecedent))
        collected = collect_if_small(
            eligible.selectExpr("double(confidence)", "consequent", *item_exprs),
            MAX_LISTED_RULES,
        )
        if not collected:
            return None
        ranked = collected.sort_by(
            [("confidence", "descending"), ("consequent", "ascending")]
        )
        confidences, *columns = (column.to_numpy() for column in ranked.columns)
        encoded = ListedCandidates.if_small(np.column_stack(columns))
        return encoded and cls(encoded.vocabulary, encoded.sets, confidences)

    def suggest(self, baskets: Baskets, n: int) -> DataFrame:
        """Recommend up to ``n`` items per basket by matching the rules in rank order against bitmaps of each batch."""
        vocabulary = self.vocabulary
        itemsets = self.sets
        confidences = self.confidences
        dtypes = {
            "basket_id": dict(baskets.rows.dtypes)["basket_id"],
            "item": "bigint",
            "confidence": "double",
        }

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            basket_idx, rule_idx, ranks = suggest_top_n_items(
                batch["items"], vocabulary, itemsets, n
            )
            columns = [
                batch["basket_id"].take(basket_idx),
                vocabulary[itemsets[rule_idx, 0]],
                confidences[rule_idx],
            ]
            return pa.record_batch(
                [*columns, ranks.astype(np.int32)], names=[*dtypes, "rank"]
            )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return buffer_batches(map(score_batch, batches))

        schema = ", ".join([*map(" ".join, dtypes.items()), "rank int"])
        return baskets.rows.select("basket_id", "items").mapInArrow(
            score_partition, schema
        )


def _suggest_by_join(
    baskets: Baskets, rules: DataFrame, n: int, max_antecedent: int
) -> DataFrame:
    """Recommend items by joining basket subsets to rule antecedents.

    Subsets carry only the basket ID into the join. An anti join then removes items already in the basket.
    """
    pruned = baskets.narrowed(rules.selectExpr("explode(antecedent)"))
    matches_by_size = []
    for size in range(1, max_antecedent + 1):
        level = itemsets_to_level(
            rules.select("antecedent", "consequent", "confidence"), size, "antecedent"
        )
        subsets = pruned.subsets(
            [
                *(
                    prefix.distinct()
                    for prefix in build_prefix_filters(level, size - 1)
                ),
                None,
            ]
        )
        matches = salted_join(subsets, level, item_columns(size), pruned.hot_items)
        matches_by_size.append(
            matches.selectExpr("basket_id", "consequent AS item", "confidence")
        )
    scored = (
        union_all(matches_by_size)
        .groupBy("basket_id", "item")
        .agg(F.max("confidence").alias("confidence"))
    )
    existing = baskets.rows.selectExpr("basket_id", "explode(items) AS item")
    return top_n_per_group(
        scored.join(existing, existing.columns, "left_anti"),
        ["basket_id"],
        [F.desc("confidence"), "item"],
        n,
    )


def evaluate_on_holdout(
    itemsets: DataFrame, holdout: Baskets, max_size: int = 3
) -> DataFrame:
    """Evaluate the rules generated from ``itemsets`` on holdout baskets.

    ``n_applicable`` counts baskets containing the antecedent, and ``n_confirmed`` counts those that also contain the
    consequent. ``new_confidence`` is ``n_confirmed`` / ``n_applicable``, or null if the rule never applies.
    """
    counts = materialize(
        count_itemsets(holdout, itemsets, max_size).drop("k"), "holdout"
    )
    return (
        generate_association_rules(itemsets)
        .selectExpr("*", "sort_array(array_append(antecedent, consequent)) AS items")
        .join(counts.toDF("antecedent", "n_applicable"), "antecedent", "left")
        .join(counts.toDF("items", "n_confirmed"), "items", "left")
        .fillna(0, ["n_applicable", "n_confirmed"])
        .selectExpr(
            "* EXCEPT (items)",
            "try_divide(n_confirmed, n_applicable) AS new_confidence",
        )
    )
