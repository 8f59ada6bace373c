"""Mine the conditions CSV and report the most frequent itemsets and the strongest association rules."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.baskets.itemsets import SupportRule, get_top_itemsets
from shoal.operators.baskets.rules import (
    LIFT_FROM_CONFIDENCE,
    MIN_SCALED_LIFT,
    mine_rules,
    filter_strong_rules,
)
from shoal.session import run_concurrently
from shoal.sources.conditions import to_basket_records, read_conditions
from shoal.storage.files import check_paths
from shoal.storage.reports import (
    rank_rule_lines,
    write_itemset_report,
    write_rule_report,
)
from shoal.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

TOP_N = 10
MIN_SUPPORT = 1000


@dataclass(frozen=True)
class MiningRun:
    """The source tables for the itemset and rule reports, and the number of rejected input lines."""

    itemsets: DataFrame
    top_itemsets: DataFrame
    rules: DataFrame
    n_rejected_lines: int


def mine_conditions(
    spark: SparkSession,
    input_path: str,
    itemsets_path: str,
    rules_path: str,
    top_n: int = TOP_N,
    support: SupportRule = SupportRule.fixed(MIN_SUPPORT),
    min_scaled_lift: float = MIN_SCALED_LIFT,
) -> MiningRun:
    """Report the most frequent itemsets of one to three patient conditions, and the strong association rules.

    Header lines are dropped at any position. Lines without a patient or an integer code are rejected.
    """
    check_paths(spark, [input_path], [itemsets_path, rules_path])
    parsed, metrics = materialize_with_metrics(
        read_conditions(spark, input_path).select("patient", "code"),
        "diagnoses",
        n_rejected=F.expr("count_if(code IS NULL)"),
    )
    if n_rejected := metrics["n_rejected"]:
        log.warning("Rejected %d malformed lines of %s", n_rejected, input_path)

    itemsets, all_rules = mine_rules(to_basket_records(parsed), support)
    top_itemsets = get_top_itemsets(itemsets, top_n)
    rules = filter_strong_rules(all_rules, min_scaled_lift)
    run_concurrently(
        spark,
        lambda: write_itemset_report(top_itemsets, itemsets_path, top_n),
        lambda: write_rule_report(rules, rules_path),
    )
    return MiningRun(itemsets, top_itemsets, rules, n_rejected)


def report_rules(
    records: DataFrame,
    path: str,
    support: SupportRule,
    min_scaled_lift: float = MIN_SCALED_LIFT,
) -> DataFrame:
    """Write the association rule report for basket records and return its ranked lines.

    Metrics are derived from one another (e.g. lift from confidence), so they match earlier reports to the last digit.
    """
    check_paths(records.sparkSession, outputs=[path])
    rules = filter_strong_rules(
        mine_rules(records, support, lift=LIFT_FROM_CONFIDENCE).rules, min_scaled_lift
    )
    _, lines = run_concurrently(
        records.sparkSession,
        lambda: write_rule_report(rules, path),
        lambda: rank_rule_lines(rules),
    )
    return lines
