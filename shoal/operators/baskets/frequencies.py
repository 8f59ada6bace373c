"""Item frequencies, computed exactly or estimated from mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.numbers import estimate_distinct_count, distinct_sketch
from shoal.operators.baskets.baskets import Baskets
from shoal.operators.baskets.itemsets import SupportRule
from shoal.operators.baskets.rules import compute_record_priors
from shoal.operators.ranking import top_n_per_group
from shoal.session import run_concurrently

ALL_PERIODS = "all"


def item_frequencies(records: DataFrame, support: SupportRule) -> DataFrame:
    """Compute each item's basket and record counts, its share of each total, and an ``is_frequent`` flag."""
    baskets, priors = run_concurrently(
        records.sparkSession,
        lambda: Baskets.from_records(records),
        lambda: compute_record_priors(records),
    )
    supports = (
        baskets.rows.selectExpr("explode(items) AS item")
        .groupBy("item")
        .agg(F.count("*").alias("support"))
    )
    return supports.join(priors, "item").selectExpr(
        "item",
        "support",
        "prior_count AS n_records",
        "prior_count / prior_total AS record_share",
        f"try_divide(support, {baskets.count}) AS basket_share",
        f"support >= {support.threshold(baskets.count)} AS is_frequent",
    )


def sketch_supports(records: DataFrame) -> DataFrame:
    """Compute the exact ``n_records`` and an HLL ``sketch`` of distinct baskets per ``item`` and ``period``."""
    return records.groupBy("item", "period").agg(
        F.count("*").alias("n_records"), distinct_sketch("basket_id").alias("sketch")
    )


def estimate_supports(sketches: DataFrame) -> DataFrame:
    """Estimate each item's ``support`` per period and across all periods using only the sketches."""
    overall = sketches.groupBy("item", F.lit(ALL_PERIODS).alias("period")).agg(
        F.sum("n_records").alias("n_records"), F.hll_union_agg("sketch").alias("sketch")
    )
    support = estimate_distinct_count(F.col("sketch")).alias("support")
    return sketches.unionByName(overall).select("item", "period", "n_records", support)


def most_common_text(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return the most common non-null ``text_col`` value per key, breaking ties by ascending code-point order."""
    counts = df.filter(F.col(text_col).isNotNull()).groupBy(key_col, text_col).count()
    return top_n_per_group(counts, [key_col], [F.desc("count"), text_col], 1).select(
        key_col, text_col
    )
