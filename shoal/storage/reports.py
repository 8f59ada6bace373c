"""Text reports for frequent itemsets and association rules."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.text import join_array
from shoal.operators.frames import create_small_df
from shoal.operators.ranking import rank_all

# Format strings for section headings, itemsets and rules.
ITEMSET_HEADING = "Top {top_n} frequent items K={k}:"
RULE_HEADING = "Association rules for K={k}:"
SET_FORMAT = "(%s)"
ONE_ITEM_ANTECEDENT_FORMAT = "(%s,)"
ITEM_SEPARATOR = ", "
RULE_ARROW = "->"


def format_itemset_line() -> Column:
    """Format an itemset and its support, e.g. ``(4, 17)<TAB>250``. A single item has no parentheses."""
    items = join_array("items", ITEM_SEPARATOR)
    itemset_text = F.when(F.col("k") == 1, items).otherwise(
        F.format_string(SET_FORMAT, items)
    )
    return F.concat_ws("\t", itemset_text, "support")


def format_rule_name() -> Column:
    """Format a rule, e.g. ``(4,)->9`` or ``(4, 17)->9``."""
    pattern = F.when(F.col("k") == 2, ONE_ITEM_ANTECEDENT_FORMAT).otherwise(SET_FORMAT)
    return F.concat_ws(
        RULE_ARROW,
        F.printf(pattern, join_array("antecedent", ITEM_SEPARATOR)),
        "consequent",
    )


def format_rule_line() -> Column:
    """Format a rule and its scaled lift, lift, confidence and interest as a tab-separated line.

    Numbers use Python's shortest round-trip representation; Java's formatting may emit more digits.
    """

    @F.arrow_udf("string")
    def format_metrics(metrics: pa.Array) -> pa.Array:
        return pa.array(
            ["\t".join(map(repr, row)) for row in metrics.to_pylist()], pa.string()
        )

    return F.concat_ws(
        "\t",
        format_rule_name(),
        format_metrics(F.array("scaled_lift", "lift", "confidence", "interest")),
    )


def rank_rule_lines(rules: DataFrame) -> DataFrame:
    """Return each ``rule`` with its report ``line`` and its one-based ``rank`` among rules of the same size ``k``."""
    return rank_all(rules, "k", _rule_order()).select(
        "k", "rank", format_rule_name().alias("rule"), format_rule_line().alias("line")
    )


def write_itemset_report(
    ranked_itemsets: DataFrame, path: str, top_n: int, max_size: int = 3
) -> None:
    """Write ranked itemsets with one section per itemset size."""
    headings = {
        k: ITEMSET_HEADING.format(top_n=top_n, k=k) for k in range(1, max_size + 1)
    }
    _write_sections(
        ranked_itemsets, format_itemset_line(), [F.col("rank")], headings, path
    )


def write_rule_report(rules: DataFrame, path: str, max_size: int = 3) -> None:
    """Write rules with one section per rule size, sorted by descending scaled lift."""
    headings = {k: RULE_HEADING.format(k=k) for k in range(2, max_size + 1)}
    _write_sections(rules, format_rule_line(), _rule_order(), headings, path)


def _rule_order() -> list[Column]:
    return [F.desc("scaled_lift"), F.col("antecedent"), F.col("consequent")]


def _write_sections(
    df: DataFrame,
    line: Column,
    order_by: list[Column],
    headings: dict[int, str],
    path: str,
) -> None:
    """Write one section (heading and lines) per ``k``, separated by blank lines, across part files in name order."""
    heading_lines = [
        heading if index == 0 else f"\n{heading}"
        for index, heading in enumerate(headings.values())
    ]
    headings_df = create_small_df(
        df.sparkSession, "k int, line string", list(headings), heading_lines
    )
    body_df = df.withColumns({"line": line, "is_body": F.lit(True)})
    report_df = headings_df.unionByName(body_df, allowMissingColumns=True)
    report_df.orderBy("k", F.asc_nulls_first("is_body"), *order_by).select(
        "line"
    ).write.text(path)
