"""Analyses of patient conditions, based on the ``conditions`` and ``condition_lines`` tables."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import join_array
from shoal.jobs.condition_store import ConditionStore, SupportStore
from shoal.jobs.ingest import ingest_conditions
from shoal.jobs.mine_conditions import report_rules
from shoal.operators.baskets.baskets import Baskets, group_baskets
from shoal.operators.baskets.frequencies import (
    estimate_supports,
    item_frequencies,
    most_common_text,
    sketch_supports,
)
from shoal.operators.baskets.itemsets import (
    PATTERN_SUPPORT,
    RULE_SUPPORT,
    itemsets_to_level,
    filter_closed_itemsets,
    estimate_itemsets,
    frequent_itemsets,
    get_top_itemsets,
)
from shoal.operators.baskets.rules import (
    generate_association_rules,
    compute_basket_priors,
    evaluate_on_holdout,
    mine_rules,
    filter_strong_rules,
    suggest_items,
    with_lift,
)
from shoal.operators.ranking import top_n_per_group
from shoal.session import run_concurrently
from shoal.sources.conditions import (
    RECORD_COLUMNS,
    to_basket_records,
    filter_valid_diagnoses,
    parse_condition_lines,
)
from shoal.sources.tables import read_table
from shoal.storage.reports import format_itemset_line, write_itemset_report
from shoal.storage.scratch import (
    materialize,
    save_with_count,
    save_table,
    new_scratch_path,
)


def _read_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_basket_records(read_table(spark, data_dir, "conditions"))


def _read_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_basket_records(
        parse_condition_lines(read_table(spark, data_dir, "condition_lines"))
    )


def _read_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.from_records(_read_stored_records(spark, data_dir))


def _format_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(join_array("items").alias("itemset"), "*").drop("items")


def _format_rules(rules: DataFrame, *metric_cols: str) -> DataFrame:
    return rules.select(
        join_array("antecedent").alias("antecedent"), "consequent", "k", *metric_cols
    )


def _format_scored_rules(rules: DataFrame) -> DataFrame:
    return _format_rules(
        rules, "support", "confidence", "prior", "interest", "lift", "scaled_lift"
    )


def condition_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the incoming CSV lines and return the status and parsed fields of each non-header line."""
    output = output or new_scratch_path(spark, "conditions")
    lines = read_table(spark, data_dir, "condition_lines")
    ingested = ingest_conditions(lines, f"{output}/records", f"{output}/quarantine")
    return ingested.all_rows().select("line_id", "status", *RECORD_COLUMNS)


def condition_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new diagnoses and corrected end dates, and return the resulting condition records."""
    store = ConditionStore(spark, output or new_scratch_path(spark, "conditions"))
    store.records.load(
        filter_valid_diagnoses(read_table(spark, data_dir, "conditions"))
    )
    store.deliver(read_table(spark, data_dir, "condition_lines"))
    return store.records.read().select(
        "patient", "encounter", "code", "start_date", "stop_date", "origin"
    )


def patient_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each patient's distinct codes and record count."""
    baskets = group_baskets(_read_stored_records(spark, data_dir)).toDF(
        "patient", "codes", "n_records"
    )
    return save_table(baskets, output or new_scratch_path(spark, "baskets"))


def condition_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each condition's patient and record counts, its share of each total, and whether it is frequent."""
    frequencies = item_frequencies(_read_stored_records(spark, data_dir), RULE_SUPPORT)
    return frequencies.withColumnsRenamed(
        {"item": "code", "basket_share": "patient_share"}
    )


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of conditions that enough patients have together."""
    itemsets = frequent_itemsets(
        _read_baskets(spark, data_dir), RULE_SUPPORT, max_size=2
    )
    return itemsets_to_level(itemsets, 2).toDF("code_a", "code_b", "support")


def frequent_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all condition triples that meet the minimum support."""
    itemsets = frequent_itemsets(
        _read_baskets(spark, data_dir), RULE_SUPPORT, max_size=3
    )
    return itemsets_to_level(itemsets, 3).toDF("code_a", "code_b", "code_c", "support")


def top_itemsets_report(
    spark: SparkSession, data_dir: str, top_n: int = 10, output: str | None = None
) -> DataFrame:
    """Write a report of the most frequent single conditions, pairs and triples, and return its lines."""
    ranked = get_top_itemsets(
        frequent_itemsets(_read_baskets(spark, data_dir), RULE_SUPPORT), top_n
    )
    write_itemset_report(
        ranked, output or new_scratch_path(spark, "itemset-report"), top_n
    )
    return ranked.select("k", "rank", "support", format_itemset_line().alias("line"))


def frequent_itemsets_any_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of any size, with a minimum support of 1% of patients."""
    return _format_itemsets(
        frequent_itemsets(
            _read_baskets(spark, data_dir), PATTERN_SUPPORT, max_size=None
        )
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets (no superset has the same support), flagging the maximal ones."""
    itemsets = frequent_itemsets(
        _read_baskets(spark, data_dir), PATTERN_SUPPORT, max_size=None
    )
    return _format_itemsets(filter_closed_itemsets(itemsets))


def itemset_support_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the current support counts, merge in the incoming records, and flag newly frequent itemsets."""
    baskets = _read_baskets(spark, data_dir)
    store = SupportStore(
        spark,
        output or new_scratch_path(spark, "supports"),
        RULE_SUPPORT.threshold(baskets.count),
    )
    store.load(baskets)
    refreshed = store.deliver(_read_delivered_records(spark, data_dir))
    return _format_itemsets(refreshed).withColumn(
        "newly_frequent", F.col("old_support") < store.min_support
    )


def sampled_frequent_itemsets(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Estimate the itemsets with at least 2% support from a random 20% sample of patients."""
    records = _read_stored_records(spark, data_dir)
    return _format_itemsets(
        estimate_itemsets(
            records, Fraction(1, 5), min_share=Fraction(2, 100), seed=seed
        )
    )


def condition_support_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save distinct-patient sketches per condition and year, and estimate yearly and overall support from them."""
    records = filter_valid_diagnoses(
        read_table(spark, data_dir, "conditions")
    ).selectExpr(
        "patient AS basket_id",
        "code AS item",
        "coalesce(string(year(start_date)), 'unknown') AS period",
    )
    sketches = save_table(
        sketch_supports(records), output or new_scratch_path(spark, "sketches")
    )
    return estimate_supports(sketches).withColumnRenamed("item", "code")


def association_rules_unfiltered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all association rules with their metrics, so that any threshold can be applied later."""
    rules = mine_rules(_read_stored_records(spark, data_dir), RULE_SUPPORT).rules
    return save_table(
        _format_scored_rules(rules), output or new_scratch_path(spark, "rules")
    )


def association_rules_report(
    spark: SparkSession,
    data_dir: str,
    min_scaled_lift: float = 0.0,
    output: str | None = None,
) -> DataFrame:
    """Write a text report of the rules that meet ``min_scaled_lift`` (all by default) and return its lines."""
    path = output or new_scratch_path(spark, "rule-report")
    return report_rules(
        _read_stored_records(spark, data_dir), path, RULE_SUPPORT, min_scaled_lift
    )


def association_rules_patient_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strong rules by standard lift, counting patients so repeat diagnoses do not inflate the prior."""
    baskets = _read_baskets(spark, data_dir)
    itemsets = frequent_itemsets(baskets, RULE_SUPPORT)
    rules = with_lift(
        generate_association_rules(itemsets),
        compute_basket_priors(itemsets, baskets.count),
    )
    return _format_scored_rules(filter_strong_rules(rules))


def described_rules(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequently co-occurring conditions for each condition, with their descriptions."""
    diagnoses = filter_valid_diagnoses(read_table(spark, data_dir, "conditions"))
    itemsets, descriptions = run_concurrently(
        spark,
        lambda: frequent_itemsets(
            _read_baskets(spark, data_dir), RULE_SUPPORT, max_size=2
        ),
        lambda: materialize(
            most_common_text(diagnoses, "code", "description"), "names"
        ),
    )
    top_rules = top_n_per_group(
        generate_association_rules(itemsets),
        ["antecedent"],
        [F.desc("support"), "consequent"],
        top_n,
    )
    return (
        top_rules.withColumn("antecedent", F.get("antecedent", 0))
        .join(descriptions.toDF("antecedent", "antecedent_text"), "antecedent", "left")
        .join(descriptions.toDF("consequent", "consequent_text"), "consequent", "left")
        .select(
            "antecedent",
            "rank",
            "consequent",
            "antecedent_text",
            "consequent_text",
            "confidence",
        )
    )


def rule_based_suggestions(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = 0.5,
    top_n: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Save the rules that meet ``min_confidence`` and suggest each patient's most likely unrecorded conditions."""
    baskets = _read_baskets(spark, data_dir)
    rules = generate_association_rules(frequent_itemsets(baskets, RULE_SUPPORT))
    confident_rules = rules.filter(F.col("confidence") >= min_confidence)
    saved_rules, n_rules = save_with_count(
        confident_rules, output or new_scratch_path(spark, "rules")
    )
    suggestions = suggest_items(baskets, saved_rules, top_n, n_rules=n_rules)
    return suggestions.selectExpr(
        "basket_id AS patient", "rank", "item AS code", "confidence"
    )


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules mined from stored patients on a holdout set of new patients from the incoming records."""
    stored_baskets = _read_baskets(spark, data_dir)
    incoming_baskets = group_baskets(_read_delivered_records(spark, data_dir))
    itemsets, holdout_baskets = run_concurrently(
        spark,
        lambda: frequent_itemsets(stored_baskets, RULE_SUPPORT),
        lambda: Baskets.store(
            incoming_baskets.join(stored_baskets.rows, "basket_id", "left_anti")
        ),
    )
    evaluated_rules = evaluate_on_holdout(itemsets, holdout_baskets)
    return _format_rules(
        evaluated_rules, "confidence", "n_applicable", "n_confirmed", "new_confidence"
    )
