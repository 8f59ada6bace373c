"""Mix data sources to target weights using hash-based sampling.

Every document has a deterministic sampling hash (``draw``). Each source is repeated for as many full epochs as fit
in its target, and the remainder is sampled from the documents whose hash is below a threshold. The threshold comes
from a histogram of sizes by hash bucket, refining only the bucket that contains the target. Documents are never
sorted or shuffled. All budgets use the same hashes, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.llm.columns import wrap_rows_in_struct, text_or_empty, word_count
from shoal.operators.frames import create_small_df, union_all
from shoal.operators.joins import lookup_join, null_safe_join
from shoal.operators.ranking import running_total
from shoal.storage.scratch import materialize, materialize_with_metrics

MAX_EPOCHS = 4.0
DRAW_BITS = 60
BUCKET_BITS = 10

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``."""


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. The key None matches the null source; unlisted sources get weight 0."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative")

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources_df.sparkSession,
            "source string, weight double",
            weights.keys(),
            weights.values(),
        )
        return null_safe_join(sources_df, weights_df, ["source"], "left").fillna(
            0.0, ["weight"]
        )

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        sort_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
        keyed_df = sources_df.withColumns(
            {"order": sort_key, "block": F.left(sort_key, F.lit(4)), "one": F.lit(1)}
        )
        cycle_index = ((F.col("running_total") - 1) % len(cycle)).cast("int")
        weight = F.get(F.lit(list(map(float, cycle))), cycle_index).alias("weight")
        return running_total(keyed_df, "one", [], ["block"], "order").select(
            *sources_df.columns, weight
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that sets the number of copies of each document per budget. Created by ``plan_mix``."""

    sizes: DataFrame
    """One row per document: ``doc_id``, ``size``, ``draw`` and the source as ``key``."""
    quotas: DataFrame
    """One row per ``key`` and ``budget``: ``source_size``, ``target``, full ``epochs`` and ``threshold``."""
    n_sources: int
    budgets: Sequence[float]
    seed: int

    def allotments(self, budget: float) -> DataFrame:
        """Return each document's ``doc_id``, ``source``, ``size``, source size and target, and number of ``copies``."""
        allocations_df = self._with_copies(self.sizes, budget)
        return allocations_df.select(
            "doc_id", "key.source", "size", "source_size", "target", "copies"
        )

    def apply(self, docs_df: DataFrame, budget: float) -> DataFrame:
        """Resample the planned corpus, emitting each row once per copy allocated under ``budget``."""
        allocations_df = self._with_copies(
            wrap_rows_in_struct(docs_df, _source_key(), _sampling_hash(self.seed)),
            budget,
        )
        return allocations_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")

    def _with_copies(self, rows: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        joined_df = lookup_join(
            rows, self.quotas.filter(F.col("budget") == budget), self.n_sources, ["key"]
        )
        return joined_df.withColumn(
            "copies", F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        )


def plan_mix(
    docs_df: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = MAX_EPOCHS,
    size: Callable[[Column], Column] = word_count,
    seed: int = 42,
) -> MixPlan:
    """Build a sampling plan for documents with a ``source``. Each budget is a multiple of the total corpus ``size``.

    Budgets are split across sources by weight. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed to the other sources. Documents are never split, so a source deviates from its target
    by at most half a document.

    Null text has size 0, a null source is treated as a separate source, and zero-size sources are excluded. Rows
    with the same id are sampled together; rows with a null id are hashed by text. Empty input produces an empty mix.
    """
    measured_df = docs_df.select(
        "doc_id",
        size(text_or_empty()).alias("size"),
        _source_key(),
        _sampling_hash(seed),
    )
    sizes_df = materialize(measured_df, "sizes")
    totals_df = materialize(
        sizes_df.groupBy("key.source").agg(F.sum("size").alias("source_size")),
        "source-sizes",
    )
    sources_df, metrics = materialize_with_metrics(
        weighting(totals_df).withColumn(
            "cap", F.col("source_size") * float(max_epochs)
        ),
        "sources",
        n_sources=F.count("*"),
        size=F.sum("source_size"),
    )

    targets_df = union_all(
        _compute_targets(sources_df, budget, budget * (metrics["size"] or 0))
        for budget in set(budgets)
    )
    thresholds_df = _compute_sampling_thresholds(
        sizes_df, targets_df, metrics["n_sources"] * len(budgets)
    )
    quotas_df = (
        targets_df.join(thresholds_df, ["key", "budget"], "left")
        .fillna(0, ["threshold"])
        .drop("need")
    )
    return MixPlan(
        sizes_df,
        materialize(quotas_df, "quotas"),
        metrics["n_sources"],
        tuple(budgets),
        seed,
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _sampling_hash(seed: int) -> Column:
    hashed = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    return F.shiftrightunsigned(hashed, 64 - DRAW_BITS).alias("draw")


def _compute_targets(sources_df: DataFrame, budget: float, total: float) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a remainder (``need``)."""
    target = F.least("cap", F.col("weight") * _size_per_weight(sources_df, total))
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    return sources_df.select(
        _source_key(),
        F.lit(float(budget)).alias("budget"),
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * F.col("source_size")).alias("need"),
    )


def _size_per_weight(sources_df: DataFrame, total: float) -> float:
    """Return the size allocated per unit of weight after redistributing the excess from capped sources."""
    unit_size = 0.0
    while True:
        is_capped = F.col("weight") * unit_size >= F.col("cap")
        capped_size, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_unit_size := (total - capped_size) / uncapped_weight) <= unit_size
        ):
            return unit_size
        unit_size = next_unit_size


def _compute_sampling_thresholds(
    sizes_df: DataFrame, targets_df: DataFrame, n_targets: int
) -> DataFrame:
    """Find the hash ``threshold`` per source and budget that brings the sampled size closest to ``need``."""
    pending_df = targets_df.filter("need > 0").withColumns(
        {"low": F.lit(0), "high": F.lit(1 << DRAW_BITS)}
    )
    bucket_window = Window.partitionBy("key", "budget").orderBy("low")
    resolved_dfs = []
    for shift in reversed(range(0, DRAW_BITS, BUCKET_BITS)):
        ranges_df = pending_df.select("key", "budget", "need", "low", "high")
        histogram_df = (
            lookup_join(sizes_df, ranges_df, n_targets, ["key"])
            .filter("draw BETWEEN low AND high")
            .groupBy(
                "key", "budget", "need", F.shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("mass"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        remaining_size = F.col("need") - (
            F.sum("mass").over(bucket_window) - F.col("mass")
        )
        boundaries_df, metrics = materialize_with_metrics(
            histogram_df.withColumn("need", remaining_size).filter(
                "need >= 0 AND need < mass"
            ),
            "boundary-buckets",
            n_open=F.count_if(F.col("low") < F.col("high")),
        )
        resolved_dfs.append(boundaries_df.filter("low = high"))
        pending_df = boundaries_df.filter("low < high")
        if not metrics["n_open"]:
            break
    return union_all(resolved_dfs).selectExpr(
        "key", "budget", "low + if(2 * need >= mass, 1, 0) AS threshold"
    )
