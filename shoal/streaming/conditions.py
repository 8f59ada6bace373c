"""Streaming jobs that maintain condition records, code frequencies and frequent pairs."""

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoal.functions.numbers import utc_day
from shoal.operators.baskets.baskets import WIDE_BASKET
from shoal.operators.baskets.incremental import get_pair_confidences
from shoal.operators.baskets.itemsets import RULE_SUPPORT, SupportRule
from shoal.session import run_concurrently
from shoal.sources.conditions import HEADER, to_basket_records, parse_condition_lines
from shoal.sources.lines import OK, filter_accepted
from shoal.sources.tables import LINE_RECENCY_SCHEMA, QUARANTINED_LINES_SCHEMA, SCHEMAS
from shoal.storage.commits import pin_settings
from shoal.storage.scratch import materialize, materialize_with_metrics
from shoal.storage.versioned import RunningTotals, VersionedTable
from shoal.streaming.base import StreamingJob

# Gives about 1,200 baskets per shard for ten million patients.
BASKET_SHARDS = 8192


class ConditionIngestStream(StreamingJob):
    """Loads deduplicated CSV lines into ``records`` or ``quarantine`` and maintains ``daily_counts``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.records = VersionedTable(
            spark, f"{path}/records", f"{LINE_RECENCY_SCHEMA}, {SCHEMAS['conditions']}"
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", QUARANTINED_LINES_SCHEMA
        )
        self.daily_counts = RunningTotals(
            spark,
            f"{path}/daily_counts",
            "sent_day date",
            ["n_valid", "n_headers", "n_rejected"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate the stream on ``line_id``, keeping the first occurrence."""
        return stream_df.dropDuplicates(["line_id"])

    def process(self, batch_df: DataFrame, version: int) -> None:
        """Append the new lines and count them by the UTC day on which they were sent."""
        parsed_df = materialize(parse_condition_lines(batch_df), "batch")
        status = F.col("status")
        is_rejected = ~status.isin(OK, HEADER)
        counts_df = parsed_df.groupBy(utc_day("sent_at").alias("sent_day")).agg(
            F.count_if(status == OK).alias("n_valid"),
            F.count_if(status == HEADER).alias("n_headers"),
            F.count_if(is_rejected).alias("n_rejected"),
        )
        run_concurrently(
            self.spark,
            lambda: self.records.append(filter_accepted(parsed_df), version),
            lambda: self.quarantine.append(parsed_df.where(is_rejected), version),
            lambda: self.daily_counts.add(counts_df, version),
        )


class ConditionFrequencyStream(StreamingJob):
    """Maintains the distinct patient count and the record count per code in ``frequencies``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.frequencies = RunningTotals(
            spark, f"{path}/frequencies", "code bigint", ["support", "n_records"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit an ``n_records`` increment per record and a ``support`` increment per distinct (patient, code)."""
        records_df = to_basket_records(stream_df)
        support_df = records_df.dropDuplicates().selectExpr(
            "item AS code", "1 AS support", "0 AS n_records"
        )
        return support_df.union(records_df.selectExpr("item", "0", "1"))

    def process(self, batch_df: DataFrame, version: int) -> None:
        """Add the batch's counts to the running totals."""
        increments_df = (
            batch_df.groupBy("code")
            .sum("support", "n_records")
            .toDF(*self.frequencies.columns)
        )
        self.frequencies.add(materialize(increments_df, "batch"), version)


class FrequentPairStream(StreamingJob):
    """Incrementally maintains the frequent code ``pairs`` and their confidence in both directions.

    Any pair may become frequent later, so the state counts every pair seen. The support threshold never decreases,
    so each batch only needs to check itemsets that were already frequent or whose support has just increased.

    Transferring a state entry to Python costs far more than updating a basket, so baskets are hashed into ``n_shards``
    entries. A batch loads each affected shard in full: increase ``n_shards`` for far more patients or tiny batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        support: SupportRule = RULE_SUPPORT,
        n_shards: int = BASKET_SHARDS,
    ):
        super().__init__(spark, path)
        pin_settings(spark, path, n_shards=n_shards)
        self.support = support
        self.n_shards = n_shards
        self.supports = VersionedTable(
            spark, f"{path}/supports", "items array<bigint>, support bigint"
        )
        self.pairs = VersionedTable(
            spark,
            f"{path}/pairs",
            "code_a bigint, code_b bigint, support bigint, confidence_ab double, confidence_ba double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit ``support`` updates for itemsets of up to two ``items``. The empty itemset counts the patients."""
        shard = F.pmod(F.xxhash64("basket_id"), F.lit(self.n_shards))
        by_shard = (
            to_basket_records(stream_df).withColumn("shard", shard).groupBy("shard")
        )
        schemas = "basket_id string, items array<bigint>, n_held int", "baskets string"
        updates_df = by_shard.applyInPandasWithState(
            _update_basket_state, *schemas, "append", GroupStateTimeout.NoTimeout
        )
        # Pair each new item with every earlier index. Index -1 yields NULL, producing the singleton and empty itemsets.
        return (
            updates_df.selectExpr(
                "items", "n_held", "xxhash64(basket_id, n_held) AS hand"
            )
            .repartition("hand")
            .selectExpr(
                "items",
                "explode(sequence(if(n_held = 0, -1, n_held), size(items) - 1)) AS place",
            )
            .selectExpr(
                "items",
                "place",
                "explode(sequence(-1, greatest(place - 1, -1))) AS earlier",
            )
            .selectExpr("get(items, place) AS item", "get(items, earlier) AS other")
            .selectExpr(
                "least(item, other) AS low",
                "if(other IS NULL, NULL, greatest(item, other)) AS high",
            )
            .groupBy("low", "high")
            .agg(F.count("*").alias("support"))
            .selectExpr("array_compact(array(low, high)) AS items", "support")
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        """Overwrite ``supports`` with the currently frequent itemsets and publish the frequent pairs."""
        supports_df = (
            batch_df.union(self.supports.read())
            .groupBy("items")
            .agg(F.max("support").alias("support"))
        )
        supports_df, metrics = materialize_with_metrics(
            supports_df, "batch", n_patients=F.max("support")
        )
        is_frequent = F.col("support") >= self.support.threshold(
            metrics["n_patients"] or 0
        )
        run_concurrently(
            self.spark,
            lambda: self.supports.replace(
                supports_df.where(is_frequent | (F.size("items") == 0)), version
            ),
            lambda: self.pairs.replace(
                get_pair_confidences(supports_df.where(is_frequent)).toDF(
                    *self.pairs.columns
                ),
                version,
            ),
        )


def _update_basket_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge incoming items into one shard's state and yield the baskets that changed.

    ``items`` is in arrival order, and its first ``n_held`` entries are already accounted for. A basket with many new
    items is split across several rows.
    """
    incoming_by_basket = defaultdict(set)
    for pdf in arrivals:
        for basket_id, item in zip(pdf["basket_id"].tolist(), pdf["item"].tolist()):
            incoming_by_basket[basket_id].add(item)
    baskets = json.loads(state.get[0]) if state.exists else {}
    updates = []
    for basket_id, incoming_items in incoming_by_basket.items():
        existing_items = baskets.get(basket_id, [])
        items = baskets[basket_id] = existing_items + sorted(
            incoming_items.difference(existing_items)
        )
        for start in range(len(existing_items), len(items), WIDE_BASKET):
            updates.append((basket_id, items[: start + WIDE_BASKET], start))
    if updates:
        state.update((json.dumps(baskets, separators=(",", ":")),))
        yield pd.DataFrame(updates, columns=["basket_id", "items", "n_held"])
