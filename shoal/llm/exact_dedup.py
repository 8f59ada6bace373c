"""Skew-resistant exact deduplication, for corpora where a single text may account for much of the data.

Duplicates are aggregated in three stages: within each input partition, per digest and salt, and finally across the
salts of a digest. Every stage groups by both content and digest, so hash collisions never merge different texts.
Only hot digests are salted. The rest are complete after the second stage, so their text is shuffled once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.llm.columns import wrap_rows_in_struct, lower_ascii, text_or_empty
from shoal.operators.joins import hot_keys, lookup_join
from shoal.operators.ranking import top_n_per_group
from shoal.storage.scratch import materialize, materialize_with_metrics

BYTES_PER_SALT = 1 << 20
_BYTES_PER_ID = 16

TextFunction = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction = lower_ascii,
    digest: TextFunction = F.xxhash64,
    bytes_per_salt: int = BYTES_PER_SALT,
) -> DataFrame:
    """Group documents by normalized text and mark the largest ``doc_id`` in each group as canonical.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the
    normalized text. A digest whose rows total more than ``bytes_per_salt`` is salted across several tasks.

    Null text is treated as empty, and long texts are compared in full. Duplicate rows each count, and are all ``kept``
    if their id is canonical. Null ids rank below all others. Empty input returns no rows.
    """
    rows = docs.select("doc_id", normalize(text_or_empty()).alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    hot_digests = hot_keys(
        rows, "digest", F.octet_length("content") + _BYTES_PER_ID, bytes_per_salt
    )
    groups = materialize(_aggregate_by_salt(rows, hot_digests), "salted-groups")
    if hot_digests is not None:
        groups = groups.filter("salt IS NULL").unionByName(
            _merge_salted_groups(groups.filter("salt IS NOT NULL"))
        )

    members = groups.select(F.inline("members"), "keep_id", "group_size", "text_sha256")
    return members.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: TextFunction = lower_ascii
) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, even if several rows share the canonical id.

    Rows with a unique id are filtered by id alone, which avoids hashing or sorting their text again.
    """
    groups = find_exact_duplicates(docs, normalize)
    key = F.struct("doc_id").alias("key")
    id_stats = groups.groupBy(key).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    flagged_ids, metrics = materialize_with_metrics(
        id_stats.filter("n_rows > 1 OR NOT kept"),
        "lost-or-shared-ids",
        n_ids=F.count("*"),
        n_shared=F.count_if("kept"),
    )
    rows = wrap_rows_in_struct(docs, key)
    unique_docs = lookup_join(
        rows, flagged_ids.select("key"), metrics["n_ids"], ["key"], "left_anti"
    ).select("row.*")
    if not metrics["n_shared"]:
        return unique_docs

    def filter_to_shared_ids(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            flagged_ids.filter("kept").select("key"),
            metrics["n_shared"],
            ["key"],
            "left_semi",
        )

    canonical_keys = filter_to_shared_ids(
        groups.filter("kept").select(key, "doc_id", "text_sha256")
    )
    return unique_docs.union(
        _select_canonical_rows(
            filter_to_shared_ids(rows).select("row.*"), canonical_keys, normalize
        )
    )


def _select_canonical_rows(
    docs: DataFrame, canonical_keys: DataFrame, normalize: TextFunction
) -> DataFrame:
    """Select one row per canonical (``doc_id``, ``text_sha256``) key, breaking ties by lowest row hash."""
    canonical_keys = canonical_keys.select(
        F.struct("doc_id", "text_sha256").alias("key")
    )
    text_sha256 = F.sha2(normalize(text_or_empty()), 256).alias("text_sha256")
    rows = wrap_rows_in_struct(docs, F.struct("doc_id", text_sha256).alias("key"))
    deduplicated = top_n_per_group(
        rows, ["key"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return deduplicated.join(canonical_keys.distinct(), "key", "left_semi").select(
        "row.*"
    )


def _aggregate_by_salt(rows: DataFrame, hot_digests: DataFrame | None) -> DataFrame:
    """Aggregate to one row per text and salt. ``salt`` and ``content`` are null for groups that need no merging.

    Duplicates within a partition share a salt, so partial aggregation shuffles their text only once.
    """
    rows = rows.withColumn("partition", F.spark_partition_id())
    rows = (
        rows.withColumn("_parts", F.lit(None).cast("int"))
        if hot_digests is None
        else rows.join(hot_digests, "digest", "left")
    )
    groups = rows.groupBy(
        "digest", (F.col("partition") % F.col("_parts")).alias("salt"), "content"
    ).agg(
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.collect_list(F.struct("doc_id")).alias("members"),
    )
    return groups.withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "content": F.when(F.col("salt").isNotNull(), F.col("content")),
        }
    )


def _merge_salted_groups(groups: DataFrame) -> DataFrame:
    """Recompute ``keep_id`` and ``group_size`` across all salts of a text. Member lists are not merged."""
    join_keys = ["digest", "salt", "content"]
    window = Window.partitionBy("digest", "content")
    totals = groups.select(
        *join_keys,
        F.max("keep_id").over(window).alias("keep_id"),
        F.sum("group_size").over(window).alias("group_size")
    )
    return groups.drop("keep_id", "group_size").join(totals, join_keys)
