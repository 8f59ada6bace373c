"""Skew-aware joins that distribute hot keys across tasks.

Only narrow tables with known row counts are broadcast explicitly. Everything else is left to Spark, which broadcasts
a side if its size is under the session's threshold; these functions keep shuffle joins balanced.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.session import get_shuffle_partitions
from shoal.storage.scratch import materialize_with_metrics

# Row limit for broadcasting a narrow table (a few short columns).
MAX_BROADCAST_ROWS = 1_000_000
# Keys with more rows than this are salted across several tasks.
HOT_ROWS = 50_000
# Target number of rows on each side of a tile in a many-to-many join.
TILE_SIDE = 1000
PAIRS_PER_TASK = 20_000_000


def hot_keys(
    rows: DataFrame, key: str, weight: Column | None = None, limit: int | None = None
) -> DataFrame | None:
    """Return ``key`` values with more than ``limit`` rows and their salt counts (``_parts``), or None if none exist.

    Each row counts ``weight`` times. The result is small enough to broadcast and carries a broadcast hint.
    """
    limit = limit or HOT_ROWS
    key_loads = rows.groupBy(key).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("_load")
    )
    skewed_keys, _ = _broadcast_loads(key_loads.filter(F.col("_load") > limit))
    # Use several salts per task to smooth out the imbalance when two hash to the same partition.
    n_salts = 4 * F.least(
        F.ceil(F.col("_load") / limit), F.lit(get_shuffle_partitions(rows.sparkSession))
    )
    return (
        None
        if skewed_keys is None
        else skewed_keys.select(key, n_salts.cast("int").alias("_parts"))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    skewed_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the first join column's ``skewed_keys`` (see ``hot_keys``).

    ``lookup`` should have few rows per hot key, as those are replicated for every salt. The salt is a hash of the
    row, so partitioning is deterministic across task retries.
    """
    if skewed_keys is None:
        return rows.join(lookup, list(on), how)
    skewed_keys = skewed_keys.toDF(on[0], "_parts")
    salted = rows.join(skewed_keys, on[0], "left").withColumn(
        "_parts", _hash_salt("_parts", rows)
    )
    replicated = lookup.join(skewed_keys, on[0], "left").withColumn(
        "_parts", _explode_salts("_parts")
    )
    return salted.join(replicated, [*on, "_parts"], how).drop("_parts")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    n_rows: int,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow ``lookup`` of at most ``n_rows`` rows, broadcasting it if small and salting hot keys otherwise."""
    if n_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, hot_keys(rows, on[0]), how)


@dataclass(frozen=True)
class Tiling:
    """A many-to-many inner join that splits skewed keys into tiles of bounded output size.

    Adaptive query execution balances joins by input size, a poor predictor of output size for many-to-many keys.
    """

    key: str
    large_keys: DataFrame | None = None
    """Keys that need more than one tile, with the number of rows (``_row``) and columns (``_column``) in their grid."""
    tiled_pairs: float = 0

    @classmethod
    def plan(cls, key_counts: DataFrame) -> "Tiling":
        """Plan a tiling from three columns: the key, left row count and right row count. Counts may be upper bounds."""
        key, left_col, right_col = key_counts.columns
        grid_rows, grid_cols = (
            F.greatest(F.ceil(F.col(side) / TILE_SIDE), F.lit(1)).cast("int")
            for side in (left_col, right_col)
        )
        n_pairs = (F.col(left_col) + 1.0) * (F.col(right_col) + 1.0)
        large_keys = key_counts.filter(
            F.greatest(left_col, right_col) > TILE_SIDE
        ).select(key, grid_rows, grid_cols, n_pairs)
        return cls(
            key, *_broadcast_loads(large_keys.toDF(key, "_row", "_column", "_load"))
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        *extra_keys: str,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Join the two sides, replicating each left row across one grid row and each right row across one grid column.

        ``condense`` can aggregate the left rows after they are partitioned by tile, with no extra shuffle. It must
        preserve the join columns and any columns added by tiling.
        """
        join_keys = [self.key, *extra_keys]
        if self.large_keys is not None:
            left = self._deal(left, "_row", "_column")
            right = self._deal(right, "_column", "_row")
            join_keys += ["_row", "_column"]
        n_partitions = max(
            get_shuffle_partitions(left.sparkSession),
            ceil(self.tiled_pairs / PAIRS_PER_TASK),
        )
        left = left.repartition(n_partitions, *join_keys)
        right = right.repartition(n_partitions, *join_keys)
        if condense is not None:
            left = condense(left)
        return left.join(right.hint("merge"), join_keys).drop("_row", "_column")

    def _deal(self, side: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = side.join(self.large_keys.drop("_load"), self.key, "left")
        return with_grid.withColumn(salt_col, _hash_salt(salt_col, side)).withColumn(
            replica_col, _explode_salts(replica_col)
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left equi-join in which null keys match each other."""
    right_aliases = {name: f"_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``lookup`` and definite non-matches, unshuffled. Null matches null.

    The Bloom filter has at most ``MAX_BROADCAST_ROWS`` words, and each key sets four bits of one word. With ten
    million keys the false positive rate is about 5%, so an exact join must follow.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in on)
    )
    word_expr = f"shiftrightunsigned(_digest, 24) % {MAX_BROADCAST_ROWS} AS _word"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    probe_side, build_side = (
        side.withColumn("_digest", key_hash).selectExpr(
            "*", word_expr, f"{mask_expr} AS _bits"
        )
        for side in (rows, lookup)
    )
    bloom_filter = build_side.groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    probed = probe_side.join(F.broadcast(bloom_filter), "_word", "left")
    may_match = F.expr("(coalesce(_set, 0L) & _bits) = _bits")
    return probed.filter(may_match).select(rows.columns), probed.filter(
        ~may_match
    ).select(rows.columns)


def _broadcast_loads(key_loads: DataFrame) -> tuple[DataFrame | None, float]:
    """Return the per-key ``_load`` table with a broadcast hint (None if empty) and the total load.

    If there are too many keys, those under a millionth of the total are omitted and not split, leaving at most 1M.
    """
    key_loads, metrics = materialize_with_metrics(
        key_loads, "hot-keys", n_keys=F.count("*"), total=F.sum("_load")
    )
    if not metrics["n_keys"]:
        return None, 0
    if metrics["n_keys"] > MAX_BROADCAST_ROWS:
        key_loads = key_loads.filter(
            F.col("_load") >= metrics["total"] / MAX_BROADCAST_ROWS
        )
    return F.broadcast(key_loads), metrics["total"]


def _hash_salt(n_salts_col: str, rows: DataFrame) -> Column:
    """Derive a salt from the hash of the whole row. Spark cannot hash maps or variants, so they are cast to string."""
    hash_inputs = (
        F.col(name).cast("string") if "map<" in dtype or "variant" in dtype else name
        for name, dtype in rows.dtypes
    )
    return F.when(
        F.col(n_salts_col) > 1,
        F.pmod(F.xxhash64(*hash_inputs), n_salts_col).cast("int"),
    ).otherwise(0)


def _explode_salts(n_salts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(n_salts_col, F.lit(1)) - 1))
