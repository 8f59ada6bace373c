"""Count the support of candidate itemsets. Partial aggregation in each task avoids skew from popular items.

When the candidates are few enough to send to every task, they are counted with bitmaps, which avoids enumerating
subsets and costs the same for any basket width. Otherwise they stay in DataFrames and are joined to the baskets one
item at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.kernels import count_itemset_support
from shoal.operators.baskets.baskets import Baskets, item_columns
from shoal.operators.frames import collect_if_small

# Maximum numbers of candidates and distinct items for bitmap counting. Joins are about as fast at these sizes.
MAX_LISTED_SETS = 2_000_000
MAX_LISTED_ITEMS = 20_000


@dataclass(frozen=True)
class ListedCandidates:
    """In-memory candidate itemsets, stored as matrix rows of indices into a sorted ``vocabulary``."""

    vocabulary: np.ndarray
    sets: np.ndarray

    @classmethod
    def if_small(cls, itemsets: np.ndarray | None) -> "ListedCandidates | None":
        """Encode a matrix with one itemset per row, or return None if it is None or has too many distinct items."""
        if (
            itemsets is None
            or len(vocabulary := np.unique(itemsets)) > MAX_LISTED_ITEMS
        ):
            return None
        return cls(vocabulary, np.searchsorted(vocabulary, itemsets).astype(np.int16))

    def count_in(self, baskets: Baskets) -> DataFrame:
        """Return a level containing the candidates that occur in ``baskets``, with their ``support``."""
        vocabulary, itemsets = self.vocabulary, self.sets
        names = [*item_columns(itemsets.shape[1]), "support"]

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(itemsets), dtype=np.int64)
            for batch in batches:
                totals += count_itemset_support(batch["items"], vocabulary, itemsets)
            matched = np.flatnonzero(totals)
            yield pa.record_batch(
                [
                    *(vocabulary[column] for column in itemsets[matched].T),
                    totals[matched],
                ],
                names=names,
            )

        can_match = F.lit(len(itemsets) > 0) & (F.size("items") >= itemsets.shape[1])
        schema = ", ".join(f"{name} bigint" for name in names)
        partial_counts = (
            baskets.rows.filter(can_match)
            .select("items")
            .mapInArrow(count_partition, schema)
        )
        return partial_counts.groupBy(names[:-1]).agg(F.sum("support").alias("support"))


@dataclass(frozen=True)
class JoinedCandidates:
    """Candidate itemsets defined by one semi-join filter per item position."""

    filters: Sequence[DataFrame | None]

    def count_in(self, baskets: Baskets) -> DataFrame:
        """Return a level containing the candidates that occur in ``baskets``, with their ``support``."""
        subsets = baskets.subsets(self.filters)
        return subsets.groupBy(item_columns(len(self.filters))).agg(
            F.count("*").alias("support")
        )


def candidates_from_level(
    level: DataFrame, size: int
) -> ListedCandidates | JoinedCandidates:
    """Build candidates from exactly the itemsets in ``level``."""
    local_candidates = (
        ListedCandidates.if_small(_collect_itemsets(level, size)) if size > 1 else None
    )
    return local_candidates or JoinedCandidates(build_prefix_filters(level, size))


def generate_next_candidates(
    levels: Sequence[DataFrame],
) -> ListedCandidates | JoinedCandidates:
    """Generate candidate itemsets of the next size from the frequent ``levels`` mined so far."""
    if not levels:
        return JoinedCandidates([None])
    if local_candidates := ListedCandidates.if_small(
        _extend_itemsets(_collect_itemsets(levels[-1], len(levels)))
    ):
        return local_candidates
    prefixes = [
        level.select(item_columns(size)) for size, level in enumerate(levels, start=1)
    ]
    suffix_filter = prefixes[-1].toDF(*item_columns(len(levels) + 1)[1:])
    return JoinedCandidates([*prefixes, suffix_filter])


def build_prefix_filters(level: DataFrame, size: int) -> list[DataFrame]:
    """Return one DataFrame of itemset prefixes for each length from 1 to ``size``."""
    return [level.select(item_columns(length)) for length in range(1, size + 1)]


def _collect_itemsets(level: DataFrame, size: int) -> np.ndarray | None:
    """Collect a level's itemsets into a lexicographically sorted matrix, or return None if there are too many."""
    collected = collect_if_small(level.select(item_columns(size)), MAX_LISTED_SETS)
    if collected is None:
        return None
    itemsets = np.column_stack([column.to_numpy() for column in collected.columns])
    return itemsets[np.lexsort(itemsets.T[::-1])]


def _extend_itemsets(itemsets: np.ndarray | None) -> np.ndarray | None:
    """Extend ``itemsets`` by one item using Apriori join and prune, or return None if there are too many candidates."""
    if itemsets is None:
        return None
    row_indices = np.arange(len(itemsets))
    prefix_group = np.cumsum(
        (itemsets[:, :-1] != np.roll(itemsets[:, :-1], 1, axis=0)).any(axis=1)
    )
    n_following = (
        np.searchsorted(prefix_group, prefix_group, side="right") - row_indices - 1
    )
    if n_following.sum() > MAX_LISTED_SETS:
        return None
    left = np.repeat(row_indices, n_following)
    right = left + 1 + np.arange(len(left)) - np.searchsorted(left, left)
    candidates = np.column_stack([itemsets[left], itemsets[right, -1]])
    # Subsets are compared by hash. A collision is harmless: it only adds an extra candidate to count.
    hash_weights = (
        np.random.default_rng(0).integers(2**62, size=itemsets.shape[1]) * 2 + 1
    )
    for position in range(itemsets.shape[1] - 1):
        candidates = candidates[
            np.isin(
                np.delete(candidates, position, axis=1) @ hash_weights,
                itemsets @ hash_weights,
            )
        ]
    return candidates
