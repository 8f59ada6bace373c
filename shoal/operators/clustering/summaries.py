"""Sufficient statistics for clusters.

A *summary table* has one row per cluster and vector ``position``, with ``n_points``, ``value_sum``, ``square_sum``,
``centroid`` and the population ``variance``. The variance is accumulated around the mean because deriving it from the
sums is numerically unstable; it is exactly 0 when all values are equal.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.operators.frames import collect_at_most, create_small_df
from shoal.storage.scratch import materialize

STATISTICS = ["n_points", "value_sum", "square_sum", "centroid", "variance"]
STATISTICS_SCHEMA = "position int, n_points bigint, value_sum double, square_sum double, centroid double, variance double"
# Maximum number of summary table rows (about 25 MB) held in memory or sent to tasks at one time.
MAX_CELLS = 500_000


def member_points(points: DataFrame, members: DataFrame) -> DataFrame:
    """Join points to their deduplicated cluster memberships, returning one row per point and ``cluster_id``."""
    return points.join(members.select("cluster_id", "track_id").distinct(), "track_id")


def get_unassigned_points(points: DataFrame, members: DataFrame) -> DataFrame:
    """Return the points that do not belong to any cluster."""
    return points.join(members.select("track_id").distinct(), "track_id", "left_anti")


def summarize(points: DataFrame, keys: Sequence[str] = ("cluster_id",)) -> DataFrame:
    """Aggregate points by ``keys`` into a summary table. Partial aggregation avoids skew from large clusters."""
    is_constant = "min(value) = max(value)"
    return (
        points.selectExpr(*keys, "posexplode(features) AS (position, value)")
        .groupBy(*keys, "position")
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr("sum(value) AS value_sum"),
            F.expr("sum(value * value) AS square_sum"),
            F.expr(f"if({is_constant}, min(value), sum(value) / count(*)) AS centroid"),
            F.expr(f"if({is_constant}, 0D, var_pop(value)) AS variance"),
        )
    )


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Merge partial summaries with the same ``keys`` into one summary of all their points."""
    window = Window.partitionBy(*keys, "position")
    min_centroid = F.min("centroid").over(window)
    max_centroid = F.max("centroid").over(window)
    mean = F.when(min_centroid == max_centroid, min_centroid).otherwise(
        F.sum("value_sum").over(window) / F.sum("n_points").over(window)
    )
    return (
        summaries.withColumn("mean", mean)
        .groupBy(*keys, "position")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_points", "value_sum", "square_sum")
            ),
            F.expr("min(mean) AS centroid"),
            F.expr(
                "sum(n_points * (variance + pow(centroid - mean, 2))) / sum(n_points) AS variance"
            ),
        )
    )


def with_feature_names(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``position`` with the corresponding ``feature`` name."""
    feature = F.get(F.lit(list(names)), "position").alias("feature")
    return rows.select(
        *(feature if column == "position" else column for column in rows.columns)
    )


@dataclass
class Summaries:
    """A size-limited summary table held in NumPy arrays, with one row per cluster in ascending id order."""

    ids: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    squares: np.ndarray
    centroids: np.ndarray
    variances: np.ndarray

    @classmethod
    def empty(cls) -> "Summaries":
        """Create an instance with no clusters."""
        return cls(
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            *(np.empty((0, 0)) for _ in STATISTICS[1:]),
        )

    @classmethod
    def collect(cls, summary_df: DataFrame, key: str = "cluster_id") -> "Summaries":
        """Collect a summary table to the driver. The table must not exceed ``MAX_CELLS`` rows."""
        return cls.from_cells(
            collect_at_most(summary_df, MAX_CELLS, "summary rows"), key
        )

    @classmethod
    def pages(
        cls, summary_df: DataFrame, key: str = "cluster_id"
    ) -> Iterator["Summaries"]:
        """Paginate a summary table of any size, yielding size-limited pages of complete clusters in ``key`` order."""
        while (
            table := summary_df.orderBy(key).limit(MAX_CELLS).toArrow()
        ).num_rows == MAX_CELLS:
            boundary_key = table[key][-1].as_py()
            yield cls.from_cells(table.filter(pc.field(key) != boundary_key), key)
            summary_df = materialize(
                summary_df.filter(F.col(key) >= boundary_key), "summaries"
            )
        if table.num_rows:
            yield cls.from_cells(table, key)

    @classmethod
    def from_cells(cls, table: pa.Table, key: str = "cluster_id") -> "Summaries":
        """Create an instance from an Arrow table of summary rows."""
        if not table.num_rows:
            return cls.empty()
        table = table.sort_by([(key, "ascending"), ("position", "ascending")])
        n_features = pc.max(table["position"]).as_py() + 1
        ids, counts, *matrices = (
            table[name].to_numpy().reshape(-1, n_features).copy()
            for name in (key, *STATISTICS)
        )
        return cls(ids[:, 0], counts[:, 0], *matrices)

    def to_table(self, spark: SparkSession, id_type: str = "bigint") -> DataFrame:
        """Convert the arrays to a summary table keyed by ``cluster_id``."""
        n_features = self.sums.shape[1]
        return create_small_df(
            spark,
            f"cluster_id {id_type}, {STATISTICS_SCHEMA}",
            self.ids.repeat(n_features),
            np.tile(np.arange(n_features), len(self)),
            self.counts.repeat(n_features),
            *(
                matrix.ravel()
                for matrix in (self.sums, self.squares, self.centroids, self.variances)
            ),
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: np.ndarray | slice) -> "Summaries":
        """Return a copy of the selected clusters."""
        return Summaries(*(array[rows].copy() for array in self._arrays()))

    def absorb(self, row: int, other: "Summaries", other_row: int) -> None:
        """Merge the statistics at ``other_row`` of ``other`` into the cluster at ``row``, in place."""
        weight = other.counts[other_row] / (self.counts[row] + other.counts[other_row])
        delta = other.centroids[other_row] - self.centroids[row]
        within_variance = (1 - weight) * self.variances[row] + weight * other.variances[
            other_row
        ]
        self.variances[row] = within_variance + weight * (1 - weight) * np.square(delta)
        self.counts[row] += other.counts[other_row]
        self.sums[row] += other.sums[other_row]
        self.squares[row] += other.squares[other_row]
        self.centroids[row] = np.where(
            delta == 0, self.centroids[row], self.sums[row] / self.counts[row]
        )

    def pooled_with(self, other: "Summaries") -> "Summaries":
        """Return the union of both sets of summaries, merging clusters with the same id."""
        if not len(self) or not len(other):
            return self if len(self) else other
        is_new = ~np.isin(other.ids, self.ids)
        merged = Summaries(
            *map(np.concatenate, zip(self._arrays(), other[is_new]._arrays()))
        )
        merged = merged[np.argsort(merged.ids)]
        for row in np.flatnonzero(~is_new):
            merged.absorb(np.searchsorted(merged.ids, other.ids[row]), other, row)
        return merged

    def _arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]
