"""Variance-scaled point-to-cluster and cluster-to-cluster distances."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.kernels import as_matrix, nearest_scaled
from shoal.operators.clustering.summaries import Summaries
from shoal.operators.frames import create_empty_df, union_all
from shoal.operators.ranking import collect_list_by_rank
from shoal.storage.scratch import materialize

# Variance floor that prevents division by zero for constant dimensions.
MIN_VARIANCE = 1e-10


@dataclass(frozen=True)
class Distance:
    """Mahalanobis distance with a diagonal covariance, and the threshold for assigning points and merging clusters.

    With ``by_variance``, each difference is divided by the variance instead of the standard deviation, and the
    threshold scales with the number of dimensions instead of its square root. This option keeps results comparable
    with runs that used that formula.
    """

    alpha: float = 1.96
    by_variance: bool = False

    def divisors(self, variances: np.ndarray) -> np.ndarray:
        """Return the divisor for the squared difference in each dimension."""
        floored = np.maximum(variances, MIN_VARIANCE)
        return np.square(floored) if self.by_variance else floored

    def limit(self, dimensions: int) -> float:
        """Return the distance threshold. Only distances strictly below it count as close."""
        return self.alpha * (dimensions if self.by_variance else dimensions**0.5)

    def between(
        self,
        centroid: np.ndarray,
        variance: np.ndarray,
        centroids: np.ndarray,
        variances: np.ndarray,
    ) -> np.ndarray:
        """Return the distances from one cluster to many, using the mean of each pair's variances."""
        return np.sqrt(
            (
                np.square(centroids - centroid)
                / self.divisors((variances + variance) / 2)
            ).sum(axis=1)
        )


def nearest_cluster_column(
    summaries: Summaries, distance: Distance, id_type: str
) -> Column:
    """Return a struct column with the ``distance`` and ``nearest_id`` of the cluster nearest to ``features``."""
    schema = f"struct<distance: double, nearest_id: {id_type}>"
    if not len(summaries):
        return F.lit(None).cast(schema)
    ids = summaries.ids
    centroids = summaries.centroids
    divisors = distance.divisors(summaries.variances)

    @F.arrow_udf(schema)
    def nearest_cluster(features: pa.Array) -> pa.Array:
        rows, sq_distances = nearest_scaled(as_matrix(features), centroids, divisors)
        return pa.StructArray.from_arrays(
            [np.sqrt(sq_distances), ids[rows]], ["distance", "nearest_id"]
        )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return nearest_cluster.asNondeterministic()("features")


def with_nearest(
    points: DataFrame,
    output_col: str,
    pages: Iterable[Summaries],
    distance: Distance,
    id_type: str = "bigint",
) -> DataFrame:
    """Add ``nearest_cluster_column`` as ``output_col``, keeping a running minimum across all pages of summaries."""
    scored = points.withColumn(
        output_col, nearest_cluster_column(Summaries.empty(), distance, id_type)
    )
    for page_index, page in enumerate(pages):
        if page_index:
            scored = materialize(scored, "nearest")
        scored = scored.withColumn(
            output_col,
            F.least(output_col, nearest_cluster_column(page, distance, id_type)),
        )
    return scored


def assign_nearest(
    points: DataFrame,
    summaries: DataFrame,
    distance: Distance = Distance(),
    key: str = "cluster_id",
) -> DataFrame:
    """Add each point's ``nearest_id`` and ``distance`` (null if there are no clusters), breaking ties by smallest key.

    Summaries are sent to the executors to avoid shuffling the points, in pages if there are too many to send at once.
    """
    id_type = summaries.schema[key].dataType.simpleString()
    scored = with_nearest(
        points, "_nearest", Summaries.pages(summaries, key), distance, id_type
    )
    return scored.select(*points.columns, "_nearest.nearest_id", "_nearest.distance")


def assign_if_close(
    points: DataFrame,
    summaries: DataFrame,
    dimensions: int,
    distance: Distance = Distance(),
) -> DataFrame:
    """Apply ``assign_nearest`` and set ``cluster_id`` for points whose distance is below the threshold."""
    is_close = F.col("distance") < distance.limit(dimensions)
    return assign_nearest(points, summaries, distance).withColumn(
        "cluster_id", F.when(is_close, F.col("nearest_id"))
    )


def compute_pairwise_distances(
    summaries: DataFrame, distance: Distance = Distance()
) -> DataFrame:
    """Return the ``distance`` and a ``can_merge`` flag for every cluster pair with ``cluster_a`` < ``cluster_b``.

    ``summaries`` should be materialized. Each task compares its partition against one bounded-size page at a time.
    """
    schema = "cluster_a bigint, cluster_b bigint, distance double, can_merge boolean"
    clusters = summaries.groupBy("cluster_id").agg(
        *(
            collect_list_by_rank(name, "position").alias(name)
            for name in ("centroid", "variance")
        )
    )
    page_results = [
        clusters.mapInArrow(_make_distance_mapper(page, distance), schema)
        for page in Summaries.pages(summaries)
    ]
    return union_all([create_empty_df(summaries.sparkSession, schema), *page_results])


def _make_distance_mapper(page: Summaries, distance: Distance) -> Callable:
    ids = page.ids
    centroids = page.centroids
    variances = page.variances
    threshold = distance.limit(centroids.shape[1])

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters = (
                batch["cluster_id"].to_numpy(),
                as_matrix(batch["centroid"]),
                as_matrix(batch["variance"]),
            )
            for cluster_id, centroid, variance in zip(*clusters):
                n_lower = np.searchsorted(ids, cluster_id)
                distances = distance.between(
                    centroid, variance, centroids[:n_lower], variances[:n_lower]
                )
                columns = [
                    ids[:n_lower],
                    np.full(n_lower, cluster_id),
                    distances,
                    distances < threshold,
                ]
                yield pa.record_batch(
                    columns, names=["cluster_a", "cluster_b", "distance", "can_merge"]
                )

    return compute_distances
