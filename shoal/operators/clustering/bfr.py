"""BFR clustering (Bradley, Fayyad and Reina, 1998): points are read in rounds and kept only as summary statistics.

Each point is assigned to a *main* cluster (the discard set, DS) or a *side* cluster (the compression set, CS), or is
*retained* (RS) for the next round. Main cluster ids are below k and side cluster ids start at k. The steps in this
module return points with a ``cluster_id`` column, which is null for retained points.

After the main clusters are initialized, each round adds at most 4k side clusters and retains at most 4k points.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.operators.clustering.kmeans import (
    N_CLUSTERS,
    SEED,
    fit_from_sketch,
    build_sketch,
)
from shoal.operators.clustering.merging import merge_side_clusters, merge_close_clusters
from shoal.operators.clustering.nearest import (
    Distance,
    nearest_cluster_column,
    with_nearest,
)
from shoal.operators.clustering.passes import MicroClusters, NearestCentreAssigner
from shoal.operators.clustering.preparation import POINTS_PER_ROUND
from shoal.operators.clustering.summaries import Summaries, summarize
from shoal.operators.frames import create_small_df
from shoal.session import run_concurrently
from shoal.storage.scratch import materialize, materialize_with_metrics

MAIN, SIDE, RETAINED = "DS", "CS", "RS"
# Over-clustering factor for outlier detection: the number of groups per requested cluster.
GROUPS_PER_CLUSTER = 4
# A group or cluster with at most this many points is too small to be a main cluster.
MAX_OUTLIER_GROUP_SIZE = 3
# Over-clustering only has to isolate outliers, so a loose convergence tolerance is enough.
COARSE_TOLERANCE = 0.02


@dataclass(frozen=True)
class BfrSettings:
    """BFR parameters: the number of main clusters, random seed, distance measure and size of the first round."""

    k: int = N_CLUSTERS
    seed: int = SEED
    distance: Distance = Distance()
    round_size: int = POINTS_PER_ROUND

    @property
    def n_groups(self) -> int:
        """The number of groups used when over-clustering to detect outliers."""
        return self.k * GROUPS_PER_CLUSTER


@dataclass(frozen=True)
class BfrModel:
    """Main and side cluster summaries, plus a mapping from each merged side cluster id to its merge target."""

    main: Summaries = field(default_factory=Summaries.empty)
    side: Summaries = field(default_factory=Summaries.empty)
    merged_into: dict[int, int] = field(default_factory=dict)

    def next_side_id(self, settings: BfrSettings) -> int:
        """Return the next side cluster id that has never been used."""
        return max([settings.k - 1, *self.side.ids.tolist(), *self.merged_into]) + 1

    def grown_by(self, assigned: DataFrame, settings: BfrSettings) -> "BfrModel":
        """Return a model with the assigned points added and close side clusters merged. Other clusters are unchanged."""
        updates = Summaries.collect(
            summarize(assigned.filter("cluster_id IS NOT NULL"))
        )
        is_main = updates.ids < settings.k
        side, targets = merge_close_clusters(
            self.side.pooled_with(updates[~is_main]), settings.distance
        )
        merged_into = {
            old_id: targets[target_id] for old_id, target_id in self.merged_into.items()
        }
        merged_into |= {
            old_id: target_id
            for old_id, target_id in targets.items()
            if old_id != target_id
        }
        return BfrModel(self.main.pooled_with(updates[is_main]), side, merged_into)


def set_name(settings: BfrSettings) -> Column:
    """Return a column with each point's BFR set (DS, CS or RS), derived from its ``cluster_id``."""
    cluster_id = F.col("cluster_id")
    return (
        F.when(cluster_id < settings.k, MAIN)
        .when(cluster_id.isNotNull(), SIDE)
        .otherwise(RETAINED)
    )


def initialize_clusters(
    points: DataFrame,
    sketch: MicroClusters,
    settings: BfrSettings,
    need_all: bool = False,
) -> DataFrame:
    """Cluster the first round's points, adding ``first_group`` and ``cluster_id`` columns.

    The points are over-clustered. Those in groups larger than ``MAX_OUTLIER_GROUP_SIZE`` form the main clusters and
    the outliers are reclustered. With ``need_all``, outlier removal is skipped if the inliers cannot fill k clusters.
    """
    [coarse_model] = fit_from_sketch(
        points, sketch, [settings.n_groups], settings.seed, COARSE_TOLERANCE
    )
    grouped = points.withColumn("first_group", coarse_model.label())
    is_large = coarse_model.sizes > MAX_OUTLIER_GROUP_SIZE
    inlier_sketch = (
        sketch
        if is_large.all()
        else sketch.only(
            is_large[NearestCentreAssigner(coarse_model.centres).assign(sketch.pivots)]
        )
    )
    if is_large.all() or (need_all and len(inlier_sketch) < settings.k):
        [main_model] = fit_from_sketch(points, sketch, [settings.k], settings.seed)
        return grouped.withColumn("cluster_id", main_model.label())

    grouped = materialize(grouped, "groups")
    is_inlier = F.col("first_group").isin(np.flatnonzero(is_large).tolist())
    [main_model], outliers = run_concurrently(
        points.sparkSession,
        lambda: fit_from_sketch(
            grouped.filter(is_inlier), inlier_sketch, [settings.k], settings.seed
        ),
        lambda: _recluster(grouped.filter(~is_inlier), settings.k, settings),
    )
    return (
        grouped.filter(is_inlier)
        .withColumn("cluster_id", main_model.label())
        .unionByName(outliers)
    )


def route_points(
    points: DataFrame,
    main_pages: Iterable[Summaries],
    side_pages: Iterable[Summaries],
    dimensions: int,
    distance: Distance,
) -> DataFrame:
    """Assign each point to the nearest main cluster within the distance threshold, falling back to side clusters.

    Adds ``destination`` and ``cluster_id`` (null if no cluster is close). Summaries may span any number of pages.
    """
    near_main, near_side = (
        F.col(f"{name}.distance") < distance.limit(dimensions)
        for name in ("main", "side")
    )
    return with_nearest(
        with_nearest(points, "main", main_pages, distance), "side", side_pages, distance
    ).select(
        *points.columns,
        F.when(near_main, MAIN)
        .when(near_side, SIDE)
        .otherwise(RETAINED)
        .alias("destination"),
        F.when(near_main, F.col("main.nearest_id"))
        .when(near_side, F.col("side.nearest_id"))
        .alias("cluster_id"),
    )


def assign_round_points(
    points: DataFrame, retained: DataFrame, model: BfrModel, settings: BfrSettings
) -> DataFrame:
    """Assign a later round's points to clusters. Any unassigned points are reclustered together with ``retained``."""
    routed = route_points(
        points,
        [model.main],
        [model.side],
        model.main.centroids.shape[1],
        settings.distance,
    )
    routed, metrics = materialize_with_metrics(
        routed.selectExpr(*points.columns, "int(cluster_id) AS cluster_id"),
        "routed",
        has_strays=F.expr("any(cluster_id IS NULL)"),
    )
    if not metrics["has_strays"]:
        return routed.unionByName(retained, allowMissingColumns=True)
    unassigned = materialize(
        routed.filter("cluster_id IS NULL").drop("cluster_id").unionByName(retained),
        "strays",
    )
    return routed.filter("cluster_id IS NOT NULL").unionByName(
        _recluster(unassigned, model.next_side_id(settings), settings)
    )


def finalize_clusters(
    assigned: DataFrame,
    retained: DataFrame,
    model: BfrModel,
    distance: Distance = Distance(),
) -> tuple[DataFrame, DataFrame, Summaries]:
    """Assign side clusters, then retained points, to their nearest main cluster, ignoring the distance threshold.

    Returns ``assigned`` with final cluster ids and ``was_side``, ``retained`` with cluster ids, and the main
    summaries with the side clusters merged in. If there are no main clusters, the results are empty.
    """
    merged, targets = merge_side_clusters(model.main, model.side, distance)
    targets |= {
        old_id: targets[target_id] for old_id, target_id in model.merged_into.items()
    }
    id_type = assigned.schema["cluster_id"].dataType.simpleString()
    id_mapping = create_small_df(
        assigned.sparkSession,
        f"cluster_id {id_type}, final_id {id_type}",
        targets,
        targets.values(),
    )
    remapped = assigned.join(F.broadcast(id_mapping), "cluster_id").selectExpr(
        "* EXCEPT (cluster_id, final_id)",
        "final_id AS cluster_id",
        "final_id <> cluster_id AS was_side",
    )
    labelled_retained = retained.withColumn(
        "cluster_id", nearest_cluster_column(merged, distance, id_type)["nearest_id"]
    )
    return remapped, labelled_retained.filter("cluster_id IS NOT NULL"), merged


def _recluster(points: DataFrame, first_id: int, settings: BfrSettings) -> DataFrame:
    """Over-cluster the points. Groups of two or more become side clusters, and singletons are retained."""
    sketch = build_sketch(points, settings.n_groups, settings.seed)
    [coarse_model] = fit_from_sketch(
        points, sketch, [settings.n_groups], settings.seed, COARSE_TOLERANCE
    )
    side_groups = np.flatnonzero(coarse_model.sizes > 1).tolist()
    if not side_groups:
        return points.withColumn("cluster_id", F.lit(None).cast("int"))
    side_position = F.nullifzero(
        F.array_position(F.lit(side_groups), F.col("cluster_id"))
    )
    labelled = points.withColumn("cluster_id", coarse_model.label())
    return materialize(
        labelled.withColumn("cluster_id", (side_position + (first_id - 1)).cast("int")),
        "regrouped",
    )
