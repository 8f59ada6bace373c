"""Cluster validation metrics: silhouette scores and agreement with ground-truth labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.kernels import as_matrix, squared_distances
from shoal.operators.clustering.summaries import Summaries, summarize
from shoal.storage.scratch import materialize

_DISTANCES_SCHEMA = (
    "struct<own: double, other: struct<gap: double, cluster_id: bigint>>"
)


def compute_silhouettes(members: DataFrame) -> DataFrame:
    """Compute each member's squared Euclidean ``silhouette`` and nearest other cluster, ``neighbour_id``.

    The mean squared distance to a cluster's members is the squared distance to its centroid plus its variance, so no
    pairwise distances are needed. The silhouette is 0 in a singleton cluster, and null if there is no other cluster.
    """
    members = materialize(members, "members")
    distances_df = members.withColumn("fit", F.lit(None).cast(_DISTANCES_SCHEMA))
    for page_index, page in enumerate(Summaries.pages(summarize(members))):
        distances_df = (
            materialize(distances_df, "fits") if page_index else distances_df
        ).withColumn("page", _mean_distances_column(page))
        merged_distances = F.expr(
            "struct(coalesce(fit.own, page.own) AS own, least(fit.other, page.other) AS other)"
        )
        distances_df = distances_df.withColumn("fit", merged_distances).drop("page")
    intra_dist = F.col("fit.own")
    inter_dist = F.col("fit.other.gap")
    silhouette = F.when(
        inter_dist.isNotNull(),
        F.coalesce(
            F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
            F.lit(0.0),
        ),
    )
    neighbour_id = F.col("fit.other.cluster_id").alias("neighbour_id")
    return distances_df.select(
        "cluster_id", "track_id", neighbour_id, silhouette.alias("silhouette")
    )


def compute_label_agreement(entries: DataFrame) -> DataFrame:
    """Measure agreement between ``cluster_id`` and ``label`` using their contingency table.

    Returns one row with the entry, cluster and label counts, the ``purity``, the mutual information normalised by the
    mean of both entropies (``nmi``) and the ``adjusted_rand`` index. The scores are null for empty input.
    """
    contingency = materialize(
        entries.groupBy("cluster_id", "label").agg(F.count("*").alias("n")),
        "contingency",
    )
    marginals = contingency.cube("cluster_id", "label").agg(
        F.grouping_id().alias("level"), F.sum("n"), F.max("n")
    )
    terms = {
        "groups": "1",
        "pairs": "double(n) * (n - 1)",
        "n_ln_n": "n * ln(n)",
        "entries": "n",
        "largest": "largest",
    }
    totals = marginals.toDF("cluster_id", "label", "level", "n", "largest").selectExpr(
        *(
            f"sum(if(level = {level}, {term}, NULL)) AS {grouping}_{name}"
            for level, grouping in enumerate(["cell", "cluster", "label", "all"])
            for name, term in terms.items()
        )
    )
    # Each entropy, scaled by the number of entries, is the difference of two n * ln(n) sums.
    entropy_sum = "(all_n_ln_n - cluster_n_ln_n) + (all_n_ln_n - label_n_ln_n)"
    mutual_info = "(all_n_ln_n - cluster_n_ln_n) - (label_n_ln_n - cell_n_ln_n)"
    ari_denominator = "cluster_pairs * (all_pairs - label_pairs) + label_pairs * (all_pairs - cluster_pairs)"
    return totals.selectExpr(
        "coalesce(all_entries, 0) AS n_entries",
        "coalesce(cluster_groups, 0) AS n_clusters",
        "coalesce(label_groups, 0) AS n_labels",
        "cluster_largest / all_entries AS purity",
        f"""CASE WHEN cell_groups = 1 THEN 1D WHEN least(cluster_groups, label_groups) = 1 OR {mutual_info} < 0 THEN 0D
                 ELSE 2 * ({mutual_info}) / ({entropy_sum}) END AS nmi""",
        f"if({ari_denominator} = 0, 1D, 2 * (cell_pairs * all_pairs - cluster_pairs * label_pairs) / ({ari_denominator})) AS adjusted_rand",
    )


def _mean_distances_column(page: Summaries) -> Column:
    """Build a column of mean squared distances to the rest of the ``own`` cluster and the nearest ``other`` one."""
    clusters = list(
        zip(page.ids, page.counts, page.centroids, page.variances.sum(axis=1))
    )

    @F.arrow_udf(_DISTANCES_SCHEMA)
    def compute_mean_distances(features: pa.Array, cluster_ids: pa.Array) -> pa.Array:
        points = as_matrix(features)
        assigned_ids = cluster_ids.to_numpy()
        intra_dist, inter_dist = np.full((2, len(points)), np.nan)
        neighbour_ids = np.zeros(len(points), np.int64)
        for cluster_id, count, centroid, variance in clusters:
            distances = squared_distances(points, centroid) + variance
            is_member = assigned_ids == cluster_id
            if count > 1:
                intra_dist[is_member] = distances[is_member] * count / (count - 1)
            is_closer = ~is_member & ~(distances >= inter_dist)
            inter_dist[is_closer], neighbour_ids[is_closer] = (
                distances[is_closer],
                cluster_id,
            )
        nearest = pa.StructArray.from_arrays(
            [inter_dist, neighbour_ids],
            ["gap", "cluster_id"],
            mask=pa.array(np.isnan(inter_dist)),
        )
        return pa.StructArray.from_arrays(
            [pa.array(intra_dist, from_pandas=True), nearest], ["own", "other"]
        )

    return compute_mean_distances("features", "cluster_id")
