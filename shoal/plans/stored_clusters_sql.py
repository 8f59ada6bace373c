"""DuckDB queries for the stored cluster analyses that can be expressed in SQL."""

from shoal.plans.catalog_sql import POINT_CTES, metrics, summaries

_CLUSTER_CTES = (
    f"{POINT_CTES}, summaries AS ({summaries('cluster_members', 'cluster_id')})"
)


def _distances_sql(variance_power: int = 1) -> str:
    return f"""
        SELECT track_id, cluster_id, n_points,
               sqrt(sum((value - centroid) ** 2 / greatest(variance, 1e-10) ** {variance_power} ORDER BY feature))
                   AS distance
        FROM coordinates JOIN summaries USING (feature) GROUP BY track_id, cluster_id, n_points"""


def _nearest_cluster_sql(variance_power: int = 1) -> str:
    return f"""
        SELECT track_id, cluster_id AS nearest_id, distance FROM ({_distances_sql(variance_power)})
        QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY distance, cluster_id) = 1"""


def _new_point_assignments_sql(variance_power: int, threshold: float) -> str:
    return f"""
        SELECT track_id, nearest_id, distance, if(distance < {threshold}, nearest_id, NULL) AS cluster_id
        FROM points ANTI JOIN cluster_members USING (track_id)
        LEFT JOIN ({_nearest_cluster_sql(variance_power)}) USING (track_id)"""


CLUSTER_SUMMARIES = f"WITH {_CLUSTER_CTES} SELECT * FROM summaries"

CLUSTER_MOMENTS = (
    f"WITH {_CLUSTER_CTES} SELECT * EXCLUDE (value_sum, square_sum) FROM summaries"
)

CLUSTER_QUALITY_METRICS = (
    f"WITH {POINT_CTES} {metrics('cluster_members', 'cluster_id')}"
)

SUBSET_QUALITY_AVERAGES = f"""
    WITH {POINT_CTES},
    pieces AS (
        SELECT set__subset AS subset, cluster_id, track_id FROM cluster_members JOIN tracks USING (track_id)
        WHERE subset IS NOT NULL)
    SELECT subset, count(*) AS n_clusters, avg(radius) AS avg_radius, avg(diameter) AS avg_diameter,
           avg(density_r) AS avg_density_r, avg(density_d) AS avg_density_d
    FROM ({metrics('pieces', 'subset, cluster_id')}) GROUP BY subset"""

CLUSTER_EXEMPLAR_TRACKS = f"""
    WITH {_CLUSTER_CTES},
    distances AS (
        SELECT cluster_id, track_id, sqrt(sum((value - centroid) ** 2)) AS distance
        FROM (SELECT DISTINCT * FROM cluster_members) JOIN coordinates USING (track_id)
        JOIN summaries USING (cluster_id, feature) GROUP BY ALL)
    SELECT cluster_id, side,
           row_number() OVER (PARTITION BY cluster_id, side
                              ORDER BY round(distance, 6) * if(side = 'nearest', 1, -1), track_id)::INT AS rank,
           track_id, track__title AS title, distance
    FROM (SELECT *, unnest(['nearest', 'farthest']) AS side FROM distances) LEFT JOIN tracks USING (track_id)
    QUALIFY rank <= 10"""

NEAREST_SUMMARY_ASSIGNMENT = (
    f"WITH {_CLUSTER_CTES} {_new_point_assignments_sql(1, 7.84)}"
)

NEAREST_SUMMARY_VARIANCE_SCALED = (
    f"WITH {_CLUSTER_CTES} {_new_point_assignments_sql(2, 31.36)}"
)

ALL_POINT_ASSIGNMENTS = f"""
    WITH {_CLUSTER_CTES}
    SELECT track_id, if(distance < 7.84, nearest_id, NULL) AS cluster_id, distance
    FROM points LEFT JOIN ({_nearest_cluster_sql()}) USING (track_id)"""

BFR_POINT_ROUTING = f"""
    WITH {_CLUSTER_CTES},
    settled AS (SELECT track_id FROM cluster_members JOIN summaries USING (cluster_id) WHERE n_points > 1),
    routes AS (
        SELECT track_id, if(n_points > 3, 'DS', 'CS') AS destination, cluster_id
        FROM ({_distances_sql()}) WHERE n_points > 1 AND distance < 7.84
        QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY n_points <= 3, distance, cluster_id) = 1)
    SELECT track_id, coalesce(destination, 'RS') AS destination, cluster_id
    FROM points ANTI JOIN settled USING (track_id) LEFT JOIN routes USING (track_id)"""

CLUSTER_SUMMARY_UPDATE = f"""
    WITH {_CLUSTER_CTES},
    grown AS (
        SELECT cluster_id, track_id FROM cluster_members
        UNION ALL SELECT cluster_id, track_id FROM ({_new_point_assignments_sql(1, 7.84)}))
    SELECT cluster_id, feature, later.n_points - summaries.n_points AS n_added, later.n_points,
           later.value_sum, later.square_sum
    FROM ({summaries('grown', 'cluster_id')}) later JOIN summaries USING (cluster_id, feature)"""

SUMMARY_PAIR_DISTANCES = f"""
    WITH {_CLUSTER_CTES}
    SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
           sqrt(sum((a.centroid - b.centroid) ** 2 / greatest((a.variance + b.variance) / 2, 1e-10))) AS distance,
           distance < 7.84 AS can_merge
    FROM summaries a JOIN summaries b USING (feature) WHERE a.cluster_id < b.cluster_id
    GROUP BY cluster_a, cluster_b"""
