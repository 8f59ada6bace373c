"""Cluster tracks by their audio features with BFR and write the cluster member file."""

import logging
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.jobs.bfr_run import BfrRun, Clustering
from shoal.operators.clustering.bfr import BfrSettings
from shoal.operators.clustering.preparation import (
    assign_growing_rounds,
    assign_rounds,
    compute_round_boundaries,
)
from shoal.sources.features import read_features
from shoal.storage.commits import CommitLog, pin_settings
from shoal.storage.files import check_paths, create_file, exists, is_published
from shoal.storage.member_file import MemberFile
from shoal.storage.scratch import materialize, new_scratch_path, scratch_scope

log = logging.getLogger(__name__)


def run_bfr_rounds(
    points: DataFrame,
    state_path: str,
    settings: BfrSettings = BfrSettings(),
    n_rounds: int | None = None,
    stop_after: int | None = None,
) -> BfrRun:
    """Randomly partition the points into rounds and process those not yet checkpointed in ``state_path``.

    Only the first round takes multiple passes, and it has about ``settings.round_size`` points regardless of input size.
    Later rounds grow geometrically to keep the round count low. Set ``n_rounds`` for that many equal-sized rounds instead.

    The partitioned points are saved with the state, so a resumed run sees the same rounds even if ``points`` has
    changed. ``stop_after`` stops the run once that many rounds are committed.
    """
    spark = points.sparkSession
    run = BfrRun(spark, f"{state_path}/rounds", settings)
    points_log = CommitLog(spark, f"{state_path}/points")
    pin_settings(spark, points_log.path, round_size=settings.round_size)
    if not points_log.finished():
        partitioned, n_planned_rounds = _deal(points, settings, n_rounds)
        with points_log.commit(n_planned_rounds, "rounds") as commit_dir:
            partitioned.write.parquet(commit_dir, partitionBy="round_no")
    [commit] = points_log.finished()
    if n_rounds not in (None, commit.number):
        raise ValueError(
            f"The state in {state_path} has {commit.number} rounds, not {n_rounds}"
        )

    partitioned = spark.read.schema(
        "track_id bigint, features array<double>, round_no int"
    ).parquet(commit.folder)
    for round_no in range(commit.number)[:stop_after]:
        with scratch_scope(spark):
            run.read_round(round_no, partitioned.filter(F.col("round_no") == round_no))
    return run


def cluster_tracks(
    spark: SparkSession,
    features_path: str,
    members_path: str,
    settings: BfrSettings = BfrSettings(),
    state_path: str | None = None,
) -> Clustering:
    """Cluster all tracks by their mean features and write the member file, where line n lists cluster n.

    With a ``state_path``, the job can resume after an interruption at any point. It skips committed rounds and does
    not rewrite a completed member file.
    """
    marker_path = (
        state_path
        and f"{state_path}/_outputs/{sha256(members_path.encode()).hexdigest()}"
    )
    is_rerun = marker_path and exists(spark, marker_path)
    check_paths(spark, [features_path], [] if is_rerun else [members_path])
    if marker_path and not is_rerun:
        create_file(spark, marker_path)
    return cluster_points(
        read_features(spark, features_path).points, members_path, settings, state_path
    )


def cluster_points(
    points: DataFrame,
    members_path: str,
    settings: BfrSettings,
    state_path: str | None = None,
) -> Clustering:
    """Cluster already loaded points and write the member file, as in ``cluster_tracks``."""
    spark = points.sparkSession
    clustering = run_bfr_rounds(
        points, state_path or new_scratch_path(spark, "bfr"), settings
    ).finish()
    assignments = materialize(clustering.assignments, "assignments")
    if not (state_path and is_published(spark, members_path)):
        MemberFile(assignments).write(members_path)
    log.info("The cluster members are in %s", members_path)
    return replace(clustering, assignments=assignments)


def _deal(
    points: DataFrame, settings: BfrSettings, n_rounds: int | None
) -> tuple[DataFrame, int]:
    if n_rounds:
        return assign_rounds(points, n_rounds, settings.seed), n_rounds
    boundaries = compute_round_boundaries(points.count(), settings.round_size)
    return assign_growing_rounds(points, boundaries, settings.seed), len(boundaries)
