"""Resumable BFR clustering that checkpoints its state after every round."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.clustering.bfr import (
    BfrModel,
    BfrSettings,
    finalize_clusters,
    initialize_clusters,
    assign_round_points,
)
from shoal.operators.clustering.kmeans import build_sketch
from shoal.operators.clustering.summaries import (
    MAX_CELLS,
    STATISTICS_SCHEMA,
    Summaries,
    merge_summaries,
    summarize,
)
from shoal.operators.frames import collect_at_most, create_empty_df, create_small_df
from shoal.session import run_concurrently
from shoal.storage.commits import Commit, CommitLog, pin_settings
from shoal.storage.scratch import materialize, save_with_count, save_with_metrics

log = logging.getLogger(__name__)

# Schemas of the tables saved per round.
_SCHEMAS = {
    "assignments": "track_id bigint, round_no int, cluster_id int",
    "retained": "track_id bigint, round_no int, features array<double>",
    "summaries": f"cluster_id int, {STATISTICS_SCHEMA}",
    "merges": "cluster_id int, merged_id int",
    "progress": "round_no int, n_read bigint, n_main bigint, n_side bigint, n_retained bigint, side_clusters bigint",
    "vectors": "features array<double>, copies bigint",
}
# Until the main clusters are initialized, each round saves its own points as retained, plus the distinct vectors so far.
_WAITING = "waiting"


@dataclass(frozen=True)
class Clustering:
    """The result of a completed clustering run."""

    assignments: DataFrame
    """Each ``track_id``, the ``round_no`` in which it was read and its final ``cluster_id``."""
    summaries: DataFrame
    """Per-cluster summary statistics for exactly these assignments."""
    progress: DataFrame
    """Metrics per ``round_no``: ``n_read``, and the resulting ``n_main``, ``n_side``, ``n_retained`` and ``side_clusters``."""


class BfrRun:
    """A BFR run checkpointed under one path. A round is committed only after all of its tables are written.

    The main clusters are initialized once at least ``min_points`` points and k distinct vectors have been read.
    Until then, each round only adds its points to the retained set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: BfrSettings = BfrSettings(),
        min_points: int = 0,
    ):
        pin_settings(
            spark, path, k=settings.k, seed=settings.seed, **asdict(settings.distance)
        )
        self.spark = spark
        self.settings = settings
        self.min_points = min_points
        self._log = CommitLog(spark, path)
        self._rounds = self._log.finished()
        self._model = self._load_model()

    def read_round(self, round_no: int, points: DataFrame) -> None:
        """Assign one round's points to clusters and checkpoint the state. Skip rounds that are already committed."""
        if self._rounds and round_no <= self._rounds[-1].number:
            log.info("Round %d is already saved", round_no)
            return
        points = points.select(
            "track_id", F.lit(round_no).alias("round_no"), "features"
        )
        if len(self._model.main):
            self._save_round(
                round_no,
                assign_round_points(
                    points, self._retained(), self._model, self.settings
                ),
            )
            return
        vectors = self._read("vectors", self._rounds[-1:]).union(
            points.selectExpr("features", "1")
        )
        vectors = vectors.groupBy("features").agg(F.sum("copies").alias("copies"))
        n_vectors, n_points = vectors.agg(F.count("*"), F.sum("copies")).first()
        if n_vectors >= self.settings.k and n_points >= self.min_points:
            self._save_round(round_no, self._open(points.unionByName(self._retained())))
            return
        with self._log.commit(round_no, _WAITING) as commit_dir:
            self._save(vectors, commit_dir, "vectors")
            self._save_progress(
                commit_dir,
                round_no,
                self._save(points, commit_dir, "retained"),
                self._model,
                n_points or 0,
            )
        self._rounds = self._log.finished()

    def finish(self) -> Clustering:
        """Merge side clusters and retained points into the main clusters. Saved state is unchanged, so more rounds may follow."""
        model, retained = self._model, self._retained()
        if len(model.main):
            assigned = self._read(
                "assignments",
                [commit for commit in self._rounds if commit.kind != _WAITING],
            )
        else:
            clustered = self._open(retained)
            model = model.grown_by(clustered, self.settings)
            assigned = clustered.filter("cluster_id IS NOT NULL").drop("features")
            retained = clustered.filter("cluster_id IS NULL").drop("cluster_id")
        remapped, newly_assigned, main_summaries = finalize_clusters(
            assigned, retained, model, self.settings.distance
        )
        assignments = remapped.select(assigned.columns).union(
            newly_assigned.select(assigned.columns)
        )
        summaries = merge_summaries(
            main_summaries.to_table(self.spark, "int").unionByName(
                summarize(newly_assigned)
            )
        )
        return Clustering(assignments, summaries, self._read("progress", self._rounds))

    def _open(self, points: DataFrame) -> DataFrame:
        sketch = build_sketch(points, self.settings.n_groups, self.settings.seed)
        return materialize(
            initialize_clusters(points, sketch, self.settings, need_all=True).drop(
                "first_group"
            ),
            "placed",
        )

    def _retained(self) -> DataFrame:
        return self._read(
            "retained", self._rounds[-1:] if len(self._model.main) else self._rounds
        )

    def _save_round(self, round_no: int, clustered: DataFrame) -> None:
        def save(df: DataFrame, table: str) -> dict[str, int]:
            metrics = {
                "n_rows": F.count("*"),
                "n_new": F.count_if(F.col("round_no") == round_no),
            }
            return save_with_metrics(df, f"{commit_dir}/{table}", **metrics)[1]

        with self._log.commit(round_no, "round") as commit_dir:
            model, assigned_counts, retained_counts = run_concurrently(
                self.spark,
                lambda: self._save_model(
                    self._model.grown_by(clustered, self.settings), commit_dir
                ),
                lambda: save(
                    clustered.filter("cluster_id IS NOT NULL").drop("features"),
                    "assignments",
                ),
                lambda: save(
                    clustered.filter("cluster_id IS NULL").drop("cluster_id"),
                    "retained",
                ),
            )
            self._save_progress(
                commit_dir,
                round_no,
                assigned_counts["n_new"] + retained_counts["n_new"],
                model,
                retained_counts["n_rows"],
            )
        self._model, self._rounds = model, self._log.finished()

    def _save_progress(
        self,
        commit_dir: str,
        round_no: int,
        n_read: int,
        model: BfrModel,
        n_retained: int,
    ) -> None:
        row = (
            round_no,
            n_read,
            int(model.main.counts.sum()),
            int(model.side.counts.sum()),
            n_retained,
            len(model.side),
        )
        self._save(
            create_small_df(self.spark, _SCHEMAS["progress"], *zip(row)),
            commit_dir,
            "progress",
        )
        log.info(
            "Round %d read %d points; now %d are main, %d side and %d retained, with %d side clusters",
            *row,
        )

    def _save(self, df: DataFrame, commit_dir: str, table: str) -> int:
        return save_with_count(df, f"{commit_dir}/{table}")[1]

    def _read(self, table: str, commits: list[Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).parquet(
            *(f"{commit.folder}/{table}" for commit in commits)
        )

    def _save_model(self, model: BfrModel, commit_dir: str) -> BfrModel:
        summaries = model.main.pooled_with(model.side).to_table(self.spark, "int")
        merges = create_small_df(
            self.spark,
            _SCHEMAS["merges"],
            model.merged_into,
            model.merged_into.values(),
        )
        run_concurrently(
            self.spark,
            lambda: self._save(summaries, commit_dir, "summaries"),
            lambda: self._save(merges, commit_dir, "merges"),
        )
        return model

    def _load_model(self) -> BfrModel:
        if not self._rounds or self._rounds[-1].kind == _WAITING:
            return BfrModel()
        summaries = Summaries.collect(self._read("summaries", self._rounds[-1:]))
        merges = collect_at_most(
            self._read("merges", self._rounds[-1:]), MAX_CELLS, "merged side clusters"
        )
        is_main = summaries.ids < self.settings.k
        return BfrModel(
            summaries[is_main],
            summaries[~is_main],
            dict(zip(*merges.to_pydict().values())),
        )
