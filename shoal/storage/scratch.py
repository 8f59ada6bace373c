"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss and gives the optimizer accurate size statistics,
so Spark broadcasts the table only when it is actually small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoal.storage.files import TemporaryFolder, is_published, publishing

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else at application exit."""
    scratch_dir = _scope_folder.get()
    if scratch_dir is None:
        checkpoint_dir = get_checkpoint_dir(spark)
        if checkpoint_dir not in _application_folders:
            _application_folders[checkpoint_dir] = TemporaryFolder(
                spark, checkpoint_dir
            )
        scratch_dir = _application_folders[checkpoint_dir]
    return f"{scratch_dir.path}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so they do not accumulate across iterations."""
    with closing(TemporaryFolder(spark, get_checkpoint_dir(spark))) as scratch_dir:
        token = _scope_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return that table."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically write and return a resumable job's final table, skipping the write if it is already published."""
    if not is_published(rows.sparkSession, path):
        with publishing(rows.sparkSession, path) as staging_dir:
            rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Save ``rows`` and evaluate the named aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return save_table(observed_df, path), observation.get


def save_with_count(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Save ``rows`` and count them in the same pass."""
    table, metrics = save_with_metrics(rows, path, n_rows=F.count("*"))
    return table, metrics["n_rows"]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return it, so they are computed only once."""
    return save_table(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    return save_with_count(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the named aggregates in the same pass."""
    return save_with_metrics(
        rows, new_scratch_path(rows.sparkSession, label), **metrics
    )
