"""Shared streaming infrastructure: the file source, checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoal.storage.scratch import scratch_scope

FILES_PER_BATCH = 1000

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a single Parquet file, or the Parquet files arriving in a directory, oldest first."""
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    # The file source accepts a single file only when it is given as a glob pattern.
    glob_pattern = f"{parent_dir or '.'}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that update versioned tables under ``path``, alongside the checkpoint.

    Batch n writes version n + 1 of each table; version 0 is reserved for an initial load. On restart, Spark replays
    the unfinished batch, and tables that already have its version skip the write. The job must be the only writer
    to these tables. No job sets a watermark, because late data must always be processed.

    Anything a job needs from earlier input is kept in Spark's state store, so a batch never rereads the history.
    Spark saves that state as the batch is read, so ``process`` must fully consume a stateful batch, even on replay.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame itself, such as stateful operators."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Write one prepared batch as the given version."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'. Without one, process available data and stop."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.path}/_checkpoint")
        with _default_to_rocksdb_state_store(self.spark):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run."""
        self.start(stream).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, version=batch_id + 1)


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store unless a provider is configured, since unbounded state would outgrow the heap."""
    if spark.conf.get(_STATE_STORE_PROVIDER_CONF, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_CONF)
