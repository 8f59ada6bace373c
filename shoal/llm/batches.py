"""Utilities for limiting the memory usage of Python text-processing tasks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession, max_bytes: int = 1 << 22) -> None:
    """Cap the session's Arrow batch size unless already configured. Tasks buffer several copies of each batch."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, max_bytes)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_ranges_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices, each with less than ``max_bytes`` of text excluding its last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, and call ``release_memory`` after the last batch."""
    for batch in batches:
        for row_slice in split_ranges_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
    release_memory()
