"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from shoal.llm.batches import BATCH_BYTES_SETTING, prefer_small_batches


def test_limits_batch_size_without_dropping_rows(spark):
    session = spark.newSession()
    prefer_small_batches(session, 10_000)
    texts_df = session.range(100, numPartitions=1).selectExpr(
        "repeat('x', 1000) AS text"
    )
    counts_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    batch_sizes = [row.n for row in counts_df.collect()]
    assert sum(batch_sizes) == 100 and max(batch_sizes) <= 11


def test_preserves_user_configured_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 123)
    prefer_small_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "123"
