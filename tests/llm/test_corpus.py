"""Tests for materializing an operator's intermediate results."""

from __future__ import annotations

import pyarrow as pa

from sparkscore.llm.corpus import ARROW_BATCH_BYTES, materialize


def test_materialize_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_stats = materialize(
        texts_df.mapInArrow(measure_batches, "n_rows bigint, n_bytes bigint")
    ).collect()
    assert sum(batch.n_rows for batch in batch_stats) == 200
    assert max(batch.n_bytes for batch in batch_stats) < 2 * ARROW_BATCH_BYTES
    assert spark.conf.get(conf_key) == original_value
