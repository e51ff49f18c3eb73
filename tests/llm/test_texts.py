"""Tests that text is sent to Python workers in Arrow batches of bounded size."""

import pyarrow as pa

from reelkin.llm.texts import BATCH_BYTES, BATCH_BYTES_CONF_KEY, use_small_batches

TEXT_BYTES = 100_000


def test_limits_batch_size_without_truncating_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n": [sum(map(len, batch["text"].to_pylist()))]})

    session = spark.newSession()
    use_small_batches(session)
    texts_df = session.range(100, numPartitions=1).selectExpr(
        f"repeat('a', {TEXT_BYTES}) AS text"
    )
    sizes = [
        row.n for row in texts_df.mapInArrow(measure_batch_sizes, "n bigint").collect()
    ]
    assert sum(sizes) == 100 * TEXT_BYTES and max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "12345")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "12345"
