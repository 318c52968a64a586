"""Python workers hold only a few megabytes of text at a time and release finished jobs' state."""

from __future__ import annotations

import gc

import pyarrow as pa

from sonolake.llm.batches import with_text_columns
from sonolake.llm.queries import store_tokens
from sonolake.llm.tokenizing import Encoder
from sonolake.runtime import map_batches


def long_texts(spark):
    return spark.range(3000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) || id AS text"
    )


def test_map_batches_limits_batch_size(spark, default_batches):
    def measure_batches(batches):
        return (pa.record_batch({"n": [batch.nbytes]}) for batch in batches)

    assert (
        max(
            row.n
            for row in map_batches(
                long_texts(spark), measure_batches, "n long"
            ).collect()
        )
        < 5 << 20
    )


def test_with_text_columns_limits_batch_size(spark, default_batches):
    def measure_batch(texts):
        return [pa.repeat(texts.get_total_buffer_size(), len(texts))]

    sizes_df = with_text_columns(long_texts(spark), "text", measure_batch, "n long")
    assert sizes_df.selectExpr("max(n)").first()[0] < 5 << 20


def test_reused_worker_releases_tokenizer(spark):
    def count_encoders(batches):
        for _ in batches:
            yield pa.record_batch(
                {"n": [sum(type(obj) is Encoder for obj in gc.get_objects())]}
            )

    n_tasks = 4 * spark.sparkContext.defaultParallelism
    docs = spark.range(n_tasks, numPartitions=n_tasks).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    store_tokens(docs)
    counts_df = map_batches(docs, count_encoders, "n long").checkpoint()
    assert {row.n for row in counts_df.collect()} == {0}
