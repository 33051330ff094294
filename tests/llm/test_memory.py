"""Test that a task's off-heap memory does not grow with its row count or with earlier tasks."""

from __future__ import annotations

import os
import tracemalloc
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triplesift.llm import queries, tokens
from triplesift.llm.tasks import words_udf

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 1 << 20


@pytest.fixture
def long_texts(spark):
    """Yield 8 MB of text in a single partition, with the Arrow batch size config unset."""
    spark.conf.unset(BATCH_BYTES_CONF)
    text = F.concat(F.repeat(F.lit("the "), 2000), "id").alias("text")
    yield spark.range(1000, numPartitions=1).select(F.col("id").alias("doc_id"), text)
    spark.conf.unset(BATCH_BYTES_CONF)


def max_batch_size(docs: DataFrame) -> int:
    def get_batch_sizes(batches):
        return (pa.record_batch([[batch.nbytes]], ["size"]) for batch in batches)

    return docs.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]


def test_word_splitting_uses_small_batches(spark, long_texts):
    def get_batch_stats(words, texts):
        return [
            (count, texts.get_total_buffer_size()) for count in words.counts.tolist()
        ]

    stats_col = words_udf(spark, "struct<words: long, batch: long>", get_batch_stats)(
        "text", "text"
    )
    stats_df = long_texts.select(stats_col.alias("seen")).agg(
        F.sum("seen.words"), F.max("seen.batch")
    )
    total_words, max_batch_bytes = stats_df.first()
    assert total_words == 1000 * 2001
    assert max_batch_bytes < 1.1 * MB


def test_tokenization_uses_small_batches(long_texts):
    assert queries.tokenize_documents(long_texts).count() == 1000
    assert max_batch_size(long_texts) < 1.1 * MB


def test_text_larger_than_batch_is_not_truncated(long_texts):
    docs = long_texts.limit(2).withColumn("text", F.repeat(F.lit("a "), MB))
    assert queries.tokenize_documents(docs).agg(F.sum("length")).first()[0] == 2 * (
        MB + 1
    )


def test_configured_batch_size_is_not_overridden(spark, long_texts):
    spark.conf.set(BATCH_BYTES_CONF, 3 * MB)
    queries.tokenize_documents(long_texts)
    assert 2.9 * MB < max_batch_size(long_texts) < 3.1 * MB


def test_tasks_on_same_worker_share_tokenizer(long_texts, monkeypatch):
    monkeypatch.setattr(type(long_texts), "mapInArrow", mock_map_in_arrow := Mock())
    monkeypatch.setattr(
        tokens, "WordEncoder", encoder_spy := Mock(wraps=tokens.WordEncoder)
    )
    queries.tokenize_documents(long_texts)
    task = mock_map_in_arrow.call_args.args[0]
    batch = pa.record_batch({"doc_id": [1], "text": ["a word"]})
    assert list(task([batch])) == list(task([batch]))
    first, second = (call.args[0] for call in encoder_spy.call_args_list)
    assert first is second


def test_small_vocabulary_allocates_small_cache():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    tracemalloc.start()
    try:
        assert tokens.WordEncoder(tokenizer).by_word
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 44 * tokens.REMEMBERED_WORDS
