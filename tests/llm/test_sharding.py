"""Tests that shards have exact sizes and a uniformly random row order."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import assert_rows_equal, sorted_rows
from triplesift.llm import queries, sharding
from triplesift.llm.__main__ import main


def expected_shard_slots(num_rows: int, num_shards: int) -> list[tuple]:
    return [divmod(n, num_shards)[::-1] for n in range(num_rows)]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([2, 3, 0, 5])
    sample_counts = Counter(
        tuple(sharding.sample_hypergeometric(rng, population, 4)) for _ in range(8000)
    )
    for sample, count in sample_counts.items():
        expected = (
            8000 * math.prod(map(math.comb, population, sample)) / math.comb(10, 4)
        )
        assert sum(sample) == 4 and abs(count - expected) < 4 * math.sqrt(expected)


def test_separately_sampled_transfer_matrix_rows_are_consistent_at_scale():
    source_sizes = np.array([5, 0, 1, 9, 6]) * 10**10
    target_sizes = np.full(7, 3 * 10**10)
    matrix = np.array(
        [
            sharding.sample_transfer_matrix_row(source_sizes, target_sizes, source, 3)
            for source in range(5)
        ]
    )
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()
    assert matrix == pytest.approx(np.outer(source_sizes, np.ones(7)) / 7, rel=1e-3)


def test_shuffled_order_is_uncorrelated_with_input_order(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SOURCE_BITS", 10)
    df = spark.range(0, 20_003, numPartitions=3)
    actual = sorted_rows(sharding.shuffle_into_shards(df, 4))
    assert sorted(row[1:] for row in actual) == sorted(expected_shard_slots(20_003, 4))
    _, shard, slot = np.array(actual).T
    histogram = np.histogram2d(np.arange(len(slot)), shard * 5001 + slot, bins=20)[0]
    assert 280 < ((histogram - histogram.mean()) ** 2 / histogram.mean()).sum() < 450
    assert abs(np.corrcoef(slot[1:], slot[:-1])[0, 1]) < 0.03
    assert np.mean(shard[1:] == shard[:-1]) == pytest.approx(1 / 4, abs=0.02)
    assert sorted_rows(sharding.shuffle_into_shards(df, 4)) == actual
    assert sorted_rows(sharding.shuffle_into_shards(df, 4, seed=-1)) != actual


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = edge_case_rows() + [(1, "same")] * 30
    sharded_df = sharding.shuffle_into_shards(create_documents_df(spark, rows), 2)
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    corpus.assert_extra_columns_preserved(sharded_df, "shard")
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    slots = [
        slot
        for part_file in part_files
        for slot in pq.read_table(part_file)["slot"].to_pylist()
    ]
    assert slots == [slot for _, slot in sorted(expected_shard_slots(len(rows), 2))]


@pytest.mark.parametrize("rows", [0, 3])
def test_supports_more_shards_than_rows(spark, rows):
    assert_rows_equal(
        sharding.shuffle_into_shards(spark.range(rows), 8).drop("id"),
        expected_shard_slots(rows, 8),
    )


def test_shuffled_shards_query_assigns_every_document(spark, small_tables):
    rows = corpus.read_parquet_records(small_tables, "documents")
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    result_df = queries.shuffled_shards(spark, small_tables)
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows", None) for n, text in texts.items()
    ]
    assert_rows_equal(result_df.drop("shard", "slot"), expected)
    assert_rows_equal(
        result_df.select("shard", "slot"), expected_shard_slots(len(texts), 8)
    )


def test_cli_writes_job_output(spark, small_tables, tmp_path):
    main(["shuffled_shards", small_tables, str(tmp_path / "out")])
    assert len(pq.read_table(tmp_path / "out")) == len(
        corpus.read_parquet_records(small_tables, "documents")
    )
