"""Tests for salting, global ordering and lineage truncation."""

from __future__ import annotations

from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, sorted_rows
from triplesift.plans import lineage
from triplesift.plans.concurrency import run_concurrently
from triplesift.plans.ordering import (
    add_row_numbers,
    add_running_total,
    top_k_per_group,
)
from triplesift.plans.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    make_key_filter,
    num_partitions_for_bytes,
)
from triplesift.plans.skew import HotKeys, join_many, lookup
from triplesift.sources import files


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(num_rows).select(key, F.col("id").alias("row"))


def largest_partition_share(df) -> float:
    sizes = [
        size for _, size in sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    duplicates_df = create_df(
        spark, [(None, 1)] * 40 + [(7, 2)] * 40, "key long, row long"
    )
    df = create_skewed_df(spark, 300).union(duplicates_df)
    lookup_df = spark.range(0, 400, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert_rows_equal(
        lookup(df, lookup_df, "key", how=how),
        sorted_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_keys_match_across_integer_widths(spark):
    int_keys_df = spark.range(30).select(F.col("id").cast("int").alias("key"))
    assert lookup(create_skewed_df(spark, 30), int_keys_df, "key").count() == 30
    assert join_many(int_keys_df, create_skewed_df(spark, 30), "key").count() == 30


@pytest.mark.usefixtures("as_if_huge")
def test_salt_is_independent_of_floating_point_rounding(spark):
    df = create_skewed_df(spark, 90)
    hot_keys = HotKeys.from_sample(df, "key")
    first, retried = (
        hot_keys.spread(df.withColumn("sum", F.lit(value)), "key").drop("sum")
        for value in (0.1 + 0.2, 0.3)
    )
    assert_rows_equal(retried, sorted_rows(first))


def test_sampling_detects_hot_key_and_salting_reduces_skew(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    df = create_skewed_df(spark, 300_000)
    lookup_df = spark.range(300_000).toDF("key")
    assert len(HotKeys.from_sample(df, "key").hashes) == 1
    assert largest_partition_share(df.join(lookup_df, "key")) > 0.4
    assert largest_partition_share(lookup(df, lookup_df, "key")) < 0.2


@pytest.mark.usefixtures("as_if_huge")
def test_many_to_many_join_salts_both_sides(spark):
    keys = {
        "left": [1] * 30 + [2, 2] + [3] * 20 + [4],
        "right": [1, 1] + [2] * 30 + [3] * 20 + [5],
    }
    left, right = (
        create_df(
            spark,
            [(key, row) for row, key in enumerate(column)],
            f"key long, {side}_row long",
        )
        for side, column in keys.items()
    )
    assert_rows_equal(
        join_many(left, right, "key"), sorted_rows(left.join(right, "key"))
    )


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="outer"):
        lookup(spark.range(1), spark.range(1), "id", how="outer")


def test_only_small_tables_fit_broadcast_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.range(10**15).join(spark.range(10**15), "id"))


def test_large_but_compressible_table_is_not_broadcast(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    terms = spark.range(3000).selectExpr("id", "repeat('x', 999) || id AS term")
    lookup_df = lineage.materialize(terms)
    assert estimate_size_bytes(lookup_df) < 2**20 and not fits_broadcast(lookup_df)
    lookup(spark.range(10**6), lookup_df, "id", how="left").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_key_filter_prefilters_long_keys_by_hash(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "40k")
    terms = spark.range(20_000).select("id", F.sha2(F.hex("id"), 512).alias("term"))
    df = lineage.materialize(terms)
    matches = make_key_filter(df.filter("id % 20 = 0").select("term"))(df)
    matches.explain()
    assert "BroadcastHashJoin [xxhash64(term" in capsys.readouterr().out
    assert_rows_equal(matches.select("id"), zip(range(0, 20_000, 20)))


def test_partition_count_scales_with_data_size(spark):
    assert num_partitions_for_bytes(spark, 0, 10, 100) == 1
    assert num_partitions_for_bytes(spark, 10**9, 10, 100) == 10**7


@pytest.mark.usefixtures("as_if_huge")
def test_rows_are_numbered_in_byte_order_across_partitions(spark):
    words = [
        f"{prefix}{n}" for prefix in ("a", "B", "é", "ｚ", "😀") for n in range(60)
    ]
    df = create_df(spark, [(word,) for word in words], "word string")
    expected = [
        (word, 2**40 + n) for n, word in enumerate(sorted(words, key=str.encode))
    ]
    for num_partitions in (1, 7):
        assert_rows_equal(
            add_row_numbers(df.repartition(num_partitions), "n", ["word"], 2**40),
            expected,
        )


def test_unordered_row_numbers_are_contiguous_with_empty_partitions(spark):
    df = spark.range(0, 1000, numPartitions=10).filter(
        "id BETWEEN 250 AND 420 OR id > 900"
    )
    assert sorted_rows(add_row_numbers(df, "n").select("n")) == [
        (n,) for n in range(270)
    ]
    assert add_row_numbers(df.filter("id < 0"), "n").isEmpty()


@pytest.mark.usefixtures("as_if_huge")
def test_running_total_accumulates_across_partitions(spark):
    totals, grand_total = add_running_total(
        spark.range(200), "id", [F.desc("id")], "before"
    )
    values = range(199, -1, -1)
    assert_rows_equal(totals, zip(values, accumulate(values, initial=0)))
    assert grand_total == sum(values)


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_k_df = top_k_per_group(create_skewed_df(spark, 30), "key", [F.desc("row")], 2)
    top_k_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert_rows_equal(top_k_df.filter("key = 0"), [(0, 27, 1), (0, 24, 2)])


def fake_session(master: str, checkpoint_dir: str | None):
    dir_history = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: dir_history[-1],
        setCheckpointDir=dir_history.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={lineage.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        lineage.get_shared_folder(fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert "triplesift-" in lineage.get_shared_folder(fake_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_shared_folder(fake_session("yarn", None))


@pytest.mark.parametrize("save", [lineage.checkpoint, lineage.materialize])
@pytest.mark.parametrize("size", [0, 5])
def test_counted_save_returns_row_count_and_stable_rows(spark, save, size):
    saved_df, count = lineage.counted(
        save, spark.range(size).select(F.uuid().alias("token"))
    )
    assert count == size
    assert sorted_rows(saved_df) == sorted_rows(saved_df.select("token"))


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    before_df = lineage.materialize(spark.range(1))
    with lineage.scratch_scope():
        (scoped_df,) = run_concurrently(
            spark, lambda: lineage.materialize(spark.range(1))
        )
        assert scoped_df.count() == 1
    after_df = lineage.materialize(spark.range(1))
    still_exists = [
        files.exists(spark, df.inputFiles()[0])
        for df in (before_df, scoped_df, after_df)
    ]
    assert still_exists == [True, False, True]


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    tables = lineage.materialize(spark.range(3)), lineage.store(
        spark.range(3), str(tmp_path / "t")
    )
    part_files = [table.inputFiles()[0] for table in tables]
    lineage.release_scratch_tables(*tables)
    assert [files.exists(spark, path) for path in part_files] == [False, True]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
