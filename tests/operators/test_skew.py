"""Skew-aware joins match plain joins while distributing hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from tests.compare import assert_same_rows, get_physical_plan
from tillworks.operators import skew


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third share one hot key and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(0, 6000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(0, 1000, 2).select(
        col("id").alias("key"), F.hex("id").alias("label")
    )


def test_small_lookup_table_is_broadcast(rows, table):
    assert "BroadcastHashJoin" in get_physical_plan(skew.lookup(rows, table, ["key"]))


def test_broadcast_check_uses_uncompressed_size(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10KB")
    assert skew.fits_broadcast(spark.range(100))
    assert not skew.fits_broadcast(spark.range(100).withColumn("text", lit("x" * 100)))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_large_table_lookup_matches_plain_join(
    rows, table, how, monkeypatch, configure, many_partitions
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "200")
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    joined_df = skew.lookup(rows, table, ["key"], how).withColumn(
        "task", spark_partition_id()
    )
    assert get_physical_plan(joined_df).count("SortMergeJoin") == 1
    actual = joined_df.collect()
    assert_same_rows(
        [row[:-1] for row in actual], rows.join(table, "key", how).collect()
    )
    for hot_key in {0, None} & {row.key for row in actual}:
        assert len({row.task for row in actual if row.key == hot_key}) == 8


def test_join_sizing_estimates_partition_count_and_hot_keys_including_null(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    sizing = skew.estimate_join_sizing(rows, ["key"])
    hashes = dict(rows.select("key", xxhash64("key")).collect())
    assert sizing == skew.JoinSizing(
        skew.num_partitions_for(rows), [(hashes[0], 21), (hashes[None], 10)]
    )
    parallelism = spark.sparkContext.defaultParallelism
    assert skew.estimate_join_sizing(rows.limit(0), ["key"]) == skew.JoinSizing(
        parallelism, []
    )


def test_salted_stream_lookup_distributes_hot_key(
    rows, table, configure, many_partitions
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = skew.stream_lookup(rows, table, "key", spread_by="id")
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in actual], rows.join(table, "key", "left").collect()
    )
    assert len({row.task for row in actual if row.key == 0}) == 4


def test_group_aggregate_matches_window_aggregate(rows):
    salted_df = skew.with_group_aggregate(
        rows, "key", F.sum("id").alias("total"), spread_by="id"
    )
    expected_df = rows.dropna().select(
        "key", "id", F.sum("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(salted_df, expected_df.collect())
