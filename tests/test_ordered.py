"""Check block-wise running aggregates and skew-safe joins against their naive equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, last, row_number, spark_partition_id

from glyphtide.operators import joins, ordered
from glyphtide.sources import scratch
from tests.compare import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def skewed(stored):
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(["hot", "hot", "hot", None, f"rare {rng.randrange(40)}"]),
            "sample_id": index - 300,
            "value": rng.choice([None, None, None, rng.randrange(-9, 9)]),
        }
        for index in range(900)
    ]
    return stored({"key": "string", "sample_id": "bigint", "value": "bigint"}, rows)


@pytest.mark.parametrize("ids_per_block", [1, 50, None])
def test_running_aggregates_match_window_functions(skewed, ids_per_block, monkeypatch):
    if ids_per_block is None:
        monkeypatch.setattr(ordered, "RANGE_BLOCK_BITS", 5)
        blocked_df = ordered.with_range_blocks(skewed, "key", "sample_id")
    else:
        blocked_df = skewed.withColumn("block", floor(col("sample_id") / ids_per_block))
    aggregates = {
        "place": ordered.row_number(),
        "total": ordered.total("value"),
        "highest": ordered.preceding_max("value"),
        "previous": ordered.previous("value"),
    }
    actual_df = ordered.with_running_aggregates(
        blocked_df, aggregates, keys=["key"], order=["sample_id"], block="block"
    )

    running_window = Window.partitionBy("key").orderBy("sample_id")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        row_number().over(running_window),
        F.sum("value").over(running_window),
        F.max("value").over(preceding_window),
        last("value", ignorenulls=True).over(preceding_window),
    )
    assert_same_rows(actual_df.drop("block"), to_tuples(expected_df))


def test_range_blocks_split_hot_key(skewed, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_BLOCK_BITS", 5)
    block_sizes_df = (
        ordered.with_range_blocks(skewed, "key", "sample_id").groupBy("block").count()
    )
    assert max(size for _, size in to_tuples(block_sizes_df)) == 32


def test_select_by_rank_matches_sorted_order(stored):
    values = [-(2**63), -5, -5, 0, 1, 2, 2, 4_097, 2**40, 2**63 - 1]
    df = stored({"value": "bigint"}, [{"value": value} for value in values])
    for rank in (0, 2, 6, 9):
        assert (
            ordered.select_by_rank(df, "value", lambda _, rank=rank: rank)
            == values[rank]
        )
    assert ordered.select_by_rank(df, "value", lambda count: count) is None


def test_summary_too_large_to_broadcast_uses_salted_join(spark, skewed, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 5)
    summary_df = skewed.groupBy("key").agg(F.count("*").alias("size"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined_df = joins.join_group_summary(skewed, summary_df, ["key"], size="size")
        rows_with_partition = to_tuples(
            joined_df.select(*skewed.columns, "size", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    expected_df = skewed.withColumn(
        "size", F.count("*").over(Window.partitionBy("key"))
    )
    assert_same_rows(expected_df, [row[:-1] for row in rows_with_partition])
    assert (
        len(
            {
                partition_id
                for key, *_, partition_id in rows_with_partition
                if key == "hot"
            }
        )
        > 2
    )
