"""Check bucketed running totals and the skew join against their plain Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number, when, xxhash64

from tallyhouse.operators import joins
from tallyhouse.operators.running import (
    add_row_number,
    add_running_totals,
    add_totals_as_of,
)
from tests.comparing import collect_sorted_rows
from tests.frames import make_df


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null group key."""
    return spark.range(2000).select(
        "id",
        when(col("id") % 2 == 0, col("id") % 14).alias("group"),
        (xxhash64("id") % 300).alias("place"),
    )


def test_running_totals_match_plain_window(skewed):
    order_col = col("place")
    actual_df = add_running_totals(
        skewed, ["group"], order_col, floor(order_col / 16), ["id"], ["place"]
    )
    group_window = Window.partitionBy("group")
    windows = (group_window.orderBy(order_col), group_window)
    expected_df = skewed.select(
        "*", *(agg.over(w) for agg in (F.sum("id"), F.max(order_col)) for w in windows)
    )
    agg_cols = ("running_id", "total_id", "running_place", "total_place")
    assert collect_sorted_rows(
        actual_df, *skewed.columns, *agg_cols
    ) == collect_sorted_rows(expected_df)


def test_row_numbers_continue_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual_df = add_row_number(skewed, ["group"], ["place", "id"], "n")
    expected_col = row_number().over(Window.partitionBy("group").orderBy("place", "id"))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.withColumn("n", expected_col)
    )


def test_as_of_totals_accumulate_across_buckets(spark):
    events_df = make_df(
        spark, "second bigint, n int", [(-5, 1), (10, 2), (10, 4), (9_000_000, 8)]
    )
    as_of_df = make_df(spark, "second bigint", [-6, 9, 10, 5_000_000, 9_000_000])
    actual = collect_sorted_rows(add_totals_as_of(as_of_df, events_df, [], sums=["n"]))
    assert [total for _, total in actual] == [None, 1, 7, 7, 15]


@pytest.mark.parametrize("broadcast_keys", [2, 100])
def test_spread_join_matches_plain_join(skewed, monkeypatch, broadcast_keys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    left_df = skewed.filter("id < 700").select("group", "place")
    right_df = skewed.filter("id > 1500 AND group != 4").select("group", "id")
    actual_df = joins.spread_join(left_df, right_df, ["group"], rows_per_block=9)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        left_df.join(right_df, "group")
    )
