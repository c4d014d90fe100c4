import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tallyhouse.operators.star import (
    Fact,
    Link,
    count_distinct_attributes,
    aggregate_snowflake,
    star_query,
)
from tests.comparing import collect_sorted_rows
from tests.frames import make_df


@pytest.fixture
def sales(spark):
    return make_df(
        spark, "shop int, amount int", [(1, 10), (1, 30), (2, 5), (9, 7), (None, 1)]
    )


@pytest.fixture
def links(spark):
    shops_df = make_df(
        spark, "shop_id int, town int", [(1, 100), (2, 200), (None, 100)]
    )
    towns_df = make_df(
        spark, "town_id int, land string", [(100, "north"), (300, "south")]
    )
    return [Link("shop", shops_df, "shop_id"), Link("town", towns_df, "town_id")]


def test_unmatched_facts_are_grouped_under_null(sales, links):
    actual_df = star_query(sales, links, {"largest": F.max("amount")}, by=["land"])
    assert collect_sorted_rows(actual_df) == [(None, 7), ("north", 30)]


def test_filter_propagates_from_snowflaked_dimension(sales, links):
    actual_df = star_query(
        sales, links, {"mean": avg("amount")}, where=col("land") == "north"
    )
    assert collect_sorted_rows(actual_df) == [(20.0,)]


def test_facts_of_different_grain_do_not_fan_out(spark, sales, links):
    budgets_df = make_df(
        spark, "town int, amount int", [(100, 50), (100, 60), (300, 70)]
    )
    facts = [
        Fact(sales, {"sold": F.sum("amount")}),
        Fact(budgets_df, {"planned": F.sum("amount")}),
    ]
    totals_df = aggregate_snowflake(facts, links, ["land"])
    assert collect_sorted_rows(totals_df) == [
        (None, 13, None),
        ("north", 40, 110),
        ("south", None, 70),
    ]


def test_distinct_count_partitions_scale_with_fact_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr("tallyhouse.operators.joins.ROWS_PER_TASK", 100)
    items_df = spark.range(300).selectExpr(
        "id", "nullif(id % 7, 0) AS size", "string(id % 4) AS hue"
    )
    link = Link("item", items_df, "id")
    attributes = {"sizes": "size", "hues": "hue"}
    for num_rows, num_partitions in ((1_000, "20"), (2_000, "40")):
        sales_df = spark.range(num_rows).selectExpr(
            "nullif(id % 2, 0) AS shop", "id % 400 AS item"
        )
        actual_df = count_distinct_attributes(sales_df, link, attributes, by=["shop"])
        actual_df.explain()
        plan = capsys.readouterr().out
        assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == [
            num_partitions,
            num_partitions,
        ]
        assert collect_sorted_rows(actual_df) == [(None, 150, 7, 2), (1, 150, 7, 2)]
    assert collect_sorted_rows(count_distinct_attributes(sales_df, link, {})) == [
        (300,)
    ]
