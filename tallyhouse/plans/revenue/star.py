"""Reports on the snowflake schema of line items, orders, customers, nations, regions and parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from tallyhouse.functions.numbers import money
from tallyhouse.operators.calendars import get_date_range
from tallyhouse.operators.star import (
    Fact,
    Link,
    count_distinct_attributes,
    aggregate_snowflake,
    join_dimensions,
)
from tallyhouse.operators.time_intelligence import Sum, measure_pack
from tallyhouse.sources.tables import load_tables


def segment_revenue_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly revenue per market segment, with YTD, prior-year revenue and YoY growth.

    A month only partially covered by the order date range is compared with the same days a year
    earlier. Orders with no matching customer are grouped under a null segment.
    """
    orders, customers = load_tables(spark, source, "orders", "customer")
    report = measure_pack(
        join_dimensions(orders, [Link("o_custkey", customers, "c_custkey")]),
        "o_orderdate",
        [Sum("revenue", money("o_totalprice"))],
        ["value", "ytd", "py", "yoy", "yoy_ratio"],
        grain="month",
        by=["c_mktsegment"],
        calendar=get_date_range(orders, "o_orderdate"),
    )
    return report.drop("anchor_date").withColumnsRenamed(
        {"period_start": "month_start", "c_mktsegment": "segment"}
    )


def snowflake_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate lines, returns and orders by region, nation and segment, keeping unmatched rows."""
    line_items, orders, customers, nations, regions = load_tables(
        spark, source, "lineitem", "orders", "customer", "nation", "region"
    )
    line_price = money("l_extendedprice")
    line_measures = {
        "line_count": count("*"),
        "line_revenue": F.sum(line_price),
        "returned_revenue": F.sum(when(col("l_returnflag") == "R", line_price)),
    }
    order_measures = {
        "order_count": count("*"),
        "order_total": F.sum(money("o_totalprice")),
    }
    geography = join_dimensions(nations, [Link("n_regionkey", regions, "r_regionkey")])
    links = [
        Link("l_orderkey", orders, "o_orderkey"),
        Link("o_custkey", customers, "c_custkey"),
        Link("c_nationkey", geography, "n_nationkey"),
    ]
    attributes = {
        "r_name": "region_name",
        "n_name": "nation_name",
        "c_mktsegment": "segment",
    }
    facts = [Fact(line_items, line_measures), Fact(orders, order_measures)]
    totals = aggregate_snowflake(facts, links, list(attributes))
    return totals.withColumnsRenamed(attributes).fillna(
        0, ["line_count", "order_count"]
    )


def distinct_attribute_reach(spark: SparkSession, source: str) -> DataFrame:
    """Count the distinct parts, brands, part types and part names shipped per supplier and year."""
    line_items, parts = load_tables(spark, source, "lineitem", "part")
    distinct_counts = count_distinct_attributes(
        line_items.withColumns(
            {"supplier_key": col("l_suppkey"), "ship_year": year("l_shipdate")}
        ),
        Link("l_partkey", parts, "p_partkey"),
        {"brands": "p_brand", "part_types": "p_type", "part_names": "p_name"},
        by=["supplier_key", "ship_year"],
    )
    return distinct_counts.withColumnRenamed("members", "parts")
