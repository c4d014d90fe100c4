"""Exact medians, percentiles, modes and dispersion of order amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, year

from tallyhouse.operators import statistics
from tallyhouse.sources.tables import read_table

PERCENTILES = {"p25": 0.25, "median_amount": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def amount_median_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact quartiles and upper percentiles of line amounts per channel and year."""
    order_lines = read_table(spark, source, "order_facts").withColumn(
        "order_year", year("order_date")
    )
    percentiles = statistics.compute_percentiles(
        order_lines, "amount", PERCENTILES, by=["channel", "order_year"]
    )
    return percentiles.withColumnRenamed("value_count", "amount_count")


def item_mode_dispersion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mode and dispersion of line amounts per item."""
    order_lines = read_table(spark, source, "order_facts")
    dispersion = statistics.compute_dispersion(order_lines, "amount", by=["item_key"])
    return dispersion.join(
        statistics.mode(order_lines, "amount", by=["item_key"]), "item_key"
    ).select(
        "item_key",
        col("value_count").alias("amount_count"),
        col("mode").alias("mode_amount"),
        "mode_count",
        *dispersion.drop("item_key", "value_count").columns,
    )


def daily_revenue_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue median and dispersion per territory and year, excluding empty days."""
    order_lines = read_table(spark, source, "order_facts").withColumn(
        "order_year", year("order_date")
    )
    stats = statistics.compute_daily_statistics(
        order_lines, "order_date", F.sum("amount"), by=["territory", "order_year"]
    )
    return stats.withColumnsRenamed(
        {"value_count": "day_count", "median": "median_daily"}
    )


def customer_revenue_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the median and dispersion of per-customer revenue for each channel and year."""
    order_lines = read_table(spark, source, "order_facts").withColumn(
        "order_year", year("order_date")
    )
    group_cols = ["channel", "order_year"]
    customer_revenue = statistics.aggregate_per_member(
        order_lines.filter(isnotnull("customer_key")),
        F.sum("amount"),
        ["customer_key"],
        group_cols,
    )
    dispersion = statistics.compute_dispersion(
        customer_revenue, "value", group_cols
    ).drop("value_count")
    stats = statistics.median(customer_revenue, "value", group_cols).join(
        dispersion, group_cols
    )
    return stats.withColumnsRenamed(
        {"value_count": "customer_count", "median": "median_revenue"}
    )
