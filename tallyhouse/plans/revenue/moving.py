"""Moving totals, averages, percentiles and extremes of revenue, and moving customer counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tallyhouse.operators.sketches import approx_trailing_distinct
from tallyhouse.operators.time_intelligence import (
    Maximum,
    Minimum,
    Percentile,
    Sum,
    guarded_moving_average,
    measure_pack,
)
from tallyhouse.plans.revenue.order_lines import (
    calculate_by_order_date,
    strip_measure_prefix,
)
from tallyhouse.sources.tables import read_table


def moving_annual_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compare each item's trailing 365-day revenue at every month end with the prior 365 days."""
    calculations = ["mat", "pmat", "aoa", "aoa_ratio"]
    report = calculate_by_order_date(
        spark, source, calculations, grain="month", by=["item_key"], with_anchor=True
    )
    return strip_measure_prefix(report).select(
        "month_start", "item_key", "anchor_date", *calculations
    )


def trailing_calendar_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue over the trailing calendar month and year, per item group and day."""
    report = calculate_by_order_date(
        spark, source, ["mmt", "mat_calendar"], grain="day", by=["item_group"]
    )
    return report.withColumnsRenamed(
        {"revenue_mmt": "trailing_month", "revenue_mat_calendar": "trailing_year"}
    )


def moving_average_days(spark: SparkSession, source: str) -> DataFrame:
    """Compute 30- and 90-day moving averages of daily revenue per territory and item group.

    Days without data are excluded from the averages.
    """
    calculations = ["value", "average_30d", "average_90d"]
    report = calculate_by_order_date(
        spark, source, calculations, grain="day", by=["territory", "item_group"]
    )
    return report.withColumnsRenamed(
        {"revenue_average_30d": "average_30", "revenue_average_90d": "average_90"}
    )


def moving_average_guarded(
    spark: SparkSession, source: str, *, days: int = 30
) -> DataFrame:
    """Compute each territory's moving average line amount where the window has enough lines."""
    lines = read_table(spark, source, "order_facts")
    return guarded_moving_average(lines, "order_date", "amount", days, by=["territory"])


def moving_average_months(spark: SparkSession, source: str) -> DataFrame:
    """Compute each item's 3- and 12-month moving average revenue over all and active months."""
    averages = ["average_3m", "average_12m", "active_average_3m", "active_average_12m"]
    report = calculate_by_order_date(
        spark, source, ["value", *averages], grain="month", by=["item_key"]
    )
    return report.withColumnsRenamed(
        {f"revenue_{a}": a.removesuffix("m") for a in averages}
    )


def active_month_average(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's trailing-year revenue per month with orders, at each quarter end."""
    calculations = ["mat_calendar", "active_months_12m", "average_per_active_month"]
    report = calculate_by_order_date(
        spark,
        source,
        calculations,
        grain="quarter",
        by=["customer_key"],
        where=col("customer_key").isNotNull(),
        dense=False,
        with_anchor=True,
    )
    return report.select(
        "anchor_date",
        "customer_key",
        col("revenue_mat_calendar").alias("revenue_12m"),
        col("revenue_active_months_12m").cast("int").alias("active_months"),
        col("revenue_average_per_active_month").alias("average_per_month"),
    )


def approx_trailing_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct customers per territory over 30-day, 365-day and year-to-date windows."""
    windows = {"customers_30": 30, "customers_365": 365, "customers_ytd": None}
    lines = read_table(spark, source, "order_facts")
    return approx_trailing_distinct(
        lines, "order_date", "customer_key", windows, ["territory"]
    )


def moving_amount_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact moving median and 90th percentile of line amounts per channel and day.

    The windows are month to date, year to date, the trailing 365 days and all history.
    """
    measures = [Percentile("median", "amount"), Percentile("p90", "amount", 0.9)]
    calculations = ["mtd", "ytd", "mat", "cumulative"]
    return calculate_by_order_date(
        spark, source, calculations, grain="day", by=["channel"], measures=measures
    )


def moving_price_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Compute trailing 365-day and cumulative max, min and total price per supplier and ship day.

    Prices are floating-point numbers, and non-finite values are ignored. A very large price does
    not affect the precision of windows that don't contain it.
    """
    price = col("l_extendedprice")
    lines = read_table(spark, source, "lineitem").select(
        col("l_suppkey").alias("supplier_key"),
        "l_shipdate",
        when(F.abs(price) < float("inf"), price).alias("price"),
    )
    measures = [
        Maximum("high", "price"),
        Minimum("low", "price"),
        Sum("total", "price"),
    ]
    windows = ["mat", "cumulative"]
    metrics = measure_pack(
        lines,
        "l_shipdate",
        [*measures, Sum("lines", lit(1))],
        ["value", *windows],
        grain="day",
        by=["supplier_key"],
    )
    return metrics.filter(isnotnull("lines")).select(
        "supplier_key",
        col("period_start").alias("ship_day"),
        *(f"{measure.name}_{window}" for window in windows for measure in measures),
    )
