"""Period-to-date revenue and period-over-period comparison reports.

These reports have a row for every period and group, with or without sales. Revenue is null when
there are no amounts to sum. Growth treats a null on one side of the comparison as 0, and the
growth ratio is growth divided by the prior-period value.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, month

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, safe_divide
from tallyhouse.operators.calendars import add_fiscal, assign_local_day
from tallyhouse.operators.time_intelligence import (
    CALCULATIONS,
    Aggregate,
    Mean,
    fiscal_calculations,
    hierarchy_totals,
    measure_by_role,
)
from tallyhouse.plans.defaults import BASE_ZONE, FISCAL_START_MONTH
from tallyhouse.plans.revenue.order_lines import (
    CUSTOMERS,
    REVENUE,
    calculate_by_order_date,
    strip_measure_prefix,
)
from tallyhouse.sources.tables import read_table


def period_to_date_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily, MTD, QTD and YTD revenue per territory and channel."""
    calculations = ["value", "mtd", "qtd", "ytd"]
    return calculate_by_order_date(
        spark, source, calculations, grain="day", by=["territory", "channel"]
    )


def distinct_customers_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily, period-to-date and rolling 365-day distinct customers per channel."""
    calculations = ["value", "mtd", "qtd", "ytd", "mat"]
    return calculate_by_order_date(
        spark, source, calculations, grain="day", by=["channel"], measures=[CUSTOMERS]
    )


def to_date_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compare period-to-date revenue with the prior period to date, per day and territory."""
    calculations = [
        *("ytd", "pytd", "yoytd", "yoytd_ratio"),
        *("qtd", "pqtd", "qoqtd", "qoqtd_ratio"),
        *("mtd", "pmtd", "momtd", "momtd_ratio"),
    ]
    report = calculate_by_order_date(
        spark, source, calculations, grain="day", by=["territory"]
    )
    return strip_measure_prefix(report)


def prior_period_growth_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compare daily revenue per territory with the same day of month 1, 3 and 12 months earlier."""
    growth_metrics = ["mom", "qoq", "yoy", "mom_ratio", "qoq_ratio", "yoy_ratio"]
    calculations = ["value", "pm", "pq", "py", *growth_metrics]
    report = calculate_by_order_date(
        spark, source, calculations, grain="day", by=["territory"]
    )
    return report.withColumnsRenamed(
        {f"revenue_{name}": name for name in growth_metrics}
    )


def _outside_year_end_break(day: Column) -> Column:
    """Return a predicate that excludes dates from 20 December through 10 January."""
    return (month(day) * 100 + F.day(day)).between(1_11, 12_19)


def prior_period_selected_dates(spark: SparkSession, source: str) -> DataFrame:
    """Compute quarterly revenue and customers per channel, with prior-period values.

    The year-end break is excluded, and a partially excluded month is compared only with the same
    days of the month. Prior-period values are summed month by month, so a customer can be counted
    in several months.
    """
    return calculate_by_order_date(
        spark,
        source,
        ["value", "pq", "py"],
        grain="quarter",
        by=["channel"],
        measures=[REVENUE, CUSTOMERS],
        dates=_outside_year_end_break,
    )


def previous_year_total(spark: SparkSession, source: str) -> DataFrame:
    """Compute YTD revenue as a fraction of the prior year's total, per month and item group."""
    calculations = ["ytd", "previous_year"]
    report = calculate_by_order_date(
        spark, source, calculations, grain="month", by=["item_group"]
    )
    return report.withColumnRenamed(
        "revenue_previous_year", "previous_year_revenue"
    ).withColumn("attainment", safe_divide("revenue_ytd", "previous_year_revenue"))


def same_weekday_prior_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare daily revenue per territory with the same weekday 52 weeks earlier."""
    calculations = [
        "value",
        "same_weekday_py",
        "same_weekday_yoy",
        "same_weekday_yoy_ratio",
    ]
    return calculate_by_order_date(
        spark, source, calculations, grain="day", by=["territory"]
    ).select(
        "calendar_date",
        "territory",
        date_sub("calendar_date", 52 * 7).alias("prior_date"),
        "revenue",
        col("revenue_same_weekday_py").alias("prior_revenue"),
        col("revenue_same_weekday_yoy").alias("growth"),
        col("revenue_same_weekday_yoy_ratio").alias("growth_ratio"),
    )


def cumulative_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily cumulative revenue per territory through the end of the last order's year.

    ``cumulative_revenue`` is null after the last order across all territories, so charts stop
    there; ``cumulative_unchecked`` carries the final total forward.
    """
    calculations = ["cumulative", "cumulative_unchecked"]
    report = calculate_by_order_date(
        spark,
        source,
        calculations,
        grain="day",
        by=["territory"],
        through_end_of="year",
    )
    return strip_measure_prefix(report).withColumnRenamed(
        "cumulative", "cumulative_revenue"
    )


def line_value_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean and max line amounts per channel: weekly, QTD and 52 weeks earlier."""
    measures = [
        Mean("mean_amount", "amount"),
        Aggregate("max_amount", F.max("amount"), F.max),
    ]
    calculations = ["value", "qtd", "same_weekday_py"]
    return calculate_by_order_date(
        spark, source, calculations, grain="week", by=["channel"], measures=measures
    )


def revenue_measure_template(
    spark: SparkSession, source: str, *, grain: str = "month"
) -> DataFrame:
    """Apply every time intelligence calculation in ``CALCULATIONS`` to revenue per channel."""
    return calculate_by_order_date(
        spark, source, list(CALCULATIONS), grain=grain, by=["channel"]
    )


def calendar_hierarchy_growth(spark: SparkSession, source: str) -> DataFrame:
    """Roll up channel revenue by day, month, quarter, year and overall, with growth per level."""
    order_lines = read_table(spark, source, "order_facts")
    return hierarchy_totals(order_lines, "order_date", REVENUE, by=["channel"]).select(
        "channel",
        "period_level",
        "period_start",
        "revenue",
        col("revenue_pp").alias("prior_revenue"),
        col("revenue_pop").alias("growth"),
        col("revenue_pop_ratio").alias("growth_ratio"),
    )


def revenue_by_date_role(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly revenue per channel by order, due and ship date, plus YTD by due date."""
    date_roles = {
        "ordered_revenue": "order_date",
        "due_revenue": "due_date",
        "shipped_revenue": "ship_date",
    }
    order_lines = read_table(spark, source, "order_facts")
    report = measure_by_role(
        order_lines,
        date_roles,
        "amount",
        ["value", "ytd"],
        grain="month",
        by=["channel"],
    )
    month_start = col("period_start").alias("month_start")
    return report.select(month_start, "channel", *date_roles, "due_revenue_ytd")


def fiscal_period_totals(
    spark: SparkSession, source: str, *, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Aggregate revenue per channel by fiscal year, month and week, with a fiscal YTD total."""
    daily_revenue = (
        read_table(spark, source, "order_facts")
        .groupBy("channel", "order_date")
        .agg(F.sum("amount").alias("revenue"))
        .transform(add_fiscal, "order_date", start_month=start_month)
    )
    revenue = F.sum("revenue")
    order_cols = ("fiscal_month", "fiscal_week")
    ytd_window = Window.partitionBy("channel", "fiscal_year").orderBy(*order_cols)
    return (
        daily_revenue.groupBy(*daily_revenue.drop("order_date", "revenue").columns)
        .agg(revenue.cast(MONEY_TOTAL_TYPE).alias("revenue"))
        .withColumn("fiscal_ytd", revenue.over(ytd_window).cast(MONEY_TOTAL_TYPE))
    )


def fiscal_year_report(
    spark: SparkSession, source: str, *, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Compare fiscal YTD revenue and customers per territory with the prior fiscal year."""
    report = calculate_by_order_date(
        spark,
        source,
        fiscal_calculations(start_month),
        grain="month",
        by=["territory"],
        measures=[REVENUE, CUSTOMERS],
    )
    key_cols = ("month_start", "territory")
    return add_fiscal(report, "month_start", start_month=start_month).select(
        *key_cols, "fiscal_year", "fiscal_month", *report.drop(*key_cols).columns
    )


def revenue_by_base_zone_day(
    spark: SparkSession, source: str, *, zone: str = BASE_ZONE
) -> DataFrame:
    """Aggregate daily line counts and revenue per territory after converting times to ``zone``.

    ``moved_lines`` counts lines whose date in ``zone`` differs from the seller's local date. Lines
    missing a timestamp or UTC offset are grouped under a null date.
    """
    order_lines = assign_local_day(
        read_table(spark, source, "order_facts"),
        "ordered_at",
        zone=zone,
        offset_minutes_col="utc_offset_minutes",
    )
    return order_lines.groupBy("base_date", "territory").agg(
        count("*").alias("line_count"),
        count_if(col("base_date") != col("ordered_at").cast("date")).alias(
            "moved_lines"
        ),
        F.sum("amount").alias("revenue"),
    )
