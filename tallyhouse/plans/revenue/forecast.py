"""Daily revenue forecast, evaluated on a holdout period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.calendars import CALENDAR_DATE, DateRange, get_date_range
from tallyhouse.operators.forecasting import forecast_daily
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table


def daily_revenue_forecast(
    spark: SparkSession,
    source: str,
    *,
    held_out_days: int = 90,
    baseline_days: int = 30
) -> DataFrame:
    """Forecast each channel's daily revenue for the last ``held_out_days`` days.

    The forecast uses trend, seasonality and weekday effects from the earlier data. Returns the
    prediction, the actual revenue and a baseline: the mean daily revenue over the
    ``baseline_days`` days just before the holdout period.
    """
    daily_revenue = materialize(
        read_table(spark, source, "order_facts")
        .groupBy("channel", col("order_date").alias(CALENDAR_DATE))
        .agg(F.sum("amount").alias("value")),
        "daily-revenue",
    )
    last_date = get_date_range(daily_revenue, CALENDAR_DATE).last
    train_end = last_date - timedelta(days=held_out_days)
    holdout_range = DateRange(train_end + timedelta(days=1), last_date)
    baseline_range = DateRange(train_end - timedelta(days=baseline_days - 1), train_end)

    baseline_total = sum_or_zero(
        when(baseline_range.holds(col(CALENDAR_DATE)), col("value"))
    )
    baselines = daily_revenue.groupBy("channel").agg(
        (baseline_total.cast("double") / baseline_days).alias("baseline_revenue")
    )
    forecast = lookup(
        forecast_daily(daily_revenue, ["channel"], holdout_range),
        baselines,
        ["channel"],
    )
    return lookup(forecast, daily_revenue, ["channel", CALENDAR_DATE]).select(
        CALENDAR_DATE,
        "channel",
        coalesce("value", lit(0)).alias("actual_revenue"),
        "baseline_revenue",
        col("prediction").alias("predicted_revenue"),
    )
