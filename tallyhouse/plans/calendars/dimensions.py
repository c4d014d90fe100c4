"""Calendar dimensions derived from the order date range, and the time-of-day dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, lit

from tallyhouse.functions.clock import second_of_day, time_key
from tallyhouse.functions.dates import UNITS
from tallyhouse.operators import calendars
from tallyhouse.operators.calendars import CALENDAR_DATE, DateRange
from tallyhouse.operators.job_log import job_runs
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.quality import require_gap_free
from tallyhouse.operators.time_of_day import time_of_day
from tallyhouse.plans.defaults import (
    BASE_ZONE,
    BASE_ZONE_STANDARD_HOURS,
    FISCAL_START_MONTH,
    REPORTING_DAY,
)
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.sinks import publish
from tallyhouse.sources.tables import read_table

CULTURES = ("en-US", "de-DE", "fr-FR")
WAREHOUSE_FIRST_DAY = date(2007, 1, 1)
WAREHOUSE_YEARS_AHEAD = 9


def _get_order_date_range(spark: SparkSession, source: str) -> DateRange:
    return calendars.get_date_range(
        read_table(spark, source, "order_facts"), "order_date"
    )


def calendar_dimension(
    spark: SparkSession, source: str, *, today: date = REPORTING_DAY
) -> DataFrame:
    """Build a calendar over the order date range with date parts, weeks and relative-date flags."""
    return (
        calendars.build_calendar(spark, _get_order_date_range(spark, source))
        .transform(calendars.add_date_parts)
        .transform(calendars.add_weeks)
        .transform(calendars.add_relative_flags, today=today)
    )


def calendar_navigation_columns(spark: SparkSession, source: str) -> DataFrame:
    """Return each date's sequence numbers and its prior month, quarter and year equivalents."""
    date_range = _get_order_date_range(spark, source)
    return (
        calendars.build_calendar(spark, date_range)
        .select(CALENDAR_DATE)
        .transform(calendars.add_sequence_numbers, start=date_range.first)
        .transform(calendars.add_prior_dates, start=date_range.first)
    )


def calendar_local_names(
    spark: SparkSession, source: str, *, cultures: Sequence[str] = CULTURES
) -> DataFrame:
    """Return full and abbreviated month and weekday names for each date and locale."""
    calendar = calendars.build_calendar(spark, _get_order_date_range(spark, source))
    return union_by_name(
        calendars.add_local_names(
            calendar.select(CALENDAR_DATE, lit(culture).alias("culture")),
            culture=culture,
        )
        for culture in cultures
    )


def calendar_dst_utc_bounds(
    spark: SparkSession,
    source: str,
    *,
    zone: str = BASE_ZONE,
    standard_hours: int = BASE_ZONE_STANDARD_HOURS,
) -> DataFrame:
    """Return each date's DST attributes in the base time zone and the day's UTC start and end."""
    return (
        calendars.build_calendar(spark, _get_order_date_range(spark, source))
        .select(CALENDAR_DATE)
        .transform(calendars.add_dst, standard_hours=standard_hours)
        .transform(calendars.add_utc_bounds, zone=zone)
    )


def _get_warehouse_date_range(today: date) -> DateRange:
    end_year = min(today.year + WAREHOUSE_YEARS_AHEAD, date.max.year)
    return DateRange(WAREHOUSE_FIRST_DAY, date(end_year, 12, 31))


def _add_warehouse_columns(calendar: DataFrame) -> DataFrame:
    return (
        calendar.transform(calendars.add_same_weekday_py)
        .transform(calendars.add_warehouse_keys)
        .transform(calendars.add_period_bounds)
    )


def warehouse_calendar_publish(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    view: str = "warehouse_calendar",
) -> DataFrame:
    """Publish the warehouse date dimension, from 2007 through nine years after the latest order.

    Overwrites ``<target>/warehouse_calendar`` and registers it as ``view``.
    """
    order_range = _get_order_date_range(spark, source)
    date_range = (
        _get_warehouse_date_range(order_range.last) if order_range.days else order_range
    )
    calendar = _add_warehouse_columns(
        calendars.build_calendar(spark, date_range).select(CALENDAR_DATE)
    )
    key_cols = [
        "date_key",
        CALENDAR_DATE,
        "month_key",
        "quarter_key",
        "week_key",
        "week_of_month",
    ]
    output_df = calendar.select(*key_cols, *calendar.drop(*key_cols).columns)
    target = target or new_scratch_path(spark, "warehouse")
    return publish(output_df, f"{target}/warehouse_calendar", view=view)


def full_calendar_publish(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    today: date | None = None,
    zone: str = BASE_ZONE,
    standard_hours: int = BASE_ZONE_STANDARD_HOURS,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Publish a calendar with all attributes: keys, labels, DST, fiscal periods and offsets.

    Validates that dates are unique and contiguous, then overwrites ``<target>/full_calendar``.
    ``today`` defaults to the latest order date. Returns the most commonly used columns.
    """
    base_range = (
        DateRange(today, today) if today else _get_order_date_range(spark, source)
    )
    today = base_range.last
    date_range = (
        _get_warehouse_date_range(base_range.last) if base_range.days else base_range
    )
    calendar = (
        calendars.build_standard_calendar(spark, date_range, today=today)
        .transform(_add_warehouse_columns)
        .transform(calendars.add_text_parts)
        .transform(calendars.add_year_navigation)
        .transform(calendars.add_dst, standard_hours=standard_hours)
        .transform(calendars.add_utc_bounds, zone=zone)
        .transform(calendars.add_fiscal, start_month=fiscal_start_month)
        .transform(calendars.add_offsets, today=today)
        .transform(calendars.add_age_buckets, today=today)
    )
    require_gap_free(calendar, CALENDAR_DATE)
    return publish(
        calendar, f"{target or new_scratch_path(spark, 'calendar')}/full_calendar"
    ).select(
        *("date_key", CALENDAR_DATE),
        *(
            f"{part}_text"
            for part in ("year", "quarter", "week", "day_of_year", "day_of_month")
        ),
        *("month_name", "day_name", "dst_flag", "utc_lower", "utc_upper"),
        *("fiscal_year", "fiscal_month", "fiscal_week"),
        *(f"{unit}_offset" for unit in UNITS),
        "age_bucket",
    )


def order_date_offsets(
    spark: SparkSession, source: str, *, today: date = REPORTING_DAY
) -> DataFrame:
    """Return each order line's offset from ``today`` in every calendar unit, and its age bucket."""
    return (
        read_table(spark, source, "order_facts")
        .select("line_id", "order_date")
        .transform(calendars.add_offsets, "order_date", today=today)
        .transform(calendars.add_age_buckets, "order_date", today=today)
    )


def time_of_day_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per second of the day with labels, shift and the count of job runs started."""
    start_counts = (
        job_runs(read_table(spark, source, "job_history"), details=())
        .groupBy(time_key(second_of_day("started_at")).alias("time_key"))
        .agg(count("*").alias("runs_started"))
    )
    # Safe to broadcast: there is at most one row per second of the day.
    joined = time_of_day(spark).join(broadcast(start_counts), "time_key", "left")
    return joined.fillna(0, "runs_started")
