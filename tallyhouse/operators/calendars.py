"""Calendar dimensions and date attributes.

Every ``add_*`` operator is a projection, so it can enrich large fact tables as well as dimensions.
The current date and time zone are passed as arguments and never read from the system.
"""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    convert_timezone,
    date_add,
    date_sub,
    datediff,
    dayname,
    dayofweek,
    dayofyear,
    greatest,
    last_day,
    lit,
    lpad,
    make_date,
    monthname,
    next_day,
    pmod,
    trunc,
    weekday,
    when,
)

from tallyhouse.functions import dates
from tallyhouse.functions.clock import add_seconds, to_wall_clock_seconds
from tallyhouse.functions.dates import (
    date_literal,
    period_end,
    period_index,
    period_start,
)
from tallyhouse.functions.numbers import integer_divide
from tallyhouse.functions.text import concat_parts

CALENDAR_DATE = "calendar_date"
AGE_BUCKETS = (30, 60, 90, 120)
DAYS_PER_TASK = 100_000


class DateRange(NamedTuple):
    """An inclusive date range, empty if ``last`` is before ``first``."""

    first: date
    last: date

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return max((self.last - self.first).days + 1, 0)

    def through_end_of(self, unit: str) -> "DateRange":
        """Return the range extended to the end of its last month, quarter or year."""
        months = dates.MONTHS_PER_UNIT[unit]
        year = self.last.year
        month = -(-self.last.month // months) * months
        return DateRange(self.first, date(year, month, monthrange(year, month)[1]))

    def holds(self, day: Column) -> Column:
        """Return whether ``day`` is within the range."""
        return day.between(date_literal(self.first), date_literal(self.last))


EMPTY_DATE_RANGE = DateRange(date(1970, 1, 1), date(1969, 12, 31))


def get_date_range(fact: DataFrame, *date_cols: str) -> DateRange:
    """Return the min-to-max date range across ``date_cols``. Eagerly scans only those columns."""
    date_exprs = [col(name).cast("date") for name in date_cols]
    bounds = fact.agg(*map(F.min, date_exprs), *map(F.max, date_exprs)).first()
    valid_bounds = [day for day in bounds if day is not None]
    return (
        DateRange(min(valid_bounds), max(valid_bounds))
        if valid_bounds
        else EMPTY_DATE_RANGE
    )


def build_calendar(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build one row per day in the range, with ``calendar_date`` and a 1-based ``day_number``."""
    day_offset = col("id").cast("int")
    return spark.range(
        date_range.days, numPartitions=date_range.days // DAYS_PER_TASK + 1
    ).select(
        date_add(date_literal(date_range.first), day_offset).alias(CALENDAR_DATE),
        (day_offset + 1).alias("day_number"),
    )


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build a calendar from ``start`` (inclusive) to ``end`` (exclusive)."""
    return build_calendar(spark, DateRange(start, end - timedelta(days=1)))


def build_calendar_for_fact(fact: DataFrame, *date_cols: str) -> DataFrame:
    """Build a contiguous calendar from a fact table's earliest date to its latest."""
    return build_calendar(fact.sparkSession, get_date_range(fact, *date_cols))


def add_date_parts(rows: DataFrame, date_col: str = CALENDAR_DATE) -> DataFrame:
    """Add the year, quarter, month and day as numbers, keys and English labels."""
    day = col(date_col)
    year = F.year(day)
    quarter = F.quarter(day)
    month = F.month(day)
    return rows.withColumns(
        {
            "date_key": dates.date_key(day),
            "day_begins": day.cast("timestamp_ntz"),
            "year_number": year,
            "quarter_number": quarter,
            "month_number": month,
            "day_of_month": F.day(day),
            "year_end": period_end(day, "year"),
            "month_days": F.day(last_day(day)),
            "quarter_label": concat_parts("Q", quarter),
            "year_quarter": concat_parts(year, " Q", quarter),
            "quarter_sort": concat_parts(year, "0", quarter),
            "month_key": dates.month_key(day),
            "year_month": concat_parts(year, "-", lpad(month.cast("string"), 2, "0")),
            "month_name": dates.month_name(day),
            "day_name": dates.day_name(day),
            "weekday_number": dayofweek(day),
        }
    )


def add_weeks(
    rows: DataFrame, date_col: str = CALENDAR_DATE, *, first_weekday: str = "Sunday"
) -> DataFrame:
    """Add the week start, end and number. Week 1 contains 1 January, so week 54 is possible."""
    week_start = dates.week_start(date_col, first_weekday)
    return rows.withColumns(
        {
            "week_start": week_start,
            "week_end": date_add(week_start, 6),
            "week_number": dates.week_number_since(
                date_col, trunc(date_col, "year"), first_weekday
            ),
        }
    )


def localized_date_names(date_col: str, culture: str) -> dict[str, Column]:
    """Return full and abbreviated month and day names for a locale such as ``fr-FR``."""
    patterns = {
        "month_name": "LLLL",
        "day_name": "EEEE",
        "month_abbr": "LLL",
        "day_abbr": "EEE",
    }
    return {
        name: dates.format_localized_date(date_col, fmt, culture)
        for name, fmt in patterns.items()
    }


def add_local_names(
    rows: DataFrame, date_col: str = CALENDAR_DATE, *, culture: str
) -> DataFrame:
    """Add localized month and day names, overwriting any existing English ones."""
    return rows.withColumns(localized_date_names(date_col, culture))


def add_relative_flags(
    rows: DataFrame, date_col: str = CALENDAR_DATE, *, today: date
) -> DataFrame:
    """Flag today, the current month, the current year and dates strictly after today."""
    day = col(date_col)
    today_lit = date_literal(today)
    return rows.withColumns(
        {
            "is_today": day == today_lit,
            "is_this_month": trunc(day, "month") == trunc(today_lit, "month"),
            "is_this_year": F.year(day) == today.year,
            "is_future": day > today_lit,
        }
    )


def add_sequence_numbers(
    rows: DataFrame, date_col: str = CALENDAR_DATE, *, start: date
) -> DataFrame:
    """Add sequence numbers for a calendar that begins on ``start``.

    Day numbers count only dates in the calendar, so ``start`` is day 1 even in mid-year. Month
    and quarter indexes count from January of the first year and are contiguous across years.
    """
    day = col(date_col)
    start_lit = date_literal(start)
    year_offset = F.year(day) - start.year

    def day_of_period(unit: str) -> Column:
        return datediff(day, greatest(period_start(day, unit), start_lit)) + 1

    return rows.withColumns(
        {
            "year_day_number": day_of_period("year"),
            "quarter_day_number": day_of_period("quarter"),
            "year_index": year_offset + 1,
            "quarter_index": year_offset * 4 + F.quarter(day),
            "month_index": year_offset * 12 + F.month(day),
            "week_index": dates.week_number_since(day, start_lit),
        }
    )


def add_prior_dates(
    rows: DataFrame, date_col: str = CALENDAR_DATE, *, start: date
) -> DataFrame:
    """Add the corresponding date in the prior month, quarter and year; null if before ``start``."""

    def prior_date(months: int) -> Column:
        shifted_date = dates.subtract_months(date_col, months)
        return when(shifted_date >= date_literal(start), shifted_date)

    return rows.withColumns(
        {f"prior_{u}_date": prior_date(n) for u, n in dates.MONTHS_PER_UNIT.items()}
    )


def add_year_navigation(rows: DataFrame, date_col: str = CALENDAR_DATE) -> DataFrame:
    """Add the year start date, prior year and prior quarter key."""
    prior_quarter_date = add_months(date_col, -3)
    return rows.withColumns(
        {
            "year_start": period_start(date_col, "year"),
            "prior_year": F.year(date_col) - 1,
            "prior_quarter_key": F.year(prior_quarter_date) * 10
            + F.quarter(prior_quarter_date),
        }
    )


def add_warehouse_keys(rows: DataFrame, date_col: str = CALENDAR_DATE) -> DataFrame:
    """Add an integer key for each level of the date hierarchy, plus short labels."""
    day = col(date_col)
    year = F.year(day)
    month_text, day_text = (
        lpad(part(day).cast("string"), 2, "0") for part in (F.month, F.day)
    )
    return rows.withColumns(
        {
            "date_key": dates.date_key(day),
            "month_key": dates.month_key(day),
            "quarter_key": year * 10 + F.quarter(day),
            "week_key": year * 100 + dates.week_number_since(day, trunc(day, "year")),
            "week_of_month": dates.week_number_since(day, trunc(day, "month")),
            "text_date": concat_parts(month_text, "-", day_text, "-", year),
            "day_of_year": dayofyear(day),
            "month_abbr": monthname(day),
            "day_abbr": dayname(day),
            "year_month": concat_parts(year, " ", monthname(day)),
        }
    )


def add_text_parts(rows: DataFrame, date_col: str = CALENDAR_DATE) -> DataFrame:
    """Add numeric date parts as strings, for reporting tools that would otherwise sum them."""
    parts = {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "week": dates.week_number_since(date_col, trunc(date_col, "year")),
        "day_of_year": dayofyear(date_col),
        "day_of_month": F.day(date_col),
    }
    return rows.withColumns(
        {f"{name}_text": part.cast("string") for name, part in parts.items()}
    )


def add_same_weekday_py(rows: DataFrame, date_col: str = CALENDAR_DATE) -> DataFrame:
    """Add the same weekday 52 weeks earlier, as a date and as a key."""
    prior_year_date = date_sub(date_col, 52 * 7)
    return rows.withColumns(
        {
            "same_weekday_py": prior_year_date,
            "same_weekday_py_key": dates.date_key(prior_year_date),
        }
    )


def add_period_bounds(rows: DataFrame, date_col: str = CALENDAR_DATE) -> DataFrame:
    """Add period boundary timestamps and Y/N flags for month start, month end and weekdays."""
    day = col(date_col)
    month_start = trunc(day, "month")

    def subtract_one_second(timestamp: Column) -> Column:
        return add_seconds(timestamp, lit(-1))

    def to_yn_flag(condition: Column) -> Column:
        return when(condition, "Y").when(~condition, "N")

    return rows.withColumns(
        {
            "month_begins": month_start.cast("timestamp_ntz"),
            "month_ends": subtract_one_second(dates.next_period_start(day, "month")),
            "prior_month_ends": subtract_one_second(month_start),
            "year_ends": subtract_one_second(dates.next_period_start(day, "year")),
            "first_day_yn": to_yn_flag(day == month_start),
            "last_day_yn": to_yn_flag(day == last_day(day)),
            "weekday_yn": to_yn_flag(weekday(day) < 5),
        }
    )


def add_dst(
    rows: DataFrame, date_col: str = CALENDAR_DATE, *, standard_hours: int
) -> DataFrame:
    """Add daylight saving time columns for a zone with a standard UTC offset of ``standard_hours``.

    Uses the 2007 US rule: the second Sunday of March through the first Sunday of November.
    """
    day = col(date_col)

    def sunday_after(month: int, day_of_month: int) -> Column:
        return next_day(make_date(F.year(day), lit(month), lit(day_of_month)), "Sunday")

    dst_start = sunday_after(3, 7)
    dst_end = sunday_after(10, 31)
    is_dst = day.between(dst_start, dst_end)
    std_offset, dst_offset = (
        f"{hours:+03d}:00" for hours in (standard_hours, standard_hours + 1)
    )
    return rows.withColumns(
        {
            "dst_start": dst_start,
            "dst_end": dst_end,
            "dst_flag": is_dst.cast("int"),
            "standard_offset": lit(std_offset),
            "effective_offset": when(is_dst, dst_offset).when(~is_dst, std_offset),
        }
    )


def add_utc_bounds(
    rows: DataFrame, date_col: str = CALENDAR_DATE, *, zone: str
) -> DataFrame:
    """Add the local day's start and exclusive end in UTC, and its length in hours."""

    def midnight_to_utc(day: Column) -> Column:
        return convert_timezone(lit(zone), lit("UTC"), day.cast("timestamp_ntz"))

    lower = midnight_to_utc(col(date_col))
    upper = midnight_to_utc(date_add(date_col, 1))
    hours = integer_divide(
        to_wall_clock_seconds(upper) - to_wall_clock_seconds(lower), 3600
    ).cast("int")
    return rows.withColumns(
        {"utc_lower": lower, "utc_upper": upper, "day_hours": hours}
    )


def assign_local_day(
    fact: DataFrame,
    timestamp_col: str,
    *,
    zone: str,
    offset_minutes_col: str | None = None,
) -> DataFrame:
    """Add ``base_date``, the local date of each row's timestamp in ``zone``.

    Timestamps are treated as UTC unless ``offset_minutes_col`` gives their minutes ahead of UTC.
    """
    utc_ts = col(timestamp_col)
    if offset_minutes_col:
        utc_ts = add_seconds(utc_ts, col(offset_minutes_col).cast("long") * -60)
    local_ts = convert_timezone(lit("UTC"), lit(zone), utc_ts)
    return fact.withColumn("base_date", local_ts.cast("date"))


def add_fiscal(
    rows: DataFrame, date_col: str = CALENDAR_DATE, *, start_month: int
) -> DataFrame:
    """Add the fiscal year, month and week; a fiscal year is named after the year it ends in."""
    year_start = dates.fiscal_year_start(date_col, start_month)
    year_end = last_day(add_months(year_start, 11))
    return rows.withColumns(
        {
            "fiscal_year": F.year(year_end),
            "fiscal_month": pmod(F.month(date_col) - start_month, 12) + 1,
            "fiscal_week": dates.week_number_since(date_col, year_start),
            "fiscal_year_start": year_start,
            "fiscal_year_end": year_end,
            "prior_fiscal_year": F.year(year_end) - 1,
        }
    )


def add_offsets(
    rows: DataFrame, date_col: str = CALENDAR_DATE, *, today: date
) -> DataFrame:
    """Add the offset from ``today`` in each unit: 0 for the current period, negative if past."""
    today_lit = date_literal(today)
    return rows.withColumns(
        {
            f"{u}_offset": period_index(date_col, u) - period_index(today_lit, u)
            for u in dates.UNITS
        }
    )


def add_age_buckets(
    rows: DataFrame,
    date_col: str = CALENDAR_DATE,
    *,
    today: date,
    edges: Sequence[int] = AGE_BUCKETS,
) -> DataFrame:
    """Add ``age_bucket``, the smallest bucket edge greater than the date's age in days.

    The bucket is null for future dates and for ages at or above the largest edge.
    """
    age_days = datediff(date_literal(today), date_col)
    bucket = when(age_days < 0, lit(None).cast("int"))
    for edge in sorted(edges):
        bucket = bucket.when(age_days < edge, edge)
    return rows.withColumn("age_bucket", bucket)


def build_standard_calendar(
    spark: SparkSession, date_range: DateRange, *, today: date, culture: str = "en-US"
) -> DataFrame:
    """Build a published model's calendar with date parts, weeks, flags and navigation columns."""
    return (
        build_calendar(spark, date_range)
        .transform(add_date_parts)
        .transform(add_weeks)
        .transform(add_local_names, culture=culture)
        .transform(add_relative_flags, today=today)
        .transform(add_sequence_numbers, start=date_range.first)
        .transform(add_prior_dates, start=date_range.first)
    )
