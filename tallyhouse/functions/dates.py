"""Calendar arithmetic. A *unit* is a day, week, month, quarter or year; weeks start on Sunday."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofweek,
    element_at,
    expr,
    floor,
    last_day,
    lit,
    month,
    next_day,
    nullif,
    quarter,
    struct,
    to_csv,
    trunc,
    unix_date,
    when,
    year,
)

from tallyhouse.functions import ColumnOrName, as_column

UNITS = ("day", "week", "month", "quarter", "year")
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()

_EPOCH_SUNDAY = date(1970, 1, 4)
_EPOCH_MONTH = date(1970, 1, 1)


def date_literal(day: date) -> Column:
    """Create a date literal."""
    return expr(f"DATE '{day.isoformat()}'")


def period_start(day: ColumnOrName, unit: str) -> Column:
    """Return the first day of the period containing ``day``."""
    if unit == "day":
        return as_column(day)
    if unit == "week":
        return week_start(day)
    return trunc(day, unit)


def next_period_start(day: ColumnOrName, unit: str) -> Column:
    """Return the first day after the period containing ``day``."""
    if unit in MONTHS_PER_UNIT:
        return add_months(trunc(day, unit), MONTHS_PER_UNIT[unit])
    return date_add(period_start(day, unit), 7 if unit == "week" else 1)


def period_end(day: ColumnOrName, unit: str) -> Column:
    """Return the last day of the period containing ``day``."""
    return date_sub(next_period_start(day, unit), 1)


def period_index(day: ColumnOrName, unit: str) -> Column:
    """Return the index of the period containing ``day``; consecutive periods differ by one."""
    if unit == "day":
        return unix_date(day)
    if unit == "week":
        return floor(datediff(day, date_literal(_EPOCH_SUNDAY)) / 7).cast("int")
    years = year(day) - _EPOCH_MONTH.year
    if unit == "month":
        return years * 12 + month(day) - 1
    if unit == "quarter":
        return years * 4 + quarter(day) - 1
    return years


def period_start_from_index(index: Column, unit: str) -> Column:
    """Return the first day of the period with the given :func:`period_index`."""
    if unit == "day":
        return date_from_unix_date(index)
    if unit == "week":
        return date_add(date_literal(_EPOCH_SUNDAY), index * 7)
    return add_months(date_literal(_EPOCH_MONTH), index * MONTHS_PER_UNIT[unit])


def subtract_months(day: ColumnOrName, months: int) -> Column:
    """Subtract a number of months from ``day``.

    A month end maps to a month end; other dates keep their day of month, capped at the target
    month's length.
    """
    earlier = add_months(day, -months)
    return when(as_column(day) == last_day(day), last_day(earlier)).otherwise(earlier)


def week_start(day: ColumnOrName, first_weekday: str = "Sunday") -> Column:
    """Return the latest ``first_weekday`` on or before ``day``."""
    return date_sub(next_day(day, first_weekday), 7)


def week_number_since(
    day: ColumnOrName, start: Column, first_weekday: str = "Sunday"
) -> Column:
    """Return a week number that is 1 on ``start`` and increments each later ``first_weekday``."""
    days = datediff(day, week_start(start, first_weekday))
    return (floor(days / 7) + 1).cast("int")


def fiscal_year_start(day: ColumnOrName, start_month: int) -> Column:
    """Return the most recent first day of ``start_month`` on or before ``day``."""
    return add_months(trunc(add_months(day, 1 - start_month), "year"), start_month - 1)


def month_key(day: ColumnOrName) -> Column:
    """Convert a date to a ``yyyyMM`` integer key."""
    return year(day) * 100 + month(day)


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return month_key(day) * 100 + F.day(day)


def month_name(day: ColumnOrName) -> Column:
    """Return the month's full English name."""
    return element_at(lit(MONTH_NAMES), month(day))


def day_name(day: ColumnOrName) -> Column:
    """Return the weekday's full English name."""
    return element_at(lit(DAY_NAMES), dayofweek(day))


def format_localized_date(day: ColumnOrName, pattern: str, culture: str) -> Column:
    """Format ``day`` using a locale such as ``de-DE``.

    Uses ``to_csv`` because it accepts a locale, whereas ``date_format`` only supports English.
    """
    options = {"dateFormat": pattern, "locale": culture, "sep": "\t"}
    return nullif(to_csv(struct(day), options), lit(""))
