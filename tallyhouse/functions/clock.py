"""Wall-clock time expressions: every day has 86,400 seconds and no time zone applies."""

from collections.abc import Sequence
from datetime import datetime, time
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, pmod, timestamp_add, when

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.numbers import integer_divide

SECONDS_PER_DAY = 86_400


class Shift(NamedTuple):
    """A work shift, which lasts until the next one begins."""

    number: int
    begins: time

    @property
    def first_second(self) -> int:
        """The shift's start time in seconds since midnight."""
        return self.begins.hour * 3600 + self.begins.minute * 60 + self.begins.second


# The standard work shifts: night, day and evening.
SHIFTS = (Shift(3, time(0, 0)), Shift(1, time(7, 0)), Shift(2, time(15, 30)))


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal with the same wall-clock time on every machine."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add seconds to a ``timestamp_ntz``, treating a date as midnight."""
    return timestamp_add("SECOND", seconds, as_column(timestamp).cast("timestamp_ntz"))


def to_wall_clock_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds, for ordering and subtraction."""
    return (as_column(timestamp) - timestamp_literal(datetime.min)).cast("long")


def second_of_day(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since midnight for a ``timestamp_ntz``."""
    return pmod(to_wall_clock_seconds(timestamp), SECONDS_PER_DAY)


def split_time_of_day(second: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split seconds since midnight into hour, minute and second."""
    return (
        integer_divide(second, 3600).cast("int"),
        (integer_divide(second, 60) % 60).cast("int"),
        (as_column(second) % 60).cast("int"),
    )


def time_key(second: ColumnOrName) -> Column:
    """Convert seconds since midnight to an ``HHmmss`` integer key."""
    hours, minutes, seconds = split_time_of_day(second)
    return hours * 10_000 + minutes * 100 + seconds


def format_time_of_day(second: ColumnOrName) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    hours, minutes, seconds = (
        lpad(part.cast("string"), 2, "0") for part in split_time_of_day(second)
    )
    return concat(hours, lit(":"), minutes, lit(":"), seconds)


def duration_text(seconds: ColumnOrName) -> Column:
    """Format whole seconds as ``HH:MM:SS``, prefixed by ``1 day`` or ``N days`` from 24 hours."""
    days = integer_divide(seconds, SECONDS_PER_DAY)
    days_prefix = (
        when(days == 0, "")
        .when(days == 1, "1 day ")
        .otherwise(concat(days.cast("string"), lit(" days ")))
    )
    return concat(days_prefix, format_time_of_day(as_column(seconds) % SECONDS_PER_DAY))


def shift_number(second: ColumnOrName, shifts: Sequence[Shift] = SHIFTS) -> Column:
    """Return the shift number for a second of the day; the latest shift wraps past midnight."""
    second = as_column(second)
    shifts_desc = sorted(shifts, key=lambda shift: shift.begins, reverse=True)
    number = when(second < shifts_desc[-1].first_second, shifts_desc[0].number)
    for shift in shifts_desc:
        number = number.when(second >= shift.first_second, shift.number)
    return number
