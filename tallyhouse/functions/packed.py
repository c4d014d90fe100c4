"""Decoders for the scheduler's packed integers. Invalid values decode to null and never raise.

Keep these expressions small. The optimizer inlines them into every filter on a decoded column, and
generated code that exceeds the JVM's method size limit for JIT compilation runs ten times slower.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_make_timestamp_ntz, when

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.clock import add_seconds
from tallyhouse.functions.numbers import integer_divide

# The date range supported by the scheduler's database.
EARLIEST_DATE = 1753_01_01
LATEST_DATE = 9999_12_31


def _seconds(packed: Column) -> Column:
    """Convert ``HHmmss`` to seconds; the encoding counts a minute as 100 and an hour as 10,000."""
    return (
        packed
        - integer_divide(packed, 100) * 40
        - integer_divide(packed, 10_000) * 2400
    )


def packed_date(value: ColumnOrName) -> Column:
    """Decode ``yyyyMMdd`` to a date; null for 0 (meaning "never") and for invalid dates."""
    packed, zero = as_column(value), lit(0)
    year = integer_divide(packed, 10_000)
    month = integer_divide(packed, 100) % 100
    day = packed % 100
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(packed.between(EARLIEST_DATE, LATEST_DATE), midnight.cast("date"))


def packed_time(value: ColumnOrName) -> Column:
    """Decode ``HHmmss`` to the second of the day; 0 is midnight."""
    packed = as_column(value)
    is_valid = (
        packed.between(0, 23_59_59) & (packed % 10_000 < 60_00) & (packed % 100 < 60)
    )
    return when(is_valid, _seconds(packed))


def packed_duration(value: ColumnOrName) -> Column:
    """Decode ``H...Hmmss`` to seconds; hours may exceed 99, and negative values return null."""
    packed = as_column(value)
    return when(packed >= 0, _seconds(packed))


def parse_packed_timestamp(day: ColumnOrName, time: ColumnOrName) -> Column:
    """Decode a packed date and time to a ``timestamp_ntz``; null unless both are valid."""
    return add_seconds(packed_date(day), packed_time(time))
