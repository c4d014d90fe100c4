"""Arithmetic for reports: exact decimal amounts and null-safe growth calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    floor,
    isnan,
    lit,
    log2,
    signum,
    try_divide,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def money(value: ColumnOrName) -> Column:
    """Cast an amount to a decimal, rounding half up to the cent; null on NaN or overflow."""
    return as_column(value).try_cast(MONEY_TYPE)


def integer_divide(value: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide ``value`` by ``divisor``, truncating toward zero."""
    divisor_col = lit(divisor) if isinstance(divisor, int) else divisor
    return call_function("div", value, divisor_col)


def plus(left: Column, right: Column) -> Column:
    """Return ``left + right``, treating one null operand as 0; null if both are null."""
    return coalesce(left + right, left, right)


def null_safe_subtract(current: Column, previous: Column) -> Column:
    """Return ``current - previous``, treating one null operand as 0; null if both are null."""
    return coalesce(current - previous, current, -previous)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is 0 or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def array_sum(counts: Column) -> Column:
    """Sum the non-null integers in an array; null if there are none."""
    return aggregate(counts, lit(None).cast("long"), plus)


def magnitude_bucket(value: ColumnOrName, buckets_per_doubling: int = 256) -> Column:
    """Return a bucket number that is a monotonically non-decreasing function of ``value``.

    Buckets are logarithmic, so they work for both cents and billions without scanning the data.
    """
    number = as_column(value).cast("double")
    min_exponent = -1075
    bucket = floor((log2(F.abs(number)) - min_exponent) * buckets_per_doubling)
    return when(isnan(number), lit(float("inf"))).otherwise(
        signum(number) * coalesce(bucket, lit(0))
    )
