"""Exact summary statistics that scale to groups of any size. Null values are ignored.

Spark's built-in ``percentile``, ``median`` and ``mode`` collect a group's distinct values in one
task's memory. These functions compute value frequencies first and keep them distributed.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    sqrt,
    struct,
    var_pop,
    var_samp,
    when,
)

from tallyhouse.functions.numbers import magnitude_bucket, sum_or_zero
from tallyhouse.operators.running import add_running_totals


def _build_histogram(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Count each value's ``frequency`` per group. Nulls get 0, which preserves all-null groups."""
    return df.groupBy(*by, column).agg(count(column).alias("frequency"))


def compute_percentiles(
    df: DataFrame, column: str, fractions: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``value_count`` and the named percentiles per group.

    With ``n`` values sorted ascending and indexed from 0, percentile ``p`` is at position
    ``p * (n - 1)``, linearly interpolated between the adjacent values.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("a percentile is a fraction from 0 to 1")
    value = col(column)
    ranked = add_running_totals(
        _build_histogram(df, column, by),
        by,
        value,
        magnitude_bucket(value),
        sums=["frequency"],
    )
    end_rank = col("running_frequency")
    start_rank = end_rank - col("frequency")

    def get_value_at(position: Column) -> Column:
        return F.max(
            when((start_rank <= position) & (position < end_rank), value.cast("double"))
        )

    def interpolate_percentile(fraction: float) -> Column:
        position = (col("total_frequency") - 1) * lit(Decimal(str(fraction)))
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        interpolated = low + (high - low) * F.max((position % 1).cast("double"))
        return when(low == high, low).otherwise(interpolated)

    return ranked.groupBy(*by).agg(
        sum_or_zero("frequency").alias("value_count"),
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )


def median(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``value_count`` and ``median`` per group.

    For an even count, the median is the mean of the two middle values.
    """
    return compute_percentiles(df, column, {"median": 0.5}, by)


def mode(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``mode`` and ``mode_count`` per group, breaking ties by the smallest value."""
    most_frequent = F.min(struct((-col("frequency")).alias("rarity"), column))
    return (
        _build_histogram(df, column, by)
        .groupBy(*by)
        .agg(
            most_frequent[column].alias("mode"),
            (-most_frequent["rarity"]).alias("mode_count"),
        )
    )


def _dispersion_columns(column: str) -> list[Column]:
    # Force zero variance for constant values: merging partial means adds floating-point error.
    has_variance = (F.min(column) != F.max(column)).cast("double")
    sample_var = var_samp(column) * has_variance
    population_var = var_pop(column) * has_variance
    return [
        sample_var.alias("sample_variance"),
        population_var.alias("population_variance"),
        sqrt(sample_var).alias("sample_stddev"),
        sqrt(population_var).alias("population_stddev"),
    ]


def compute_dispersion(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``value_count`` and sample/population variance and standard deviation per group."""
    return df.groupBy(*by).agg(
        count(column).alias("value_count"), *_dispersion_columns(column)
    )


def aggregate_per_member(
    fact: DataFrame, measure: Column, grain: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a measure to ``grain`` as ``value``, dropping nulls, for use in any statistic."""
    per_member = fact.groupBy(*by, *grain).agg(measure.alias("value"))
    return per_member.filter(col("value").isNotNull())


def compute_daily_statistics(
    fact: DataFrame, date_col: str, measure: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``value_count``, ``median`` and dispersion over a measure's daily values.

    Each group has at most one value per calendar day, so the built-in median is safe here.
    """
    with_date = fact.withColumn("_day", col(date_col).cast("date"))
    return (
        aggregate_per_member(with_date, measure, ["_day"], by)
        .groupBy(*by)
        .agg(
            count("*").alias("value_count"),
            F.median("value").alias("median"),
            *_dispersion_columns("value"),
        )
    )
