"""Approximate aggregates using mergeable sketches to avoid shuffling individual keys or values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    nullifzero,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.calendars import CALENDAR_DATE, get_date_range
from tallyhouse.operators.joins import repartition_for_fan_out

# 2**14 registers give a standard error of 0.8%.
REGISTER_BITS = 14
# The rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 10_000


def approx_percentiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Estimate the named percentiles per group, with an exact ``value_count`` and ``maximum``."""
    estimates = percentile_approx(column, list(fractions.values()), accuracy)
    return df.groupBy(*by).agg(
        count(column).alias("value_count"),
        F.max(column).alias("maximum"),
        *(estimates[i].alias(name) for i, name in enumerate(fractions)),
    )


def _estimate_union(left_col: str, right_col: str) -> Column:
    """Estimate the cardinality of the union of two HyperLogLog sketches.

    Empty sketches are not merged: they have Spark's default size, which would reduce the
    precision of the other sketch.
    """
    estimates = [hll_sketch_estimate(sketch) for sketch in (left_col, right_col)]
    union_estimate = hll_sketch_estimate(hll_union(left_col, right_col))
    return when(least(*estimates) == 0, greatest(*estimates)).otherwise(union_estimate)


def approx_trailing_distinct(
    fact: DataFrame,
    date_col: str,
    key_col: str,
    spans: Mapping[str, int | None],
    by: Sequence[str] = (),
    register_bits: int = REGISTER_BITS,
) -> DataFrame:
    """Estimate trailing distinct key counts per group for every day in the fact's date range.

    Each span is a number of days ending on the current day, or ``None`` for year to date. The
    estimate is null if the span contains no keys.

    Sketches don't support removal, so the calendar is split into blocks of the span's length. Each
    span is then the tail of one block plus the head of the next. Both are cumulative unions, so
    the number of merges per day is constant regardless of span length.
    """
    start_date, end_date = map(date_literal, get_date_range(fact, date_col))
    day = col(CALENDAR_DATE)
    sketches = fact.groupBy(*by, col(date_col).cast("date").alias("fact_day")).agg(
        hll_sketch_agg(key_col, register_bits).alias("sketch")
    )
    # Fill date gaps: each fact date generates the missing dates after it, and the group's first
    # fact date also generates those before it.
    date_window = Window.partitionBy(*by).orderBy("fact_day")
    date_sequence = sequence(
        when(row_number().over(date_window) == 1, start_date).otherwise(
            col("fact_day")
        ),
        coalesce(date_sub(lead("fact_day").over(date_window), 1), end_date),
    )
    gap_filled = (
        repartition_for_fan_out(sketches.filter(isnotnull("fact_day")), by)
        .withColumn("stretch", date_sequence)
        .withColumn(CALENDAR_DATE, explode("stretch"))
        .withColumn("entering", when(day == col("fact_day"), col("sketch")))
    )

    def assign_block(span_days: int | None) -> Column:
        """Return a struct of the day's block and the sketch that leaves the span on that day."""
        if span_days is None:
            return struct(year(day).alias("block"), lit(None).alias("leaving"))
        # Count blocks back from the end date so that every block with a tail is complete.
        block = floor(datediff(end_date, day) / span_days)
        leaving = lag("entering", span_days).over(Window.partitionBy(*by).orderBy(day))
        return struct(block.alias("block"), leaving.alias("leaving"))

    block_window = Window.partitionBy(*by, "span", "block")
    tail_window = block_window.orderBy(day.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    estimates = (
        gap_filled.withColumn("places", array(*map(assign_block, spans.values())))
        .select(*by, day, "entering", posexplode("places").alias("span", "place"))
        .select(*by, day, "entering", "span", "place.*")
        .withColumn(
            "head", hll_union_agg("entering", True).over(block_window.orderBy(day))
        )
        .withColumn("tail", hll_union_agg("leaving", True).over(tail_window))
        .select(*by, day, "span", _estimate_union("head", "tail").alias("estimate"))
    )
    estimate = nullifzero("estimate")
    return estimates.groupBy(day, *by).agg(
        *(
            F.max(when(col("span") == i, estimate)).alias(name)
            for i, name in enumerate(spans)
        )
    )
