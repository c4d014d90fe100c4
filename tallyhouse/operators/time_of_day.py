"""The time-of-day dimension: one row per second, with labels and work shifts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lpad, when

from tallyhouse.functions import clock
from tallyhouse.functions.clock import (
    SECONDS_PER_DAY,
    SHIFTS,
    Shift,
    format_time_of_day,
)
from tallyhouse.functions.packed import packed_time
from tallyhouse.functions.text import concat_parts


def _twelve_hour_label(hours: Column, minutes: Column) -> Column:
    am_pm = when(hours < 12, " AM").otherwise(" PM")
    return concat_parts(
        (hours + 11) % 12 + 1, ":", lpad(minutes.cast("string"), 2, "0"), am_pm
    )


def add_shift(
    df: DataFrame, time_key_col: str = "time_key", shifts: Sequence[Shift] = SHIFTS
) -> DataFrame:
    """Add the work shift number and name for an ``HHmmss`` time key."""
    shift_number = clock.shift_number(packed_time(time_key_col), shifts)
    return df.withColumn("shift_number", shift_number).withColumn(
        "shift_name", concat_parts("Shift ", col("shift_number"))
    )


def time_of_day(spark: SparkSession, shifts: Sequence[Shift] = SHIFTS) -> DataFrame:
    """Build one row per second of the day. ``minute_key`` is 0-based; ``second_key`` is 1-based."""
    second_of_day = col("id").cast("int")
    hours, minutes, seconds = clock.split_time_of_day(second_of_day)
    time_df = spark.range(SECONDS_PER_DAY, numPartitions=1).select(
        clock.time_key(second_of_day).alias("time_key"),
        hours.alias("hour_number"),
        minutes.alias("minute_number"),
        seconds.alias("second_number"),
        (hours * 60 + minutes).alias("minute_key"),
        (second_of_day + 1).alias("second_key"),
        _twelve_hour_label(hours, lit(0)).alias("hour_label"),
        _twelve_hour_label(hours, minutes).alias("minute_label"),
        format_time_of_day(hours * 3600).alias("military_hour"),
        format_time_of_day(second_of_day - seconds).alias("military_minute"),
        format_time_of_day(second_of_day).alias("military_time"),
    )
    return add_shift(time_df, shifts=shifts)
