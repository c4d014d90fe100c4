"""Decode the scheduler's stored schedules into readable form. Next runs are not calculated here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    getbit,
    lit,
    nullif,
    posexplode,
    when,
)

from tallyhouse.functions.clock import SECONDS_PER_DAY, format_time_of_day, shift_number
from tallyhouse.functions.dates import DAY_NAMES
from tallyhouse.functions.packed import packed_time
from tallyhouse.functions.text import map_code_to_label, concat_parts
from tallyhouse.operators.job_log import decode_packed
from tallyhouse.operators.joins import lookup

# The scheduler's frequency codes and their display labels.
DAILY = 4
WEEKLY = 8
MONTHLY = 16
MONTHLY_BY_WEEKDAY = 32
NON_RECURRING_LABELS = {1: "Once", 64: "StartUp", 128: "Idle"}
MONTH_INTERVALS = {1: "month", 2: "second month", 3: "third month"}
RELATIVE_INTERVAL_LABELS = {
    1: "First",
    2: "Second",
    4: "Third",
    8: "Fourth",
    16: "Last",
}
RELATIVE_DAY_LABELS = dict(
    enumerate([*DAY_NAMES, "Day", "Weekday", "Weekend"], start=1)
)
SUBDAY_UNITS = {2: "seconds", 4: "minutes", 8: "hours"}


def _recurrence_text(every_period_label: str, units: str) -> Column:
    factor = col("freq_recurrence_factor")
    return when(factor == 1, f"; {every_period_label}").when(
        factor != 0, concat_parts("; every ", factor, f" {units}")
    )


def _weekday_names(mask: Column) -> Column:
    days = (when(getbit(mask, lit(bit)) == 1, day) for bit, day in enumerate(DAY_NAMES))
    return nullif(concat_ws(", ", *days), lit(""))


def add_frequency_text(schedules: DataFrame) -> DataFrame:
    """Add ``frequency`` (which days a schedule fires) and ``sub_frequency`` (how often per day).

    ``frequency`` is null if the codes are unknown or select no days.
    """
    freq_type, interval, factor = map(
        col, ("freq_type", "freq_interval", "freq_recurrence_factor")
    )
    daily = when(interval == 1, "Daily").otherwise(
        concat_parts("Every ", interval, " days")
    )
    weekly = concat_parts(_weekday_names(interval), _recurrence_text("weekly", "weeks"))
    months = coalesce(
        map_code_to_label(factor, MONTH_INTERVALS), concat_parts(factor, "th month")
    )
    monthly_by_weekday = concat_parts(
        map_code_to_label("freq_relative_interval", RELATIVE_INTERVAL_LABELS),
        " ",
        map_code_to_label(interval, RELATIVE_DAY_LABELS),
        _recurrence_text("monthly", "months"),
    )
    frequency = (
        when(freq_type == DAILY, daily)
        .when(freq_type == WEEKLY, weekly)
        .when(
            freq_type == MONTHLY,
            concat_parts("On day ", interval, " of every ", months),
        )
        .when(freq_type == MONTHLY_BY_WEEKDAY, monthly_by_weekday)
        .otherwise(map_code_to_label(freq_type, NON_RECURRING_LABELS))
    )
    unit = map_code_to_label("freq_subday_type", SUBDAY_UNITS)
    sub_frequency = concat_parts("Every ", col("freq_subday_interval"), " ", unit)
    return schedules.withColumns(
        {"frequency": frequency, "sub_frequency": coalesce(sub_frequency, lit("Once"))}
    )


def add_daily_window(schedules: DataFrame) -> DataFrame:
    """Add each schedule's daily active window and the shift in which it starts.

    A schedule that fires once a day gets a one-minute window.
    """
    start = packed_time("active_start_time")
    end = when(
        col("freq_subday_type").isin(*SUBDAY_UNITS), packed_time("active_end_time")
    ).otherwise((start + 60) % SECONDS_PER_DAY)
    return schedules.withColumns(
        {
            "window_start": format_time_of_day(start),
            "window_end": format_time_of_day(end),
            "shift_number": shift_number(start),
        }
    )


def build_schedule_dimension(schedules: DataFrame) -> DataFrame:
    """Build the schedule dimension with frequency labels, active windows and job counts.

    ``dependent_jobs`` is null for schedules with no attached jobs.
    """
    job_count = array_size(array_compact("attached_jobs.job_id"))
    return add_daily_window(add_frequency_text(schedules)).select(
        "schedule_id",
        "server_name",
        "schedule_name",
        concat_parts(col("schedule_name"), " (", col("schedule_id"), ")").alias(
            "full_name"
        ),
        (col("enabled") != 0).alias("is_enabled"),
        "frequency",
        "sub_frequency",
        col("active_start_time").alias("start_time_key"),
        "window_start",
        "window_end",
        "shift_number",
        when(job_count > 0, job_count.cast("long")).alias("dependent_jobs"),
    )


def job_schedules(schedules: DataFrame) -> DataFrame:
    """Build the schedule-job bridge table: one row per attached entry, with its stored next run."""
    entries = schedules.select(
        "*", posexplode("attached_jobs").alias("position", "entry")
    )
    return decode_packed(entries.select("*", "entry.*"), ["next_run"]).select(
        "schedule_id",
        (col("position") + 1).alias("entry_number"),
        "server_name",
        "schedule_name",
        "job_id",
        col("next_run_date").alias("next_run_date_key"),
        "next_run_day",
        "next_run_at",
    )


def add_server_job_count(dimension: DataFrame, bridge: DataFrame) -> DataFrame:
    """Add ``server_scheduled_jobs``, the number of distinct scheduled jobs on the same server."""
    job_counts = bridge.groupBy("server_name").agg(
        count_distinct("job_id").alias("server_scheduled_jobs")
    )
    return lookup(dimension, job_counts, ["server_name"]).fillna(
        0, ["server_scheduled_jobs"]
    )
