"""Reconcile scheduled starts with actual job runs.

Starts are never expanded into rows, since a schedule may have 86,400 a day. Their count is derived
from the daily active window, and each run is mapped to its planned start by integer division.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_from_unix_date,
    dayofweek,
    explode,
    get,
    getbit,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    size,
    trunc,
    unix_date,
    when,
)

from tallyhouse.functions.clock import SECONDS_PER_DAY
from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.numbers import integer_divide
from tallyhouse.functions.packed import packed_time
from tallyhouse.functions.text import map_code_to_label
from tallyhouse.operators.calendars import DateRange
from tallyhouse.operators.joins import repartition_for_fan_out, spread_join
from tallyhouse.operators.schedules import (
    DAILY,
    RELATIVE_DAY_LABELS,
    MONTHLY,
    MONTHLY_BY_WEEKDAY,
    RELATIVE_INTERVAL_LABELS,
    NON_RECURRING_LABELS,
    WEEKLY,
)
from tallyhouse.sources.scratch import materialize

# Scheduler codes: seconds per sub-day interval unit, the last occurrence in a month, and the
# weekday bitmask for each relative day type (Sunday = 1 through Saturday = 64).
SUBDAY_SECONDS = {2: 1, 4: 60, 8: 3600}
LAST_IN_MONTH = 16
WEEKDAY_MASKS = [1, 2, 4, 8, 16, 32, 64, 0b1111111, 0b0111110, 0b1000001]


def _matches_weekday_mask(mask: Column, day: Column) -> Column:
    return getbit(mask, dayofweek(day) - 1) == 1


def _matches_relative_day(day: Column) -> Column:
    """Return whether ``day`` matches a monthly rule such as second Tuesday or last weekday."""
    mask = get(lit(WEEKDAY_MASKS), col("freq_interval") - 1)
    ordinal_col = "freq_relative_interval"

    def count_matching_days(start: Column, end: Column) -> Column:
        days = sequence(unix_date(start), unix_date(end))
        return size(
            F.filter(
                days, lambda d: _matches_weekday_mask(mask, date_from_unix_date(d))
            )
        )

    is_last = count_matching_days(day, last_day(day)) == 1
    is_nth = F.pow(2, count_matching_days(trunc(day, "month"), day) - 1) == col(
        ordinal_col
    )
    return _matches_weekday_mask(mask, day) & when(
        col(ordinal_col) == LAST_IN_MONTH, is_last
    ).otherwise(is_nth)


def _is_due(day: Column) -> Column:
    freq_type = col("freq_type")
    interval = col("freq_interval")
    return (
        when(freq_type == WEEKLY, _matches_weekday_mask(interval, day))
        .when(freq_type == MONTHLY, F.day(day) == interval)
        .when(freq_type == MONTHLY_BY_WEEKDAY, _matches_relative_day(day))
        .otherwise(freq_type == DAILY)
    )


def undetermined_reason() -> Column:
    """Return the reason a schedule's starts can't be determined, or null if they can.

    Schedules that skip days, weeks or months count from a start date, which the extract lacks.
    """
    freq_type = col("freq_type")
    interval = col("freq_interval")
    recurrence = when(freq_type == DAILY, interval).otherwise(
        col("freq_recurrence_factor")
    )
    has_valid_ordinal = col("freq_relative_interval").isin(*RELATIVE_INTERVAL_LABELS)
    has_valid_day = (
        when(freq_type == WEEKLY, interval.bitwiseAND(0b1111111) != 0)
        .when(freq_type == MONTHLY, interval.between(1, 31))
        .when(
            freq_type == MONTHLY_BY_WEEKDAY,
            interval.isin(*RELATIVE_DAY_LABELS) & has_valid_ordinal,
        )
    )
    active_times = packed_time("active_start_time") + packed_time("active_end_time")
    return (
        when(freq_type.isin(*NON_RECURRING_LABELS), "not_recurring")
        .when(
            ~freq_type.isin(DAILY, WEEKLY, MONTHLY, MONTHLY_BY_WEEKDAY), "unknown_type"
        )
        .when(recurrence > 1, "needs_start_date")
        .when((recurrence < 1) | ~has_valid_day, "names_no_day")
        .when(active_times.isNull(), "bad_time")
    )


def undetermined_schedules(schedules: DataFrame) -> DataFrame:
    """Return the enabled schedules whose starts can't be determined, each with its ``reason``."""
    with_reason = schedules.filter("enabled != 0").withColumn(
        "reason", undetermined_reason()
    )
    projected = with_reason.select(
        "schedule_id", "server_name", "schedule_name", "reason"
    )
    return projected.dropna(subset="reason")


def planned_days(
    schedules: DataFrame, jobs: DataFrame, date_range: DateRange
) -> DataFrame:
    """Count ``planned_starts`` per enabled schedule, enabled attached job and ``due_day``.

    Starts begin at ``first_second`` of the day and repeat every ``step_seconds``. If the active
    window ends before it begins, only the first start is planned.
    """
    window_start = packed_time("active_start_time")
    window_end = packed_time("active_end_time")
    unit_seconds = map_code_to_label("freq_subday_type", SUBDAY_SECONDS).cast("long")
    step = unit_seconds * col("freq_subday_interval")
    step = when(step > 0, step).otherwise(SECONDS_PER_DAY)
    scheduled_jobs = (
        schedules.filter((col("enabled") != 0) & undetermined_reason().isNull())
        .withColumn("job_id", explode(array_distinct("attached_jobs.job_id")))
        .join(jobs.filter("enabled != 0").select("job_id"), "job_id", "left_semi")
    )
    day = col("due_day")
    return (
        repartition_for_fan_out(scheduled_jobs, ["schedule_id", "job_id"])
        .withColumn("_elapsed", explode(sequence(lit(0), lit(date_range.days))))
        .withColumn("due_day", date_add(date_literal(date_range.first), "_elapsed"))
        .filter(date_range.holds(day) & _is_due(day))
        .select(
            "schedule_id",
            "job_id",
            day,
            window_start.alias("first_second"),
            step.alias("step_seconds"),
            (
                integer_divide(greatest(window_end - window_start, lit(0)), step) + 1
            ).alias("planned_starts"),
        )
    )


def missed_starts(planned: DataFrame, actual_starts: DataFrame) -> DataFrame:
    """Count ``missed_starts`` for each row of :func:`planned_days`.

    A planned start is missed if no run of the job begins from then until the next one or midnight.
    ``actual_starts`` is a materialized table of each job run's ``run_day`` and ``start_second``.
    """
    planned = materialize(planned, "planned-days")
    keys = ["schedule_id", "job_id", "due_day"]
    offset_seconds = col("start_second") - col("first_second")
    planned_count = col("planned_starts")
    start_index = least(
        integer_divide(offset_seconds, "step_seconds"), planned_count - 1
    )
    matched_counts = (
        spread_join(
            planned, actual_starts.withColumnRenamed("run_day", "due_day"), keys[1:]
        )
        .filter(offset_seconds >= 0)
        .groupBy(*keys)
        .agg(count_distinct(start_index).alias("served"))
    )
    missed_count = (planned_count - coalesce("served", lit(0))).alias("missed_starts")
    return planned.join(matched_counts, keys, "left").select(
        *keys, planned_count, missed_count
    )
