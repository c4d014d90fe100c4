"""Job concurrency reports: which jobs overlapped on each server, and when."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.clock import add_seconds, format_time_of_day
from tallyhouse.functions.numbers import integer_divide
from tallyhouse.operators import concurrency
from tallyhouse.operators.job_log import SERVER_JOB_KEY, may_overlap_day, job_runs
from tallyhouse.operators.schedules import job_schedules
from tallyhouse.plans.defaults import EXTRACTED_AT
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.sinks import read_stored, replace_partition
from tallyhouse.sources.tables import load_tables, read_table


def compute_concurrency_for_day(history: DataFrame, day: date) -> DataFrame:
    """Count active runs per server and busy second of ``day``, including runs started earlier."""
    runs = job_runs(history.filter(may_overlap_day(day)), details=["server_name"])
    return concurrency.compute_concurrency_per_second(
        concurrency.split_runs_by_day(runs, day), by=["server_name"]
    )


def job_clash_prior_day(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    today: date = EXTRACTED_AT.date(),
) -> DataFrame:
    """Write per-second job concurrency by server for yesterday, the last complete day.

    Overwrites and returns only that day's partition of ``<target>/job_clash_by_day``.
    """
    yesterday = today - timedelta(days=1)
    concurrency_df = compute_concurrency_for_day(
        read_table(spark, source, "job_history"), yesterday
    )
    path = f"{target or new_scratch_path(spark, 'clash')}/job_clash_by_day"
    replace_partition(concurrency_df, path, {"clash_date": yesterday})
    stored_df = read_stored(spark, path, concurrency_df.schema)
    return stored_df.filter(stored_df["clash_date"] == yesterday)


def _summarize_server_concurrency(
    spark: SparkSession, source: str, slot_seconds: int
) -> DataFrame:
    runs = job_runs(read_table(spark, source, "job_history"), details=["server_name"])
    return concurrency.summarize_concurrency(
        concurrency.split_runs_by_day(runs), ["server_name"], slot_seconds
    )


def concurrency_by_hour_shift(spark: SparkSession, source: str) -> DataFrame:
    """Return busy seconds and total, peak and mean load per server, day, hour and shift."""
    return _summarize_server_concurrency(
        spark, source, slot_seconds=3600
    ).withColumnRenamed("slot", "hour_number")


def concurrency_by_minute(spark: SparkSession, source: str) -> DataFrame:
    """Return busy seconds and total, peak and mean load per server for each active minute."""
    summary = _summarize_server_concurrency(spark, source, slot_seconds=60)
    key_cols = ("server_name", "clash_date")
    return summary.select(
        *key_cols,
        col("slot").alias("minute_key"),
        format_time_of_day(col("slot") * 60).alias("military_minute"),
        *summary.drop(*key_cols, "slot").columns,
    )


def clashing_job_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return overlapping job pairs per server with overlap count, duration and last occurrence."""
    runs = job_runs(read_table(spark, source, "job_history"), details=SERVER_JOB_KEY)
    return concurrency.find_overlapping_job_pairs(
        concurrency.split_runs_by_day(runs), by=["server_name"]
    )


def next_run_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the end time and server concurrency for each next run stored by the scheduler.

    The expected duration is the job's mean run duration, or zero if the job has never run.
    Disabled jobs and schedules are excluded.
    """
    table_names = "agent_schedules", "agent_jobs", "job_history"
    schedules, jobs, history = load_tables(spark, source, *table_names)
    mean_rounded_up = integer_divide(
        F.sum("duration_seconds") + count("*") - 1, count("*")
    )
    runs = job_runs(history, details=["job_id"])
    expected_durations = runs.groupBy("job_id").agg(
        mean_rounded_up.alias("expected_seconds")
    )
    run_key = (*SERVER_JOB_KEY, "next_run_at")
    is_enabled = col("enabled") != 0
    expected_end = add_seconds("next_run_at", coalesce("expected_seconds", lit(0)))
    upcoming_runs = (
        job_schedules(schedules.filter(is_enabled))
        .select(*run_key)
        .dropna(subset="next_run_at")
        .distinct()
        .join(jobs.filter(is_enabled).select("job_id", "job_name"), "job_id")
        .join(expected_durations, "job_id", "left")
        .select(
            *run_key, "job_name", "expected_seconds", expected_end.alias("expected_end")
        )
    )
    with_overlaps = concurrency.add_overlap_stats(
        upcoming_runs, ["server_name"], "next_run_at", "expected_end"
    )
    return with_overlaps.withColumnRenamed("overlapping", "overlapping_bookings")
