"""Job log reports. Each report deduplicates entries and excludes invalid ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.functions.clock import second_of_day, shift_number
from tallyhouse.functions.dates import day_name
from tallyhouse.operators import job_log, run_statistics
from tallyhouse.operators.calendars import DateRange
from tallyhouse.operators.job_definitions import (
    build_package_inventory,
    with_category_name,
)
from tallyhouse.operators.job_log import (
    SERVER_JOB_KEY,
    JOB_OUTCOME_STEP_ID,
    has_failed,
    job_runs,
)
from tallyhouse.operators.sketches import approx_percentiles
from tallyhouse.operators.time_intelligence import Sum, measure_pack
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import load_tables, read_table

DURATION_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def step_runs(spark: SparkSession, source: str) -> DataFrame:
    """Return the start, end and duration of every attempt at a step that still exists."""
    return job_log.step_runs(
        *load_tables(spark, source, "job_history", "job_steps")
    ).select(
        "instance_id",
        *SERVER_JOB_KEY,
        "step_id",
        "step_uid",
        "step_name",
        "run_status",
        "started_at",
        "ended_at",
        "duration_seconds",
    )


def runs_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate run counts, job counts and duration by day, category and status.

    Deleted jobs have a null category.
    """
    history, jobs, categories = load_tables(
        spark, source, "job_history", "agent_jobs", "job_categories"
    )
    return run_statistics.summarize_runs_by_status(
        job_runs(history, details=["job_id", "run_status"]),
        with_category_name(jobs, categories),
        by=["run_day", "category_name"],
    )


def run_duration_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute run and failure counts and total/mean/min/max duration per job, across servers."""
    runs = job_runs(
        read_table(spark, source, "job_history"), details=["job_id", "run_status"]
    )
    return run_statistics.compute_duration_stats(runs, by=["job_id"])


def run_duration_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute the change in duration from the first run to the last, per server and job."""
    runs = job_runs(read_table(spark, source, "job_history"), details=SERVER_JOB_KEY)
    return run_statistics.compute_duration_drift(runs, by=SERVER_JOB_KEY)


def step_run_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute execution, failure and duration stats per step, with job subtotals as step 0."""
    history, steps = load_tables(spark, source, "job_history", "job_steps")
    attempts = job_log.get_step_attempts(history, details=["job_id", "run_status"])
    return run_statistics.compute_step_stats(attempts, steps)


def package_run_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute execution, failure and duration stats per package, across all steps that run it."""
    history, steps = load_tables(spark, source, "job_history", "job_steps")
    attempts = job_log.get_step_attempts(history, details=["job_id", "run_status"])
    step_key = ["job_id", "step_id"]
    package_key = ["package_server", "package_folder", "package_name"]
    step_stats = run_statistics.compute_duration_stats(attempts, step_key).join(
        build_package_inventory(steps), step_key
    )
    return run_statistics.roll_up_duration_stats(step_stats, package_key)


def runs_by_weekday_shift(spark: SparkSession, source: str) -> DataFrame:
    """Compute run, failure and duration stats by server, start weekday and start shift."""
    runs = job_runs(
        read_table(spark, source, "job_history"), details=["server_name", "run_status"]
    )
    enriched = runs.withColumns(
        {
            "day_name": day_name("run_day"),
            "shift_number": shift_number(second_of_day("started_at")),
        }
    )
    return run_statistics.compute_duration_stats(
        enriched, by=["server_name", "day_name", "shift_number"]
    )


def job_runtime_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each job's runtime per run day, with MTD, prior MTD and a 30-day moving average."""
    runs = job_runs(read_table(spark, source, "job_history"), details=["job_id"])
    trend = measure_pack(
        runs,
        "run_day",
        [Sum("seconds", "duration_seconds")],
        ["value", "mtd", "pmtd", "average_30d"],
        grain="day",
        by=["job_id"],
        # Only days with runs are reported, so there is no need to scan the log for its date range.
        calendar=DateRange(date.min, date.max),
        dense=False,
    )
    return trend.filter(col("seconds").isNotNull()).select(
        "job_id",
        col("period_start").alias("run_day"),
        col("seconds").alias("run_seconds"),
        "seconds_mtd",
        "seconds_pmtd",
        col("seconds_average_30d").alias("average_30"),
    )


def failed_run_cause(spark: SparkSession, source: str) -> DataFrame:
    """Count each unsuccessful run's failed step attempts; report the last to start as the cause."""
    history, steps = load_tables(spark, source, "job_history", "job_steps")
    detail_cols = [*job_log.RUN_DETAIL_COLUMNS, "step_id", "message"]
    failures = materialize(
        job_log.log_entries(history.filter(has_failed()), detail_cols), "failures"
    )
    attempts = failures.filter(col("step_id") > JOB_OUTCOME_STEP_ID)
    run_cols = ["instance_id", *SERVER_JOB_KEY, "run_status", "started_at"]
    runs = failures.filter(col("step_id") == JOB_OUTCOME_STEP_ID).select(
        *run_cols, "ended_at"
    )

    run_stats = run_statistics.add_attempt_stats(
        runs, attempts, by=SERVER_JOB_KEY
    ).select(
        *run_cols,
        col("attempt_count").alias("failed_attempts"),
        col("last_attempt_id").alias("cause_instance_id"),
    )
    step_names = steps.select("job_id", "step_id", "step_name")
    causes = attempts.join(step_names, ["job_id", "step_id"], "left").select(
        col("instance_id").alias("entry"),
        *(
            col(name).alias(f"cause_{name}")
            for name in ("step_id", "step_name", "message")
        ),
    )
    # Avoid skew on null join keys: a run without a cause uses its own ID, which matches no attempt.
    join_key = coalesce("cause_instance_id", "instance_id")
    return (
        run_stats.withColumn("entry", join_key)
        .join(causes, "entry", "left")
        .drop("entry")
    )


def slow_runs(spark: SparkSession, source: str, *, factor: float = 2) -> DataFrame:
    """Return successful runs that took more than ``factor`` times their job's exact median."""
    successes = read_table(spark, source, "job_history").filter(~has_failed())
    runs = job_runs(successes, details=SERVER_JOB_KEY).drop("run_day", "ended_at")
    return run_statistics.slow_runs(runs, by=["job_id"], factor=factor)


def approx_duration_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate duration percentiles per server, separately for job runs and step attempts."""
    row_kind = when(col("step_id") == JOB_OUTCOME_STEP_ID, "job").otherwise("step")
    history = read_table(spark, source, "job_history").filter(
        col("step_id") >= JOB_OUTCOME_STEP_ID
    )
    group_cols = ["server_name", "row_kind"]
    entries = job_log.log_entries(
        history.withColumn("row_kind", row_kind), details=group_cols
    )
    estimates = approx_percentiles(
        entries, "duration_seconds", DURATION_PERCENTILES, group_cols
    )
    return estimates.withColumnsRenamed(
        {"value_count": "row_count", "maximum": "max_seconds"}
    )
