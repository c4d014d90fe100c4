"""Reports on job, step, schedule and alert definitions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import job_definitions, schedules
from tallyhouse.sources.tables import load_tables, read_table


def job_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return each job with its category, owner, name sort order and last run per target."""
    jobs, categories = load_tables(spark, source, "agent_jobs", "job_categories")
    enriched_jobs = job_definitions.enrich_jobs(
        job_definitions.add_job_order(jobs), categories
    )
    job_cols = [
        "server_name",
        "job_name",
        "category_name",
        "job_owner",
        "is_enabled",
        "job_order",
    ]
    return job_definitions.job_targets(enriched_jobs, job_cols)


def step_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return each step of an existing job with a sortable label, retry settings and last run."""
    steps, jobs = load_tables(spark, source, "job_steps", "agent_jobs")
    ordered_jobs = job_definitions.add_job_order(
        jobs.select("job_id", "server_name", "job_name")
    )
    return job_definitions.build_step_dimension(steps, ordered_jobs).drop("step_name")


def package_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Return the package, folder and server for each step that runs a package."""
    return job_definitions.build_package_inventory(
        read_table(spark, source, "job_steps")
    )


def schedule_frequency_text(spark: SparkSession, source: str) -> DataFrame:
    """Decode each schedule's frequency codes to text, such as ``Monday, Friday; every 2 weeks``."""
    decoded = schedules.add_frequency_text(read_table(spark, source, "agent_schedules"))
    return decoded.select("schedule_id", "frequency", "sub_frequency")


def schedule_windows_load(spark: SparkSession, source: str) -> DataFrame:
    """Return each schedule's daily window, shift and jobs, and its server's scheduled job count."""
    schedules_df = read_table(spark, source, "agent_schedules")
    windows = schedules.build_schedule_dimension(schedules_df).select(
        "schedule_id",
        "server_name",
        "full_name",
        "is_enabled",
        "window_start",
        "window_end",
        "shift_number",
        "dependent_jobs",
    )
    return schedules.add_server_job_count(
        windows, schedules.job_schedules(schedules_df)
    )


def next_runs(spark: SparkSession, source: str) -> DataFrame:
    """Return each job attached to a schedule, with the next run stored by the scheduler."""
    schedules_df, jobs = load_tables(spark, source, "agent_schedules", "agent_jobs")
    job_names = jobs.select("job_id", "job_name")
    scheduled_jobs = schedules.job_schedules(schedules_df).join(
        job_names, "job_id", "left"
    )
    return scheduled_jobs.select(
        "schedule_id",
        "entry_number",
        "server_name",
        "schedule_name",
        "job_id",
        "job_name",
        "next_run_date_key",
        "next_run_day",
        "next_run_at",
    )


def alert_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return each alert with its last occurrence, last response and count reset times."""
    alerts = job_definitions.build_alert_dimension(
        read_table(spark, source, "agent_alerts")
    )
    return alerts.select(
        "alert_id",
        "server_name",
        "alert_name",
        "event_source",
        "category_id",
        "job_id",
        "severity",
        "enabled",
        "occurrence_count",
        "database_name",
        "performance_condition",
        *(
            f"{prefix}_{suffix}"
            for prefix in job_definitions.ALERT_TIMESTAMP_PREFIXES
            for suffix in ("day", "at", "clock")
        ),
    )


def category_alert_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return labels and job, alert and occurrence counts per category, including unused ones."""
    tables = load_tables(spark, source, "job_categories", "agent_jobs", "agent_alerts")
    return job_definitions.summarize_categories(*tables)


def job_family_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return job count, scheduled job count and last run duration by server and job name prefix."""
    jobs, categories, schedules_df = load_tables(
        spark, source, "agent_jobs", "job_categories", "agent_schedules"
    )
    return job_definitions.summarize_jobs(
        job_definitions.enrich_jobs(jobs, categories),
        schedules.job_schedules(schedules_df),
        by=["server_name", "job_prefix"],
    )
