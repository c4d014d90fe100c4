"""Full refresh of the job monitoring model from the scheduler tables."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from tallyhouse.operators import concurrency, job_definitions, job_log, schedules
from tallyhouse.operators.calendars import get_date_range, build_standard_calendar
from tallyhouse.operators.quality import require_unique
from tallyhouse.operators.snapshots import add_refresh_timestamps
from tallyhouse.operators.time_of_day import time_of_day
from tallyhouse.plans.defaults import BASE_ZONE_STANDARD_HOURS, EXTRACTED_AT
from tallyhouse.sources.schemas import SCHEDULER_TABLES
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.sinks import publish_all
from tallyhouse.sources.tables import load_tables

DIMENSION_KEYS = {
    "jobs": "job_id",
    "categories": "category_id",
    "steps": "step_uid",
    "schedules": "schedule_id",
    "alerts": "alert_id",
    "statuses": "run_status",
    "calendar": "date_key",
    "time_of_day": "time_key",
}
FACT_PARTITIONS = {"job_runs": ["run_day"], "step_runs": ["run_day"]}


def _build_datasets(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    culture: str,
    local_time: datetime,
) -> dict[str, DataFrame]:
    log = job_log.split_log(sources["job_history"])
    steps = sources["job_steps"]
    jobs = job_definitions.add_job_order(sources["agent_jobs"].drop("targets"))
    today = local_time.date()
    run_date_range = get_date_range(log.runs, "run_day")
    yesterday_runs = concurrency.split_runs_by_day(
        log.runs, only_on=today - timedelta(days=1)
    )
    return {
        "step_runs": job_log.join_existing_steps(log.attempts, steps),
        "job_runs": log.runs,
        "job_clash": concurrency.compute_concurrency_per_second(
            yesterday_runs, by=["server_name"]
        ),
        "quarantine": log.rejected,
        "jobs": job_definitions.enrich_jobs(jobs, sources["job_categories"]),
        "job_targets": job_definitions.job_targets(sources["agent_jobs"]),
        "categories": job_definitions.label_categories(sources["job_categories"]),
        "steps": job_definitions.build_step_dimension(steps, jobs, keep_orphans=True),
        "packages": job_definitions.build_package_inventory(steps),
        "schedules": schedules.build_schedule_dimension(sources["agent_schedules"]),
        "job_schedules": schedules.job_schedules(sources["agent_schedules"]),
        "alerts": job_definitions.build_alert_dimension(sources["agent_alerts"]),
        "statuses": job_log.statuses(spark),
        "calendar": build_standard_calendar(
            spark, run_date_range, today=today, culture=culture
        ),
        "time_of_day": time_of_day(spark),
    }


def _compute_job_totals(model: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the stored datasets to one row per job that is defined or has run."""
    run_totals = (
        model["job_runs"]
        .groupBy("job_id")
        .agg(
            count("*").alias("run_count"),
            count_if(job_log.has_failed()).alias("failed_runs"),
            F.sum("duration_seconds").alias("run_seconds"),
            F.min("run_day").alias("first_run_day"),
            F.max("run_day").alias("last_run_day"),
        )
    )
    totals = model["jobs"].join(run_totals, "job_id", "full")
    count_exprs = {
        "steps": count("*").alias("step_count"),
        "alerts": count("*").alias("alert_count"),
        "job_schedules": count_distinct("schedule_id").alias("schedule_count"),
        "step_runs": count("*").alias("step_run_count"),
    }
    for name, count_expr in count_exprs.items():
        totals = totals.join(
            model[name].groupBy("job_id").agg(count_expr), "job_id", "left"
        )
    count_cols = "step_count alert_count schedule_count run_count failed_runs step_run_count".split()
    return totals.fillna(0, count_cols).select(
        "job_id",
        "job_name",
        "category_name",
        *count_cols,
        "run_seconds",
        "first_run_day",
        "last_run_day",
    )


def monitoring_model_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    culture: str = "en-US",
    as_of: datetime = EXTRACTED_AT,
    offset_hours: int = BASE_ZONE_STANDARD_HOURS,
) -> DataFrame:
    """Overwrite every dataset in the monitoring model and return per-job totals.

    ``as_of`` is the refresh time in UTC; it determines the current date but does not filter runs.
    A duplicate dimension key fails the job before anything is written. The datasets are published
    atomically, so readers still see the previous versions if the job fails.
    """
    sources = dict(zip(SCHEDULER_TABLES, load_tables(spark, source, *SCHEDULER_TABLES)))
    model = _build_datasets(
        spark, sources, culture, as_of + timedelta(hours=offset_hours)
    )
    require_unique(
        {name: model[name].select(key) for name, key in DIMENSION_KEYS.items()}
    )

    one_row = spark.range(1, numPartitions=1).select()
    model["refresh_time"] = add_refresh_timestamps(one_row, as_of, offset_hours)
    target = target or new_scratch_path(spark, "monitoring")
    stored = publish_all(model, target, partition_by=FACT_PARTITIONS)
    return add_refresh_timestamps(_compute_job_totals(stored), as_of, offset_hours)
