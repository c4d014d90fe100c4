"""Dimensions of the monitoring model for job, step and alert definitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract,
    replace,
    substring_index,
    transform,
    upper,
    when,
)

from tallyhouse.functions.clock import duration_text
from tallyhouse.functions.numbers import array_sum, integer_divide, sum_or_zero
from tallyhouse.functions.packed import packed_duration
from tallyhouse.functions.text import (
    substring_before_last,
    map_code_to_label,
    concat_parts,
)
from tallyhouse.operators.job_log import SUCCEEDED, decode_packed
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.running import add_row_number

# Scheduler codes and names for categories and step types.
CATEGORY_CLASSES = {1: "Job", 2: "Alert", 3: "Operator"}
CATEGORY_TYPES = {1: "Local", 2: "Multiserver", 3: "None"}
REPORTING_CATEGORY = "Report Server"
PACKAGE_SUBSYSTEM = "SSIS"

UNKNOWN_OWNER = "Unknown"
ALERT_TIMESTAMP_PREFIXES = ("last_occurrence", "last_response", "count_reset")

_PACKAGE_PATH_PATTERN = r'\A/(?:ISSERVER|SQL) "([^"]*)"'
_PACKAGE_SERVER_PATTERN = r"/SERVER ([^ ]*)"


def with_category_name(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name``; null for an unknown category."""
    return jobs.join(
        categories.select("category_id", "category_name"), "category_id", "left"
    )


def label_categories(categories: DataFrame) -> DataFrame:
    """Label each category's class and type; replication and reporting jobs get separate classes."""
    name = col("category_name")
    base_class = map_code_to_label("category_class", CATEGORY_CLASSES)
    is_job_category = base_class == "Job"
    class_label = (
        when(is_job_category & lower(name).startswith("repl"), "Replication")
        .when(is_job_category & (name == REPORTING_CATEGORY), "Reports")
        .otherwise(base_class)
    )
    return categories.select(
        "category_id",
        name,
        class_label.alias("class_label"),
        map_code_to_label("category_type", CATEGORY_TYPES).alias("type_label"),
    )


def add_job_order(jobs: DataFrame) -> DataFrame:
    """Add ``job_order``, a 1-based row number per server, ordered by job name and then id."""
    numbered = add_row_number(
        jobs, ["server_name"], ["job_name", "job_id"], "job_order"
    )
    return numbered.withColumn("job_order", col("job_order").cast("int"))


def job_prefix() -> Column:
    """Return the job name up to the first ``_`` or ``-``.

    Reporting jobs have generated names, so they all use their category name as the prefix.
    """
    prefix = regexp_extract("job_name", r"\A[^_-]*", 0)
    return when(
        col("category_name") == REPORTING_CATEGORY, REPORTING_CATEGORY
    ).otherwise(prefix)


def enrich_jobs(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name``, ``job_owner``, ``is_enabled`` and ``job_prefix``."""
    return with_category_name(jobs, categories).withColumns(
        {
            "job_owner": coalesce("owner_name", lit(UNKNOWN_OWNER)),
            "is_enabled": col("enabled") != 0,
            "job_prefix": job_prefix(),
        }
    )


def job_targets(jobs: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return each job's last run per target server, along with the job's ``extra_columns``.

    Targets are numbered from 1; a job with no targets gets one row with number 0.
    """
    targets = jobs.select(
        "job_id",
        *extra_columns,
        posexplode_outer("targets").alias("position", "target"),
    ).select("*", "target.*")
    outcome = coalesce("last_run_outcome", lit(0))
    return decode_packed(targets, ["last_run"], ["last_run"]).select(
        "job_id",
        coalesce(col("position") + 1, lit(0)).alias("target_number"),
        *extra_columns,
        "target_server",
        "last_run_day",
        "last_run_at",
        "last_run_seconds",
        outcome.alias("last_run_outcome"),
        (outcome == SUCCEEDED).alias("succeeded"),
        "last_outcome_message",
    )


def summarize_jobs(
    jobs: DataFrame, scheduled_jobs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the job count, scheduled job count and total last-run duration per group."""
    scheduled_ids = (
        scheduled_jobs.select("job_id").distinct().withColumn("_scheduled", lit(True))
    )
    seconds = sum_or_zero(
        array_sum(transform("targets.last_run_duration", packed_duration))
    )
    return (
        jobs.join(scheduled_ids, "job_id", "left")
        .groupBy(*by)
        .agg(
            count("*").alias("job_count"),
            count("_scheduled").alias("scheduled_jobs"),
            seconds.alias("last_run_seconds"),
        )
        .withColumn("last_run_text", duration_text("last_run_seconds"))
    )


def build_step_dimension(
    steps: DataFrame, ordered_jobs: DataFrame, *, keep_orphans: bool = False
) -> DataFrame:
    """Return each step with its label, sort order within its server and last-run details.

    ``ordered_jobs`` comes from :func:`add_job_order`. ``last_run_at`` is null unless the last run
    succeeded. Steps of deleted jobs are dropped unless ``keep_orphans`` is set.
    """
    jobs = ordered_jobs.select("job_id", "server_name", "job_name", "job_order")
    joined = steps.join(jobs, "job_id", "left" if keep_orphans else "inner")
    succeeded = col("last_run_outcome") == SUCCEEDED
    id_columns = [
        "step_uid",
        "job_id",
        "step_id",
        "server_name",
        "job_name",
        "job_order",
    ]
    enriched = decode_packed(joined, ["last_run"], ["last_run"]).select(
        *id_columns,
        "step_name",
        concat_parts(col("step_name"), " (", col("job_order"), ")").alias("step_label"),
        "subsystem",
        "database_name",
        "retry_attempts",
        "retry_interval",
        "last_run_outcome",
        "last_run_seconds",
        integer_divide(col("last_run_seconds") + 31, 60).alias("last_run_minutes"),
        when(succeeded, col("last_run_at")).alias("last_run_at"),
    )
    sort_keys = ["job_order", "job_id", "step_id"]
    numbered = add_row_number(enriched, ["server_name"], sort_keys, "step_order")
    detail_columns = enriched.drop(*id_columns).columns
    return numbered.select(*id_columns, col("step_order").cast("int"), *detail_columns)


def build_package_inventory(steps: DataFrame) -> DataFrame:
    """Parse the package folder, name and server from each SSIS step's command line."""
    # A path may have an extra pair of escaped inner quotes; strip them to normalize both forms.
    command = replace("command", lit('\\"'))
    path = nullif(regexp_extract(command, _PACKAGE_PATH_PATTERN, 1), lit(""))
    server = upper(
        replace(regexp_extract(command, _PACKAGE_SERVER_PATTERN, 1), lit('"'))
    )
    return steps.filter(col("subsystem") == PACKAGE_SUBSYSTEM).select(
        "step_uid",
        "job_id",
        "step_id",
        substring_before_last(path, "\\").alias("package_folder"),
        substring_index(path, "\\", -1).alias("package_name"),
        nullif(server, lit("")).alias("package_server"),
    )


def build_alert_dimension(alerts: DataFrame) -> DataFrame:
    """Decode each alert's last occurrence, last response and count reset timestamps."""
    packed_columns = (
        f"{prefix}_{suffix}"
        for prefix in ALERT_TIMESTAMP_PREFIXES
        for suffix in ("date", "time")
    )
    return decode_packed(alerts, ALERT_TIMESTAMP_PREFIXES).drop(*packed_columns)


def summarize_categories(
    categories: DataFrame, jobs: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Count jobs, alerts and occurrences per category; unknown categories share a null row."""
    metric_columns = ("job_count", "alert_count", "occurrences")
    counts = union_by_name(
        [
            jobs.groupBy("category_id").agg(count("*").alias("job_count")),
            alerts.groupBy("category_id").agg(
                count("*").alias("alert_count"),
                F.sum("occurrence_count").alias("occurrences"),
            ),
        ]
    ).withColumnRenamed("category_id", "used_id")
    labelled = label_categories(categories)
    return (
        labelled.join(counts, col("category_id") == col("used_id"), "full")
        .groupBy(*labelled.columns)
        .agg(*(sum_or_zero(name).alias(name) for name in metric_columns))
    )
