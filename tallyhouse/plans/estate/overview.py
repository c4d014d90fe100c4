"""Reports that combine the catalogs, the report registry and the scheduler tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, when

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.catalog import (
    DATABASE_KEY,
    KEY_SIDES,
    USER_TABLE,
    VIEW,
    stored_rows,
)
from tallyhouse.operators.job_log import (
    JOB_OUTCOME_STEP_ID,
    has_failed,
    get_step_attempts,
)
from tallyhouse.operators.quality import Relationship, audit_relationships
from tallyhouse.sources.schemas import CATALOG_TABLES, SCHEDULER_TABLES
from tallyhouse.sources.tables import load_tables


def model_relationship_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit each many-to-one model relationship for orphaned rows and unreferenced parents."""
    (
        history,
        jobs,
        categories,
        steps,
        schedules,
        alerts,
        objects,
        columns,
        fk_columns,
    ) = load_tables(spark, source, *SCHEDULER_TABLES, *CATALOG_TABLES)
    scheduled_jobs = schedules.select(explode("attached_jobs.job_id").alias("job_id"))
    attempts = history.filter(col("step_id") > JOB_OUTCOME_STEP_ID)
    return audit_relationships(
        {
            "history_job": Relationship(history, jobs, ["job_id"]),
            "step_job": Relationship(steps, jobs, ["job_id"]),
            "schedule_job": Relationship(scheduled_jobs, jobs, ["job_id"]),
            "history_step": Relationship(attempts, steps, ["job_id", "step_id"]),
            "job_category": Relationship(jobs, categories, ["category_id"]),
            "alert_category": Relationship(alerts, categories, ["category_id"]),
            "column_object": Relationship(columns, objects, ["object_id"]),
            **{
                f"key_{side}": Relationship(
                    fk_columns, objects, [f"{side}_object_id"], ["object_id"]
                )
                for side in KEY_SIDES
            },
        }
    )


def _aggregate_attempts_by_database(history: DataFrame, steps: DataFrame) -> DataFrame:
    """Aggregate attempts by database, pre-aggregating by step before joining the database name."""
    metrics = {
        "step_runs": count("*"),
        "failed_step_runs": count_if(has_failed()),
        "step_seconds": F.sum("duration_seconds"),
    }
    return (
        get_step_attempts(history)
        .groupBy("server_name", "job_id", "step_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(steps.select("job_id", "step_id", "database_name"), ["job_id", "step_id"])
        .groupBy(*DATABASE_KEY)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def database_estate_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per database with size, foreign key, report and job step metrics."""
    objects, fk_columns = load_tables(spark, source, "catalog_objects", "fk_columns")
    registry, steps, history = load_tables(
        spark, source, "report_registry", "job_steps", "job_history"
    )
    is_table = col("type_desc") == USER_TABLE
    overview = objects.groupBy(*DATABASE_KEY).agg(
        count_if(is_table).alias("table_count"),
        count_if(col("type_desc") == VIEW).alias("view_count"),
        sum_or_zero(when(is_table, stored_rows())).alias("stored_rows"),
    )
    fk_counts = (
        fk_columns.select(
            "constraint_id", col("referencing_object_id").alias("object_id")
        )
        .join(objects, "object_id")
        .groupBy(*DATABASE_KEY)
        .agg(count_distinct("constraint_id").alias("foreign_keys"))
    )
    report_counts = registry.groupBy(*DATABASE_KEY).agg(
        count("*").alias("report_count")
    )
    for metrics_df in (
        fk_counts,
        report_counts,
        _aggregate_attempts_by_database(history, steps),
    ):
        overview = overview.join(metrics_df, list(DATABASE_KEY), "left")
    return overview.fillna(0)
