"""Job run predictions, trained on runs before a cutoff date and evaluated on later runs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expm1, lit, log1p, weekday

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.forecasting import (
    ShrinkageLevel,
    add_after_failure,
    predict_by_hierarchical_means,
    recency_weight,
)
from tallyhouse.operators.job_log import SERVER_JOB_KEY, has_failed, job_runs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

TRAINING_CUTOFF = date(2024, 3, 6)

# Duration varies far more between jobs than within a job, so even a single run is informative.
DURATION_LEVELS = (
    ShrinkageLevel(["job_id"], half_trust=0.1),
    ShrinkageLevel(["job_id", "is_weekend"], half_trust=3),
    ShrinkageLevel(["job_id", "is_weekend", "server_name"], half_trust=10),
)
DURATION_HALF_LIFE_DAYS = 14

# Failures are rare, so a job needs many runs before its own failure rate is reliable.
RISK_LEVELS = (
    ShrinkageLevel(["after_failure"], half_trust=20),
    ShrinkageLevel(["after_failure", "job_id"], half_trust=20),
    ShrinkageLevel(["after_failure", "job_id", "server_name"], half_trust=200),
)


def _train_test_split(runs: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """Split runs into train (ended before the cutoff date) and test (started on or after it)."""
    ended_before_cutoff = col("ended_at") < cutoff.cast("timestamp_ntz")
    return runs.filter(ended_before_cutoff), runs.filter(col("run_day") >= cutoff)


def run_duration_forecast(
    spark: SparkSession, source: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each successful run on or after the cutoff.

    The prediction is a recency-weighted geometric mean of the job's training runs, refined by
    weekend flag and server where there is enough data.
    """
    cutoff_date = date_literal(cutoff)
    successes = read_table(spark, source, "job_history").filter(~has_failed())
    runs = job_runs(successes, SERVER_JOB_KEY).withColumn(
        "is_weekend", weekday("run_day") >= 5
    )
    train_runs, test_runs = _train_test_split(runs, cutoff_date)
    weight = recency_weight(datediff(cutoff_date, "run_day"), DURATION_HALF_LIFE_DAYS)
    training = train_runs.withColumns(
        {"target": log1p("duration_seconds"), "weight": weight}
    )
    return predict_by_hierarchical_means(training, test_runs, DURATION_LEVELS).select(
        "instance_id",
        "job_id",
        col("duration_seconds").alias("actual_seconds"),
        expm1("prediction").alias("predicted_seconds"),
    )


def run_failure_risk(
    spark: SparkSession, source: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the failure probability and actual outcome of each run on or after the cutoff.

    Any unsuccessful run counts as a failure. Failures occur in streaks, so each job has separate
    rates for runs after a failure and runs after a success.
    """
    runs = add_after_failure(
        job_runs(read_table(spark, source, "job_history")), SERVER_JOB_KEY
    )
    train_runs, test_runs = _train_test_split(
        materialize(runs, "runs"), date_literal(cutoff)
    )
    training = train_runs.withColumns(
        {"target": has_failed().cast("double"), "weight": lit(1.0)}
    )
    return predict_by_hierarchical_means(training, test_runs, RISK_LEVELS).select(
        "instance_id",
        "job_id",
        has_failed().alias("failed"),
        col("prediction").alias("risk"),
    )
