"""Duration and status statistics for decoded runs and step attempts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    hour,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.clock import add_seconds, duration_text, to_wall_clock_seconds
from tallyhouse.functions.numbers import safe_divide, sum_or_zero
from tallyhouse.functions.text import map_code_to_label
from tallyhouse.operators.job_log import STATUS_LABELS, JOB_OUTCOME_STEP_ID, has_failed
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.running import add_totals_as_of
from tallyhouse.operators.statistics import median
from tallyhouse.sources.scratch import materialize


def _format_nonzero_duration(seconds_col: str) -> Column:
    return when(col(seconds_col) > 0, duration_text(ceil(seconds_col)))


def compute_duration_stats(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute run and failure counts and the total, mean, min and max duration per group.

    Durations are returned both in seconds and as formatted text.
    """
    per_run_stats = {
        "run_count": lit(1),
        "failed_runs": coalesce(has_failed().cast("int"), lit(0)),
        **{
            f"{name}_seconds": col("duration_seconds")
            for name in ("total", "min", "max")
        },
    }
    return roll_up_duration_stats(runs.withColumns(per_run_stats), by)


def roll_up_duration_stats(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up the output of :func:`compute_duration_stats` to a coarser grain."""
    metrics = {
        "total": F.sum("total_seconds"),
        "mean": F.sum("total_seconds") / F.sum("run_count"),
        "min": F.min("min_seconds"),
        "max": F.max("max_seconds"),
    }
    return (
        stats.groupBy(*by)
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("run_count", "failed_runs")),
            *(metric.alias(f"{name}_seconds") for name, metric in metrics.items()),
        )
        .withColumns(
            {
                f"{name}_text": _format_nonzero_duration(f"{name}_seconds")
                for name in metrics
            }
        )
    )


def summarize_runs_by_status(
    runs: DataFrame, jobs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the run count, distinct job count and total duration per group and status.

    ``by`` may include columns from both ``runs`` and ``jobs``. Runs are pre-aggregated per job,
    so a frequently run job contributes only a few rows to the join.
    """
    run_cols = [name for name in by if name in runs.columns]
    job_cols = [name for name in by if name not in runs.columns]
    status_label = map_code_to_label("run_status", STATUS_LABELS).alias("status_label")
    return (
        runs.groupBy(*dict.fromkeys([*run_cols, "job_id", "run_status"]))
        .agg(F.count("*").alias("runs"), F.sum("duration_seconds").alias("seconds"))
        .join(jobs.select("job_id", *job_cols), "job_id", "left")
        .groupBy(*by, "run_status", status_label)
        .agg(
            F.sum("runs").alias("run_count"),
            F.count("*").alias("job_count"),
            F.sum("seconds").alias("run_seconds"),
        )
    )


def get_first_and_last_runs(
    runs: DataFrame, by: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's earliest and latest end times and the corresponding run durations.

    Durations of runs with the same end time are summed. Columns in ``sum_cols`` are summed over
    the whole group.
    """
    totals_by_end_time = runs.groupBy(*by, "ended_at").agg(
        *(F.sum(name).alias(name) for name in ("duration_seconds", *sum_cols))
    )
    return totals_by_end_time.groupBy(*by).agg(
        F.min("ended_at").alias("first_end"),
        F.max("ended_at").alias("last_end"),
        min_by("duration_seconds", "ended_at").alias("first_seconds"),
        max_by("duration_seconds", "ended_at").alias("last_seconds"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def compute_duration_drift(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's relative change from first to last duration, or 0 if the first is 0."""
    change = safe_divide(col("last_seconds") - col("first_seconds"), "first_seconds")
    return get_first_and_last_runs(runs, by).withColumn(
        "change_ratio", coalesce(change, lit(0.0))
    )


def compute_step_stats(attempts: DataFrame, existing_steps: DataFrame) -> DataFrame:
    """Compute execution counts, failure counts and durations per existing step.

    Job-level totals are reported as step 0.
    """
    step_key = ["job_id", "step_id"]
    per_attempt_stats = {
        "execution_count": lit(1),
        "failed_executions": has_failed().cast("int"),
        "total_seconds": col("duration_seconds"),
    }
    step_stats = materialize(
        get_first_and_last_runs(
            attempts.withColumns(per_attempt_stats), step_key, list(per_attempt_stats)
        )
        .join(existing_steps, step_key, "left_semi")
        .withColumn("step_count", lit(1).cast("long")),
        "step-totals",
    )
    sum_cols = ["step_count", *per_attempt_stats]

    # Derive each job's first and last end times from its steps to avoid rescanning the attempts.
    def select_boundary(df: DataFrame, prefix: str, *extra_cols: str) -> DataFrame:
        selected = df.select(
            "job_id", f"{prefix}_end", f"{prefix}_seconds", *extra_cols
        )
        return selected.toDF("job_id", "ended_at", "duration_seconds", *extra_cols)

    repeated_steps = step_stats.filter(col("last_end") > col("first_end"))
    boundaries = union_by_name(
        [
            select_boundary(step_stats, "first", *sum_cols),
            select_boundary(repeated_steps, "last"),
        ]
    )
    job_stats = get_first_and_last_runs(boundaries, ["job_id"], sum_cols).withColumn(
        "step_id", lit(JOB_OUTCOME_STEP_ID)
    )
    return union_by_name([step_stats, job_stats]).select(
        "job_id",
        "step_id",
        *sum_cols,
        _format_nonzero_duration("total_seconds").alias("total_text"),
        "first_seconds",
        "last_seconds",
    )


def slow_runs(runs: DataFrame, by: Sequence[str], factor: float = 2) -> DataFrame:
    """Return runs that took longer than ``factor`` times their group's median duration.

    Adds ``median_seconds`` and ``slowdown``, the ratio of the run's duration to that median.
    """
    medians = median(runs, "duration_seconds", by)
    baselines = medians.select(*by, col("median").alias("median_seconds"))
    return (
        lookup(runs, baselines, by, "inner")
        .filter(col("duration_seconds") > factor * col("median_seconds"))
        .withColumn("slowdown", safe_divide("duration_seconds", "median_seconds"))
    )


def add_attempt_stats(
    runs: DataFrame, attempts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``attempt_count`` and ``last_attempt_id`` for the group's attempts during each run.

    An attempt counts if it starts between the run's start and end, inclusive. Ties for the latest
    start are broken by the highest id. The count is the difference of two running counts, which
    avoids a range join that would fan out when runs overlap heavily.
    """
    start_second = to_wall_clock_seconds("started_at")
    events = attempts.select(
        *by,
        start_second.alias("second"),
        lit(1).alias("attempts"),
        struct(start_second.alias("second"), "instance_id").alias("latest"),
    )
    probes = posexplode(
        array(start_second - 1, to_wall_clock_seconds("ended_at"))
    ).alias("probe", "second")
    with_totals = add_totals_as_of(
        runs.select("*", probes), events, by, sums=["attempts"], maxima=["latest"]
    )
    running_count = col("running_attempts")
    count = sum_or_zero(
        when(col("probe") == 0, -running_count).otherwise(running_count)
    )
    return with_totals.groupBy(*runs.columns).agg(
        count.alias("attempt_count"),
        when(count > 0, max_by("running_latest.instance_id", "probe")).alias(
            "last_attempt_id"
        ),
    )


def hourly_health(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute run and failure counts and total and max duration per group and ``hour_start``."""
    hour_start = add_seconds("run_day", hour("started_at") * 3600)
    return runs.groupBy(*by, hour_start.alias("hour_start")).agg(
        F.count("*").alias("run_count"),
        count_if(has_failed()).alias("failed_runs"),
        F.sum("duration_seconds").alias("run_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )


def _run_sort_key() -> Column:
    """Encode a run's start time and id as one exact decimal.

    A struct would force Spark to sort all rows to find the maximum.
    """
    id_bound = lit(str(10**19)).cast("decimal(20, 0)")
    run_id = coalesce(col("instance_id").cast("decimal(20, 0)"), -id_bound)
    return (to_wall_clock_seconds("started_at") * 2).cast(
        "decimal(15, 0)"
    ) * id_bound + run_id


def get_runs_since_last_success(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's last successful run and all later runs, or all runs if none succeeded.

    Runs are ordered by start time, then by id. The dropped runs can never affect the group's
    state again, even if more runs arrive later.
    """
    sort_key = _run_sort_key()
    last_successes = (
        runs.filter(~has_failed())
        .groupBy(*by)
        .agg(F.max(sort_key).alias("_last_success"))
    )
    is_superseded = coalesce(sort_key < col("_last_success"), lit(False))
    joined = lookup(runs, last_successes.hint("shuffle_hash"), by)
    return joined.filter(~is_superseded).drop("_last_success")


def get_latest_state(recent_runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's last run, last success time and failure streak.

    ``recent_runs`` is the output of :func:`get_runs_since_last_success`.
    """
    last_run = F.max(
        struct("started_at", "instance_id", "run_status", "duration_seconds")
    )
    return recent_runs.groupBy(*by).agg(
        last_run["instance_id"].alias("last_instance_id"),
        last_run["started_at"].alias("last_started_at"),
        last_run["run_status"].alias("last_status"),
        last_run["duration_seconds"].alias("last_seconds"),
        F.max(when(~has_failed(), col("started_at"))).alias("last_success_at"),
        count_if(has_failed()).alias("failure_streak"),
    )
