"""Streaming jobs over the job log, whose entries may be late, out of order or duplicated."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import concurrency, run_statistics
from tallyhouse.operators.job_log import SERVER_JOB_KEY, job_runs, get_rejected_entries
from tallyhouse.sources import sinks
from tallyhouse.streaming.base import FileStreamJob, cached
from tallyhouse.streaming.deltas import DeltaTable


@contextmanager
def _deduplicate_across_batches(
    runs: DataFrame, path: str, batch: int
) -> Iterator[DataFrame]:
    """Yield runs not seen in earlier batches and record their IDs in the table at ``path``."""
    seen_table = DeltaTable(path, ["run_day", "instance_id"])
    seen_keys = seen_table.matching(runs.select(*seen_table.key), batch)
    with cached(runs.join(seen_keys, seen_table.key, "left_anti")) as new_runs:
        seen_table.add(new_runs.select(*seen_table.key), batch)
        yield new_runs


class HourlyRunHealth(FileStreamJob):
    """Aggregate run counts, failures and run time per server and hour.

    Each batch is deduplicated before its metrics are merged into the stored hourly totals, so no
    run is counted twice. Invalid entries are written to ``hourly_quarantine``.
    """

    source_table = "job_history"
    result_table = "hourly_health"
    result_key = ("hour_start", "server_name")
    result_schema = """
        server_name string, hour_start timestamp_ntz, run_count bigint, failed_runs bigint,
        run_seconds bigint, max_seconds bigint
    """

    def apply_batch(self, batch_df: DataFrame, batch: int) -> None:
        quarantine_path = f"{self.target}/hourly_quarantine"
        sinks.replace_partition(
            get_rejected_entries(batch_df), quarantine_path, {sinks.BATCH_COLUMN: batch}
        )
        runs = job_runs(batch_df, details=["server_name", "run_status"])
        group_keys = ("run_day", *self.result_key)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("run_count", "failed_runs", "run_seconds")
        )
        with _deduplicate_across_batches(
            runs, f"{self.target}/hourly_counted_runs", batch
        ) as new_runs:
            batch_metrics = run_statistics.hourly_health(
                new_runs, by=["run_day", "server_name"]
            )
            combined = batch_metrics.unionByName(
                self.earlier_results(batch_metrics, batch, *group_keys)
            )
            totals = combined.groupBy(*group_keys).agg(
                *sum_exprs, F.max("max_seconds").alias("max_seconds")
            )
            self.upsert(totals, batch)


def _aggregate_net_changes(changes: DataFrame) -> DataFrame:
    group_keys = ("clash_date", "server_name", "second")
    return (
        changes.groupBy(*group_keys)
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )


class DailyJobClash(FileStreamJob):
    """Track daily peak job concurrency per server, including the current partial day.

    ``load_changes`` stores the net change in each server's load per second. Each batch appends its
    changes and recomputes peaks only for the affected server and day combinations.
    """

    source_table = "job_history"
    result_table = "daily_peaks"
    result_key = ("clash_date", "server_name")
    result_schema = """
        server_name string, clash_date date, peak_running bigint, peak_at timestamp_ntz,
        busy_seconds bigint
    """

    def apply_batch(self, batch_df: DataFrame, batch: int) -> None:
        server_key = ["server_name"]
        changes_table = DeltaTable(
            f"{self.target}/load_changes", self.result_key, _aggregate_net_changes
        )
        with _deduplicate_across_batches(
            job_runs(batch_df, server_key), f"{self.target}/clash_counted_runs", batch
        ) as new_runs:
            daily_intervals = concurrency.split_runs_by_day(new_runs)
            new_changes = concurrency.load_changes(daily_intervals, server_key).drop(
                "starting"
            )
            changes_table.add(new_changes, batch)
            net_changes = _aggregate_net_changes(
                new_changes.unionByName(changes_table.matching(new_changes, batch))
            )
            self.upsert(concurrency.daily_peaks(net_changes, server_key), batch)


def _get_runs_since_last_success(runs: DataFrame) -> DataFrame:
    return run_statistics.get_runs_since_last_success(runs, SERVER_JOB_KEY).distinct()


class LatestJobState(FileStreamJob):
    """Track the latest outcome and current failure streak per server and job.

    The result depends only on a job's last success and subsequent failures, so ``relevant_runs``
    retains just those runs, hash-partitioned by job. Each batch reads only the partitions that
    contain its jobs and upserts only those jobs.
    """

    source_table = "job_history"
    result_table = "job_state"
    result_key = SERVER_JOB_KEY
    result_schema = """
        server_name string, job_id string, last_instance_id bigint, last_started_at timestamp_ntz,
        last_status int, last_seconds bigint, last_success_at timestamp_ntz, failure_streak bigint
    """

    def apply_batch(self, batch_df: DataFrame, batch: int) -> None:
        path = f"{self.target}/relevant_runs"
        state_table = DeltaTable(
            path, SERVER_JOB_KEY, _get_runs_since_last_success, hashed=True
        )
        runs = job_runs(batch_df, keep_copies=True).drop("run_day", "ended_at")
        with cached(_get_runs_since_last_success(runs)) as batch_runs:
            state_table.add(batch_runs, batch)
            relevant_runs = _get_runs_since_last_success(
                batch_runs.unionByName(state_table.matching(batch_runs, batch))
            )
            self.upsert(
                run_statistics.get_latest_state(relevant_runs, SERVER_JOB_KEY), batch
            )
