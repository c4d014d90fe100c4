"""Check that streams match the batch result regardless of micro-batch boundaries and restarts."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.job_log import job_runs, get_rejected_entries
from tallyhouse.sources.schemas import get_table_schema
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import (
    DailyJobClash,
    HourlyRunHealth,
    LatestJobState,
    RevenueToDate,
)
from tallyhouse.streaming.deltas import DeltaTable, get_active_folders
from tests.comparing import collect_sorted_rows
from tests.frames import make_df, make_source_df
from tests.scans import WITHOUT_ADAPTIVE_EXECUTION, count_scanned_rows


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def hourly_health(history):
    def get_server_hour(run):
        return run.server_name, run.started_at.replace(minute=0, second=0)

    for key, runs in group_by_key(job_runs(history).collect(), get_server_hour):
        durations = [run.duration_seconds for run in runs]
        yield *key, len(runs), sum(run.run_status != 1 for run in runs), sum(
            durations
        ), max(durations)


def daily_peaks(history):
    concurrency = Counter(
        (run.server_name, run.started_at + timedelta(seconds=n))
        for run in job_runs(history).collect()
        for n in range(run.duration_seconds + 1)
    )
    for key, busy_seconds in group_by_key(
        concurrency, lambda second: (second[0], second[1].date())
    ):
        peak = max(sorted(busy_seconds), key=concurrency.get)
        yield *key, concurrency[peak], peak[1], len(busy_seconds)


def job_states(history):
    for key, runs in group_by_key(
        job_runs(history).collect(), lambda r: (r.server_name, r.job_id)
    ):
        last_success, streak = None, 0
        for run in sorted(runs, key=lambda run: (run.started_at, run.instance_id)):
            last_success, streak = (
                (run.started_at, 0)
                if run.run_status == 1
                else (last_success, streak + 1)
            )
        last_run = (
            run.instance_id,
            run.started_at,
            run.run_status,
            run.duration_seconds,
        )
        yield *key, *last_run, last_success, streak


def revenue_to_date(order_facts):
    for territory, lines in group_by_key(
        order_facts.collect(), lambda line: line.territory
    ):
        dated_amounts = [
            (line.order_date, line.amount) for line in lines if line.amount is not None
        ]
        for day, day_lines in group_by_key(lines, lambda line: line.order_date):
            period_starts = (day, day.replace(day=1), day.replace(month=1, day=1))
            period_amounts = (
                [amount for d, amount in dated_amounts if start <= d <= day]
                for start in period_starts
            )
            yield territory, day, len(day_lines), *(
                sum(amounts) if amounts else None for amounts in period_amounts
            )


def write_input_file(input_dir, table, rows):
    input_dir.mkdir(exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(get_table_schema(table)))
    pq.write_table(arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("job", "brute_force"),
    [
        (HourlyRunHealth, hourly_health),
        (DailyJobClash, daily_peaks),
        (LatestJobState, job_states),
        (RevenueToDate, revenue_to_date),
    ],
)
def test_stream_handles_restarts_and_out_of_order_input(
    spark, tmp_path, monkeypatch, awkward, awkward_rows, job, brute_force
):
    # Make the second failure occur in a batch that compacts the earlier deltas.
    monkeypatch.setattr("tallyhouse.streaming.deltas.DELTAS_PER_MERGE", 3)

    class FailBeforeUpsert(job):
        def upsert(self, rows, batch):
            raise RuntimeError("stopped")

    class FailBeforeCheckpoint(job):
        def upsert(self, rows, batch):
            super().upsert(rows, batch)
            raise RuntimeError("stopped")

    input_dir = tmp_path / "inbox"
    table = job.source_table
    paths = (str(input_dir), str(tmp_path / "target"))
    rows = random.Random(3).sample(awkward_rows[table], len(awkward_rows[table]))
    rows_by_job = {FailBeforeUpsert: rows[::2], FailBeforeCheckpoint: rows[1::2]}
    for failing_job, batch_rows in rows_by_job.items():
        write_input_file(input_dir, table, batch_rows)
        with pytest.raises(StreamingQueryException, match="stopped"):
            failing_job(spark, *paths).catch_up()
        write_input_file(input_dir, table, [])
        actual_df = job(spark, *paths).catch_up(files_per_batch=1)

    source_df = read_table(spark, awkward, table)
    assert Counter(collect_sorted_rows(actual_df)) == Counter(brute_force(source_df))
    if job is HourlyRunHealth:
        quarantine_df = spark.read.parquet(f"{paths[1]}/hourly_quarantine").drop(
            "load_batch"
        )
        assert collect_sorted_rows(quarantine_df.distinct()) == collect_sorted_rows(
            get_rejected_entries(source_df)
        )


def test_late_arriving_runs_update_failure_streak(spark, tmp_path):
    job = LatestJobState(spark, str(tmp_path / "inbox"), str(tmp_path / "target"))

    def ingest_and_get_streak(*runs):
        common_fields = {
            "server_name": "s",
            "job_id": "j",
            "step_id": 0,
            "run_date": 20240101,
        }
        rows = [
            common_fields
            | {
                "instance_id": run_time,
                "run_time": run_time,
                "run_duration": 1,
                "run_status": status,
            }
            for run_time, status in runs
        ]
        write_input_file(tmp_path / "inbox", "job_history", rows)
        return job.catch_up().first().failure_streak

    assert ingest_and_get_streak((10, 0), (30, 0), (50, 0)) == 3
    assert ingest_and_get_streak((20, 1)) == 2
    assert ingest_and_get_streak((40, 0), (30, 0), (10, 0), (5, 1)) == 3


@pytest.mark.parametrize(
    "job", [HourlyRunHealth, DailyJobClash, LatestJobState, RevenueToDate]
)
def test_single_row_batch_writes_only_affected_key(spark, tmp_path, job):
    def make_row(n):
        run = {
            "instance_id": n,
            "server_name": f"s{n % 50}",
            "job_id": "j",
            "step_id": 0,
        }
        run |= {
            "run_date": 20240101,
            "run_time": n // 50,
            "run_duration": 9,
            "run_status": 0,
        }
        return run | {
            "territory": f"t{n % 50}",
            "order_date": date(2024, 1, 1 + n // 50),
        }

    input_dir = tmp_path / "inbox"
    target = tmp_path / "target"
    for row_ids in (range(200), [200]):
        write_input_file(input_dir, job.source_table, list(map(make_row, row_ids)))
        files_before = set(target.rglob("*.parquet"))
        job(spark, str(input_dir), str(target)).catch_up()
    files_after = set(target.rglob("*.parquet"))
    rows_written = Counter()
    for file in files_after - files_before:
        rows_written[file.relative_to(target).parts[0]] += pq.read_metadata(
            file
        ).num_rows
    assert (
        files_before < files_after
        and rows_written[job.result_table] == 1
        and max(rows_written.values()) <= 2
    )


def test_active_folders_are_bounded_and_exclude_write_target():
    for batch_id in [*range(5_000), 8**6 - 1, 10**6]:
        before = get_active_folders(batch_id)
        after = get_active_folders(batch_id + 1)
        assert len(before) <= 49 and len(after - before) == 1


def test_deltas_preserve_rows_across_compaction_and_folder_reuse(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.streaming.deltas.DELTAS_PER_MERGE", 2)
    table = DeltaTable(str(tmp_path), ["key"])
    for batch_id in range(11):
        table.add(
            make_df(spark, "key int, batch int", [(batch_id % 2, batch_id)]), batch_id
        )
    matched_df = table.matching(make_df(spark, "key int, batch int", [(0, None)]), 11)
    assert collect_sorted_rows(matched_df, "batch") == [(n,) for n in range(0, 11, 2)]
    assert len(list(tmp_path.glob("level=*/slot=*"))) == 4


def test_hashed_table_lookup_of_distant_keys_scans_few_rows(spark, tmp_path, configure):
    configure(WITHOUT_ADAPTIVE_EXECUTION)
    table = DeltaTable(str(tmp_path), ["server", "job"], hashed=True)
    state_df = spark.range(400_000, numPartitions=2).selectExpr(
        "id % 1000 AS server", "id AS job"
    )
    table.add(state_df, 0)
    matched_df = table.matching(state_df.where("job IN (0, 399999)"), 1)
    assert count_scanned_rows(matched_df, "job") <= 16_000
    assert collect_sorted_rows(matched_df) == [(0, 0), (999, 399_999)]


def test_daily_job_clash_handles_runs_ending_after_year_9999(spark, tmp_path):
    stream = DailyJobClash(spark, str(tmp_path / "inbox"), str(tmp_path / "target"))
    columns = "instance_id server_name job_id step_id run_date run_time run_duration"
    for batch_id in (0, 1):
        entry = (batch_id, "server", "job", 0, 9999_12_31, 23_59_50, 30)
        stream.apply_batch(
            make_source_df(spark, "job_history", columns, [entry]), batch_id
        )
    peaks_df = stream.result().selectExpr(
        "year(clash_date)", "peak_running", "busy_seconds"
    )
    assert collect_sorted_rows(peaks_df) == [(9999, 2, 10), (10_000, 2, 21)]
