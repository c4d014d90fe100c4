"""Test that task size stays bounded as the job log grows and that shuffles are minimized."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import concurrency, job_log, run_statistics
from tallyhouse.plans.monitoring.ingest import ingest_history_extract
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.frames import make_source_df

ENTRIES, ROWS_PER_TASK = 3_000, 200


@pytest.fixture
def log(spark, monkeypatch):
    """Build a skewed synthetic log: one job has half the entries, and each entry appears twice."""
    monkeypatch.setattr("tallyhouse.operators.joins.ROWS_PER_TASK", ROWS_PER_TASK)
    columns = "instance_id server_name job_id step_id run_status run_date run_time run_duration"
    rows = [
        (n, "server", f"job {n % 2 and n % 100}", 0, 1, 20240101 + n // 100, n % 60, 5)
        for n in range(ENTRIES)
    ]
    return make_source_df(spark, "job_history", columns, rows * 2)


def assert_small_files_by_job(stored_df):
    paths = (urlparse(uri).path for uri in stored_df.inputFiles())
    job_ids_per_file = [pq.read_table(path)["job_id"].to_pylist() for path in paths]
    assert max(map(len, job_ids_per_file)) <= ROWS_PER_TASK
    assert all(job_ids == sorted(job_ids) for job_ids in job_ids_per_file)
    assert sum(len(set(job_ids)) for job_ids in job_ids_per_file) < len(
        set().union(*job_ids_per_file)
    ) + len(job_ids_per_file)


def test_compressed_extract_is_ingested_in_small_tasks(
    spark, tmp_path, monkeypatch, log
):
    monkeypatch.setattr("tallyhouse.sources.csv_files.ROWS_PER_FILE", 1_000)
    write_csv(log.coalesce(1), f"{tmp_path}/files", compression="gzip")
    assert len(list(tmp_path.glob("files/*.csv.gz"))) == 6
    ingested_df = ingest_history_extract(
        spark, f"{tmp_path}/files", target=f"{tmp_path}/tables"
    )
    assert collect_sorted_rows(ingested_df, "instance_id", "copies") == [
        (n, 2) for n in range(ENTRIES)
    ]
    assert_small_files_by_job(ingested_df)


def test_runs_are_shuffled_once_before_pairing(monkeypatch, capsys, log):
    def explain_and_materialize(df, purpose):
        df.explain()
        return materialize(df, purpose)

    runs_df = materialize(job_log.job_runs(log), "runs")
    monkeypatch.setattr(concurrency, "materialize", explain_and_materialize)
    pairs_df = concurrency.find_overlapping_job_pairs(
        concurrency.split_runs_by_day(runs_df), ["server_name"]
    )
    assert capsys.readouterr().out.count("Exchange") == 1
    single_pair_df = pairs_df.filter("job_id_a = 'job 1' AND job_id_b = 'job 3'")
    assert collect_sorted_rows(single_pair_df, "clash_count", "shared_seconds") == [
        (30, 120)
    ]


def test_split_log_writes_small_files_range_partitioned_by_job(log):
    runs_df = job_log.split_log(log).runs
    assert collect_sorted_rows(runs_df) == collect_sorted_rows(job_log.job_runs(log))
    assert_small_files_by_job(runs_df)


def test_runs_since_last_success_handles_extreme_ids_without_sort(spark, capsys):
    min_id, max_id = -(2**63), 2**63 - 1
    entries = [
        ("a", max_id, 1, 1),
        ("a", min_id, 2, 1),
        ("a", min_id + 1, 2, 0),
        ("a", None, 2, 0),
    ]
    entries += [
        ("b", max_id - 2, 1, 0),
        ("b", max_id - 1, 1, 1),
        ("b", max_id, 1, 0),
        ("c", 0, 1, 0),
    ]
    columns = "job_id instance_id run_time run_status run_date run_duration step_id"
    history_df = make_source_df(
        spark, "job_history", columns, [(*e, 9999_12_31, 0, 0) for e in entries]
    )
    result_df = run_statistics.get_runs_since_last_success(
        job_log.job_runs(history_df, keep_copies=True), ["job_id"]
    )
    result_df.explain()
    assert "Sort" not in capsys.readouterr().out
    expected = [
        ("a", min_id),
        ("a", min_id + 1),
        ("b", max_id - 1),
        ("b", max_id),
        ("c", 0),
    ]
    assert collect_sorted_rows(result_df, "job_id", "instance_id") == expected
