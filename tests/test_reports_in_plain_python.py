"""Check multi-operator reports against plain Python implementations on the edge-case tables."""

import math
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date, datetime, time, timedelta
from statistics import fmean, median
from types import SimpleNamespace

import pytest

from tallyhouse.plans.directory import PLANS
from tallyhouse.sources.schemas import get_table_schema
from tests.awkward_tables import write_tables
from tests.brute_force_time import date_range, group_by_period, shift_back_months
from tests.comparing import collect_sorted_rows


def by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_timestamp(date_int, time_int):
    with suppress(TypeError, ValueError):
        parts = (
            part
            for n in (date_int, time_int)
            for part in (n // 10_000, n // 100 % 100, n % 100)
        )
        return datetime(*parts) if date_int >= 1753_01_01 else None


@pytest.fixture(scope="module")
def tables(awkward_rows):
    """Return each table's rows as objects, plus valid log entries as ``runs`` and ``attempts``."""
    rows_by_table = {
        name: [SimpleNamespace(**dict.fromkeys(columns) | row) for row in rows]
        for name, rows in awkward_rows.items()
        for columns in [get_table_schema(name).names]
    }
    log = {entry.instance_id: entry for entry in rows_by_table["job_history"]}.values()
    for entry in log:
        hours, mmss = divmod(entry.run_duration, 10_000)
        entry.start = parse_timestamp(entry.run_date, entry.run_time)
        entry.seconds = hours * 3600 + mmss // 100 * 60 + mmss % 100
    valid = [entry for entry in log if entry.start and entry.run_duration >= 0]
    runs = [e for e in valid if e.step_id == 0]
    attempts = [e for e in valid if e.step_id > 0]
    return SimpleNamespace(**rows_by_table, runs=runs, attempts=attempts)


@pytest.fixture(scope="module", autouse=True)
def check(spark, awkward):
    def assert_plan_output(plan_name, columns, expected):
        def to_multiset(rows):
            return Counter(
                tuple(round(v, 6) if type(v) is float else v for v in r) for r in rows
            )

        actual = PLANS[plan_name](spark, awkward).select(*columns.split()).collect()
        assert actual and to_multiset(actual) == to_multiset(expected)

    return assert_plan_output


def test_next_run_outlook_matches_per_second_reference(tables, check):
    enabled_jobs = {job.job_id for job in tables.agent_jobs if job.enabled}
    runs_by_job = by(tables.runs, lambda run: run.job_id)
    busy_seconds = {}
    concurrency = defaultdict(Counter)
    for schedule in tables.agent_schedules:
        for entry in filter(None, schedule.attached_jobs or []):
            job, start = entry["job_id"], parse_timestamp(
                entry["next_run_date"], entry["next_run_time"]
            )
            if schedule.enabled and job in enabled_jobs and start:
                start_second = (start - datetime.min) // timedelta(seconds=1)
                duration = math.ceil(
                    fmean([run.seconds for run in runs_by_job[job]] or [0])
                )
                busy_seconds[schedule.server_name, job, start] = set(
                    range(start_second, start_second + duration + 1)
                )
    for (server, *_), seconds in busy_seconds.items():
        concurrency[server].update(seconds)
    expected = [
        (
            *run_key,
            sum(
                k[0] == run_key[0] and not run_seconds.isdisjoint(s)
                for k, s in busy_seconds.items()
            )
            - 1,
            max(map(concurrency[run_key[0]].get, run_seconds)),
        )
        for run_key, run_seconds in busy_seconds.items()
    ]
    columns = "server_name job_id next_run_at overlapping_bookings peak_running"
    check("next_run_outlook", columns, expected)


def test_failed_run_cause_matches_reference(tables, check):
    expected = []
    for run in (run for run in tables.runs if run.run_status != 1):
        failures = sorted(
            (step.start, step.instance_id)
            for step in tables.attempts
            if (step.server_name, step.job_id) == (run.server_name, run.job_id)
            if step.run_status != 1
            and 0 <= (step.start - run.start).total_seconds() <= run.seconds
        )
        expected.append(
            (run.instance_id, len(failures), failures[-1][1] if failures else None)
        )
    check("failed_run_cause", "instance_id failed_attempts cause_instance_id", expected)


def test_slow_runs_matches_reference(tables, check):
    runs_by_job = by(
        (run for run in tables.runs if run.run_status == 1), lambda run: run.job_id
    )
    medians = [
        (runs, median(run.seconds for run in runs)) for runs in runs_by_job.values()
    ]
    expected = [
        (r.instance_id, p50)
        for runs, p50 in medians
        for r in runs
        if r.seconds > 2 * p50
    ]
    check("slow_runs", "instance_id median_seconds", expected)


def test_job_runtime_trend_matches_reference(tables, check):
    daily_runs = by(tables.runs, lambda run: (run.job_id, run.start.date()))

    def get_daily_totals(job, start_date, end_date):
        keys = ((job, day) for day in date_range(start_date, end_date))
        return [
            sum(run.seconds for run in daily_runs[key])
            for key in keys
            if key in daily_runs
        ]

    def get_mtd_total(job, day):
        return (
            sum(totals)
            if (totals := get_daily_totals(job, day.replace(day=1), day))
            else None
        )

    expected = [
        (
            *(
                job,
                day,
                get_mtd_total(job, day),
                get_mtd_total(job, shift_back_months(day, 1)),
            ),
            fmean(get_daily_totals(job, day - timedelta(days=29), day)),
        )
        for job, day in daily_runs
    ]
    check(
        "job_runtime_trend",
        "job_id run_day seconds_mtd seconds_pmtd average_30",
        expected,
    )


def test_runs_by_weekday_shift_matches_reference(tables, check):
    def get_group_key(run):
        shift = (
            3
            if run.start.time() < time(7)
            else 1 if run.start.time() < time(15, 30) else 2
        )
        return run.server_name, f"{run.start:%A}", shift

    expected = [
        (
            *key,
            len(runs),
            sum(r.run_status != 1 for r in runs),
            max(r.seconds for r in runs),
        )
        for key, runs in by(tables.runs, get_group_key).items()
    ]
    columns = "server_name day_name shift_number run_count failed_runs max_seconds"
    check("runs_by_weekday_shift", columns, expected)


def test_package_run_stats_aggregates_steps_by_package(spark, tmp_path):
    commands = {1: r'/SQL "\Fin\Load" /SERVER a', 2: r'/SQL "\Fin\Load" /SERVER A /X'}
    steps = [
        {"job_id": "job", "step_id": step_id, "subsystem": "SSIS", "command": command}
        for step_id, command in commands.items()
    ]
    common_fields = {"job_id": "job", "run_date": 20240301, "run_time": 0}
    log = [
        {
            "instance_id": n,
            "step_id": step,
            "run_status": status,
            "run_duration": hhmmss,
            **common_fields,
        }
        for n, (step, status, hhmmss) in enumerate(
            [(0, 1, 9), (1, 1, 10), (1, 0, 20), (2, 1, 100)]
        )
    ]
    source = write_tables(tmp_path, {"job_steps": steps, "job_history": log})
    columns = "package_server package_name run_count failed_runs mean_seconds".split()
    assert collect_sorted_rows(PLANS["package_run_stats"](spark, source), *columns) == [
        ("A", "Load", 3, 1, 30)
    ]


def test_fiscal_year_report_matches_reference(tables, check):
    def get_fytd_measures(lines, end_date):
        year_start = date(end_date.year - (end_date.month < 7), 7, 1)
        fytd_lines = [
            line for line in lines if year_start <= line.order_date <= end_date
        ]
        amounts = [line.amount for line in fytd_lines if line.amount is not None]
        customers = {line.customer_key for line in fytd_lines} - {None}
        return sum(amounts) if amounts else None, len(customers) or None

    order_dates = [line.order_date for line in tables.order_facts]
    expected = [
        (
            month,
            territory,
            *get_fytd_measures(lines, days[-1]),
            *get_fytd_measures(lines, shift_back_months(days[-1], 12)),
        )
        for month, days in group_by_period(
            date_range(min(order_dates), max(order_dates)), "month"
        ).items()
        for territory, lines in by(
            tables.order_facts, lambda line: line.territory
        ).items()
    ]
    columns = "month_start territory revenue_fytd customers_fytd revenue_pfytd customers_pfytd"
    check("fiscal_year_report", columns, expected)


def test_database_estate_overview_matches_reference(tables, check):
    db_by_step = {
        (step.job_id, step.step_id): step.database_name for step in tables.job_steps
    }
    attempts_by_db = by(
        tables.attempts,
        lambda a: (a.server_name, db_by_step.get((a.job_id, a.step_id))),
    )
    objects_by_db, reports_by_db = (
        by(rows, lambda row: (row.server_name, row.database_name))
        for rows in (tables.catalog_objects, tables.report_registry)
    )
    fk_columns_by_object = by(
        tables.fk_columns, lambda column: column.referencing_object_id
    )
    expected = [
        (
            *database,
            sum(obj.type_desc == "USER_TABLE" for obj in objects),
            len(
                {
                    column.constraint_id
                    for obj in objects
                    for column in fk_columns_by_object[obj.object_id]
                }
            ),
            len(reports_by_db[database]),
            sum(attempt.seconds for attempt in attempts_by_db[database]),
        )
        for database, objects in objects_by_db.items()
    ]
    columns = (
        "server_name database_name table_count foreign_keys report_count step_seconds"
    )
    check("database_estate_overview", columns, expected)


def test_model_relationship_audit_matches_reference(tables, check):
    def get_keys(table, column):
        return [getattr(row, column) for row in getattr(tables, table)]

    def get_step_keys(rows):
        return [(row.job_id, row.step_id) for row in rows]

    job_ids = get_keys("agent_jobs", "job_id")
    object_ids = get_keys("catalog_objects", "object_id")
    entries = [
        entry or {}
        for schedule in tables.agent_schedules
        for entry in schedule.attached_jobs or []
    ]
    logged_steps = get_step_keys(row for row in tables.job_history if row.step_id > 0)
    category_ids = get_keys("job_categories", "category_id")
    relationships = {
        "history_job": (get_keys("job_history", "job_id"), job_ids),
        "step_job": (get_keys("job_steps", "job_id"), job_ids),
        "schedule_job": ([entry.get("job_id") for entry in entries], job_ids),
        "history_step": (logged_steps, get_step_keys(tables.job_steps)),
        "job_category": (get_keys("agent_jobs", "category_id"), category_ids),
        "alert_category": (get_keys("agent_alerts", "category_id"), category_ids),
        "column_object": (get_keys("catalog_columns", "object_id"), object_ids),
        "key_referencing": (
            get_keys("fk_columns", "referencing_object_id"),
            object_ids,
        ),
        "key_referenced": (get_keys("fk_columns", "referenced_object_id"), object_ids),
    }
    expected = [
        (
            name,
            len(fks),
            sum(key not in pks for key in fks),
            sum(key not in fks for key in pks),
        )
        for name, (fks, pks) in relationships.items()
    ]
    check(
        "model_relationship_audit",
        "link child_rows orphan_rows unused_parents",
        expected,
    )
