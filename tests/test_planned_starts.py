"""Test planned and missed starts against hand-computed values for February 2024 (starts Thursday)."""

from collections import defaultdict
from datetime import date

from tallyhouse.operators.calendars import DateRange
from tallyhouse.operators.planned_starts import (
    missed_starts,
    planned_days,
    undetermined_schedules,
)
from tests.comparing import collect_sorted_rows
from tests.frames import make_df, make_source_df

COLUMNS = """
    schedule_id enabled attached_jobs freq_type freq_interval freq_relative_interval
    freq_recurrence_factor freq_subday_type freq_subday_interval active_start_time active_end_time
"""
EVERY_DAY = (4, 1, 0, 0)
AT_NOON = (1, 0, 120000, 235959)


def schedules(spark, schedule_specs):
    attached_jobs = [
        {"job_id": job_id} for job_id in ("on", "on", "off", "deleted", None)
    ]
    rows = [
        (schedule_id, 1, attached_jobs, *spec)
        for schedule_id, spec in enumerate(schedule_specs)
    ]
    return make_source_df(spark, "agent_schedules", COLUMNS, rows)


def planned(spark, schedule_specs, last_day):
    jobs_df = make_df(spark, "job_id string, enabled int", [("on", 1), ("off", 0)])
    date_range = DateRange(date(2024, 2, 1), date(2024, 2, last_day))
    return planned_days(schedules(spark, schedule_specs), jobs_df, date_range)


def test_planned_days_match_recurrence_rules(spark):
    expected_days = {
        EVERY_DAY: [*range(1, 30)],
        (8, 1 + 64, 0, 1): [3, 4, 10, 11, 17, 18, 24, 25],
        (16, 29, 0, 1): [29],
        (16, 30, 0, 1): [],
        (32, 3, 2, 1): [13],
        (32, 5, 8, 1): [22],
        (32, 5, 16, 1): [29],
        (32, 8, 4, 1): [3],
        (32, 9, 4, 1): [5],
        (32, 9, 16, 1): [29],
        (32, 10, 16, 1): [25],
    }
    actual_days = defaultdict(list)
    for schedule_id, _, day, *_ in collect_sorted_rows(
        planned(spark, [rule + AT_NOON for rule in expected_days], 29)
    ):
        actual_days[schedule_id].append(day.day)
    assert [actual_days[schedule_id] for schedule_id in range(len(expected_days))] == [
        *expected_days.values()
    ]


def test_run_is_matched_to_most_recent_planned_start(spark):
    expected_counts = {
        (8, 1, 80000, 110000): (4, 1),
        (4, 30, 80000, 93000): (4, 1),
        (2, 1, 0, 235959): (86_400, 86_395),
        (8, 1, 230001, 10000): (1, 1),
        (8, 0, 220000, 235959): (1, 0),
        (8, 2**31 - 1, 0, 235959): (1, 0),
    }
    start_seconds = [8 * 3600 - 1, 8 * 3600, 8 * 3600 + 5, 9 * 3600 + 1799, 23 * 3600]
    rows = [("on", date(2024, 2, 1), second) for second in start_seconds] + [
        ("on", date(2024, 2, 2), 0)
    ]
    starts_df = make_df(spark, "job_id string, run_day date, start_second bigint", rows)
    planned_df = planned(spark, [EVERY_DAY + window for window in expected_counts], 1)
    actual = collect_sorted_rows(missed_starts(planned_df, starts_df))
    assert [row[3:] for row in actual] == [*expected_counts.values()]


def test_undetermined_schedules_are_classified_by_reason(spark):
    specs_by_reason = {
        "not_recurring": (64, 0, 0, 0, *AT_NOON),
        "unknown_type": (7, 1, 0, 1, *AT_NOON),
        "needs_start_date": (8, 2, 0, 2, *AT_NOON),
        "names_no_day": (32, 11, 1, 1, *AT_NOON),
        "bad_time": (*EVERY_DAY, 1, 0, 0, 246000),
    }
    undetermined_df = undetermined_schedules(
        schedules(spark, [*specs_by_reason.values(), EVERY_DAY + AT_NOON])
    )
    assert collect_sorted_rows(undetermined_df, "schedule_id", "reason") == [
        *enumerate(specs_by_reason)
    ]
