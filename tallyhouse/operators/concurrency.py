"""Concurrency and overlap metrics for job runs.

A run includes both its start and end second, so a zero-duration run counts as one second. Runs are
split at midnight into daily intervals (``pieces``), and a sweep line converts those into *segments*
of constant concurrency. Both have ``clash_date``, ``from_second`` and an exclusive
``until_second``. The sweep sorts at most 86,401 change points per group and day, regardless of the
number of runs.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from tallyhouse.functions import clock
from tallyhouse.functions.clock import SECONDS_PER_DAY, SHIFTS, Shift
from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.numbers import integer_divide, safe_divide
from tallyhouse.operators.joins import (
    repartition_for_fan_out,
    repartition_by_range,
    lookup,
    spread_join,
)
from tallyhouse.operators.running import (
    SECONDS_PER_BUCKET,
    add_range_max,
    add_running_totals,
)
from tallyhouse.sources.scratch import materialize, materialize_with_count

PAIRING_SLOT_SECONDS = 300


def _overlapping_slots(slot_seconds: int) -> Column:
    last_second = col("until_second") - 1
    return sequence(
        integer_divide("from_second", slot_seconds),
        integer_divide(last_second, slot_seconds),
    )


def split_runs_by_day(runs: DataFrame, only_on: date | None = None) -> DataFrame:
    """Split each run into one row per day it spans; ``is_start`` marks the first day."""
    last_day = col("ended_at").cast("date")
    if only_on:
        day = date_literal(only_on)
        run_days = runs.filter(day.between(col("run_day"), last_day)).withColumn(
            "clash_date", day
        )
    else:
        run_days = runs.withColumn("clash_date", explode(sequence("run_day", last_day)))
    day_offset = datediff("clash_date", "run_day")
    start = (
        clock.second_of_day("started_at") - day_offset.cast("long") * SECONDS_PER_DAY
    )
    end = start + col("duration_seconds") + 1
    return run_days.withColumns(
        {
            "from_second": greatest(start, lit(0)).cast("int"),
            "until_second": least(end, lit(SECONDS_PER_DAY)).cast("int"),
            "is_start": day_offset == 0,
        }
    ).drop("run_day", "started_at", "ended_at", "duration_seconds")


def load_changes(pieces: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the concurrency delta (``step``) and runs ``starting`` per group and ``second``."""

    def make_event(second_col: str, delta: int, is_start: Column) -> Column:
        return struct(
            col(second_col).alias("second"),
            lit(delta).alias("step"),
            is_start.alias("starting"),
        )

    events = array(
        make_event("from_second", 1, col("is_start")),
        make_event("until_second", -1, lit(False)),
    )
    return (
        pieces.select(*by, "clash_date", inline(events))
        .groupBy(*by, "clash_date", "second")
        .agg(F.sum("step").alias("step"), count_if("starting").alias("starting"))
    )


def _repartition_by_day(changes: DataFrame, by: Sequence[str]) -> DataFrame:
    return repartition_for_fan_out(changes, [*by, "clash_date"])


def _sweep_line(
    changes: DataFrame, by: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    day_window = Window.partitionBy(*by, "clash_date").orderBy("second")
    return changes.select(
        *by,
        "clash_date",
        col("second").alias("from_second"),
        lead("second").over(day_window).alias("until_second"),
        F.sum("step").over(day_window).alias("running"),
        *passthrough_cols,
    ).filter(col("running") > 0)


def build_concurrency_segments(
    pieces: DataFrame, by: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Build segments in which a group's active runs stay the same, omitting idle periods.

    ``running`` counts active runs, and ``starting`` counts those that begin in the segment's first
    second. Set ``small_groups`` for groups such as single jobs, where events rarely share a second
    and pre-aggregation would not help. ``pieces`` is then materialized eagerly and shuffled only
    once, and the segments are ordered by group.
    """
    if small_groups:
        partition_cols = [*by, "clash_date"]
        intervals = pieces.select(
            *partition_cols, "from_second", "until_second", "is_start"
        )
        staged = materialize_with_count(intervals, "pieces")
        changes = load_changes(
            repartition_by_range(staged.rows, partition_cols, staged.size), by
        )
    else:
        changes = _repartition_by_day(load_changes(pieces, by), by)
    return _sweep_line(changes, by, "starting")


def compute_concurrency_per_second(pieces: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``running`` count for each busy second, keyed by ``time_key`` (``HHmmss``)."""
    return (
        build_concurrency_segments(pieces, by)
        .withColumn("second", explode(_overlapping_slots(1)))
        .select(
            *by, "clash_date", clock.time_key("second").alias("time_key"), "running"
        )
    )


def summarize_concurrency(
    pieces: DataFrame,
    by: Sequence[str],
    slot_seconds: int,
    shifts: Sequence[Shift] = SHIFTS,
) -> DataFrame:
    """Aggregate busy seconds, job-seconds, peak and mean concurrency by day, ``slot`` and shift.

    Slots are numbered from 0 at midnight. Set ``slot_seconds`` to 3600 for hours, 60 for minutes or
    86,400 for whole shifts. The mean covers busy seconds only. Segments are clipped to slot and
    shift boundaries rather than exploded into seconds.
    """
    shift_boundaries = sorted(
        {0, SECONDS_PER_DAY, *(shift.first_second for shift in shifts)}
    )
    shift_interval = explode(
        lit([list(bounds) for bounds in pairwise(shift_boundaries)])
    )
    slot_start = col("slot") * slot_seconds
    start = greatest("from_second", slot_start, col("watch")[0])
    seconds = least("until_second", slot_start + slot_seconds, col("watch")[1]) - start
    return (
        build_concurrency_segments(pieces, by)
        .withColumn(
            "slot", explode(_overlapping_slots(slot_seconds).cast("array<int>"))
        )
        .withColumn("watch", shift_interval)
        .filter(seconds > 0)
        .groupBy(
            *by,
            "clash_date",
            "slot",
            clock.shift_number(start, shifts).alias("shift_number"),
        )
        .agg(
            F.sum(seconds).alias("busy_seconds"),
            F.sum(seconds * col("running")).alias("job_seconds"),
            F.max("running").alias("peak_running"),
        )
        .withColumn("mean_running", safe_divide("job_seconds", "busy_seconds"))
    )


def daily_peaks(changes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each day's peak concurrency, when it was first reached, and total busy seconds.

    ``changes`` is the output of :func:`load_changes`.
    """
    highest_then_earliest = col("running") * SECONDS_PER_DAY - col("from_second")
    peak_second = max_by("from_second", highest_then_earliest)
    return (
        _sweep_line(_repartition_by_day(changes, by), by)
        .groupBy(*by, "clash_date")
        .agg(
            F.max("running").alias("peak_running"),
            clock.add_seconds("clash_date", peak_second).alias("peak_at"),
            F.sum(col("until_second") - col("from_second")).alias("busy_seconds"),
        )
    )


def find_overlapping_job_pairs(
    pieces: DataFrame, by: Sequence[str], job: str = "job_id"
) -> DataFrame:
    """Find overlapping job pairs per group, with overlap count, duration and last occurrence.

    Each job's runs are first converted to segments, collapsing its own concurrent runs into one
    weighted row. A segment is then joined only to segments that start in a short time slot it
    spans, so the cost scales with the number of overlaps rather than quadratically with group size.
    """
    segments = materialize(
        build_concurrency_segments(pieces, [*by, job], small_groups=True), "segments"
    )
    group_cols = [*by, "clash_date"]
    segment = struct(job, "from_second", "until_second", "running", "starting")
    slots = _overlapping_slots(PAIRING_SLOT_SECONDS)
    candidate_pairs = spread_join(
        segments.select(
            *group_cols, explode(slots).alias("slot"), segment.alias("early")
        ),
        segments.select(*group_cols, slots[0].alias("slot"), segment.alias("late")),
        [*group_cols, "slot"],
        size=segments.count(),
    )

    early, late = col("early"), col("late")
    start = late["from_second"]
    same_start = early["from_second"] == start
    is_overlap = (
        (early["from_second"] < start) | (same_start & (early[job] < late[job]))
    ) & (start < early["until_second"])
    end = least(early["until_second"], late["until_second"])
    # Count each pair of overlapping runs once, at the second the later run starts.
    already_running = early["running"] - when(same_start, early["starting"]).otherwise(
        0
    )
    run_pairs = early["running"] * late["running"]
    new_pairs = run_pairs - already_running * (late["running"] - late["starting"])
    return (
        candidate_pairs.filter(is_overlap)
        .groupBy(
            *by,
            least(early[job], late[job]).alias(f"{job}_a"),
            greatest(early[job], late[job]).alias(f"{job}_b"),
        )
        .agg(
            F.sum(new_pairs).alias("clash_count"),
            F.sum(run_pairs * (end - start)).alias("shared_seconds"),
            F.max(clock.add_seconds("clash_date", end - 1)).alias("last_clash_at"),
        )
    )


def add_overlap_stats(
    runs: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add each run's overlap count (``overlapping``) and peak concurrency (``peak_running``).

    The overlap count is the number of other runs in the group that started before this run ended,
    minus those that had ended by its start. This avoids a pairwise join of overlapping runs.
    """
    bounds = {
        "first_second": clock.to_wall_clock_seconds(start),
        "end_second": clock.to_wall_clock_seconds(end) + 1,
    }
    runs_with_bounds = materialize(runs.withColumns(bounds), "timed-runs")
    second = col("second")
    events = (
        runs_with_bounds.select(
            *by, posexplode(array(*bounds)).alias("is_end", "second")
        )
        .groupBy(*by, second)
        .agg(F.sum(1 - col("is_end")).alias("begun"), F.sum("is_end").alias("over"))
    )
    bucket = floor(second / SECONDS_PER_BUCKET)
    timeline = add_running_totals(
        events, by, second, bucket, sums=["begun", "over"]
    ).select(
        *by,
        second,
        (col("running_begun") - col("begun")).alias("begun_before"),
        col("running_over").alias("over_by"),
        (col("running_begun") - col("running_over")).alias("running"),
    )
    timeline = materialize(timeline, "timeline")
    spans = add_range_max(
        runs_with_bounds.select(*by, *bounds).distinct(), timeline, by, "running"
    )
    for bound, count_col in zip(bounds, ("over_by", "begun_before")):
        spans = lookup(
            spans, timeline.select(*by, second.alias(bound), count_col), [*by, bound]
        )
    return lookup(runs_with_bounds, spans, [*by, *bounds]).select(
        *runs.columns,
        (col("begun_before") - col("over_by") - 1).alias("overlapping"),
        col("highest").alias("peak_running"),
    )
