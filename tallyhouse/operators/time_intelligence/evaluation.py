"""Evaluate measures over spans for every cell, at a cost independent of span length.

Each day's value produces a positive delta at the first cell whose span includes it and a negative
delta after the last. A running sum of the deltas gives each cell's value. A running count alongside
each total distinguishes an empty span from one that sums to 0.

Only exact numeric types can be safely subtracted: a very large, infinite or NaN floating-point
value would corrupt the rest of the running sum, and a maximum is not invertible. In these cases,
the timeline is split into blocks as long as the span (van Herk, 1992). Each cell combines a prefix
aggregate of its own block with a suffix aggregate of the previous block's days that are still in
the span, so no subtraction is needed.

Percentiles use rank selection; see :mod:`~tallyhouse.operators.time_intelligence.ranks`. Only
non-mergeable aggregates are recomputed from the fact rows for each cell, at a cost proportional to
the span length.

Facts are pre-aggregated by day before any shuffle by group, so even a heavily skewed group has at
most one row per calendar day. Cells without deltas are forward-filled in the final step.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from tallyhouse.functions import as_column
from tallyhouse.functions.dates import period_start
from tallyhouse.operators.joins import repartition_for_fan_out, lookup, union_by_name
from tallyhouse.operators.statistics import compute_percentiles
from tallyhouse.operators.time_intelligence.cells import Cells
from tallyhouse.operators.time_intelligence.measures import (
    Decomposable,
    DistinctCount,
    Measure,
    Percentile,
    PeriodMean,
)
from tallyhouse.operators.time_intelligence.ranks import compute_span_percentiles
from tallyhouse.operators.time_intelligence.spans import Span

CELL = "_cell"
DAY = "_day"


class MeasureSpan:
    """A measure and span pair (a *track*), with the names of its intermediate columns.

    Tracks with the same measure share the partial aggregate columns in ``parts``. Tracks with the
    same span share the ``since`` and ``until`` bounds. ``is_running`` tracks use a running sum of
    deltas, which requires ``has_exact_partials``. Other tracks derived from partial aggregates use
    block aggregation (``in_blocks``), with each block starting at a ``turn`` cell.
    """

    def __init__(
        self,
        measure: Measure,
        measure_id: int,
        span: Span,
        span_id: int,
        has_exact_partials: bool,
    ):
        self.measure = measure
        self.span = span
        self.is_running = isinstance(measure, DistinctCount) or (
            self.from_parts and has_exact_partials
        )
        self.in_blocks = self.from_parts and not self.is_running
        self.slides = self.in_blocks and span.turns_at is not None
        self.parts = (f"_part_total_{measure_id}", f"_part_count_{measure_id}")
        self.since = f"_since_{span_id}"
        self.until = f"_until_{span_id}"
        self.turn = f"_turn_{span_id}" if self.slides else self.until
        self.block = f"_block_{span_id}"
        self.total = f"_total_{measure_id}_{span_id}"
        self.count = f"_count_{measure_id}_{span_id}"
        self.leaving = f"_leaving_{measure_id}_{span_id}"

    @property
    def from_parts(self) -> bool:
        """Whether daily partial aggregates determine the value; false for summed monthly means."""
        is_sum = isinstance(self.measure, Decomposable) and not self.measure.is_mean
        return is_sum or (self.measure.merge is not None and not self.span.per_month)

    @property
    def is_mean(self) -> bool:
        """Whether the value is ``total / count`` rather than the total itself."""
        return self.from_parts and self.measure.is_mean

    def changes(self) -> dict[str, Column]:
        """Return the delta expressions that apply a row's partial aggregates to its cell."""
        cell, since, block_start, until = map(
            col, (CELL, self.since, self.turn, self.until)
        )
        enters = (since < until) & (cell == since)
        leaves = (since < until) & (cell == until)
        total, count = map(col, self.parts)
        deltas = {self.total: when(enters, total), self.count: when(enters, count)}
        if self.is_running or self.in_blocks:
            deltas[self.count] = deltas[self.count].when(leaves, -count)
        if self.is_running:
            deltas[self.total] = deltas[self.total].when(leaves, -total)
        if self.in_blocks:
            deltas[self.block] = when((since < until) & (cell == block_start), 1)
        if self.slides:
            deltas[self.total] = when(enters & (since < block_start), total)
            deltas[self.leaving] = when(leaves & (block_start < until), total)
        return deltas


def _deduplicate_by_span(tracks: Sequence[MeasureSpan]) -> list[MeasureSpan]:
    return list({track.span.name: track for track in tracks}.values())


def _cell_bounds(track: MeasureSpan, cells: Cells) -> list[Column]:
    return [cells.anchored_from(day) for day in track.span.read_by(col(DAY), cells)]


def _with_cell_bounds(
    df: DataFrame, tracks: Sequence[MeasureSpan], cells: Cells
) -> DataFrame:
    """For each span, add the ``[since, until)`` range of cells that each row contributes to."""
    bounds = {
        t.turn: cells.anchored_from(t.span.turns_at(col(DAY)))
        for t in tracks
        if t.slides
    }
    for track in _deduplicate_by_span(tracks):
        bounds |= dict(zip((track.since, track.until), _cell_bounds(track, cells)))
    return df.withColumns(bounds)


def _explode_to_deltas(
    df: DataFrame, by: Sequence[str], tracks: Sequence[MeasureSpan], cells: Cells
) -> DataFrame:
    """Explode partial aggregates into deltas at the cells where they enter or leave a span.

    Every row is also emitted at the first cell so that its group's output starts there. Deltas
    after the last cell are only needed for sliding tracks.
    """
    bounds = dict.fromkeys(name for t in tracks for name in (t.since, t.turn, t.until))
    deltas = {
        name: delta for track in tracks for name, delta in track.changes().items()
    }
    return (
        df.withColumn(CELL, explode(array_distinct(array(cells.first, *bounds))))
        .filter(col(CELL) < cells.end + int(any(track.slides for track in tracks)))
        .select(*by, CELL, *(delta.alias(name) for name, delta in deltas.items()))
    )


def _coarsest_unit(tracks: Sequence[MeasureSpan], cells: Cells) -> str:
    """Return the coarsest pre-aggregation grain, month or day, that all tracks support."""
    by_month = cells.are_whole_months and all(t.span.keeps_months_whole for t in tracks)
    return "month" if by_month else "day"


def _aggregate_by_period(
    facts: DataFrame, by: Sequence[str], tracks: Sequence[MeasureSpan], cells: Cells
) -> DataFrame:
    """Compute totals, counts and cell bounds per group and period for tracks that share a unit."""
    unit = next(
        (t.measure.unit for t in tracks if t.measure.unit),
        _coarsest_unit(tracks, cells),
    )
    partials = [
        partial.alias(name)
        for names, measure in {track.parts: track.measure for track in tracks}.items()
        for name, partial in zip(names, measure.parts())
    ]
    if unit == "day":
        periods_df = facts.groupBy(*by, DAY).agg(*partials)
    else:
        periods_df = facts.groupBy(*by, period_start(DAY, unit)).agg(
            F.min(DAY).alias(DAY), *partials
        )
    # All later steps are per group, so shuffle before the explode adds rows and columns.
    return _with_cell_bounds(repartition_for_fan_out(periods_df, by), tracks, cells)


def _explode_to_cells(df: DataFrame, track: MeasureSpan) -> DataFrame:
    """Emit each row once per cell it contributes to, narrowing its bounds to that single cell."""
    since = col(track.since)
    until = col(track.until)
    cell = explode_outer(when(since < until, sequence(since, until - 1)))
    return df.withColumn(track.since, cell).withColumn(track.until, since + 1)


def _deltas_from_partial_aggregates(
    facts: DataFrame, by: Sequence[str], tracks: Sequence[MeasureSpan], cells: Cells
) -> DataFrame:
    """Compute deltas for sums, means, minimums and maximums that share a unit.

    Each period enters and leaves each span once.
    """
    return _explode_to_deltas(
        _aggregate_by_period(facts, by, tracks, cells), by, tracks, cells
    )


def _deltas_from_period_percentiles(
    facts: DataFrame, by: Sequence[str], tracks: Sequence[MeasureSpan], cells: Cells
) -> DataFrame:
    """Compute deltas for means of one column's daily or monthly percentiles.

    No single task collects all the values of a period.
    """
    mean, keys = tracks[0].measure, [*by, "_period"]
    values_df = facts.withColumns(
        {"_period": period_start(DAY, mean.unit), "_value": as_column(mean.inner.value)}
    )
    fractions = {track.parts[0]: track.measure.inner.fraction for track in tracks}
    counts = {
        track.parts[1]: isnotnull(track.parts[0]).cast("long") for track in tracks
    }
    first_days_df = values_df.groupBy(*keys).agg(F.min(DAY).alias(DAY))
    periods_df = lookup(
        first_days_df, compute_percentiles(values_df, "_value", fractions, keys), keys
    )
    periods_df = _with_cell_bounds(
        repartition_for_fan_out(periods_df.withColumns(counts), by), tracks, cells
    )
    return _explode_to_deltas(periods_df, by, tracks, cells)


def _deltas_from_distinct_keys(
    facts: DataFrame, by: Sequence[str], tracks: Sequence[MeasureSpan], cells: Cells
) -> DataFrame:
    """Compute deltas for one distinct count.

    Each occurrence of a key only counts in cells not covered by an earlier occurrence.
    """
    key = as_column(tracks[0].measure.key)
    # collect_set is bounded by the calendar length and leaves the rows partitioned for the window.
    key_days_df = (
        facts.groupBy(*by, key.alias("_key"))
        .agg(collect_set(DAY).alias(DAY))
        .withColumn(DAY, explode(DAY))
    )
    key_window = Window.partitionBy(*by, "_key").orderBy(DAY)
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)

    def first_uncovered_cell(track: MeasureSpan) -> Column:
        since = col(track.since)
        until = col(track.until)
        covered_until = F.max(when(since < until, until)).over(preceding)
        if track.span.per_month:
            month = trunc(DAY, "month")
            covered_until = when(
                F.max(when(since < until, month)).over(preceding) == month,
                covered_until,
            )
        return greatest(since, covered_until)

    trimmed_df = _with_cell_bounds(key_days_df, tracks, cells).withColumns(
        {track.since: first_uncovered_cell(track) for track in tracks}
    )
    # Null keys contribute 0, so a group with only null keys still appears in the result.
    key_count = isnotnull("_key").cast("int")
    return _explode_to_deltas(
        trimmed_df.withColumns(dict.fromkeys(tracks[0].parts, key_count)),
        by,
        tracks,
        cells,
    )


def _aggregate_rows_per_cell(
    facts: DataFrame, by: Sequence[str], tracks: Sequence[MeasureSpan], cells: Cells
) -> DataFrame:
    """Evaluate one non-mergeable measure by aggregating all fact rows in each cell's span."""
    (track,) = tracks
    total_col, count_col = track.parts
    value = track.measure.aggregate()
    month_keys = [trunc(DAY, "month")] if track.span.per_month else []
    aggregated_df = (
        _explode_to_cells(_with_cell_bounds(facts, tracks, cells), track)
        .groupBy(*by, track.since, track.until, *month_keys)
        .agg(value.alias(total_col), value.isNotNull().cast("int").alias(count_col))
    )
    return _explode_to_deltas(aggregated_df, by, tracks, cells)


def _compute_cell_percentiles(
    facts: DataFrame, by: Sequence[str], tracks: Sequence[MeasureSpan], cells: Cells
) -> DataFrame:
    """Compute all percentiles of one column over all their spans in shared passes."""
    spans = _deduplicate_by_span(tracks)

    def build_stream_bounds(track: MeasureSpan) -> Column:
        month = when(lit(track.span.per_month), trunc(DAY, "month"))
        stream = struct(lit(spans.index(track)).alias("span"), month.alias("month"))
        return struct(stream, *_cell_bounds(track, cells))

    value = as_column(tracks[0].measure.value)
    stream_bounds = array(*map(build_stream_bounds, spans))
    fractions = {track.parts[0]: track.measure.fraction for track in tracks}
    intervals_df = compute_span_percentiles(
        facts, by, DAY, value, stream_bounds, fractions
    )
    values_df = intervals_df.withColumn(
        "_at", explode_outer(sequence("_at", col("_next") - 1))
    )
    helper_cols = {track.parts[1]: lit(1) for track in tracks}
    for span_index, track in enumerate(spans):
        cell = when(col("_stream.span") == span_index, col("_at"))
        helper_cols |= {track.since: cell, track.until: cell + 1}
    return _explode_to_deltas(values_df.withColumns(helper_cols), by, tracks, cells)


def _merge_block_aggregates(
    intervals_df: DataFrame, by: Sequence[str], tracks: list[MeasureSpan]
) -> DataFrame:
    """Merge each cell's block prefix aggregate with the previous block's suffix aggregate."""
    block_aggs = {}
    for track in tracks:
        block_window = Window.partitionBy(*by, track.block)
        merge = track.measure.merge
        block_aggs[track.total] = merge(track.total).over(block_window.orderBy(CELL))
        if track.slides:
            block_aggs[track.leaving] = merge(track.leaving).over(
                block_window.orderBy(desc(CELL))
            )
    intervals_df = intervals_df.withColumns(block_aggs)
    sliding = [t for t in tracks if t.slides]
    if not sliding:
        return intervals_df
    other_cols = intervals_df.drop(
        *(name for t in sliding for name in (t.total, t.leaving))
    ).columns
    prefix = struct(*(track.total for track in sliding))
    suffix = struct(*(col(track.leaving).alias(track.total) for track in sliding))
    return (
        intervals_df.select(*other_cols, inline(array(prefix, suffix)))
        .groupBy(*other_cols)
        .agg(
            *(track.measure.merge(track.total).alias(track.total) for track in sliding)
        )
    )


def _compute_all_deltas(
    facts: DataFrame, by: Sequence[str], tracks: Sequence[MeasureSpan], cells: Cells
) -> DataFrame:
    """Return one row per group and cell where any track changes. Compatible tracks share a pass."""
    unit = _coarsest_unit([track for track in tracks if track.from_parts], cells)
    passes = defaultdict(list)
    for track in tracks:
        if isinstance(mean := track.measure, PeriodMean) and isinstance(
            mean.inner, Percentile
        ):
            passes[
                _deltas_from_period_percentiles, (mean.unit, str(mean.inner.value))
            ].append(track)
        elif track.from_parts:
            passes[_deltas_from_partial_aggregates, track.measure.unit or unit].append(
                track
            )
        elif isinstance(track.measure, DistinctCount):
            passes[_deltas_from_distinct_keys, track.measure.name].append(track)
        elif isinstance(track.measure, Percentile):
            passes[_compute_cell_percentiles, str(track.measure.value)].append(track)
        else:
            passes[_aggregate_rows_per_cell, track.total].append(track)
    deltas_df = union_by_name(
        strategy(facts, by, batch, cells) for (strategy, _), batch in passes.items()
    )
    merge_fns = {
        n: t.measure.merge for t in tracks if t.in_blocks for n in (t.total, t.leaving)
    }
    delta_cols = deltas_df.drop(*by, CELL).columns
    return deltas_df.groupBy(*by, CELL).agg(
        *(merge_fns.get(n, F.sum)(n).alias(n) for n in delta_cols)
    )


def evaluate(
    facts: DataFrame,
    by: Sequence[str],
    tracks: Sequence[MeasureSpan],
    cells: Cells,
    dense: bool,
) -> DataFrame:
    """Return one row per group and cell with each track's total and count.

    ``facts`` must have a ``DAY`` column. Cells in which every track is empty are only generated
    when ``dense`` is true.
    """
    cell_window = Window.partitionBy(*by).orderBy(CELL)
    running_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {"_next_change": coalesce(lead(CELL).over(cell_window), cells.end)}
    for track in tracks:
        if track.is_running or track.in_blocks:
            window_cols[track.count] = F.sum(track.count).over(running_window)
        if track.is_running:
            window_cols[track.total] = F.sum(track.total).over(running_window)
        if track.in_blocks:
            window_cols[track.block] = F.count(track.block).over(running_window)
        if track.slides:
            window_cols[track.leaving] = lead(track.leaving).over(cell_window)
    intervals_df = _compute_all_deltas(facts, by, tracks, cells).withColumns(
        window_cols
    )
    if block_tracks := [track for track in tracks if track.in_blocks]:
        intervals_df = _merge_block_aggregates(
            intervals_df.filter(col(CELL) < cells.end), by, block_tracks
        )
    if not dense:
        intervals_df = intervals_df.filter(
            greatest(lit(0), *(track.count for track in tracks)) > 0
        )
    return intervals_df.withColumn(
        CELL, explode(sequence(CELL, col("_next_change") - 1))
    )
