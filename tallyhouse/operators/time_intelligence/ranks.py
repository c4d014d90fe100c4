"""Exact percentiles over spans, using radix selection on daily value counts.

A group's *entries* are its distinct (value, day) pairs, numbered in value order. Each cell needs
the entries at a few ranks within its span. Each rank *request* starts with the full range of
entries. A pass splits that range into equal buckets, then counts the values per bucket for the cell
with a running sum of deltas as days enter and leave the span. The request narrows to the bucket
containing its rank, and this repeats until one entry remains.

Each day is therefore processed twice per span and pass, regardless of how many cells include it,
and only ranges with a request are revisited. A billion entries take six passes. A task processes
one range at a time, with at most two rows per bucket and calendar day, regardless of group size.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    explode,
    expr,
    floor,
    inline,
    lead,
    lit,
    shiftleft,
    shiftright,
    size,
    when,
)

from tallyhouse.operators.joins import repartition_for_fan_out, lookup, union_by_name
from tallyhouse.operators.running import add_row_number
from tallyhouse.sources.scratch import materialize, materialize_measuring

BITS_PER_PASS = 5


def _counts_to_deltas(
    counts_df: DataFrame, keys: Sequence[str], stream_bounds: Column
) -> DataFrame:
    """Emit ``+_count`` at the cell (``_at``) where a day enters a span and ``-_count`` on exit."""
    since, until = F.col("_since"), F.col("_until")
    return (
        counts_df.select(
            *keys, "_count", inline(stream_bounds).alias("_stream", "_since", "_until")
        )
        .filter(since < until)
        .withColumn("_at", explode(array(since, until)))
        .withColumn(
            "_count", when(F.col("_at") == since, 1).otherwise(-1) * F.col("_count")
        )
        .drop("_since", "_until")
    )


def _position(fraction: float) -> Column:
    return (F.col("_size") - 1) * lit(Decimal(str(fraction)))


def _build_rank_requests(
    deltas_df: DataFrame, by: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return the required ranks for each interval of cells from ``_at`` covering the same days."""
    cell_window = Window.partitionBy(*by, "_stream").orderBy("_at")
    ranks = [
        round_fn(_position(fraction))
        for fraction in fractions
        for round_fn in (floor, ceil)
    ]
    return (
        deltas_df.groupBy(*by, "_stream", "_at")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_next", lead("_at").over(cell_window))
        .withColumn("_size", F.sum("_count").over(cell_window))
        .filter("_size > 0")
        .withColumn(
            "_rank", explode(array_distinct(array(*ranks).cast("array<bigint>")))
        )
        .withColumns(
            {"_range": lit(0).cast("bigint"), "_rank_in_range": F.col("_rank")}
        )
        .drop("_count")
    )


def _narrow_rank_requests(
    requests_df: DataFrame, deltas_df: DataFrame, by: Sequence[str], bits: int
) -> DataFrame:
    """Narrow each request's range to the bucket (``_part``) that contains its rank."""
    keys = [*by, "_stream", "_range"]
    rank = F.col("_rank_in_range")
    matched_deltas_df = lookup(
        deltas_df, requests_df.select(*keys).distinct(), keys, "left_semi"
    )
    running_window = Window.partitionBy(*keys).orderBy("_at")
    prefix_counts = (
        expr(f"sum(if(_part < {bucket}, _count, 0))") for bucket in range(1, 1 << bits)
    )
    return (
        repartition_for_fan_out(union_by_name([requests_df, matched_deltas_df]), keys)
        .withColumn(
            "_ahead", array(*(count.over(running_window) for count in prefix_counts))
        )
        .filter(rank.isNotNull())
        .withColumn("_passed", F.filter("_ahead", lambda count: count <= rank))
        .withColumns(
            {
                "_range": shiftleft("_range", bits) + size("_passed"),
                "_rank_in_range": rank - coalesce(array_max("_passed"), lit(0)),
            }
        )
        .select(*requests_df.columns)
    )


def _interpolate_percentile(fraction: float) -> Column:
    position = _position(fraction)
    low, high = (
        F.max(
            when(F.col("_rank") == round_fn(position), F.col("_value").cast("double"))
        )
        for round_fn in (floor, ceil)
    )
    return when(low == high, low).otherwise(
        low + (high - low) * (position % 1).cast("double")
    )


def compute_span_percentiles(
    facts: DataFrame,
    by: Sequence[str],
    date_col: str,
    value: Column,
    stream_bounds: Column,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute the named percentiles per group, ``_stream`` and cell interval ``[_at, _next)``.

    ``stream_bounds`` is an array of (stream, since, until) structs giving the half-open range of
    cells that each date contributes to. Cells without values are omitted, but every group gets one
    row of nulls. The selection passes run eagerly.
    """
    counts_df = facts.groupBy(*by, value.alias("_value"), date_col).agg(
        F.count(value).alias("_count")
    )
    numbered_df = add_row_number(counts_df, by, ["_value", date_col], "_entry")
    entries_df, metrics = materialize_measuring(
        numbered_df, "entries", last=F.max("_entry")
    )

    def compute_deltas(**bucket_cols: Column) -> DataFrame:
        grouped = entries_df.groupBy(
            *by, date_col, *(col.alias(name) for name, col in bucket_cols.items())
        )
        return _counts_to_deltas(
            grouped.agg(F.sum("_count").alias("_count")),
            [*by, *bucket_cols],
            stream_bounds,
        )

    requests_df = _build_rank_requests(compute_deltas(), by, [*fractions.values()])
    remaining_bits = (metrics["last"] or 0).bit_length()
    while remaining_bits:
        bits = remaining_bits % BITS_PER_PASS or BITS_PER_PASS
        bucket = shiftright("_entry", remaining_bits - bits) % (1 << bits)
        deltas_df = compute_deltas(
            _range=shiftright("_entry", remaining_bits), _part=bucket
        )
        requests_df = _narrow_rank_requests(
            materialize(requests_df, "rank-requests"), deltas_df, by, bits
        )
        remaining_bits -= bits

    values_df = entries_df.select(*by, F.col("_entry").alias("_range"), "_value")
    percentiles_df = (
        lookup(requests_df, values_df, [*by, "_range"])
        .groupBy(*by, "_stream", "_at", "_next", "_size")
        .agg(
            *(
                _interpolate_percentile(fraction).alias(name)
                for name, fraction in fractions.items()
            )
        )
    )
    return union_by_name(
        [percentiles_df.drop("_size"), entries_df.filter("_entry = 1").select(*by)]
    )
