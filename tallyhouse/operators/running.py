"""Running totals and row numbers for groups too large to sort in one task.

Each group is split into ordered buckets that are processed independently, then combined with the
aggregates of the preceding buckets. Only those aggregates, one row per bucket, are ever shuffled
to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    ceil,
    col,
    count,
    explode,
    first,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    sqrt,
    when,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.sources.scratch import materialize

SECONDS_PER_BUCKET = 1_000_000


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    position: Column,
    bucket: Column,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<c>`` and ``total_<c>`` for each column in ``sums`` and ``maxima``.

    The running value covers the group's rows up to and including the current ``position``; the
    total covers the whole group. ``bucket`` partitions a group and must be non-decreasing in
    ``position``. Pre-aggregate to about one row per position, since rows with the same position
    can't be split across buckets.
    """
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    types = {name: df.schema[name].dataType for name in agg_funcs}
    bucketed = df.withColumns(
        {"_position": position, "_bucket": bucket, "_is_point": lit(True)}
    )

    group_window = Window.partitionBy(*by).orderBy("_bucket")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*by, "_bucket")
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .select(
            *by,
            "_bucket",
            *(
                func(c).over(preceding_window).cast(types[c]).alias(c)
                for c, func in agg_funcs.items()
            ),
            *(
                func(c).over(full_window).alias(f"total_{c}")
                for c, func in agg_funcs.items()
            ),
        )
    )

    # The offset row sorts first in its bucket, so one window yields both values without a join.
    bucket_window = Window.partitionBy(*by, "_bucket").orderBy("_is_point", "_position")
    new_cols = {}
    for name, func in agg_funcs.items():
        new_cols[f"running_{name}"] = func(name).over(bucket_window).cast(types[name])
        new_cols[f"total_{name}"] = (
            first(f"total_{name}").over(bucket_window).cast(types[name])
        )
    return (
        union_by_name([bucketed, offsets])
        .withColumns(new_cols)
        .filter("_is_point")
        .drop("_position", "_bucket", "_is_point")
    )


def add_totals_as_of(
    df: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<c>`` over the group's events up to and including each row's ``second``.

    Both inputs are first aggregated to one row per group and second, which bounds the bucket size.
    """
    timeline = (
        union_by_name([events, df.select(*by, "second")])
        .groupBy(*by, "second")
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(F.max(c).alias(c) for c in maxima),
        )
    )
    second = col("second")
    bucket = floor(second / SECONDS_PER_BUCKET)
    running_totals = add_running_totals(timeline, by, second, bucket, sums, maxima)
    running_cols = [f"running_{name}" for name in (*sums, *maxima)]
    return lookup(
        df, running_totals.select(*by, second, *running_cols), [*by, "second"]
    )


def add_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    keep: Sequence[ColumnOrName] = ("*",),
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by`` with ties broken arbitrarily.

    Range partitioning splits the groups evenly regardless of data type or group size. Its bounds
    are sampled, so the partitions are materialized to keep counting and numbering consistent. Only
    the columns in ``keep``, which must include ``by``, are materialized and returned.
    """
    df = (
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .select(*keep)
    )
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    partitioned = materialize(df.withColumns(id_cols), "slices")
    running_count = F.sum("size").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .select(*by, "_slice", (running_count - col("last_serial")).alias("_offset"))
    )
    row_number = (col("_serial") + col("_offset")).alias(output_col)
    return lookup(partitioned, offsets, [*by, "_slice"]).select(*df.columns, row_number)


def add_ordered_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Apply :func:`add_running_totals` over any ``order_by`` columns, regardless of skew.

    Tied rows are accumulated one at a time. A group of ``n`` rows is split into ``sqrt(n)``
    buckets, each with at most twice that many rows.
    """
    numbered = add_row_number(df, by, order_by, "_place")
    row_number = col("_place")
    return add_running_totals(
        numbered, by, row_number, floor(sqrt(row_number)), sums
    ).drop("_place")


def add_range_max(
    ranges: DataFrame, points: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``highest``, the maximum ``value_col`` of the group's points in each distinct range.

    A point is in a range if its ``second`` is in ``[first_second, end_second)``. As in a segment
    tree, maxima are precomputed for aligned blocks of 1, 2, 4 ... seconds, and each range is
    decomposed into at most two blocks of each size. This avoids a range join that would fan out
    when ranges overlap heavily.
    """
    level = col("level")
    start = col("first_second")
    end = col("end_second")
    top_level = ceil(log2(end - start)).cast("int")

    def get_block_index(second: Column) -> Column:
        return call_function("shiftright", second, level)

    block_maxima = (
        points.withColumn("top_level", ranges.agg(F.max(top_level)).scalar())
        .withColumn("level", explode(sequence(lit(0), "top_level")))
        .groupBy(*by, level, get_block_index(col("second")).alias("block"))
        .agg(F.max(value_col).alias("highest"))
    )
    low = get_block_index(start - 1) + 1
    high = get_block_index(end)
    boundary_blocks = array(when(low % 2 != 0, low), when(high % 2 != 0, high - 1))
    range_blocks = (
        ranges.withColumn("level", explode(sequence(lit(0), top_level)))
        .filter(low < high)
        .withColumn("block", explode(array_compact(boundary_blocks)))
    )
    joined = lookup(range_blocks, block_maxima, [*by, "level", "block"])
    return joined.groupBy(*ranges.columns).agg(F.max("highest").alias("highest"))
