"""Exact, mergeable distinct counts using daily bitmaps of integer keys.

A bitmap has one row per non-empty block of 64 keys: ``word`` is the block index, and ``bits`` marks
the keys present. Dense keys cost one bit each and sparse keys one row each. Union is a bitwise OR,
which is order-independent and idempotent, so daily bitmaps can be rolled up to any period. Rows are
grouped by word, so even the largest bitmap is distributed across the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    create_map,
    explode,
    explode_outer,
    expr,
    inline,
    isnull,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.dates import period_start
from tallyhouse.operators.joins import lookup

TOTAL = "total"
LEVELS = ("day", "month", "quarter", "year", TOTAL)


def supports_bitmap(fact: DataFrame, key: ColumnOrName) -> bool:
    """Return whether the key is an integer. Mapping other types to bits would risk collisions."""
    return isinstance(fact.select(key).schema[0].dataType, IntegralType)


def _union_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*bitmaps.drop("bits").columns).agg(
        bit_or("bits").alias("bits")
    )


def build_daily_bitmaps(
    fact: DataFrame,
    date_col: str,
    keys: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a bitmap per group, day and ``key_name`` in a single scan of the fact table.

    A null key produces a row with a null word and no bits set, which preserves its day and group.
    """
    if unsupported := [
        name for name, key in keys.items() if not supports_bitmap(fact, key)
    ]:
        raise TypeError(
            f"a bitmap holds integer keys only, which {', '.join(unsupported)} are not"
        )
    map_args = (
        arg for name, key in keys.items() for arg in (lit(name), as_column(key))
    )
    exploded_keys = explode(create_map(*map_args).cast("map<string,bigint>")).alias(
        "key_name", "_key"
    )
    return _union_bitmaps(
        fact.select(*by, col(date_col).cast("date"), exploded_keys).select(
            *by,
            date_col,
            "key_name",
            shiftright("_key", 6).alias("word"),
            expr("coalesce(shiftleft(1L, int(_key & 63)), 0)").alias("bits"),
        )
    )


def subtract_bitmaps(bitmaps: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the bits, days and groups in ``bitmaps`` that are not already in ``existing``."""
    join_keys = bitmaps.drop("bits").columns
    new_bits = expr("bits & ~coalesce(known_bits, 0)")
    return (
        lookup(
            bitmaps,
            _union_bitmaps(existing).withColumnRenamed("bits", "known_bits"),
            join_keys,
        )
        .filter(isnull("known_bits") | (new_bits != 0))
        .select(*join_keys, new_bits.alias("bits"))
    )


def members(bitmaps: DataFrame, name: str = "key") -> DataFrame:
    """Explode bitmaps to one row per key, to replace the fact table in time-based calculations."""
    set_bits = expr("filter(sequence(0, 63), bit -> getbit(bits, bit) = 1)")
    exploded_df = bitmaps.withColumn(name, explode_outer(set_bits))
    return exploded_df.withColumn(name, shiftleft("word", 6) + col(name)).drop(
        "word", "bits"
    )


def count_distinct_by_level(
    bitmaps: DataFrame,
    date_col: str,
    key_names: Sequence[str],
    by: Sequence[str] = (),
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Count distinct values of each key per ``period_level`` and ``period_start``; null if none.

    Groups are also rolled up from the last column of ``by`` to the first, and ``rolled_up`` is the
    number of columns set to null by the rollup. All levels are computed in one scan of the bitmaps.
    """

    def build_period_cols(level: str) -> list:
        start = (
            lit(None).cast("date") if level == TOTAL else period_start(date_col, level)
        )
        return [lit(level).alias("period_level"), start.alias("period_start")]

    def build_rollup_cols(depth: int) -> list:
        columns = (
            when(lit(n < depth), col(name)).alias(name) for n, name in enumerate(by)
        )
        return [*columns, lit(len(by) - depth).alias("rolled_up")]

    grouping_sets = [
        struct(*build_rollup_cols(n), *build_period_cols(level))
        for n in range(len(by) + 1)
        for level in levels
    ]
    merged_df = _union_bitmaps(
        bitmaps.select(inline(array(*grouping_sets)), "key_name", "word", "bits")
    )
    counts = {
        name: F.sum(when(col("key_name") == name, bit_count("bits")))
        for name in key_names
    }
    return merged_df.groupBy(*by, "rolled_up", "period_level", "period_start").agg(
        *(when(count > 0, count).alias(name) for name, count in counts.items())
    )
