"""Joins and unions that preserve parallelism when keys are skewed."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DataType

from tallyhouse.sources.scratch import MaterializedTable, materialize_with_count

ROWS_PER_BLOCK = 1_000
ROWS_PER_TASK = 500_000
MAX_BROADCAST_KEYS = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _num_shuffle_partitions(rows: DataFrame, size: int = 0) -> int:
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured_partitions = int(
        initial_partitions or conf.get("spark.sql.shuffle.partitions")
    )
    return max(configured_partitions, math.ceil(size / ROWS_PER_TASK))


def repartition_for_fan_out(
    rows: DataFrame, keys: Sequence[str], size: int = 0
) -> DataFrame:
    """Repartition by ``keys`` before a step whose output or cost is large relative to its input.

    An explicit partition count stops adaptive query execution (AQE) coalescing small partitions.
    Given the step's ``size`` in rows, there is at least one partition per ``ROWS_PER_TASK`` rows.
    """
    return (
        rows.repartition(_num_shuffle_partitions(rows, size), *keys) if keys else rows
    )


def repartition_by_range(
    rows: DataFrame, keys: Sequence[str], size: int = 0
) -> DataFrame:
    """Range-partition by ``keys``, sized as in :func:`repartition_for_fan_out`.

    Rows with the same leading key stay together and compress much better in downstream files and
    shuffles. The remaining keys split groups too large for one task. ``rows`` is read twice.
    """
    return rows.repartitionByRange(_num_shuffle_partitions(rows, size), *keys)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of ``table``, which has one row per key, using a null-safe join.

    Use this when ``table`` is aggregated by the same keys. A plain join would reuse the aggregate's
    partitioning, but AQE splits a skewed partition only if both sides come directly from a shuffle,
    as they do with a null-safe comparison.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup`, salting on ``spread_by`` to distribute hot keys over all tasks.

    Rows of ``table`` are replicated only for the salt values in use, so rare keys add no copies.
    ``rows`` is read twice.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(_num_shuffle_partitions(rows)))
    )
    replicated = lookup(salted.select(*keys, "_salt").distinct(), table, keys, "inner")
    return lookup(salted, replicated, [*keys, "_salt"]).drop("_salt")


def min_max_bounds(column: str) -> dict[str, Column]:
    """Return ``lowest`` and ``highest`` aggregates as strings, to support dates after year 9999."""
    return {
        "lowest": F.min(column).cast("string"),
        "highest": F.max(column).cast("string"),
    }


def within_bounds(column: str, bounds: Mapping[str, str], kind: DataType) -> Column:
    """Build a scan filter for one join side from the other's collected :func:`min_max_bounds`."""
    return col(column).between(
        *(lit(bounds[bound]).cast(kind) for bound in ("lowest", "highest"))
    )


class JoinSizeEstimate(NamedTuple):
    """The join keys that span more than one block, and the estimated output row count."""

    hot_keys: MaterializedTable
    pairs: float


def estimate_join_size(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> JoinSizeEstimate:
    """Estimate the size of a many-to-many join from each side's row count per key."""
    sides = {"_left_blocks": left, "_right_blocks": right}
    observation = Observation()
    pair_count = col("_left_blocks").cast("double") * col("_right_blocks")
    block_counts = (
        union_by_name(
            df.select(*keys, lit(1).alias(name)) for name, df in sides.items()
        )
        .groupBy(*keys)
        .agg(*(count(name).alias(name) for name in sides))
        .observe(observation, F.sum(pair_count).alias("pairs"))
        .withColumns({name: ceil(col(name) / rows_per_block) for name in sides})
    )
    hot_keys = materialize_with_count(
        block_counts.filter("_left_blocks * _right_blocks > 1"), "hot-keys"
    )
    return JoinSizeEstimate(hot_keys, observation.get["pairs"] or 0)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
    matches: JoinSizeEstimate | None = None,
    size: int = 0,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute their output across tasks.

    AQE detects skew by input size and misses keys whose *output* is huge. This splits each side of
    a hot key into blocks and makes each pair of blocks a separate join key. If ``matches`` is not
    given, the keys are counted eagerly, so materialize expensive inputs first.
    ``size``, in rows, sets the partition count, as in :func:`repartition_for_fan_out`.
    """
    hot_keys = (
        matches or estimate_join_size(left, right, keys, rows_per_block)
    ).hot_keys
    if not hot_keys.size:
        if size:
            left = repartition_for_fan_out(left, keys, size)
            right = repartition_for_fan_out(right, keys, size)
        return left.hint("merge").join(right, list(keys))
    block_counts = (
        broadcast(hot_keys.rows)
        if hot_keys.size <= MAX_BROADCAST_KEYS
        else hot_keys.rows
    )
    salt_columns = ["_left_block", "_right_block"]

    def get_block_count(side: str) -> Column:
        return coalesce(f"_{side}_blocks", lit(1))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.join(block_counts, list(keys), "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), get_block_count(side)).alias(f"_{side}_block"),
            explode(sequence(lit(0), get_block_count(other_side) - 1)).alias(
                f"_{other_side}_block"
            ),
        )
        return repartition_for_fan_out(salted, [*keys, *salt_columns], size).hint(
            "merge"
        )

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), [*keys, *salt_columns]
    )
    return joined.drop(*salt_columns)
