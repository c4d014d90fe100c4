"""Prefix doubling with one Spark row per byte position, using only built-in functions.

A position's initial rank is its first few bytes packed into an integer. Each pass pairs that rank
with the rank at an offset, sorts the pairs in Spark and reranks them, so that a rank represents up
to twice as many bytes. Positions with a unique pair are dropped. Equal pairs are aggregated before
sorting, so a passage that appears in every document doesn't cause partition skew.

This needs no Python on the executors, but shuffles many times the text's size in each pass.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lead,
    length,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.llm.workspace import store
from tallyhouse.operators.joins import repartition_for_fan_out, salted_lookup
from tallyhouse.operators.running import add_row_number

_REGION_KEY_COLUMNS = ["doc_id", "variant", "start"]
_RANK_PAIR_COLUMNS = ["rank", "rank_ahead"]


def _rerank_positions(positions: DataFrame, offset: int) -> DataFrame:
    """Rerank positions by their rank pair, dropping positions whose pair is unique.

    If an intermediate position was already dropped, the longer substring is unique as well.
    """
    region_window = Window.partitionBy(*_REGION_KEY_COLUMNS).orderBy("at")
    is_contiguous = lead("at", offset).over(region_window) == col("at") + offset
    rank_ahead = when(is_contiguous, lead("rank", offset).over(region_window))
    pairs = positions.withColumn("rank_ahead", rank_ahead).dropna(subset="rank_ahead")
    duplicate_pairs = pairs.groupBy(*_RANK_PAIR_COLUMNS).count().filter("count > 1")
    ranks = add_row_number(
        duplicate_pairs, [], _RANK_PAIR_COLUMNS, "new_rank", keep=_RANK_PAIR_COLUMNS
    )
    ranked = salted_lookup(
        pairs, ranks, _RANK_PAIR_COLUMNS, spread_by=_REGION_KEY_COLUMNS
    ).dropna(subset="new_rank")
    return ranked.select(*_REGION_KEY_COLUMNS, "at", col("new_rank").alias("rank"))


def find_repeats_by_prefix_doubling(
    regions: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return one row for each substring of ``widths[-1]`` bytes that also occurs earlier.

    A region's ``symbols`` are the bytes from ``start`` in the text keyed by ``(doc_id, variant)``.
    """
    prefix = expr(
        f"bigint(conv(hex(substring(symbols, at + 1, {widths[0]})), 16, -10))"
    )
    positions = (
        repartition_for_fan_out(regions, _REGION_KEY_COLUMNS)
        .withColumn("at", explode(sequence(lit(0), length("symbols") - widths[0])))
        .select(*_REGION_KEY_COLUMNS, "at", prefix.alias("rank"))
    )
    stored = None
    for width, next_width in pairwise(widths):
        previous = stored
        stored = store(_rerank_positions(positions, next_width - width), "suffix-ranks")
        positions = stored.rows
        if previous:
            previous.discard()
        if not stored.size:
            break
    start = (col("start") + col("at")).alias("start")
    location = struct(isnull("doc_id").alias("has_no_id"), "doc_id", start)
    first_occurrences = positions.groupBy("rank").agg(F.min(location).alias("earliest"))
    duplicates = salted_lookup(
        positions, first_occurrences, ["rank"], _REGION_KEY_COLUMNS
    ).filter(location > col("earliest"))
    return duplicates.select("doc_id", "variant", start, lit(1).alias("windows"))
