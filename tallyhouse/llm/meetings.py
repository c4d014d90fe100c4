"""Split oversized groups into bounded blocks and pair the blocks for comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup


def assign_blocks(
    members: DataFrame, sections: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Add a ``block`` column by hashing each member into one of its section's ``blocks``."""
    with_counts = lookup(
        members, sections.select(group_col, "section", "blocks"), [group_col, "section"]
    )
    return with_counts.withColumn(
        "block", pmod(xxhash64(group_col, id_col), "blocks")
    ).drop("blocks")


def replicate_to_block_pairs(
    members: DataFrame,
    sections: DataFrame,
    group_col: str,
    can_match: Callable[[Column, Column], Column] = lambda a, b: lit(True),
) -> DataFrame:
    """Replicate each member to every candidate block pair that includes its block.

    Groups are split into sections, and sections into blocks. ``members`` has each row's
    ``group_col``, ``section`` and ``block``. ``sections`` has one row per section with its number
    of ``blocks`` and any summary statistics. ``can_match`` must be a symmetric predicate on two
    such rows; it prunes section pairs before their blocks are paired. A block pair is keyed by
    group, ``host`` and ``guest``. ``is_alone`` marks a block paired with itself, and ``is_host``
    indicates which side of the pair a member is on.
    """
    summary = struct(*sections.columns)
    own, other = col("own"), col("other")
    section_pairs = (
        sections.select(group_col, summary.alias("own"))
        .join(sections.select(group_col, summary.alias("other")), group_col)
        .filter(can_match(own, other))
        .select(
            group_col,
            "own.section",
            struct("other.section", "other.blocks").alias("other"),
        )
    )
    own_key = struct("section", "block")
    other_key = struct("other.section", col("other_block").alias("block"))
    return (
        lookup(members, section_pairs, [group_col, "section"], "inner")
        .withColumn("other_block", explode(sequence(lit(0), other.blocks - 1)))
        .withColumns(
            {"host": least(own_key, other_key), "guest": greatest(own_key, other_key)}
        )
        .withColumns(
            {"is_host": own_key == col("host"), "is_alone": own_key == other_key}
        )
        .drop("other", "other_block")
    )
