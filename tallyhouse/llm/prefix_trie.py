"""Build a conversation trie to find shared prefixes and the tokens saved by prefix caching.

Texts are shuffled once to order the turns, then replaced with digests. Each prefix has a 128-bit
key derived from running sums of the hashes of its turns and their positions. The sums can be
computed per slice, so neither a very long conversation nor a very common prefix ends up in a single
task. Subtree totals are computed by :mod:`tallyhouse.llm.tree_contraction`.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    unhex,
    xxhash64,
)

from tallyhouse.llm.tasks import ship_library, null_to_empty
from tallyhouse.llm.tree_contraction import subtree_totals
from tallyhouse.llm.workspace import store
from tallyhouse.operators.joins import salted_lookup, union_by_name
from tallyhouse.operators.running import add_row_number, add_running_totals

TURNS_PER_SLICE = 256
IDS_PER_BLOCK = 512
_DIGESTS_PER_BATCH = 10_000
_HASH_LANE_COLUMNS = [f"lane_{i}" for i in range(4)]
_KEY_COLUMNS = ["high", "low"]
_PARENT_KEY_COLUMNS = ["parent_high", "parent_low"]


def order_turns(conversations: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, role and text ``digest``, and ``tokens``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and text is never truncated.
    ``tokens`` defaults to the text's length in UTF-8 bytes. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored. Empty input produces empty output.
    """
    turns = conversations.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("bigint"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty().alias("text"),
        (octet_length(null_to_empty()) if tokens is None else tokens)
        .cast("bigint")
        .alias("tokens"),
        # Tiebreaker that lets a large group of duplicate rows be split across slices.
        spark_partition_id().alias("origin"),
    )
    digest = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    output_columns = ["conv_id", digest.alias("digest"), "tokens"]
    return add_row_number(
        turns, ["conv_id"], ["turn", "role", "text", "origin"], "depth", output_columns
    )


def _build_key_columns(sums: list[Column], names: list[str]) -> list[Column]:
    return [xxhash64(*pair).alias(name) for pair, name in zip(batched(sums, 2), names)]


def _build_prefixes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return every conversation prefix, including the empty one, with its key and parent key."""
    depth = col("depth")
    hashes = {
        lane: shiftright(xxhash64(lit(lane), depth, "digest"), 32)
        for lane in _HASH_LANE_COLUMNS
    }
    root_values = dict.fromkeys(
        ["depth", "tokens", *_HASH_LANE_COLUMNS], lit(0).cast("bigint")
    )
    hashed = union_by_name(
        [turns.withColumns(hashes).drop("digest"), conv_ids.withColumns(root_values)]
    )
    turn_slice = floor(depth / TURNS_PER_SLICE)
    totals = add_running_totals(
        hashed,
        ["conv_id"],
        depth,
        turn_slice,
        sums=_HASH_LANE_COLUMNS,
        maxima=["depth"],
    )
    return totals.select(
        "conv_id",
        "depth",
        "tokens",
        (depth == col("total_depth")).alias("is_whole"),
        *_build_key_columns(
            [col(f"running_{lane}") for lane in _HASH_LANE_COLUMNS], _KEY_COLUMNS
        ),
        *_build_key_columns(
            [col(f"running_{lane}") - col(lane) for lane in _HASH_LANE_COLUMNS],
            _PARENT_KEY_COLUMNS,
        ),
    )


def _add_parents_and_child_counts(nodes: DataFrame) -> DataFrame:
    """Add each node's ``parent``, ``parent_conv_id`` and number of ``children``."""
    parents = nodes.select(*_KEY_COLUMNS, col("depth") + 1, "node", "conv_id")
    parents = parents.toDF(*_PARENT_KEY_COLUMNS, "depth", "parent", "parent_conv_id")
    child_counts = (
        nodes.filter("depth > 0")
        .groupBy(*_PARENT_KEY_COLUMNS)
        .count()
        .toDF(*_KEY_COLUMNS, "children")
    )
    return (
        salted_lookup(
            nodes, parents, [*_PARENT_KEY_COLUMNS, "depth"], spread_by=["node"]
        )
        .join(child_counts, _KEY_COLUMNS, "left")
        .fillna(0, ["children"])
        .drop(*_PARENT_KEY_COLUMNS)
    )


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one digest per key from its id blocks. Input must be sorted by key and block."""
    blocks = (row for batch in batches for row in batch.to_pylist())

    def iter_digests() -> Iterator[dict]:
        for key, key_blocks in groupby(blocks, itemgetter(*_KEY_COLUMNS)):
            digest = hashlib.sha256(next(key_blocks)["ids"].encode())
            for block in key_blocks:
                digest.update(f",{block['ids']}".encode())
            yield dict(zip(_KEY_COLUMNS, key), ends_sha256=digest.hexdigest())

    return (
        pa.RecordBatch.from_pylist([*rows])
        for rows in batched(iter_digests(), _DIGESTS_PER_BATCH)
    )


def _compute_terminal_digests(terminal_prefixes: DataFrame) -> DataFrame:
    """Compute, per prefix key, the SHA-256 of the ids of the conversations that end there.

    Sorting and serializing the ids is distributed. Only the hashing is sequential, and it streams.
    """
    ship_library(terminal_prefixes.sparkSession)
    ids_csv = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    return (
        terminal_prefixes.select(*_KEY_COLUMNS, "conv_id")
        .repartitionByRange(*_KEY_COLUMNS, "conv_id")
        .sortWithinPartitions(*_KEY_COLUMNS, "conv_id")
        .withColumn("block", floor(monotonically_increasing_id() / IDS_PER_BLOCK))
        .groupBy(*_KEY_COLUMNS, "block")
        .agg(ids_csv.alias("ids"))
        .repartition(*_KEY_COLUMNS)
        .sortWithinPartitions(*_KEY_COLUMNS, "block")
        .mapInArrow(_hash_blocks, "high bigint, low bigint, ends_sha256 string")
    )


def build_prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct conversation prefix, given ``turns`` from :func:`order_turns`.

    A node's *members* are the conversations that start with its prefix. A node is identified by
    ``depth`` and ``conv_id``, its smallest member id, so its text is that conversation's first
    ``depth`` turns. ``parent_conv_id`` identifies the parent and is null for the root at depth 0.
    ``n_convs`` and ``n_children`` count members and children. ``n_leaves`` counts the leaves in
    the subtree, and ``saved_tokens`` sums each node's last-turn tokens times ``n_convs - 1`` over
    the subtree. ``ends_sha256`` is the digest of the ascending, comma-separated ids of the members
    that end at the node.

    ``conv_ids`` may list additional conversations with no turns, which end at the root; null and
    duplicate ids are ignored. Identical conversations share the same nodes. Other columns are
    ignored. If there are no conversations, the result is empty and has no root.
    """
    turns = turns.select("conv_id", col("depth").cast("bigint"), "digest", "tokens")
    id_sources = [turns.filter("depth = 1"), *([] if conv_ids is None else [conv_ids])]
    ids = (
        union_by_name(df.select(col("conv_id").cast("bigint")) for df in id_sources)
        .dropna()
        .distinct()
    )
    prefixes = store(_build_prefixes(turns, ids), "prefixes")
    min_exprs = (
        F.min(name).alias(name)
        for name in ("conv_id", "depth", "tokens", *_PARENT_KEY_COLUMNS)
    )
    nodes = prefixes.rows.groupBy(*_KEY_COLUMNS).agg(
        count("*").alias("n_convs"), *min_exprs
    )
    nodes = store(nodes.withColumn("node", monotonically_increasing_id()), "trie-nodes")
    metrics = {
        "n_leaves": (col("children") == 0).cast("bigint"),
        "saved_tokens": (col("n_convs") - 1) * col("tokens"),
    }
    tree = store(
        _add_parents_and_child_counts(nodes.rows).withColumns(metrics), "trie-links"
    )
    nodes.discard()
    return (
        tree.rows.drop(*metrics)
        .join(subtree_totals(tree.rows, [*metrics]).rows, "node")
        .join(
            _compute_terminal_digests(prefixes.rows.filter("is_whole")),
            _KEY_COLUMNS,
            "left",
        )
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            col("children").alias("n_children"),
            *metrics,
            coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
        )
    )
