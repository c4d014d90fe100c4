"""Corpus-wide sort and aggregation of keys too numerous for Spark rows: one per shingle or byte.

Rows are hash-partitioned into *chunks* of bounded size. Each chunk extracts its keys,
pre-aggregates them, and sends them to *buckets* by hash, serialized as one block per bucket. A
bucket sorts the keys it receives and responds to each chunk with every key's count, rank and
earliest position. The chunk then uses those statistics to produce its output rows.

There are as many buckets as chunks, and the plan has the same two shuffles at any data size. A key
is sent to its bucket at most once per chunk, regardless of its frequency. No step depends on input
row order, so a retried task produces the same blocks.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.llm.arrays import mix, lengths_to_offsets
from tallyhouse.llm.tasks import ship_library

# A response keeps the sender and receiver of the corresponding request block.
_REQUEST_SCHEMA = "sender int, receiver int, entries int, keys binary, figures binary"
_RESPONSE_SCHEMA = "sender int, receiver int, entries int, figures binary"


class KeyStats(NamedTuple):
    """Corpus-wide key statistics, with one entry per occurrence of a key.

    ``rank`` uniquely identifies a key. ``first`` holds the columns of the key's minimum position.
    Both are 0 for a key that occurs once, which keeps the responses small.
    """

    count: np.ndarray
    rank: np.ndarray
    first: np.ndarray


class Chunk(Protocol):
    """The key occurrences in a chunk of rows, as columns of 64-bit integers.

    A single-column key must be a hash. Positions (``places``) are compared lexicographically by
    column, and may be empty.
    """

    keys: Sequence[np.ndarray]
    places: Sequence[np.ndarray]

    def finish(self, stats: KeyStats) -> pa.Table:
        """Build the chunk's output rows from the corpus-wide key statistics."""


class _KeyGroups:
    """Entries grouped by key, with the groups sorted by key hash."""

    def __init__(self, keys: np.ndarray):
        hashes = keys[0].view(np.uint64)
        for column in keys[1:]:
            hashes = mix(mix(hashes) + column.view(np.uint64))
        self._order = np.argsort(hashes)
        sorted_hashes = hashes[self._order]
        is_group_start = self._heads(keys)
        if (is_group_start[1:] & (sorted_hashes[1:] == sorted_hashes[:-1])).any():
            self._order = np.lexsort((*keys, hashes))
            is_group_start = self._heads(keys)
        self._starts = np.flatnonzero(is_group_start)
        self._class_at = np.cumsum(is_group_start) - 1
        self.hashes, self.examples = (
            sorted_hashes[self._starts],
            self._order[self._starts],
        )

    def _heads(self, keys: np.ndarray) -> np.ndarray:
        sorted_keys = keys.take(self._order, axis=1)
        is_group_start = np.ones(keys.shape[1], bool)
        is_group_start[1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
        return is_group_start

    def merge(self, figures: np.ndarray) -> np.ndarray:
        """Aggregate entry counts and positions into a total count and minimum position per key."""
        counts, *positions = figures.take(self._order, axis=1)
        merged = [np.add.reduceat(counts, self._starts)]
        is_tied = True
        for column in positions:
            candidates = np.where(is_tied, column, np.iinfo(np.int64).max)
            merged.append(np.minimum.reduceat(candidates, self._starts))
            is_tied = is_tied & (column == merged[-1][self._class_at])
        return np.stack(merged)

    def spread(self, figures: np.ndarray) -> np.ndarray:
        """Map each group's statistics back to its entries, in the original entry order."""
        group_ids = np.empty_like(self._order)
        group_ids[self._order] = self._class_at
        return figures.take(group_ids, axis=1)


def _stack_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack([column.view(np.int64) for column in columns])


def _serialize_blocks(columns: np.ndarray, entries: np.ndarray) -> pa.Array:
    """Serialize columns into blocks, grouping bytes by significance to improve compression."""
    entry_bytes = columns.view(np.uint8).reshape(*columns.shape, 8)
    planes = np.ascontiguousarray(entry_bytes.transpose(0, 2, 1))
    bounds = pairwise(lengths_to_offsets(entries).tolist())
    return pa.array(
        (planes[..., start:end].copy().tobytes() for start, end in bounds), pa.binary()
    )


def _deserialize_blocks(blocks: pa.Table, column: str) -> np.ndarray:
    sized_blocks = zip(blocks[column], blocks["entries"].to_pylist())
    planes = [
        np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, 8, n)
        for data, n in sized_blocks
    ]
    combined = np.concatenate(planes, axis=2)
    return np.stack(list(combined.transpose(1, 0, 2)), axis=2).view(np.int64)[..., 0]


def _build_requests(chunk: Chunk, sender: int, buckets: int) -> pa.Table:
    """Pre-aggregate a chunk's keys and serialize them into one request block per bucket."""
    keys = _stack_columns(chunk.keys)
    groups = _KeyGroups(keys)
    stats = _stack_columns([np.ones(keys.shape[1], np.int64), *chunk.places])
    receivers, entry_counts = np.unique(
        (groups.hashes >> 32) * buckets >> 32, return_counts=True
    )
    return pa.table(
        {
            "sender": np.full(len(entry_counts), sender, np.int32),
            "receiver": receivers.astype(np.int32),
            "entries": entry_counts.astype(np.int32),
            "keys": _serialize_blocks(keys.take(groups.examples, axis=1), entry_counts),
            "figures": _serialize_blocks(groups.merge(stats), entry_counts),
        }
    )


def _build_responses(requests: pa.Table, figures: np.ndarray) -> pa.Table:
    serialized = _serialize_blocks(figures, requests["entries"].to_numpy())
    return requests.select(["sender", "receiver", "entries"]).append_column(
        "figures", serialized
    )


def _aggregate_requests(requests: pa.Table, ranked: bool) -> pa.Table:
    groups = _KeyGroups(_deserialize_blocks(requests, "keys"))
    bucket = requests["receiver"][0].as_py()
    count, *first = groups.merge(_deserialize_blocks(requests, "figures"))
    rank = (bucket << 32) + np.arange(1, len(count) + 1) if ranked else 0
    stats = np.stack(
        [count, *(np.where(count > 1, column, 0) for column in (rank, *first))]
    )
    return _build_responses(requests, groups.spread(stats))


def _align_responses(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return each entry's statistics. Responses omit keys because they preserve request order."""
    return _KeyGroups(keys).spread(
        _deserialize_blocks(responses.sort_by("receiver"), "figures")
    )


def _finalize_chunk(chunk: Chunk, responses: pa.Table) -> pa.Table:
    empty_stats = np.zeros((2 + len(chunk.places), 0), np.int64)
    stats = (
        _align_responses(_stack_columns(chunk.keys), responses)
        if responses.num_rows
        else empty_stats
    )
    return chunk.finish(KeyStats(stats[0], stats[1], stats[2:]))


def compute_global_key_stats(
    rows: DataFrame,
    chunks_needed: float,
    chunk_factory: Callable[[pa.Table], Chunk],
    schema: str,
    *,
    ranked: bool = False,
) -> DataFrame:
    """Aggregate the keys ``chunk_factory`` extracts from ``rows`` and return the chunks' output.

    ``chunks_needed`` is the total workload divided by one task's capacity. ``chunk_factory`` runs
    twice per chunk, which is cheaper than shuffling its results. Ranks are all 0 unless ``ranked``.
    """
    spark = rows.sparkSession
    ship_library(spark)
    num_chunks = max(math.ceil(chunks_needed), 1)
    num_partitions = min(
        2 * num_chunks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(num_partitions, key).toDF(*df.columns).groupBy(key)

    def build_requests(table: pa.Table) -> pa.Table:
        return _build_requests(
            chunk_factory(table), table["chunk"][0].as_py(), buckets=num_chunks
        )

    def aggregate_requests(blocks: pa.Table) -> pa.Table:
        return _aggregate_requests(blocks, ranked)

    def finalize_chunk(table: pa.Table, responses: pa.Table) -> pa.Table:
        return _finalize_chunk(chunk_factory(table), responses)

    chunked = rows.withColumn(
        "chunk", pmod(xxhash64(*rows.columns), lit(num_chunks)).cast("int")
    )
    requests = repartition_and_group(chunked, "chunk").applyInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    responses = repartition_and_group(
        repartition_and_group(requests, "receiver").applyInArrow(
            aggregate_requests, _RESPONSE_SCHEMA
        ),
        "sender",
    )
    return (
        repartition_and_group(chunked, "chunk")
        .cogroup(responses)
        .applyInArrow(finalize_chunk, schema)
    )
