"""Suffix-array deduplication: remove repeated substrings using prefix doubling.

A *window* is the ``min_length`` bytes starting at a position. Each pass pairs the rank of a suffix
with the rank at an offset, sorts the pairs across the cluster and reranks them, which doubles the
prefix length that a rank represents. Suffixes that become unique are dropped. Once ranks represent
full windows, all but the earliest window of each rank are duplicates. Only rank equality matters
here, so pairs are sorted by hash rather than lexicographically.

Sorting a pair for every byte would shuffle twenty times the corpus size in each pass, so the text
is filtered and deduplicated before ranking. A window's *anchor* (its minimizer) is the smallest
hash among its fixed-length substrings, and adjacent windows with the same anchor form a *segment*.
Equal windows have equal anchors, so

* a segment whose anchor occurs in no other segment is unique and needs no ranking, and
* among identical segments only the earliest needs ranking, as the others are full duplicates.

Segments are compared by 128-bit digests, which finds most duplicates in a corpus with many copies.
Prefix doubling finds the rest: those at passage boundaries and between edits.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from tallyhouse.llm.census import KeyStats, compute_global_key_stats
from tallyhouse.llm.repeated_rows import deduplicate_texts
from tallyhouse.llm.suffix_ranks import find_repeats_by_prefix_doubling
from tallyhouse.llm.tasks import null_to_empty
from tallyhouse.llm.workspace import StoredTable, store
from tallyhouse.operators.joins import lookup

ANCHOR_LENGTH_RATIO = 0.7
WINDOWS_PER_REGION = 1 << 16
BYTES_PER_CHUNK = 4 << 20
RANKS_PER_CHUNK = 1 << 19
_WINDOWS_PER_TILE = 1 << 15

# A region is a run of consecutive windows in one row's text. `symbols` holds its bytes, or its
# ranks in later passes, and is null once all its windows are known to be duplicates.
_REGIONS_SCHEMA = (
    "doc_id bigint, variant bigint, start bigint, windows bigint, symbols binary"
)


def _doubling_widths(length: int) -> list[int]:
    """Return prefix widths from at most 8 bytes up to ``length``, each at most twice the last."""
    widths = [(length + 1) // 2, length]
    while widths[0] > 8:
        widths.insert(0, (widths[0] + 1) // 2)
    return widths


def _pack_prefixes(data: bytes, width: int) -> np.ndarray:
    return sliding_uint64_view(data) & np.uint64((1 << 8 * width) - 1)


def _find_anchors(data: bytes, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it is the first substring (not in the next window)."""
    widths = _doubling_widths(max(2, int(ANCHOR_LENGTH_RATIO * min_length)))
    hashes = _pack_prefixes(data, widths[0]) * GOLDEN_RATIO_64
    for width, next_width in pairwise(widths):
        left = hashes[: width - next_width]
        hashes = (
            (left ^ (left >> 29)) * GOLDEN_RATIO_64 + hashes[next_width - width :]
        ) * GOLDEN_RATIO_64
    min_hashes = hashes
    num_covered = 1
    num_substrings = min_length - widths[-1] + 1
    while num_covered < num_substrings:
        step = min(num_covered, num_substrings - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    num_windows = len(data) - min_length + 1
    return min_hashes[:num_windows], min_hashes[:num_windows] == hashes[:num_windows]


class _Regions:
    """The regions of one chunk, with their symbols concatenated into a single buffer."""

    places = ()

    def __init__(self, table: pa.Table, symbol_bytes: int):
        symbols = table["symbols"].to_pylist()
        self._owners = table.select(["doc_id", "variant"])
        self._starts = table["start"].to_numpy()
        self.data = b"".join(symbols)
        self.windows = table["windows"].to_numpy()
        self.offsets = lengths_to_offsets(
            [len(buffer) // symbol_bytes for buffer in symbols]
        )

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        region_idx = np.searchsorted(self.offsets, positions, side="right") - 1
        return (
            region_idx,
            self._starts[region_idx] + positions - self.offsets[region_idx],
        )

    def places_of(self, positions: np.ndarray) -> list[np.ndarray]:
        """Return the document id and byte offset of each position. Null ids sort last."""
        region_idx, doc_offsets = self._locate(positions)
        return [
            self._owners["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[region_idx],
            doc_offsets,
        ]

    def come_later(self, stats: KeyStats) -> np.ndarray:
        """Return a mask of the occurrences whose key also appears at an earlier location."""
        return (stats.count > 1) & (stats.first != np.stack(self.places)).any(axis=0)

    def rows(
        self, starts: np.ndarray, ends: np.ndarray, symbols: list[bytes] | None
    ) -> pa.Table:
        """Build one region row for each ``[start, end)`` range of windows."""
        region_idx, doc_offsets = self._locate(starts)
        symbols_array = pa.array(
            [None] * len(starts) if symbols is None else symbols, pa.binary()
        )
        columns = [
            *self._owners.take(region_idx).columns,
            doc_offsets,
            ends - starts,
            symbols_array,
        ]
        return pa.table(columns, ["doc_id", "variant", "start", "windows", "symbols"])


class _AnchorSegments(_Regions):
    """Byte regions, split into segments wherever the anchor position changes between windows."""

    def __init__(self, min_length: int, table: pa.Table):
        super().__init__(table, symbol_bytes=1)
        self.overhang = min_length - 1
        anchors = np.zeros(len(self.data), np.uint64)
        is_boundary = np.zeros(len(self.data), bool)
        for tile_start in range(0, len(self.data) - self.overhang, _WINDOWS_PER_TILE):
            text = self.data[
                tile_start : tile_start + _WINDOWS_PER_TILE + self.overhang
            ]
            min_hashes, anchor_expires = _find_anchors(text, min_length)
            (
                anchors[tile_start:][: len(min_hashes)],
                is_boundary[tile_start + 1 :][: len(min_hashes)],
            ) = (min_hashes, anchor_expires)
        is_boundary[1:] |= anchors[1:] != anchors[:-1]
        region_ends = self.offsets[:-1] + self.windows
        is_boundary[self.offsets[:-1]] = is_boundary[region_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        in_region = boundaries[:-1] < region_ends[self._locate(boundaries[:-1])[0]]
        self.begins = boundaries[:-1][in_region]
        self.ends = boundaries[1:][in_region]
        self.anchors = anchors[self.begins]

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes covered by each ``[start, end)`` range of windows."""
        return [
            self.data[start:end]
            for start, end in zip(starts.tolist(), (ends + self.overhang).tolist())
        ]

    def joined(self, is_selected: np.ndarray, *, are_repeats: bool) -> pa.Table:
        """Convert the selected segments to regions, merging adjacent segments."""
        starts = self.begins[is_selected]
        ends = self.ends[is_selected]
        has_gap = np.ones(len(starts) + 1, bool)
        has_gap[1:-1] = starts[1:] != ends[:-1]
        starts = starts[has_gap[:-1]]
        ends = ends[has_gap[1:]]
        return self.rows(
            starts, ends, None if are_repeats else self.texts(starts, ends)
        )


class _SharedAnchorFilter(_AnchorSegments):
    """Keeps only the segments that share their anchor with another segment."""

    def __init__(self, min_length: int, table: pa.Table):
        super().__init__(min_length, table)
        self.keys = [self.anchors * GOLDEN_RATIO_64]

    def finish(self, stats: KeyStats) -> pa.Table:
        return self.joined(stats.count > 1, are_repeats=False)


class _SegmentDeduplicator(_AnchorSegments):
    """Keeps the earliest segment for each 128-bit digest and marks the rest as duplicates."""

    def __init__(self, min_length: int, table: pa.Table):
        super().__init__(min_length, table)
        bounds = zip(self.begins.data, (self.ends + self.overhang).data)
        digests = (
            xxhash.xxh3_128_digest(self.data[start:end]) for start, end in bounds
        )
        self.keys = list(np.fromiter(digests, "V16").view(np.uint64).reshape(-1, 2).T)
        self.places = self.places_of(self.begins)

    def finish(self, stats: KeyStats) -> pa.Table:
        is_duplicate = self.come_later(stats)
        parts = self.joined(~is_duplicate, are_repeats=False), self.joined(
            is_duplicate, are_repeats=True
        )
        return pa.concat_tables(parts)


class _PrefixDoublingPass(_Regions):
    """One prefix-doubling pass, extending ranked prefixes from ``width`` to ``next_width`` bytes."""

    def __init__(self, min_length: int, width: int, next_width: int, table: pa.Table):
        is_first_pass = width == _doubling_widths(min_length)[0]
        super().__init__(table, symbol_bytes=1 if is_first_pass else 8)
        ranks = (
            _pack_prefixes(self.data, width)
            if is_first_pass
            else np.frombuffer(self.data, "i8")
        )
        self._overhang = min_length - next_width
        self._at = concat_ranges(self.offsets[:-1], self.windows + self._overhang)
        self.keys = [ranks[self._at], ranks[self._at + (next_width - width)]]
        if not self._overhang:
            self.places = self.places_of(self._at)

    def finish(self, stats: KeyStats) -> pa.Table:
        ranks = np.zeros(self.offsets[-1], np.int64)
        if not self._overhang:
            ranks[self._at] = stats.rank * self.come_later(stats)
            return self.rows(*find_true_runs(ranks != 0), symbols=None)
        ranks[self._at] = stats.rank
        starts, ends = find_true_runs(ranks != 0)
        has_full_window = ends - starts > self._overhang
        starts, ends = starts[has_full_window], ends[has_full_window]
        symbols = [
            ranks[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return self.rows(starts, ends - self._overhang, symbols)


def _encode_texts(docs: DataFrame) -> DataFrame:
    """Select the id, the text as ``bytes``, and a ``variant`` hash to separate texts sharing an id."""
    text_bytes = null_to_empty().cast("binary")
    return docs.select(
        col("doc_id").cast("bigint"),
        xxhash64(text_bytes).alias("variant"),
        text_bytes.alias("bytes"),
    )


def _build_initial_regions(texts: DataFrame, min_length: int) -> DataFrame:
    """Split each text into regions of at most ``WINDOWS_PER_REGION`` windows."""
    num_windows = F.length("bytes").cast("bigint") - (min_length - 1)
    start = explode(sequence(lit(0), num_windows - 1, lit(WINDOWS_PER_REGION)))
    symbols = substring("bytes", col("start") + 1, WINDOWS_PER_REGION + min_length - 1)
    return (
        texts.filter(num_windows > 0)
        .withColumn("start", start)
        .withColumn(
            "windows", least(num_windows - col("start"), lit(WINDOWS_PER_REGION))
        )
        .select("doc_id", "variant", "start", "windows", symbols.alias("symbols"))
    )


def _store_regions(regions: DataFrame) -> StoredTable:
    return store(regions, "regions", bytes=coalesce(F.sum(F.length("symbols")), lit(0)))


def _run_pass(
    regions: StoredTable, step: partial, chunk_bytes: int, ranked: bool = False
) -> StoredTable:
    """Apply ``step`` to the unresolved regions, store the result and discard the input table."""
    unresolved = regions.rows.dropna(subset="symbols")
    num_chunks = regions.measures["bytes"] / chunk_bytes
    next_regions = _store_regions(
        compute_global_key_stats(
            unresolved, num_chunks, step, _REGIONS_SCHEMA, ranked=ranked
        )
    )
    regions.discard()
    return next_regions


def _find_repeated_windows(
    docs: DataFrame, min_length: int, rank_everything: bool
) -> DataFrame:
    """Return all windows that also occur earlier, as disjoint runs of ``windows`` from ``start``."""
    anchor_filter = partial(_SharedAnchorFilter, min_length)
    texts = deduplicate_texts(docs)
    initial_regions = _build_initial_regions(_encode_texts(texts.rows), min_length)
    num_chunks = texts.bytes / BYTES_PER_CHUNK
    if rank_everything:
        return find_repeats_by_prefix_doubling(
            initial_regions, _doubling_widths(min_length)
        )
    regions = _store_regions(
        compute_global_key_stats(
            initial_regions, num_chunks, anchor_filter, _REGIONS_SCHEMA
        )
    )
    regions = _run_pass(
        regions, partial(_SegmentDeduplicator, min_length), BYTES_PER_CHUNK
    )
    duplicate_segments = store(
        regions.rows.filter(isnull("symbols")), "copied-stretches"
    )
    regions = _run_pass(regions, anchor_filter, BYTES_PER_CHUNK)
    chunk_bytes = RANKS_PER_CHUNK
    for width, next_width in pairwise(_doubling_widths(min_length)):
        if not regions.size:
            break
        step = partial(_PrefixDoublingPass, min_length, width, next_width)
        regions = _run_pass(regions, step, chunk_bytes, True)
        chunk_bytes = 8 * RANKS_PER_CHUNK
    return duplicate_segments.rows.union(regions.rows)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    opening_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    closing_spans = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    return zip_with(opening_spans.start, closing_spans.end, _span)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the byte ranges in ``spans`` removed."""
    starts = array_prepend(spans.end, lit(0).cast("bigint"))
    ends = array_append(spans.start, F.length(data).cast("bigint"))

    def extract_gaps(text_bytes: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start),
        )

    # Bind the text to a lambda argument so it is read from the row once rather than once per gap.
    pieces = transform(array(data), extract_gaps)[0]
    return array_join(pieces.cast("array<string>"), "").cast("binary")


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 100, *, rank_everything: bool = False
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Earlier means in a smaller ``doc_id``, or in the same one at a smaller offset. Substrings never
    cross documents and are matched against the original input. Returns, for each row, ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans (``start``, exclusive ``end``) and the ``kept`` bytes.
    A span boundary can split a multi-byte character, so ``kept`` is binary.

    ``rank_everything`` skips the anchor and digest passes and has Spark sort one row per position,
    using :mod:`tallyhouse.llm.suffix_ranks`. The result is the same, at many times the cost.

    Null text is treated as empty, and long texts are not truncated. Null ids sort last. Rows that
    share an id tie at equal offsets, where neither counts as earlier, so duplicate rows get
    identical results. Other columns are ignored, and empty input produces empty output.
    """
    if min_length < 2:
        raise ValueError("a repeated string must have at least two bytes")
    byte_span = _span(col("start"), col("start") + col("windows") + (min_length - 1))
    spans_to_remove = (
        _find_repeated_windows(docs, min_length, rank_everything)
        .groupBy("doc_id", "variant")
        .agg(sort_array(collect_set(byte_span)).alias("spans"))
        .select("doc_id", "variant", _merge_spans(col("spans")).alias("removed"))
    )
    return (
        lookup(_encode_texts(docs), spans_to_remove, ["doc_id", "variant"])
        .withColumn("removed", coalesce("removed", array()))
        .select(
            "doc_id",
            F.length("bytes").cast("bigint").alias("n_bytes"),
            "removed",
            _remove_spans(col("bytes"), col("removed")).alias("kept"),
        )
    )
