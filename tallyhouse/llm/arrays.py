"""Vectorized helpers for batches of texts: hashing, tokenization and ragged arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The odd multiplier nearest to 2**64 / golden ratio, and the SplitMix64 finalizer's multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

WHITE_SPACE = b" \t\n\v\f\r"


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must have no nulls."""
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), lengths_to_offsets(
        combined.value_lengths().to_numpy()
    )


def filter_offsets(offsets: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    """Return the list offsets after filtering the values by ``keep_mask``."""
    return lengths_to_offsets(keep_mask)[offsets]


def sort_in_lists(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each list in ascending order, in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()


def run_start_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a list or differ from the previous value."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return is_run_start[:-1]


def distinct_in_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's distinct values, ascending, and new offsets. Sorts ``values`` in place."""
    sort_in_lists(values, offsets)
    is_run_start = run_start_mask(values, offsets)
    return values[is_run_start], filter_offsets(offsets, is_run_start)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """View the eight bytes starting at each position as a little-endian integer."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def build_case_folding_table(separators: bytes) -> bytes:
    """Build a :class:`TokenizedTexts` table that lowercases A-Z and maps separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


class TokenizedTexts:
    """The words of a batch of texts, in order; ``offsets`` holds each text's first word index."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, table: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join(encoded).translate(table)
        self._lanes = sliding_uint64_view(data)
        self._starts, self._ends = find_true_runs(
            np.frombuffer(data, np.uint8) != ord(" ")
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        self.offsets = np.searchsorted(self._starts, text_starts)

    def _first_bytes(self, positions: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        return self._lanes[positions] << (64 - 8 * num_bytes).view(np.uint64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lane_counts = (self._ends - self._starts + 7) // 8
        positions = np.repeat(self._starts, lane_counts) + 8 * concat_ranges(
            0, lane_counts
        )
        remaining = np.repeat(self._ends, lane_counts) - positions
        lane_hashes = mix(
            mix(self._first_bytes(positions, np.minimum(remaining, 8)))
            + remaining.view(np.uint64)
        )
        return np.add.reduceat(lane_hashes, lengths_to_offsets(lane_counts)[:-1])

    def stems(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix hashes and word indices for all words longer than ``width`` bytes.

        The prefix is the first ``width`` bytes, and ``width`` must be at most seven.
        """
        word_indices = np.flatnonzero(self._ends - self._starts > width)
        stems = self._lanes[self._starts[word_indices]] << np.uint64(64 - 8 * width)
        return mix(stems + np.uint64(width)), word_indices


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, word_offsets: Sequence[int]
) -> np.ndarray:
    """Hash the n-gram formed by the words at ``word_offsets`` from each position in ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in word_offsets:
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset:][starts] + np.uint64(offset)
    return hashes
