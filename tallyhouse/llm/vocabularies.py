"""Load tokenizer files and cache tokenization results per distinct word."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MEMO_BYTES = 64 << 20


def read_tokenizer(file: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON text. Relative paths resolve against ``folder`` or $TOKENIZER_DIR."""
    return Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file).read_text(
        encoding="utf-8"
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where ASCII whitespace follows non-whitespace; return words and text offsets.

    Each word keeps its leading whitespace, so concatenating the words restores the text. For
    word-level and byte-level tokenizers, no token spans a split or depends on text across it.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    text_starts = lengths_to_offsets([len(text) for text in encoded])
    data = np.frombuffer(b"".join(encoded) + bytes(3), np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = is_space & ~np.roll(is_space, 1)
    # Don't split after characters with UTF-8 lead byte C2 or E1-E3: they may be whitespace.
    is_boundary &= np.roll(data != 0xC2, 2) & np.roll((data < 0xE1) | (data > 0xE3), 3)
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_starts)


class WordCache:
    """Caches a list of integers per word in Arrow arrays limited to roughly ``MEMO_BYTES``.

    Broadcast the cache while it is empty. Each worker populates its own copy across tasks, and
    Spark releases that copy as soon as the worker runs a task that doesn't use it.
    """

    def __init__(self, compute: Callable[[str], list[int]]):
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._lists = pa.array([], pa.list_(pa.int32()))

    def _places(self, distinct: pa.Array) -> np.ndarray:
        """Return the cache index of each word, computing and inserting any cache misses."""
        query_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        if self._words.nbytes + self._lists.nbytes > MEMO_BYTES:
            in_use = query_indices >= 0
            self._words, self._lists = self._words.filter(in_use), self._lists.filter(
                in_use
            )
            query_indices = query_indices[in_use]
        cache_indices = np.full(len(distinct), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_words = misses.to_numpy(zero_copy_only=False)
        computed = pa.array(map(self._compute, new_words), self._lists.type)
        self._words = pa.concat_arrays([self._words, misses])
        self._lists = pa.concat_arrays([self._lists, computed])
        return cache_indices

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values for all words in ``texts``, and the offset of each text."""
        words, word_offsets = split_words(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._places(encoded.dictionary)
        lists = self._lists.take(cache_indices[encoded.indices.to_numpy()])
        return lists.values.to_numpy(), lists.offsets.to_numpy()[word_offsets]
