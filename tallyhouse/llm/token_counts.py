"""Compute the exact token count of every prefix of a text using dynamic programming.

A token sequence is a valid byte-pair encoding (BPE) if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. Of the tokens that end at a given position, exactly one is
therefore *compatible* with the last token of the preceding prefix. That token ends the current
prefix, whose count is the preceding prefix's count plus one. A single left-to-right pass yields all
counts, so truncation and token budget queries become lookups.
"""

import json
import re
from functools import partial
from itertools import compress, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.tasks import map_texts
from tallyhouse.llm.vocabularies import WordCache, read_tokenizer

_PAIR_CACHE_SIZE = 1 << 18


class PrefixTokenCounter:
    """Counts tokens per prefix for a byte-level BPE tokenizer, given its JSON definition."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = tokenizer.model
        self._fitting: dict[tuple[str, str], bool] = {}
        self._tokens = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._tokens.add_word(token, (token, len(token) - 1))
        self._tokens.make_automaton()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pattern = (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_at_special_tokens = re.compile(f"({pattern})").split

    def __reduce__(self):
        return type(self), (self._definition,)

    def _learn_fit(self, pair: tuple[str, str]) -> bool:
        if len(self._fitting) >= _PAIR_CACHE_SIZE:
            self._fitting.clear()
        encoded = [token.value for token in self._model.tokenize("".join(pair))]
        self._fitting[pair] = is_valid = encoded == [token for token in pair if token]
        return is_valid

    def _byte_counts(self, piece: str, base_count: int) -> list[int]:
        """Return the token count at each byte of a pre-tokenized piece, from ``base_count`` on."""
        last_tokens = [""]
        counts = [base_count]
        get_cached = self._fitting.get
        resolved_end = -1
        for end, (token, lookback) in self._tokens.iter(piece):
            if end != resolved_end:
                pair = last_tokens[end - lookback], token
                if (is_valid := get_cached(pair)) or (
                    is_valid is None and self._learn_fit(pair)
                ):
                    last_tokens.append(token)
                    counts.append(counts[end - lookback] + 1)
                    resolved_end = end
        return counts

    def _count(self, text: str) -> int:
        return sum(self._byte_counts(piece, 0)[-1] for piece, _ in self._pieces(text))

    def _extend(self, counts: list[int], text: str) -> int:
        """Append per-character counts for non-special text and return its last piece's offset."""
        base_offset, prev_start = len(counts) - 1, 0
        prev_base_count = base_count = counts[-1]
        for piece, (start, end) in self._pieces(text):
            byte_counts = self._byte_counts(piece, base_count)
            base_count = byte_counts[-1]
            if len(piece) == end - start:
                counts += byte_counts[1:]
            else:
                is_boundary = [
                    byte & 0xC0 != 0x80 for byte in text[start:end].encode()[1:]
                ]
                counts += [*compress(byte_counts[1:], is_boundary), base_count]
            # A prefix is pre-tokenized differently from the full text if it ends inside a
            # contraction such as 'll, or on whitespace that was split from the preceding run.
            if text[start] == "'" and end - start == 3:
                counts[-2] = byte_counts[0] + self._count(text[start : end - 1])
            elif start and text[start - 1 : start + 1].isspace():
                counts[base_offset + start + 1] = prev_base_count + self._count(
                    text[prev_start : start + 1]
                )
            prev_start = start
            prev_base_count = byte_counts[0]
        return prev_start

    def prefix_counts(self, text: str) -> list[int]:
        """Return the token count of ``text[:n]`` for each ``n`` from 0 to ``len(text)``."""
        counts = [0]
        *parts, remainder = self._split_at_special_tokens(text)
        for ordinary, special in zip(parts[::2], parts[1::2]):
            tail = ordinary[self._extend(counts, ordinary) :]
            total_count, base_count = counts[-1], counts[-1] - self._count(tail)
            counts += [
                base_count + self._count(tail + special[:n])
                for n in range(1, len(special))
            ]
            counts.append(total_count + 1)
        self._extend(counts, remainder)
        return counts

    def steps(self, text: str) -> list[int]:
        """Return the token count delta for each character. Deltas can be negative."""
        return [after - before for before, after in pairwise(self.prefix_counts(text))]


def _require_byte_level(tokenizer_json: str) -> None:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    preserves_input = not config["normalizer"] and not pre_tokenizer.get(
        "add_prefix_space"
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["model"]["type"] != "BPE" or not is_byte_level or not preserves_input:
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer without a normalizer"
        )


def _compute_prefix_counts(memo: Broadcast, texts: pa.Array) -> pa.Array:
    deltas, offsets = memo.value.of_texts(texts)
    cumsum = np.cumulative_sum(deltas, dtype=np.int32, include_initial=True)
    return to_list_array(
        cumsum[1:] - np.repeat(cumsum[offsets[:-1]], np.diff(offsets)), offsets
    )


def add_prefix_tokens(
    docs: DataFrame, tokenizer_file: str, folder: str | None = None
) -> DataFrame:
    """Add ``prefix_tokens`` (the token count of each prefix of ``text``) and ``n_tokens``.

    Counts match the tokenizer's output with no special tokens added; a special token that appears
    literally in the text counts as one token. Null or empty text has no prefixes and 0 tokens. Text
    is never truncated, and rows are processed independently without deduplication. Existing columns
    with the two output names are overwritten; all others are preserved, including nulls. Empty
    input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file, folder)
    _require_byte_level(tokenizer_json)
    cache = WordCache(PrefixTokenCounter(tokenizer_json).steps)
    count_fn = partial(_compute_prefix_counts, spark.sparkContext.broadcast(cache))
    counts_df = docs.withColumn(
        "prefix_tokens", map_texts(spark, "text", count_fn, "array<int>")
    )
    total_tokens = tokens_in_prefix("prefix_tokens", size("prefix_tokens"))
    return counts_df.withColumn("n_tokens", total_tokens)


def tokens_in_prefix(prefix_tokens: ColumnOrName, max_chars: Column | int) -> Column:
    """Return the token count of a text truncated to at most ``max_chars`` characters."""
    counts = as_column(prefix_tokens)
    last_index = least(lit(max_chars), size(counts)).cast("int") - 1
    return coalesce(get(counts, last_index), lit(0)).cast("bigint")


def max_prefix_length(prefix_tokens: ColumnOrName, max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens."""
    lengths = transform(
        prefix_tokens, lambda count, i: when(count <= max_tokens, i + 1)
    )
    return coalesce(array_max(lengths), lit(0))
