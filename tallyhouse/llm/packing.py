"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import map_texts, ship_library
from tallyhouse.llm.vocabularies import WordCache, read_tokenizer
from tallyhouse.llm.workspace import store
from tallyhouse.operators.joins import repartition_for_fan_out
from tallyhouse.operators.running import add_row_number

SEQUENCE_TOKENS = 2048
MAX_OPEN_BINS = 4096
PIECES_PER_BUCKET = 1 << 15
_PROBE_TEXT = "It's a  test,\n\nof 12 Words. "


class BestFitPacker:
    """Online best-fit bin packer that keeps at most ``open_bins`` bins open.

    A bitmask tracks free space: bit ``n`` is set while any open bin has ``n`` free slots. The best
    fit is the lowest set bit at or above the item's length; the fullest bin is the lowest overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity, self._limit = capacity, open_bins
        self._spaces = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self.open = self.opened = 0

    def _take_tightest(self, min_free: int) -> tuple[int, int]:
        fit_mask = self._spaces >> min_free
        free = min_free + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_with[free].pop()
        if not self._bins_with[free]:
            self._spaces ^= 1 << free
        self.open -= 1
        return bin_id, free

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and offset.

        If keeping a new bin open would exceed the limit, the fullest open bin is closed first.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit into {self._capacity}"
            )
        if self._spaces >> length:
            bin_id, free = self._take_tightest(length)
        else:
            bin_id, free = self.opened, self._capacity
            self.opened += 1
        if remaining := free - length:
            if self.open == self._limit:
                self._take_tightest(0)
            self._bins_with[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self.open += 1
        return bin_id, self._capacity - free


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _build_token_id_cache(tokenizer_json: str) -> WordCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    memo = WordCache(partial(_encode, tokenizer))
    if memo.of_texts(pa.array([_PROBE_TEXT]))[0].tolist() != _encode(
        tokenizer, _PROBE_TEXT
    ):
        raise ValueError("packing needs a tokenizer that encodes each word on its own")
    return memo


def _tokenize_and_split_batch(
    memo: Broadcast, end_id: int, capacity: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = memo.value.of_texts(texts)
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    pieces = [
        [
            ids[pos : min(pos + capacity, end)].tobytes()
            for pos in range(start, end, capacity)
        ]
        for start, end in pairwise((offsets + np.arange(len(offsets))).tolist())
    ]
    return pa.array(pieces, pa.list_(pa.binary()))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    *,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only the end
    id, and text is never truncated. Each row is treated as a document, including duplicates and
    rows with a null id. Other columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    memo = spark.sparkContext.broadcast(
        _build_token_id_cache(read_tokenizer(tokenizer_file, tokenizer_dir))
    )
    pieces = map_texts(
        spark,
        "text",
        partial(_tokenize_and_split_batch, memo, end_id, capacity),
        "array<binary>",
    )
    return docs.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / 4).cast("bigint").alias("length"),
        "ids",
    )


def _pack_partition(
    capacity: int, open_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition sorted by bucket (``lane``), using a new packer for each bucket."""
    current_bucket = packer = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for bucket, length in zip(
            batch["lane"].to_pylist(), batch["length"].to_pylist()
        ):
            if bucket != current_bucket:
                current_bucket = bucket
                packer = BestFitPacker(capacity, open_bins)
            bin_id, offset = packer.place(length) if length else (None, None)
            sequence_ids.append(None if bin_id is None else (bucket << 32) + bin_id)
            offsets.append(offset)
        arrays = [
            batch["row"],
            pa.array(sequence_ids, pa.int64()),
            pa.array(offsets, pa.int64()),
        ]
        yield pa.record_batch(arrays, ["row", "sequence_id", "offset"])


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    pieces_per_lane: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``piece``, ``length``).

    Pieces are hashed into buckets (lanes) that are packed independently. Each bucket is processed
    in rounds of about ``open_bins`` pieces, longest first, so short pieces can fill the gaps left
    by long ones while those bins are still open. The result is independent of input partitioning.

    Duplicate pieces are all packed, and ties are broken by ``doc_id`` and ``piece``. A null or zero
    length gives a null ``sequence_id`` and ``offset``; a length above ``capacity`` raises an error.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and other columns are preserved.
    Empty input produces empty output.
    """
    ship_library(pieces.sparkSession)
    stored = store(pieces.drop("sequence_id", "offset"), "pieces")
    n_buckets = max(math.ceil(stored.size / pieces_per_lane), 1)
    n_rounds = max(math.ceil(stored.size / n_buckets / open_bins), 1)
    round_id = pmod(xxhash64("doc_id", "piece", "length"), lit(n_buckets * n_rounds))
    bucketed = stored.rows.select(
        (round_id % n_buckets).alias("lane"),
        round_id.alias("turn"),
        "length",
        struct("*").alias("row"),
    )
    sorted_pieces = repartition_for_fan_out(bucketed, ["lane"]).sortWithinPartitions(
        "lane", "turn", desc("length"), "row.doc_id", "row.piece"
    )
    schema = (
        bucketed.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    packed = sorted_pieces.mapInArrow(
        partial(_pack_partition, capacity, open_bins), schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, **extra_arrays: str) -> DataFrame:
    """Return one row per ``sequence_id`` with its ordered token ``ids`` and piece ``offsets``.

    ``extra_arrays`` maps the names of additional array columns to the piece columns they collect.
    Pieces with a null ``sequence_id`` are dropped. Empty input produces empty output.
    """
    array_columns = {"offsets": "offset", **extra_arrays}
    parts = sort_array(collect_list(struct(*array_columns.values(), "ids")))
    return (
        repartition_for_fan_out(packed.dropna(subset="sequence_id"), ["sequence_id"])
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            *(
                col("parts")[column].alias(name)
                for name, column in array_columns.items()
            ),
        )
    )


def training_sequences(
    docs: DataFrame, tokenizer_file: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, pack and assemble ``docs`` into one row of token ``ids`` per training sequence.

    The ``offsets``, ``doc_ids``, ``copies`` and ``pieces`` arrays record each piece's position and
    source. Rows that share a ``doc_id``, including null, get copy numbers starting at 1. The packer
    only needs lengths, so token ids are joined back afterwards. See :func:`tokenize_into_pieces`
    for text handling and edge cases.
    """
    # A document's pieces are consecutive, so subtracting the index gives the id of its first piece.
    document_key = monotonically_increasing_id() - col("piece")
    encoded = tokenize_into_pieces(docs, tokenizer_file, tokenizer_dir).withColumn(
        "document", document_key
    )
    pieces = store(encoded, "encoded-pieces")
    documents = pieces.rows.filter("piece = 0").select("doc_id", "document")
    copy_numbers = add_row_number(documents, ["doc_id"], ["document"], "copy").drop(
        "doc_id"
    )
    assignments = pack_pieces(pieces.rows.drop("ids").join(copy_numbers, "document"))
    token_ids = pieces.rows.select("document", "piece", "ids")
    packed = store(assignments.join(token_ids, ["document", "piece"]), "placed-pieces")
    pieces.discard()
    return assemble_sequences(
        packed.rows, doc_ids="doc_id", copies="copy", pieces="piece"
    )
