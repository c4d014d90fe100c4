import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tallyhouse.llm.queries import PACKING_TOKENIZER, packed_documents
from tallyhouse.llm.vocabularies import WordCache, read_tokenizer
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.llm.corpora import (
    TRICKY_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def chunk_documents(encode, rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def get_validated_sequence_lengths(packed_rows, capacity):
    """Return each sequence's length, asserting that it is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_bitset_best_fit_matches_linear_scan(open_bins):
    rng, packer, free_space = (
        random.Random(open_bins),
        BestFitPacker(100, open_bins),
        [],
    )
    for length in (rng.randint(1, 100) for _ in range(3000)):
        best_fit = min((space for space in free_space if space >= length), default=100)
        assert packer.place(length)[1] == 100 - best_fit
        if best_fit < 100:
            free_space.remove(best_fit)
        if best_fit > length:
            free_space = [
                *sorted(free_space, reverse=True)[: open_bins - 1],
                best_fit - length,
            ]
        assert packer.open == len(free_space) <= open_bins


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="doesn't fit"):
        BestFitPacker(10, 2).place(11)


@settings(max_examples=400, deadline=None, database=None)
@given(text=TRICKY_TEXTS)
def test_word_cache_matches_full_text_encoding(encode, text):
    assert WordCache(encode).of_texts(pa.array([text]))[0].tolist() == encode(text)


def test_edge_case_rows_round_trip_through_packing(spark, encode):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        generate_text(rng, 9_000),
        *(generate_text(rng, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (99, "twice"), (99, "twice")]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), PACKING_TOKENIZER, capacity=64
    )
    pieces_df = with_clashing_columns(pieces_df)
    packed_df = pack_pieces(pieces_df, capacity=64, open_bins=8, pieces_per_lane=90)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(get_validated_sequence_lengths(packed_rows, 64)) == len(sequences)
    unpacked = [
        (*r[:4], sequences[r.sequence_id][4 * r.offset :][: 4 * r.length])
        for r in packed_rows
    ]
    assert sorted(unpacked, key=repr) == sorted(
        chunk_documents(encode, rows, 64), key=repr
    )


def test_packing_is_independent_of_partitioning(spark):
    rows = [(n, 0, 1 + n * 37 % 90) for n in range(500)] + [(500, 0, None), (501, 0, 0)]
    pieces_df = make_df(spark, "doc_id bigint, piece int, length bigint", rows)
    baseline, repartitioned = (
        collect_sorted_rows(pack_pieces(pieces_df.repartition(n), capacity=100))
        for n in (1, 5)
    )
    assert (
        baseline == repartitioned
        and [row[3:] for row in baseline[-2:]] == [(None, None)] * 2
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), PACKING_TOKENIZER)
        ).collect()
        == []
    )


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, ordinary, encode):
    columns = pq.read_table(f"{ordinary}/documents.parquet").to_pydict()
    expected = chunk_documents(encode, zip(columns["doc_id"], columns["text"]), 2048)
    packed_rows = packed_documents(spark, ordinary).collect()
    assert sorted(r[:5] for r in packed_rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    sequence_lengths = get_validated_sequence_lengths(packed_rows, 2048)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 2048)
