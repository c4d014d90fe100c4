import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import repeated_spans
from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.repeated_spans import remove_repeated_spans
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, apply_random_edits, generate_text


def brute_force(rows, length):
    """Yield each row's ID, byte count, removed spans and kept bytes by indexing every window."""
    encoded_docs = [
        (2**63 - 1 if i is None else i, (text or "").encode()) for i, text in rows
    ]
    first_occurrence = {}
    for doc_key, data in encoded_docs:
        for offset in range(len(data) - length + 1):
            window = data[offset : offset + length]
            first_occurrence[window] = min(
                first_occurrence.get(window, (doc_key, offset)), (doc_key, offset)
            )
    for (doc_id, _), (doc_key, data) in zip(rows, encoded_docs):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if first_occurrence[data[offset : offset + length]] < (doc_key, offset):
                removal_mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_repeated_spans(documents(spark, rows), length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in actual
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, length), key=repr)


def test_repeated_spans_and_edge_cases_match_brute_force_across_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(repeated_spans, "BYTES_PER_CHUNK", 50_000)
    monkeypatch.setattr(repeated_spans, "RANKS_PER_CHUNK", 5_000)
    rng = random.Random(1)
    base_text = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    rows = [(n, apply_random_edits(rng, base_text, n % 9)) for n in range(30)]
    rows += [
        (n, generate_text(rng, 9) + passage[n % 50 :] + generate_text(rng, 9))
        for n in range(100, 160)
    ]
    excerpts = (
        long_text.encode()[999 * n :][: 97 + n].decode(errors="ignore")
        for n in range(12)
    )
    rows += [(n, f"<{n}{excerpt}>") for n, excerpt in enumerate(excerpts, 200)]
    rows += [(-5, long_text), (300, long_text[55_000:62_000])]
    rows += [(301, "a" * 5000), (302, "abc" * 400)]
    rows += [
        (303, None),
        (304, ""),
        (305, "b" * 100),
        (306, "c" * 101),
        (307, "b" * 100),
    ]
    dup_text = generate_text(rng, 50)
    rows += [
        (None, base_text),
        (None, generate_text(rng, 40)),
        (400, dup_text),
        (400, dup_text),
        (400, "x" + dup_text),
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize("length", [2, 17])
def test_two_letter_alphabet_matches_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("aab", k=rng.randrange(300)))) for n in range(60)]
    assert_matches_brute_force(spark, rows, length)


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, generate_text(random.Random(2), 90))]]
)
def test_handles_input_without_repeated_spans(spark, rows):
    assert_matches_brute_force(spark, rows, 100)


def test_sample_corpus_report_matches_brute_force(spark, tiny):
    columns = pq.read_table(f"{tiny}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force(
            list(zip(columns["doc_id"], columns["text"])), 100
        )
    ]
    assert collect_sorted_rows(repeated_passages(spark, tiny)) == sorted(expected)


def test_ranking_every_position_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "WINDOWS_PER_REGION", 150)
    rng = random.Random(4)
    base_text = generate_text(rng, 200)
    rows = [(n, apply_random_edits(rng, base_text, n % 5)) for n in range(12)]
    rows += [(None, base_text), (20, None), (21, "a" * 500), (22, "b" * 100), *rows[:2]]
    assert_matches_brute_force(spark, rows, 100, rank_everything=True)
