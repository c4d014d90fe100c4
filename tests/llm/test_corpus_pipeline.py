"""End-to-end corpus pipeline tests. The toxic term and the credential are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.queries import PACKING_TOKENIZER
from tallyhouse.llm.vocabularies import read_tokenizer
from tallyhouse.llm.workspace import store
from tests.frames import make_df
from tests.llm.corpora import apply_random_edits, generate_text, with_clashing_columns
from tests.lost_output import losing_shuffle_output

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TOXIC_DOC_IDS = set(range(0, 100, 4))


def write_source(spark, directory, texts):
    rows = [
        (doc_id, text, None, None if doc_id is None else f"s{doc_id % 3}", 0)
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id, _ in texts[:80]]
    with_clashing_columns(make_df(spark, SCHEMA, rows)).write.parquet(
        f"{directory}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    rng = random.Random(1)
    original = generate_text(rng, 20_000)
    texts = [
        (n, generate_text(rng, 40) + " zorkblat" * (n in TOXIC_DOC_IDS))
        for n in range(100)
    ]
    texts += [
        (200, original),
        (201, original),
        (202, apply_random_edits(rng, original, 9)),
        texts[1],
    ]
    texts += [
        (300, "my password=notarealone1 here"),
        (301, None),
        (302, ""),
        (None, "no id"),
    ]
    return write_source(spark, tmp_path_factory.mktemp("corpus"), texts)


@pytest.fixture(scope="module")
def results(spark, source):
    """Return each stage's output rows, adding clashing column names to every stage's input."""
    docs_df = spark.read.parquet(f"{source}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, with_clashing_columns(docs_df), source), name).rows
        stage_outputs.append(docs_df.collect())
        assert (
            stage is corpus_pipeline.pack
            or docs_df.dtypes == make_df(spark, SCHEMA, []).dtypes
        )
    return stage_outputs


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_toxicity_filter_removes_only_toxic_documents(results):
    assert (
        set(ids(results[0]))
        == {*range(100), 200, 201, 202, 300, 301, 302, None} - TOXIC_DOC_IDS
    )


def test_deduplication_keeps_one_document_per_group(results):
    assert ids(results[0]) - ids(results[1]) == {1: 1, 201: 1, 202: 1}


def test_redaction_changes_only_secrets(results):
    assert ids(results[2]) == ids(results[1])
    changed = set(results[2]) - set(results[1])
    assert changed == {(300, "my password=[REDACTED] here", None, "s0", 27)}


def test_mixing_upsamples_small_sources(results):
    full_texts = {row.doc_id: row.text for row in results[2]}
    truncated_rows = set(results[3]) - set(results[2])
    assert len({row.source for row in truncated_rows}) == len(truncated_rows)
    assert all(
        full_texts[row.doc_id][: row.n_chars] == row.text for row in truncated_rows
    )
    assert {ids(results[3])[doc_id] for doc_id in (1, 3, 300, None)} == {3}


def test_packed_sequences_contain_exactly_the_tokens_of_mixed_rows(results):
    pieces, unpacked = [], defaultdict(tuple)
    for row in results[4]:
        tokens = np.frombuffer(row.ids, "<u4")
        assert len(tokens) <= 2048
        pieces += zip(
            row.pieces, row.doc_ids, row.copies, np.split(tokens, row.offsets[1:])
        )
    for _, doc_id, copy, tokens in sorted(pieces, key=lambda piece: piece[0]):
        unpacked[doc_id, copy] += tuple(tokens.tolist())
    tokenizer = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER, None))
    assert Counter(
        (doc_id, tokens) for (doc_id, _), tokens in unpacked.items()
    ) == Counter(
        (row.doc_id, (*tokenizer.encode(row.text, add_special_tokens=False).ids, 0))
        for row in results[3]
    )
    decoded = "".join(map(tokenizer.id_to_token, unpacked[300, 3][:-1])).replace(
        "</w>", " "
    )
    assert decoded == "my password =[ redacted ] here "


def test_sequences_are_unchanged_after_repeated_shuffle_output_loss(
    spark, source, results
):
    with losing_shuffle_output(spark) as lost_outputs:
        sequences = corpus_pipeline.run(spark, source).collect()
    assert len(lost_outputs) >= 5
    assert sorted(row.ids for row in sequences) == sorted(row.ids for row in results[4])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_source(spark, tmp_path, [])).collect() == []
