import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import vocabularies
from tallyhouse.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from tallyhouse.llm.token_counts import (
    PrefixTokenCounter,
    add_prefix_tokens,
    max_prefix_length,
    tokens_in_prefix,
)
from tallyhouse.llm.vocabularies import WordCache, read_tokenizer
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import TRICKY_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_str(read_tokenizer(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def memo():
    return WordCache(PrefixTokenCounter(read_tokenizer(COUNTING_TOKENIZER)).steps)


@settings(max_examples=600, deadline=None, database=None)
@given(text=TRICKY_TEXTS | st.text(max_size=40))
def test_prefix_counts_match_encoding_each_prefix(count, memo, text):
    deltas, _ = memo.of_texts(pa.array([text]))
    assert deltas.cumsum().tolist() == [count(text[: n + 1]) for n in range(len(text))]


def test_word_cache_is_correct_after_eviction(monkeypatch):
    monkeypatch.setattr(vocabularies, "MEMO_BYTES", 300)
    cache = WordCache(lambda word: list(word.encode()))
    rng = random.Random(1)
    for text in (generate_text(rng, 30) for _ in range(20)):
        assert bytes(cache.of_texts(pa.array(["", text]))[0].tolist()) == text.encode()


def test_counts_tokens_for_edge_case_rows(spark, count):
    texts = [
        None,
        "",
        " ",
        "a<|endoftext|>b",
        generate_text(random.Random(1), 40_000),
        "ab" * 30_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (9, "twice"), (9, "twice")]
    counts_df = add_prefix_tokens(documents(spark, rows), COUNTING_TOKENIZER)
    actual = counts_df.select("doc_id", "n_tokens", "size").collect()
    assert list(map(tuple, actual)) == [
        (doc_id, count(text), "clash") for doc_id, text in rows
    ]
    assert add_prefix_tokens(documents(spark, []), COUNTING_TOKENIZER).collect() == []


def test_truncation_and_token_budgets_do_not_require_reencoding(spark, count):
    text = "They'll internationalize   the naïve\n\ntokenizers."
    expected_counts = [count(text[:n]) for n in range(len(text) + 2)]
    counts_df = add_prefix_tokens(documents(spark, [(1, text)]), COUNTING_TOKENIZER)
    prefix_counts_df = counts_df.select(
        *(tokens_in_prefix("prefix_tokens", n) for n in range(len(expected_counts)))
    )
    assert list(prefix_counts_df.first()) == expected_counts
    max_lengths_df = counts_df.select(
        *(max_prefix_length("prefix_tokens", budget) for budget in range(20))
    )
    expected_lengths = [
        max(n for n, c in enumerate(expected_counts[:-1]) if c <= budget)
        for budget in range(20)
    ]
    assert list(max_lengths_df.first()) == expected_lengths


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        add_prefix_tokens(documents(spark, []), PACKING_TOKENIZER)


def test_report_matches_reference_on_sample_corpus(spark, ordinary, count):
    table = pq.read_table(f"{ordinary}/documents.parquet").to_pydict()
    counts = zip(table["doc_id"], table["text"], map(count, table["text"]))
    expected = [(doc_id, len(text.encode()), n, n > 1024) for doc_id, text, n in counts]
    assert collect_sorted_rows(document_token_counts(spark, ordinary)) == sorted(
        expected
    )
