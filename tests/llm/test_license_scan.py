"""Test license scanning against a word-by-word reference. Text around the notices is synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from tallyhouse.llm import license_scan
from tallyhouse.llm.license_scan import index_licenses, scan_licenses
from tallyhouse.llm.license_texts import LICENSE_NAMES, TEMPLATES, Template
from tallyhouse.llm.queries import license_findings
from tests.frames import make_df
from tests.llm.corpora import documents, generate_text, with_clashing_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_mentions(doc_id, text):
    words = reference_words(text)
    mentions = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in LICENSE_NAMES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(mentions), *start_bounds, labels


def get_verified_findings(spark, source_dir):
    docs = (
        spark.read.parquet(f"{source_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    findings = license_findings(spark, str(source_dir)).collect()
    assert Counter(row[:6] for row in findings) == Counter(
        reference_mentions(*doc) for doc in docs
    )
    for row in findings:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    return findings


def notices(spark, texts, *index_args, **index_kwargs):
    docs_df = documents(spark, enumerate(texts))
    findings_df = scan_licenses(
        docs_df, index_licenses(docs_df, *index_args, **index_kwargs)
    )
    return [row.notices for row in findings_df.orderBy("doc_id").collect()]


def test_sample_corpus_labels_include_license_names_and_versions(spark, ordinary):
    labels = {
        label
        for row in get_verified_findings(spark, ordinary)
        for label in row.labels.split(",")
    }
    template_labels = {"gpl-3.0", "apache-2.0", "cc-by-nc-4.0", "all-rights-reserved"}
    assert labels == {"", *LICENSE_NAMES.values(), *template_labels}


@pytest.mark.parametrize("size", [0, 400])
def test_finds_license_names_in_edge_case_texts(spark, tmp_path, size):
    rng = random.Random(size)
    fragments = [
        *LICENSE_NAMES,
        "CC",
        "by",
        "MIT",
        "License",
        "ＭIT",
        "é",
        "İ",
        *" _-\n\0\x7f\xa0`{@9",
    ]
    texts = [
        rng.choice(["", " "]).join(rng.choices(fragments, k=n % 12))
        for n in range(size)
    ]
    texts += [None, "cc", "by", "cc by " * 50_000 + "mit license"] if size else []
    rows = [(rng.choice([None, n, n, 1]), text) for n, text in enumerate(texts)]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows + rows[:20]))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    get_verified_findings(spark, tmp_path)


def test_each_template_matches_only_at_expected_offset(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 30)}\n{template.text.upper()}\n{generate_text(rng, 30)}"
        for template in TEMPLATES
    ]
    *individual_matches, combined_matches = notices(spark, [*texts, " ".join(texts)])
    assert individual_matches == [
        [(label, 30, 30 + len(reference_words(text)), 1.0)] for label, text in TEMPLATES
    ]
    assert [match.label for match in combined_matches] == [
        label for label, _ in TEMPLATES
    ]


def test_fuzzy_match_requires_key_phrases_and_word_order(spark):
    notice = """Tallyho is free software; you may redistribute it and/or modify it under the terms
        of the GNU General Public License (the GPL) as published by the Free Software Foundation,
        either version 2 of the License, or any later version."""
    without_version = notice.replace("version 2", "edition 2")
    reversed_notice = " ".join(reversed(notice.split()))
    halves = notice.split("(the GPL)")
    (match,), *other_matches = notices(
        spark, [notice, without_version, reversed_notice, *halves]
    )
    assert match.label == "gpl-2.0" and 0.7 <= match.score < 1
    assert other_matches == [[]] * 4


def test_scores_match_full_text_alignment(spark):
    rng = random.Random(3)
    template_words = "ka lo mi ren dor pa lo vin ex qu ka sol".split()

    def make_noisy_notice():
        words = [
            word if rng.random() < 0.85 else "other"
            for word in template_words
            if rng.random() < 0.9
        ]
        words.insert(rng.randrange(len(words)), rng.choice(template_words))
        return words

    texts = [make_noisy_notice() for _ in range(300)] + [
        template_words[: n % 5] for n in range(600)
    ]
    doc_freq = Counter(word for text in texts for word in set(text))
    idf = {
        word: 1 + math.log((1 + len(texts)) / (1 + doc_freq[word]))
        for word in template_words
    }

    def reference_score(text):
        dp_row = [0.0] * (len(text) + 1)
        for word in template_words:
            prev_row = dp_row[:]
            for n, text_word in enumerate(text):
                match_score = prev_row[n] + idf[word] * (word == text_word)
                dp_row[n + 1] = max(dp_row[n], prev_row[n + 1], match_score)
        return dp_row[-1] / sum(map(idf.get, template_words))

    actual = notices(
        spark, map(" ".join, texts), [Template("made-up", " ".join(template_words))], {}
    )
    expected = [score if score >= 0.7 else 0 for score in map(reference_score, texts)]
    assert [
        max((m.score for m in matches), default=0) for matches in actual
    ] == pytest.approx(expected)
    assert 100 < sum(map(bool, expected)) < 300


def test_rejects_empty_key_phrase(spark):
    with pytest.raises(ValueError, match="empty"):
        index_licenses(documents(spark, []), [Template("made-up", "some [...] words")])


def weighted_lcs_score(template, words, weights):
    dp = Counter()
    for (i, template_word), (j, word) in product(enumerate(template), enumerate(words)):
        match_score = dp[i - 1, j - 1] + weights[template_word] * (
            template_word == word
        )
        dp[i, j] = max(dp[i - 1, j], dp[i, j - 1], match_score)
    return max(dp.values())


def test_batched_alignment_of_noisy_notices_matches_reference(monkeypatch):
    monkeypatch.setattr(license_scan, "STARTS_PER_BATCH", 50)
    rng = random.Random(0)
    weights = {f"w{n}": 1.0 + n % 4 for n in range(20)}
    template = rng.choices([*weights], k=30)

    def make_noisy_notice():
        words = template.copy()
        for start in rng.sample(range(25), 4):
            words[start : start + 3] = rng.choices(
                [*weights, "other"], k=rng.randint(2, 4)
            )
        return words

    texts = [template, *(make_noisy_notice() for _ in range(300))]
    total_weight = sum(map(weights.get, template))
    weights_by_bytes = {word.encode(): weight for word, weight in weights.items()}
    index = license_scan.LicenseIndex(
        [Template("own", " ".join(template))], {}, weights_by_bytes, 0.7, 8
    )
    actual = index.scan(pa.array(map(" ".join, texts))).field("notices").to_pylist()
    scores = [
        round(weighted_lcs_score(template, text, weights) / total_weight, 9)
        for text in texts
    ]
    expected = [[score] if score >= 0.7 else [] for score in scores]
    assert [[notice["score"] for notice in matches] for matches in actual] == expected
    assert 50 < sum(map(len, expected)) < 250
    assert actual[0] == [{"label": "own", "start": 0, "end": 30, "score": 1.0}]
