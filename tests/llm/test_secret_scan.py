"""All credentials in these tests are synthetic and come from a seeded random generator."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.automata import infer_automaton
from tallyhouse.llm.queries import secret_findings
from tallyhouse.llm.secret_scan import (
    RULES,
    SecretFormats,
    label_by_rules,
    learn_formats,
    redact_secrets,
    scan_secrets,
)
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.llm.corpora import documents, generate_text

HEX = "0123456789abcdef"
UPPER = string.ascii_uppercase + string.digits


def draw(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def plain_rules(text, whole_matches=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_scan_matches_reference_on_edge_cases(spark):
    rng = random.Random(1)
    parts = ["PassWord", "api_key", "ſecret", "token", "AKIA", "short", *'" =:🙂\n']
    parts += [draw(rng, HEX, 16), draw(rng, HEX, 31), draw(rng, UPPER, 11), "Z"]
    texts = [draw(rng, parts, 30) for _ in range(300)]
    texts += [
        None,
        "",
        generate_text(rng, 100_000) + " token=abcdefgh",
        "f" * 200_000,
        texts[0],
    ]
    scanned_df = scan_secrets(
        documents(spark, [(None, text) for text in texts]), SecretFormats({})
    )
    assert [row.secrets for row in scanned_df.collect()] == list(
        map(plain_rules, texts)
    )


def test_state_merging_preserves_fixed_prefix_and_generalizes_random_suffix():
    rng = random.Random(1)
    automaton = infer_automaton("xq_" + draw(rng, UPPER, 20) for _ in range(200))
    suffix = draw(rng, UPPER, 20)
    assert len(automaton.moves) < 10
    assert automaton.bits("xq_" + suffix) + 10 < automaton.bits("qx_" + suffix)
    for transitions in automaton.moves:
        assert sum(2**-cost for cost, _ in transitions.values()) == pytest.approx(1)


def test_detects_labelled_format_not_covered_by_rules(spark):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    examples = [("vendor", "vnd_live_" + draw(rng, alphabet, 24)) for _ in range(100)]
    examples += [
        (None, "no kind"),
        ("vendor", None),
        ("vendor", ""),
        ("vendor", "has a space\n"),
    ]
    formats = learn_formats(make_df(spark, "kind string, value string", examples))
    unseen_secrets = ["vnd_live_" + draw(rng, alphabet, 24) for _ in range(200)]
    non_secrets = [
        draw(rng, charset, 33)
        for charset in (alphabet, string.digits)
        for _ in range(100)
    ]
    assert {formats.kind_of(candidate) for candidate in unseen_secrets} == {"vendor"}
    assert {
        formats.kind_of(candidate)
        for candidate in [*non_secrets, "internationalization"]
    } == {None}


def test_redacts_formats_learned_from_corpus(spark):
    rng = random.Random(1)
    clean_text = "an incomprehensibilities card 4111111111111111"
    rows = [(n, f"{clean_text} password={draw(rng, HEX, 24)} end") for n in range(80)]
    rows += enumerate(
        [f"bare {draw(rng, HEX, 24)}.", clean_text, None, f"token:{'a' * 40}"], -4
    )
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, learn_formats(label_by_rules(docs_df)))
    text_by_id = dict(collect_sorted_rows(redacted_df, "doc_id", "text"))
    assert [text_by_id[n] for n in range(-4, 0)] == [
        "bare [REDACTED].",
        clean_text,
        None,
        "token:[REDACTED]",
    ]
    assert text_by_id[0] == f"{clean_text} password=[REDACTED] end"


@pytest.mark.parametrize(
    "layout", ["k7_{:.8}", "eyJ{:.9}.eyJ{:.12}.{:.10}", "Zq{:.12}==", "lg_{:.300}"]
)
def test_learns_and_fully_redacts_short_dotted_padded_and_long_formats(spark, layout):
    rng = random.Random(1)

    def generate_secret():
        return layout.format(*(draw(rng, UPPER, 300) for _ in range(3)))

    clean_text = (
        "Ordinary sentences mention www.example.org and retries=12345678 frequently."
    )
    rows = [(n, f"{clean_text} token={generate_secret()} end") for n in range(200)]
    templates = [
        "bare {} here",
        "it is {}.",
        "session={}",
        "Well...{}...",
        "see notes.{}.txt",
    ]
    rows += [
        (-1 - n, template.format(generate_secret()))
        for n, template in enumerate(templates)
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, learn_formats(label_by_rules(docs_df)))
    text_by_id = dict(collect_sorted_rows(redacted_df, "doc_id", "text"))
    assert [text_by_id[-1 - n] for n in range(5)] == [
        template.format("[REDACTED]") for template in templates
    ]
    assert text_by_id[0] == f"{clean_text} token=[REDACTED] end"


def test_learns_suffix_of_long_format():
    automaton = infer_automaton(["a" * 300 + "7" * 100] * 50)
    assert automaton.bits("a" * 300 + "7" * 100) + 100 < automaton.bits(
        "a" * 300 + "3" * 100
    )


def test_empty_corpus_returns_no_findings(spark):
    docs_df = documents(spark, [])
    assert scan_secrets(docs_df, learn_formats(label_by_rules(docs_df))).collect() == []


def test_report_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        "🙂 API_key = '" + "f" * 32 + "'": (1, 0, 1, "assign:2:45,hex:13:45"),
        "token:AKIA" + "Z" * 12: (1, 1, 0, "assign:0:22,access:6:22"),
        "0" * 31 + "apikey=stuvwxyz": (1, 0, 1, "hex:0:32,assign:31:46"),
        "password = 1234567": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    make_df(spark, schema, enumerate(expected)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(secret_findings(spark, str(tmp_path)).drop("spans")) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, (*counts, spans) in enumerate(expected.values())
    ]


def test_report_matches_reference_on_sample_corpus(spark, ordinary):
    table = pq.read_table(f"{ordinary}/documents.parquet").to_pydict()
    findings = {row.doc_id: row for row in secret_findings(spark, ordinary).collect()}
    for doc_id, text in zip(table["doc_id"], table["text"]):
        spans = [
            ":".join(map(str, span)) for span in plain_rules(text, whole_matches=True)
        ]
        counts = [sum(span.startswith(kind) for span in spans) for kind in RULES]
        assert findings[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(findings[doc_id].spans.split(","))
    assert sum("like_" in row.spans for row in findings.values()) <= 0.005 * len(
        findings
    )


@pytest.mark.parametrize(("bare_keys", "other_texts"), [(30_000, 300), (300, 0)])
def test_frequent_unlabelled_keys_are_not_learned_as_background_text(
    spark, bare_keys, other_texts
):
    rng = random.Random(7)
    alphabet = string.ascii_letters + string.digits
    keys = ["vnd_" + draw(rng, alphabet, 28) for _ in range(100 + bare_keys)]
    texts = [f"somebody mentioned {key}" for key in keys[100:]]
    texts += [f"token={key}" for key in keys[:100]] + [
        generate_text(rng, 200) for _ in range(other_texts)
    ]
    docs_df = documents(spark, enumerate(texts))
    findings = collect_sorted_rows(
        scan_secrets(docs_df, learn_formats(label_by_rules(docs_df))),
        "doc_id",
        "secrets",
    )
    learned_spans = {
        (n, *span) for n, spans in findings for span in spans if span.kind not in RULES
    }
    assert learned_spans <= {(n, "like_assign", 19, 51) for n in range(bare_keys)}
    assert len(learned_spans) >= 0.95 * bare_keys
