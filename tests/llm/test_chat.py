"""Tests for chat layouts and templates. All chat turns are synthetic."""

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnMapping,
    Turn,
    add_canonical_turns,
)
from tallyhouse.llm.chat_template import (
    ROLE_MARKERS,
    CUSTOM_ROLE_MARKERS,
    compute_conversation_digests,
    format_chats,
    parse_chat,
    render_chat,
    unescape,
)
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.llm.corpora import with_clashing_columns

CONTROL_TOKENS = [
    marker
    for markers in (*ROLE_MARKERS.values(), CUSTOM_ROLE_MARKERS)
    for marker in markers
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\<>[]/s\né", "INST]", "<SYS>>"])
).map("".join)
RECORDS_SCHEMA = "conv_id bigint, turn bigint, record string"


def convert_records(spark, records, layouts=LAYOUTS):
    texts = [
        record if isinstance(record, str | None) else json.dumps(record)
        for record in records
    ]
    df = with_clashing_columns(make_df(spark, "record string", texts))
    return add_canonical_turns(df, layouts).collect()


@settings(max_examples=500, database=None)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(list(ROLE_MARKERS)) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_template_round_trips_arbitrary_turns(turns):
    formatted, spans = render_chat(turns)
    assert list(parse_chat(formatted)) == turns
    loss_texts = [formatted[start:end] for start, end in spans]
    assert list(map(unescape, loss_texts)) == [
        text for role, text in turns if role == "assistant"
    ]
    assert not any(token in text for text in loss_texts for token in CONTROL_TOKENS)


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "Add"}, {"type": "text", "text": "1 and 2"}]
    question = "Add\n\n1 and 2"
    records = [
        {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": "3"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": question},
                {"from": "gpt", "value": "3"},
            ]
        },
        {"instruction": "Add", "input": "1 and 2", "output": 3, "meta": {"id": 7}},
        {"prompt": question, "response": "3"},
        {"response": "3", "prompt": question},
    ]
    actual = convert_records(spark, records)
    layouts = [row.layout for row in actual]
    assert layouts == ["messages", "speakers", "instruction", "prompt", "prompt"]
    assert all(row.turns == [("user", question), ("assistant", "3")] for row in actual)
    assert len({row.fingerprint for row in actual}) == 4


def test_unknown_schema_is_reported_until_layout_is_declared(spark):
    records = [
        {"qa": {"q": "Why?", "a": "So."}},
        "{broken",
        None,
        '"\\ud800"',
        "[" * 100_000,
    ]
    unknown_row, *invalid_rows = convert_records(spark, records)
    assert unknown_row.fingerprint and (unknown_row.layout, unknown_row.turns) == (
        None,
        None,
    )
    assert {(row.fingerprint, row.layout, row.turns) for row in invalid_rows} == {
        (None, None, None)
    }
    quiz_layout = Layout(
        "quiz", (TurnMapping(("qa.q",), "user"), TurnMapping(("qa.a",), "assistant"))
    )
    matched_row = convert_records(spark, records, (*LAYOUTS, quiz_layout))[0]
    assert matched_row.turns == [("user", "Why?"), ("assistant", "So.")]


def test_conversation_digests_handle_edge_cases(spark):
    long_text = "</s>é" * 100_000
    ordered_turns = [
        (0, "user", None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "user", "b"),
    ]
    ordered_turns += [(2, None, ""), (3, "tool", "c"), (None, "assistant", long_text)]
    rows = [
        (conv_id, turn, json.dumps({"role": role, "text": text}))
        for conv_id in (None, 1)
        for turn, role, text in reversed(ordered_turns)
    ]
    chats = add_canonical_turns(make_df(spark, RECORDS_SCHEMA, [*rows, (1, 9, None)]))
    clashing_columns = dict.fromkeys(
        ["formatted", "loss_spans", "n_turns", "loss_chars"], lit("clash")
    )
    formatted = format_chats(with_clashing_columns(chats).withColumns(clashing_columns))
    serialized_turns = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_turns, "aa" + long_text)
    ]
    expected = (7, digests[0], len(long_text) + 2, digests[1])
    actual = [
        row[:5] for row in collect_sorted_rows(compute_conversation_digests(formatted))
    ]
    assert actual == [(None, *expected), (1, *expected)]


def test_empty_input_returns_no_conversations(spark):
    formatted = format_chats(add_canonical_turns(make_df(spark, RECORDS_SCHEMA, [])))
    assert compute_conversation_digests(formatted).collect() == []
