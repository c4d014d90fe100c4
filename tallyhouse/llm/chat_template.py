"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, to_json
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.chat_layouts import Turn
from tallyhouse.llm.tasks import map_texts, ship_library
from tallyhouse.operators.joins import repartition_for_fan_out

# Opening and closing markers for the standard roles. Any other role name is written between the
# first two CUSTOM_ROLE_MARKERS, and the third terminates its text.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
TRAINED_ROLE = "assistant"

_MARKER_PATTERN = "|".join(
    re.escape(marker)
    for markers in (*ROLE_MARKERS.values(), CUSTOM_ROLE_MARKERS)
    for marker in markers
)
_MARKER_SPLIT_RE = re.compile(f"({_MARKER_PATTERN})")
_NEEDS_ESCAPE_RE = re.compile(rf"\\|(?={_MARKER_PATTERN}).")
_ESCAPED_RE = re.compile(r"\\(.)", re.DOTALL)
_MARKER_TO_ROLE = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RENDERED_TYPE = pa.struct({"formatted": pa.string(), "loss_spans": _SPANS_TYPE})
_DIGEST_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 10_000


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after the first character of each marker."""
    return _NEEDS_ESCAPE_RE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED_RE.sub(r"\1", text)


def render_chat(turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Return the training text and the spans of the escaped assistant messages within it."""
    parts, spans, offset = [], [], 0
    for role, text in turns:
        custom_markers = (
            CUSTOM_ROLE_MARKERS[0] + escape(role) + CUSTOM_ROLE_MARKERS[1],
            CUSTOM_ROLE_MARKERS[2],
        )
        (opening, closing), body = ROLE_MARKERS.get(role, custom_markers), escape(text)
        if role == TRAINED_ROLE:
            spans.append((offset + len(opening), offset + len(opening) + len(body)))
        parts.append(opening + body + closing)
        offset += len(parts[-1])
    return "".join(parts), spans


def parse_chat(formatted: str) -> Iterator[Turn]:
    """Parse text produced by :func:`render_chat` back into turns."""
    _, *parts = _MARKER_SPLIT_RE.split(formatted)
    role = ""
    for marker, body in batched(parts, 2):
        if marker == CUSTOM_ROLE_MARKERS[0]:
            role = unescape(body)
        elif marker == CUSTOM_ROLE_MARKERS[1] or marker in _MARKER_TO_ROLE:
            yield Turn(_MARKER_TO_ROLE.get(marker, role), unescape(body))


def _render_batch(listed: pa.Array) -> pa.Array:
    def parse_json_turns(text: str) -> Iterator[Turn]:
        for turn in json.loads(text):
            yield Turn(*((turn or {}).get(name) or "" for name in Turn._fields))

    rendered = (
        render_chat(parse_json_turns(chat)) if chat else None
        for chat in listed.to_pylist()
    )
    return pa.array(rendered, _RENDERED_TYPE)


def format_chats(chats: DataFrame) -> DataFrame:
    """Render ``turns`` and add the ``formatted`` text and its ``loss_spans`` (in code points).

    Rendered texts can be concatenated, so a long conversation may span multiple rows. Null roles
    and texts become empty strings, null ``turns`` produce nulls, and text is never truncated. Rows
    are rendered independently and are not deduplicated. Existing columns with the two output names
    are overwritten; all others are preserved. Empty input produces empty output.
    """
    return_type = "struct<formatted: string, loss_spans: array<struct<start: bigint, end: bigint>>>"
    rendered_col = map_texts(
        chats.sparkSession, "formatted", _render_batch, return_type
    )
    return (
        chats.withColumn("formatted", to_json("turns"))
        .withColumn("formatted", rendered_col)
        .withColumns({name: col("formatted")[name] for name in _RENDERED_TYPE.names})
    )


def _digest_conversation(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, formatted, spans in rows:
        formatted_chars += len(formatted or "")
        for role, text in parse_chat(formatted or ""):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in spans or ():
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(rows, key=itemgetter(0))
    )
    for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, _DIGEST_TYPE))


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted rows and hash the turns and loss span text of each ``conv_id``.

    Comparing these digests with the source digests verifies that formatting was lossless. Rows are
    ordered by ``turn`` (nulls last), then by ``turns``; rows with a null id form one conversation.
    Hashing is sequential, so each conversation streams through a single task without being fully
    loaded into memory. Null texts contribute nothing, and duplicate rows count each time. Other
    columns are ignored. Empty input produces empty output.
    """
    ship_library(formatted.sparkSession)
    return (
        repartition_for_fan_out(formatted, ["conv_id"])
        .sortWithinPartitions("conv_id", asc_nulls_last("turn"), "turns")
        .select(col("conv_id").cast("bigint"), "formatted", "loss_spans")
        .mapInArrow(_digest_batches, from_arrow_type(_DIGEST_TYPE))
    )
