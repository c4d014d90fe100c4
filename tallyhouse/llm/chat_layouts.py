"""Normalize chat records with different layouts into canonical turns using schema fingerprints.

A record's *fingerprint* is the hash of its nested field paths, such as ``messages[].role``. Each
fingerprint selects one declarative :class:`Layout`, which maps source fields to turns. To support
another dataset, add a layout; the conversion logic does not need to change.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.tasks import map_texts

TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
TURNS_DDL = "array<struct<role: string, text: string>>"
_CONVERTED_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": TURNS_TYPE}
)


class Turn(NamedTuple):
    """A single conversation turn: the speaker's role and the message text."""

    role: str
    text: str


def _get_values_at_path(value: Any, path: str) -> list:
    """Return all values at a dotted path, where ``[]`` matches every element of a list."""
    matches = [value]
    for segment in filter(None, path.replace("[]", ".[]").split(".")):
        if segment == "[]":
            matches = [
                item for node in matches if isinstance(node, list) for item in node
            ]
        else:
            matches = [
                node[segment]
                for node in matches
                if isinstance(node, dict) and segment in node
            ]
    return matches


def _get_scalars_at_paths(value: Any, paths: Sequence[str]) -> list[str]:
    matches = (item for path in paths for item in _get_values_at_path(value, path))
    scalars = (
        "" if item is None else item
        for item in matches
        if not isinstance(item, dict | list)
    )
    return [item if isinstance(item, str) else json.dumps(item) for item in scalars]


def iter_field_paths(value: Any, prefix: str = "") -> Iterator[str]:
    """Yield the path of every scalar in a nested JSON value."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield from iter_field_paths(child, f"{prefix}.{name}" if prefix else name)
    elif isinstance(value, list):
        for child in value:
            yield from iter_field_paths(child, f"{prefix}[]")
    else:
        yield prefix


@dataclass(frozen=True)
class TurnMapping:
    """Maps every object at the ``each`` path (default: the record) with a text or role to a turn.

    The ``text`` fields are joined by blank lines. The role is fixed, or read from ``role_field``.
    """

    text: tuple[str, ...]
    role: str = ""
    role_field: str | None = None
    each: str = ""

    def full_paths(self, paths: Sequence[str]) -> set[str]:
        """Resolve paths relative to this mapping into paths from the record root."""
        return {f"{self.each}.{path}" if self.each else path for path in paths}

    def turns(self, record: Any) -> Iterator[Turn]:
        """Yield the turns that this mapping extracts from a record."""
        for item in _get_values_at_path(record, self.each):
            roles = _get_scalars_at_paths(
                item, [self.role_field] if self.role_field else []
            )
            if (texts := _get_scalars_at_paths(item, self.text)) or roles:
                yield Turn(
                    roles[0] if roles else self.role, "\n\n".join(filter(None, texts))
                )


@dataclass(frozen=True)
class Layout:
    """A chat record format, defined by ordered turn mappings and role aliases."""

    name: str
    slots: tuple[TurnMapping, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def explains(self, paths: set[str]) -> int:
        """Count the field paths that this layout matches, or return 0 if no text field matches."""
        text_paths = {
            path for mapping in self.slots for path in mapping.full_paths(mapping.text)
        }
        role_mappings = (mapping for mapping in self.slots if mapping.role_field)
        role_paths = {
            path
            for mapping in role_mappings
            for path in mapping.full_paths([mapping.role_field])
        }
        return len(paths & (text_paths | role_paths)) if paths & text_paths else 0

    def turns(self, record: Any) -> list[Turn]:
        """Extract the record's turns and normalize their roles."""
        raw_turns = (turn for mapping in self.slots for turn in mapping.turns(record))
        return [Turn(self.roles.get(role, role), text) for role, text in raw_turns]


_SYSTEM_MAPPING = TurnMapping(("system", "system_prompt"), "system")

# Field names commonly used by public chat and instruction datasets.
LAYOUTS = (
    Layout(
        "messages",
        (
            _SYSTEM_MAPPING,
            TurnMapping(
                ("content", "content[].text"), role_field="role", each="messages[]"
            ),
        ),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_MAPPING,
            TurnMapping(("value",), role_field="from", each="conversations[]"),
        ),
        {"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_MAPPING,
            TurnMapping(("instruction", "input", "context"), "user"),
            TurnMapping(("output", "response"), "assistant"),
        ),
    ),
    Layout(
        "prompt",
        (
            _SYSTEM_MAPPING,
            TurnMapping(("prompt", "question"), "user"),
            TurnMapping(("completion", "response", "answer"), "assistant"),
        ),
    ),
    Layout("turn", (TurnMapping(("text", "content"), role_field="role"),)),
)


class _Converter:
    """Converts JSON records to turns, caching the selected layout by fingerprint."""

    def __init__(self, layouts: Sequence[Layout]):
        self._layouts = layouts
        self._chosen: dict[str, Layout | None] = {}

    def __call__(self, text: str) -> tuple[str | None, str | None, list[Turn] | None]:
        try:
            record = json.loads(text)
            json.dumps(record, ensure_ascii=False).encode()
            paths = set(iter_field_paths(record))
        except (ValueError, RecursionError):
            return None, None, None
        fingerprint = hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]
        if fingerprint not in self._chosen:
            best_layout = max(self._layouts, key=lambda layout: layout.explains(paths))
            self._chosen[fingerprint] = (
                best_layout if best_layout.explains(paths) else None
            )
        layout = self._chosen[fingerprint]
        return fingerprint, layout and layout.name, layout and layout.turns(record)


def add_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON ``record`` column and add ``fingerprint``, ``layout`` and ``turns`` columns.

    The layout matching the most fields is selected, with ties broken by layout order. Null roles
    and texts become empty strings, and text is never truncated. Unmatched records have a null
    layout and null turns, but keep their fingerprint so they can be counted by schema. Null or
    invalid JSON records get nulls in all three columns. Rows are converted independently and are
    not deduplicated. Existing columns with the three output names are overwritten; all others are
    preserved. Empty input produces empty output.
    """

    def convert_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_Converter(layouts), texts.to_pylist()), _CONVERTED_TYPE)

    return_type = f"struct<fingerprint: string, layout: string, turns: {TURNS_DDL}>"
    converted_col = map_texts(
        records.sparkSession, "record", convert_batch, return_type
    )
    converted = records.withColumn("turns", converted_col)
    return converted.withColumns(
        {name: col("turns")[name] for name in _CONVERTED_TYPE.names}
    )
