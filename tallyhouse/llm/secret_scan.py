"""Secret detection using regex rules and formats inferred from labelled credentials.

The rules match secrets with an explicit marker, such as a value assigned to ``password``. Automata
trained on labelled credentials then score every candidate string, which finds the same formats
where there is no marker. A dot or an equals sign may be part of a credential or just a delimiter,
so a candidate that contains them is scored both whole and in parts.
"""

import math
import re
import string
from bisect import bisect_left, insort
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tallyhouse.llm.automata import (
    ALPHABET,
    PUNCTUATION,
    SEPARATORS,
    Automaton,
    infer_automaton,
)
from tallyhouse.llm.tasks import map_texts

MIN_SECRET_LENGTH = 8
# Maps each kind to its (pattern, minimum secret length), in tie-breaking order. Group 1 of each
# pattern captures the secret.
RULES = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        MIN_SECRET_LENGTH,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
NON_SECRET_KIND = "ordinary"
EXAMPLES_PER_KIND = 500
MAX_EXAMPLE_LENGTH = 1_024
MIN_EVIDENCE_BITS = 8.0
PLACEHOLDER = "[REDACTED]"

_CANDIDATE_RE = re.compile(f"[{re.escape(ALPHABET)}]{{{MIN_SECRET_LENGTH},}}")
# Matches one piece delimited by dots or equals signs; group 1 excludes trailing "=" padding.
_PIECE_RE = re.compile(r"([^.=]+)=*")
_PLAIN_ALPHABETS = tuple(
    map(
        frozenset,
        (
            string.digits,
            string.ascii_lowercase,
            string.ascii_uppercase,
            PUNCTUATION,
            SEPARATORS,
        ),
    )
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EXAMPLES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))


class Span(NamedTuple):
    """A secret's kind and code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


_SpanDetector = Callable[[str], list[Span]]


def find_rule_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that meet its minimum length.

    A span covers only the secret; with ``whole_matches`` it starts at the preceding keyword.
    """
    return [
        Span(kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in RULES.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]


def _merge_spans(spans: list[Span]) -> list[list[int]]:
    """Merge adjacent or overlapping spans into sorted, disjoint intervals."""
    intervals: list[list[int]] = []
    for start, end in sorted(span[1:] for span in spans):
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], end)
        else:
            intervals.append([start, end])
    return intervals


def _is_covered(intervals: list[list[int]], start: int, end: int) -> bool:
    """Return whether any of the sorted ``intervals`` fully contains ``[start, end)``."""
    next_idx = bisect_left(intervals, [start + 1])
    return next_idx > 0 and intervals[next_idx - 1][1] >= end


def _overlaps_any(intervals: list[list[int]], start: int, end: int) -> bool:
    """Return whether any of the sorted ``intervals`` overlaps ``[start, end)``."""
    next_idx = bisect_left(intervals, [end])
    return next_idx > 0 and intervals[next_idx - 1][1] > start


def _readings(
    candidate: str, piece_counts: frozenset[int] = frozenset()
) -> list[tuple[int, int]]:
    """Return ranges to score: the whole candidate, each piece, and runs of ``piece_counts`` pieces."""
    ranges = {(0, len(candidate))}
    if "." not in candidate and "=" not in candidate:
        return [*ranges]
    pieces = list(_PIECE_RE.finditer(candidate))
    for count in {1, len(pieces), *piece_counts} - {0}:
        for first, last in zip(pieces, pieces[count - 1 :]):
            ranges |= {(first.start(), last.end()), (first.start(), last.end(1))}
    return sorted(
        (start, end) for start, end in ranges if end - start >= MIN_SECRET_LENGTH
    )


def _random_baseline_bits(candidate: str) -> float:
    """Return a string's cost in bits under a uniform model over the character classes it uses."""
    alphabet_size = sum(
        len(alphabet)
        for alphabet in _PLAIN_ALPHABETS
        if not alphabet.isdisjoint(candidate)
    )
    return len(candidate) * math.log2(alphabet_size)


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per credential kind, plus an optional one for the corpus's non-secret strings.

    ``piece_counts`` holds the piece counts of known credentials split on dots and equals signs.
    """

    credentials: dict[str, Automaton]
    ordinary: Automaton | None = None
    min_evidence_bits: float = MIN_EVIDENCE_BITS
    piece_counts: frozenset[int] = frozenset()

    def _judge(self, value: str) -> tuple[float, str | None]:
        """Return the best format's gain in bits over the random baseline, and its kind if accepted."""
        scores = (
            (automaton.bits(value), kind)
            for kind, automaton in self.credentials.items()
        )
        bits, kind = min(scores, default=(math.inf, None))
        evidence = _random_baseline_bits(value) - bits
        if evidence < self.min_evidence_bits:
            return evidence, None
        return evidence, (
            None if self.ordinary and self.ordinary.bits(value) <= bits else kind
        )

    def kind_of(self, candidate: str) -> str | None:
        """Return the most likely credential kind, or ``None`` if it is not accepted.

        It must beat the random baseline by ``min_evidence_bits`` and outscore any non-secret model.
        """
        return self._judge(candidate)[1]

    def spans_within(self, candidate: str) -> list[Span]:
        """Return the candidate's spans that match a format, resolving overlaps by highest score."""
        ranges = _readings(candidate, self.piece_counts)
        scored = [
            (*self._judge(candidate[start:end]), start, end) for start, end in ranges
        ]
        selected, covered = [], []
        for _, kind, start, end in sorted(
            (entry for entry in scored if entry[1]), reverse=True
        ):
            if not _overlaps_any(covered, start, end):
                insort(covered, [start, end])
                selected.append(Span(f"like_{kind}", start, end))
        return selected

    def spans(
        self,
        text: str,
        detector: _SpanDetector | None = None,
        whole_matches: bool = False,
    ) -> list[Span]:
        """Return rule matches and inferred matches (labelled ``like_<kind>``), sorted by start.

        ``detector`` may be a memoized :meth:`spans_within`, as most candidates are common words.
        """
        detected, detector = (
            find_rule_spans(text, whole_matches),
            detector or self.spans_within,
        )
        covered = _merge_spans(detected)
        inferred = [
            Span(kind, match.start() + start, match.start() + end)
            for match in _CANDIDATE_RE.finditer(text)
            for kind, start, end in detector(match[0])
        ]
        detected += [
            span for span in inferred if not _is_covered(covered, span.start, span.end)
        ]
        return sorted(detected, key=lambda span: span.start)

    def redacted(self, text: str, detector: _SpanDetector | None = None) -> str | None:
        """Replace each merged secret span with a placeholder; return ``None`` if there are none."""
        intervals = _merge_spans(self.spans(text, detector))
        boundaries = [
            0,
            *(offset for interval in intervals for offset in interval),
            None,
        ]
        clean_parts = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        return PLACEHOLDER.join(clean_parts) if len(clean_parts) > 1 else None


def _extract_examples(texts: pa.Array) -> pa.Array:
    seen = set()

    def extract_from_text(text: str) -> list[tuple[str, str]]:
        rule_spans = find_rule_spans(text)
        if covered := _merge_spans(rule_spans):
            matches = _CANDIDATE_RE.finditer(text)
            unmatched_text = " ".join(
                m[0] for m in matches if not _overlaps_any(covered, *m.span())
            )
        else:
            unmatched_text = text
        # Only distinct values are sampled, so a common word need not be emitted for every text.
        new_candidates = set(_CANDIDATE_RE.findall(unmatched_text)) - seen
        seen.update(new_candidates)
        negatives = {
            (NON_SECRET_KIND, value[slice(*bounds)])
            for value in new_candidates
            for bounds in _readings(value)
        }
        return [
            *{(kind, text[start:end]) for kind, start, end in rule_spans},
            *negatives,
        ]

    return pa.array(map(extract_from_text, texts.to_pylist()), _EXAMPLES_TYPE)


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Extract ``(kind, value)`` examples: rule matches, and other candidates as ``ordinary``."""
    result_type = "array<struct<kind: string, value: string>>"
    return docs.select(
        inline(map_texts(docs.sparkSession, "text", _extract_examples, result_type))
    )


def learn_formats(
    examples: DataFrame,
    max_per_kind: int = EXAMPLES_PER_KIND,
    max_length: int = MAX_EXAMPLE_LENGTH,
) -> SecretFormats:
    """Infer an automaton for each ``kind`` from a sample of its distinct ``value`` strings.

    At most ``max_per_kind`` values of at most ``max_length`` characters are sampled by hash and
    used untruncated. This bounds the data collected to the driver; candidates of any length are
    still scored. Nulls and values with characters outside the candidate alphabet are dropped.

    Values of kind ``ordinary`` are negative examples, unless they match a credential format. Those
    are probably credentials that the rules missed, and training on them would cause false negatives.
    """
    is_valid = col("value").rlike(rf"\A[{re.escape(ALPHABET)}]+\z") & (
        length("value") <= max_length
    )
    sample_hash = xxhash64("value")
    samples = (
        examples.filter(isnotnull("kind") & is_valid)
        .groupBy("kind", pmod(sample_hash, lit(max_per_kind)))
        .agg(min_by("value", sample_hash).alias("value"))
        .groupBy("kind")
        .agg(collect_list("value"))
    )
    values_by_kind = dict(sorted(samples.collect()))
    ordinary_values = values_by_kind.pop(NON_SECRET_KIND, [])
    automata = {
        kind: infer_automaton(values) for kind, values in values_by_kind.items()
    }
    negatives = [
        value
        for value in ordinary_values
        if SecretFormats(automata).kind_of(value) is None
    ]
    non_secret_automaton = infer_automaton(negatives) if negatives else None
    counts = frozenset(
        len(_PIECE_RE.findall(value))
        for values in values_by_kind.values()
        for value in values
    )
    return SecretFormats(automata, non_secret_automaton, piece_counts=counts)


def scan_secrets(
    docs: DataFrame, formats: SecretFormats, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each secret in ``text``.

    Offsets are in code points. Spans are sorted by start, then by kind in ``RULES`` order, with
    inferred kinds last. An assignment's span covers its value, or with ``whole_matches`` everything
    from the keyword through the value. Null or empty text has no spans, and long texts are not
    truncated. Each row is scanned independently, including duplicates. An existing ``secrets``
    column is overwritten; other columns are unchanged, including nulls. Empty input produces empty
    output.
    """
    broadcast_formats = docs.sparkSession.sparkContext.broadcast(formats)

    def scan_batch(texts: pa.Array) -> pa.Array:
        detector = cache(broadcast_formats.value.spans_within)
        spans = (
            broadcast_formats.value.spans(text, detector, whole_matches)
            for text in texts.to_pylist()
        )
        return pa.array(spans, _SPANS_TYPE)

    result_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.withColumn(
        "secrets", map_texts(docs.sparkSession, "text", scan_batch, result_type)
    )


def redact_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """Replace the secrets that :func:`scan_secrets` finds in ``text`` with a placeholder.

    Adjacent or overlapping secrets share one placeholder. Null, empty and secret-free texts are
    unchanged, and long texts are not truncated. Each row is redacted independently, including
    duplicates. Other columns are unchanged regardless of name. Empty input produces empty output.
    """
    broadcast_formats = docs.sparkSession.sparkContext.broadcast(formats)

    def redact_batch(texts: pa.Array) -> pa.Array:
        detector = cache(broadcast_formats.value.spans_within)
        results = (
            broadcast_formats.value.redacted(text, detector)
            for text in texts.to_pylist()
        )
        return pa.array(results, pa.string())

    redacted_text = map_texts(docs.sparkSession, "text", redact_batch, "string")
    return docs.withColumn("text", coalesce(redacted_text, "text"))
