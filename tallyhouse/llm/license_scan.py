"""License detection using a positional index of rare words.

One pass over the corpus computes the inverse document frequency (IDF) weight of each word in the
license templates. Each template is indexed by its highest-weighted words and their positions. Every
occurrence of an indexed word in a text votes for the template start position it implies. Key phrase
checks and full alignment run only where enough votes agree. The unindexed words have too little
total weight to match on their own, so no match is missed.
"""

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, array_max, explode, greatest, lit

from tallyhouse.llm.arrays import to_list_array, lengths_to_offsets, find_true_runs
from tallyhouse.llm.license_texts import LICENSE_NAMES, TEMPLATES, Template
from tallyhouse.llm.tasks import map_texts

MIN_SCORE = 0.7
MENTION_SCORE = 0.5
MAX_SHIFT = 8
STARTS_PER_BATCH = 1024

# Words consist of digits, letters and non-ASCII bytes. A to Z are lowercased.
_CASE_FOLDING_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else ord(" ") for b in range(256)
).lower()
_KEY_PHRASE_RE = re.compile(r"\[([^]]+)]")
_MATCH_DDL = "struct<label: string, start: bigint, end: bigint, score: double>"
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class _Match(NamedTuple):
    label: str
    start: int
    end: int
    score: float


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_CASE_FOLDING_TABLE).split()


class _Postings:
    """Positional inverted index of the vocabulary words in a batch of texts.

    Positions are global to the batch, with ``gap`` skipped between texts so no match spans two.
    """

    def __init__(self, texts: pa.Array, vocabulary: Sequence[bytes], gap: int = 0):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join(encoded).translate(_CASE_FOLDING_TABLE)
        starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != ord(" "))
        buffers = map(
            pa.py_buffer,
            (lengths_to_offsets(ends - starts), data.translate(None, b" ")),
        )
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
        word_ids = (
            pc.index_in(words, pa.array(vocabulary, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        text_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        in_vocab = np.flatnonzero(word_ids >= 0)

        self.word_counts = np.diff(text_offsets)
        self.origins = text_offsets[:-1] + gap * np.arange(len(encoded))
        self.texts = np.searchsorted(text_offsets, in_vocab, side="right") - 1
        self.words, self.places = word_ids[in_vocab], in_vocab + gap * self.texts
        self._by_word = self.places[np.argsort(self.words, kind="stable")]
        self._offsets = lengths_to_offsets(
            np.bincount(self.words, minlength=len(vocabulary))
        )

    def of(self, word_id: int) -> np.ndarray:
        """Return the word's positions in ascending order."""
        return self._by_word[self._offsets[word_id] : self._offsets[word_id + 1]]

    def of_phrase(self, phrase: list[tuple[int, int]]) -> np.ndarray:
        """Return the start positions of a phrase given as (word id, offset) pairs, rarest first."""
        (rarest, offset), *others = phrase
        starts = self.of(rarest) - offset
        for word_id, offset in others:
            starts = starts[
                _any_between(self.of(word_id), starts + offset, starts + offset)
            ]
        return starts

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the word id at each position, or -1 where there is no vocabulary word."""
        indices = np.searchsorted(self.places[:-1], positions)
        return np.where(self.places[indices] == positions, self.words[indices], -1)

    def per_text(self, matches: list[_Match]) -> pa.Array:
        """Return each text's sorted matches, with positions relative to the start of that text."""
        by_text = [[] for _ in self.origins]
        for label, start, end, score in sorted(
            matches, key=lambda m: (m.start, m.label)
        ):
            text_index = np.searchsorted(self.origins, start, side="right") - 1
            offset = self.origins[text_index]
            by_text[text_index].append((label, start - offset, end - offset, score))
        return pa.array(by_text, _MATCHES_TYPE)


def _any_between(
    positions: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, first) < np.searchsorted(
        positions, last, side="right"
    )


class _IndexedTemplate:
    """A template prepared for matching: word ids, weights, rarest words and key phrases."""

    def __init__(self, template: Template, index: "LicenseIndex"):
        self.label = template.label
        self._max_shift = index.max_shift
        self.words = index.numbered(template.text)
        self._weights = index.weights[self.words].tolist()
        self.weight = sum(self._weights)
        self._least_weight = index.min_score * self.weight
        self._key_phrases = [
            (len(_words(template.text[: match.start()])), index.rarest_first(match[1]))
            for match in _KEY_PHRASE_RE.finditer(template.text)
        ]
        self._rare, self._unindexed = [], self.weight
        for word_id, offset in index.rarest_first(template.text):
            if self._unindexed > self._least_weight / 2:
                self._rare.append((word_id, offset))
                self._unindexed -= self._weights[offset]

    def _likely_starts(self, postings: _Postings) -> np.ndarray:
        """Return candidate starts with enough weighted votes and all key phrases nearby."""
        votes = [postings.of(word_id) - offset for word_id, offset in self._rare]
        weights = np.repeat(
            [self._weights[offset] for _, offset in self._rare], [*map(len, votes)]
        )
        starts, inverse = np.unique(np.concatenate(votes), return_inverse=True)
        prefix_sums = np.concatenate([[0], np.cumsum(np.bincount(inverse, weights))])
        window_weights = (
            prefix_sums[np.searchsorted(starts, starts + self._max_shift, "right")]
            - prefix_sums[:-1]
        )
        starts = starts[
            window_weights + self._unindexed >= self._least_weight * (1 - 1e-6)
        ]
        for offset, phrase in self._key_phrases:
            if len(starts):
                bounds = (
                    starts + offset - self._max_shift,
                    starts + offset + self._max_shift,
                )
                starts = starts[_any_between(postings.of_phrase(phrase), *bounds)]
        return starts

    def _aligned(self, postings: _Postings, starts: np.ndarray) -> Iterator[_Match]:
        """Yield the maximum-weight common subsequence of template and text near each start.

        ``best`` encodes the best subsequence per start and shift as a complex number, which NumPy
        compares by real part, then imaginary part. The real part is the weight. The imaginary part
        packs the first and last positions, so ties prefer a later start, then an earlier end.
        """
        shifts = np.arange(2 * self._max_shift + 1)
        window_starts = starts - self._max_shift
        span = len(shifts) + len(self.words)
        window_words = postings.at(window_starts[:, None] + np.arange(span))
        best = np.zeros((len(starts), len(shifts) + 1), complex)
        for offset, (word_id, weight) in enumerate(zip(self.words, self._weights)):
            candidates = np.maximum(best[:, :-1], best[:, 1:])
            hits = np.nonzero(window_words[:, offset + shifts] == word_id)
            previous = best[hits]
            hit_positions = offset + hits[1]
            first = np.where(previous.real > 0, previous.imag // span, hit_positions)
            extended = (
                previous.real + weight + 1j * (first * span + span - 1 - hit_positions)
            )
            candidates[hits] = np.maximum(candidates[hits], extended)
            np.maximum.accumulate(candidates, axis=1, out=best[:, :-1])
        for window_start, alignment in zip(
            window_starts.tolist(), best[:, -2].tolist()
        ):
            first, trailing = divmod(int(alignment.imag), span)
            score = round(alignment.real / self.weight, 9)
            yield _Match(
                self.label, window_start + first, window_start + span - trailing, score
            )

    def matches(self, postings: _Postings) -> Iterator[_Match]:
        """Yield an alignment for each candidate start, including overlapping and low-scoring ones.

        Starts are aligned in batches because nearly every source code file has a notice.
        """
        starts = self._likely_starts(postings)
        for offset in range(0, len(starts), STARTS_PER_BATCH):
            yield from self._aligned(
                postings, starts[offset : offset + STARTS_PER_BATCH]
            )


class LicenseIndex:
    """Index of license templates and names, built from per-word ``weights``."""

    def __init__(
        self,
        templates: Sequence[Template],
        names: Mapping[str, str],
        weights: Mapping[bytes, float],
        min_score: float,
        max_shift: int,
    ):
        self.min_score = min_score
        self.max_shift = max_shift
        self.vocabulary = {word: word_id for word_id, word in enumerate(weights)}
        self.weights = np.array([*weights.values()])
        self._names = [
            (label, self.rarest_first(phrase)) for phrase, label in names.items()
        ]
        self._notices = [_IndexedTemplate(template, self) for template in templates]

    def numbered(self, text: str) -> list[int]:
        """Encode the text as a list of word ids."""
        return [self.vocabulary[word] for word in _words(text)]

    def rarest_first(self, text: str) -> list[tuple[int, int]]:
        """Return the text's (word id, offset) pairs, sorted by descending weight."""
        pairs = [
            (word_id, offset) for offset, word_id in enumerate(self.numbered(text))
        ]
        return sorted(pairs, key=lambda pair: -self.weights[pair[0]])

    def _best_notices(self, postings: _Postings) -> list[_Match]:
        """Return matches that reach ``min_score``, resolving overlaps by highest matched weight."""
        candidates = [
            (-match.score * notice.weight, match)
            for notice in self._notices
            for match in notice.matches(postings)
            if match.score >= self.min_score
        ]
        selected: list[_Match] = []
        for _, match in sorted(candidates):
            midpoint = (match.start + match.end) // 2
            next_index = bisect_left(selected, midpoint + 1, key=lambda m: m.start)
            if not next_index or selected[next_index - 1].end <= midpoint:
                insort(selected, match, key=lambda m: m.start)
        return selected

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, mentions and notices for each text."""
        max_length = max((len(notice.words) for notice in self._notices), default=0)
        postings = _Postings(
            texts, [*self.vocabulary], gap=max_length + 2 * self.max_shift + 1
        )
        mentions = [
            _Match(label, start, start + len(phrase), MENTION_SCORE)
            for label, phrase in self._names
            for start in postings.of_phrase(phrase).tolist()
        ]
        match_arrays = map(postings.per_text, (mentions, self._best_notices(postings)))
        fields = [pa.array(postings.word_counts), *match_arrays]
        return pa.StructArray.from_arrays(fields, ["n_words", "mentions", "notices"])


def index_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    *,
    min_score: float = MIN_SCORE,
    max_shift: int = MAX_SHIFT,
) -> LicenseIndex:
    """Index the license templates and names, weighting words by their IDF in ``docs``.

    A text matches a template if it contains all key phrases and, in order, words totaling at least
    ``min_score`` of the template's weight. Insertions and deletions may shift them by at most
    ``max_shift`` words. Only one count per vocabulary word is collected to the driver. Every row
    counts as a document, including duplicate, null and empty ones. Empty input gives equal weights.
    """
    license_texts = [*names, *(template.text for template in templates)]
    phrases = [
        phrase for text in license_texts for phrase in _KEY_PHRASE_RE.findall(text)
    ]
    if not 0 < min_score <= 1 or not all(map(_words, license_texts + phrases)):
        raise ValueError(
            "the least score must be above 0 and up to 1, and no phrase may be empty"
        )
    vocabulary = sorted({word for text in license_texts for word in _words(text)})
    vocab_size = len(vocabulary)

    def get_distinct_word_ids(texts: pa.Array) -> pa.Array:
        postings = _Postings(texts, vocabulary)
        text_indices, word_ids = np.divmod(
            np.unique(postings.texts * vocab_size + postings.words), vocab_size
        )
        return to_list_array(
            word_ids, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    # Append a sentinel id (vocab_size) to every text so the same aggregation counts the documents.
    doc_word_ids = array_append(
        map_texts(docs.sparkSession, "text", get_distinct_word_ids, "array<bigint>"),
        vocab_size,
    )
    counts = dict(
        docs.select(explode(doc_word_ids).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    doc_freqs = np.array([counts.get(word_id, 0) for word_id in range(vocab_size)])
    weights = 1 + np.log((1 + counts.get(vocab_size, 0)) / (1 + doc_freqs))
    return LicenseIndex(
        templates, names, dict(zip(vocabulary, weights)), min_score, max_shift
    )


def scan_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Add ``n_words``, ``mentions``, ``notices`` and ``license_score`` for each ``text``.

    A mention is an occurrence of a license name, and a notice is a template match. Both have a
    ``label``, zero-based word offsets ``start`` and ``end`` (exclusive), and a ``score``: the
    matched fraction of the template's weight, or ``MENTION_SCORE`` for mentions. Both are sorted by
    start. Overlapping notices are resolved by highest matched weight, with ties broken by label
    order. ``license_score`` is the highest score, or 0 if nothing matches.

    Null texts are treated as empty, and texts are never truncated. Each row is scanned
    independently, including duplicates. Existing columns with these four names are overwritten;
    all others are preserved, including nulls. Empty input yields empty output.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    schema = f"struct<n_words: bigint, mentions: array<{_MATCH_DDL}>, notices: array<{_MATCH_DDL}>>"
    result = map_texts(
        docs.sparkSession,
        "text",
        lambda texts: broadcast_index.value.scan(texts),
        schema,
    )
    max_scores = (array_max(result[name]["score"]) for name in ("mentions", "notices"))
    new_columns = {name: result[name] for name in ("n_words", "mentions", "notices")}
    return docs.withColumns(
        new_columns | {"license_score": greatest(lit(0.0), *max_scores)}
    )
