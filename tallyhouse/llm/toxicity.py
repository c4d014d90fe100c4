"""Toxicity scoring with FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

The optimizer follows McMahan et al. (2013). It uses per-feature learning rates, and the L1 penalty
leaves most weights at exactly zero. The resulting sparse model is small enough to broadcast and is
keyed by 64-bit hashes, which avoids collisions between non-toxic and toxic words.

Enough non-toxic text would dilute any toxic passage, so each text is scored both in full and in
overlapping windows, and the maximum score is used.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

from tallyhouse.llm import arrays
from tallyhouse.llm.census import KeyStats, compute_global_key_stats
from tallyhouse.llm.tasks import map_texts, null_to_empty
from tallyhouse.llm.workspace import StoredTable, store
from tallyhouse.operators.joins import union_by_name

# Word offsets per feature type: unigrams, bigrams, and skip-grams with a gap of one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Byte prefixes of longer words are also features, so that inflected forms share weights.
STEM_BYTES = (4, 5, 6, 7)
WINDOW_WORDS = 128
BYTES_PER_CHUNK = 1 << 20
_CASE_FOLDING_TABLE = arrays.build_case_folding_table(
    arrays.WHITE_SPACE + string.punctuation.encode()
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_PREFILTER_BITS = 22
_BIAS_VALUE = 3.0


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training.

    Sampling takes at most ``documents_per_label`` documents per label and stops once it reaches
    ``bytes_per_label``; these limits bound training memory and model size. A feature must occur in
    at least ``min_documents`` sampled documents. Its value is the square of its marginal effect on
    the log odds, smoothed with ``prior_documents`` average pseudo-documents. This keeps the many
    neutral words in a long text from outweighing the few informative ones. ``alpha`` and ``beta``
    control the learning rates; ``l1`` is the L1 penalty per epoch.
    """

    documents_per_label: int = 8_000
    bytes_per_label: int = 16 << 20
    min_documents: int = 3
    prior_documents: float = 4.0
    epochs: int = 8
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: ascending feature hashes, their non-zero weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def _hits(
        self, words: arrays.TokenizedTexts, vocab: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and ``vocab`` index of each feature hash found in ``vocab``."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        match_positions = []
        match_indices = []
        prefilter[vocab >> (63 - _PREFILTER_BITS)] = True
        for hashes, positions in _iter_feature_hashes(words):
            candidates = np.flatnonzero(
                prefilter[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
            )
            vocab_idx = np.searchsorted(vocab[:-1], hashes[candidates] >> 1)
            is_match = vocab[vocab_idx] == hashes[candidates] >> 1
            match_positions.append(positions[candidates[is_match]])
            match_indices.append(vocab_idx[is_match])
        return np.concatenate(match_positions), np.concatenate(match_indices)

    def score(self, texts: pa.Array, window_words: int = WINDOW_WORDS) -> pa.Array:
        """Return the maximum probability of label 1 across each full text and its windows."""
        vocab, inverse = np.unique(self.features >> 1, return_inverse=True)
        presence_weights, repeat_weights = weight_matrix = np.zeros((2, len(vocab)))
        weight_matrix[self.features & 1, inverse] = self.weights
        words = _tokenize(texts)
        positions, match_indices = self._hits(words, vocab)
        text_ids = np.searchsorted(words.offsets, positions, side="right") - 1

        def compute_logits(segment_ids: np.ndarray, num_segments: int) -> np.ndarray:
            pairs, counts = np.unique(
                segment_ids * len(vocab) + match_indices, return_counts=True
            )
            segment_ids, idx = np.divmod(pairs, len(vocab))
            return self.bias + np.bincount(
                segment_ids,
                presence_weights[idx] + repeat_weights[idx] * (counts > 1),
                num_segments,
            )

        max_logits = compute_logits(text_ids, len(texts))
        lengths = np.diff(words.offsets)
        for shift in (
            np.zeros_like(lengths),
            (lengths > window_words) * (window_words // 2),
        ):
            window_offsets = arrays.lengths_to_offsets(
                np.maximum(-(-(lengths + shift) // window_words), 1)
            )
            window_ids = (
                window_offsets[text_ids]
                + (positions - words.offsets[text_ids] + shift[text_ids])
                // window_words
            )
            window_max = np.maximum.reduceat(
                compute_logits(window_ids, window_offsets[-1]), window_offsets[:-1]
            )
            max_logits = np.maximum(max_logits, window_max)
        return pa.array(0.5 + 0.5 * np.tanh(max_logits / 2))


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> arrays.TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return arrays.TokenizedTexts(normalized, _CASE_FOLDING_TABLE)


def _iter_feature_hashes(
    words: arrays.TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and starting word positions of all occurrences of each feature type."""
    hashes = words.hashes()
    for pattern in NGRAM_OFFSETS:
        counts = np.maximum(np.diff(words.offsets) - pattern[-1], 0)
        positions = arrays.concat_ranges(words.offsets[:-1], counts)
        # Mix the bits: hashes of two patterns may differ only in the lowest bit, the repeat flag.
        yield arrays.hash_ngrams(
            hashes, positions, pattern
        ) * arrays.GOLDEN_RATIO_64, positions
    yield from map(words.stems, STEM_BYTES)


def _presence_and_repeat_features(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a presence feature per distinct hash in each text, plus a repeat feature if it recurs.

    This distinguishes single from repeated occurrences without letting a high term frequency
    dominate the score. The two features differ only in the lowest bit.
    """
    features = hashes >> 1 << 1
    arrays.sort_in_lists(features, offsets)
    features |= ~arrays.run_start_mask(features, offsets)
    is_run_start = arrays.run_start_mask(features, offsets)
    return features[is_run_start], arrays.filter_offsets(offsets, is_run_start)


class _FeatureExtractor:
    """Extracts features from labelled texts, filtering by minimum document frequency."""

    places = ()

    def __init__(self, min_documents: int, sample: pa.Table):
        self._labels = sample.select(["draw", "toxic"])
        self._min_documents = min_documents
        words = _tokenize(sample["text"])
        feature_groups = (
            (hashes, np.searchsorted(positions, words.offsets))
            for hashes, positions in _iter_feature_hashes(words)
        )
        hashes, offsets = zip(*feature_groups)
        text_ids = [
            np.repeat(np.arange(sample.num_rows), np.diff(group_offsets))
            for group_offsets in offsets
        ]
        hashes_by_text = np.concatenate(hashes)[
            np.argsort(np.concatenate(text_ids), kind="stable")
        ]
        features, self._offsets = _presence_and_repeat_features(
            hashes_by_text, sum(offsets)
        )
        self.keys = [features]

    def finish(self, stats: KeyStats) -> pa.Table:
        is_frequent = stats.count >= self._min_documents
        frequent_keys = self.keys[0][is_frequent].view(np.int64)
        features = arrays.to_list_array(
            frequent_keys, arrays.filter_offsets(self._offsets, is_frequent)
        )
        return self._labels.append_column("features", features)


class Ftrl:
    """The per-coordinate state of FTRL-proximal: adjusted gradient sums and squared gradients."""

    def __init__(self, size: int, training: TrainingSettings):
        self._z = np.zeros(size)
        self._n = np.zeros(size)
        self._training = training

    def weights(self, indices: np.ndarray | slice, l1: float) -> np.ndarray:
        """Return the weights minimizing the regularized loss so far; zero where ``|z| <= l1``."""
        z, training = self._z[indices], self._training
        denominator = (
            training.beta + np.sqrt(self._n[indices])
        ) / training.alpha + training.l2
        return (np.clip(z, -l1, l1) - z) / denominator

    def learn(
        self, indices: np.ndarray, values: np.ndarray, label: int, l1: float
    ) -> None:
        """Update the state with one sparse example, given its feature ``indices`` and ``values``."""
        weights = self.weights(indices, l1)
        old_n = self._n[indices]
        gradient = (0.5 + 0.5 * math.tanh(weights @ values / 2) - label) * values
        self._n[indices] = new_n = old_n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self._training.alpha
        self._z[indices] += gradient - sigma * weights


def _feature_values(
    examples: list[np.ndarray], labels: np.ndarray, size: int, prior_documents: float
) -> np.ndarray:
    doc_freq = np.zeros((2, size))
    for features, label in zip(examples, labels):
        doc_freq[label, features] += 1
    class_priors = (np.bincount(labels, minlength=2)[:, None] + 1) / (len(labels) + 2)
    log_clean, log_toxic = np.log(doc_freq / class_priors + prior_documents)
    return np.append(((log_toxic - log_clean) / 2) ** 2, _BIAS_VALUE)


def _fit(
    training: TrainingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on the full sample in ``draw`` order. The intercept is emitted with a null feature."""
    sample = pa.Table.from_batches(batches)
    encoded = pc.list_flatten(sample["features"]).dictionary_encode().combine_chunks()
    offsets = arrays.lengths_to_offsets(
        pc.list_value_length(sample["features"]).to_numpy()
    )
    examples = np.split(encoded.indices.to_numpy(), offsets[1:-1])
    labels = sample["toxic"].to_numpy()
    bias_index = len(encoded.dictionary)
    values = _feature_values(examples, labels, bias_index, training.prior_documents)
    optimizer = Ftrl(len(values), training)
    order = np.argsort(sample["draw"].to_numpy())
    for epoch in range(1, training.epochs + 1):
        for row in order:
            indices = np.append(examples[row], bias_index)
            optimizer.learn(indices, values[indices], labels[row], epoch * training.l1)
    weights = optimizer.weights(slice(None), training.epochs * training.l1) * values
    features = pa.concat_arrays([encoded.dictionary, pa.nulls(1, pa.int64())])
    yield pa.record_batch([features, weights], ["feature", "weight"]).filter(
        weights != 0
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings
) -> StoredTable:
    """Sample by hash. Selection shuffles only IDs and sizes, and broadcasts only sampled keys."""
    texts = docs.select("doc_id", null_to_empty().alias("text"))
    texts = texts.withColumn("draw", xxhash64("doc_id", "text"))
    toxic = col("toxic").cast("int")
    doc_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    sizes = texts.select(
        "doc_id", "draw", octet_length("text").alias("bytes")
    ).distinct()
    labelled = store(sizes.join(doc_labels, "doc_id"), "labelled")
    candidates = union_by_name(
        labelled.rows.filter(toxic == label)
        .orderBy("draw")
        .limit(training.documents_per_label)
        for label in (0, 1)
    )
    bytes_before = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy("draw")
    ) - col("bytes")
    selected = candidates.withColumn(
        "fits", bytes_before < training.bytes_per_label
    ).filter("fits")
    sample = texts.join(broadcast(selected), ["doc_id", "draw"]).select(
        "draw", "toxic", "text"
    )
    sample_table = store(sample.distinct(), "sample", bytes=F.sum(octet_length("text")))
    labelled.discard()
    return sample_table


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on a bounded sample of documents whose ``toxic`` label is 0 or 1.

    Features come from the text only. Other label values, null IDs and labels with no matching
    document are ignored. A document with both labels is treated as toxic, and rows are
    deduplicated. If no documents are labelled, the model is empty and always scores 0.
    """
    sample = _sample_labelled_docs(docs, labels, training)
    if not sample.size:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -math.inf)
    examples = compute_global_key_stats(
        sample.rows,
        sample.measures["bytes"] / BYTES_PER_CHUNK,
        partial(_FeatureExtractor, training.min_documents),
        "draw bigint, toxic int, features array<bigint>",
    )
    fit = partial(_fit, training)
    weights_df = examples.repartition(1).mapInArrow(
        fit, "feature bigint, weight double"
    )
    weights = dict(weights_df.collect())
    sample.discard()
    bias = weights.pop(None, 0.0)
    features = np.array(list(weights), np.int64).view(np.uint64)
    order = np.argsort(features)
    return ToxicityModel(features[order], np.array(list(weights.values()))[order], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] for ``text``, and ``predicted`` (1 if score >= 0.5).

    Null or empty text is scored using only the intercept. Text is never truncated, and rows are
    scored independently without deduplication. Existing columns with the two output names are
    overwritten; all others are preserved, including nulls. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score = map_texts(
        spark, "text", lambda texts: model_bc.value.score(texts, window_words), "double"
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", expr("int(score >= 0.5)")
    )
