import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.queries import is_held_out, toxicity_scores, read_training_labels
from tallyhouse.llm.toxicity import (
    Ftrl,
    TrainingSettings,
    _sample_labelled_docs,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.llm.corpora import documents, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_synthetic_text(rng, toxic):
    """Generate text with two synthetic markers that are toxic only when separated by one word."""
    return f"{generate_text(rng, 20)} Zork {generate_text(rng, 1 if toxic else 6)} blat! {generate_text(rng, 20)}"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    rows = [(n, generate_synthetic_text(rng, toxic)) for n, toxic in labels]
    rows += [rows[0], (None, "no id"), (500, None), (501, "")]
    labels += [labels[0], (0, 0), (None, 1), (500, 0), (501, None), (999, 1)]
    return documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)


def test_sparse_model_learns_skip_gram_and_scores_full_text(spark, labelled):
    model = train_toxicity(*labelled)
    rng = random.Random(2)
    assert 0 < len(model.features) < 100
    cases = [(generate_synthetic_text(rng, n % 2), n % 2) for n in range(60)]
    cases += [
        (None, 0),
        ("", 0),
        ("calm " * 200_000, 0),
        ("calm " * 200_000 + "ZORK—a, blat", 1),
    ]
    scored_rows = score_toxicity(
        documents(spark, [(None, text) for text, _ in cases]), model
    ).collect()
    assert [row.predicted for row in scored_rows] == [label for _, label in cases]
    assert all(0 <= row.score <= 1 and row.size == "clash" for row in scored_rows)


def test_distinguishes_repeated_stem_from_single_occurrence_and_base_word(spark):
    rng = random.Random(3)

    def generate_example(case):
        """Generate synthetic text that is toxic only if it has multiple suffixed forms of a stem."""
        forms = [f"grumble{generate_text(rng, 1)}" for _ in range(2)]
        words = (forms, forms[:1], ["grumble"] * 3)[case % 3]
        return " ".join(f"{generate_text(rng, 8)} {word}" for word in words)

    docs_df = documents(spark, [(n, generate_example(n)) for n in range(660)])
    labels = [(n, int(n % 3 == 0)) for n in range(660)]
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels[:600]))
    )
    assert dict(
        collect_sorted_rows(scored_df.where("doc_id >= 600"), "doc_id", "predicted")
    ) == dict(labels[600:])


def test_sample_respects_document_and_byte_limits(labelled):
    assert (
        _sample_labelled_docs(*labelled, TrainingSettings(documents_per_label=7)).size
        == 14
    )
    byte_limited_sample = _sample_labelled_docs(
        *labelled, TrainingSettings(bytes_per_label=1000)
    )
    assert 2000 <= byte_limited_sample.measures["bytes"] < 3000


def test_predicts_non_toxic_without_usable_labels(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    for labels in ([], [(2, 0)]):
        model = train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        assert collect_sorted_rows(score_toxicity(docs_df, model), "predicted") == [
            (0,),
            (0,),
        ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_ftrl_step_matches_published_update_rule():
    learner = Ftrl(3, TrainingSettings(alpha=0.5, beta=1.0, l2=0.0))
    learner.learn(np.array([0, 1]), np.array([2.0, 0.2]), label=1, l1=0.25)
    # The gradients are -1 and -0.1; the second is within the L1 threshold, so its weight stays zero.
    assert learner.weights(slice(None), 0.25).tolist() == [0.75 / ((1 + 1) / 0.5), 0, 0]


def test_training_excludes_held_out_labels(spark, tiny):
    labelled_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            read_corpus(spark, tiny, "labels"), "doc_id"
        )
    }
    training_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            read_training_labels(spark, tiny), "doc_id"
        )
    }
    assert training_ids == {
        doc_id for doc_id in labelled_ids if zlib.crc32(str(doc_id).encode()) % 5
    }


def test_accuracy_on_held_out_documents(spark, large):
    labels_pdf = pq.read_table(f"{large}/labels.parquet").to_pandas()
    held_out_pdf = (
        toxicity_scores(spark, large)
        .where("held_out")
        .toArrow()
        .to_pandas()
        .merge(labels_pdf)
    )
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_toxic_document_stays_flagged_when_concatenated_with_clean_documents(
    spark, large
):
    docs_df = read_corpus(spark, large, "documents")
    labels_df = read_corpus(spark, large, "labels")
    model = train_toxicity(docs_df, read_training_labels(spark, large))
    held_out = collect_sorted_rows(
        docs_df.join(labels_df, "doc_id").where(is_held_out()), "toxic", "text"
    )
    clean_texts, toxic_texts = (
        [text for label, text in held_out if label == target] for target in (0, 1)
    )
    rng = random.Random(0)

    def filter_flagged(texts):
        scores = model.score(pa.array(texts)).to_pylist()
        return [text for text, score in zip(texts, scores) if score >= 0.5]

    def pad_with_clean_text(text):
        return " ".join(
            [*rng.sample(clean_texts, 25), text, *rng.sample(clean_texts, 25)]
        )

    clean_texts = sorted(set(clean_texts) - set(filter_flagged(clean_texts)))
    assert len(
        filter_flagged([*map(pad_with_clean_text, filter_flagged(toxic_texts))])
    ) >= 0.9 * len(filter_flagged(toxic_texts))
    assert len(filter_flagged([pad_with_clean_text("") for _ in range(50)])) <= 10


def reference_features(words):
    gram_counts = Counter(
        (offsets, *(words[n + offset] for offset in offsets))
        for offsets in ((0,), (0, 1), (0, 2), (0, 3))
        for n in range(len(words) - offsets[-1])
    )
    gram_counts.update(
        w.encode()[:n] for w in words for n in (4, 5, 6, 7) if len(w.encode()) > n
    )
    return {
        (gram, occurrence)
        for gram, count in gram_counts.items()
        for occurrence in range(min(count, 2))
    }


def reference_weights(examples, settings=TrainingSettings()):
    """Train reference FTRL-Proximal weights using one dictionary entry per feature."""
    doc_freqs = [
        Counter(f for features, label in examples if label == n for f in features)
        for n in (0, 1)
    ]
    class_priors = [
        (sum(label == n for _, label in examples) + 1) / (len(examples) + 2)
        for n in (0, 1)
    ]
    values = {"bias": 3.0}
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)
    for feature, count in (doc_freqs[0] + doc_freqs[1]).items():
        clean_freq, toxic_freq = (
            doc_freqs[n][feature] / class_priors[n] + settings.prior_documents
            for n in (0, 1)
        )
        if count >= settings.min_documents:
            values[feature] = (math.log(toxic_freq / clean_freq) / 2) ** 2

    def compute_weight(feature, epoch):
        denominator = (
            settings.beta + grad_sq_sums[feature] ** 0.5
        ) / settings.alpha + settings.l2
        return (
            -math.copysign(max(abs(z[feature]) - epoch * settings.l1, 0), z[feature])
            / denominator
        )

    for epoch in range(1, settings.epochs + 1):
        for features, label in examples:
            weights = {
                f: compute_weight(f, epoch) for f in ("bias", *features) if f in values
            }
            error = (
                1 / (1 + math.exp(-sum(w * values[f] for f, w in weights.items())))
                - label
            )
            for feature, prev_weight in weights.items():
                gradient = error * values[feature]
                prev_norm = grad_sq_sums[feature] ** 0.5
                grad_sq_sums[feature] += gradient**2
                z[feature] += (
                    gradient
                    - (grad_sq_sums[feature] ** 0.5 - prev_norm)
                    / settings.alpha
                    * prev_weight
                )
    return {
        feature: compute_weight(feature, settings.epochs) * value
        for feature, value in values.items()
    }


def test_training_and_scoring_match_python_reference(spark, labelled):
    def tokenize(text):
        return re.findall(r"\w+", text.lower())

    sample = collect_sorted_rows(
        _sample_labelled_docs(*labelled, TrainingSettings()).rows
    )
    weights = reference_weights(
        [(reference_features(tokenize(text)), label) for _, label, text in sample]
    )

    def compute_score(words):
        starts = range(-64, len(words), 64) if len(words) > 128 else []
        windows = [words, *(words[max(start, 0) : start + 128] for start in starts)]
        margin = max(
            sum(weights.get(f, 0) for f in reference_features(window))
            for window in windows
        )
        return 1 / (1 + math.exp(-margin - weights["bias"]))

    rng = random.Random(5)
    texts = [
        "".join(generate_synthetic_text(rng, rng.random() < 0.1) for _ in range(n))
        for n in range(20)
    ]
    scored_df = score_toxicity(
        documents(spark, enumerate(texts)), train_toxicity(*labelled)
    )
    actual = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert actual == pytest.approx([compute_score(tokenize(text)) for text in texts])
