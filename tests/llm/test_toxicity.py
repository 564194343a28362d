"""Tests for toxicity classification. Nonsense words are used in place of real insults."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm.convnet import ConvNet
from reelrank.llm.labelled import TrainingSampler
from reelrank.llm.toxicity import drop_toxic, classify_toxicity, language_thresholds
from reelrank.sources.literal import create_local_table
from tests.llm.documents import (
    create_documents_df,
    sort_rows,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
)

INSULTS = ("Zorkling!", "ZORKLINGS", "quaxx", "wöbble***")


def generate_text_with_words(seed, *extra_words):
    words = generate_text(seed, 30).split(" ")
    for i, word in enumerate(extra_words):
        words.insert(random.Random(seed).randrange(10) + 15 * i, word)
    return " ".join(words)


ROWS = [
    (
        n,
        generate_text_with_words(
            n, *random.Random(n).choices(INSULTS, k=2 * (n % 4 == 0))
        ),
        "en",
    )
    for n in range(800)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(600)] + [
    (None, 1),
    (601, None),
    (603, 0),
    (603, 1),
]


def test_classifies_unlabelled_documents_using_full_text(spark):
    rows = [*ROWS, *make_edge_case_rows(), (804, generate_text(1, 20_000) + " quaxx")]
    predictions = classify_toxicity(
        create_documents_df(spark, rows), create_labels_df(spark, LABELS)
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.rejected} == {
        *range(0, 800, 4),
        804,
    }


def test_drop_toxic_preserves_clean_rows_columns_and_duplicates(spark):
    docs_df = create_documents_df(
        spark, [*ROWS, *make_edge_case_rows(), (None, "quaxx")]
    )
    clean_df = drop_toxic(docs_df, create_labels_df(spark, LABELS))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(
        [*(row[:2] for row in ROWS if row[0] % 4), *make_edge_case_rows()]
    )


@pytest.mark.parametrize(
    "labels", [[], [(903, 0), (908, 0)]], ids=["none", "clean only"]
)
def test_rejects_nothing_without_toxic_labels(spark, labels):
    assert (
        classify_toxicity(
            create_documents_df(spark, make_edge_case_rows()),
            create_labels_df(spark, labels),
        )
        .filter("rejected")
        .isEmpty()
    )


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    texts = [
        generate_text_with_words(n, *(["flib dorn"] if n % 2 else ["dorn", "flib"]))
        for n in range(1200)
    ]
    network = ConvNet(steps=1000)
    labels = np.arange(1200) % 2
    weights = network.fit(pa.table({"text": texts[:1000], "label": labels[:1000]}))
    assert (
        np.mean(
            (network.score(weights, pa.array(texts[1000:])) >= 0.5) == labels[1000:]
        )
        > 0.95
    )


def test_batch_scores_match_individual_scores():
    network = ConvNet(bits=12, steps=20)
    weights = network.fit(
        pa.table(
            {
                "text": [row[1] for row in ROWS],
                "label": [int(row[0] % 4 == 0) for row in ROWS],
            }
        )
    )
    texts = [text for _, text in make_edge_case_rows()]
    individual_scores = [
        network.score(weights, pa.array([text], pa.string()))[0] for text in texts
    ]
    assert network.score(weights, pa.array(texts)) == pytest.approx(
        individual_scores, abs=1e-6
    )


def test_selects_nearest_separating_threshold_per_language(spark):
    scores_by_lang = {"en": (0.1, 0.9), "de": (0.05, 0.32), "fr": (0.71, 0.95)}
    rows = [
        (lang, scores[n % 2], n % 2)
        for lang, scores in scores_by_lang.items()
        for n in range(40)
    ] + [("es", 0.2, 1)]
    rows_with_id = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scores_df = create_local_table(
        spark, rows_with_id, "doc_id long, lang string, score double, label int"
    )
    thresholds_df = language_thresholds(
        scores_df.withColumn("key", F.struct("doc_id")), scores_df
    )
    assert dict(thresholds_df.collect()) == {"en": 0.5, "de": 0.3, "fr": 0.75}


def test_sampler_respects_limits_without_truncation_or_duplicates(spark):
    labels_df = create_labels_df(spark, LABELS)
    count_limited_sample = TrainingSampler(max_examples=20).draw(
        create_documents_df(spark, ROWS * 2), labels_df
    )
    assert sorted(count_limited_sample["label"].to_pylist()) == [0] * 10 + [1] * 10
    assert count_limited_sample == TrainingSampler(max_examples=20).draw(
        create_documents_df(spark, ROWS[::-1], partitions=5), labels_df
    )
    texts = (
        TrainingSampler(max_bytes=3000)
        .draw(create_documents_df(spark, ROWS), labels_df)["text"]
        .to_pylist()
    )
    assert 2000 < sum(len(text.encode()) for text in texts) <= 3000 and set(texts) <= {
        row[1] for row in ROWS
    }


@pytest.fixture(scope="module")
def small_network():
    network = ConvNet(bits=6, dimensions=3, filters=2)
    rng = np.random.default_rng(0)
    shapes = {
        "embeddings": (64, 3),
        "kernel": (6, 3, 3),
        "bias": 6,
        "output": 6,
        "intercept": 1,
    }
    weights = {name: rng.normal(0, 0.4, shape) for name, shape in shapes.items()}
    weights["embeddings"][0], weights["kernel"] = (
        0,
        weights["kernel"] * network._reach(),
    )
    texts = [generate_text(1, 9), generate_text(2, 4), "one", None]
    return (
        network,
        weights,
        texts,
        [network._encode(pa.array([text], pa.string()))[0] for text in texts],
    )


def compute_reference_score(weights, indices):
    """Score a text from its words' embedding indices by applying every filter at every position."""
    word_vectors = [
        sum(weights["embeddings"][index] for index in word_indices)
        for word_indices in indices.T
    ]
    logit = weights["intercept"][0]
    for kernel, bias, output_weight in zip(
        weights["kernel"], weights["bias"], weights["output"], strict=True
    ):
        feature_map = [
            sum(kernel[offset] @ word_vectors[start + offset] for offset in range(3))
            for start in range(len(word_vectors) - 2)
        ]
        logit += output_weight * max(max(feature_map) + bias, 0)
    return 1 / (1 + np.exp(-logit))


def test_scores_match_reference(small_network):
    network, weights, texts, encoded = small_network
    assert network.score(weights, pa.array(texts)) == pytest.approx(
        [compute_reference_score(weights, indices) for indices in encoded]
    )


def test_gradients_match_finite_differences(small_network):
    (network, weights, _, encoded), labels, sample_weights = (
        small_network,
        np.array([1, 0, 1, 0]),
        np.array([1, 2, 3, 4]) / 10,
    )
    gradients, embedding_indices, embedding_gradients = network.gradients(
        weights, encoded, labels, sample_weights
    )
    np.add.at(
        gradients.setdefault("embeddings", np.zeros((64, 3))),
        embedding_indices,
        embedding_gradients,
    )

    def compute_loss(name, delta):
        scores = np.array(
            [
                compute_reference_score(
                    weights | {name: weights[name] + delta}, indices
                )
                for indices in encoded
            ]
        )
        return -sample_weights @ np.log(np.where(labels, scores, 1 - scores))

    for name, values in weights.items():
        for direction in np.random.default_rng(1).normal(size=(5, *values.shape)) * (
            values != 0
        ):
            finite_difference = (
                compute_loss(name, 1e-6 * direction)
                - compute_loss(name, -1e-6 * direction)
            ) / 2e-6
            assert np.vdot(gradients[name], direction) == pytest.approx(
                finite_difference, abs=1e-5
            )


def test_long_labelled_text_does_not_reduce_training_steps(monkeypatch):
    steps = []
    monkeypatch.setattr(
        "reelrank.llm.descent.Adam.step", lambda _, gradients: steps.append(1)
    )
    texts = [row[1] for row in ROWS] + ["many words " * 500_000]
    ConvNet().fit(
        pa.table({"text": texts, "label": [int(n % 4 == 0) for n in range(len(texts))]})
    )
    assert len(steps) == ConvNet.steps


def test_threshold_calibration_excludes_training_sample(spark, monkeypatch):
    row_counts = []

    def count_and_calibrate(scores_df, labels_df):
        row_counts.append(scores_df.count())
        return language_thresholds(scores_df, labels_df)

    monkeypatch.setattr(
        "reelrank.llm.toxicity.language_thresholds", count_and_calibrate
    )
    classify_toxicity(
        create_documents_df(spark, ROWS),
        create_labels_df(spark, LABELS),
        sample=TrainingSampler(max_examples=100),
    )
    assert row_counts == [len(ROWS) - 100]
