"""Tests for the quality classifier: word vectors, network training and calibration, and held-out recall."""

import random

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm import queries
from storepulse.llm.network import Network
from storepulse.llm.quality_classifier import QualityClassifier
from storepulse.llm.random_indexing import train_word_vectors
from storepulse.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_rows, fetch_rows, make_df, collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_words_in_similar_contexts_get_similar_vectors_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    texts = ["the cat sleeps", "the dog sleeps", "we run fast"] * 20 + [
        " ".join(generate_words(rng, 500))
    ]
    docs = documents(spark, enumerate(texts))
    vectors = train_word_vectors(docs)
    cat, dog, run = vectors.pool(Texts.of(pa.array(["cat", "dog", "run"])))
    assert cat @ dog > 0.3 > cat @ run
    assert np.array_equal(vectors.table, train_word_vectors(docs.coalesce(1)).table)
    long_text_vector = vectors.pool(
        Texts.of(pa.array(["cat " * 9000 + "dog " * 3000]))
    )[0]
    assert long_text_vector[:64] == pytest.approx(
        (0.75 * cat + 0.25 * dog)[:64], abs=1e-3
    )


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.choice([-1, 1], (12_000, 2)) + rng.normal(0, 0.1, (12_000, 2))
    true_probs = np.where(features[:, 0] * features[:, 1] > 0, 0.85, 0.15)
    network = Network.fit(
        features[:10_000], (rng.random(10_000) < true_probs[:10_000]).astype(int)
    )
    assert (
        np.abs(network.probabilities(features[10_000:]) - true_probs[10_000:]).mean()
        < 0.03
    )


def test_ignores_invalid_labels_and_scores_edge_case_texts(spark, monkeypatch):
    rng = random.Random(2)
    fit = Network.fit
    train_sizes = []
    texts = [
        (" " if doc_id % 2 else " $$$ ").join(generate_words(rng, 50))
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(200)] * 2 + [
        (0, 1),
        (200, None),
        (None, 1),
        (201, 7),
        (999, 1),
    ]
    docs = documents(
        spark,
        [*enumerate(texts), (1, texts[1]), *((None, text) for text in EDGE_CASE_TEXTS)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            Network,
            "fit",
            lambda features, labels: train_sizes.append(len(labels))
            or fit(features, labels),
        )
        classifier = QualityClassifier.train(
            docs, make_df(spark, LABEL_SCHEMA, label_rows), max_examples=150
        )
    scored = collect_rows(classifier.score(docs))
    assert train_sizes == [150] and len(scored) == 301 + len(EDGE_CASE_TEXTS)
    assert all(
        predicted == doc_id % 2 for doc_id, _, predicted in scored if doc_id is not None
    )
    assert (
        all(0 <= score <= 1 for _, score, _ in scored)
        and sum(score == 0 for _, score, _ in scored) == 3
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    classifier = QualityClassifier.train(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert_rows(classifier.score(documents(spark, [(1, "text")])), [(1, 0.5, 0)])


def test_held_out_recall_meets_per_class_thresholds(spark, sample_dir):
    true_labels = dict(fetch_rows(sample_dir, "SELECT doc_id, quality FROM labels"))
    rows = collect_rows(
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    for label, min_recall in ((0, 0.8), (1, 0.95)):
        correct = [
            predicted == label
            for doc_id, predicted in rows
            if true_labels.get(doc_id) == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0
