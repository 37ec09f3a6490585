"""Tests the quality classifier's exact ridge solution and its held-out accuracy and calibration."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from codeledger.frames import local_frame
from codeledger.llm.quality import (
    RIDGE_PENALTY,
    fit_quality_model,
    isotonic_regression,
    filter_by_quality,
    compute_text_statistics,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.compare import assert_rows

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = (
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:2] * len(words)),
    lambda words: "### ".join(words),
)


def example(n: int) -> tuple[int, str, int]:
    text = generate_text(n, 30 + n * 13 % 300)
    return (n, text, 1) if n % 3 else (n, TEXT_CORRUPTIONS[n % 4](text.split()), 0)


def make_labels_df(spark, rows):
    return local_frame(spark, rows, {"doc_id": "bigint", "quality": "int"})


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = Random(0)
    return [
        (n, text, label ^ (rng.random() < 0.1))
        for n, text, label in map(example, range(900))
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    labels = [(n, label) for n, _, label in training]
    edge_case_labels = [*labels[:50], (None, 1), (3, None), (77_777, 0)]
    docs = documents(
        spark, [*(row[:2] for row in training), *edge_case_rows()]
    ).repartition(5)
    return fit_quality_model(docs, make_labels_df(spark, labels + edge_case_labels))


def test_distributed_fit_matches_local_ridge_regression(model, training):
    features = model.features.of(
        compute_text_statistics(pa.array([text for _, text, _ in training]))
    )
    targets = np.array([label for _, _, label in training])
    gram = features.T @ features + RIDGE_PENALTY * np.eye(features.shape[1])
    assert np.allclose(
        model.weights, np.linalg.solve(gram, features.T @ (targets - targets.mean()))
    )


def test_model_is_unchanged_without_broadcast_join(
    spark, model, training, no_broadcast
):
    docs = documents(spark, [row[:2] for row in training])
    labels_df = make_labels_df(spark, [(n, label) for n, _, label in training])
    assert np.allclose(fit_quality_model(docs, labels_df).weights, model.weights)


def test_features_approximate_gaussian_kernel(model):
    features = model.features
    points = np.random.default_rng(1).normal(size=(40, len(features.mean)))
    mapped = features.of(points * features.deviation + features.mean)
    kernel = np.exp(-np.square(points[:, None] - points).mean(axis=2) / 2)
    assert np.abs(mapped @ mapped.T - kernel).mean() < 0.06


def test_model_is_accurate_and_calibrated_on_unseen_texts(spark, model):
    docs = documents(spark, [example(n)[:2] for n in range(1_000, 1_300)])
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    assert (
        np.mean([(score >= 0.5) == (n % 3 > 0) for n, score in scores.items()]) >= 0.98
    )
    assert np.mean([score for n, score in scores.items() if n % 3]) == pytest.approx(
        0.9, abs=0.05
    )
    accepted = [row for row in docs.collect() if scores[row.doc_id] >= 0.5]
    assert_rows(filter_by_quality(docs, model), accepted)


def test_edge_case_scores_are_valid_probabilities(spark, model):
    scores = (
        documents(spark, edge_case_rows()).select("text", model.score("text")).collect()
    )
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == pytest.approx(dict(scores)[""])


def test_isotonic_regression_matches_min_max_formula():
    values, weights = np.random.default_rng(2).random((2, 25))

    def mean(first: int, last: int) -> float:
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    expected = [
        max(min(mean(a, b) for b in range(n, 25)) for a in range(n + 1))
        for n in range(25)
    ]
    assert np.allclose(isotonic_regression(values, weights), expected)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 1), ([(1, 0)], 0)]
)
def test_falls_back_to_label_mean_with_too_few_labels(spark, labels, score):
    docs = documents(spark, [(1, "some words"), (2, None)])
    fitted_model = fit_quality_model(docs, make_labels_df(spark, labels))
    assert_rows(docs.select(fitted_model.score("text")), [(score,)] * 2)
    assert filter_by_quality(documents(spark, []), fitted_model).collect() == []
