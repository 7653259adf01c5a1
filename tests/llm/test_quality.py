"""Tests for the quadratic discriminant quality classifier. Low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from claimtide.llm.quality import QualityModel, compute_text_statistics
from tests.llm.texts import CLASHING_COLUMNS, make_edge_case_rows, generate_words

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(number):
    words = generate_words(number, 30 + number % 200)
    low_quality = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:3] * 40),
    ]
    return (
        (low_quality[number % 3], 0)
        if number % 4 == 0
        else (" ".join(words).capitalize() + ".", 1)
    )


@pytest.fixture
def model(documents, frame):
    labels = [(i, example(i)[1]) for i in range(200)]
    labels += [labels[0], (1, None), (None, 1), (2, 7), (5_000, 0)]
    docs_df = documents([(i, example(i)[0]) for i in range(200)])
    return QualityModel.fit(docs_df, frame(labels, LABEL_SCHEMA))


def test_scores_match_reference_qda(model, documents):
    texts, labels = map(np.array, zip(*map(example, range(200)), strict=True))
    train_features = compute_text_statistics(pa.array(texts))
    # Add increasing amounts of noise to clean text to get intermediate scores between 0 and 1.
    noisy_texts = [
        " ".join(generate_words(1, 200)) + " |" * n_symbols
        for n_symbols in range(0, 120, 3)
    ]
    test_features = compute_text_statistics(pa.array(noisy_texts))

    priors = (np.bincount(labels) + [0.1, 0.9]) / 201
    class_covs = [
        np.cov(train_features[labels == label].T, bias=True) for label in (0, 1)
    ]
    densities = []
    for label in (0, 1):
        shrunk_cov = 0.8 * class_covs[label] + 0.2 * (
            priors[0] * class_covs[0] + priors[1] * class_covs[1]
        )
        covariance = 0.9 * shrunk_cov + np.diag(0.1 * train_features.var(axis=0) + 1e-6)
        deviations = test_features - train_features[labels == label].mean(axis=0)
        distances = np.sum(
            deviations * np.linalg.solve(covariance, deviations.T).T, axis=1
        )
        densities.append(
            priors[label] * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )
    scores = [
        row.score
        for row in sorted(model.score(documents(enumerate(noisy_texts))).collect())
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)
    assert any(0.01 < score < 0.99 for score in scores)


def test_filters_unseen_documents_by_quality_and_preserves_columns(model, documents):
    retained = model.keep_good(
        documents([(i, example(i)[0]) for i in range(200, 400)])
    ).collect()
    assert sorted(row.doc_id for row in retained) == [
        i for i in range(200, 400) if example(i)[1]
    ]
    assert {row[2:] for row in retained} == {CLASHING_COLUMNS}


def test_edge_case_scores_are_valid_probabilities(model, documents):
    scores = [
        row.score for row in model.score(documents(make_edge_case_rows())).collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert model.score(documents([])).count() == 0


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.9), ([(9_000, 0), (9_003, 0)], 0.3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    documents, frame, labels, share
):
    docs_df = documents(make_edge_case_rows())
    scores = (
        QualityModel.fit(docs_df, frame(labels, LABEL_SCHEMA)).score(docs_df).collect()
    )
    assert [row.score for row in scores] == pytest.approx([share] * len(scores))
