"""Tests for data mixing based on soft domain assignments."""

import random
from collections import Counter

import numpy as np
import pytest

from claimtide.llm.encoder import get_tokenizer_path
from claimtide.llm.mixing import (
    DomainClassifier,
    MixtureConfig,
    resample_documents,
    compute_mixing_rates,
)
from claimtide.runtime import small_frame
from tests.llm.texts import CLASHING_COLUMNS, make_edge_case_rows

TERMS = {
    "code": "return import class while lambda the".split(),
    "law": "court appeal statute party clause the".split(),
    "news": "minister today reported city weather the".split(),
}
LABELLED_SCHEMA = "text string, domain string"


def text_of(seed, *domains):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(TERMS[rng.choice(domains)]) for _ in range(5 + seed % 60)
    )


DOMAIN_MIXES = [("news",)] * 6 + [("law",), ("code",), ("code", "law"), ("law", "news")]
ROWS = [(i, text_of(i, *DOMAIN_MIXES[i % 10])) for i in range(1_500)]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(text_of(seed, domain), domain) for seed in range(30) for domain in TERMS]
    labelled_df = small_frame(
        spark, [*rows, (None, "law"), ("the", None)], LABELLED_SCHEMA
    )
    return DomainClassifier.fit(
        labelled_df.coalesce(2), get_tokenizer_path("byte_bpe_50k.json")
    )


def token_totals_by_domain(rates, column="rate"):
    return {
        d: sum(row[column] * row.n_tokens * row.posteriors[d] for row in rates)
        for d in TERMS
    }


def test_expected_and_sampled_token_counts_match_targets(documents, classifier):
    mixture = MixtureConfig({"code": 3, "law": 3, "news": 4, "poetry": 5})
    rates = sorted(compute_mixing_rates(documents(ROWS), classifier, mixture).collect())
    total_tokens = sum(row.n_tokens for row in rates)
    targets = {
        "code": 0.3 * total_tokens,
        "law": 0.3 * total_tokens,
        "news": 0.4 * total_tokens,
    }
    assert token_totals_by_domain(rates) == pytest.approx(targets, rel=1e-3)
    assert token_totals_by_domain(rates, "copies") == pytest.approx(targets, rel=0.08)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rates)
    assert all(row.posteriors["code"] > 0.9 for row in rates[7::10])
    assert sum(0.05 < row.posteriors["code"] < 0.95 for row in rates[8::10]) > 20


def test_rates_minimize_loss_within_bounds_for_infeasible_target(documents, classifier):
    mixture = MixtureConfig({"code": 1}, max_rate=2, total_tokens=50_000, max_steps=12)
    rates = compute_mixing_rates(documents(ROWS), classifier, mixture).collect()
    tokens = np.array([row.n_tokens for row in rates])
    posteriors = np.array(
        [[row.posteriors[domain] for domain in TERMS] for row in rates]
    )
    available = tokens @ posteriors
    targets = np.array([50_000, 0, 0])

    def loss(candidate_rates):
        return np.sum(
            ((candidate_rates * tokens) @ posteriors - targets) ** 2 / available
        )

    # Compute an independent reference optimum by exact coordinate descent, one document at a time.
    optimal_rates = np.zeros(len(rates))
    for i in np.tile(np.arange(len(rates)), 10):
        gradient = ((optimal_rates * tokens) @ posteriors - targets) @ (
            posteriors[i] / available
        )
        curvature = tokens[i] * np.sum(posteriors[i] ** 2 / available)
        optimal_rates[i] = np.clip(optimal_rates[i] - gradient / curvature, 0, 2)
    actual_rates = np.array([row.rate for row in rates])
    assert (actual_rates.min(), actual_rates.max()) == (0, 2)
    assert loss(actual_rates) == pytest.approx(loss(optimal_rates), rel=1e-4)


@pytest.mark.parametrize("code_texts", [0, 1, 10])
def test_missing_or_rare_domain_does_not_shrink_other_domains(
    documents, classifier, code_texts
):
    rows = [(i, text_of(i, "law" if i % 10 < 3 else "news")) for i in range(1_500)]
    rows += [(-i, text_of(40 + i, "code")) for i in range(1, code_texts + 1)]
    mixture = MixtureConfig({"code": 1, "law": 1, "news": 1}, max_rate=1)
    rates = compute_mixing_rates(
        documents([*rows, (1_500, "the " * 9)]), classifier, mixture
    ).collect()
    law_tokens = sum(row.n_tokens * row.posteriors["law"] for row in rates)
    totals = token_totals_by_domain(rates)
    assert [totals["law"], totals["news"]] == pytest.approx(
        [law_tokens, law_tokens], rel=0.01
    )
    assert [row.copies for row in rates if row.doc_id < 0] == [1] * code_texts


def test_single_domain_corpus_is_not_downsampled(documents, classifier):
    rows = [(i, "minister the") for i in range(3_000)]
    mixture = MixtureConfig({"code": 1, "law": 1, "news": 1}, max_rate=1)
    assert resample_documents(documents(rows), classifier, mixture).count() == len(rows)


def test_resampling_matches_copy_counts_and_preserves_columns(
    documents, classifier, shuffled_joins
):
    docs_df = documents(ROWS[:200] + make_edge_case_rows())
    mixture = MixtureConfig({"code": 1, "law": 1, "news": 1})
    copy_counts = Counter()
    for row in compute_mixing_rates(docs_df, classifier, mixture).collect():
        copy_counts[row.doc_id] += row.copies
    resampled = resample_documents(docs_df, classifier, mixture).collect()
    assert (
        Counter(row.doc_id for row in resampled) == copy_counts
        and max(copy_counts.values()) > 1
    )
    assert {row[2:] for row in resampled} == {CLASHING_COLUMNS}


def test_mixing_is_noop_without_labels_or_documents(documents, frame, classifier):
    untrained = DomainClassifier.fit(
        frame([], LABELLED_SCHEMA), get_tokenizer_path("byte_bpe_50k.json")
    )
    rates = compute_mixing_rates(
        documents(make_edge_case_rows()), untrained, MixtureConfig({"law": 1})
    ).collect()
    assert [(row.rate, row.copies) for row in rates] == [(1.0, 1)] * len(
        make_edge_case_rows()
    )
    assert (
        resample_documents(documents([]), classifier, MixtureConfig({"law": 1})).count()
        == 0
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"law": -1})
