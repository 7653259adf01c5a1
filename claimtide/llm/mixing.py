"""Resample a corpus to target domain weights when documents can belong to several domains.

A classifier trained on a labelled table gives each document ``i`` a posterior ``p_ik`` for every
domain ``k``. Sampled at rate ``r_i``, a document of ``t_i`` tokens is expected to contribute
``r_i * t_i * p_ik`` tokens to domain ``k``. The rates are bounded by 0 and a maximum rate, and are
fitted by least squares to bring the domain totals as close as possible to their targets.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm import arrays
from claimtide.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    checkpoint,
    select_with_key,
    to_keyed_rows,
    repeat_rows,
    text_or_empty,
)
from claimtide.llm.encoder import encoder_for, broadcast_tokenizer
from claimtide.llm.tasks import Columns, map_batches, sum_arrays

# Bounds the size of the broadcast model, which stores one value per domain and token.
MAX_DOMAINS = 256
_SMOOTHING = 0.1
# A domain below this fraction of its target share may consist entirely of misclassified texts.
_MIN_PRESENCE = 0.01


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over token ids, so tokenizing once yields posteriors and lengths."""

    domains: tuple[str, ...]
    log_likelihoods: Broadcast[np.ndarray]
    tokenizer: Broadcast[str]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, tokenizer_path: str | Path
    ) -> DomainClassifier:
        """Fit on the token counts of ``labelled_df`` (``text``, ``domain``), skipping null domains.

        A domain is any label that can be inferred from text, such as language, topic or source type.
        """
        examples = labelled_df.select(
            F.col("domain").cast("string"), text_or_empty()
        ).dropna()
        domain_rows = (
            examples.select("domain").distinct().limit(MAX_DOMAINS + 1).collect()
        )
        if len(domain_rows) > MAX_DOMAINS:
            raise ValueError(f"the labelled table has more than {MAX_DOMAINS} domains")
        domains = tuple(sorted(row.domain for row in domain_rows))
        definition = broadcast_tokenizer(labelled_df.sparkSession, tokenizer_path)
        shape = len(domains), encoder_for(definition.value).vocabulary_size

        def count_tokens(batch: pa.RecordBatch) -> np.ndarray:
            token_ids, offsets = encoder_for(definition.value).encode(batch["text"])
            labels = np.array(
                [domains.index(name) for name in batch["domain"].to_pylist()]
            )
            flat_indices = np.repeat(labels * shape[1], np.diff(offsets)) + token_ids
            return np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(
                shape
            )

        counts = sum_arrays(examples, count_tokens, shape) + _SMOOTHING
        log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        model = labelled_df.sparkSession.sparkContext.broadcast(log_likelihoods)
        return cls(domains, model, definition)

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return ``KEY``, ``doc_id``, ``n_tokens`` and the domain ``posteriors`` for each row.

        Tokens are highly correlated, so the log-likelihood of ``n`` tokens is divided by
        ``sqrt(n)``. This lets a mixed-domain text retain probability mass in each of its domains.
        """

        def predict(batch: pa.RecordBatch) -> Columns:
            token_ids, offsets = encoder_for(self.tokenizer.value).encode(batch["text"])
            token_ids, lengths = token_ids.astype(np.intp), np.diff(offsets)
            scores = [
                arrays.row_sums(log_probs[token_ids], offsets)
                for log_probs in self.log_likelihoods.value
            ]
            logits = np.reshape(scores, (-1, len(batch))) / np.sqrt(
                np.maximum(lengths, 1)
            )
            posteriors = np.exp(logits - np.logaddexp.reduce(logits, axis=0))
            return (
                *batch.drop_columns("text").columns,
                lengths,
                arrays.matrix_to_lists(posteriors.T),
            )

        schema = (
            f"{KEY_SCHEMA}, doc_id bigint, n_tokens bigint, posteriors array<double>"
        )
        return map_batches(
            select_with_key(documents, "doc_id", text_or_empty()), predict, schema
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain mixture and solver settings.

    ``weights`` are the relative token shares per domain; unlisted domains have weight zero. The
    weight of an absent or negligible domain is redistributed to the others. ``max_rate`` caps how
    many times a document may be repeated. ``total_tokens`` defaults to the corpus size, limited
    to what the weighted domains can supply, and is reduced by up to half if ``max_rate`` would
    otherwise make the weights infeasible. A domain that is still too small contributes what it
    can and falls short of its target. Fitting stops when every domain's error is within
    ``tolerance`` as a fraction of all tokens, when progress stalls, or after ``max_steps``.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    total_tokens: float | None = None
    seed: int = 0
    tolerance: float = 1e-4
    max_steps: int = 100

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 0 or self.max_rate <= 0:
            raise ValueError(
                "weights must not be negative, and max_rate must be positive"
            )


def compute_mixing_rates(
    documents: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies`` per row.

    ``copies`` is the rate stochastically rounded using a document hash, so sampling is
    reproducible. Duplicate rows are counted separately and get the same number of copies. Null
    and empty texts have no tokens and uniform posteriors. If no text has a weighted domain as
    its most likely one, every rate is 1.
    """
    domains = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    posteriors = F.map_from_arrays(domains, "posteriors").alias("posteriors")
    sampled = _sample_copy_counts(documents, classifier, config)
    return sampled.select("doc_id", "n_tokens", posteriors, "rate", "copies")


def resample_documents(
    documents: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Repeat each row of ``documents`` by its ``copies`` count from ``compute_mixing_rates``."""
    sampled = _sample_copy_counts(documents, classifier, config).where(
        F.col("copies") > 0
    )
    copy_counts = checkpoint(
        sampled.groupBy(KEY).agg(F.max("copies").alias("copies")), "copies"
    )
    return repeat_rows(
        to_keyed_rows(documents).join(copy_counts, KEY), F.col("copies")
    ).select("row.*")


@dataclass(frozen=True)
class _DescentSteps:
    """Step history of an accelerated projected gradient descent, used to recompute any rate.

    Each step updates a rate by the dot product of the document's posteriors and a shared vector.
    Tasks replay this small history, which avoids rewriting a table of rates between steps.
    """

    first_rate: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = previous = np.full(len(posteriors), min(self.first_rate, self.max_rate))
        for momentum, direction in self.steps:
            unclipped = rates + momentum * (rates - previous) + posteriors @ direction
            rates, previous = np.clip(unclipped, 0, self.max_rate), rates
        return rates

    def expected_tokens(self, memberships: DataFrame, num_domains: int) -> np.ndarray:
        def sum_batch_tokens(batch: pa.RecordBatch) -> np.ndarray:
            posteriors = arrays.lists_to_matrix(batch["posteriors"])
            return (self.rates(posteriors) * batch["n_tokens"].to_numpy()) @ posteriors

        return sum_arrays(
            memberships.select("n_tokens", "posteriors"),
            sum_batch_tokens,
            (num_domains,),
        )


def _count_domain_tokens(memberships: DataFrame, num_domains: int) -> np.ndarray:
    """Count tokens per domain, both weighted by posterior and assigned by most likely domain."""

    def sum_batch_tokens(batch: pa.RecordBatch) -> np.ndarray:
        posteriors = arrays.lists_to_matrix(batch["posteriors"])
        token_counts = batch["n_tokens"].to_numpy()
        is_top_domain = posteriors == posteriors.max(axis=1, keepdims=True, initial=0)
        return np.array([token_counts @ posteriors, token_counts @ is_top_domain])

    return sum_arrays(
        memberships.select("n_tokens", "posteriors"), sum_batch_tokens, (2, num_domains)
    )


def _compute_token_targets(
    available: np.ndarray,
    assigned: np.ndarray,
    weights: np.ndarray,
    config: MixtureConfig,
) -> np.ndarray:
    """Compute each domain's token target. Thresholds are relative, so they scale with the corpus."""
    is_absent = assigned < _MIN_PRESENCE * weights * assigned[weights > 0].sum()
    shares = weights * ~is_absent / weights[~is_absent].sum()
    corpus_tokens = available[~is_absent].sum()
    max_tokens = config.max_rate * available
    if config.total_tokens:
        targets = config.total_tokens * shares
    else:
        budget = min(corpus_tokens, max_tokens[shares > 0].sum())
        feasible_totals = max_tokens[shares > 0] / shares[shares > 0]
        # Once its feasible total is below half the budget, a scarcer domain reduces the total less.
        total = min(budget, np.maximum(feasible_totals, budget - feasible_totals).min())
        targets = np.minimum(total * shares, max_tokens)
    # An absent domain keeps its few texts; its posterior mass in other texts is sampled with them.
    retained_tokens = np.minimum(assigned, available) * min(1, config.max_rate)
    absent_targets = np.maximum(
        np.minimum(retained_tokens, targets.sum() * weights),
        available * targets.sum() / corpus_tokens,
    )
    return np.where(is_absent, absent_targets, targets)


def _fit_rates(
    memberships: DataFrame, domains: tuple[str, ...], config: MixtureConfig
) -> _DescentSteps:
    """Fit sampling rates that minimise the sum of ``(expected_k - target_k)**2 / available_k``.

    With documents weighted by token count, the objective has curvature at most 1, so a step size
    of 1 needs no line search. Each step takes one pass over ``memberships``.
    """
    available, assigned = _count_domain_tokens(memberships, len(domains))
    weights = np.array([config.weights.get(name, 0.0) for name in domains])
    if not weights[assigned > 0].any():
        return _DescentSteps(1.0, 1.0)
    targets = _compute_token_targets(
        available, assigned, weights / weights.sum(), config
    )
    total = targets.sum()
    abs_tolerance = total * config.tolerance

    descent = _DescentSteps(
        min(total / available.sum(), config.max_rate), config.max_rate
    )
    expected = previous = descent.first_rate * available
    steps_since_restart = 0
    while (
        len(descent.steps) < config.max_steps
        and np.abs(targets - expected).max() > abs_tolerance
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        residual = targets - expected - momentum * (expected - previous)
        step = momentum, residual / np.maximum(available, 1)
        descent = replace(descent, steps=(*descent.steps, step))
        expected, previous = (
            descent.expected_tokens(memberships, len(domains)),
            expected,
        )
        if np.abs(expected - previous).max() < abs_tolerance / 100:
            break
        # Restart the momentum when the totals overshoot their targets.
        steps_since_restart = (
            steps_since_restart + 1
            if (targets - expected) @ (expected - previous) > 0
            else 0
        )
    return descent


def _sample_copy_counts(
    documents: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    memberships = checkpoint(classifier.memberships(documents), "memberships")
    descent = _fit_rates(memberships, classifier.domains, config)

    def append_rates(batch: pa.RecordBatch) -> Columns:
        return *batch.columns, descent.rates(
            arrays.lists_to_matrix(batch["posteriors"])
        )

    with_rates = map_batches(
        memberships, append_rates, f"{memberships.schema.toDDL()}, rate double"
    )
    uniform = F.shiftrightunsigned(F.xxhash64(*KEY, F.lit(config.seed)), 32) / 2.0**32
    return with_rates.withColumn("copies", F.floor(F.col("rate") + uniform))
