"""Score document quality with regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over twelve language-independent text features.
Following Friedman, "Regularized discriminant analysis" (1989), each class covariance is shrunk
towards the pooled covariance and towards a diagonal matrix. This keeps it invertible and stops
a good text with one outlying feature from falling outside the low-variance good class.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm import arrays
from claimtide.llm.corpus import sample_labelled_documents, text_or_empty
from claimtide.llm.tasks import BATCH_BYTES, split_batch, prepare_workers, sum_arrays
from claimtide.llm.words import Words

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "short_words",
    "words_without_letter_first",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
)

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
    "\n",
)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
# Additive smoothing: treat every text as having this many extra plain words of this byte
# length, so that very short texts do not produce extreme ratios.
_PRIOR_WORDS, _PRIOR_WORD_BYTES = 30, 5
# Pseudocounts for the poor and good classes: without training data, a text is presumed good.
_PRIOR_EXAMPLES = np.array([0.1, 0.9])
_MIN_VARIANCE = 1e-6


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text: log sizes and arcsine square roots of ratios."""
    words = Words(texts)
    lengths = words.ends - words.starts
    data = np.frombuffer(words.data, np.uint8)
    n_words = words.counts + _PRIOR_WORDS
    n_bytes = arrays.row_sums(lengths, words.offsets) + _PRIOR_WORDS * _PRIOR_WORD_BYTES

    def count_bytes(chars: str) -> np.ndarray:
        is_member = words.data.translate(
            bytes(chr(byte) in chars for byte in range(256))
        )
        return arrays.row_sums(np.frombuffer(is_member, np.uint8), words.byte_offsets)

    trigrams = arrays.hash_ngrams(words.hashes, 3)[words.window_starts(3)]
    word_counts = [
        arrays.row_sums(lengths <= 3, words.offsets) + _PRIOR_WORDS / 3,
        arrays.row_sums(~_IS_LETTER[data[words.starts]], words.offsets),
        *_count_repetitions(words.hashes, words.counts),
        _count_repetitions(trigrams, np.maximum(words.counts - 2, 0))[1],
    ]
    ratios = [count_bytes(chars) / n_bytes for chars in _BYTE_CLASSES]
    ratios += [count / n_words for count in word_counts]
    log_sizes = np.log([n_words, n_bytes / n_words])
    return np.vstack([log_sizes, np.arcsin(np.sqrt(np.minimum(ratios, 1)))]).T


def _count_repetitions(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest hash frequency and the number of duplicate hashes for each text."""
    rows = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(counts))
    run_starts, run_ends = arrays.find_run_bounds(
        np.sort(rows << 40 | (hashes >> 24).view(np.int64))
    )
    max_frequencies = np.zeros_like(counts)
    np.maximum.at(max_frequencies, rows[run_starts], run_ends - run_starts)
    return max_frequencies, counts - np.bincount(
        rows[run_starts], minlength=len(counts)
    )


@dataclass(frozen=True)
class _Gaussian:
    """Gaussian class density, with its inverse Cholesky factor precomputed as ``whitening``."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> _Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor).T,
            np.log(prior) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening).sum(
            axis=1
        )
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for poor (label 0) and good (label 1) documents, weighted by their priors."""

    poor: _Gaussian
    good: _Gaussian

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        pooling: float = 0.2,
        shrinkage: float = 0.1,
    ) -> QualityModel:
        """Fit on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``quality``).

        ``pooling`` is the weight of the pooled covariance in each class covariance; ``shrinkage``
        is the weight of the diagonal matrix of overall variances. Labels are deduplicated, and
        values other than 0 and 1 are ignored. If either class has no examples, every score is the
        smoothed fraction of good examples, which is 0.9 when there are no examples at all.
        """
        valid_labels = labels.select("doc_id", "quality").where(
            F.col("quality").isin(0, 1)
        )
        texts = documents.select("doc_id", text_or_empty())
        examples = sample_labelled_documents(texts, valid_labels, max_examples)
        shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)
        moments = sum_arrays(
            examples.select("label.quality", "document.text"), _compute_moments, shape
        )

        counts = moments[:, 0, 0]
        priors = (counts + _PRIOR_EXAMPLES) / (counts + _PRIOR_EXAMPLES).sum()
        overall_stats = _mean_and_covariance(moments.sum(axis=0))
        class_stats = [
            _mean_and_covariance(m) if counts.all() else overall_stats for m in moments
        ]
        pooled_cov = np.average(
            [covariance for _, covariance in class_stats], axis=0, weights=priors
        )
        diagonal = np.diag(shrinkage * overall_stats[1].diagonal() + _MIN_VARIANCE)
        densities = []
        for (mean, class_cov), prior in zip(class_stats, priors, strict=True):
            covariance = (1 - shrinkage) * (
                (1 - pooling) * class_cov + pooling * pooled_cov
            ) + diagonal
            densities.append(_Gaussian.of(mean, covariance, prior))
        return cls(*densities)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (the probability of label 1) per row, without a shuffle.

        The score depends only on the text. Null and empty texts score like very short ones.
        """
        return documents.select("doc_id", self._score_of(documents).alias("score"))

    def keep_good(self, documents: DataFrame, min_score: float = 0.7) -> DataFrame:
        """Filter ``documents`` to rows that score at least ``min_score``."""
        return documents.where(self._score_of(documents) >= min_score)

    def _score_of(self, documents: DataFrame) -> Column:
        def quality_score(texts: pa.Array) -> pa.Array:
            batches = split_batch(pa.record_batch([texts], ["text"]), BATCH_BYTES)
            features = np.vstack(
                [compute_text_statistics(batch["text"]) for batch in batches]
            )
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        prepare_workers(documents.sparkSession)
        return F.arrow_udf(quality_score, "double")(text_or_empty())


def _compute_moments(examples: pa.RecordBatch) -> np.ndarray:
    """Compute the per-class Gram matrix of the features, with a leading column of ones."""
    features = np.column_stack(
        [np.ones(len(examples)), compute_text_statistics(examples["text"])]
    )
    labels = examples["quality"].to_numpy()
    return np.array(
        [features[labels == label].T @ features[labels == label] for label in (0, 1)]
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
