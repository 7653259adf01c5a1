"""Weighted shingling, ProbMinHash signatures and exact probability Jaccard similarity.

The similarity is defined in Moulton and Jiang, "Maximally consistent sampling and the Jaccard
index of probability distributions" (2018). It equals the standard Jaccard index when no shingle
repeats within a text. The signatures follow Ertl, "ProbMinHash" (2020).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimtide.llm import arrays
from claimtide.llm.words import Words

# When few shingles remain active, each samples several arrivals per iteration.
_ARRIVALS_PER_ROUND = 1 << 13


class Shingles(NamedTuple):
    """Distinct shingle hashes for each text, in ascending order, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at index ``row``."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.hashes[row_slice], self.weights[row_slice]


def build_weighted_shingles(texts: pa.Array, size: int) -> Shingles:
    """Build shingles of ``size`` lowercased words; a shorter text yields a single shingle.

    A shingle that occurs ``n`` times has weight ``1 + ln(n)``. With raw counts, one frequently
    repeated line would dominate the weights and mask a duplicate page.
    """
    words = Words(pc.utf8_lower(texts))
    lengths = np.maximum(words.counts, size)
    starts = arrays.lengths_to_offsets(lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], words.counts)] = words.hashes
    hashes = arrays.hash_ngrams(padded, size)[
        arrays.concat_ranges(starts[:-1], lengths - size + 1)
    ]
    offsets = arrays.lengths_to_offsets(lengths - size + 1)
    for row_hashes in np.split(hashes, offsets[1:-1]):
        row_hashes.sort()
    run_starts, run_ends = arrays.find_run_bounds(
        arrays.offsets_to_row_indices(offsets), hashes
    )
    return Shingles(
        hashes[run_starts],
        1 + np.log(run_ends - run_starts),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute ProbMinHash signatures: a hash of the earliest-arriving shingle per text and slot.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each
    arrival is assigned to a random slot, so two texts match in a slot with probability equal to
    their probability Jaccard. Sampling stops for a shingle once its time exceeds every first
    arrival time for its text, so ``n`` shingles cost about ``n + n_slots * ln(n_slots)`` arrivals.
    """
    first_arrivals = np.full((len(shingles.offsets) - 1, n_slots), np.inf)
    selected_hashes = np.zeros(first_arrivals.shape, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    rows = arrays.offsets_to_row_indices(shingles.offsets)
    elapsed, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        draws = (
            np.arange(max(1, _ARRIVALS_PER_ROUND // len(hashes)), dtype=np.uint64)
            + n_drawn
            + 1
        )
        random_bits = arrays.mix64(hashes + draws[:, None] * arrays.GOLDEN_GAMMA)
        times = np.log(2.0**32 / ((random_bits >> 32).view(np.int64) + 0.5)) / rates
        times[0] += elapsed
        times = times.cumsum(axis=0) if len(draws) > 1 else times
        slot_idx = rows * n_slots + (
            (random_bits.view(np.int64) & 0xFFFFFFFF) * n_slots >> 32
        )
        np.minimum.at(first_arrivals.ravel(), slot_idx.ravel(), times.ravel())
        earliest_idx = np.flatnonzero(times == first_arrivals.take(slot_idx))
        selected_hashes.put(
            slot_idx.take(earliest_idx), hashes[earliest_idx % len(hashes)]
        )

        active = np.flatnonzero(times[-1] < first_arrivals.max(axis=1)[rows])
        hashes = hashes[active]
        rates = rates[active]
        rows = rows[active]
        elapsed = times[-1, active]
        n_drawn += len(draws)
    return arrays.mix64(selected_hashes ^ np.arange(n_slots, dtype=np.uint64))


def probability_jaccard(shingles: Shingles, row_a: int, row_b: int) -> float:
    """Return the sum of ``1 / sum_j max(a_j / a_i, b_j / b_i)`` over shared shingles ``i``.

    With the shared shingles sorted by ``a / b``, the maximum is the ``b`` term for those before
    ``i`` and the ``a`` term from ``i`` onwards, so cumulative sums give all the denominators.
    """
    (hashes_a, weights_a), (hashes_b, weights_b) = shingles.of(row_a), shingles.of(
        row_b
    )
    indices = np.searchsorted(hashes_b[:-1], hashes_a)
    is_shared = hashes_b[indices] == hashes_a
    a = weights_a[is_shared]
    b = weights_b[indices[is_shared]]
    order = np.argsort(a / b, kind="stable")
    a, b = a[order], b[order]
    a_suffix_sums = weights_a.sum() - a.cumsum() + a
    b_prefix_sums = weights_b.sum() - b.sum() + b.cumsum() - b
    return float(np.sum(1 / (a_suffix_sums / a + b_prefix_sums / b)))
