"""Suffix arrays by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

Based on Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009). A suffix
is *S-type* if it is smaller than the next suffix and *L-type* if it is larger. An *LMS* (leftmost
S-type) suffix is an S-type suffix that follows an L-type suffix.
"""

from __future__ import annotations

import numpy as np

from claimtide.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_run_bounds,
)

# One vectorized step costs about as much as placing this many suffixes sequentially.
_SUFFIXES_PER_WAVE = 300


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of the suffixes of ``data`` in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: bytes, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the previous one in ``order``.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at
    the previous position. Only the irreducible values are computed by comparing bytes, and their
    sum is known to be O(n log n).
    """
    size = len(data)
    text = np.frombuffer(data, np.uint8)
    previous = np.empty(size, np.int64)
    previous[order] = np.r_[size, order][:-1]
    is_reducible = (
        (previous > 0) & (previous < size) & (np.roll(text, 1) == text[previous - 1])
    )
    is_reducible[:1] = False
    irreducible = np.flatnonzero(~is_reducible)
    ends = np.zeros(size, np.int64)
    ends[irreducible] = irreducible + _compute_lcp_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    sorter = _InducedSorter(symbols)
    is_lms = np.r_[False, sorter.is_smaller[1:] > sorter.is_smaller[:-1]]
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from unsorted LMS positions sorts the LMS substrings between them.
    partial_order = sorter.induce(lms_positions)
    substring_order = (np.cumsum(is_lms) - 1)[partial_order[is_lms[partial_order]]]
    ranks = _rank_lms_substrings(symbols, lms_positions, substring_order)
    suffix_order = (
        substring_order if ranks.max() == len(ranks) - 1 else _sort_suffixes(ranks)
    )
    return sorter.induce(lms_positions[suffix_order])


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    is_new = np.r_[True, lengths[1:] != lengths[:-1]]
    candidates = np.flatnonzero(~is_new)
    current = concat_ranges(starts[candidates], lengths[candidates])
    previous = current + np.repeat(
        starts[candidates - 1] - starts[candidates], lengths[candidates]
    )
    is_new[candidates] = (
        row_sums(
            symbols[current] != symbols[previous],
            lengths_to_offsets(lengths[candidates]),
        )
        > 0
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


class _InducedSorter:
    """Classifies suffixes as S-type or L-type and induces their order from the LMS suffixes."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.buckets = lengths_to_offsets(np.bincount(symbols))
        run_starts, run_ends = find_run_bounds(symbols)
        run_symbols = symbols[run_starts]
        self.is_smaller = np.repeat(
            np.r_[run_symbols[:-1] < run_symbols[1:], True], run_ends - run_starts
        )
        # The preceding symbol if its suffix is L-type (larger) or S-type (smaller), else -1.
        self.larger_before = np.roll(np.where(self.is_smaller, -1, symbols), 1)
        self.smaller_before = np.roll(np.where(self.is_smaller, symbols, -1), 1)
        self.smaller_before[0] = -1

        longest_runs = np.zeros(len(self.buckets), np.int64)
        np.maximum.at(longest_runs, run_symbols, run_ends - run_starts)
        use_vectorized = longest_runs.sum() * _SUFFIXES_PER_WAVE < len(symbols)
        self.sweep = _induce_vectorized if use_vectorized else _induce_sequential

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Place the LMS ``seeds`` at their bucket tails, then induce L-type and S-type suffixes."""
        size = len(self.symbols)
        max_symbol = len(self.buckets) - 2
        seeds = seeds[np.argsort(self.symbols[seeds], kind="stable")]
        counts = np.bincount(self.symbols[seeds], minlength=max_symbol + 1)
        # Empty slots hold position 0, which has no preceding suffix and so induces nothing.
        order = np.zeros(size, np.int32)
        order[concat_ranges(self.buckets[1:] - counts, counts)] = seeds
        self.sweep(order, self.larger_before, self.buckets)
        # Run the backward scan as a forward scan over the reversed array and alphabet.
        reversed_symbols = np.where(
            self.smaller_before < 0, -1, max_symbol - self.smaller_before
        )
        order = order[::-1].copy()
        self.sweep(order, reversed_symbols, size - self.buckets[::-1])
        return order[::-1]


def _induce_sequential(
    order: np.ndarray, bucket_before: np.ndarray, buckets: np.ndarray
) -> None:
    """Scan ``order`` forward, appending each entry's preceding suffix to its bucket, if any."""
    slots = memoryview(order)
    target_buckets = memoryview(bucket_before)
    heads = buckets.tolist()
    for position in slots:
        bucket = target_buckets[position]
        if bucket >= 0:
            head = heads[bucket]
            slots[head] = position - 1
            heads[bucket] = head + 1


def _induce_vectorized(
    order: np.ndarray, bucket_before: np.ndarray, buckets: np.ndarray
) -> None:
    """Run the ``_induce_sequential`` scan, batching the suffixes already placed in each bucket."""
    heads = buckets[:-1].copy()
    for bucket in np.flatnonzero(np.diff(buckets)):
        cursor = buckets[bucket]
        bucket_end = buckets[bucket + 1]
        while cursor < bucket_end:
            end = heads[bucket] if heads[bucket] > cursor else bucket_end
            positions = order[cursor:end]
            target_buckets = bucket_before[positions]
            counts = np.bincount(target_buckets + 1, minlength=len(heads) + 1)
            sorted_positions = positions[
                np.argsort(target_buckets, kind="stable")[counts[0] :]
            ]
            order[concat_ranges(heads, counts[1:])] = sorted_positions - 1
            heads += counts[1:]
            cursor = end


def _compute_lcp_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of positions, comparing in doubling strides."""
    size, view = len(data), sliding_uint64_view(data)
    max_lengths = size - np.maximum(left, right)
    lengths, active, stride = np.zeros_like(left), np.arange(len(left)), 16
    while len(active):
        offsets = lengths[active, None] + np.arange(0, stride, 8)
        a, b = (
            view[np.minimum(starts[active, None] + offsets, size)]
            for starts in (left, right)
        )
        mismatches = a.view(np.uint8) != b.view(np.uint8)
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(first_mismatch)), first_mismatch]
        lengths[active] += np.where(has_mismatch, first_mismatch, stride)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
        stride *= 2
    return np.minimum(lengths, max_lengths)
