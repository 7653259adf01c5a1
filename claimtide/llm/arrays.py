"""NumPy and Arrow helpers for vectorized processing of text batches.

A ragged array is a flat array with *offsets*: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``size`` hashes, in O(log size) passes."""
    if size == 1:
        return hashes
    half = size // 2
    half_hashes = hash_ngrams(hashes, half)
    ngram_hashes = half_hashes[:-half] * np.uint64(
        pow(int(GOLDEN_GAMMA), half, 1 << 64)
    )
    ngram_hashes += half_hashes[half:]
    return (
        ngram_hashes[:-1] * GOLDEN_GAMMA + hashes[size - 1 :]
        if size % 2
        else ngram_hashes
    )


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the high 32 bits.

    Selection depends only on the window's hashes, so identical text spans pick the same position.
    """
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & _LOW_32_MASK).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of consecutive elements with equal ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each row. The result is sorted by row and start."""
    row_prefix = row_indices.astype(np.int64) << 32
    packed_starts = np.sort(row_prefix + starts)
    packed_ends = np.sort(row_prefix + ends)
    is_gap = np.ones(len(packed_starts) + 1, bool)
    is_gap[1:-1] = packed_starts[1:] > packed_ends[:-1]
    packed_starts = packed_starts[is_gap[:-1]]
    packed_ends = packed_ends[is_gap[1:]]
    return packed_starts >> 32, packed_starts & 0xFFFFFFFF, packed_ends & 0xFFFFFFFF


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Flatten an Arrow string or binary array into its bytes and row offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def remove_byte_ranges(
    data: bytes, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the rows of ``data``. Ranges must be ascending and not span rows."""
    view = memoryview(data)
    retained_ranges = zip(
        [0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True
    )
    offset_shifts = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(
        b"".join(view[start:end] for start, end in retained_ranges),
        offsets - offset_shifts,
    )


def flatten_list(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten an Arrow list array into its values and row offsets, treating null rows as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and row offsets. Inverse of ``flatten_list``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array. Inverse of ``lists_to_matrix``."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """View the eight bytes at each offset from 0 to ``len(data)`` as a zero-padded uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
