"""Split a batch of texts into words, represented as byte offsets and hashes."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from claimtide.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WHITESPACE_BYTES = b" \t\n\v\f\r"

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, defined as maximal runs of bytes not in ``separators``.

    ``starts`` and ``ends`` are the words' byte offsets in ``data``. Text ``i`` starts at byte
    ``byte_offsets[i]`` and at word ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> None:
        self.data, self.byte_offsets = flatten_bytes(texts)
        lookup_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(lookup_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over the full word in 8-byte chunks."""
        view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = view[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(extra_chunks)[:-1])
        )
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of every ``size``-word window within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1
