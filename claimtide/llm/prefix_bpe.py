"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Dropping the last token from a string's encoding yields the encoding of the remaining prefix,
so only each prefix's last token is needed: ``count[i] = count[i - len(last[i])] + 1``.
Counts are not monotonic, since appending a character can merge several tokens into one.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from claimtide.llm import arrays
from claimtide.llm.encoder import BYTE_ALPHABET

# Supported pre-tokenization: contractions, letters, single digits and other symbols.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_UNSEEN, _BLANK, _LETTER, _DIGIT, _SIGN = range(5)
_NUM_CODE_POINTS = 0x110000
# Per-worker cache limits: number of pieces (never evicted), bytes per piece, and token pairs.
_CACHED_PIECES = 300_000
_CACHED_PIECE_BYTES = 32
_CACHED_PAIRS = 200_000


@lru_cache(maxsize=1)
def counter_for(definition: str) -> PrefixCounter:
    """Return the per-process counter, so that its caches are reused across tasks."""
    return PrefixCounter(definition)


class _MergeRules:
    """Merge rules of a byte-level BPE model with separate end-of-word tokens."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner_bytes = [vocab[char] for char in BYTE_ALPHABET]
        self._final_bytes = [vocab[char + suffix] for char in BYTE_ALPHABET]
        self._lengths = {token_id: len(token) for token, token_id in vocab.items()}
        self._rules, self._right_parts = {}, {}
        seen_ids = {*self._inner_bytes, *self._final_bytes}
        for rank, (left, right) in enumerate(model["merges"]):
            merged = vocab[left + right]
            if merged in seen_ids or not seen_ids.issuperset(
                (vocab[left], vocab[right])
            ):
                raise ValueError(
                    "each token must come from one merge of earlier tokens"
                )
            seen_ids.add(merged)
            self._rules[vocab[left], vocab[right]] = rank, merged
            self._right_parts[merged] = vocab[right], rank
        self._absorb = lru_cache(_CACHED_PAIRS)(self._find_absorption)

    def prefix_counts(self, pieces: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each piece with packed token counts for its prefixes, each encoded as a word.

        Pieces are sorted so each can reuse the DP table for its common prefix with the previous one.
        """
        previous = b""
        last_tokens = []
        inner_counts = [0]
        counts = array("i")
        for piece in sorted(pieces):
            lcp, max_lcp = 0, min(len(piece), len(previous))
            while lcp < max_lcp and piece[lcp] == previous[lcp]:
                lcp += 1
            del last_tokens[lcp:], inner_counts[lcp + 1 :], counts[lcp:]
            for byte in piece[lcp:]:
                start, _ = self._last_token(last_tokens, self._final_bytes[byte])
                counts.append(inner_counts[start] + 1)
                start, token = self._last_token(last_tokens, self._inner_bytes[byte])
                inner_counts.append(inner_counts[start] + 1)
                last_tokens.append(token)
            previous = piece
            yield piece, counts.tobytes()

    def _last_token(self, last_tokens: list[int], token: int) -> tuple[int, int]:
        """Return the start offset and ID of the last token after appending the byte ``token``."""
        start = len(last_tokens)
        while start and (merge := self._absorb(last_tokens[start - 1], token)):
            length, token = merge
            start -= length
        return start, token

    def _find_absorption(self, left: int, token: int) -> tuple[int, int] | None:
        """Return the length of the suffix of ``left`` that merges with ``token``, and the new ID.

        As merges build ``left``, its rightmost token grows from the final byte to longer suffixes.
        ``token`` merges with the first suffix it can before another merge consumes that suffix.
        """
        match = None
        suffix = left
        consumed_rank = math.inf
        while suffix is not None:
            rank, merged = self._rules.get((suffix, token), (math.inf, None))
            if rank < consumed_rank:
                match = self._lengths[suffix], merged
            suffix, consumed_rank = self._right_parts.get(suffix, (None, None))
        return match


class PrefixCounter:
    """Prefix token counter that matches a lowercasing word BPE from the ``tokenizers`` library.

    Characters are normalised and classified by the library's own normaliser and pre-tokenizer,
    so the counts do not depend on Python's Unicode version.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(tokenizer.to_str())
        steps = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        has_split = json.dumps(_SPLIT_PATTERN) in json.dumps(config["pre_tokenizer"])
        if steps != ["NFC", "Replace", "Lowercase"] or not has_split:
            raise ValueError(
                "prefix counts need a lower-casing byte-level BPE with word ends"
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._merges = _MergeRules(config["model"])
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, added_tokens[::-1])) or '(?!)'})"
        )
        self._classes = np.zeros(_NUM_CODE_POINTS, np.uint8)
        self._folded = np.zeros(_NUM_CODE_POINTS, "<u4")
        self._expansions: dict[int, np.ndarray] = {}
        self._cache: dict[bytes, bytes] = {}

    def composed(self, text: str) -> str:
        """Normalise ``text`` to NFC, as the tokenizer does. Most texts are already in NFC."""
        if unicodedata.is_normalized("NFC", text):
            return text
        return "".join(map(NFC().normalize_str, self._special.split(text)))

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array with the token count of ``text[:i]`` at ``i`` for each NFC text."""
        joined = "".join(f" {text}" for text in texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        # An incomplete special token is tokenized as ordinary text.
        special_spans = [match.span() for match in self._special.finditer(joined)]
        before_idx, last_idx = np.array(special_spans, np.intp).reshape(-1, 2).T - 1
        code_points[last_idx] = ord(" ")

        normalized, inserted_idx = self._fold(code_points)
        counts = np.delete(self._running_counts(normalized), inserted_idx)
        if special_spans:
            corrections = np.zeros_like(counts)
            corrections[last_idx] = counts[before_idx] + 1 - counts[last_idx]
            counts += corrections.cumsum()
        offsets = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
        return counts - np.repeat(counts[offsets[:-1]], np.diff(offsets)), offsets

    def _fold(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return normalised code points and the indices of all but the last in each expansion."""
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNSEEN]
        ).tolist():
            self._learn(code_point)
        indices = np.flatnonzero(
            np.isin(code_points, list(self._expansions), kind="sort")
        )
        heads = [
            self._expansions[code_point] for code_point in code_points[indices].tolist()
        ]
        indices = (
            np.repeat(indices, [len(head) for head in heads]) if heads else indices
        )
        normalized = self._folded[code_points]
        normalized = (
            np.insert(normalized, indices, np.concatenate(heads))
            if heads
            else normalized
        )
        return normalized, indices + np.arange(len(indices))

    def _learn(self, code_point: int) -> None:
        char = chr(code_point)
        split = self._splitter.pre_tokenize_str
        class_by_piece_count = {
            0: _BLANK,
            1: _LETTER if len(split("a" + char)) == 1 else _SIGN,
            2: _DIGIT,
        }
        self._classes[code_point] = class_by_piece_count[len(split(char * 2))]
        *head, self._folded[code_point] = normalized = list(
            map(ord, self._normalizer.normalize_str(char))
        )
        if head:
            self._expansions[code_point] = np.array(head)
        for other in normalized:
            if self._classes[other] == _UNSEEN:
                self._learn(other)

    def _running_counts(self, code_points: np.ndarray) -> np.ndarray:
        """Return the token count up to and including each normalised code point."""
        classes = self._classes.take(code_points)
        is_piece_start = np.r_[True, classes[1:] != classes[:-1], True]
        is_piece_start[:-1] |= classes == _DIGIT
        partial_contractions = _mark_contractions(code_points, is_piece_start)

        is_non_blank = classes != _BLANK
        data = code_points[is_non_blank].tobytes().decode("utf-32-le").encode()
        byte_offsets = np.flatnonzero(np.r_[np.frombuffer(data, np.int8) >= -64, True])
        piece_offsets = byte_offsets[is_piece_start[np.r_[is_non_blank, True]]]
        local_counts = self._piece_counts(data, piece_offsets)
        base_counts = arrays.lengths_to_offsets(
            local_counts[piece_offsets[1:] - 1]
        ).astype(np.int32)
        counts_by_byte = np.r_[
            np.int32(0),
            local_counts + np.repeat(base_counts[:-1], np.diff(piece_offsets)),
        ]
        counts = counts_by_byte[byte_offsets][is_non_blank.cumsum()]
        counts[partial_contractions] = counts[partial_contractions - 1] + 1
        return counts

    def _piece_counts(self, data: bytes, piece_offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the token count of its piece truncated after that byte."""
        pieces = arrays.to_binary_array(data, piece_offsets).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        tables = dict(zip(distinct, map(self._cache.get, distinct), strict=True))
        cache_misses = [piece for piece, table in tables.items() if table is None]
        for piece, table in self._merges.prefix_counts(cache_misses):
            tables[piece] = table
            if len(self._cache) < _CACHED_PIECES and len(piece) <= _CACHED_PIECE_BYTES:
                self._cache[piece] = table
        offsets = 4 * arrays.flatten_bytes(pieces.dictionary)[1]
        packed_counts = arrays.to_binary_array(b"".join(tables.values()), offsets).take(
            pieces.indices
        )
        return np.frombuffer(arrays.flatten_bytes(packed_counts)[0], np.int32)


def _mark_contractions(
    code_points: np.ndarray, is_piece_start: np.ndarray
) -> np.ndarray:
    """Mark each contraction as one piece; return end indices of partial, two-piece ones ("'r")."""
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    partial_contractions = []
    for contraction in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(contraction) <= len(code_points)]
        for index, char in enumerate(contraction):
            matches = matches[code_points[matches + index] == ord(char)]
        is_piece_start[matches + 1], is_piece_start[matches + len(contraction)] = (
            False,
            True,
        )
        if len(contraction) == 3:
            partial_contractions.append(matches + 1)
    return np.concatenate(partial_contractions)
