"""Tokenize text with the ``tokenizers`` library, caching the token ids of frequent words."""

from __future__ import annotations

import codecs
import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimtide.llm import arrays
from claimtide.llm.words import WHITESPACE_BYTES

# Each worker caches the first distinct words it sees; the limit is enough to cover frequent ones.
_CACHED_WORDS, _CACHED_WORD_BYTES = 600_000, 32
# Byte flags for finding split points. _SOLID marks bytes that cannot start a whitespace character.
_SPACE = 1
_BLANK = 2
_SOLID = 4
_LETTER = 8
_STOP = 16
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Latin letters with an optional leading space.
_SINGLE_PIECE_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies map visible bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def get_tokenizer_path(filename: str) -> Path:
    """Resolve ``filename`` against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast[str]:
    """Broadcast a tokenizer definition (a few MB), since executors may not have the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Produces the same ids as ``tokenizers``, with no added special tokens, truncation or padding.

    A byte-level tokenizer encodes each pre-tokenized piece independently. Texts are therefore
    split at guaranteed pre-tokenizer boundaries, and only uncached segments are tokenized.
    All other tokenizers receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self.vocabulary_size = max(self._library.get_vocab().values()) + 1
        self._model = self._library.model
        self._is_cuttable = _is_cuttable(self._library)
        self._roles = (
            _classify_bytes(self._library) if self._is_cuttable else bytes(256)
        )
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        data, text_offsets = arrays.flatten_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        words = arrays.to_binary_array(data, split_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        get_cached = self._cache.get
        encoded = [get_cached(word) or self._ask(word) for word in distinct_words]
        packed, word_offsets = arrays.flatten_bytes(
            pa.array(encoded, pa.binary()).take(words.indices)
        )
        return (
            np.frombuffer(packed, "I"),
            word_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which ``data`` can safely be split.

        Splits fall at text boundaries, before the last whitespace byte preceding a word (and
        after it, unless it is a space), and between a letter and punctuation.
        """
        flags = np.frombuffer(data.translate(self._roles), np.uint8)
        current_flags, next_flags = flags[:-1], flags[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        precedes_word = (
            (current_flags & _BLANK > 0)
            & (next_flags & _SOLID > 0)
            & ~is_boundary[1:-1]
        )
        is_boundary[:-2] |= precedes_word
        is_boundary[1:-1] |= precedes_word & (current_flags & _SPACE == 0)
        is_boundary[1:-1] |= (current_flags & _LETTER > 0) & (next_flags & _STOP > 0)
        return np.flatnonzero(is_boundary)

    def _ask(self, word: bytes) -> bytes:
        """Tokenize one word into packed 32-bit ids, caching the result if it fits.

        A run of letters is a single piece, so it can skip pre-tokenization and go to the model.
        """
        text = word.decode()
        if self._is_cuttable and _SINGLE_PIECE_PATTERN.fullmatch(text):
            piece, _ = codecs.charmap_decode(word, "strict", BYTE_ALPHABET)
            token_ids = [token.id for token in self._model.tokenize(piece)]
        else:
            token_ids = self._library.encode(text, add_special_tokens=False).ids
        packed = array("I", token_ids).tobytes()
        if len(self._cache) < _CACHED_WORDS and len(word) <= _CACHED_WORD_BYTES:
            self._cache[word] = packed
        return packed


def _is_cuttable(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits only on the standard byte-level pattern."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            _SINGLE_PIECE_PATTERN.fullmatch(token.content + "a")
            for token in added_tokens
        )
    )


def _classify_bytes(tokenizer: Tokenizer) -> bytes:
    """Build a lookup table from each byte value to the flags used to find split points."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    # Added tokens are matched before pre-tokenization, so never split inside or right before one.
    added_token_bytes = "".join(token.content for token in added_tokens).encode()
    unsafe_lead_bytes = _MULTIBYTE_WHITESPACE_LEAD_BYTES + bytes(
        token.content.encode()[0] for token in added_tokens
    )
    return bytes(
        _SPACE * (byte == 32)
        | _BLANK * (byte in WHITESPACE_BYTES and byte not in added_token_bytes)
        | _SOLID * (byte > 32 and byte not in unsafe_lead_bytes)
        | _LETTER * bytes([byte]).isalpha()
        | _STOP * (byte in b".,;:!?" and byte not in added_token_bytes)
        for byte in range(256)
    )
