"""Detect and mask personally identifiable information (PII).

For each PII type, a regular expression finds candidate spans and a validator confirms them, using
a checksum where the type has one. Context words then raise or lower each span's score. Every
search runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimtide.llm.corpus import text_or_empty
from claimtide.llm.tasks import Columns, map_batches

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")

# Context window in characters on each side of a span, and the score boost and penalty it can add.
_CONTEXT_REACH, _SUPPORT, _DOUBT = 40, 0.35, 0.3
# Words that suggest a number is not a personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order sample serial sku version".split()
)


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detects one PII type. If ``conclusive`` is set, its spans are kept regardless of score."""

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    supporting_words: str
    conclusive: bool = False

    def proposals(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the offsets of the leftmost non-overlapping matches."""
        return (match.span() for match in re.finditer(self.pattern, text))

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the candidate spans that pass validation, scored by their context."""
        for start, end in self.proposals(text):
            if self.is_valid(text[start:end]):
                left_context = text[max(0, start - _CONTEXT_REACH) : start]
                context_words = set(
                    _LETTERS_PATTERN.findall(
                        f"{left_context} {text[end : end + _CONTEXT_REACH]}".lower()
                    )
                )
                boost = _SUPPORT * (
                    not context_words.isdisjoint(self.supporting_words.split())
                )
                penalty = _DOUBT * (
                    not context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
                )
                score = min(1.0, max(0.0, self.score + boost - penalty))
                yield Span(self.kind, start, end, round(score, 2))


class _EmailRecognizer(Recognizer):
    """Matches from the ``@``, then extends the span left over the local part.

    A pattern starting with the local part would rescan a long word from each of its characters.
    """

    def proposals(self, text: str) -> Iterator[tuple[int, int]]:
        previous_end = 0
        for at_index, end in super().proposals(text):
            start = at_index
            while start > previous_end and text[start - 1] in _MAILBOX_CHARACTERS:
                start -= 1
            if start < at_index:
                previous_end = end
                yield start, end


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 12 <= len(_extract_digits(value)) <= 19 and passes_luhn(
        _extract_digits(value)
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_npi(value: str) -> bool:
    """Validate a US National Provider Identifier by Luhn check with the issuer prefix 80840."""
    return passes_luhn("80840" + value)


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_date(value: str) -> bool:
    first, second, third = map(int, re.split("[-./]", value))
    year, month, day = (
        (first, second, third) if first > 99 else (third, *sorted([first, second]))
    )
    try:
        return date(year, month, day).year >= 1900
    except ValueError:
        return False


RECOGNIZERS = (
    _EmailRecognizer(
        kind="email",
        pattern=r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=bool,
        score=0.85,
        supporting_words="contact correo courriel email mail",
        conclusive=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_valid=_is_ip,
        score=0.6,
        supporting_words="address client host ip login",
        conclusive=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        is_valid=_is_card,
        score=0.7,
        supporting_words="card carte credit debit karte mastercard tarjeta visa",
        conclusive=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=_is_phone,
        score=0.65,
        supporting_words="call fax mobile phone tel telefon teléfono téléphone",
        conclusive=True,
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| [0-9]{1,3})?\b",
        is_valid=_is_iban,
        score=0.85,
        supporting_words="account bank compte cuenta iban konto",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=_is_social_security_number,
        score=0.5,
        supporting_words="security social ssn",
    ),
    Recognizer(
        kind="npi",
        pattern=r"\b[12][0-9]{9}\b",
        is_valid=_is_npi,
        score=0.3,
        supporting_words="clinician npi physician prescriber provider",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        is_valid=_is_phone,
        score=0.35,
        supporting_words="call fax mobile phone tel telefon teléfono téléphone",
    ),
    Recognizer(
        kind="birth_date",
        pattern=r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        is_valid=_is_date,
        score=0.2,
        supporting_words="birth born dob geboren nacimiento naissance",
    ),
)


def find_personal_data(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (kind, start, end, score) per row, without a shuffle.

    Spans are sorted by start offset, then by ``RECOGNIZERS`` order, and spans of different types
    may overlap. Spans from non-conclusive recognizers must score at least ``min_score``. Null and
    empty texts have no spans, and duplicate rows are scanned independently.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], list(_iter_text_spans(batch["text"], min_score))

    return map_batches(
        _select_texts(documents), scan_batch, f"doc_id bigint, spans {_SPANS_TYPE}"
    )


def mask_personal_data(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each PII span replaced by a placeholder like ``<EMAIL>``.

    Overlapping spans are merged and labelled with the type of the first.
    """

    def mask_batch(batch: pa.RecordBatch) -> Columns:
        spans_per_text = _iter_text_spans(batch["text"], min_score)
        return batch["doc_id"], list(
            map(_mask_spans, batch["text"].to_pylist(), spans_per_text)
        )

    return map_batches(
        _select_texts(documents), mask_batch, "doc_id bigint, text string"
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_or_empty())


def _iter_text_spans(texts: pa.Array, min_score: float) -> Iterator[list[Span]]:
    # Every PII type contains a digit or an "@", so this prefilter skips most prose.
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for text, is_candidate in zip(texts, candidate_mask, strict=True):
        yield _find_spans(text.as_py(), min_score) if is_candidate else []


def _find_spans(text: str, min_score: float) -> list[Span]:
    spans = [
        span
        for recognizer in RECOGNIZERS
        for span in recognizer.spans(text)
        if recognizer.conclusive or span.score >= min_score
    ]
    return sorted(spans, key=lambda span: span.start)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
