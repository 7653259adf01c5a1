"""Tests for PII detection and masking. All addresses, numbers and accounts are synthetic."""

import random
import re
import time

import pytest

from claimtide.llm.personal_data import (
    RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
    passes_luhn,
    passes_mod_97,
)
from tests.llm.texts import make_edge_case_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(value):
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (
        sum(
            doubled[d] if i % 2 else d
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def spans_of(documents):
    def find_spans(*texts):
        results = find_personal_data(documents(list(enumerate(texts)))).collect()
        return [row.spans for row in sorted(results)]

    return find_spans


def test_conclusive_spans_match_reference_regexes(spans_of):
    rng = random.Random(1)
    fragments = [
        *"0159..@@--  +()_aZé🙂\n٣",
        "255",
        "256",
        "1.2.",
        "4111 1111 1111 1111",
        "+44 20 7946",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(4_000)]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in spans_of(*texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_checksums_detect_transposed_digits():
    assert passes_luhn("79927398713") and not passes_luhn("79927398731")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97(
        "GB82WEST12345698765423"
    )


def test_additional_pii_types_depend_on_checksum_or_context(spans_of):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 NOW": ["iban"],
        "pay DE88 3704 0044 0532 0130 00 now": [],
        "prescriber NPI 1234567893": ["npi"],
        "prescriber NPI 1234567894": [],
        "we counted 1234567893 stars": [],
        "call (202) 555-0143": ["local_phone"],
        "call +1 (202) 555-0143": ["phone"],
        "lot 202-555-0143": [],
        "078-05-1120": ["ssn"],
        "invoice 078-05-1120": [],
        "born on 29.02.1984": ["birth_date"],
        "born on 29.02.1983": [],
    }
    assert [[span.kind for span in spans] for spans in spans_of(*cases)] == list(
        cases.values()
    )


def test_context_adjusts_score_without_dropping_conclusive_span(spans_of):
    results = spans_of("client 10.1.2.3", "10.1.2.3", "version 10.1.2.3")
    assert [span.score for (span,) in results] == [0.95, 0.6, 0.3]


def test_masking_replaces_overlapping_spans_once(documents):
    rows = [(1, "é a@10.1.2.3 or +4111 1111 1111 1111."), (2, None)]
    masked = sorted(mask_personal_data(documents(rows)).collect())
    assert masked == [(1, "é <EMAIL> or +<CARD>."), (2, "")]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "1-", "@a-"])
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    for recognizer in RECOGNIZERS:
        list(recognizer.spans(unit * 100_000 + "@"))
    assert time.process_time() - start_time < 5


def test_edge_case_rows_and_empty_input_have_no_spans(documents):
    results = find_personal_data(documents(make_edge_case_rows())).collect()
    assert [row.spans for row in results] == [[]] * len(make_edge_case_rows())
    assert find_personal_data(documents([])).count() == 0
