"""Tests for benchmark decontamination. The items and their edited copies are synthetic."""

import random

import numpy as np
import pytest

from claimtide.llm.decontamination import best_local_alignment, drop_leaks, find_leaks
from tests.llm.texts import (
    CLASHING_COLUMNS,
    edited,
    make_edge_case_rows,
    generate_words,
)

BENCHMARK_ITEMS = {
    1: generate_words("a", 40),
    2: generate_words("b", 16),
    3: generate_words("c", 120),
    4: ["yes", "it", "is"],
}


def reference_alignment(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[j] - 1))
        best_score = max(best_score, *row)
    return best_score


@pytest.fixture
def benchmark(frame):
    rows = [
        (item_id, " ".join(words) + "?") for item_id, words in BENCHMARK_ITEMS.items()
    ]
    return frame([*rows, rows[0], (5, None), (None, "")], "item_id bigint, text string")


def test_local_alignment_matches_reference():
    rng = random.Random(1)
    for _ in range(200):
        item, passage = (rng.choices(range(4), k=rng.randrange(25)) for _ in range(2))
        score, start, end = best_local_alignment(np.array(item), np.array(passage))
        assert (
            score
            == reference_alignment(item, passage)
            == reference_alignment(item, passage[start:end])
        )


def test_leaks_match_brute_force_alignment(documents, benchmark, shuffled_joins):
    item1, item2, item3, item4 = BENCHMARK_ITEMS.values()
    injected = [
        item1,
        edited(item1, 1, 8),
        item1[:15] + generate_words(9, 6) + item1[19:],
        edited(item2, 2, 3),
    ]
    injected += [
        item3[50:63],
        item3[50:62],
        item1[:7],
        item4,
        sorted(item1),
        item2 + item1,
        [],
    ]
    texts = [
        generate_words(i, 60 * i) + words + generate_words(-i, 90)
        for i, words in enumerate(injected)
    ]
    leaks_df = find_leaks(
        documents([(i, " ".join(t)) for i, t in enumerate(texts)]), benchmark
    )

    # The short item's three words occur nowhere else, so an exact match also counts as a leak.
    expected = {(7, 4): 1.0}
    for doc_id, words in enumerate(texts):
        for item_id, item in BENCHMARK_ITEMS.items():
            effective_matches = reference_alignment(item, words) / 2
            if effective_matches >= max(6, min(13, len(item) / 2)):
                expected[doc_id, item_id] = effective_matches / len(item)
    leaks = {
        (row.doc_id, leak.item_id): leak
        for row in leaks_df.collect()
        for leak in row.leaks
    }
    assert {pair: leak.similarity for pair, leak in leaks.items()} == expected
    assert {doc_id for doc_id, _ in leaks} == {0, 1, 2, 3, 4, 7, 9}
    assert leaks[9, 2][2:] == (540, 556)


def test_short_item_is_flagged_only_if_rare_and_matched_exactly(documents, frame):
    items = [
        "quib zorn flep vask drun",
        "glim brax trov",
        "snerk plov",
        "yes it is",
        "yes",
    ]
    injected = [
        *items,
        "quib zorn flep vask",
        "quib zorn flep and vask drun",
        "plov snerk",
    ]
    rows = [
        (i, " ".join([*generate_words(i, 30), text, *generate_words(-i, 30)]))
        for i, text in enumerate(injected)
    ]
    rows.append(
        (99, " ".join(generate_words("filler", 150_000) + ["yes", "it", "is"] * 500))
    )
    short_items_df = frame(list(enumerate(items)), "item_id bigint, text string")
    results = find_leaks(documents(rows), short_items_df).collect()
    leaks = sorted((row.doc_id, *leak) for row in results for leak in row.leaks)
    assert leaks == [(0, 0, 1.0, 30, 35), (1, 1, 1.0, 30, 33), (2, 2, 1.0, 30, 32)]


def test_drops_widespread_leak_regardless_of_case_and_punctuation(documents, benchmark):
    reformatted_item = "“" + ",\n".join(BENCHMARK_ITEMS[2]).upper() + "”"
    rows = [
        (i, " ".join([*generate_words(i, 5), reformatted_item])) for i in range(300)
    ] + make_edge_case_rows()
    clean_rows = drop_leaks(documents(rows), benchmark).collect()
    assert len(clean_rows) == len(make_edge_case_rows()) and {
        row[:2] for row in clean_rows
    } == set(make_edge_case_rows())
    assert {row[2:] for row in clean_rows} == {CLASHING_COLUMNS}


def test_empty_inputs_return_no_leaks(documents, benchmark):
    assert find_leaks(documents([]), benchmark).count() == 0
    results = find_leaks(documents(make_edge_case_rows()), benchmark.limit(0)).collect()
    assert [row[1:] for row in results] == [(False, 0.0, [])] * len(
        make_edge_case_rows()
    )
