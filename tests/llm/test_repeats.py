"""Tests for word-level and byte-level substring deduplication."""

import os
import random
from itertools import groupby

import numpy as np
import pytest

from claimtide.llm import repeated_bytes, repeated_passages, suffix_array
from claimtide.llm.repeated_bytes import remove_repeated_bytes
from claimtide.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import (
    edited,
    sort_by_id,
    make_edge_case_rows,
    generate_words,
    same_rows,
)


def reference_repeat_removal(rows, tokenize, window):
    """Return (id, token count, removed count, removed spans, retained tokens) for each row."""
    seen, results = set(), {}
    for row in sort_by_id(set(rows)):
        tokens = tokenize((row[1] or "").encode())
        is_removed = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if tokens[start : start + window] in seen:
                is_removed[start : start + window] = [True] * window
            seen.add(tokens[start : start + window])
        runs = groupby(range(len(tokens)), is_removed.__getitem__)
        removed_runs = [list(run) for removed, run in runs if removed]
        retained = [
            token
            for token, removed in zip(tokens, is_removed, strict=True)
            if not removed
        ]
        spans = [(run[0], run[-1] + 1) for run in removed_runs]
        results[row] = row[0], len(tokens), sum(is_removed), spans, retained
    return [results[row] for row in rows]


def words_of(data):
    return tuple(data.split())


def assert_words_removed(docs_df, rows, window, **settings):
    actual = remove_repeated_passages(docs_df, window, **settings).collect()
    actual = [
        (*r[:3], list(map(tuple, r.spans)), r.text.encode().split()) for r in actual
    ]
    assert same_rows(actual, reference_repeat_removal(rows, words_of, window))


def assert_bytes_removed(docs_df, rows, window, **settings):
    actual = remove_repeated_bytes(docs_df, window, **settings).collect()
    actual = [(*row[:3], list(map(tuple, row.spans)), list(row.kept)) for row in actual]
    assert same_rows(actual, reference_repeat_removal(rows, bytes, window))


def make_corpus_with_repeats():
    base = generate_words(1, 400)
    passage = generate_words(2, 45)
    texts = [
        base,
        base,
        edited(base, 1, 9),
        base[:19],
        base[:20],
        base[100:121] * 3,
        ["so"] * 90,
    ]
    texts += [
        generate_words(i, i % 30) + passage + generate_words(-i, 25)
        for i in range(10, 130)
    ]
    random.Random(1).shuffle(texts)
    return [
        (i, " \n"[i % 7 == 0].join(words)) for i, words in enumerate(texts)
    ] + make_edge_case_rows()


def make_small_vocabulary_corpus():
    """Build rows whose tiny vocabulary produces many short random repeats and all kinds of ties."""
    return [
        (i, " ".join(generate_words(i, i % 70, vocabulary=2 + i % 3)))
        for i in range(150)
    ]


def test_passage_removal_matches_brute_force(documents):
    assert_words_removed(
        documents(make_corpus_with_repeats()), make_corpus_with_repeats(), 20
    )


@pytest.mark.parametrize("window", [1, 9])
def test_passage_removal_matches_brute_force_when_all_prefixes_are_hot_keys(
    documents, window
):
    rows = make_small_vocabulary_corpus()
    assert_words_removed(documents(rows), rows, window, group_suffixes=8, passes=1)


def test_common_passage_does_not_skew_group_sizes(documents, inputs_of, shuffled_joins):
    input_dfs = inputs_of(repeated_passages, "map_groups")
    rows = make_corpus_with_repeats()
    assert_words_removed(documents(rows), rows, 20, group_suffixes=10, passes=1)
    group_sizes_df = input_dfs[0].where("text is not null").groupBy("prefix").count()
    assert max(row["count"] for row in group_sizes_df.collect()) <= 20


def test_long_run_of_one_word_keeps_only_first_occurrence(documents):
    docs_df = documents([(1, "so " * 100_000)])
    assert remove_repeated_passages(docs_df, passes=1).first().text == "so "
    assert remove_repeated_bytes(docs_df).first().kept == b"so "


def test_passage_removal_preserves_original_whitespace(documents):
    rows = [(1, "a b c"), (2, " x\ta b\nc  y\n\nz ")]
    results = remove_repeated_passages(documents(rows), window=3, passes=1).collect()
    assert [row.text for row in sorted(results)] == ["a b c", " x\ty\n\nz "]


def test_byte_removal_matches_brute_force(documents):
    assert_bytes_removed(
        documents(make_corpus_with_repeats()), make_corpus_with_repeats(), 100
    )


def test_byte_removal_matches_brute_force_with_frequent_repeats(documents):
    assert_bytes_removed(
        documents(make_small_vocabulary_corpus()), make_small_vocabulary_corpus(), 31
    )


def test_common_passage_does_not_skew_shard_sizes(documents, inputs_of, shuffled_joins):
    input_dfs = inputs_of(repeated_bytes, "map_groups")
    rows = make_corpus_with_repeats()
    assert_bytes_removed(documents(rows), rows, 100, shard_bytes=6_000)
    shard_size_dfs = [
        df.selectExpr("shard", "length(text) n").groupBy("shard").sum("n")
        for df in input_dfs
    ]
    assert (
        len(input_dfs) > 1
        and max(row[1] for df in shard_size_dfs for row in df.collect()) < 15_000
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([]), passes=1).count() == 0
    assert remove_repeated_bytes(documents([])).count() == 0


@pytest.mark.parametrize("suffixes_per_wave", [0, 10**9])
def test_suffix_array_and_lcp_match_brute_force(monkeypatch, suffixes_per_wave):
    monkeypatch.setattr(suffix_array, "_SUFFIXES_PER_WAVE", suffixes_per_wave)
    rng = random.Random(1)
    cases = [
        b"",
        b"a",
        b"\0\0\0",
        b"mississippi",
        b"ab" * 70,
        b"\xff" * 40,
        bytes(range(256)) * 2,
    ]
    cases += [
        bytes(rng.choices(b"\0a\xff"[: 2 + i % 2], k=i)) * (1 + i % 3)
        for i in range(90)
    ]
    for data in cases:
        order = suffix_array.build_suffix_array(data)
        assert order.tolist() == sorted(
            range(len(data)), key=lambda start: data[start:]
        )
        adjacent_pairs = zip(np.r_[len(data), order], order, strict=False)
        expected_lcp = [
            len(os.path.commonprefix([data[a:], data[b:]])) for a, b in adjacent_pairs
        ]
        assert (
            suffix_array.compute_permuted_lcp(data, order)[order].tolist()
            == expected_lcp
        )
