"""Tests for exact deduplication using chunk recipes (sequences of chunk identifiers)."""

import hashlib
import re
from collections import defaultdict

import pytest

from claimtide.llm import exact_copies
from claimtide.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.texts import (
    CLASHING_COLUMNS,
    sort_by_id,
    make_edge_case_rows,
    generate_words,
    same_rows,
)

WORDS = generate_words(1, 900)
ROWS = [
    (5, " ".join(WORDS)),
    (3, "\n\t".join(WORDS)),
    (8, "  ".join(WORDS)),
    (9, " " + " ".join(WORDS)),
    (10, " ".join(WORDS[:-1])),
    (11, " ".join(WORDS[450:] + WORDS[:450])),
    (12, "a\xa0b"),
    (13, "a b"),
    (14, "a\x0bb"),
    *make_edge_case_rows(),
]


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in sort_by_id(rows):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("settings", [{}, {"chunk_words": 100, "identifier_bytes": 1}])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    documents, settings
):
    actual = find_exact_duplicates(documents(ROWS), **settings).drop("recipe").collect()
    assert same_rows(actual, reference_exact_duplicates(ROWS))


def test_insertion_changes_only_the_containing_chunk(documents):
    rows = [(1, " ".join(WORDS)), (2, " ".join(["extra", *WORDS]))]
    first, second = (
        row.recipe for row in find_exact_duplicates(documents(rows), 16).collect()
    )
    assert len(first) > 20 and len(set(first) ^ set(second)) <= 3


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    documents, shuffled_joins
):
    deduplicated = drop_exact_duplicates(documents(ROWS)).collect()
    assert same_rows(
        [row[:1] for row in deduplicated],
        [row[:1] for row in reference_exact_duplicates(ROWS) if row[3]],
    )
    assert {row[2:] for row in deduplicated} == {CLASHING_COLUMNS}


def test_plans_have_no_python_udfs_and_empty_input_returns_no_rows(
    documents, inputs_of
):
    stage_dfs = inputs_of(exact_copies, "checkpoint")
    stage_dfs.append(find_exact_duplicates(documents([])))
    plans = " ".join(df._jdf.queryExecution().analyzed().toString() for df in stage_dfs)
    assert not re.search("Python|Pandas|InArrow", plans) and stage_dfs[-1].count() == 0
