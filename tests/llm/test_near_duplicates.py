"""Tests for near-duplicate clustering with ProbMinHash."""

import math
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from claimtide.llm import near_duplicates
from claimtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from claimtide.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from tests.llm.texts import (
    CLASHING_COLUMNS,
    edited,
    sort_by_id,
    make_edge_case_rows,
    generate_words,
    same_rows,
)


def shingle_weights(text, size=5):
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_probability_jaccard(a, b):
    """Compute the probability Jaccard similarity directly from its definition."""
    if a.keys().isdisjoint(b.keys()):
        return 0
    pair_counts = Counter((a[shingle], b[shingle]) for shingle in a | b)
    return sum(
        count
        / sum(n * max(x / weight_a, y / weight_b) for (x, y), n in pair_counts.items())
        for (weight_a, weight_b), count in pair_counts.items()
        if weight_a and weight_b
    )


def reference_near_duplicates(rows):
    rows = sort_by_id(rows)
    weights, labels = [shingle_weights(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and reference_probability_jaccard(weights[a], weights[b]) > 0.8 - 1e-12
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (rows[i][0], rows[k][0], labels.count(k), i == k) for i, k in enumerate(labels)
    ]


def corpus():
    base = generate_words(1, 200)
    chain = generate_words(2, 400)
    short = generate_words(3, 54)
    texts = [edited(base, seed, 2 + seed % 6) for seed in range(60)] + [base]
    texts += [chain[start : start + 200] for start in range(0, 200, 15)]
    texts += [
        short,
        short[:44],
        generate_words(4, 54),
        generate_words(4, 43),
        ["Yes"],
        ["YES"],
        ["yes", "no"],
    ]
    texts += [
        generate_words(5, 60) + generate_words(6, 6) * repeats
        for repeats in (2, 3, 400)
    ]
    return [
        (i, " ".join(words)) for i, words in enumerate(texts)
    ] + make_edge_case_rows()


def test_clusters_match_brute_force(documents):
    assert same_rows(
        find_near_duplicates(documents(corpus())).collect(),
        reference_near_duplicates(corpus()),
    )


def test_small_tiles_split_buckets_without_missing_duplicates(
    documents, inputs_of, shuffled_joins
):
    tiled_dfs = inputs_of(near_duplicates, "map_groups")
    deduplicated = drop_near_duplicates(
        documents(corpus()), SimilarityConfig(tile_bytes=32 << 10)
    ).collect()
    assert same_rows(
        [row[:1] for row in deduplicated],
        [r[:1] for r in reference_near_duplicates(corpus()) if r[3]],
    )
    assert {row[2:] for row in deduplicated} == {CLASHING_COLUMNS}
    assert (
        max(row["count"] for row in tiled_dfs[0].groupBy("tile").count().collect()) < 20
    )


def make_template_pages(page_contents):
    template = generate_words("template", 200)
    return [
        (i, " ".join(template + content)) for i, content in enumerate(page_contents)
    ]


def test_skips_pairwise_comparison_for_pages_sharing_only_a_template(
    documents, inputs_of
):
    tiled_dfs = inputs_of(near_duplicates, "map_groups")
    contents = [generate_words(page, 35 + page % 30) for page in range(300)]
    pages = make_template_pages(
        contents + [content + ["again"] for content in contents]
    )
    clusters = find_near_duplicates(documents(pages)).collect()
    assert same_rows(clusters, [(i, i % 300, 2, i < 300) for i in range(600)])
    assert tiled_dfs[1].isEmpty()


@pytest.mark.parametrize(
    "bare_pages",
    [
        [generate_words("bare", 19)],
        [generate_words("bare", 19), generate_words("bare", 20)],
    ],
    ids=["outside the largest class", "as the largest class"],
)
def test_mostly_boilerplate_page_links_pages_at_similarity_threshold(
    documents, bare_pages
):
    # The long pages come first and become the pivots, so the first round finds no matching pairs.
    long_pages = [generate_words(f"long {page}", 60) for page in range(50)]
    short_pages = [generate_words(f"short {page}", 29 + page % 3) for page in range(9)]
    pages = make_template_pages(long_pages + short_pages + bare_pages)
    expected = reference_near_duplicates(pages)
    assert max(size for _, _, size, _ in expected) == 6 + len(bare_pages)
    assert same_rows(find_near_duplicates(documents(pages)).collect(), expected)


def test_empty_input_returns_no_clusters(documents):
    assert find_near_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_signatures_approximate_probability_jaccard(seed):
    texts = [
        " ".join(generate_words(f"{seed}{i}", 30 + 90 * i, 6 + 9 * seed))
        for i in (0, 1)
    ]
    shingles = build_weighted_shingles(pa.array(texts), 1)
    expected = float(
        reference_probability_jaccard(*(shingle_weights(text, 1) for text in texts))
    )
    signature_a, signature_b = compute_signatures(shingles, 4_096)
    assert probability_jaccard(shingles, 0, 1) == pytest.approx(expected)
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize("seed", range(20))
def test_shared_weight_fractions_give_upper_bound_on_similarity(seed):
    texts = [
        " ".join(generate_words(f"{seed}{i}", 20 + 70 * i, 5 + 3 * seed))
        for i in (0, 1)
    ]
    left, right = (shingle_weights(text, 1) for text in texts)
    a, b = (
        sum(weights[shingle] for shingle in left & right) / weights.total()
        for weights in (left, right)
    )
    assert reference_probability_jaccard(left, right) <= 1 / (1 / a + 1 / b - 1) + 1e-12


def test_signatures_are_independent_of_batching():
    texts = pa.array(
        ["a b", " ".join(generate_words(1, 20_000)), " ".join(generate_words(2, 40))]
    )
    batched = compute_signatures(build_weighted_shingles(texts, 5), 192)
    unbatched = [
        compute_signatures(build_weighted_shingles(texts[i : i + 1], 5), 192)[0]
        for i in range(3)
    ]
    assert (batched == unbatched).all()
