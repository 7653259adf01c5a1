"""Tests comparing generic operators with brute-force results on small, skewed random datasets."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from claimtide.operators import ordered
from claimtide.operators.as_of import Timeline, as_of_join
from claimtide.operators.components import connected_components
from claimtide.operators.heavy_hitters import heavy_hitters
from claimtide.operators.hierarchy import find_roots
from claimtide.operators.itemsets import Baskets
from claimtide.operators.joins import text_range_join
from claimtide.operators.priority import SourcePriority
from claimtide.operators.quantiles import exact_percentiles
from claimtide.operators.sampling import stratified_sample
from tests.comparison import assert_same_rows, collect_sorted_tuples

KEYS = ["hot"] * 6 + [None] * 3 + ["", "cold"]


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture(params=[10**9, 4], ids=["whole groups", "sliced groups"])
def slicing(request, configure):
    configure({ordered.SLICE_ROWS_SETTING: request.param})


def group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def test_window_values_match_sequential_scan_of_each_group(frame, draw, slicing):
    values = [None] * 12 + [-2, 0, 5, 9]
    rows = [(draw.choice(KEYS), step, draw.choice(values)) for step in range(300)]
    expected = []
    for key, steps in group_rows(rows).items():
        padded = [None, *[(value,) for _, value in steps], None]
        for i, (step, value) in enumerate(steps):
            preceding = [v for _, v in steps[:i] if v is not None]
            window = preceding if value is None else [*preceding, value]
            running = (window[-1], sum(window)) if window else (None, None)
            neighbours = padded[i], padded[i + 2]
            expected.append(
                (key, step, value, *neighbours, max(preceding, default=None), *running)
            )

    draw.shuffle(rows)
    groups = ordered.OrderedGroups.of(
        frame(rows, "key string, step int, v int"), ["key"], ["step"]
    )
    result = groups.add(
        before=ordered.previous_row("v"),
        after=ordered.next_row("v"),
        record=ordered.preceding_max(F.col("v")),
        known=ordered.last_non_null(F.col("v")),
        total=ordered.running_sum(F.col("v")),
    )
    assert_same_rows(result.rows.collect(), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event(frame, draw, slicing, forward):
    times = [
        datetime(1969, 12, 31, 23, 59, 50) + timedelta(seconds=s) for s in range(20)
    ]
    rows = [(draw.choice(KEYS), draw.choice(times), row_id) for row_id in range(120)]
    events = [
        (draw.choice(KEYS), draw.choice(times[3:-3]), event_id)
        for event_id in range(40)
    ]

    def find_nearest_id(key, time):
        candidates = [
            (-abs(ts - time), event_id)
            for event_key, ts, event_id in events
            if key is not None
            and event_key == key
            and (ts >= time if forward else ts <= time)
        ]
        return max(candidates)[1] if candidates else None

    schema = "key string, time timestamp_ntz, id bigint"
    timelines = (Timeline(frame(side, schema), "time", "id") for side in (rows, events))
    joined_df = as_of_join(*timelines, ["key"], "event", forward)
    assert collect_sorted_tuples(joined_df, "id", "event.id") == [
        (n, find_nearest_id(key, time)) for key, time, n in rows
    ]


def test_percentiles_match_nearest_rank_values(frame, draw, slicing):
    rows = [
        (draw.choice(KEYS), draw.choice([None, *range(-9, 60)])) for _ in range(400)
    ]
    expected = [("no values", 1, 0, None, None)]
    for key, group in group_rows(rows).items():
        values = sorted(value for (value,) in group if value is not None)
        percentiles = [
            values[math.ceil(len(values) * percent / 100) - 1] for percent in (50, 99)
        ]
        expected.append((key, len(group), len(values), *percentiles))
    values_df = frame([*rows, ("no values", None)], "key string, v int")
    result = exact_percentiles(values_df, ["key"], "v", {"median": 50, "tail": 99})
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_range_join_matches_brute_force(frame, how):
    texts = [
        None,
        "",
        " ",
        "A",
        "A09",
        "A09.9",
        "B",
        "Z9",
        "a",
        "\x7f",
        "É",
        "ÿ",
        "Ā",
        "￮",
        "😀",
    ]
    ranges = [(start, end) for start in texts for end in texts[::2]]
    expected = []
    for text in texts:
        matches = [r for r in ranges if None not in (text, *r) and r[0] <= text <= r[1]]
        unmatched = [(None, None)] if how == "left" else []
        expected += [(text, *bounds) for bounds in matches or unmatched]
    df = frame(zip(texts), "v string")
    ranges_df = frame(ranges, "low string, high string")
    assert_same_rows(
        text_range_join(df, ranges_df, "v", "low", "high", how).collect(), expected
    )


def test_priority_union_keeps_highest_priority_source_per_key(frame, draw):
    sources = ("gold", "silver", "bronze", "tin")
    rows = [
        (
            draw.choice([None, *range(30)]),
            draw.choice([*sources, "lead", None]),
            draw.randrange(2),
        )
        for _ in range(120)
    ]
    candidates = {row for row in rows if row[1] in sources}

    def is_superseded(key, source):
        higher_priority = sources[: sources.index(source)]
        return key is not None and any(
            k == key and s in higher_priority for k, s, _ in candidates
        )

    result = SourcePriority("s", sources, "key").union(
        frame(rows, "key int, s string, v int")
    )
    assert_same_rows(
        result.collect(), [row for row in candidates if not is_superseded(*row[:2])]
    )


def test_connected_components_handles_long_chain_star_and_isolated_nodes(
    frame, draw, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = draw.sample(range(-500, 500), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    isolated = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *[(node, star[0]) for node in star] * 2,
        (isolated[0], isolated[0]),
    ]
    components = [chain, star, *[[node] for node in isolated]]
    result = connected_components(
        frame(zip(nodes), "n bigint"), frame(edges, "a bigint, b bigint")
    )
    assert collect_sorted_tuples(result) == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_find_roots_handles_deep_hierarchy_and_cycles(frame):
    chain = [(node, node - 1) for node in range(20)]
    edge_cases = [(50, None), (60, 60), (70, 71), (71, 72), (72, 70), (73, 70)]
    expected = [(node, 0, node) for node in range(20)] + [(50, 50, 0)]
    expected += [(node, None, None) for node, _ in edge_cases[1:]]
    assert (
        collect_sorted_tuples(
            find_roots(frame(chain + edge_cases, "n bigint, parent bigint"))
        )
        == expected
    )


def test_frequent_itemsets_match_brute_force(frame, draw):
    baskets = [draw.choices("abcdefghij", k=draw.randrange(1, 6)) for _ in range(60)]
    baskets += [list("abcdefghijklmnop")] * 2 + [list("abc")] * 30
    counts = Counter(
        items
        for b in baskets
        for n in range(1, 5)
        for items in combinations(sorted(set(b)), n)
    )
    df = frame(
        [(n, item) for n, b in enumerate(baskets) for item in b], "n int, item string"
    )
    expected = [
        (items, len(items), count) for items, count in counts.items() if count >= 3
    ]
    assert_same_rows(Baskets(df, "n", "item").frequent_sets(3, 4).collect(), expected)


@pytest.mark.parametrize("giants", [1, 2, 4])
def test_itemset_counts_are_exact_with_oversized_baskets(frame, draw, giants):
    baskets = [set(draw.sample(range(12), 3)) for _ in range(25)]
    for i in range(1, giants + 1):
        unique_items = range(i * 500, (i + 1) * 500)
        baskets.append({*draw.sample(range(15), 11), *unique_items})
    candidates = [
        items for size in (1, 2, 3) for items in combinations(range(15), size)
    ]
    counts = {
        items: sum(basket.issuperset(items) for basket in baskets)
        for items in candidates
    }
    df = frame(
        [(n, item) for n, b in enumerate(baskets) for item in b], "n int, item int"
    )
    expected = [
        (items, len(items), count) for items, count in counts.items() if count >= 3
    ]
    assert_same_rows(Baskets(df, "n", "item").frequent_sets(3, 3).collect(), expected)


def test_heavy_hitters_returns_values_at_or_above_frequency_threshold(frame):
    values = (
        ["hot"] * 400 + ["on the line"] * 20 + ["below"] * 19 + [*map(str, range(561))]
    )
    result = heavy_hitters(frame(zip(values), "v string"), one_in=50)
    assert collect_sorted_tuples(result) == [
        ("hot", 400, 1000),
        ("on the line", 20, 1000),
    ]


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(frame, draw):
    rows = [(draw.choice(KEYS), row_id) for row_id in range(3000)] + [("single", 3000)]
    df = frame(rows, "key string, id bigint")

    def sample(source_df, seed):
        return collect_sorted_tuples(
            stratified_sample(source_df, ["key"], "id", 10, seed)
        )

    sampled = sample(df, seed=1)
    sizes = {
        (key, len(ids), math.ceil(len(ids) / 10))
        for key, ids in group_rows(rows).items()
    }
    assert Counter((key, *rest) for key, _, *rest in sampled) == {
        size: size[2] for size in sizes
    }
    assert len(set(sampled)) == len(sampled) and {row[:2] for row in sampled} <= set(
        rows
    )
    assert 0.4 < sum(row[1] < 1500 for row in sampled) / len(sampled) < 0.6
    assert sampled == sample(df.repartition(7), seed=1) != sample(df, seed=2)
