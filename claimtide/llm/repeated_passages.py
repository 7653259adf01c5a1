"""Remove repeated word passages using prefix-partitioned suffix trees.

The full suffix tree of the corpus is never built. Each prefix is extended one word at a time until
the suffixes that start with it fit in memory, and each resulting group is built as one subtree in
one task (Mansour et al., "ERA", 2011). Repeats are found by extending a subtree's deep internal
nodes to the left.

The tree is sparse. Each word window is represented by the suffix at its *anchor* (minimizer), the
short n-gram in the window with the smallest hash. Identical windows have the same anchor and
adjacent windows usually share one, so indexing about one suffix in eight finds every repeat. If an
anchor is itself too frequent for one group, its windows are indexed as individual suffixes in a
second tree, where prefixes can extend to the full window. Hashes are used only for partitioning;
the trees compare the actual words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm import arrays
from claimtide.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    checkpoint,
    select_with_key,
    text_or_empty,
)
from claimtide.llm.hash_filter import BlockedBloomFilter
from claimtide.llm.spans import (
    SPANS_TYPE,
    sort_distinct_by_position,
    merge_row_spans,
    with_spans,
)
from claimtide.llm.suffix_tree import find_repeated_windows
from claimtide.llm.tasks import Columns, map_batches, map_groups, map_partitions
from claimtide.llm.words import Words

# An excerpt is a suffix plus its left context. Null text marks a window known to be a repeat.
_EXCERPT_SCHEMA = f"{KEY_SCHEMA}, start int, lead int, prefix int, text string"
_EXCERPT_COLUMNS = [*KEY, "start", "lead", "prefix", "text"]
_FOREST_BYTES, _EXCERPTS_AT_ONCE = 4 << 20, 30_000
# Target sample size for a full group, and the minimum sample size for estimating a group's size.
_DRAWS_PER_GROUP, _LEAST_DRAWS = 256, 8


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    group_suffixes: int = 50_000,
    passes: int = 3,
) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also occur earlier.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the
    same document. Windows are matched against the original input, and words are split on ASCII
    whitespace. For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the maximal removed
    ``spans`` as word offsets, and the remaining ``text``. Nothing is removed from null, empty or
    short texts, and duplicate rows do not count as repeats of each other.

    ``group_suffixes`` is the approximate maximum number of leaves per subtree. The suffixes and
    their contexts are about three times the size of the texts, so the subtrees are built in
    ``passes`` passes, with only one pass on disk at a time. Neither parameter affects the result.
    """
    if min(window, group_suffixes, passes) < 1:
        raise ValueError("window, group_suffixes and passes must be positive")
    texts = select_with_key(documents, text_or_empty())
    plan = _plan_groups(texts, window, group_suffixes, passes)
    span_dfs = []
    for pass_index in range(passes):
        excerpts = map_partitions(
            texts, partial(plan.deal, pass_index), _EXCERPT_SCHEMA
        )
        find_spans = partial(_find_repeated_spans, window=window)
        schema = f"{KEY_SCHEMA}, start int, end int"
        repeats = map_groups(excerpts, "prefix", find_spans, schema, _FOREST_BYTES)
        span_dfs.append(checkpoint(repeats, "repeats"))
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
    return map_batches(with_spans(documents, span_dfs), _remove_spans, schema)


class _Suffixes(NamedTuple):
    """Suffixes at word indices ``starts``, each covering ``windows`` windows from ``firsts``."""

    starts: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray

    def where(self, selection: np.ndarray | slice) -> _Suffixes:
        return _Suffixes(*(column[selection] for column in self))


@dataclass(frozen=True)
class _PartitionPlan:
    """Defines which suffixes are indexed and which prefixes are hot (too frequent for one group)."""

    window: int
    passes: int
    crowded_anchors: BlockedBloomFilter | None = None
    crowded_windows: BlockedBloomFilter | None = None

    @property
    def anchor_words(self) -> int:
        return max(1, self.window // 3)

    def anchored(self, words: Words) -> _Suffixes:
        """Return one suffix for each run of windows that share an anchor."""
        window_starts = words.window_starts(self.window)
        ngram_hashes = arrays.hash_ngrams(words.hashes, self.anchor_words)
        anchors = arrays.sliding_window_argmin(
            ngram_hashes, self.window - self.anchor_words + 1
        )[window_starts]
        run_starts, run_ends = arrays.find_run_bounds(anchors)
        return _Suffixes(
            anchors[run_starts], window_starts[run_starts], run_ends - run_starts
        )

    def unanchored(self, words: Words) -> _Suffixes:
        """Return one suffix for each window whose full anchor is a hot prefix."""
        anchored = self.anchored(words)
        _, is_hot = _hash_prefixes(
            words, anchored, self.anchor_words, self.crowded_anchors
        )
        return _explode_windows(anchored.where(is_hot))

    def deal(
        self, pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Yield the partition's excerpts whose groups are assigned to ``pass_index``.

        A group whose prefix spans the full window cannot be split further, but its suffixes are
        all identical. They are deduplicated map-side: each task emits only its earliest one in
        full and marks the rest as known repeats.
        """
        earliest = []
        for batch in batches:
            words = Words(batch["text"])
            for suffixes, groups, is_hot_window in self._grouped(words):
                in_pass = (groups >> 32) % self.passes == pass_index
                for excerpts in self._excerpts(
                    batch, words, suffixes.where(in_pass), groups[in_pass]
                ):
                    if is_hot_window:
                        combined = sort_distinct_by_position(
                            pa.concat_batches([*earliest, excerpts])
                        )
                        *earliest, excerpts = _deduplicate_excerpts(
                            combined, self.window
                        )
                    yield excerpts.columns
        yield from (buffered.columns for buffered in earliest)

    def _grouped(self, words: Words) -> Iterator[tuple[_Suffixes, np.ndarray, bool]]:
        """Yield suffixes, their prefix hashes, and whether the prefixes are hot full windows."""
        suffixes = self.anchored(words)
        groups, is_hot = _hash_prefixes(
            words, suffixes, self.anchor_words, self.crowded_anchors
        )
        yield suffixes.where(~is_hot), groups[~is_hot], False
        suffixes = _explode_windows(suffixes.where(is_hot))
        groups, is_hot = _hash_prefixes(
            words, suffixes, self.window, self.crowded_windows
        )
        yield suffixes.where(~is_hot), groups[~is_hot], False
        yield suffixes.where(is_hot), groups[is_hot], True

    def _excerpts(
        self,
        batch: pa.RecordBatch,
        words: Words,
        suffixes: _Suffixes,
        groups: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Extract excerpts in chunks to bound memory use, since they overlap heavily."""
        for chunk_start in range(0, len(groups), _EXCERPTS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _EXCERPTS_AT_ONCE)
            starts, first_words, window_counts = suffixes.where(chunk)
            rows = words.text_of(first_words)
            byte_starts, byte_ends = (
                words.starts[first_words],
                words.ends[first_words + window_counts + self.window - 2],
            )
            texts = [
                words.data[a:b]
                for a, b in zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
            ]
            columns = [
                *batch.select(KEY).take(rows).columns,
                first_words - words.offsets[rows],
                starts - first_words,
                groups[chunk].astype(np.int32),
                pa.array(texts, pa.binary()).view(pa.string()),
            ]
            yield pa.record_batch(columns, _EXCERPT_COLUMNS)


def _explode_windows(suffixes: _Suffixes) -> _Suffixes:
    starts = arrays.concat_ranges(suffixes.firsts, suffixes.windows)
    return _Suffixes(starts, starts, np.ones_like(starts))


def _hash_prefixes(
    words: Words,
    suffixes: _Suffixes,
    max_length: int,
    hot_prefixes: BlockedBloomFilter | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each suffix's shortest non-hot prefix, and a mask of those with none."""
    prefixes = np.zeros(len(suffixes.starts), np.uint64)
    active = np.arange(len(prefixes))
    for depth in range(max_length):
        extended = arrays.mix64(
            prefixes[active] + words.hashes[suffixes.starts[active] + depth]
        )
        prefixes[active] = extended
        active = active[hot_prefixes.may_hold(extended)] if hot_prefixes else active[:0]
    return prefixes, np.bincount(active, minlength=len(prefixes)) > 0


def _plan_groups(
    texts: DataFrame, window: int, group_suffixes: int, passes: int
) -> _PartitionPlan:
    """Find hot prefixes: those with more suffixes than fit in memory or than the per-task mean."""
    num_tasks = passes * int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_rate = min(1.0, _DRAWS_PER_GROUP / group_suffixes)
    plan = _PartitionPlan(window, passes)
    counts = _count_prefixes(texts, plan.anchored, plan.anchor_words, sample_rate)
    sample_size = counts.where(F.col("length") == 1).agg(F.sum("count")).first()[0] or 0
    is_hot = F.col("count") > min(
        group_suffixes * sample_rate, max(sample_size / num_tasks, _LEAST_DRAWS)
    )

    hot_prefixes = counts.where(is_hot)
    plan = replace(
        plan, crowded_anchors=BlockedBloomFilter(hot_prefixes.select("prefix"))
    )
    if hot_prefixes.where(F.col("length") == plan.anchor_words).isEmpty():
        return plan
    hot_prefixes = _count_prefixes(texts, plan.unanchored, window, sample_rate).where(
        is_hot
    )
    return replace(
        plan, crowded_windows=BlockedBloomFilter(hot_prefixes.select("prefix"))
    )


def _count_prefixes(
    texts: DataFrame,
    get_suffixes: Callable[[Words], _Suffixes],
    max_length: int,
    sample_rate: float,
) -> DataFrame:
    """Sample suffixes at ``sample_rate`` and return a ``count`` per ``prefix`` and ``length``."""

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            words = Words(batch["text"])
            starts = get_suffixes(words).starts
            starts = starts[rng.random(len(starts)) < sample_rate]
            prefixes = np.zeros((max_length + 1, len(starts)), np.uint64)
            for depth in range(max_length):
                prefixes[depth + 1] = arrays.mix64(
                    prefixes[depth] + words.hashes[starts + depth]
                )
            lengths = np.repeat(np.arange(1, max_length + 1), len(starts))
            yield prefixes[1:].ravel().view(np.int64), lengths

    samples = map_partitions(
        texts.select("text"), sample_prefixes, "prefix bigint, length int"
    )
    return checkpoint(samples.groupBy("prefix", "length").count(), "prefix-counts")


def _deduplicate_excerpts(
    excerpts: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split single-window excerpts into first occurrences and known repeats."""
    duplicates, _ = find_repeated_windows(
        excerpts["text"], excerpts["lead"].to_numpy(), window
    )
    *position_columns, lead, _, _ = excerpts.take(duplicates).columns
    doc_hashes = arrays.mix64(
        position_columns[0].to_numpy() ^ position_columns[1].to_numpy()
    ).astype(np.int32)
    repeats = [
        *position_columns,
        lead,
        doc_hashes,
        pa.nulls(len(duplicates), pa.string()),
    ]
    earliest = excerpts.filter(np.bincount(duplicates, minlength=len(excerpts)) == 0)
    return earliest, pa.record_batch(repeats, _EXCERPT_COLUMNS)


def _find_repeated_spans(groups: pa.RecordBatch, window: int) -> Columns:
    """Build the subtrees for a batch of complete groups and return the repeated word spans."""
    groups = sort_distinct_by_position(groups)
    is_known_repeat = groups["text"].is_null().to_numpy(zero_copy_only=False)
    known_repeats = np.flatnonzero(is_known_repeat)
    leaves = np.flatnonzero(~is_known_repeat)
    duplicates, offsets = find_repeated_windows(
        pc.drop_null(groups["text"]), groups["lead"].to_numpy()[leaves], window
    )
    rows = np.r_[leaves[duplicates], known_repeats]
    starts = (
        groups["start"].to_numpy()[rows] + np.r_[offsets, np.zeros_like(known_repeats)]
    )
    run_starts, run_ends = arrays.find_run_bounds(
        *(groups[name].to_numpy() for name in KEY)
    )
    doc_rows = np.repeat(run_starts, run_ends - run_starts)[rows]
    doc_rows, starts, ends = arrays.merge_spans(doc_rows, starts, starts + window)
    return *groups.select(KEY).take(doc_rows).columns, starts, ends


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Remove the words in each span, along with their trailing whitespace."""
    words = Words(batch["text"])
    spans, rows, starts, ends = merge_row_spans(batch["spans"])
    word_starts = np.r_[words.starts, len(words.data)]
    byte_starts = word_starts[words.offsets[rows] + starts]
    byte_ends = np.minimum(
        word_starts[words.offsets[rows] + ends], words.byte_offsets[rows + 1]
    )
    text = arrays.remove_byte_ranges(
        words.data, words.byte_offsets, byte_starts, byte_ends
    ).view(pa.string())
    removed_counts = arrays.row_sums(ends - starts, arrays.flatten_list(spans)[1])
    return batch["doc_id"], words.counts, removed_counts, spans, text
