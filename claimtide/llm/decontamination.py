"""Detect benchmark contamination in training documents, including edited copies of items.

Uses seed-and-align, as in biological sequence search. A *seed* is the shortest rare n-gram starting
at a given word of an item, based on corpus word counts. Passages containing a seed are joined to
its items and verified with word-level Smith-Waterman alignment. Rarity is estimated from unigram
counts so that an item still counts as rare even if it has leaked many times.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm import arrays
from claimtide.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    checkpoint,
    select_with_key,
    to_keyed_rows,
    text_or_empty,
)
from claimtide.llm.hash_filter import BlockedBloomFilter
from claimtide.llm.tasks import Columns, map_batches
from claimtide.llm.words import Words

# Alignment score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, PENALTY = 2, 1

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Unicode ranges for Latin-1, general and CJK punctuation and spaces.
_OTHER_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection and seed selection.

    Alignment scores are measured in matching words. An alignment is a leak if its score reaches
    either ``similarity`` times the item length or ``sure_words``, and is at least ``least_words``.
    A seed has ``shortest_seed`` to ``longest_seed`` words, and is long enough once its probability
    of occurring by chance at a given position falls below ``seed_chance``. An item shorter than
    ``least_words`` leaks only as an exact copy, and only if the whole item is that rare.
    """

    similarity: float = 0.5
    sure_words: int = 13
    least_words: int = 6
    shortest_seed: int = 3
    longest_seed: int = 6
    seed_chance: float = 1e-9

    @property
    def seed_sizes(self) -> range:
        """The allowed seed lengths, in words."""
        return range(self.shortest_seed, self.longest_seed + 1)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the maximum ``similarity`` and ``leaks`` for each row.

    ``benchmark`` has ``item_id`` and ``text``, and may be of any size. Each leak has ``item_id``,
    ``similarity`` (1 for an exact copy) and the ``start`` and ``end`` word offsets of its best
    alignment in the document. Case and punctuation are ignored. Null and empty texts are never
    flagged, items shorter than ``rule.least_words`` must be rare and match in full, and duplicate
    items count once.
    """
    leak = F.struct("item_id", "similarity", "start", "end")
    doc_leaks = _compute_leaks(documents, benchmark, rule or LeakRule()).groupBy(KEY)
    doc_leaks = doc_leaks.agg(
        F.max("similarity").alias("best"), F.collect_list(leak).alias("leaks")
    )
    return (
        select_with_key(documents, "doc_id")
        .join(checkpoint(doc_leaks, "leaks"), KEY, "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("best", F.lit(0.0)).alias("similarity"),
            F.coalesce(F.sort_array("leaks"), F.array()).alias("leaks"),
        )
    )


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Drop the rows of ``documents`` that ``find_leaks`` would flag as contaminated."""
    contaminated_keys = (
        _compute_leaks(documents, benchmark, rule or LeakRule()).select(KEY).distinct()
    )
    return (
        to_keyed_rows(documents)
        .join(checkpoint(contaminated_keys, "leaks"), KEY, "left_anti")
        .select("row.*")
    )


def best_local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and that alignment's start and end in ``passage``.

    Each cell packs ``score * width + start``, so no traceback is needed to recover the start. Gaps
    along a row are handled with a running maximum, which allows each row to be vectorized.
    """
    width = len(passage) + 1
    initial_row = np.arange(width)
    match_score = MATCH * width
    penalty = PENALTY * width
    gap_costs = initial_row * penalty
    row = best = initial_row
    for word in item:
        cells = np.maximum(initial_row, row - penalty)
        cells[1:] = np.maximum(
            cells[1:], row[:-1] + np.where(passage == word, match_score, -penalty)
        )
        row = np.maximum.accumulate(cells + gap_costs) - gap_costs
        best = np.maximum(best, row)
    end = int(np.argmax(best // width))
    return *divmod(int(best[end]), width), end


def _compute_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return the ``KEY``, ``item_id``, ``similarity``, ``start`` and ``end`` of every leak."""
    texts = select_with_key(documents, text_or_empty())
    items = _hash_benchmark_items(benchmark)
    seeds = _build_seeds(items, texts, rule)
    length = F.size("item")
    short_length = F.when(length.between(1, rule.least_words - 1), length)
    max_length, short_lengths = items.agg(
        F.max(length), F.collect_set(short_length)
    ).first()
    # Context on each side of a seed must fit the longest item plus 50% for inserted words.
    context_size = math.ceil(1.5 * (max_length or 1))
    ngram_sizes = sorted({*rule.seed_sizes, *short_lengths})
    seed_filter = BlockedBloomFilter(seeds.select("seed"))
    extract_passages = partial(
        _extract_candidate_passages,
        seeds=seed_filter,
        sizes=ngram_sizes,
        reach=context_size,
    )
    schema = f"{KEY_SCHEMA}, offset int, passage array<bigint>, seeds array<bigint>"
    passages = _with_row_id(
        map_batches(texts, extract_passages, schema), "passage_number"
    )

    hits = passages.select("passage_number", F.explode("seeds").alias("seed"))
    pairs = hits.join(seeds, "seed").select("passage_number", "item_number").distinct()
    pairs = pairs.join(items, "item_number").join(passages, "passage_number")
    pairs = pairs.select(*KEY, "item_id", "item", "passage", "offset")
    schema = f"{KEY_SCHEMA}, item_id bigint, length int, score int, start int, end int"
    aligned = map_batches(pairs, _align_pairs, schema)

    score_in_words = F.col("score") / MATCH
    threshold = F.least(F.col("length") * rule.similarity, F.lit(rule.sure_words))
    alignment = F.struct(
        (score_in_words / F.col("length")).alias("similarity"), "start", "end"
    )
    # Short items only get a seed, and therefore only reach alignment, if they are rare.
    min_words = F.least(F.col("length"), F.lit(rule.least_words))
    leaks = aligned.where(score_in_words >= F.greatest(threshold, min_words))
    best_alignments = leaks.groupBy(*KEY, "item_id").agg(F.max(alignment).alias("best"))
    return best_alignments.select(*KEY, "item_id", "best.*")


def _split_words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
    return Words(pc.utf8_lower(normalized), _ASCII_SEPARATORS)


def _with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    return checkpoint(df.withColumn(id_col, F.monotonically_increasing_id()), id_col)


def _hash_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate benchmark items and tokenize each into an array of word hashes."""

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = _split_words(batch["text"])
        return batch["item_id"], arrays.to_list_array(
            words.hashes.view(np.int64), words.offsets
        )

    distinct_items = benchmark.select("item_id", text_or_empty()).distinct()
    items = map_batches(
        distinct_items, tokenize_batch, "item_id bigint, item array<bigint>"
    )
    return _with_row_id(items, "item_number")


def _build_seeds(items: DataFrame, texts: DataFrame, rule: LeakRule) -> DataFrame:
    """Return ``item_number`` and ``seed`` (the n-gram hash) for each item's rare n-grams."""
    words = items.select("item_number", F.posexplode("item").alias("position", "word"))
    counts = _count_words(texts, BlockedBloomFilter(words.select("word")))
    total_words = (
        counts.where(F.col("word").isNull()).agg(F.sum("count")).first()[0] or 0
    )
    surprisal = F.log((total_words + 1) / (F.coalesce("count", F.lit(0)) + 1)).alias(
        "surprisal"
    )
    ordered_words = F.sort_array(
        F.collect_list(F.struct("position", "word", surprisal))
    ).alias("words")
    scored_items = (
        words.join(counts, "word", "left").groupBy("item_number").agg(ordered_words)
    )
    seeds = map_batches(
        scored_items,
        partial(_find_rare_ngrams, rule=rule),
        "item_number bigint, seed bigint",
    )
    return checkpoint(seeds, "seeds")


def _count_words(texts: DataFrame, word_filter: BlockedBloomFilter) -> DataFrame:
    """Count each word that passes ``word_filter``. The null ``word`` row holds the corpus total."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        hashes = _split_words(batch["text"]).hashes
        words, counts = np.unique(
            hashes[word_filter.may_hold(hashes)], return_counts=True
        )
        return [*words.view(np.int64).tolist(), None], np.r_[counts, len(hashes)]

    counts = map_batches(texts.select("text"), count_batch, "word bigint, count bigint")
    return checkpoint(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


def _find_rare_ngrams(items: pa.RecordBatch, rule: LeakRule) -> Columns:
    """Find the shortest rare n-gram at each word position, falling back to the longest allowed.

    An item shorter than ``rule.least_words`` is its own seed if it is rare; otherwise it has none.
    """
    words, offsets = arrays.flatten_list(items["words"])
    hashes = words.field("word").to_numpy().view(np.uint64)
    cum_surprisal = np.r_[0, words.field("surprisal").to_numpy().cumsum()]
    row_indices = arrays.offsets_to_row_indices(offsets)
    lengths = np.diff(offsets)
    min_surprisal = -math.log(rule.seed_chance)
    seed_rows, seeds = [], []
    for size in range(1, rule.least_words):
        seed_rows.append(
            np.flatnonzero(
                (lengths == size) & (np.diff(cum_surprisal[offsets]) >= min_surprisal)
            )
        )
        seeds.append(
            arrays.hash_ngrams(hashes, size)[offsets[seed_rows[-1]]].view(np.int64)
        )
    starts = np.flatnonzero(lengths[row_indices] >= rule.least_words)
    for size in rule.seed_sizes:
        starts = starts[starts + size <= offsets[row_indices[starts] + 1]]
        is_seed = cum_surprisal[starts + size] - cum_surprisal[starts] >= min_surprisal
        is_seed |= size == np.minimum(lengths, rule.longest_seed)[row_indices[starts]]
        seed_rows.append(row_indices[starts[is_seed]])
        seeds.append(arrays.hash_ngrams(hashes, size)[starts[is_seed]].view(np.int64))
        starts = starts[~is_seed]
    return items["item_number"].take(np.concatenate(seed_rows)), np.concatenate(seeds)


def _extract_candidate_passages(
    batch: pa.RecordBatch, seeds: BlockedBloomFilter, sizes: list[int], reach: int
) -> Columns:
    """Extract each ``reach``-word chunk where a seed starts, plus ``reach`` words on each side."""
    words = _split_words(batch["text"])
    starts, hits = [], []
    for size in sizes:
        ngram_hashes = arrays.hash_ngrams(words.hashes, size)
        starts.append(np.flatnonzero(seeds.may_hold(ngram_hashes)))
        hits.append(ngram_hashes[starts[-1]].view(np.int64))
    order = np.argsort(np.concatenate(starts))
    starts = np.concatenate(starts)[order]
    hits = np.concatenate(hits)[order]

    row_indices = words.text_of(starts)
    chunk_indices = (starts - words.offsets[row_indices]) // reach
    run_starts, _ = arrays.find_run_bounds(row_indices, chunk_indices)
    row_indices = row_indices[run_starts]
    chunk_indices = chunk_indices[run_starts]
    passage_starts = np.maximum(chunk_indices - 1, 0) * reach
    lengths = (
        np.minimum((chunk_indices + 2) * reach, words.counts[row_indices])
        - passage_starts
    )
    word_hashes = words.hashes.view(np.int64)[
        arrays.concat_ranges(words.offsets[row_indices] + passage_starts, lengths)
    ]
    passages = arrays.to_list_array(word_hashes, arrays.lengths_to_offsets(lengths))
    hit_lists = arrays.to_list_array(hits, np.r_[run_starts, len(hits)])
    return (
        *batch.select(KEY).take(row_indices).columns,
        passage_starts,
        passages,
        hit_lists,
    )


def _align_pairs(pairs: pa.RecordBatch) -> Columns:
    *key_cols, items, passages, offsets = pairs.columns
    alignments = [
        best_local_alignment(item.values.to_numpy(), passage.values.to_numpy())
        for item, passage in zip(items, passages, strict=True)
    ]
    scores, *bounds = np.array(alignments).T
    return *key_cols, items.value_lengths(), scores, *(bounds + offsets.to_numpy())
