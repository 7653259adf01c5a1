"""Exact substring deduplication at the byte level using sharded suffix arrays.

A suffix array only finds duplicates within its shard, so identical windows must be co-located. A
window's *signature* is its minimizer: the minimum hash of its n-grams. Windows with a unique
signature cannot be duplicates and are filtered out. The rest are partitioned by their signature's
``home``, one of the text blocks in which it occurs. All windows of a duplicated passage share a
home block, so the passage is shuffled as a single fragment and indexed roughly once.

A home block whose fragments exceed the shard size is split. Each part is deduplicated locally,
and the first occurrences from all parts are compared in the next iteration.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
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
from claimtide.llm.spans import (
    POSITION_KEY,
    SPANS_TYPE,
    sort_distinct_by_position,
    merge_row_spans,
    with_spans,
)
from claimtide.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from claimtide.llm.tasks import Columns, map_batches, map_groups

_BYTE_HASHES = arrays.mix64(np.arange(1, 257) * arrays.GOLDEN_GAMMA.view(np.int64))
# Hashing stores several 64-bit values per byte and is fastest when they fit in the CPU cache.
_HASH_BLOCK_BYTES = 1 << 16


def remove_repeated_bytes(
    documents: DataFrame, window: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ID, or at a lower offset in the same one. Substrings
    are compared as UTF-8 bytes, may overlap, and never cross documents. Returns, for each row,
    ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes,
    which may end mid-character. Nothing is removed from null, empty or short texts, and duplicate
    rows are not matched against each other. ``shard_bytes`` controls the suffix array size and
    does not affect the result.
    """
    if not 1 <= window <= shard_bytes // 2:
        raise ValueError("window must be positive, and a shard must hold two windows")
    pieces = _split_into_pieces(
        select_with_key(documents, text_or_empty()), window, shard_bytes // 2
    )
    search = partial(_search_shards, window=window)
    schema = f"{KEY_SCHEMA}, start int, end int, text binary"
    duplicate_spans, gram = [], max(1, window // 3)
    while not duplicate_spans or not pieces.isEmpty():
        # Blocks are small enough that each iteration at least halves the parts per home block.
        fragments = _find_candidate_fragments(
            pieces, window, gram, block=shard_bytes // (2 * window)
        )
        shards = _assign_shards(fragments, shard_bytes)
        results = checkpoint(
            map_groups(shards, "shard", search, schema, shard_bytes), "repeats"
        )
        duplicate_spans.append(results.where(F.col("text").isNull()))
        pieces = results.where(F.col("text").isNotNull()).drop("end")
        gram = window
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
    return map_batches(with_spans(documents, duplicate_spans), _remove_spans, schema)


def _split_into_pieces(
    texts: DataFrame, window: int, windows_per_piece: int
) -> DataFrame:
    """Cast texts to binary and split them into overlapping pieces so each window lies in one."""
    binary_texts = texts.withColumn("text", F.col("text").cast("binary"))
    starts = F.sequence(F.lit(0), F.length("text") - window, F.lit(windows_per_piece))
    pieces = F.transform(
        starts,
        lambda start: F.struct(
            start.alias("start"),
            F.substring("text", start + 1, windows_per_piece + window - 1).alias(
                "text"
            ),
        ),
    )
    return binary_texts.where(F.length("text") >= window).select(*KEY, F.inline(pieces))


def _find_candidate_fragments(
    pieces: DataFrame, window: int, gram: int, block: int
) -> DataFrame:
    """Return fragments of ``pieces`` that may contain duplicate windows, each with its ``home``."""
    find_runs = partial(_find_signature_runs, window=window, gram=gram)
    schema = (
        f"{KEY_SCHEMA}, start int, first int, windows int, signature bigint, uses int"
    )
    runs = checkpoint(
        map_batches(pieces, find_runs, schema, _HASH_BLOCK_BYTES), "signatures"
    )

    # Order block IDs by document first, so that adjacent signatures map to the same document.
    block_id = F.shiftleft(F.xxhash64(*KEY), 24).bitwiseXOR(
        F.expr(f"(start + first) div {block}")
    )
    home_blocks = runs.groupBy("signature").agg(
        F.min(block_id).alias("home"), F.sum("uses").alias("n")
    )
    home_blocks = checkpoint(home_blocks.where(F.col("n") > 1).drop("n"), "homes")
    shared_runs = F.sort_array(
        F.collect_set(F.struct("first", "windows", "home"))
    ).alias("runs")
    shared_runs = checkpoint(
        runs.join(home_blocks, "signature").groupBy(POSITION_KEY).agg(shared_runs),
        "shared-runs",
    )

    candidates = pieces.join(shared_runs, POSITION_KEY).dropDuplicates(POSITION_KEY)
    schema = f"{KEY_SCHEMA}, start int, text binary, home bigint"
    return checkpoint(
        map_batches(candidates, partial(_extract_runs, window=window), schema),
        "fragments",
    )


def _find_signature_runs(pieces: pa.RecordBatch, window: int, gram: int) -> Columns:
    """Find runs of windows with the same signature; ``uses`` is 2 if it recurs within the run."""
    data, offsets = arrays.flatten_bytes(pieces["text"])
    hashes = arrays.hash_ngrams(_BYTE_HASHES.take(np.frombuffer(data, np.uint8)), gram)
    minimizer_idx = arrays.sliding_window_argmin(hashes, window - gram + 1)
    # Windows starting in odd-numbered segments would cross a piece boundary.
    segment_ends = np.column_stack([offsets[1:] - window + 1, offsets[1:]]).ravel()[:-1]
    change_points, _ = arrays.find_run_bounds(hashes[minimizer_idx])
    bounds = np.union1d(change_points, segment_ends)
    rows, crosses_piece = np.divmod(
        np.searchsorted(segment_ends, bounds[:-1], "right"), 2
    )
    rows, starts, ends = (
        values[crosses_piece == 0] for values in (rows, bounds[:-1], bounds[1:])
    )
    uses = 1 + (minimizer_idx[starts] != minimizer_idx[ends - 1])
    key_cols = pieces.select(POSITION_KEY).take(rows).columns
    return (
        *key_cols,
        starts - offsets[rows],
        ends - starts,
        hashes[minimizer_idx[starts]].view(np.int64),
        uses,
    )


def _extract_runs(pieces: pa.RecordBatch, window: int) -> Columns:
    """Merge adjacent runs that share a piece and a home block, and extract their bytes."""
    runs, run_offsets = arrays.flatten_list(pieces["runs"])
    run_starts, window_counts, home_blocks = (
        field.to_numpy() for field in runs.flatten()
    )
    rows = arrays.offsets_to_row_indices(run_offsets)
    window_offsets = arrays.lengths_to_offsets(window_counts)
    start_idx, end_idx = arrays.find_run_bounds(
        rows, home_blocks, run_starts - window_offsets[:-1]
    )
    lengths = window_offsets[end_idx] - window_offsets[start_idx] + window - 1
    return (
        *_excerpts(pieces, rows[start_idx], run_starts[start_idx], lengths),
        home_blocks[start_idx],
    )


def _excerpts(
    pieces: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Columns:
    """Return the ``POSITION_KEY`` and bytes of slices at byte offsets ``starts`` within pieces."""
    data, offsets = arrays.flatten_bytes(pieces["text"])
    content = np.frombuffer(data, np.uint8)[
        arrays.concat_ranges(offsets[rows] + starts, lengths)
    ]
    texts = arrays.to_binary_array(content, arrays.lengths_to_offsets(lengths))
    return (
        *pieces.select(KEY).take(rows).columns,
        pieces["start"].to_numpy()[rows] + starts,
        texts,
    )


def _assign_shards(fragments: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign fragments to shards by ``home``, salting the key to split oversized groups."""
    n_parts = F.ceil(F.sum(F.length("text")) / shard_bytes).alias("parts")
    oversized = checkpoint(
        fragments.groupBy("home").agg(n_parts).where(F.col("parts") > 1), "parts"
    )
    shard_id = F.xxhash64("home", F.pmod(F.xxhash64(*POSITION_KEY), "parts"))
    return fragments.join(oversized, "home", "left").select(
        *POSITION_KEY,
        "text",
        shard_id.alias("shard"),
        F.col("parts").isNotNull().alias("is_part"),
    )


def _search_shards(fragments: pa.RecordBatch, window: int) -> Columns:
    """Return duplicate spans (null text) and unresolved spans of split home blocks (with text)."""
    fragments = sort_distinct_by_position(fragments)
    data, offsets = arrays.flatten_bytes(fragments["text"])
    window_counts = np.diff(offsets) - window + 1
    is_window_start = np.zeros(len(data), bool)
    is_window_start[arrays.concat_ranges(offsets[:-1], window_counts)] = True

    # Suffixes starting with the same window are adjacent; the lowest offset is the first occurrence.
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(data, suffix_array) < window)[suffix_array]
    )
    earliest = np.minimum.reduceat(
        np.where(is_window_start[suffix_array], suffix_array, len(data)), group_starts
    )
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffix_array] = suffix_array > np.repeat(
        earliest, np.diff(group_starts, append=len(data))
    )

    rows = arrays.offsets_to_row_indices(offsets)
    run_starts, run_ends = arrays.find_run_bounds(rows, is_window_start, is_duplicate)
    is_part = fragments["is_part"].to_numpy(zero_copy_only=False)
    should_emit = is_window_start[run_starts] & (
        is_duplicate[run_starts] | is_part[rows[run_starts]]
    )
    run_starts, lengths = (
        run_starts[should_emit],
        (run_ends - run_starts)[should_emit] + window - 1,
    )
    is_unresolved = ~is_duplicate[run_starts]
    rows = rows[run_starts]
    *key_cols, starts, texts = _excerpts(
        fragments, rows, run_starts - offsets[rows], lengths * is_unresolved
    )
    texts = texts.take(pa.array(np.arange(len(texts)), mask=~is_unresolved))
    return *key_cols, starts, starts + lengths, texts


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = arrays.flatten_bytes(batch["text"])
    spans, rows, starts, ends = merge_row_spans(batch["spans"])
    cleaned = arrays.remove_byte_ranges(
        data, offsets, offsets[rows] + starts, offsets[rows] + ends
    )
    n_removed = arrays.row_sums(ends - starts, arrays.flatten_list(spans)[1])
    return batch["doc_id"], np.diff(offsets), n_removed, spans, cleaned
