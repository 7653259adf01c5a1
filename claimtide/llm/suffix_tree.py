"""Build word-level suffix subtrees top-down and find repeats at their deep nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from claimtide.llm.arrays import flatten_list


def iter_internal_nodes(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a trie of the given strings level by level, until no two share a path.

    String ``i`` has ``lengths[i]`` symbols, read from ``starts[i]`` in the direction ``step``.
    For each depth from 0, yields the leaves that are still under an internal node, in ascending
    order, and the ids of those nodes. A leaf is not processed further once its path is unique.
    """
    alphabet_size = int(symbols.max(initial=0)) + 1
    leaves = np.arange(len(starts))
    nodes = np.zeros(len(starts), np.int64)
    depth = 0
    while len(leaves):
        yield leaves, nodes
        has_next = lengths[leaves] > depth
        leaves, nodes = leaves[has_next], nodes[has_next]
        nodes, _ = pd.factorize(
            nodes * alphabet_size + symbols[starts[leaves] + step * depth]
        )
        is_shared = np.bincount(nodes)[nodes] > 1
        leaves = leaves[is_shared]
        nodes = nodes[is_shared]
        depth = depth + 1


def find_repeated_windows(
    excerpts: pa.StringArray, context_lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the excerpt index and word offset of each window also found in an earlier excerpt.

    Excerpt ``i`` contains a suffix that starts after ``context_lengths[i]`` words of left context.
    Leaves under a node at depth ``d`` share their next ``d`` words. They match on a full window if
    they also share the preceding ``window - d`` words, which is checked with a second tree built
    over the reversed contexts.
    """
    words, offsets = flatten_list(pc.ascii_split_whitespace(excerpts))
    symbols = words.dictionary_encode().indices.to_numpy()
    context_lengths = context_lengths.astype(np.int64)
    starts = offsets[:-1] + context_lengths
    levels = list(iter_internal_nodes(symbols, starts, offsets[1:] - starts))
    min_depth = window - int(context_lengths.max(initial=0))

    left_lengths = np.zeros_like(context_lengths)
    if min_depth < len(levels):
        deep_leaves, _ = levels[min_depth]
        left_lengths[deep_leaves] = context_lengths[deep_leaves]
    matches = [np.zeros((2, 0), np.int64)]
    for left_depth, left_level in enumerate(
        iter_internal_nodes(symbols, starts - 1, left_lengths, step=-1)
    ):
        if window - left_depth < len(levels):
            duplicates = _find_duplicate_leaves(
                levels[window - left_depth], left_level, len(context_lengths)
            )
            matches.append(
                np.stack([duplicates, context_lengths[duplicates] - left_depth])
            )
    return tuple(np.hstack(matches))


def _find_duplicate_leaves(
    right: tuple[np.ndarray, np.ndarray],
    left: tuple[np.ndarray, np.ndarray],
    num_leaves: int,
) -> np.ndarray:
    """Return the leaves that share both their left and right nodes with a lower-indexed leaf."""
    (leaves, nodes), (left_leaves, left_nodes) = right, left
    left_node_by_leaf = np.full(num_leaves, -1)
    left_node_by_leaf[left_leaves] = left_nodes
    in_both = left_node_by_leaf[leaves] >= 0
    leaves = leaves[in_both]
    return leaves[
        pd.Index(nodes[in_both] * num_leaves + left_node_by_leaf[leaves]).duplicated()
    ]
