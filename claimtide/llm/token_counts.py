"""Token counting, budget checks and truncation using a table of exact per-prefix token counts.

Truncating a text after its n-th token does not always give a prefix with n tokens, or the longest
such prefix. The table gives exact counts and prefix lengths for any budget without re-encoding.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.arrays import to_list_array
from claimtide.llm.corpus import text_or_empty
from claimtide.llm.encoder import broadcast_tokenizer
from claimtide.llm.prefix_bpe import counter_for
from claimtide.llm.tasks import Columns, map_batches


def count_tokens(
    documents: DataFrame, tokenizer: str | Path, budget: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` per row.

    ``tokenizer`` is the JSON file of a lowercasing BPE tokenizer with end-of-word markers. No
    special tokens are added, and one that appears literally in a text counts as a single token.
    ``fitting_chars`` is the length of the longest prefix of the NFC-normalized text with at most
    ``budget`` tokens. Null, empty and blank texts have no tokens. Rows are processed
    independently, without a shuffle.
    """

    def summarise(
        batch: pa.RecordBatch, _, counts: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        totals = counts[offsets[1:] - 1]
        within_budget = np.flatnonzero(counts <= budget)
        fitting_chars = (
            within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
            - offsets[:-1]
        )
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            totals,
            totals > budget,
            fitting_chars,
        )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars int"
    return _map_prefix_tables(documents, tokenizer, summarise, schema)


def build_prefix_token_tables(documents: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Return ``doc_id``, NFC ``text`` and ``prefix_tokens``, the token count of each ``text[:i]``.

    Persist the result to use ``prefix_token_count`` and ``truncate_to_budget`` later without a
    tokenizer.
    """

    def to_columns(
        batch: pa.RecordBatch, texts: list[str], *table: np.ndarray
    ) -> Columns:
        return batch["doc_id"], texts, to_list_array(*table)

    schema = "doc_id bigint, text string, prefix_tokens array<int>"
    return _map_prefix_tables(documents, tokenizer, to_columns, schema)


def prefix_token_count(num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters.

    Use on the output of ``build_prefix_token_tables``.
    """
    return F.get(
        "prefix_tokens", F.least(F.lit(num_chars), F.size("prefix_tokens") - 1)
    )


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of the text with at most ``budget`` tokens.

    Use on the output of ``build_prefix_token_tables``.
    """
    lengths = F.transform(
        "prefix_tokens", lambda count, length: F.when(count <= budget, length)
    )
    return F.left("text", F.array_max(lengths))


def _map_prefix_tables(
    documents: DataFrame,
    tokenizer: str | Path,
    to_columns: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        counter = counter_for(tokenizer_broadcast.value)
        texts = [counter.composed(text) for text in batch["text"].to_pylist()]
        return to_columns(batch, texts, *counter.count(texts))

    return map_batches(documents.select("doc_id", text_or_empty()), count_batch, schema)
