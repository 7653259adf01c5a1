"""Span utilities shared by the two operators that remove repeated text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.arrays import (
    flatten_list,
    to_list_array,
    merge_spans,
    offsets_to_row_indices,
    find_run_bounds,
)
from claimtide.llm.corpus import KEY, checkpoint, select_with_key, text_or_empty

SPANS_TYPE = "array<struct<start: int, end: int>>"
# Identifies an excerpt by document and start offset. Earlier excerpts sort first.
POSITION_KEY = [*KEY, "start"]


def sort_distinct_by_position(excerpts: pa.RecordBatch) -> pa.RecordBatch:
    """Sort and deduplicate ``excerpts`` by ``POSITION_KEY``, which duplicate input rows share."""
    position_columns = [excerpts[name].to_numpy() for name in POSITION_KEY]
    order = np.lexsort(position_columns[::-1])
    run_starts, _ = find_run_bounds(*(column[order] for column in position_columns))
    return excerpts.take(order[run_starts])


def with_spans(documents: DataFrame, span_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and ``spans`` collected from ``span_dfs``."""
    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    spans_by_doc = checkpoint(
        reduce(DataFrame.unionByName, span_dfs).groupBy(KEY).agg(spans), "spans"
    )
    texts = select_with_key(documents, "doc_id", text_or_empty())
    return texts.join(spans_by_doc, KEY, "left").select("doc_id", "text", "spans")


def merge_row_spans(
    spans: pa.ListArray,
) -> tuple[pa.ListArray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's spans, returning a list array plus flat row indices, starts and ends."""
    flat_spans, offsets = flatten_list(spans)
    bounds = (field.to_numpy() for field in flat_spans.flatten())
    rows, starts, ends = merge_spans(offsets_to_row_indices(offsets), *bounds)
    merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return (
        to_list_array(merged, np.searchsorted(rows, np.arange(len(offsets)))),
        rows,
        starts,
        ends,
    )
