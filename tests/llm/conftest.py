"""Shared fixtures for tests on small document DataFrames."""

import pytest

from tests.llm.texts import CLASHING_COLUMNS


@pytest.fixture
def documents(frame):
    """Return a factory for multi-partition (doc_id, text) DataFrames with clashing columns."""

    def make_documents(rows):
        extra_schema = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
        full_rows = [(*row, *CLASHING_COLUMNS) for row in rows]
        return frame(full_rows, f"doc_id bigint, text string, {extra_schema}").coalesce(
            3
        )

    return make_documents


@pytest.fixture
def shuffled_joins(configure):
    """Disable automatic broadcast joins so small tables use shuffle joins, as large ones do."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
