"""Tests that run the operators on the sample corpus with production settings."""

import hashlib
import struct
import zlib
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest

from claimtide.llm import queries
from claimtide.statements import get_sql_statement
from tests.llm.test_personal_data import REFERENCE_RULES, reference_spans
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, load_reference_encoder
from tests.llm.texts import same_rows


def read_column_by_key(data_dir, table_name, column):
    """Read a column into a dict keyed by the table's first column."""
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
    )


@pytest.fixture
def texts(small_sample):
    return read_column_by_key(small_sample, "documents", "text")


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copy_documents,
        queries.repeated_passage_removal,
        queries.repeated_byte_removal,
    ],
)
def test_query_matches_reference_sql(spark, small_sample, query):
    result_df = query(spark, small_sample)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_sample}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_sql_statement(query))
        assert result_df.columns == expected.columns
        assert same_rows(result_df.collect(), expected.fetchall())


def test_personal_data_digests(spark, small_sample, texts):
    results = queries.personal_data_spans(spark, small_sample).collect()
    assert len(results) == len(texts) and any(row.spans for row in results)
    for row in results:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]


def test_token_counts_and_record_digests(spark, small_sample, texts):
    encode = load_reference_encoder(WORD_BPE)
    counts_df = queries.document_token_counts(spark, small_sample).select(
        "doc_id", "n_tokens"
    )
    assert dict(counts_df.collect()) == {
        doc_id: len(encode(text)) for doc_id, text in texts.items()
    }

    sequences = [
        [*ids, 0] for ids in map(load_reference_encoder(BYTE_BPE), texts.values())
    ]
    lengths = [len(ids) for ids in sequences]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in sequences]
    expected = zip(
        texts, accumulate(lengths, initial=0), lengths, checksums, strict=False
    )
    assert same_rows(
        queries.token_record_readback(spark, small_sample).collect(), expected
    )


def test_detects_all_verbatim_benchmark_leaks(spark, small_sample, texts):
    items = read_column_by_key(small_sample, "benchmark", "text").values()
    leaked_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = (
        queries.benchmark_leaks(spark, small_sample).where("contaminated").collect()
    )
    assert (
        leaked_ids
        and leaked_ids <= {row.doc_id for row in flagged}
        and len(flagged) < 2 * len(leaked_ids)
    )


def test_quality_predictions_are_accurate_on_held_out_documents(spark, large_sample):
    labels = read_column_by_key(large_sample, "labels", "quality")
    scored = queries.quality_scores(spark, large_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in eval_rows)
        >= 0.97 * len(eval_rows)
        > 50
    )


def test_languages_are_identified_and_mixed_to_target_weights(spark, large_sample):
    languages = read_column_by_key(large_sample, "documents", "lang")
    rates = queries.language_mixture(spark, large_sample).collect()
    is_correct = [row.posteriors[languages[row.doc_id]] > 0.5 for row in rates]
    assert sum(is_correct) > 0.97 * len(rates)
    total_tokens = sum(row.n_tokens for row in rates)
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        tokens = sum(
            row.rate * row.n_tokens
            for row in rates
            if languages[row.doc_id] == language
        )
        assert tokens == pytest.approx(weight * total_tokens, rel=0.02)
