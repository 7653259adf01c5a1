"""Tests for prefix token counts, the cached encoder and record files, against ``tokenizers``."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from claimtide.llm.encoder import Encoder, get_tokenizer_path
from claimtide.llm.prefix_bpe import PrefixCounter
from claimtide.llm.token_counts import (
    count_tokens,
    build_prefix_token_tables,
    prefix_token_count,
    truncate_to_budget,
)
from claimtide.llm.token_records import (
    encode_record,
    read_token_records,
    write_token_records,
)
from tests.llm.texts import (
    sort_by_id,
    make_edge_case_rows,
    generate_words,
    same_rows,
    generate_tricky_texts,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def read_tokenizer_definition(name):
    return get_tokenizer_path(name).read_text(encoding="utf-8")


def test_prefix_counts_match_reference_encoder():
    counter = PrefixCounter(read_tokenizer_definition(WORD_BPE))
    encode = load_reference_encoder(WORD_BPE)
    raw_texts = [
        "",
        "a" * 70,
        "ha" * 40,
        "!" * 50,
        "".join(generate_words(1, 30)),
        *generate_tricky_texts(700),
    ]
    texts = [counter.composed(text) for text in raw_texts]
    counts, offsets = counter.count(texts)
    for raw_text, text, prefix_counts in zip(
        raw_texts, texts, np.split(counts, offsets[1:-1]), strict=True
    ):
        assert prefix_counts.tolist() == [
            len(encode(text[:end])) for end in range(len(text) + 1)
        ], text
        assert prefix_counts[-1] == len(encode(raw_text))
    assert counter.count([" ", ""])[0].tolist() == [0, 0, 0]


def test_prefix_counter_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        PrefixCounter(read_tokenizer_definition(BYTE_BPE))


def test_edge_case_token_counts_match_reference_encoder(documents):
    encode = load_reference_encoder(WORD_BPE)
    rows = [*enumerate(generate_tricky_texts(20)), *make_edge_case_rows()]
    actual = (
        count_tokens(documents(rows), get_tokenizer_path(WORD_BPE))
        .drop("fitting_chars")
        .collect()
    )
    sizes = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert same_rows(actual, [(*row, row[2] > 2048) for row in sizes])
    assert count_tokens(documents([]), get_tokenizer_path(WORD_BPE)).count() == 0


def test_truncation_returns_longest_prefix_within_budget(documents):
    encode = load_reference_encoder(WORD_BPE)
    docs_df = documents(list(enumerate(["", *generate_tricky_texts(30)])))
    prefix_tables_df = build_prefix_token_tables(docs_df, get_tokenizer_path(WORD_BPE))
    count_rows = sorted(
        count_tokens(docs_df, get_tokenizer_path(WORD_BPE), budget=6).collect()
    )
    result_df = prefix_tables_df.select(
        "doc_id", "text", truncate_to_budget(6), prefix_token_count(9)
    )
    for doc_id, text, truncated, n_tokens in result_df.collect():
        max_length = max(
            end for end in range(len(text) + 1) if len(encode(text[:end])) <= 6
        )
        assert (truncated, n_tokens) == (text[:max_length], len(encode(text[:9])))
        assert count_rows[doc_id].fitting_chars == max_length


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_cached_encoder_matches_reference_encoder(name):
    encoder = Encoder(read_tokenizer_definition(name))
    encode = load_reference_encoder(name)
    for texts in (
        ["", *generate_tricky_texts(3_000)],
        generate_tricky_texts(500),
        [""],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == list(
            map(encode, texts)
        )


@pytest.fixture
def written(documents, tmp_path):
    rows = [
        (500 - 3 * i, text) for i, text in enumerate(generate_tricky_texts(120))
    ] + make_edge_case_rows()
    output_dir = tmp_path / "token records"
    write_token_records(
        documents(rows), output_dir, get_tokenizer_path(BYTE_BPE), shard_bytes=2_000
    )
    return rows, output_dir


def test_records_round_trip_in_id_or_shuffled_order(spark, written):
    (rows, output_dir), encode = written, load_reference_encoder(BYTE_BPE)
    # Simulate a partial file left behind by a failed task.
    (output_dir / "0000000-000000-lost.records").write_bytes(b"torn")
    records = read_token_records(spark, output_dir).collect()
    assert same_rows(
        [(r.doc_id, r.ids) for r in records], [(i, [*encode(t), 0]) for i, t in rows]
    )
    assert [row.doc_id for row in records] == [doc_id for doc_id, _ in sort_by_id(rows)]
    assert [row.start for row in records] == [
        0,
        *accumulate(len(row.ids) for row in records),
    ][:-1]

    shuffled = read_token_records(spark, output_dir, shuffle_seed=0).collect()
    assert (
        shuffled != records and sorted(shuffled, key=lambda row: row.start) == records
    )
    assert read_token_records(spark, output_dir, shuffle_seed=0).collect() == shuffled


def test_heavily_duplicated_row_is_written_by_multiple_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = spark.range(0, 900, numPartitions=9).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    write_token_records(duplicates_df, tmp_path, get_tokenizer_path(BYTE_BPE))
    starts = [row.start for row in read_token_records(spark, tmp_path).collect()]
    assert starts == [*range(0, 2_700, 3)] and len([*tmp_path.glob("*.records")]) == 3


def test_rejects_overwrite_and_detects_corruption(spark, documents, written):
    _, output_dir = written
    with pytest.raises(FileExistsError):
        write_token_records(documents([]), output_dir, get_tokenizer_path(BYTE_BPE))
    shard = min(output_dir.glob("*.records"))
    # Flip one bit to corrupt the shard.
    content = bytearray(shard.read_bytes())
    content[22] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, output_dir).collect()


def test_encoded_record_matches_documented_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    length = struct.pack("<Q", 3)
    assert encode_record(b"abc") == struct.pack(
        "<8sI3sI", length, masked_crc(length), b"abc", masked_crc(b"abc")
    )


def test_empty_input_writes_no_records(spark, documents, tmp_path):
    write_token_records(documents([]), tmp_path, get_tokenizer_path(BYTE_BPE))
    assert read_token_records(spark, tmp_path).count() == 0
