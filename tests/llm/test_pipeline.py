"""End-to-end pipeline tests on a synthetic corpus that exercises all five stages."""

import pytest

import corpus_pipeline
from claimtide.llm.corpus import checkpoint, read_table
from tests.llm.texts import make_edge_case_rows, generate_words

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, row string, copies string"
BENCHMARK_ITEM = generate_words("item", 30)


@pytest.fixture
def corpus(frame, tmp_path):
    def write_corpus(documents, labels):
        tables = {
            "documents": frame(
                [(*row, "extra", None) for row in documents], DOCUMENT_SCHEMA
            ),
            "labels": frame(labels, "doc_id bigint, quality int"),
            "benchmark": frame(
                [(1, " ".join(BENCHMARK_ITEM))], "item_id bigint, text string"
            ),
        }
        for name, df in tables.items():
            df.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    english = [(i, " ".join(generate_words(i, 80 + i)), "en") for i in range(120)]
    # Reverse the text to simulate a second language from the same vocabulary.
    german = [
        (i, " ".join(generate_words(i, 100))[::-1], "de") for i in range(120, 140)
    ]
    low_quality = [
        (i, "$$$ ".join(generate_words(i, i)).upper(), None) for i in range(140, 170)
    ]
    injected = [
        (200, english[50][1] + " more", "en"),
        (201, " ".join(generate_words(201, 90) + BENCHMARK_ITEM), None),
    ]
    labels = [(i, int(i < 140)) for i in range(170)]
    corpus_dir = corpus(
        english
        + german
        + low_quality
        + injected
        + [(*r, None) for r in make_edge_case_rows()],
        labels,
    )

    docs_df, ids_by_stage = read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "row", "copies"]
        docs_df = checkpoint(stage(spark, docs_df, corpus_dir), name)
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.where("doc_id BETWEEN 0 AND 999").collect()
        )
    assert ids_by_stage["quality"] == [*range(140), 200, 201]
    assert ids_by_stage["near_duplicates"] == [*range(140), 201]
    assert ids_by_stage["decontamination"] == [*range(140)]
    assert (
        ids_by_stage["mixing"][-20:] == [*range(120, 140)]
        and len(ids_by_stage["mixing"]) < 100
    )
    assert (
        ids_by_stage["token_records"]
        == ids_by_stage["mixing"]
        == sorted(set(ids_by_stage["mixing"]))
    )


def test_empty_corpus_produces_no_records(spark, corpus):
    records_df = corpus_pipeline.run(spark, corpus([], []))
    assert (
        records_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and records_df.isEmpty()
    )
