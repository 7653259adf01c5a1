"""From raw documents to token records for training, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the corpus folder
from which it learns or takes the benchmark. All but the last return rows of their input, with its
columns. Nulls, repeated rows, extra columns and empty tables are treated as ``claimtide.llm`` says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimtide.llm import queries
from claimtide.llm.corpus import checkpoint, read_table
from claimtide.llm.decontamination import drop_leaks
from claimtide.llm.mixing import MixtureConfig, resample_documents
from claimtide.llm.near_duplicates import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model; keep all of them if there are no labels."""
    return queries.fit_quality_model(spark, sf_dir).keep_good(docs, queries.MIN_QUALITY)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate, keeping one row with the lowest ID per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weight, without reintroducing duplicates.

    If no labelled document has a weighted language, all rows are kept.
    """
    classifier = queries.fit_language_classifier(spark, sf_dir)
    return resample_documents(
        docs, classifier, MixtureConfig(queries.LANGUAGE_WEIGHTS, max_rate=1.0)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token record per row, and return its ``start``, ``n_tokens`` and ``ids_crc32``.

    Records are written to the directory configured in ``claimtide.corpus.output``, defaulting
    to a scratch directory under ``spark.checkpoint.dir``.
    """
    return queries.round_trip_token_records(
        docs, spark.conf.get("claimtide.corpus.output", None)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_languages),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs
