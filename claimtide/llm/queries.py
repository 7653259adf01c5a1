"""Queries that run each operator on a corpus folder with its production settings.

The folder contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Texts and spans
are reported as counts and digests, so that two runs can be compared without moving the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.llm.corpus import (
    sample_labelled_documents,
    read_table,
    normalize_whitespace,
)
from claimtide.llm.decontamination import find_leaks
from claimtide.llm.encoder import get_tokenizer_path
from claimtide.llm.exact_copies import find_exact_duplicates
from claimtide.llm.mixing import DomainClassifier, MixtureConfig, compute_mixing_rates
from claimtide.llm.near_duplicates import find_near_duplicates
from claimtide.llm.personal_data import RECOGNIZERS, find_personal_data
from claimtide.llm.quality import QualityModel
from claimtide.llm.repeated_bytes import remove_repeated_bytes
from claimtide.llm.repeated_passages import remove_repeated_passages
from claimtide.llm.token_counts import count_tokens
from claimtide.llm.token_records import read_token_records, write_token_records
from claimtide.runtime import new_scratch_folder

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
MIN_QUALITY = 0.7
# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the conclusive ones."""
    conclusive_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.conclusive
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in conclusive_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*conclusive_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows; return word counts and a digest of each cleaned document."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = F.sha2(F.trim(normalize_whitespace(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to match ``LANGUAGE_WEIGHTS``."""
    documents = read_table(spark, folder, "documents")
    return compute_mixing_rates(
        documents,
        fit_language_classifier(spark, folder),
        MixtureConfig(LANGUAGE_WEIGHTS),
    )


def exact_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop("recipe")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return counts and a digest of each cleaned document."""
    cleaned = remove_repeated_bytes(read_table(spark, folder, "documents"))
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and how much of it fits a 2,048-token context window."""
    return count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that appear in each document, verbatim or edited."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_leaks(read_table(spark, folder, "documents"), benchmark)


def token_record_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, and describe each record as it is read back."""
    return round_trip_token_records(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained without the ``held_out`` labels."""
    scores = fit_quality_model(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit a quality model on 75% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return QualityModel.fit(read_table(spark, folder, "documents"), train_labels)


def fit_language_classifier(
    spark: SparkSession, folder: str, max_examples: int = 20_000
) -> DomainClassifier:
    """Fit a ``lang`` classifier on at most ``max_examples`` documents listed in ``labels``.

    ``source`` works equally well as the domain, provided it can be inferred from the text.
    """
    labelled_ids = read_table(spark, folder, "labels").select("doc_id")
    examples = sample_labelled_documents(
        read_table(spark, folder, "documents"), labelled_ids, max_examples
    )
    train_examples = examples.select(
        "document.text", F.col("document.lang").alias("domain")
    )
    return DomainClassifier.fit(train_examples, get_tokenizer_path(TRAINING_TOKENIZER))


def round_trip_token_records(
    documents: DataFrame, output_path: str | None = None
) -> DataFrame:
    """Write records to ``output_path`` (default: a scratch folder) and read back their digests."""
    spark = documents.sparkSession
    output_path = output_path or new_scratch_folder(spark, "token-records")
    write_token_records(documents, output_path, get_tokenizer_path(TRAINING_TOKENIZER))
    return read_token_records(spark, output_path, packed=True).select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
