"""Exact deduplication by content-defined chunking, using only built-in DataFrame functions.

Chunk boundaries are chosen by hashing adjacent word pairs, so they depend on content rather than
position. Each distinct chunk gets a short identifier that is checked for collisions. A document's
*recipe* is its list of chunk identifiers, and two texts are equal if and only if their recipes
are. Chunks are shuffled once, after map-side deduplication; later stages shuffle only recipes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.corpus import (
    KEY,
    checkpoint,
    mark_first_per_group,
    select_distinct_by_keys,
    select_with_key,
    repeat_rows,
    normalize_whitespace,
    text_or_empty,
)


def find_exact_duplicates(
    documents: DataFrame, chunk_words: int = 128, identifier_bytes: int = 12
) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``recipe``.

    Runs of whitespace are collapsed to one space before comparing texts and computing
    ``text_sha256``. Null and empty texts are equal, but whitespace-only text is not empty.
    Exactly one row per group is kept, one with the lowest ``doc_id``, even if that row is itself
    duplicated. Chunks average ``chunk_words`` words. An identifier collision triggers a retry
    with longer identifiers, so neither parameter affects the groups.
    """
    groups = _group_duplicates(documents, chunk_words, identifier_bytes)
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "recipe"
    )


def drop_exact_duplicates(
    documents: DataFrame, chunk_words: int = 128, identifier_bytes: int = 12
) -> DataFrame:
    """Return the rows of ``documents`` that ``find_exact_duplicates`` marks as kept."""
    return select_distinct_by_keys(
        documents,
        _group_duplicates(documents, chunk_words, identifier_bytes).where("kept"),
    )


def _group_duplicates(
    documents: DataFrame, chunk_words: int, identifier_bytes: int
) -> DataFrame:
    if min(chunk_words, identifier_bytes) < 1:
        raise ValueError("chunk_words and identifier_bytes must be positive")
    texts = select_with_key(
        documents, "doc_id", normalize_whitespace(text_or_empty()).alias("text")
    )
    chunked = texts.withColumn("words", F.split("text", " ")).withColumn(
        "cuts", _cuts(F.col("words"), chunk_words)
    )
    chunked = chunked.withColumn("chunks", _split_chunks(F.col("words"), F.col("cuts")))

    catalogue = _build_chunk_catalogue(chunked, identifier_bytes)
    while _has_identifier_collision(catalogue):
        identifier_bytes *= 2
        catalogue = _build_chunk_catalogue(chunked, identifier_bytes)
    recipes = catalogue.where(F.col("identifier").isNull()).select(
        "document.*", "row_number"
    )
    return mark_first_per_group(recipes, "recipe")


def _cuts(words: Column, chunk_words: int) -> Column:
    """Return the chunk boundaries as word offsets, including 0 and the total word count."""

    def is_boundary(offset: Column) -> Column:
        pair_hash = F.hash(F.get(words, offset - 1), F.get(words, offset))
        return (
            (pair_hash % chunk_words == 0) | (offset == 0) | (offset == F.size(words))
        )

    return F.filter(F.sequence(F.lit(0), F.size(words)), is_boundary)


def _split_chunks(words: Column, boundaries: Column) -> Column:
    """Split ``words`` at ``boundaries``. Joining the chunks with spaces restores the text."""
    return F.transform(
        F.slice(boundaries, 1, F.size(boundaries) - 1),
        lambda start, index: F.concat_ws(
            " ", F.slice(words, start + 1, F.get(boundaries, index + 1) - start)
        ),
    )


def _build_chunk_catalogue(chunked: DataFrame, identifier_bytes: int) -> DataFrame:
    """Build one ``identifier`` row per distinct chunk and one ``document`` row per input row.

    Both row types come from a single pass over the texts, and neither contains any text. Chunks
    are deduplicated by their bytes, not by their hashes.
    """

    def hash_chunk(chunk: Column) -> Column:
        return F.unhex(F.substring(F.sha2(chunk, 256), 1, 2 * identifier_bytes))

    document = F.struct(
        *KEY,
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform("chunks", hash_chunk).alias("recipe"),
    )
    with_metadata = chunked.select("chunks", document.alias("document"))
    chunks_with_sentinel = F.concat("chunks", F.array(F.lit(None).cast("string")))
    entries = with_metadata.select(
        F.explode(chunks_with_sentinel).alias("chunk"), "document"
    )
    document_or_null = F.when(F.col("chunk").isNull(), F.col("document")).alias(
        "document"
    )
    entry_counts = entries.groupBy("chunk", document_or_null).agg(
        F.count("*").alias("copies")
    )
    catalogue = repeat_rows(
        entry_counts, F.when(F.isnull("chunk"), F.col("copies")).otherwise(1)
    )
    catalogue = catalogue.select(
        hash_chunk(F.col("chunk")).alias("identifier"),
        "document",
        F.monotonically_increasing_id().alias("row_number"),
    )
    return checkpoint(catalogue, "chunk-catalogue")


def _has_identifier_collision(catalogue: DataFrame) -> bool:
    identifier_counts = (
        catalogue.where(F.col("identifier").isNotNull()).groupBy("identifier").count()
    )
    return identifier_counts.where(F.col("count") > 1).count() > 0
