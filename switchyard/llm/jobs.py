"""Jobs that run the operators on the full tables of a corpus directory, with production settings.

A corpus directory contains ``documents.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from switchyard.llm.boilerplate import drop_boilerplate, host_of, visible_text
from switchyard.llm.languages import identify_languages, train_language_model
from switchyard.llm.mixing import mix_sources
from switchyard.llm.near_duplicates import find_near_duplicate_groups
from switchyard.llm.pieces import encode_pieces
from switchyard.llm.quality import BASE_COUNTS, evaluate_quality
from switchyard.llm.repeats import remove_duplicate_substrings
from switchyard.llm.rows import read_documents, read_pages
from switchyard.llm.sharding import shuffle_into_shards, write_shards
from switchyard.sources.scratch import materialize


def tokenize_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Encode each document as SentencePiece IDs with 10% merge dropout, and check the decoding round trip."""
    encoded_df = encode_pieces(read_documents(spark, corpus).select("doc_id", "text"))
    return encoded_df.selectExpr(
        "doc_id", "piece_ids", "bigint(size(piece_ids)) AS n_pieces", "lossless"
    )


def shard_documents(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Shuffle the documents into 16 shards of equal row count, write them, and return a manifest."""
    written_df = write_shards(
        shuffle_into_shards(read_documents(spark, corpus), shards=16), output
    )
    return written_df.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    is_held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    documents_df = read_documents(spark, corpus).withColumn("held_out", is_held_out)
    model = train_language_model(documents_df.where("NOT held_out"))
    return identify_languages(
        documents_df.select("doc_id", "held_out", "text"), model
    ).drop("text")


def page_content(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each page's visible text, dropping lines that appear on over 10% of its host's pages."""
    pages_df = read_pages(spark, corpus).select(
        "page_id", host_of("url").alias("host"), visible_text("html").alias("text")
    )
    return drop_boilerplate(materialize(pages_df))


def training_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Resample and shuffle the documents, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, corpus))


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's base counts, whether it fails on those alone, and whether it passes all rules."""
    quality_df = evaluate_quality(
        read_documents(spark, corpus).select("doc_id", "text"), report=BASE_COUNTS
    )
    base_failed_expr = (
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    )
    return quality_df.selectExpr("doc_id", *BASE_COUNTS, base_failed_expr, "kept")


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, and hash the remainder."""
    return remove_duplicate_substrings(
        read_documents(spark, corpus).select("doc_id", "text"), length=400
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard similarity of 0.85 or more."""
    return find_near_duplicate_groups(read_documents(spark, corpus), similarity=0.85)
