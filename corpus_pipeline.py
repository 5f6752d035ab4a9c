"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes the session, the output of the previous stage, and the corpus directory.
All stages except the last preserve the document schema and keep ``n_chars`` in sync with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from switchyard.llm.boilerplate import drop_boilerplate
from switchyard.llm.mixing import mix_sources
from switchyard.llm.near_duplicates import drop_near_duplicates
from switchyard.llm.pieces import encode_pieces
from switchyard.llm.quality import drop_low_quality
from switchyard.llm.rows import read_documents
from switchyard.sources.scratch import freeing_shuffles, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all with null or empty text."""
    return drop_low_quality(docs.select(COLUMNS))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in over 5% of a source's documents, treating the source as the host.

    A document is dropped only if this removes all its words. Those with no source or text are unchanged.
    Duplicate texts and rows count once, so a heavily duplicated text is left for the next stage to deduplicate.
    """
    stripped_df = drop_boilerplate(
        docs.select(COLUMNS), ratio=0.05, host_column="source", copies_count_once=True
    )
    filtered_df = stripped_df.where((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity >= 0.8).

    Documents without words are all kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(COLUMNS), similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source (including null) by the square root of its size.

    Upsampled copies keep the original document id.
    """
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with merge dropout; null or empty text yields no tokens."""
    encoded_df = encode_pieces(docs.select(COLUMNS)).drop("text")
    return encoded_df.withColumn("n_pieces", size("piece_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
