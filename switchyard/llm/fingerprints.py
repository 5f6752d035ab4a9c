"""Document fingerprints: threshold-scaled sketches (FracMinHash; Irber et al., 2022).

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. It grows with its
text and samples all texts at the same rate, so unlike a fixed-size sketch it can estimate containment
between texts of very different lengths. The union of two sketches is the sketch of both texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
)

from switchyard.llm.rows import null_to_empty
from switchyard.llm.texts import (
    SHINGLE_WORDS,
    TextBatch,
    deduplicate_segments,
    to_list_array,
)
from switchyard.llm.workers import chunked_udf
from switchyard.operators.skew import lookup_join

DEFAULT_SCALE = 8


def compute_sketch(
    spark: SparkSession,
    text: Column | str,
    scale: int = DEFAULT_SCALE,
    shingle_size: int = SHINGLE_WORDS,
) -> Column:
    """Return the sorted, distinct hashes sampled from a text's shingles of ``shingle_size`` words.

    ASCII letters are lowercased. A text with fewer words forms a single shingle. Null or blank text
    yields an empty sketch, as may a text whose shingle count is only a small multiple of ``scale``.
    """
    max_hash = _max_hash_for_scale(scale)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = TextBatch.of(pc.ascii_lower(texts)).shingles(shingle_size)
        hashes = (hashes >> np.uint64(1)).view(np.int64)
        sampled_indices = np.flatnonzero(hashes <= max_hash)
        return to_list_array(
            *deduplicate_segments(
                hashes[sampled_indices], np.searchsorted(sampled_indices, offsets)
            )
        )

    return chunked_udf(spark, sketch_batch, "array<long>")(null_to_empty(text))


def sketch_documents(
    documents_df: DataFrame, scale: int = DEFAULT_SCALE, text_column: str = "text"
) -> DataFrame:
    """Add a ``sketch`` column to the documents."""
    return documents_df.withColumn(
        "sketch", compute_sketch(documents_df.sparkSession, text_column, scale)
    )


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the union of two sketches computed at the same scale."""
    return sort_array(array_union(left, right))


def downsample_sketch(sketch: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``."""
    return F.filter(sketch, lambda value: value <= _max_hash_for_scale(scale))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    An empty ``query`` provides no evidence: the result is 0, or 1 if both sketches are empty.
    """
    fraction = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(fraction, (size(reference) == 0).cast("double"))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Format a sketch as space-separated hexadecimal values."""
    return array_join(transform(sketch, lambda value: F.hex(value)), " ")


def merge_sketches(
    sketches_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's sketches, returning one row per ``hash`` so the result can be of any size."""
    return sketches_df.select(
        *group_columns, explode("sketch").alias("hash")
    ).distinct()


def containment_in_pool(
    sketches_df: DataFrame, pool_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Compute the ``containment`` of each id's sketch in a pool of hashes; 0 for an empty sketch."""
    hashes_df = sketches_df.select(
        col(id_column).alias("id"), explode_outer("sketch").alias("hash")
    )
    joined_df = lookup_join(
        hashes_df, pool_df.select("hash", lit(True).alias("found")).distinct(), "hash"
    )
    return (
        joined_df.groupBy("id")
        .agg(count("found") / count("*"))
        .toDF(id_column, "containment")
    )


def _max_hash_for_scale(scale: int) -> int:
    if scale < 1:
        raise ValueError("the scale must be 1 or more")
    return 2**63 // scale - 1
