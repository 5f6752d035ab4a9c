"""Near-duplicate detection with HyperMinHash.

1. Compute a 256-byte sketch per document and group identical shingle sets into equivalence classes.
2. Compare classes that share an LSH bucket using collision-corrected Jaccard estimates, and cluster
   the resulting candidate pairs. This step does not shuffle any text.
3. Within each cluster, verify pairs by exact Jaccard similarity and compute connected components.

Pages that only share boilerplate can skew millions of documents into one bucket. These hot buckets
use prefix filtering instead of all-pairs comparison: candidates must share one of their rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    to_json,
)

from switchyard.llm import hyperminhash
from switchyard.llm.hyperminhash import BUCKETS
from switchyard.llm.linking import count_blocks, link_groups, find_links_within_blocks
from switchyard.llm.rows import (
    document_key,
    null_to_empty,
    pack_rows,
    hint_shuffle_join,
    unpack_rows,
)
from switchyard.llm.texts import (
    TextBatch,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    compute_shingle_sets,
    segment_sums,
)
from switchyard.llm.workers import chunked_udf, iter_chunks, to_struct_array
from switchyard.operators.graph import component_stars
from switchyard.operators.skew import lookup_join
from switchyard.sources.scratch import freeing_shuffles, materialize

_SET_FINGERPRINT_COLUMNS = ["sum", "check_sum", "n_shingles"]
_SKETCHES_PER_TILE = 4096
_SHINGLES_PER_TILE = 500_000

# Skip exact verification when a pair's estimate is more than this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each document is represented by its set of five-word shingles, with ASCII letters lowercased.
    Shorter documents have a single shingle. Two documents are linked if their Jaccard similarity is
    at least ``similarity``. There are no false positives, and the false negative rate for pairs
    exactly at the threshold is about ``miss_rate``.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Texts
    with no words are never linked. Null ids sort first. Rows with the same id are distinguished by
    their text, and rows with the same id and text get the same result.
    """
    components = _assign_components(
        documents, similarity, miss_rate, id_column, text_column
    )
    return components.select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("first.id").alias("component_id"),
        expr("key = first AS kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicate_groups``, deduplicated on id and text."""
    components = _assign_components(
        documents, similarity, miss_rate, id_column, text_column
    )
    canonical_keys = components.where("key = first").select("key").distinct()
    packed = pack_rows(documents, key=document_key(id_column, text_column))
    tiebreaker = col("row").withField(f"`{text_column}`", lit(0))
    # Spark also applies the top-1 filter before the shuffle, so duplicate rows don't cause skew.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(to_json(tiebreaker))
    )
    return unpack_rows(
        packed.withColumn("place", row_number)
        .where("place = 1")
        .join(canonical_keys, "key", "semi")
    )


def _assign_components(
    documents: DataFrame,
    similarity: float,
    miss_rate: float,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the minimum key in its component (``first``)."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = documents.select(
        document_key(id_column, text_column), null_to_empty(text_column)
    )
    texts = texts.toDF("key", "text")
    with freeing_shuffles(documents.sparkSession):
        sketches = materialize(_compute_sketches(texts))
        classes = materialize(
            sketches.where("n_shingles > 0")
            .groupBy(*_SET_FINGERPRINT_COLUMNS)
            .agg(
                F.min("key").alias("key"),
                count("*").alias("copies"),
                first("registers").alias("registers"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        stars = _link_classes(classes, texts, threshold, miss_rate)
        # Only classes with duplicates or links need a mapping; other documents default to their own key.
        components = classes.drop("registers").join(
            _add_component_roots(stars), "node", "left"
        )
        components = materialize(components.where("copies > 1 OR group IS NOT NULL"))
    components = components.withColumn("group", coalesce("group", "node"))
    canonical_keys = components.groupBy("group").agg(F.min("key").alias("first"))
    canonical_lookup = lookup_join(components, canonical_keys, "group").select(
        *_SET_FINGERPRINT_COLUMNS, "first"
    )
    assignments = lookup_join(
        sketches.drop("registers"), canonical_lookup, _SET_FINGERPRINT_COLUMNS
    )
    return assignments.select(
        "key", "n_shingles", coalesce("first", "key").alias("first")
    )


def _link_classes(
    classes: DataFrame, texts: DataFrame, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Find and verify links between classes, and return their ``component_stars``."""
    buckets, has_hot_buckets = count_blocks(
        _assign_lsh_buckets(classes, threshold, miss_rate), _SKETCHES_PER_TILE
    )
    buckets = materialize(buckets)
    registers = classes.select("node", "n_shingles", "registers")
    candidate_links = materialize(
        find_links_within_blocks(
            buckets.where("blocks = 1"),
            registers,
            partial(_make_candidate_filter, threshold),
        )
    )

    candidate_nodes = (
        candidate_links.selectExpr(
            "explode(array(one, other)) AS node", "false AS crowded"
        )
        .union(buckets.where("blocks > 1").selectExpr("node", "true"))
        .groupBy("node")
        .agg(F.max("crowded").alias("crowded"))
        .join(classes.select("node", "key", "n_shingles"), "node")
    )
    candidate_nodes = materialize(
        texts.join(hint_shuffle_join(candidate_nodes), "key").distinct().drop("key")
    )
    if has_hot_buckets:
        candidate_links = candidate_links.union(
            _find_prefix_filter_links(candidate_nodes.where("crowded"), threshold)
        )
    weights = candidate_nodes.selectExpr("node", "n_shingles + 100 AS weight")
    clusters = _add_component_roots(component_stars(candidate_links)).join(
        weights, "node"
    )
    make_verifier = partial(_make_jaccard_verifier, threshold)
    return link_groups(
        clusters,
        candidate_nodes.select("node", "text"),
        make_verifier,
        _SHINGLES_PER_TILE,
    )


def _compute_sketches(texts: DataFrame) -> DataFrame:
    """Compute each text's registers, shingle count and two hash sums that fingerprint its shingle set."""

    def sketch_batch(column: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(column)
        registers = hyperminhash.compute_registers(hashes, offsets)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            sum=segment_sums(hashes, offsets).view(np.int64),
            check_sum=segment_sums(mix64(hashes), offsets).view(np.int64),
            registers=pa.array(map(bytes, registers), pa.binary()),
        )

    return_type = "n_shingles long, sum long, check_sum long, registers binary"
    sketches = texts.withColumn(
        "sketch", chunked_udf(texts.sparkSession, sketch_batch, return_type)("text")
    )
    return sketches.select("key", "sketch.*")


def _assign_lsh_buckets(
    classes: DataFrame, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Assign each class (``node``) to one LSH bucket (``group``) per band."""
    rows_per_band = hyperminhash.choose_rows_per_band(float(threshold), miss_rate)

    def hash_bands(column: pa.Array) -> pa.Array:
        keys = hyperminhash.compute_band_keys(_decode_registers(column), rows_per_band)
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    # A set of size n has a Jaccard similarity of at most n / (n + 1) with any different set.
    can_meet_threshold = (
        col("n_shingles") * (threshold.denominator - threshold.numerator)
        >= threshold.numerator
    )
    banded = classes.where(can_meet_threshold).select(
        "node",
        chunked_udf(classes.sparkSession, hash_bands, "array<long>")("registers").alias(
            "bands"
        ),
    )
    return banded.selectExpr("explode(bands) AS group", "node", "1 AS weight")


def _find_prefix_filter_links(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate links connecting all similar pairs, using prefix filtering (Chaudhuri et al., 2006).

    A set of size n shares at least ``threshold * n`` shingles with any similar set. With shingles sorted
    rarest first, at least ``threshold * n - 1`` follow the first shared one, so it is in both prefixes.
    """
    hashes = chunked_udf(nodes.sparkSession, _shingle_lists, "array<long>")(
        "text"
    ).alias("hashes")
    shingles = materialize(nodes.select("node", "n_shingles", hashes))
    shingles = shingles.select("node", "n_shingles", explode("hashes").alias("shingle"))
    counts = materialize(shingles.groupBy("shingle").count().where("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = lookup_join(shingles, counts, "shingle", "inner").withColumn(
        "place", F.row_number().over(frequency_window)
    )
    in_prefix = (
        col("place").cast("long") * threshold.denominator
        >= col("n_shingles") * threshold.numerator
    )
    prefix_shingles = materialize(ranked.where(in_prefix).select("shingle", "node"))
    min_nodes = prefix_shingles.groupBy("shingle").agg(F.min("node").alias("other"))
    return lookup_join(prefix_shingles, min_nodes, "shingle", "inner").selectExpr(
        "node AS one", "other"
    )


def _shingle_lists(column: pa.Array) -> pa.Array:
    hashes, offsets = compute_shingle_sets(column)
    return to_list_array(hashes.view(np.int64), offsets)


def _add_component_roots(stars: DataFrame) -> DataFrame:
    roots = stars.selectExpr("component AS node", "component").distinct()
    return stars.union(roots).toDF("node", "group")


def _make_candidate_filter(
    threshold: Fraction, batch: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    sizes = batch["n_shingles"].to_numpy()
    registers = _decode_registers(batch["registers"])
    unique_sizes, size_indices = np.unique(sizes, return_inverse=True)
    probs = hyperminhash.register_probabilities(unique_sizes)
    # The extra bucket keeps the margin wide enough for thresholds close to 1.
    std_error = math.sqrt(threshold * (1 - threshold) * BUCKETS + 1) / BUCKETS

    def is_candidate(row: int, other_rows: np.ndarray) -> np.ndarray:
        mask = _passes_size_filter(threshold, sizes[row], sizes[other_rows])
        other_rows = other_rows[mask]
        estimates = hyperminhash.estimate_jaccard(
            registers[row],
            registers[other_rows],
            probs[size_indices[row]],
            probs[size_indices[other_rows]],
        )
        mask[mask] = estimates >= threshold - _ESTIMATE_MARGIN * std_error
        return mask

    return is_candidate


def _make_jaccard_verifier(
    threshold: Fraction, batch: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    chunks = [
        compute_shingle_sets(batch["text"][rows]) for rows in iter_chunks(batch["text"])
    ]
    hashes = np.concatenate([values for values, _ in chunks])
    sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    offsets = counts_to_offsets(sizes)
    tiles = batch["tile"].to_numpy()

    @lru_cache(maxsize=1)
    def factorize_tile(tile: int) -> tuple[int, np.ndarray]:
        """Return the tile's start offset and its shingle hashes encoded as dense integer ids."""
        start, end = (
            offsets[np.searchsorted(tiles, tile, side)] for side in ("left", "right")
        )
        return start, np.unique(hashes[start:end], return_inverse=True)[1]

    def is_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
        mask = _passes_size_filter(threshold, sizes[row], sizes[other_rows])
        other_rows = other_rows[mask]
        start, shingle_ids = factorize_tile(tiles[row])
        in_row = np.zeros(len(shingle_ids), bool)
        in_row[shingle_ids[offsets[row] - start : offsets[row + 1] - start]] = True
        is_shared = in_row[
            shingle_ids[concat_ranges(offsets[other_rows] - start, sizes[other_rows])]
        ]
        n_shared = segment_sums(is_shared, counts_to_offsets(sizes[other_rows]))
        mask[mask] = _passes_size_filter(
            threshold, n_shared, sizes[row] + sizes[other_rows] - n_shared
        )
        return mask

    return is_similar


def _passes_size_filter(
    threshold: Fraction, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check that the ratio of the smaller size to the larger meets ``threshold``, in exact arithmetic."""
    return (
        np.minimum(left, right) * threshold.denominator
        >= np.maximum(left, right) * threshold.numerator
    )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return TextBatch.of(column).data.reshape(-1, BUCKETS)
