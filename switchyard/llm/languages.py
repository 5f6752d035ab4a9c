"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on hashed byte n-grams.
A within-family classifier is trained on only its two languages, so it specialises in separating closely
related languages, and the second stage runs only the classifiers of a text's predicted family.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    make_valid_utf8,
    row_number,
)

from switchyard.llm.rows import null_to_empty, pack_rows, unpack_rows
from switchyard.llm.texts import (
    TextBatch,
    to_list_array,
    counts_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)
from switchyard.llm.workers import CHUNK_BYTES, chunked_udf, to_struct_array
from switchyard.operators.frames import create_literal_df
from switchyard.sources.scratch import materialize

UNDETERMINED = "und"

# Together these cap a model at 256 MiB, which bounds the data collected and broadcast.
MAX_CLASSIFIERS = 2048
_FEATURE_BITS = 15

_FEATURES = 1 << _FEATURE_BITS
_NGRAM_BYTES = (2, 3, 4)
_BLOCK_BYTES = 2 * CHUNK_BYTES
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)

# One class of a binary classifier: a family, or a single language within a family.
LanguageGroup = tuple[str, ...]

# Sorted keys (text index in the high bits, feature index in the low bits) and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseVectors:
    """Unit-length sparse vectors in CSR format: row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, column: pa.Array) -> SparseVectors:
        """Vectorise texts as the square roots of their relative n-gram frequencies.

        Texts are lowercased, and ASCII non-letters are replaced with spaces.
        """
        padded = pc.binary_join_element_wise(
            "   ", pc.utf8_lower(column).cast(pa.string()), " ", ""
        )
        texts = TextBatch.of(padded)
        block_starts = range(0, len(texts.data) + 1, _BLOCK_BYTES)
        keys, counts = reduce(
            _merge_ngram_counts, (_count_ngrams(texts, start) for start in block_starts)
        )
        offsets = np.searchsorted(
            keys, np.arange(len(texts) + 1, dtype=keys.dtype) << _FEATURE_BITS
        )
        totals = np.repeat(len(_NGRAM_BYTES) * np.diff(texts.offsets), np.diff(offsets))
        return cls(
            (keys & _FEATURES - 1).astype(int),
            np.sqrt((counts / totals).astype(np.float32)),
            offsets,
        )

    @classmethod
    def of_table(cls, table: pa.Table) -> SparseVectors:
        features, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
        )
        return cls(
            features,
            values,
            counts_to_offsets(pc.list_value_length(table["values"]).to_numpy()),
        )

    def of_rows(self, rows: np.ndarray) -> SparseVectors:
        sizes = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return SparseVectors(
            self.features[entries], self.values[entries], counts_to_offsets(sizes)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.features] * self.values, self.offsets[:-1])


@dataclass(frozen=True)
class LanguageModel:
    """Language families and SVM weights for each class pair, with the first as the positive class."""

    families: Sequence[LanguageGroup]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, column: pa.Array) -> pa.Array:
        languages = np.full(len(column), UNDETERMINED, object)
        scores = np.zeros(len(column))
        if self.families:
            vectors = SparseVectors.of_texts(column)
            family_ids, scores = self._vote(self.families, vectors)
            for family_id in np.unique(family_ids):
                rows, family = (
                    np.flatnonzero(family_ids == family_id),
                    self.families[family_id],
                )
                predictions, confidence = self._vote(
                    [(name,) for name in family], vectors.of_rows(rows)
                )
                languages[rows] = np.array(family, object)[predictions]
                scores[rows] *= confidence
        return to_struct_array(language=pa.array(languages, pa.string()), score=scores)

    def _vote(
        self, classes: Sequence[LanguageGroup], vectors: SparseVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each row, and its minimum margin mapped to [0, 1].

        Ties are broken by the larger minimum margin, then by alphabetical order.
        """
        votes = np.zeros((len(classes), len(vectors.offsets) - 1))
        min_margins = np.full_like(votes, np.inf)
        for first, second in combinations(range(len(classes)), 2):
            margins = vectors.dot(self.machines[classes[first], classes[second]])
            for class_id, margin in ((first, margins), (second, -margins)):
                votes[class_id] += margin > 0
                min_margins[class_id] = np.minimum(min_margins[class_id], margin)
        confidence = (1 + np.tanh(2 * min_margins)) / 2
        predictions = (votes + confidence / 2).argmax(axis=0)
        return predictions, confidence[predictions, np.arange(len(predictions))]


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, predicted from the full text only, and a ``score`` from 0 to 1.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. The score ranks predictions; it is not a calibrated probability.
    """
    spark = documents_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict = chunked_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "language string, score double",
    )
    prediction = predict(make_valid_utf8(null_to_empty(text_column)))
    return unpack_rows(
        pack_rows(documents_df, guess=prediction, readable=_has_letter(text_column)),
        lang_pred=expr(f"IF(readable, guess.language, '{UNDETERMINED}')"),
        score=expr("IF(readable, round(guess.score, 6), 0D)"),
    )


def train_language_model(
    labelled_df: DataFrame,
    families: Sequence[Sequence[str]] | None = None,
    rows_per_language: int = 1000,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train all classifiers in parallel, each on at most about ``rows_per_language`` texts per class.

    Texts are deduplicated, sampled by hash and used in full; those with no label or no letters are
    ignored. A language missing from ``families`` forms its own family. If ``families`` is omitted,
    languages are clustered by text similarity.
    """
    spark = labelled_df.sparkSession
    sample_df = _build_training_sample(
        labelled_df.select(label_column, text_column), rows_per_language
    )
    centroids = _compute_centroids(sample_df)
    if families is None:
        families = _cluster_languages(centroids)
    groups = [tuple(sorted(set(family) & set(centroids))) for family in families]
    groups = sorted(
        [
            *filter(None, groups),
            *((name,) for name in set(centroids).difference(*groups)),
        ]
    )
    class_pairs = list(combinations(groups, 2))
    class_pairs += [
        ((first,), (second,))
        for family in groups
        for first, second in combinations(family, 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these families need {len(class_pairs)} machines; {MAX_CLASSIFIERS} is the most"
        )

    pair_labels_df = create_literal_df(
        spark,
        (
            dict(
                duel=pair_id,
                label=name,
                sign=sign,
                quota=math.ceil(rows_per_language / len(group)),
            )
            for pair_id, pair in enumerate(class_pairs)
            for group, sign in zip(pair, (1, -1))
            for name in group
        ),
        "duel long, label string, sign int, quota int",
    )

    def fit_classifier(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("label", "ascending")])
        weights = fit_linear_svm(
            SparseVectors.of_table(table), table["sign"].to_numpy()
        )
        return pa.table({"duel": table["duel"][:1], "weights": [weights.tobytes()]})

    training_sets = (
        sample_df.join(pair_labels_df, "label").where("place <= quota").groupBy("duel")
    )
    fitted = training_sets.applyInArrow(
        fit_classifier, "duel long, weights binary"
    ).collect()
    return LanguageModel(
        groups,
        {class_pairs[i]: np.frombuffer(weights, np.float32) for i, weights in fitted},
    )


def fit_linear_svm(
    vectors: SparseVectors, labels: np.ndarray, cost: float = 1.0
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Both classes are weighted equally, regardless of their row counts.
    """
    splits = vectors.offsets[1:-1]
    rows = list(
        zip(
            np.split(vectors.features.astype(int), splits),
            np.split(vectors.values, splits),
        )
    )
    diagonal = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0)) / cost
    weights = np.zeros(_FEATURES)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    max_step = math.inf
    while max_step > 0.02:
        max_step = 0
        for row in rng.permutation(len(labels)):
            features, values = rows[row]
            gradient = (
                labels[row] * (weights[features] * values).sum()
                - 1
                + diagonal[row] * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + diagonal[row])):
                duals[row] += step
                weights[features] += step * labels[row] * values
                max_step = max(max_step, abs(step))
    return weights.astype(np.float32)


def _count_ngrams(texts: TextBatch, start: int) -> NgramCounts:
    """Count the n-grams that start in one block, which bounds working memory for long texts."""
    end = min(start + _BLOCK_BYTES, len(texts.data))
    letters = _LETTERS_ONLY[
        np.append(texts.data[start : end + 3], np.zeros(3, np.uint8))
    ]
    four_grams = np.ndarray(end - start, "<u4", letters, strides=(1,)).copy()
    key_dtype = np.uint32 if len(texts) * _FEATURES < 2**32 else np.uint64
    row_bits = owners(texts.offsets.clip(start, end)).astype(key_dtype) << _FEATURE_BITS
    ngrams = (four_grams & (1 << 8 * size) - 1 for size in _NGRAM_BYTES)
    keys = np.concatenate(
        [row_bits | ngram * 0x9E3779B1 >> 32 - _FEATURE_BITS for ngram in ngrams]
    )
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _merge_ngram_counts(one: NgramCounts, other: NgramCounts) -> NgramCounts:
    keys, counts = map(np.concatenate, zip(one, other))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts)


def _build_training_sample(labelled_df: DataFrame, rows_per_language: int) -> DataFrame:
    """Vectorise each language's distinct texts with the lowest hashes, with their rank in ``place``."""
    valid_df = labelled_df.toDF("label", "text").where(
        col("label").isNotNull() & _has_letter("text")
    )
    hashed_df = valid_df.selectExpr(
        "string(label)", "text", "xxhash64(text) >>> 1 AS draw"
    )
    counts_df = hashed_df.groupBy("label").agg(
        approx_count_distinct("draw").alias("texts")
    )
    # Prefilter to about twice the sample size to avoid shuffling all of a large language to one task.
    candidates_df = hashed_df.join(
        broadcast(_check_language_count(counts_df)), "label"
    ).where(f"draw / pow(2, 63) * texts <= {2 * rows_per_language + 20}")
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    sample_df = (
        candidates_df.distinct()
        .withColumn("place", rank)
        .where(f"place <= {rows_per_language}")
    )

    def vectorise(column: pa.Array) -> pa.Array:
        vectors = SparseVectors.of_texts(column)
        features = to_list_array(vectors.features.astype(np.int32), vectors.offsets)
        return to_struct_array(
            features=features, values=to_list_array(vectors.values, vectors.offsets)
        )

    vectorise_udf = chunked_udf(
        labelled_df.sparkSession, vectorise, "features array<int>, values array<float>"
    )
    vectors_df = sample_df.withColumn("vector", vectorise_udf(make_valid_utf8("text")))
    return materialize(vectors_df.select("label", "place", "vector.*"))


def _check_language_count(counts_df: DataFrame) -> DataFrame:
    """Materialize the label counts, raising if there are too many labels. Each needs at least one classifier."""
    materialized_df = materialize(counts_df)
    if materialized_df.count() > MAX_CLASSIFIERS:
        raise ValueError(f"there are more than {MAX_CLASSIFIERS} different labels")
    return materialized_df


def _compute_centroids(sample_df: DataFrame) -> dict[str, np.ndarray]:
    def compute_centroid(table: pa.Table) -> pa.Table:
        vectors = SparseVectors.of_table(table.sort_by("place"))
        total = np.bincount(vectors.features, vectors.values, _FEATURES).astype(
            np.float32
        )
        unit_vector = total / np.linalg.norm(total)
        return pa.table(
            {"label": table["label"][:1], "centroid": [unit_vector.tobytes()]}
        )

    centroids_df = sample_df.groupBy("label").applyInArrow(
        compute_centroid, "label string, centroid binary"
    )
    return {
        label: np.frombuffer(mean, np.float32)
        for label, mean in sorted(centroids_df.collect())
    }


def _cluster_languages(centroids: Mapping[str, np.ndarray]) -> list[LanguageGroup]:
    """Cluster n languages into about sqrt(n) families with Ward's method, which keeps sizes balanced."""
    means = {(name,): mean for name, mean in centroids.items()}

    def ward_distance(one: LanguageGroup, other: LanguageGroup) -> float:
        return np.square(means[one] - means[other]).sum() / (
            1 / len(one) + 1 / len(other)
        )

    distances = {pair: ward_distance(*pair) for pair in combinations(means, 2)}
    while len(means) > round(math.sqrt(len(centroids))):
        first, second = min(distances, key=distances.get)
        merged = first + second
        means[merged] = (
            len(first) * means.pop(first) + len(second) * means.pop(second)
        ) / len(merged)
        distances = {
            pair: value
            for pair, value in distances.items()
            if not {first, second} & set(pair)
        }
        distances |= {
            (cluster, merged): ward_distance(cluster, merged)
            for cluster in means
            if cluster != merged
        }
    return list(means)


def _has_letter(text: str) -> Column:
    return col(text).rlike(r"\p{L}")
