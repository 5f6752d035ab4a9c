"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

A source's sampling rate is its target size in the mix divided by its input size. Each document's
copy count is drawn from a Poisson distribution with that mean, so the mix matches the weights in
expectation and no source is ever sorted, enumerated or collected in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    expr,
    lit,
    octet_length,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from switchyard.functions.draws import RowRandomGenerator
from switchyard.llm.rows import (
    replicate_rows,
    packed_field,
    null_to_empty,
    unpack_rows,
    with_row_hash,
)
from switchyard.operators.frames import create_literal_df
from switchyard.operators.skew import lookup_join
from switchyard.sources.scratch import materialize_with_metrics

# Larger means are split into equal parts and their draws summed, which is exact for Poisson counts.
# This prevents exp(-mean) from underflowing and limits each task's expected fan-out to this factor.
_MAX_POISSON_MEAN = 32


def compute_sampling_rates(
    documents_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``source`` with its ``size``, target ``share`` and sampling ``rate``.

    A document's size is its text length in bytes plus one, and the mix is ``epochs`` times the input
    size. ``weights`` need not sum to 1: they are normalised over the sources present in the data, and
    unlisted sources get weight 0. If omitted, each source's weight is its size to the power
    ``1 / temperature``, which upsamples small sources. Null is treated as a regular source.
    """
    if not all(
        0 <= weight < math.inf for weight in (epochs, *(weights or {}).values())
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    if temperature <= 0:
        raise ValueError("the temperature must be positive")
    sizes_df = documents_df.groupBy(
        col(source_column).cast("string").alias("source")
    ).agg(
        F.sum(octet_length(null_to_empty(text_column)).cast("long") + 1).alias("size")
    )
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        targets_df = create_literal_df(
            documents_df.sparkSession,
            (
                {"target": source, "weight": weight}
                for source, weight in weights.items()
            ),
            "target string, weight double",
        )
        weighted_df = sizes_df.join(
            targets_df, expr("source <=> target"), "left"
        ).fillna(0.0, ["weight"])
    materialized_df, totals = materialize_with_metrics(
        weighted_df, size=F.sum("size"), weight=F.sum("weight")
    )
    if totals["weight"] == 0:
        raise ValueError("no source of the documents has a positive weight")
    share = col("weight") / (totals["weight"] or 1.0)
    rate = share * (epochs * (totals["size"] or 0)) / col("size")
    return materialized_df.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    documents_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Resample documents at the rates from ``compute_sampling_rates`` and shuffle them globally.

    Each copy of a document is a row with its own ``mix_key``, by which the output is sorted.
    Documents that draw zero copies are dropped: a fraction of about ``exp(-rate)`` of each source.
    Duplicate rows are sampled independently, and null or empty texts are sampled like any other.
    """
    rates_df = compute_sampling_rates(
        documents_df, weights, temperature, epochs, source_column, text_column
    )
    # Wrap the join key in a struct so that null sources match.
    hashed_df = with_row_hash(documents_df, id_column).withColumn(
        "source", struct(packed_field(source_column).cast("string").alias("source"))
    )
    lookup_df = rates_df.where("rate > 0").select(
        struct("source").alias("source"),
        "rate",
        ceil(col("rate") / _MAX_POISSON_MEAN).alias("parts"),
    )
    parts_df = lookup_join(
        hashed_df, lookup_df.where("parts = 1"), "source", "inner"
    ).withColumn("part", expr("0L"))
    if not (high_rate_df := lookup_df.where("parts > 1")).isEmpty():
        parts_df = parts_df.unionByName(
            replicate_rows(
                lookup_join(hashed_df, high_rate_df, "source", "inner"),
                "identity",
                "parts",
                "part",
            )
        )

    uniform = RowRandomGenerator(seed, struct("identity", "part")).uniform("copies")
    counts_df = parts_df.withColumn(
        "copies", poisson_quantile(col("rate") / col("parts"), uniform)
    )
    copies_df = counts_df.selectExpr(
        "*", "posexplode(array_repeat(true, int(copies))) AS (copy, made)"
    )
    keyed_df = copies_df.select(
        "row",
        xxhash64(lit(f"{seed}:order"), "identity", "part", "copy").alias("mix_key"),
    )
    return unpack_rows(keyed_df, mix_key=col("mix_key")).orderBy("mix_key")


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``."""

    def make_state(count: Column, mass: Column, remaining: Column) -> Column:
        return struct(count.alias("count"), mass.alias("mass"), remaining.alias("rest"))

    def update_state(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["mass"] * mean / count, acc["rest"] - acc["mass"]
        )
        return when(acc["rest"] >= acc["mass"], next_state).otherwise(acc)

    # The tail probability beyond this upper bound is negligible at double precision.
    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 10))
    initial_state = make_state(lit(0).cast("long"), exp(-mean), probability)
    return aggregate(counts, initial_state, update_state, lambda acc: acc["count"])
