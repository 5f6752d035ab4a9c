"""Sharding with a two-pass external shuffle, using only DataFrame functions.

The first pass uses a seeded hash to partition the records into buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates and writes it. The concatenated buckets form a uniformly
random permutation of the records (Rao, 1961), which is split into equal-sized shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from switchyard.llm.rows import null_to_empty, unpack_rows, with_row_hash
from switchyard.operators.windows import RunningSum, ordered_groups
from switchyard.sources.scratch import materialize, new_shared_path

# Estimated size of a record excluding its text. Counting it also bounds the rows per bucket.
_RECORD_OVERHEAD_BYTES = 256


def shuffle_into_shards(
    documents: DataFrame,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = 2 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document a random ``shard`` and a ``slot`` in it, both numbered consecutively from 0.

    Shard row counts differ by at most one. Every row is assigned once, independently of its content,
    so identical texts, duplicate rows and a dominant source are all spread evenly. A bucket holds
    ``bucket_bytes`` on average; an oversized text just makes its bucket that much larger.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    record_bytes = (
        octet_length(null_to_empty(text_column)).cast("long") + _RECORD_OVERHEAD_BYTES
    )
    num_rows, total_bytes = documents.agg(count("*"), F.sum(record_bytes)).first()
    num_buckets = max(1, math.ceil((total_bytes or 0) / bucket_bytes))
    bucketed_df = with_row_hash(documents, id_column).withColumn(
        "bucket", pmod(xxhash64(lit(f"{seed}:bucket"), "identity"), lit(num_buckets))
    )

    bucket_counts = ordered_groups(
        bucketed_df.groupBy(lit(0).alias("all"), "bucket").count(), ["all"], ["bucket"]
    )
    offsets = materialize(
        bucket_counts.before(offset=RunningSum("count")).rows.select("bucket", "offset")
    )
    # Repartition first: map-side aggregation would save nothing and buffer every bucket in every task.
    grouped = bucketed_df.repartition("bucket").groupBy("bucket")
    collected_df = grouped.agg(
        collect_list(struct("identity", "row")).alias("records")
    ).withColumn(
        "records",
        expr(
            "array_sort(records, (a, b) -> int(a.identity > b.identity) - int(a.identity < b.identity))"
        ),
    )
    shuffled_df = (
        fisher_yates(
            collected_df.withColumn("length", size("records")), "length", "bucket", seed
        )
        .join(offsets, "bucket")
        .selectExpr(
            "offset",
            "posexplode(transform(order, i -> records[i].row)) AS (place, row)",
        )
    )

    # The first ``remainder`` shards each get one extra row.
    shard_size, remainder = divmod(num_rows, shards)
    shard = expr(
        f"IF(offset + place < {remainder * (shard_size + 1)}, (offset + place) div {shard_size + 1},"
        f" (offset + place - {remainder}) div {max(shard_size, 1)})"
    )
    slot = expr("offset + place") - shard * shard_size - least(shard, lit(remainder))
    return unpack_rows(shuffled_df, shard=shard.cast("int"), slot=slot)


def write_shards(sharded_df: DataFrame, output_path: str | None = None) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` as Parquet partitioned by shard, and read it back.

    Each file is sorted by slot. ``output_path`` must not exist; by default it is under the shared folder.
    """
    spark = sharded_df.sparkSession
    output_path = output_path or new_shared_path(spark, "shards")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
    return spark.read.schema(sharded_df.schema).parquet(output_path)


def fisher_yates(
    df: DataFrame, length_column: str, key_column: str, seed: int
) -> DataFrame:
    """Add ``order``, a Fisher-Yates permutation of the indices below ``length_column`` (at least 1).

    Step ``i``, from the last index down, swaps index ``i`` with ``target[i] <= i``, which is hashed
    from the seed, ``key_column`` and ``i``. Spark arrays are immutable, so the swaps are traced rather
    than applied (Shun et al., 2015). A step reads the value written by the most recent step with the
    same target, and writes the value left at index ``i`` by the most recent step targeting it.
    """
    indices = f"sequence(0, {length_column} - 1)"
    expressions = {
        "target": f"transform({indices}, i -> int(pmod(xxhash64('{seed:d}:swap', {key_column}, i), i + 1)))",
        # Each index, followed by the steps that target it, most recent first.
        "visits": f"""sort_array(concat(
            transform({indices}, i -> struct(i AS place, -1 AS step)),
            transform(target, (aim, i) -> struct(aim AS place, i AS step))))""",
        # Each index and then each step, with the preceding step that targeted the same index, if any.
        "earlier": """sort_array(transform(visits, (visit, i) -> struct(
            visit.step AS step, visit.place AS place, nullif(get(visits, i + 1).step, -1) AS step_before)))""",
        # A self-swap ends a dependency chain; no other step reads its value.
        "source": f"transform({indices}, i -> coalesce(earlier[i].step_before, i))",
        "given": f"""aggregate(sequence(0, ceil(log2({length_column}))), source,
            (hops, round) -> transform(hops, i -> hops[i]))""",
        "order": f"transform(target, (aim, i) -> coalesce(given[earlier[{length_column} + i].step_before], aim))",
    }
    result_df = df
    for name, expression in expressions.items():
        # Use explode to evaluate each array once; a projection could be inlined into the next lambda.
        result_df = result_df.withColumn(name, explode(array(expr(expression))))
    return result_df.select(*df.columns, "order")
