"""Connected components of group members under a pairwise predicate, without materializing all pairs.

Members are compared in tiles of bounded size. A task compares one member against many at a time,
skips those already connected to it, and emits only the links that merge two components.

A group too large for one tile is first hash-partitioned into tiles twice, with different salts, which
connects a cluster of near-duplicates in linear time. Only members outside its largest component are
then compared with the whole group, block by block, so no link is missed regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    max_by,
    struct,
    xxhash64,
)

from switchyard.llm.rows import hint_shuffle_join
from switchyard.llm.texts import run_start_mask
from switchyard.llm.workers import map_to_rows, rebatch_by_group
from switchyard.operators.graph import component_stars
from switchyard.operators.skew import lookup_join
from switchyard.sources.scratch import materialize, materialize_with_metrics

# Takes a batch of tiles and returns a predicate that compares one row with other rows of the same tile.
Tester = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def count_blocks(members: DataFrame, tile_weight: int) -> tuple[DataFrame, bool]:
    """Return members of non-singleton groups with their group's ``blocks`` count, and whether any exceeds 1.

    ``members`` has integer ``group`` and ``node`` columns and a ``weight``; a node may be in many groups.
    Groups with identical members are deduplicated.
    """
    groups_df = members.groupBy("group").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("node")).alias("membership"),
        least(ceil(F.sum("weight") / tile_weight), count("*")).alias("blocks"),
    )
    by_membership = groups_df.where("size > 1").groupBy("membership", "size", "blocks")
    deduplicated_df, metrics = materialize_with_metrics(
        by_membership.agg(F.min("group").alias("group")),
        split=count_if(col("blocks") > 1),
    )
    return (
        members.join(
            hint_shuffle_join(deduplicated_df.select("group", "blocks")), "group"
        ),
        metrics["split"] > 0,
    )


def find_links_within_blocks(
    members: DataFrame, payloads: DataFrame, tester: Tester
) -> DataFrame:
    """Find links (``one``, ``other``) in the output of ``count_blocks``; complete for single-block groups.

    ``payloads`` has one row per ``node`` with the columns that the tester reads.
    """
    tiles_df = members.selectExpr(
        "*", "explode(IF(blocks > 1, array(0, 1), array(0))) AS deal"
    ).selectExpr(
        "xxhash64(group, deal, pmod(xxhash64(node, group, deal), blocks)) AS tile",
        "node",
        "node AS component",
        "true AS asks",
        "node AS answers_below",
    )
    return _compare_tile_pairs(tiles_df, payloads, tester)


def link_groups(
    members: DataFrame, payloads: DataFrame, tester: Tester, tile_weight: int
) -> DataFrame:
    """Return each ``node`` connected to a smaller node, with the smallest one as its ``component``."""
    members, has_split_groups = count_blocks(members, tile_weight)
    components_df = component_stars(find_links_within_blocks(members, payloads, tester))
    if not has_split_groups:
        return components_df
    links_df = _compare_tile_pairs(
        _build_remaining_tiles(members.where("blocks > 1"), components_df),
        payloads,
        tester,
    )
    links_df, metrics = materialize_with_metrics(links_df, links=count("*"))
    return (
        component_stars(links_df.union(components_df))
        if metrics["links"]
        else components_df
    )


def _build_remaining_tiles(members: DataFrame, components_df: DataFrame) -> DataFrame:
    """Build a tile grid per group, pairing members outside its largest component with all its members."""
    labelled_df = members.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled_df = materialize(labelled_df)
    weights_df = labelled_df.groupBy("group", "blocks", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids_df = weights_df.groupBy("group", "blocks").agg(
        max_by("component", struct("weight", "component")).alias("largest"),
        expr("ceil(blocks * (sum(weight) - max(weight)) / sum(weight)) AS strays"),
    )
    joined_df = lookup_join(
        labelled_df,
        materialize(grids_df.where("strays > 0").drop("blocks")),
        "group",
        "inner",
    )
    queries_df = joined_df.where("component != largest").selectExpr(
        "*",
        "pmod(xxhash64(node), strays) AS x",
        "explode(sequence(0L, blocks - 1)) AS y",
        "true AS asks",
    )
    candidates_df = joined_df.selectExpr(
        "*",
        "explode(sequence(0L, strays - 1)) AS x",
        "pmod(xxhash64(node), blocks) AS y",
        "false AS asks",
    )
    # Two nodes outside the largest component are paired twice, once in each direction.
    # Compare them only when the smaller node is the query.
    return queries_df.unionByName(candidates_df).selectExpr(
        "xxhash64(group, x, y) AS tile",
        "node",
        "component",
        "asks",
        f"CASE WHEN asks THEN {-(2**63)}L WHEN component = largest THEN {2**63 - 1}L ELSE node END"
        " AS answers_below",
    )


def _compare_tile_pairs(
    tiles_df: DataFrame, payloads: DataFrame, tester: Tester
) -> DataFrame:
    """Compare each query row (``asks``) with the rows in its tile whose ``answers_below`` exceeds its node."""

    def find_spanning_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int]]:
        for batch in rebatch_by_group(batches, "tile"):
            is_match = tester(batch)
            tile_ids, nodes, initial_components, is_query, upper_bounds = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("tile", "node", "component", "asks", "answers_below")
            )
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(tile_ids)), len(batch)]
            ):
                components = initial_components[start:end].copy()
                for row in np.flatnonzero(is_query[start:end]):
                    if not (disconnected := components != components[row]).any():
                        break
                    if len(
                        candidates := np.flatnonzero(
                            disconnected
                            & (upper_bounds[start:end] > nodes[start + row])
                        )
                    ):
                        for other in set(
                            components[
                                candidates[is_match(start + row, start + candidates)]
                            ].tolist()
                        ):
                            components[components == max(components[row], other)] = min(
                                components[row], other
                            )
                # Link directly to each component's smallest node, so merging results across tiles is cheap.
                links = zip(initial_components[start:end].tolist(), components.tolist())
                yield from {(src, dst) for src, dst in links if src != dst}

    # Use a sort-merge join: either side may be the larger, and both can spill to disk.
    joined_df = (
        tiles_df.hint("merge")
        .join(payloads, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return map_to_rows(joined_df, find_spanning_links, "one long, other long")
