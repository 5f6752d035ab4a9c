"""Fixity audit of WARC replicas using Merkle trees.

Records are hashed, and their hashes are combined in offset order: by byte range, by span
of ranges, by file, and through two levels of file buckets up to one root per replica. Matching roots
prove that replicas are byte-identical. Otherwise the audit traverses the trees level by level,
visiting only the branches that differ.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    map_from_entries,
    sha2,
    sort_array,
    struct,
    to_json,
)

from switchyard.llm.warc import read_extents
from switchyard.operators.frames import union_all
from switchyard.sources.scratch import materialize, materialize_with_metrics

# A node at depth n is keyed by the first n of these columns. Fan-out is at most 256, except for a bin
# (1/65,536 of the files), a file (one span per 256 ranges) and a range (one child per record).
PATH = ("shelf", "bin", "file", "span", "range", "offset")
_FAN_OUT = 256


@dataclass(frozen=True)
class MerkleTrees:
    """One Merkle tree per replica. ``levels[n]`` holds the nodes at depth n, with ``replica`` and ``digest``."""

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    @property
    def roots(self) -> DataFrame:
        """The root node of each non-empty replica."""
        return self.levels[0]

    def descend(self) -> list[DataFrame]:
        """Return the nodes compared at each level: the children of nodes that differ between replicas."""
        visited = [self.roots]
        for depth, level_df in enumerate(self.levels[1:]):
            key_columns = list(PATH[:depth])
            digest_counts_df = visited[-1].groupBy(*key_columns, "digest").count()
            mismatched_df = digest_counts_df.where(col("count") < len(self.replicas))
            parents_df, metrics = materialize_with_metrics(
                mismatched_df, nodes=count("*")
            )
            if not metrics["nodes"]:
                return visited + [df.where("false") for df in self.levels[depth + 1 :]]
            visited.append(
                level_df.join(parents_df, key_columns, "semi")
                if key_columns
                else level_df
            )
        return visited


def build_trees(
    spark: SparkSession, replicas: Mapping[str, str], range_bytes: int = 1 << 16
) -> MerkleTrees:
    """Read each replica's WARC files once and materialize its Merkle tree in the shared directory."""
    if not replicas or range_bytes < 1:
        raise ValueError("name at least one replica, and a positive range_bytes")
    extents_df = union_all(
        read_extents(spark, path).withColumn("replica", lit(name))
        for name, path in replicas.items()
    )
    leaves_df = extents_df.selectExpr(
        "*",
        f"pmod(xxhash64('shelf', file), {_FAN_OUT}) AS shelf",
        f"pmod(xxhash64('bin', file), {_FAN_OUT}) AS bin",
        f"offset div {range_bytes * _FAN_OUT} AS span",
        f"offset div {range_bytes} AS range",
    )
    levels = [materialize(leaves_df)]
    for depth in reversed(range(len(PATH))):
        # The JSON includes the level name and each child's key, so the hash input is unambiguous.
        children_json = to_json(sort_array(collect_list(struct(PATH[depth], "digest"))))
        parents_df = (
            levels[0]
            .groupBy("replica", *PATH[:depth])
            .agg(sha2(children_json, 256).alias("digest"))
        )
        levels.insert(0, materialize(parents_df))
    return MerkleTrees(list(replicas), levels)


def audit_replicas(
    spark: SparkSession, replicas: Mapping[str, str], range_bytes: int = 1 << 16
) -> DataFrame:
    """Report each ``file`` and ``offset`` at which a ``replica`` differs from the trusted version.

    The trusted version at an offset is the intact one held by the most replicas; absence also counts as
    a version. Ties favour a record over absence, then the replica listed first. The
    ``finding`` is one of

    - ``corrupt``: the bytes are not an intact record;
    - ``altered``: the record differs from the trusted one;
    - ``missing``: no record starts at this offset;
    - ``unexpected``: a record starts at this offset, but none is expected;
    - ``moved``: the record is at another offset in the file, as are all records after a lost one.

    ``length`` is the byte length in this replica, falling back to that of the missing record. ``url``
    identifies the trusted record and ``repair_from`` a replica that has it. Identical replicas yield no
    rows, even if they are empty or identically corrupted; use ``read_extents`` to detect such corruption.
    """
    trees = build_trees(spark, replicas, range_bytes)
    candidates_df = materialize(trees.descend()[-1])
    version = struct("digest", "intact", "length", "url")
    versions_df = candidates_df.groupBy("file", "offset").agg(
        map_from_entries(collect_list(struct("replica", version))).alias("held")
    )
    trusted_replica_sql = """array_max(transform(names, (name, place) -> struct(
        coalesce(held[name].intact, true) AS intact,
        size(filter(names, other -> held[other].digest <=> held[name].digest)) AS votes,
        held[name] IS NOT NULL AS present, -place AS priority, name AS name))).name"""
    mismatched_df = (
        versions_df.withColumn("names", lit(trees.replicas))
        .selectExpr(
            "*", f"{trusted_replica_sql} AS trusted", "explode(names) AS replica"
        )
        .selectExpr(
            "*",
            "held[replica] AS own",
            "IF(held[trusted].intact, held[trusted], NULL) AS good",
        )
        .where("NOT own.digest <=> good.digest")
        .withColumn("digest", coalesce("good.digest", "own.digest"))
    )
    replicas_by_digest_df = candidates_df.groupBy("file", "digest").agg(
        collect_set("replica").alias("holders")
    )
    finding_sql = """CASE WHEN NOT own.intact THEN 'corrupt'
        WHEN array_contains(holders, replica) AND array_contains(holders, trusted) THEN 'moved'
        WHEN own IS NULL THEN 'missing' WHEN good IS NULL THEN 'unexpected' ELSE 'altered' END"""
    return mismatched_df.join(replicas_by_digest_df, ["file", "digest"]).selectExpr(
        "replica",
        "file",
        "offset",
        "coalesce(own.length, good.length) AS length",
        f"{finding_sql} AS finding",
        "coalesce(good.url, own.url) AS url",
        "IF(good IS NULL, NULL, trusted) AS repair_from",
    )
