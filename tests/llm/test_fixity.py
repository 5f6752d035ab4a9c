"""Tests for WARC files and the Merkle tree audit of their replicas, using injected corruption."""

from __future__ import annotations

import gzip
import hashlib
import shutil
from pathlib import Path

import pytest

from switchyard.llm.fixity import audit_replicas, build_trees
from switchyard.llm.warc import read_extents, write_warc
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

DATE = "2025-01-01T00:00:00Z"
TEXTS = [
    *(generate_text(n, 60) for n in range(300)),
    *EDGE_CASE_TEXTS * 2,
    "WARC/1.1\r\n\r\n",
    generate_text(0, 300_000),
]


class ReplicatedArchive:
    """A WARC archive with three identical replicas. ``records`` lists the first file's records in order."""

    def __init__(self, spark, folder: Path, compress: bool = True):
        url_expr = "IF(doc_id < 300, 'http://a.example/' || doc_id, NULL) AS url"
        pages_df = documents(spark, TEXTS).selectExpr(url_expr, "text")
        self.replicas = {name: str(folder / f"copy {name}") for name in "abc"}
        self.index = write_warc(
            with_conflicting_columns(pages_df).coalesce(1),
            self.replicas["a"],
            DATE,
            compress,
            100_000,
            content_column="text",
        )
        for name in "bc":
            shutil.copytree(self.replicas["a"], self.replicas[name])
        rows = sorted(self.index.collect())
        self.records = [row for row in rows if row.file == rows[0].file]

    def splice(
        self,
        replica: str,
        record_index: int,
        relative_offset: int,
        length: int | None,
        content: bytes,
    ) -> None:
        row = self.records[record_index]
        path = Path(self.replicas[replica], row.file)
        start = row.offset + relative_offset
        data = path.read_bytes()
        path.write_bytes(
            data[:start]
            + content
            + data[start + (row.length if length is None else length) :]
        )


@pytest.mark.parametrize("compress", [True, False])
def test_records_round_trip_and_audit_locates_corruption(spark, tmp_path, compress):
    archive = ReplicatedArchive(spark, tmp_path, compress)
    extents = (
        read_extents(spark, archive.replicas["b"]).orderBy("file", "offset").collect()
    )
    assert_same_rows([row[:4] for row in extents if row.intact], archive.index)
    for row, text in zip(extents, TEXTS, strict=True):
        stored_bytes = Path(archive.replicas["b"], row.file).read_bytes()[row.offset :][
            : row.length
        ]
        record = gzip.decompress(stored_bytes) if compress else stored_bytes
        assert row.digest == hashlib.sha256(stored_bytes).hexdigest()
        assert record.split(b"\r\n\r\n", 1)[1] == (text or "").encode() + b"\r\n\r\n"

    archive.splice("a", 3, 400, 2, b"??")
    archive.splice("b", 70, 0, 2, b"??")
    findings_df = audit_replicas(spark, {name: archive.replicas[name] for name in "ab"})
    assert_same_rows(
        findings_df,
        [
            (
                replica,
                *archive.records[record_index][:3],
                "corrupt",
                f"http://a.example/{record_index}",
                source,
            )
            for replica, record_index, source in (("a", 3, "b"), ("b", 70, "a"))
        ],
    )


def test_only_mismatching_branches_are_visited(spark, tmp_path):
    archive = ReplicatedArchive(spark, tmp_path)
    trees = build_trees(spark, archive.replicas, range_bytes=2000)
    assert trees.roots.select("digest").distinct().count() == 1
    assert [level.count() for level in trees.descend()] == [3, 0, 0, 0, 0, 0, 0]

    archive.splice("c", 50, 100, 2, b"??")
    leaves_df = build_trees(spark, archive.replicas, range_bytes=2000).descend()[-1]
    records_in_range = [
        row[:2]
        for row in archive.records
        if row.offset // 2000 == archive.records[50].offset // 2000
    ]
    assert_same_rows(leaves_df.select("file", "offset"), records_in_range * 3)


def test_majority_vote_detects_deleted_added_and_replaced_records(spark, tmp_path):
    archive = ReplicatedArchive(spark, tmp_path)
    first_record, deleted_record, last_record = (
        archive.records[0],
        *archive.records[-2:],
    )
    stored_bytes = Path(archive.replicas["a"], first_record.file).read_bytes()[
        : first_record.length
    ]
    archive.splice("a", -1, 0, None, stored_bytes)
    archive.splice("b", -2, 0, None, b"")
    Path(archive.replicas["c"], "stray.warc.gz").write_bytes(stored_bytes)
    shutil.copytree(
        archive.replicas["c"], tmp_path / "d", ignore=shutil.ignore_patterns("stray*")
    )
    findings_df = audit_replicas(spark, archive.replicas | {"d": str(tmp_path / "d")})
    assert_same_rows(
        findings_df.select("replica", "offset", "finding"),
        [
            ("a", last_record.offset, "altered"),
            ("b", deleted_record.offset, "altered"),
            ("b", last_record.offset, "moved"),
            ("c", 0, "unexpected"),
        ],
    )


def test_empty_replica_reports_all_records_missing(spark, tmp_path):
    pages_df = documents(spark, ["one", "two"]).selectExpr(
        "source AS url", "text AS html"
    )
    replicas = {"empty": str(tmp_path / "empty"), "full": str(tmp_path / "full")}
    assert write_warc(pages_df.where("false"), replicas["empty"], DATE).isEmpty()
    write_warc(pages_df, replicas["full"], DATE)
    assert_same_rows(
        audit_replicas(spark, replicas).select("replica", "finding"),
        [("empty", "missing")] * 2,
    )
    assert audit_replicas(spark, {"empty": replicas["empty"]}).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(pages_df, replicas["full"], DATE)
