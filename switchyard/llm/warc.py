"""WARC writer for pages, and a reader that accounts for every byte, including corrupt records.

Tasks stream the files through Arrow's file systems, holding at most one record in memory, so a
folder may be on a shared disk, HDFS or an object store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from switchyard.llm.rows import null_to_empty
from switchyard.llm.workers import map_to_rows
from switchyard.sources.files import Folder
from switchyard.sources.scratch import materialize, materialize_with_metrics

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 20

_INDEX_SCHEMA = "file string, offset long, length long, url string"
_EXTENTS_SCHEMA = f"{_INDEX_SCHEMA}, intact boolean, digest string"


def write_warc(
    pages: DataFrame,
    output_path: str,
    date: str,
    compress: bool = True,
    target_file_bytes: int = 1 << 30,
    url_column: str = "url",
    content_column: str = "html",
) -> DataFrame:
    """Write each page as a resource record, and return its ``file``, ``offset``, ``length``, ``url``.

    ``output_path`` must not exist, and ``date`` is the capture time, e.g. ``2025-01-31T12:00:00Z``.
    Null content is written as empty, and a null URL as ``about:blank``. Each file is committed
    atomically, under a deterministic name that task retries reuse.
    """
    output_folder = Folder(pages.sparkSession, output_path)
    if output_folder.has("."):
        raise FileExistsError(f"{output_folder.uri} exists")
    output_folder.file_system.mkdirs(output_folder.path)
    output_uri = output_folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, root = resolve_filesystem(output_uri)
        task = TaskContext.get()
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_index, first_row in enumerate(rows):
            name = (
                f"pages-{task.partitionId():06d}-{file_index:03d}.warc"
                + ".gz" * compress
            )
            temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
            offset = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                for url, content in chain([first_row], rows):
                    url = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
                    record = _serialize_record(f"{name}#{offset}", url, date, content)
                    length = file.write(
                        gzip.compress(record, 1, mtime=0) if compress else record
                    )
                    yield name, offset, length, url
                    if (offset := offset + length) >= target_file_bytes:
                        break
            fs.move(temp_path, f"{root}/{name}")

    content_df = pages.select(
        col(url_column).alias("url"), null_to_empty(content_column).cast("binary")
    )
    return materialize(map_to_rows(content_df, write_partition, _INDEX_SCHEMA))


def read_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Split each ``.warc`` and ``.warc.gz`` file under a folder into extents covering the entire file.

    An extent is a record, or the bytes up to the next readable record. It has a ``file`` relative to
    the folder, an ``offset``, a ``length``, a ``url``, and the SHA-256 ``digest`` of its stored bytes.
    It is ``intact`` if it is a complete record with a valid gzip checksum and block digest. Compressed
    files must have one gzip member per record, as the standard recommends. Empty files have no extents.
    """
    folder = Folder(spark, folder).uri
    listing = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    paths, metrics = materialize_with_metrics(listing.select("path"), files=count("*"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, root = resolve_filesystem(folder)
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            name = path.removeprefix(f"{folder}/")
            with fs.open_input_file(f"{root}/{name}") as file:
                stream = io.BufferedReader(file, 1 << 20)
                for extent in _iter_extents(stream, file.size(), name.endswith(".gz")):
                    yield name, *extent

    return map_to_rows(
        paths.repartition(max(1, metrics["files"])), read_partition, _EXTENTS_SCHEMA
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop folder URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _serialize_record(location: str, url: str, date: str, block: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {location} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _iter_extents(file: BinaryIO, size: int, compressed: bool) -> Iterator[tuple]:
    offset = 0
    while offset < size:
        if record := _read_record(file, offset, compressed):
            end, url, intact = record
        else:
            candidate_starts = _find_magic_offsets(
                file, _GZIP_MAGIC if compressed else _WARC_MAGIC, offset + 1, size
            )
            end = next(
                (
                    start
                    for start in candidate_starts
                    if _read_record(file, start, compressed)
                ),
                size,
            )
            url, intact = None, False
        file.seek(offset)
        yield offset, end - offset, url, intact, _compute_digest(
            file, end - offset, "sha256"
        ).hex()
        offset = end


def _read_record(
    file: BinaryIO, offset: int, compressed: bool
) -> tuple[int, str | None, bool] | None:
    """Return the end offset, URL and digest validity of the record at ``offset``, or None if unreadable."""
    file.seek(offset)
    stream = io.BufferedReader(_GzipMemberReader(file)) if compressed else file
    try:
        if not stream.readline(_MAX_HEADER_BYTES).startswith(_WARC_MAGIC):
            return None
        fields = {}
        while line := stream.readline(_MAX_HEADER_BYTES).decode().rstrip("\r\n"):
            if not line[0].isspace():
                name, value = line.split(":", 1)
                fields[name.lower()] = value.strip()
        algorithm, _, expected_digest = fields.get(
            "warc-block-digest", "sha1:"
        ).partition(":")
        digest = _compute_digest(stream, int(fields["content-length"]), algorithm)
        if stream.read(len(_BLANK_LINE) + compressed) != _BLANK_LINE:
            return None
    except (EOFError, KeyError, TypeError, ValueError, zlib.error):
        return None
    digest_encodings = (
        "",
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
    return (
        file.tell(),
        fields.get("warc-target-uri"),
        expected_digest.lower().rstrip("=") in digest_encodings,
    )


def _compute_digest(stream: BinaryIO, length: int, algorithm: str) -> bytes:
    digest = hashlib.new(algorithm)
    while length > 0:
        if not (data := stream.read(min(length, 1 << 20))):
            raise EOFError
        digest.update(data)
        length -= len(data)
    return digest.digest()


def _find_magic_offsets(
    file: BinaryIO, magic: bytes, start: int, end: int
) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        file.seek(offset)
        data = file.read(_READ_BYTES + len(magic) - 1)
        match_index = -1
        while (match_index := data.find(magic, match_index + 1)) >= 0:
            yield offset + match_index


class _GzipMemberReader(io.RawIOBase):
    """Reader for a single gzip member. At EOF, the underlying file is positioned just after the member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            if not (
                compressed_data := self._inflater.unconsumed_tail
                or self._file.read(_READ_BYTES)
            ):
                raise EOFError
            data = self._inflater.decompress(compressed_data, len(buffer))
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)
