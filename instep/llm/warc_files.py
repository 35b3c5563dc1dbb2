"""Make gzipped WARC archives seekable and read individual records from them.

An archive compressed as a single stream can only be read sequentially. Normalisation decompresses
it once, writes every record as a separate gzip member, and stores each member's offset in a
sidecar index. Records can then be fetched individually by any number of tasks. The format is
ISO 28500.

Tasks stream the files through Arrow's file systems, so Arrow must support the folders' URI scheme.
During normalisation, a task buffers one compressed record at a time, regardless of archive size.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit, xxhash64

from instep.sources.files import HadoopFileSystem
from instep.sources.scratch import materialize

RECORD_END = "\r\n\r\n"
INDEX_SUFFIX = ".idx"

# Maps index columns to the WARC headers they are copied from.
INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHUNK_BYTES = 1 << 20
_SPAN_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the decompressed stream is not a valid sequence of WARC records."""


def _locate(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so tasks can safely fail or run twice."""
    fs, final_path = _locate(path)
    temp_path = posixpath.join(
        posixpath.dirname(final_path), f"_unfinished-{uuid4().hex}"
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, final_path)


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read the next record's raw header and its fields by lowercase name. Both are empty at EOF."""
    line = stream.readline(_CHUNK_BYTES)
    while line.isspace():
        line = stream.readline(_CHUNK_BYTES)
    if not line:
        return b"", {}
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with its version")
    header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_CHUNK_BYTES)) not in (b"\r\n", b"\n"):
        header += line
        if not line or len(header) > 16 * _CHUNK_BYTES:
            raise CorruptArchiveError("a record's head does not end")
        value = line.decode(errors="replace")
        if value[0] in " \t":
            value = f"{fields.get(name, '')} {value.strip()}"
        else:
            name, _, value = value.partition(":")
            name = name.strip().lower()
        fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid length")
    return bytes(header + line), fields


def _members(stream: BinaryIO, level: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, gzip member) per record. Only Content-Length delimits a block."""
    while (record := _read_header(stream))[0]:
        header, fields = record
        deflater = zlib.compressobj(level, wbits=31)
        parts = [deflater.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise CorruptArchiveError("the last record is cut short")
            parts.append(deflater.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, deflater.compress(RECORD_END.encode()), deflater.flush()]
        )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    stem = posixpath.basename(source).partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    target = posixpath.join(folder, name)
    report = {"source": source, "archive": target, "records": 0, "error": None}
    fs, path = _locate(source)
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=_CHUNK_BYTES
        ) as compressed,
        _atomic_write(target + INDEX_SUFFIX) as index,
        _atomic_write(target) as archive,
    ):
        try:
            for fields, member in _members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), level
            ):
                entry = {
                    column: fields.get(field)
                    for column, field in INDEXED_HEADERS.items()
                }
                entry |= {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                archive.write(member)
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            report["error"] = str(exc)
    return report


def _qualify_path(spark: SparkSession, folder: str) -> str:
    fs, path = HadoopFileSystem(spark).resolve(folder)
    return fs.makeQualified(path).toString()


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite the gzipped archives in ``source``, a folder or glob, into a new ``folder``.

    Each becomes a ``.warc.gz`` with one gzip member per record, in order and byte for byte, then
    a sidecar ``.idx`` with one JSON line per record. Inputs may be single- or multi-member.

    Runs eagerly. Returns each input's ``source``, ``archive``, number of ``records`` and ``error``.
    For a corrupt input, the records before the corruption are kept and ``error`` describes it.
    """
    fs, path = HadoopFileSystem(spark).resolve(folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    target = _qualify_path(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(uri, target, level)
                for uri in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    # Spark assigns files to tasks by size, and does not open them when only the path is selected.
    paths = spark.read.format("binaryFile").load(source).select("path")
    schema = "source string, archive string, records bigint, error string"
    return materialize(paths.mapInArrow(normalise_partition, schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``archive``, ``offset``, compressed ``length`` and indexed headers."""
    headers = ", ".join(f"{column} string" for column in INDEXED_HEADERS)
    index = spark.read.json(
        folder,
        schema=f"archive string, offset bigint, length bigint, {headers}",
        mode="FAILFAST",
        pathGlobFilter=f"*{INDEX_SUFFIX}",
    )
    return index.withColumn(
        "archive", concat(lit(f"{_qualify_path(spark, folder)}/"), "archive")
    )


def _payload(member: bytes) -> bytes:
    stream = io.BytesIO(zlib.decompress(member, wbits=31))
    _, fields = _read_header(stream)
    block = stream.read(int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block


def _fetch_payloads(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    locations = batch.select(["archive", "offset", "length"]).to_pylist()
    for archive, rows in groupby(locations, key=lambda row: row["archive"]):
        if archive is None:
            yield from (None for _ in rows)
            continue
        fs, path = _locate(archive)
        with fs.open_input_file(path) as file:
            yield from (
                _payload(file.read_at(row["length"], row["offset"])) for row in rows
            )


def record_span_key() -> Column:
    """Return a partition key shared by records that start in the same byte range of an archive."""
    return xxhash64("archive", floor(col("offset") / _SPAN_BYTES))


def with_payloads(index: DataFrame, partition_key: Column | None = None) -> DataFrame:
    """Fetch the record referenced by each index row and add its ``payload``.

    The payload is the record's content block without HTTP headers, or null if ``archive`` is null.
    Only the index rows are shuffled: by ``partition_key`` if given, otherwise by byte range so that
    adjacent records are read together.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, buffered_bytes = [], 0
            for num_fetched, payload in enumerate(_fetch_payloads(batch), start=1):
                payloads.append(payload)
                buffered_bytes += len(payload or b"")
                if buffered_bytes >= _BATCH_BYTES or num_fetched == len(batch):
                    rows = batch[num_fetched - len(payloads) : num_fetched]
                    yield rows.append_column("payload", pa.array(payloads, pa.binary()))
                    payloads, buffered_bytes = [], 0

    index = index.drop("payload")
    # Set the partition count explicitly, or Spark would size partitions by the small index rows.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.repartition(
            num_partitions,
            record_span_key() if partition_key is None else partition_key,
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            fetch_partition,
            index.withColumn("payload", lit(None).cast("binary")).schema,
        )
    )
