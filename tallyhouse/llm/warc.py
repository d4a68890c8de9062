"""Write web pages as WARC archives, and make archives seekable.

An archive compressed as a single gzip stream can only be read sequentially.
:func:`normalise_archives` decompresses it once, writes each record as a separate gzip member and
stores the offsets in a sidecar index. :func:`read_records` uses that index for random access.

Archives are written by executors, so output folders must be on shared storage.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialise
from tallyhouse.sources.filesystem import locate_in_task, create_directory, qualify_path

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, uri string"

_CHUNK_BYTES = 1 << 20
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_RECORD_TERMINATOR = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _warc_record_id(page_id_col: str) -> Column:
    id_hash = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        id_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block as a binary column, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit(first_line), *lines).cast("binary"),
        lit(_RECORD_TERMINATOR),
    )


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one binary WARC ``record`` for each row of ``page_id, url, html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response and the rest become revisits, which omit the payload. Rows tied
    for the smallest id are all responses, and a page with a null id is never referenced. Null html
    becomes an empty payload, a null url becomes ``about:blank``, and other columns are ignored.
    """
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    ).withColumn("digest", sha2("payload", 256))
    originals = materialise(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )

    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    uri = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _warc_record_id("page_id"),
            "WARC-Date": lit(captured_at),
            "WARC-Target-URI": coalesce(uri, lit("about:blank")),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": when(is_revisit, _warc_record_id("original")),
            "Page-ID": col("page_id"),
            "Refers-To-Page-ID": when(is_revisit, col("original")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + F.length(body),
        },
    )
    record = concat(warc_header, http_header, body, lit(_RECORD_TERMINATOR))
    return lookup_join(payloads, originals, ["digest"], "left").select(
        record.alias("record")
    )


@contextmanager
def _open_atomic_output(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename on success, so ``path`` never holds partial output."""
    filesystem, target_path = locate_in_task(path)
    temp_path = f"{target_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, target_path)


def _write_gzip_archives(
    folder: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch["record"].to_pylist())
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        with (
            _open_atomic_output(path) as file,
            gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
        ):
            for record in chain([first_record], records):
                stream.write(record)
                if stream.size >= archive_bytes:
                    break
        yield pa.record_batch({"path": [path]})


def write_monolithic(
    records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write records to single-stream gzip archives and return the ``path`` of each archive.

    Archives roll over once they reach ``archive_bytes`` uncompressed. Use the returned paths rather
    than listing the folder, since retried tasks may leave extra files behind.
    """
    spark = records.sparkSession
    create_directory(spark, folder)
    write_partition = partial(
        _write_gzip_archives, qualify_path(spark, folder), archive_bytes
    )
    return materialise(
        records.select("record").mapInArrow(write_partition, "path string")
    )


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and fields keyed by lower-case name, or None at EOF."""
    while (version := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"expected a record but found {version[:20]!r}")
    lines, fields, name = [version], {}, ""
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("the last record ends inside its header")
        lines.append(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record does not state its length")
    return b"".join([*lines, line]), fields


def _copy_record(
    header: bytes, length: int, source: BinaryIO, target: BinaryIO, level: int
) -> None:
    """Write a record as one gzip member, streaming it in chunks to support any record size."""
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    target.write(compressor.compress(header))
    while length:
        if not (chunk := source.read(min(length, _CHUNK_BYTES))):
            raise EOFError("the last record is cut off")
        target.write(compressor.compress(chunk))
        length -= len(chunk)
    target.write(compressor.compress(_RECORD_TERMINATOR) + compressor.flush())


def _normalise_archive(source: str, folder: str, level: int) -> dict[str, object]:
    stem = (
        source.rpartition("/")[2]
        .removesuffix(".gz")
        .removesuffix(".warc")
        .replace(":", "-")
    )
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    filesystem, path = locate_in_task(source)
    n_records = 0
    # The index is closed last, so its presence guarantees that the archive is complete.
    with (
        _open_atomic_output(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        _open_atomic_output(f"{folder}/{name}") as target,
        filesystem.open_input_stream(
            path, compression=None, buffer_size=_CHUNK_BYTES
        ) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
    ):
        while parsed_header := _read_header(stream):
            (header, fields), offset = parsed_header, target.tell()
            _copy_record(header, int(fields["content-length"]), stream, target, level)
            entry = {
                "archive": name,
                "offset": offset,
                "length": target.tell() - offset,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "uri": fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            n_records += 1
    return {"source": source, "path": f"{folder}/{name}", "n_records": n_records}


def _normalise_archives(
    folder: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(source, folder, level)]
            )
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{source} is damaged: {error}") from error


def normalise_archives(archives: DataFrame, folder: str, level: int = 5) -> DataFrame:
    """Rewrite each gzip archive at ``path`` with one member per record and a sidecar offset index.

    Returns ``source, path, n_records``. Records are copied byte for byte, regardless of the source's
    member boundaries. Output depends only on the source, so retries and reruns are idempotent. Null
    and duplicate paths are skipped. A corrupt archive fails the job with its path in the error.
    """
    spark = archives.sparkSession
    create_directory(spark, folder)
    paths = archives.select("path").dropna().distinct()
    normalise_partition = partial(
        _normalise_archives, qualify_path(spark, folder), level
    )
    return materialise(
        paths.repartition(max(paths.count(), 1)).mapInArrow(
            normalise_partition, "source string, path string, n_records long"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sidecar indexes in a folder, expanding ``archive`` to a full path."""
    entries = spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter="*.jsonl"
    )
    return entries.withColumn(
        "archive", concat(lit(f"{qualify_path(spark, folder)}/"), "archive")
    )


def _fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        filesystem, path = locate_in_task(archive)
        with io.BufferedReader(filesystem.open_input_file(path), _CHUNK_BYTES) as file:
            for entry in archive_entries:
                file.seek(entry["offset"])
                record = io.BytesIO(
                    zlib.decompress(file.read(entry["length"]), _GZIP_FRAMING)
                )
                _, fields = _read_header(record)
                http_header, payload = b"", record.read(int(fields["content-length"]))
                if fields.get("content-type", "").startswith("application/http"):
                    http_header, _, payload = payload.partition(_RECORD_TERMINATOR)
                yield entry | {
                    "fields": fields,
                    "http_head": http_header,
                    "payload": payload,
                }


def _fetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "archive": pa.string(),
            "offset": pa.int64(),
            "fields": pa.map_(pa.string(), pa.string()),
            "http_head": pa.binary(),
            "payload": pa.binary(),
        }
    )
    records, buffered_bytes = [], 0
    for record in _fetch_records(
        entry for batch in batches for entry in batch.to_pylist()
    ):
        records.append(record)
        buffered_bytes += record["length"] + len(record["payload"])
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(records, schema)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def read_records(index: DataFrame) -> DataFrame:
    """Read only the records listed in ``index``, seeking directly to each gzip member.

    ``fields`` holds the WARC header keyed by lower-case name. ``payload`` is the message body for
    HTTP records, and the entire content block otherwise.
    """
    return index.select("archive", "offset", "length").mapInArrow(
        _fetch_batches,
        "archive string, offset long, fields map<string,string>, http_head binary, payload binary",
    )


def summarise_archived_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from :func:`build_page_records` output read by :func:`read_records`.

    Size and digest are computed from the payload for responses and read from headers for revisits.
    """
    fields = col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_size = regexp_extract(
        col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    )
    size = when(is_revisit, declared_size.cast("long")).otherwise(F.length("payload"))
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return records.select(
        fields["page-id"].cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )
