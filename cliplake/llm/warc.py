"""Write, normalise and read WARC archives (ISO 28500).

An archive gzipped as a single stream, as produced by Spark's writer and many crawlers, can only be
read sequentially. The normaliser decompresses it once and rewrites every record as a separate gzip
member. The result is still one valid ``.warc.gz``, and with the sidecar index of offsets any task
can fetch any record with a single ranged read.

Tasks stream the files on any file system that Arrow supports. The normaliser buffers one header and
one megabyte of its content block at a time, regardless of the record's actual or declared length.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, islice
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
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cliplake.files import resolve_filesystem, whole_file
from cliplake.functions.identifiers import row_id
from cliplake.operators.combine import lookup_join
from cliplake.storage import (
    release_materialized,
    exists,
    materialize,
    qualify_path,
    shuffles_freed,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
}
_INDEX_SCHEMA = "archive string, offset long, length long, " + ", ".join(
    f"{name} string" for name in _INDEXED_FIELDS
)
_GZIP_WBITS = zlib.MAX_WBITS + 16
_READ_BYTES = 2**20
_BATCH_BYTES = 2**23


class _CorruptArchiveError(Exception):
    """Raised when a source archive is unreadable after its first ``records`` records."""

    def __init__(self, reason: str, records: int) -> None:
        super().__init__(reason)
        self.records = records


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one record per ``page_id, url, html`` row to new single-stream gzip archives.

    The payload is the html in UTF-8. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the largest ``page_id`` is stored as a response and the others as revisits of it.

    A null html becomes an empty payload and a null url becomes ``about:blank``. A null ``page_id``
    is omitted from its record and sorts first. Duplicate rows produce identical records. Other
    columns are ignored. Empty input produces an archive with no records.
    """
    payload = coalesce(col("html").cast("string"), lit(""))
    records = pages.select(
        "page_id",
        coalesce(regexp_replace("url", r"[\x00- ]", "%20"), lit("about:blank")).alias(
            "uri"
        ),
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        # Deduplicate on SHA-256: the WARC digest uses SHA-1, which is not collision-resistant.
        unhex(sha2(payload, 256)).alias("content"),
    ).withColumn(
        "id", row_id("record", col("page_id").cast("string"), "uri", F.hex("content"))
    )
    payload_groups = (
        records.where(col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "id", "uri")).alias("original"),
            count("*").alias("n"),
        )
    )
    with shuffles_freed(pages.sparkSession):
        originals = materialize(payload_groups.where("n > 1").drop("n"), "originals")
        lines = lookup_join(records, originals, "content", "left").select(
            _format_record(captured_at)
        )
        # These archives are only input to the normaliser, so favour speed over compression ratio.
        options = {
            "compression": "gzip",
            "lineSep": "\r\n",
            "zlib.compress.level": "BEST_SPEED",
        }
        lines.write.options(**options).text(output_dir)
    release_materialized(originals)


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite each ``.gz`` file under ``source`` to ``target`` with one gzip member per record.

    ``NAME.warc.gz`` is indexed in ``NAME.warc.gz.idx``, with one JSON line per record. Returns one
    row per file: ``source, archive, records, error``. If a file is corrupt or truncated, the
    complete records before that point are kept and ``error`` gives the cause. Files are written
    atomically and named only from their source path, so reruns and task retries are idempotent.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.gz", recursiveFileLookup="true")
        .load(source)
    )
    rewrite = partial(_normalise_files, qualify_path(spark, target), level)
    schema = "source string, archive string, records long, error string"
    return materialize(
        _map_partitions(files.select("path"), rewrite, schema), "archives"
    )


def normalise_file(source: str, target: str, level: int = 4) -> dict:
    """Normalise one file as in :func:`normalise_archives`. Both paths must include a URI scheme."""
    stem = re.sub(r"(\.warc|\.txt)?\.gz\Z", "", posixpath.basename(source))
    archive = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    rewrite = partial(_rewrite, source, f"{target}/{archive}", level)
    try:
        num_records, error = rewrite(), None
    except _CorruptArchiveError as exc:
        # The corrupt record may have been partially written, so retry and stop before it.
        num_records, error = rewrite(exc.records), str(exc)
    return {
        "source": source,
        "archive": archive,
        "records": num_records,
        "error": error,
    }


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes of a normalised directory, expanding ``archive`` to a full path.

    Each row has a gzip member's ``offset`` and ``length``, and its record's ``record_id,
    record_type, target_uri, date, stated_digest, refers_to_record, page_id``, or null if missing.
    """
    reader = spark.read.schema(_INDEX_SCHEMA).option("pathGlobFilter", "*.idx")
    index = reader.json([archive_dir] if exists(spark, archive_dir) else [])
    return index.withColumns(
        {
            "archive": concat(lit(f"{qualify_path(spark, archive_dir)}/"), "archive"),
            "page_id": col("page_id").try_cast("long"),
        }
    )


def read_records(index: DataFrame) -> DataFrame:
    """Add the ``payload`` to rows from :func:`read_index`, reading only their gzip members.

    For HTTP records the payload is the body after the HTTP headers. For all other records it is
    the entire content block.
    """
    index = index.drop("payload")
    return _map_partitions(
        index, _read_payloads, f"{index.schema.toDDL()}, payload binary"
    )


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, intact`` per record.

    Size and SHA-1 are computed from the payload as read. A revisit inherits them from its original
    response, whose page id is in ``refers_to``. ``intact`` is true if the computed digest matches
    the one in the record header.
    """
    records = materialize(
        read_records(read_index(spark, archive_dir)).select(
            *_INDEXED_FIELDS,
            struct(
                octet_length("payload").cast("long").alias("size"),
                sha1("payload").alias("digest"),
            ).alias("own"),
        ),
        "records",
    )
    responses = records.groupBy(col("record_id").alias("wanted")).agg(
        F.max("page_id").alias("refers_to"), F.max("own").alias("original")
    )
    keyed_records = records.withColumn(
        "wanted", coalesce("refers_to_record", "record_id")
    )
    is_revisit = col("record_type") == "revisit"
    payload_stats = when(is_revisit, col("original")).otherwise(col("own"))
    digest = concat(lit("sha1:"), payload_stats["digest"])
    return lookup_join(keyed_records, responses, "wanted", "left").select(
        "page_id",
        payload_stats["size"].alias("payload_bytes"),
        payload_stats["digest"].alias("payload_digest"),
        "record_type",
        when(is_revisit, col("refers_to")).alias("refers_to"),
        digest.eqNullSafe(col("stated_digest")).alias("intact"),
    )


def _format_record(captured_at: datetime) -> Column:
    """Format a row as WARC record text, omitting the final line separator."""

    def format_field(name: str, *values: Column | str) -> Column:
        parts = [
            lit(part) if isinstance(part, str) else part.cast("string")
            for part in values
        ]
        return concat(lit(f"{name}: "), *parts)

    def join_lines(*parts: Column) -> Column:
        return concat_ws("\r\n", *parts)

    is_revisit = coalesce(col("original.id") != col("id"), lit(False))
    block = join_lines(
        lit("HTTP/1.1 200 OK"),
        format_field("Content-Type", "text/html; charset=utf-8"),
        format_field("Content-Length", col("size")),
        lit(""),
        when(is_revisit, "").otherwise(col("payload")),
    )
    revisit_fields = join_lines(
        format_field("WARC-Profile", _REVISIT_PROFILE),
        format_field("WARC-Refers-To", "<urn:uuid:", col("original.id"), ">"),
        format_field("WARC-Refers-To-Target-URI", col("original.uri")),
    )
    return join_lines(
        lit("WARC/1.1"),
        format_field("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", "<urn:uuid:", col("id"), ">"),
        format_field(
            "WARC-Date", captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        format_field("WARC-Target-URI", col("uri")),
        format_field("WARC-Payload-Digest", "sha1:", sha1("payload")),
        when(is_revisit, revisit_fields),
        format_field("Page-ID", col("page_id")),
        format_field("Content-Type", "application/http; msgtype=response"),
        format_field("Content-Length", octet_length(block)),
        lit(""),
        block,
        lit(""),
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, emitting the results in batches of a few MB."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_bytes += 1000 + len(row.get("payload", b""))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _normalise_files(target: str, level: int, files: Iterable[dict]) -> Iterator[dict]:
    return (normalise_file(file["path"], target, level) for file in files)


def _rewrite(source: str, archive: str, level: int, records: int | None = None) -> int:
    """Copy up to ``records`` records (default: all) to an indexed archive and return the count."""
    (source_fs, source_path), (target_fs, target_path) = resolve_filesystem(
        source
    ), resolve_filesystem(archive)
    filename = posixpath.basename(target_path)
    num_written = 0
    # The archive is committed before its index, so an index never points to a missing file.
    with (
        source_fs.open_input_stream(source_path, compression=None) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as decompressed,
        whole_file(target_fs, f"{target_path}.idx") as index_file,
        whole_file(target_fs, target_path) as warc_file,
    ):
        try:
            for fields, chunks in islice(_iter_records(decompressed), records):
                offset, compressor = warc_file.tell(), zlib.compressobj(
                    level, wbits=_GZIP_WBITS
                )
                warc_file.writelines(map(compressor.compress, chunks))
                warc_file.write(compressor.flush())
                entry = {
                    "archive": filename,
                    "offset": offset,
                    "length": warc_file.tell() - offset,
                }
                entry |= {
                    column: fields.get(field)
                    for column, field in _INDEXED_FIELDS.items()
                }
                index_file.write(f"{json.dumps(entry)}\n".encode())
                num_written += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            raise _CorruptArchiveError(str(exc), num_written) from exc
    return num_written


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields and byte chunks. Consume the chunks before advancing."""
    while line := stream.readline(_READ_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record cannot start with {line[:40]!r}")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline(_READ_BYTES))
        if not lines[-1]:
            raise EOFError("The file ends within a header")
        fields = _parse_header_fields(header := b"".join(lines))
        if not fields.get("content-length", "").isdigit():
            raise ValueError("A record has no valid Content-Length")
        yield fields, _pieces(header, stream, int(fields["content-length"]))


def _pieces(header: bytes, stream: BinaryIO, remaining_bytes: int) -> Iterator[bytes]:
    """Yield a record's bytes in chunks. Content-Length alone determines where the block ends."""
    yield header
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _READ_BYTES))):
            raise EOFError("The file ends within a record")
        remaining_bytes -= len(chunk)
        yield chunk
    yield b"\r\n\r\n"


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.strip().lower(): value.strip(" \t\r") for name, _, value in pairs}


def _split_header(message: bytes) -> tuple[bytes, bytes]:
    header, *rest = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    return header, b"".join(rest)


def _read_payloads(entries: Iterable[dict]) -> Iterator[dict]:
    for archive, archive_entries in groupby(entries, lambda entry: entry["archive"]):
        fs, path = resolve_filesystem(archive)
        with fs.open_input_file(path) as file:
            for entry in archive_entries:
                member = file.read_at(entry["length"], entry["offset"])
                header, body = _split_header(zlib.decompress(member, _GZIP_WBITS))
                fields = _parse_header_fields(header)
                payload = body[: int(fields["content-length"])]
                if fields.get("content-type", "").startswith("application/http"):
                    payload = _split_header(payload)[1]
                yield entry | {"payload": payload}
