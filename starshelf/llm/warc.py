"""Convert web pages to WARC 1.1 records, and read and write WARC files.

A record's raw bytes are split across three columns: ``header`` (the WARC fields and the terminating blank line),
``http_head`` (the HTTP status line and headers, if any) and ``payload``.
"""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf import files
from starshelf.llm import shard_files
from starshelf.llm.frames import null_to_empty, stored
from starshelf.operators.lookups import join_lookup
from starshelf.operators.partitioning import task_count

RECORD_PARTS = ("header", "http_head", "payload")
RECORDS_SCHEMA = "header binary, http_head binary, payload binary"
LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URI = "about:blank"
GZIP_WBITS = 31
READ_BATCH_BYTES = 4 << 20
MANIFEST_NAME = "manifest"


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a sequence of WARC records."""


def sha256_digest(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def base32_sha1(payload: Column) -> Column:
    """Return the base32 SHA-1 digest conventionally used in WARC files. Ten hex digits map to eight base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(hex_digest, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            )
        )

    # Wrapping the digest in an array binds it to a lambda variable, so it is computed only once.
    base32hex = F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]
    return F.translate(
        base32hex,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def extract_header_field(name: str) -> Column:
    """Return the value of the named field in the ``header`` column, or null if it is missing or empty."""
    pattern = rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.col("header").cast("string"), pattern, 1), F.lit("")
    )


def encode_page_payloads(pages: DataFrame) -> DataFrame:
    """Encode each page's ``html`` as a UTF-8 ``payload``. Null ``html`` becomes an empty payload."""
    return pages.select(null_to_empty("html").cast("binary").alias("payload"))


def _format_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(LINE_END, F.lit(first_line), *lines, F.lit(LINE_END)).cast(
        "binary"
    )


def _make_record_id(capture: Column) -> Column:
    hex_digest = F.md5(F.concat_ws(":", capture.page_id, capture.row, F.hex("digest")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _select_capture_metadata(pages: DataFrame) -> DataFrame:
    """Return page metadata without the payloads. The ``capture`` struct sorts by page id, nulls last."""
    payload = null_to_empty("html").cast("binary")
    url = null_to_empty("url")
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    capture = F.struct(
        F.isnull("page_id").alias("unnumbered"),
        F.col("page_id").cast("bigint").alias("page_id"),
        F.coalesce(F.nullif(url, F.lit("")), F.lit(UNKNOWN_URI)).alias("url"),
        F.monotonically_increasing_id().alias("row"),
    )
    digests = sha256_digest(payload).alias("digest"), base32_sha1(payload).alias("sha1")
    return stored(
        pages.select(
            capture.alias("capture"), F.octet_length(payload).alias("size"), *digests
        )
    )


def build_page_headers(
    pages: DataFrame, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE
) -> DataFrame:
    """Build the ``header`` and ``http_head`` of one record per page, with the ``digest`` of its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` becomes a response record, and the rest become revisit records with no payload and a null
    digest. Null ids sort last, and only one of a set of duplicate rows becomes the response. Whitespace
    in ``url`` is percent-encoded, and a missing URL becomes ``about:blank``.
    """
    captures = _select_capture_metadata(pages)
    groups = captures.groupBy("digest").agg(
        F.min("capture").alias("first"), F.count("*").alias("n")
    )
    duplicate_groups = stored(groups.filter("n > 1"))
    capture = F.col("capture")
    original = F.col("first")
    is_revisit = F.coalesce(
        (capture.row != original.row) & (F.col("size") >= min_revisit_bytes),
        F.lit(False),
    )
    http_head = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _make_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": capture.url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _make_record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original.url),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_head)
        + F.when(is_revisit, 0).otherwise(F.col("size").cast("bigint")),
    }
    return join_lookup(captures, duplicate_groups, "digest", "left").select(
        _format_header_block("WARC/1.1", fields).alias("header"),
        http_head.alias("http_head"),
        F.when(~is_revisit, F.col("digest")).alias("digest"),
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each page
    record. Sizes and digests are computed from the payloads; a revisit inherits those of its response.
    """
    page_info = F.struct(
        extract_header_field("Page-ID").cast("bigint").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    aliases = {
        "WARC-Type": "record_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "target",
    }
    fields = [
        extract_header_field(field).alias(name) for field, name in aliases.items()
    ]
    metadata = stored(records.select(page_info.alias("own"), *fields))
    responses, revisits = (
        metadata.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    targets = responses.select(
        F.col("record_id").alias("target"), F.col("own").alias("full")
    )
    resolved = responses.withColumn("full", F.col("own")).unionByName(
        join_lookup(revisits, targets, "target", "left")
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("full.page_id")).alias(
        "refers_to"
    )
    return resolved.select(
        "own.page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        refers_to,
    )


def write_warc(records: DataFrame, folder: str, compression_level: int = 1) -> None:
    """Write each partition as a ``.warc.gz`` file with one gzip member per record, plus a manifest of the files."""
    destination = files.create_directory(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = shard_files.make_attempt_filename(".warc.gz")
        n_records = 0
        with shard_files.create(destination, name) as stream:
            for batch in batches:
                for record in batch["record"]:
                    stream.write(
                        zlib.compress(record.as_buffer(), compression_level, GZIP_WBITS)
                    )
                n_records += len(batch)
        if n_records:
            yield pa.record_batch({"file": [name], "n_records": [n_records]})

    serialized = records.select(
        F.concat(*RECORD_PARTS, F.lit(RECORD_END)).alias("record")
    )
    serialized.mapInArrow(
        write_partition, "file string, n_records bigint"
    ).write.parquet(f"{folder}/{MANIFEST_NAME}")


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield the parts of each record. Only Content-Length delimits a block, so payloads may contain any bytes."""
    while version := stream.readline(len("WARC/1.1\r\n")):
        lines = [version]
        while version.startswith(b"WARC/") and lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (
            length_match := re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", header)
        ):
            raise CorruptArchiveError("expected a WARC header with a Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise CorruptArchiveError(
                "a record does not end where its Content-Length says"
            )
        is_http = re.search(rb"(?i)\ncontent-type:[ \t]*application/http", header)
        payload_start = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
        yield header, block[:payload_start], block[payload_start:]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream records from the files in the :func:`write_warc` manifest, or from all WARC files if there is none."""
    source = files.get_qualified_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST_NAME}"):
        filenames = spark.read.parquet(f"{folder}/{MANIFEST_NAME}").select("file")
    else:
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.{warc,warc.gz}")
            .load(folder)
        )
        filenames = listing.select(F.substring_index("path", "/", -1).alias("file"))

    def to_record_batch(records: list[tuple[bytes, ...]]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(part, pa.binary()) for part in zip(*records)], RECORD_PARTS
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with io.BufferedReader(
                shard_files.open_stream(source, name), shard_files.BUFFER_BYTES
            ) as stream:
                for record in parse_records(stream):
                    buffer.append(record)
                    buffered_bytes += sum(map(len, record))
                    if buffered_bytes >= READ_BATCH_BYTES:
                        yield to_record_batch(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return filenames.repartition(task_count(spark)).mapInArrow(
        read_files, RECORDS_SCHEMA
    )
