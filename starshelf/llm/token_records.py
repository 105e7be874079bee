"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

Record layout (little-endian)::

    u64 body length | u32 masked CRC-32 of those 8 bytes | body | u32 masked CRC-32 of the body
    body = i64 doc_id | u8 doc_id present flag | u8 bytes per id (2 or 4) | ids

A dataset is a directory with the record files in ``records`` and two Parquet tables: ``index`` holds
the location of every record, and ``shards``, written last, is the manifest of committed files.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starshelf import files
from starshelf.llm import shard_files, tokens
from starshelf.llm.arrays import ROW_OVERHEAD_BYTES, lengths_to_offsets, split_batches
from starshelf.llm.frames import frugally, select_id_and_text
from starshelf.operators.partitioning import task_count
from starshelf.operators.ranking import add_running_totals

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
BODY_HEADER_FORMAT = "<q?B"
# The CRC mask used by LevelDB and TFRecord. It keeps checksums reliable on data with embedded checksums.
MASK_DELTA = 0xA282EAD8
READ_BATCH_BYTES = 4 << 20
MAX_OPEN_FILES = 64

INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, size bigint, n_tokens bigint"


class CorruptRecordError(ValueError):
    """Raised when a record file is truncated or fails checksum verification."""


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def frame_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 1 << 16 else 4
    body = (
        struct.pack(BODY_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )
    length = len(body).to_bytes(LENGTH_BYTES, "little")
    return b"".join((length, masked_checksum(length), body, masked_checksum(body)))


def _read_and_verify(stream: pa.NativeFile, size: int) -> bytes:
    data = stream.read(size + CHECKSUM_BYTES)
    if masked_checksum(data[:size]) != data[size:]:
        raise CorruptRecordError("a token record is cut off or damaged")
    return data[:size]


def read_record(stream: pa.NativeFile) -> tuple[int | None, bytes]:
    """Read the next record and return its document id and its token ids as little-endian uint32 bytes."""
    body = _read_and_verify(
        stream, int.from_bytes(_read_and_verify(stream, LENGTH_BYTES), "little")
    )
    doc_id, has_id, width = struct.unpack_from(BODY_HEADER_FORMAT, body)
    ids = np.frombuffer(body, f"<u{width}", offset=struct.calcsize(BODY_HEADER_FORMAT))
    return doc_id if has_id else None, ids.astype("<u4").tobytes()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += ROW_OVERHEAD_BYTES + len(row["ids"])
        if buffered_bytes >= READ_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


@dataclass(frozen=True)
class TokenRecords:
    """A stored token record dataset. Its read methods return ``ids`` as little-endian uint32 bytes."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def shards(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/shards")

    def read(self) -> DataFrame:
        """Scan and verify all shards. Returns ``doc_id``, ``start`` (the global token offset) and ``ids``."""
        records_dir = files.get_qualified_path(self.spark, f"{self.folder}/records")
        schema = pa.schema(
            {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
        )

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                start = shard["start"]
                with shard_files.open_stream(records_dir, shard["file"]) as stream:
                    for _ in range(shard["n_records"]):
                        doc_id, ids = read_record(stream)
                        yield {"doc_id": doc_id, "start": start, "ids": ids}
                        start += len(ids) // 4

        shards = self.shards().repartition(task_count(self.spark))
        return shards.mapInArrow(
            lambda rows: _to_record_batches(scan_shards(rows), schema),
            from_arrow_schema(schema),
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read every record once, in an order determined by ``seed``. Returns ``doc_id``, ``turn`` and ``ids``.

        Only the index is shuffled. Each partition holds a random subset of the records, sorted by the
        shuffle key ``turn``.
        """
        records_dir = files.get_qualified_path(self.spark, f"{self.folder}/records")
        schema = pa.schema(
            {"doc_id": pa.int64(), "turn": pa.int64(), "ids": pa.binary()}
        )

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            open_cached = lru_cache(MAX_OPEN_FILES)(shard_files.open_seekable)
            for entry in (row for batch in batches for row in batch.to_pylist()):
                record_bytes = open_cached(records_dir, entry["file"]).read_at(
                    entry["size"], entry["offset"]
                )
                doc_id, ids = read_record(pa.BufferReader(record_bytes))
                yield {"doc_id": doc_id, "turn": entry["turn"], "ids": ids}

        keyed_index = self.index().withColumn(
            "turn", F.xxhash64(F.lit(seed), "file", "offset")
        )
        shuffled = keyed_index.repartition(
            task_count(self.spark), "turn"
        ).sortWithinPartitions("turn")
        return shuffled.mapInArrow(
            lambda rows: _to_record_batches(fetch(rows), schema),
            from_arrow_schema(schema),
        )


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = tokens.END_ID
) -> TokenRecords:
    """Tokenize each text, append ``end_id``, and write one record per row to a new directory, sorted by ``doc_id``.

    A null or empty text produces only the end id. Null ids sort first, rows with the same id are
    ordered by text hash, and duplicate rows are all written.
    """
    spark = docs.sparkSession
    records_dir = files.create_directory(spark, f"{folder}/records")
    get_encoder = tokens.broadcast_encoder(spark, tokenizer_path, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = shard_files.make_attempt_filename(".rec")
        bytes_written = 0
        with shard_files.create(records_dir, name) as stream:
            for batch in split_batches(batches, tokens.BATCH_BYTES):
                ids, offsets = get_encoder().encode(batch["text"])
                records = list(
                    map(
                        frame_record,
                        batch["doc_id"].to_pylist(),
                        np.split(ids, offsets[1:-1]),
                    )
                )
                stream.writelines(records)
                boundaries = bytes_written + lengths_to_offsets(
                    np.fromiter(map(len, records), np.int64)
                )
                bytes_written = boundaries[-1]
                location = {
                    "file": pa.repeat(name, len(batch)),
                    "offset": boundaries[:-1],
                    "size": np.diff(boundaries),
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **location,
                        "n_tokens": np.diff(offsets),
                    }
                )

    # Include the text hash and source partition id so that a heavily skewed doc_id can spread across shards.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_docs = select_id_and_text(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with frugally(spark):
        sorted_docs.select("doc_id", "text").mapInArrow(
            write_shard, INDEX_SCHEMA
        ).write.parquet(f"{folder}/index")

    dataset = TokenRecords(spark, folder)
    sizes = (
        dataset.index()
        .groupBy("file")
        .agg(F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens"))
    )
    start = (F.col("n_tokens_so_far") - F.col("n_tokens")).alias("start")
    add_running_totals(sizes, ["file"], ["n_tokens"]).select(
        *sizes.columns, start
    ).write.parquet(f"{folder}/shards")
    return dataset
