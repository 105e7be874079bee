"""Shuffle billions of small fixed-size entries as packed binary payloads to avoid Spark's per-row overhead."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starshelf.llm.arrays import mark_run_starts

PACKED_BUCKET_SCHEMA = "bucket int, entries binary"
ENTRIES_PER_BUCKET = 1_500_000
BUCKETS_PER_CORE = 8
# Smaller buckets do not justify the overhead of a task.
MIN_ENTRIES_PER_BUCKET = 100_000


def choose_bucket_count(df: DataFrame, n_entries: int) -> int:
    """Choose a bucket count that fits each bucket in task memory and, given enough entries, uses all cores."""
    target_parallelism = (
        BUCKETS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return max(
        math.ceil(n_entries / ENTRIES_PER_BUCKET),
        min(target_parallelism, n_entries // MIN_ENTRIES_PER_BUCKET),
        1,
    )


def pack_buckets(entries: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize entries into one payload per bucket, preserving order. The columnar layout compresses well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(buckets[order]))
    parts = np.split(entries.take(order), starts)[1:]
    payloads = [
        b"".join(part[field].tobytes() for field in entries.dtype.names)
        for part in parts
    ]
    bucket_ids = buckets[order[starts]].astype(np.int32)
    return pa.record_batch(
        {"bucket": bucket_ids, "entries": pa.array(payloads, pa.binary())}
    )


def _unpack_entries(payload: pa.Buffer, dtype: np.dtype) -> np.ndarray:
    entries = np.empty(len(payload) // dtype.itemsize, dtype)
    for field, (field_dtype, offset) in dtype.fields.items():
        entries[field] = np.frombuffer(
            payload, field_dtype, len(entries), offset * len(entries)
        )
    return entries


def reduce_buckets(
    packed_df: DataFrame,
    n_buckets: int,
    dtype: np.dtype,
    reduce_fn: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle each bucket to its own partition and stream its entries to ``reduce_fn``, one array per payload."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from reduce_fn(
            _unpack_entries(payload.as_buffer(), dtype)
            for batch in batches
            for payload in batch["entries"]
        )

    return packed_df.repartitionById(n_buckets, "bucket").mapInArrow(
        reduce_partition, schema
    )


def coalesce_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into roughly bucket-sized chunks. Reducing chunk by chunk bounds memory use for hot keys."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part)
        if size > ENTRIES_PER_BUCKET:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)
