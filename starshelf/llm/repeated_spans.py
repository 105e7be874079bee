"""Exact substring deduplication with suffix arrays (Lee et al., 2022): remove every long substring that repeats.

Candidate passages are partitioned into shards, co-locating duplicates where possible. Each shard's
suffix array and LCP array identify the windows repeated within the shard and reduce it to its distinct
windows. Windows that may also occur in other shards are shuffled as sorted runs of 128-bit
fingerprints to tasks that merge the runs from all shards by binary search. This limits skew: a string
that makes up a third of the corpus costs only one entry per shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm import exchange
from starshelf.llm.anchors import BATCH_BYTES, find_candidate_passages
from starshelf.llm.arrays import (
    mark_run_starts,
    flatten_strings,
    mask_to_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_batches,
)
from starshelf.llm.frames import select_keyed_texts, ensure_parallelism, stored, total
from starshelf.llm.suffix_array import build_lcp_array, build_suffix_array
from starshelf.operators.partitioning import task_count

MIN_REPEAT_BYTES = 400
SHARD_BYTES = 1 << 19
# A distinct window and its only location in the shard. The passage is ALREADY_MATCHED if the window is known to repeat.
WINDOW_DTYPE = np.dtype([("fingerprint", "S16"), ("passage", "<i8"), ("offset", "<i4")])
ALREADY_MATCHED = -1
MATCHES_SCHEMA = "passage bigint, first int, last int"


def _build_match_batch(
    passage_ids: np.ndarray, first_offsets: np.ndarray, last_offsets: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of repeated window ranges, with offsets relative to their passages."""
    offset_columns = {
        "first": first_offsets.astype(np.int32),
        "last": last_offsets.astype(np.int32),
    }
    return pa.record_batch({"passage": passage_ids.copy(), **offset_columns})


class Shard:
    """A batch of passages indexed by a suffix array. Identical passages are indexed only once."""

    def __init__(self, passages: pa.RecordBatch, length: int):
        self._passages, self._length = passages, length
        encoded_bodies = passages["body"].dictionary_encode()
        self._body_of = encoded_bodies.indices.to_numpy()
        self._data, self._offsets = flatten_strings(encoded_bodies.dictionary)
        self._body_at = offsets_to_parent_indices(self._offsets)
        self._order = build_suffix_array(self._data)
        # Suffixes that begin with the same window get the same group id.
        self._kinds = np.empty(len(self._data), np.int64)
        self._kinds[self._order] = np.cumsum(
            build_lcp_array(self._data, self._order) < length
        )
        in_bounds = (
            np.arange(len(self._data)) + length <= self._offsets[1:][self._body_at]
        )
        occurrence_counts = np.bincount(
            self._kinds, np.bincount(self._body_of)[self._body_at] * in_bounds
        )
        self._repeated = in_bounds & (occurrence_counts[self._kinds] > 1)

    def hits(self) -> pa.RecordBatch:
        starts, ends = mask_to_spans(self._repeated, self._offsets)
        span_offsets = np.searchsorted(starts, self._offsets)
        span_counts = np.diff(span_offsets)[self._body_of]
        span_indices = concat_ranges(span_offsets[self._body_of], span_counts)
        body_starts = np.repeat(self._offsets[self._body_of], span_counts)
        return _build_match_batch(
            np.repeat(self._passages["passage"], span_counts),
            starts[span_indices] - body_starts,
            ends[span_indices] - 1 - body_starts,
        )

    def _maybe_elsewhere(self) -> np.ndarray:
        """Return a mask of the windows whose anchor has more occurrences than this shard accounts for."""
        run_lists = self._passages["runs"]
        rows = offsets_to_parent_indices(
            lengths_to_offsets(run_lists.value_lengths().to_numpy())
        )
        run_starts, run_lengths, anchors, weights, global_counts = (
            field.to_numpy() for field in run_lists.flatten().flatten()
        )
        anchor_indices = np.unique(anchors, return_inverse=True)[1]
        is_cross_shard = (
            np.bincount(anchor_indices, weights)[anchor_indices] != global_counts
        )
        starts = (self._offsets[self._body_of] - self._passages["start"].to_numpy())[
            rows
        ] + run_starts
        size = len(self._data) + 1
        deltas = np.bincount(starts[is_cross_shard], minlength=size) - np.bincount(
            (starts + run_lengths)[is_cross_shard], minlength=size
        )
        return np.cumsum(deltas)[:-1] > 0

    def open_windows(self) -> np.ndarray:
        """Return the distinct windows that may also occur in other shards, sorted by fingerprint."""
        starts = self._order[self._maybe_elsewhere()[self._order]]
        starts = starts[mark_run_starts(self._kinds[starts])]
        text = self._data.tobytes()
        body_indices = self._body_at[starts]
        passage_by_body = np.empty(len(self._offsets) - 1, np.int64)
        passage_by_body[self._body_of] = self._passages["passage"]
        windows = np.empty(len(starts), WINDOW_DTYPE)
        windows["fingerprint"] = [
            xxhash.xxh3_128_digest(text[start : start + self._length])
            for start in starts.tolist()
        ]
        windows["passage"] = np.where(
            self._repeated[starts], ALREADY_MATCHED, passage_by_body[body_indices]
        )
        windows["offset"] = np.where(
            self._repeated[starts], 0, starts - self._offsets[body_indices]
        )
        return windows.take(np.argsort(windows["fingerprint"]))


def _merge_sorted_runs(
    larger: np.ndarray, smaller: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs by binary search. Also return the locations of newly matched windows present in both."""
    positions = np.searchsorted(larger["fingerprint"], smaller["fingerprint"])
    is_match = (
        larger["fingerprint"].take(positions, mode="clip") == smaller["fingerprint"]
    )
    matches = np.concatenate(
        (larger.take(positions[is_match]), smaller.compress(is_match))
    )
    larger["passage"][positions[is_match]] = ALREADY_MATCHED
    order = np.insert(
        np.arange(len(larger)),
        positions[~is_match],
        len(larger) + np.flatnonzero(~is_match),
    )
    return np.concatenate((larger, smaller)).take(order), matches.compress(
        matches["passage"] != ALREADY_MATCHED
    )


def _merge_shards(runs: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Merge similarly sized runs as they arrive, so that at most a few copies of each window are held in memory."""
    stack: list[np.ndarray] = []

    def collapse_stack(force: bool) -> Iterator[np.ndarray]:
        while len(stack) > 1 and (force or len(stack[-2]) <= 2 * len(stack[-1])):
            merged, matches = _merge_sorted_runs(
                *sorted((stack.pop(), stack.pop()), key=len, reverse=True)
            )
            stack.append(merged)
            yield matches

    def iter_matches() -> Iterator[np.ndarray]:
        for run in runs:
            stack.append(run)
            yield from collapse_stack(force=False)
        yield from collapse_stack(force=True)

    return (
        _build_match_batch(matches["passage"], matches["offset"], matches["offset"])
        for matches in exchange.coalesce_chunks(iter_matches())
    )


def _find_repeated_windows(
    passages: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    n_buckets = exchange.choose_bucket_count(
        passages, total(passages, F.octet_length("body")) // 2
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, shard_bytes, "body"):
            shard = Shard(batch, length)
            windows = shard.open_windows()
            packed_buckets = exchange.pack_buckets(
                windows, windows["fingerprint"].copy().view("<u8")[1::2] % n_buckets
            )
            yield from pa.concat_tables(
                map(pa.table, (shard.hits(), packed_buckets)), promote_options="default"
            ).to_batches()

    sort_keys = ["home", F.xxhash64("body"), "passage"]
    partitioned = passages.drop("row_key").repartitionByRange(
        task_count(passages.sparkSession), *sort_keys
    )
    results = stored(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            search_shards, f"{MATCHES_SCHEMA}, {exchange.PACKED_BUCKET_SCHEMA}"
        )
    )
    window_buckets = results.filter("bucket IS NOT NULL").select("bucket", "entries")
    cross_shard_matches = exchange.reduce_buckets(
        window_buckets, n_buckets, WINDOW_DTYPE, _merge_shards, MATCHES_SCHEMA
    )
    return (
        results.filter("bucket IS NULL")
        .select("passage", "first", "last")
        .union(cross_shard_matches)
    )


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The array must be sorted, with non-decreasing ends."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1).end < span.start)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (F.get(spans, i + 1).start > span.end),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(text: bytes, spans: list[dict] | None) -> tuple[list[dict], bytes]:
    """Merge sorted spans that overlap or are adjacent, and remove them from the text."""
    merged_spans, kept_parts, cursor = [], [], 0
    for span in spans or ():
        if not merged_spans or span["start"] > cursor:
            merged_spans.append(span)
            kept_parts.append(text[cursor : span["start"]])
        cursor = merged_spans[-1]["end"] = max(cursor, span["end"])
    return merged_spans, b"".join((*kept_parts, text[cursor:]))


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        texts = batch["text"].to_pylist()
        spans, cleaned_texts = zip(
            *map(_remove_spans, texts, batch["spans"].to_pylist())
        )
        result_columns = {
            "spans": pa.array(spans, batch["spans"].type),
            "kept": pa.array(cleaned_texts, pa.binary()),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": list(map(len, texts)),
                **result_columns,
            }
        )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove all occurrences of every substring of at least ``min_bytes`` that appears more than once; no copy is kept.

    Returns, per row, ``doc_id``, ``n_bytes``, the removed ``spans`` (``start`` and exclusive ``end`` offsets
    in the UTF-8 text), and the ``kept`` bytes, which may split a multi-byte character. Occurrences may
    overlap or fall within one document, but never cross document boundaries. A null text is treated as
    empty. Duplicate rows count as repeats of each other, and rows with a null id are processed like any
    other. ``shard_bytes`` does not affect the result.
    """
    if not 0 < min_bytes <= SHARD_BYTES or shard_bytes > 2 * SHARD_BYTES:
        raise ValueError(
            f"min_bytes must lie between 1 and {SHARD_BYTES}, and a shard be at most twice as large"
        )
    passages = find_candidate_passages(
        select_keyed_texts(ensure_parallelism(docs)), min_bytes
    )
    match_span = F.struct(
        F.col("first").alias("start"), (F.col("last") + min_bytes).alias("end")
    )
    matches = _find_repeated_windows(passages, min_bytes, shard_bytes)
    spans_by_passage = matches.groupBy("passage").agg(
        F.sort_array(F.collect_list(match_span)).alias("spans")
    )
    passage_spans = spans_by_passage.select(
        "passage", F.explode(_merge_adjacent_spans(F.col("spans"))).alias("span")
    ).join(passages, "passage")
    doc_span = F.expr(
        "named_struct('start', start + span.start, 'end', start + span.end)"
    )
    spans_by_doc = stored(
        passage_spans.groupBy("row_key").agg(
            F.sort_array(F.collect_set(doc_span)).alias("spans")
        )
    )
    docs_with_spans = select_keyed_texts(docs).join(
        spans_by_doc.hint("merge"), "row_key", "left"
    )
    return docs_with_spans.select(
        "row_key.doc_id", F.col("text").cast("binary"), "spans"
    ).mapInArrow(
        _remove_spans_from_batches,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary",
    )
