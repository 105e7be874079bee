"""Find candidate passages for substring deduplication, with partition keys that co-locate their duplicates.

A window is the fixed-length substring at a position. Its anchor (minimizer) is the smallest hash of
its n-grams, so identical windows have the same anchor, and adjacent windows usually do too.
A window whose anchor occurs only once in the corpus cannot be a duplicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm.arrays import (
    mark_run_starts,
    distinct,
    sliding_uint64,
    flatten_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_batches,
)
from starshelf.llm.frames import ROW_KEY_FIELD, stored, join_texts
from starshelf.operators.lookups import join_lookup

BATCH_BYTES = 2 << 20
# Windows hashed per chunk, sized to fit the CPU cache. A passage contains at most twice this many windows.
WINDOWS_PER_CHUNK = 1 << 16
# Content-defined chunking: about one in this many anchors starts a passage, so long duplicates split identically.
ANCHORS_PER_PASSAGE = 48

# A run is a sequence of consecutive windows with the same anchor. Its weight is 2 if the anchor repeats within it.
RUNS_SCHEMA = f"{ROW_KEY_FIELD}, first bigint, n_windows int, anchor bigint, weight int"
PASSAGES_SCHEMA = f"""{ROW_KEY_FIELD}, start bigint, home bigint, body binary,
    runs array<struct<first: bigint, n_windows: int, anchor: bigint, weight: int, uses: bigint>>"""


def _hash_byte_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram at each position. ``ngram_size`` must be a power of two."""
    hashes, span = (
        (sliding_uint64(data)[:-8], 8)
        if ngram_size >= 8
        else (data.astype(np.uint64) + 1, 1)
    )
    hashes = mix64(hashes)
    while span < ngram_size:
        multiplier = mix64(np.array([span], np.uint64)) | 1
        hashes = hashes[:-span] * multiplier + hashes[span:]
        span = 2 * span
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _iter_anchor_changes(
    data: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, the positions where the anchor changes, the new anchors, and the positions where it repeats.
    An anchor repeats when it is the hash of a window's first n-gram and is also the next window's anchor.
    """
    ngram_size = 1 << max((window_size // 3).bit_length() - 1, 0)
    for base in range(0, len(data) - window_size + 1, WINDOWS_PER_CHUNK):
        # Consecutive chunks overlap by one window.
        hashes = _hash_byte_ngrams(
            data[base : base + WINDOWS_PER_CHUNK + window_size], ngram_size
        )
        anchors = _sliding_minimum(hashes, window_size - ngram_size + 1)
        changes = np.flatnonzero(mark_run_starts(anchors))[1 if base else 0 :]
        yield base + changes, anchors[changes], base + np.flatnonzero(
            hashes[: len(anchors) - 1] == anchors[1:]
        )


def _compute_anchor_runs(
    batch: pa.RecordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Compute the anchor runs of each text. The result does not depend on the text's position in the batch."""
    data, offsets = flatten_strings(batch["text"])
    n_windows = np.maximum(np.diff(offsets) - window_size + 1, 0)
    if not n_windows.any():
        return
    changes, anchors, repeats = map(
        np.concatenate, zip(*_iter_anchor_changes(data, window_size))
    )
    n_chunks = -(-n_windows // WINDOWS_PER_CHUNK)
    window_ends = offsets[:-1] + n_windows
    chunk_starts = (
        np.repeat(offsets[:-1], n_chunks)
        + concat_ranges(np.zeros_like(n_chunks), n_chunks) * WINDOWS_PER_CHUNK
    )
    boundaries = distinct(np.concatenate((changes, chunk_starts, window_ends)))
    run_starts = boundaries[:-1]
    run_ends = boundaries[1:]
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    has_repeat = np.searchsorted(repeats, run_ends - 1) > np.searchsorted(
        repeats, run_starts
    )
    runs = {
        "row_key": batch["row_key"].take(rows),
        "first": run_starts - offsets[rows],
        "n_windows": (run_ends - run_starts).astype(np.int32),
        "anchor": anchors[np.searchsorted(changes, run_starts, "right") - 1],
        "weight": 1 + has_repeat.astype(np.int32),
    }
    yield pa.record_batch(runs).filter(run_starts < window_ends[rows])


def _passages(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    data, offsets = flatten_strings(batch["text"])
    runs = batch["runs"].flatten()
    rows = offsets_to_parent_indices(
        lengths_to_offsets(batch["runs"].value_lengths().to_numpy())
    )
    run_starts, n_windows, anchors = (
        runs.field(name).to_numpy() for name in ("first", "n_windows", "anchor")
    )
    is_passage_start = (
        mark_run_starts(rows)
        | mark_run_starts(run_starts // WINDOWS_PER_CHUNK)
        | (anchors % ANCHORS_PER_PASSAGE == 0)
    )
    is_passage_start[1:] |= run_starts[1:] != (run_starts + n_windows)[:-1]
    boundaries = np.append(np.flatnonzero(is_passage_start), len(rows)).astype(np.int32)
    first_runs = boundaries[:-1]
    last_runs = boundaries[1:] - 1
    starts = (offsets[rows] + run_starts)[first_runs]
    ends = (offsets[rows] + run_starts + n_windows)[last_runs] + window_size - 1
    passages = {
        "row_key": batch["row_key"].take(rows[first_runs]),
        "start": run_starts[first_runs],
        "home": np.minimum.reduceat(anchors, first_runs),
        "body": pa.array(
            [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
        ),
        "runs": pa.ListArray.from_arrays(boundaries, runs),
    }
    return pa.record_batch(passages)


def find_candidate_passages(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Materialize passages that cover every window with a repeated anchor, each with a unique ``passage`` id.

    Each row has its ``start`` offset in the document, its ``runs`` with corpus-wide anchor counts in ``uses``,
    and the partition key ``home``, its smallest anchor, which its duplicates are likely to share.
    """

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            yield from _compute_anchor_runs(batch, window_size)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _passages(batch, window_size)
            for batch in split_batches(batches, BATCH_BYTES)
        )

    runs_df = stored(texts_df.mapInArrow(find_runs, RUNS_SCHEMA))
    repeated_anchors_df = stored(
        runs_df.groupBy("anchor").agg(F.sum("weight").alias("uses")).filter("uses > 1")
    )
    run_struct = F.struct("first", "n_windows", "anchor", "weight", "uses")
    sorted_runs = F.sort_array(F.collect_set(run_struct)).alias("runs")
    candidates_df = stored(
        join_lookup(runs_df, repeated_anchors_df, "anchor")
        .groupBy("row_key")
        .agg(sorted_runs)
    )
    passages_df = join_texts(candidates_df, texts_df).mapInArrow(
        extract_passages, PASSAGES_SCHEMA
    )
    return stored(passages_df.withColumn("passage", F.monotonically_increasing_id()))
