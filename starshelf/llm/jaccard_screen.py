"""Candidate filtering for the Jaccard join: deduplicate shingle sets, prune those that cannot match, and assign blocks.

If a set has an unshared segment (one whose subset occurs in no other set) for each of its probe units,
its probes cost nothing and return no matches. This prunes most of a corpus with one shuffle of signatures.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshelf.llm import exchange
from starshelf.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from starshelf.llm.frames import ROW_KEY_FIELD, stored, total, join_texts
from starshelf.llm.segments import (
    ShingleSets,
    SimilarityConfig,
    partition_for_all_bands,
    build_shingle_sets,
)
from starshelf.operators.lookups import Lookup
from starshelf.operators.ranking import add_running_totals, top_per_group

BATCH_BYTES = 1 << 20
SIGNATURES_PER_SHINGLE = 0.7
# Number of smallest shingles kept per set. One of them becomes the sort key for block assignment.
N_LANDMARKS = 8
# Fixed per-set overhead, added to the shingle count when sizing blocks.
SET_OVERHEAD_WEIGHT = 32

SET_STATS_SCHEMA = f"""{ROW_KEY_FIELD}, digest binary, owner bigint, n_shingles bigint, own_units bigint, units_below bigint,
    landmarks array<bigint>"""
# An owner is a set's hash, with the lowest bit identifying which of its two bands is meant.
# Only half of each signature is stored; the other half selects the bucket.
OWNER_SIGNATURE_DTYPE = np.dtype([("owner", "<i8"), ("signature", "<u4")])
OWNER_COUNT_DTYPE = np.dtype([("owner", "<i8"), ("n", "<u4")])
MULTIPLE_OWNERS = 0


def _compute_set_digests(sets: ShingleSets) -> tuple[list[bytes], np.ndarray]:
    digests = [
        xxhash.xxh3_128_digest(sets.of(row)) for row in range(len(sets.offsets) - 1)
    ]
    return digests, np.frombuffer(b"".join(digests), "<i8")[::2] & ~1


def compute_set_stats(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize each row's shingle set size, digest, and the probe units required in its one or two bands."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            sets = build_shingle_sets(batch["text"], similarity)
            digests, owners = _compute_set_digests(sets)
            own_band, lowest_band = similarity.bands(sets.sizes)
            landmark_counts = np.minimum(sets.sizes, N_LANDMARKS)
            smallest_shingles = sets.shingles[
                concat_ranges(sets.offsets[:-1], landmark_counts)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "digest": digests,
                    "owner": owners,
                    "n_shingles": sets.sizes,
                    "own_units": similarity.units(sets.sizes),
                    "units_below": np.where(
                        lowest_band < own_band,
                        similarity.units(sets.sizes, 1 << lowest_band),
                        0,
                    ),
                    "landmarks": pa.ListArray.from_arrays(
                        lengths_to_offsets(landmark_counts).astype(np.int32),
                        smallest_shingles,
                    ),
                }
            )

    return stored(texts.mapInArrow(compute_batch_stats, SET_STATS_SCHEMA))


def _compute_owner_signatures(
    texts: pa.Array, similarity: SimilarityConfig
) -> np.ndarray:
    """Return (owner, signature) pairs for the non-empty segments of each distinct text's shingle set."""
    sets = build_shingle_sets(texts.unique(), similarity)
    rows, is_lower_band, segments = partition_for_all_bands(sets, similarity)
    non_empty = segments.filled()
    owners = _compute_set_digests(sets)[1][rows] | is_lower_band
    return np.stack(
        (
            owners[segments.owners[non_empty]],
            segments.signatures[non_empty].view(np.int64),
        ),
        1,
    )


def _find_unique_signature_owners(chunks: Iterator[np.ndarray]) -> np.ndarray:
    """Return the owner of each signature in a bucket that has exactly one distinct owner."""
    signatures = np.zeros(0, np.uint32)
    owners = np.zeros(0, np.int64)
    for chunk in exchange.coalesce_chunks(chunks):
        signatures = np.append(signatures, chunk["signature"])
        owners = np.append(owners, chunk["owner"])
        sorted_keys = np.sort(
            signatures.astype(np.int64) << 31 | np.arange(len(owners))
        )
        signatures = sorted_keys >> 31
        owners = owners[sorted_keys & (1 << 31) - 1]
        is_first = mark_run_starts(signatures)
        shared_indices = np.cumsum(is_first)[~is_first & mark_run_starts(owners)] - 1
        signatures = signatures[is_first]
        owners = owners[is_first]
        owners[shared_indices] = MULTIPLE_OWNERS
    return owners[owners != MULTIPLE_OWNERS]


def _count_unshared_segments(
    texts: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Count the segments each ``owner`` shares with no other set, in its own band and in the band below."""
    n_buckets = exchange.choose_bucket_count(
        texts, int(n_shingles * SIGNATURES_PER_SHINGLE)
    )

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in exchange.coalesce_chunks(
            _compute_owner_signatures(batch["text"], similarity)
            for batch in split_batches(batches, BATCH_BYTES)
        ):
            owners, signatures = chunk.T
            yield exchange.pack_buckets(
                np.rec.fromarrays([owners, signatures >> 1], OWNER_SIGNATURE_DTYPE),
                (signatures >> 33) % n_buckets,
            )

    def count_unique_signatures(
        chunks: Iterator[np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        owners, counts = np.unique(
            _find_unique_signature_owners(chunks), return_counts=True
        )
        yield exchange.pack_buckets(
            np.rec.fromarrays([owners, counts], OWNER_COUNT_DTYPE),
            (owners >> 1) % n_buckets,
        )

    def sum_counts(chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for chunk in exchange.coalesce_chunks(chunks):
            counts = pa.table(
                {"claimant": chunk["owner"].copy(), "n": chunk["n"].astype(np.int64)}
            )
            yield from counts.group_by("claimant", use_threads=False).aggregate(
                [("n", "sum")]
            ).to_batches()

    signature_buckets = texts.select("text").mapInArrow(
        emit_signatures, exchange.PACKED_BUCKET_SCHEMA
    )
    count_buckets = exchange.reduce_buckets(
        signature_buckets,
        n_buckets,
        OWNER_SIGNATURE_DTYPE,
        count_unique_signatures,
        exchange.PACKED_BUCKET_SCHEMA,
    )
    partial_sums = exchange.reduce_buckets(
        count_buckets,
        n_buckets,
        OWNER_COUNT_DTYPE,
        sum_counts,
        "claimant bigint, n_sum bigint",
    )
    return partial_sums.groupBy(F.expr("claimant & -2").alias("owner")).agg(
        F.expr("sum(if(claimant & 1 = 0, n_sum, 0)) AS own_private"),
        F.expr("sum(if(claimant & 1 = 1, n_sum, 0)) AS private_below"),
    )


def deduplicate_sets(set_stats: DataFrame) -> DataFrame:
    """Materialize one row per distinct non-empty set, with its ``first`` source row by ``doc_id``, nulls last."""
    first_row = F.min(
        F.struct(F.isnull("row_key.doc_id").alias("unnumbered"), "row_key")
    ).alias("first")
    stat_columns = [
        F.first(column).alias(column)
        for column in set_stats.columns
        if column not in ("row_key", "digest")
    ]
    return stored(
        set_stats.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row, *stat_columns)
    )


def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    unshared_counts = _count_unshared_segments(
        texts, similarity, total(sets, "n_shingles")
    )
    # Sets with colliding owner hashes share their counts, so those counts cannot be used for pruning.
    sets_per_hash = F.count("*").over(Window.partitionBy("owner"))
    with_counts = sets.join(unshared_counts, "owner", "left").withColumn(
        "namesakes", sets_per_hash
    )
    is_prunable = F.expr(
        "namesakes = 1 AND own_private >= own_units AND private_below >= units_below"
    ).eqNullSafe(True)
    weight = (F.col("n_shingles") + SET_OVERHEAD_WEIGHT).alias("weight")
    return stored(
        with_counts.filter(~is_prunable).select("digest", "first", weight, "landmarks")
    )


def assign_candidate_blocks(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return each candidate set with its ``text``, a ``node`` id and a ``block`` of bounded weight.

    Sets are sorted by their smallest shingle shared with another set, so most near-duplicates land in the same block.
    """
    landmarks = (
        _find_candidate_sets(texts, sets, similarity)
        .withColumn("mark", F.explode("landmarks"))
        .drop("landmarks")
    )
    landmark_flags = landmarks.groupBy("mark").agg(
        (F.count("*") == 1).alias("unshared")
    )
    sort_key = F.min(F.when(~F.col("unshared"), F.col("mark"))).alias("place")
    with_sort_key = (
        Lookup(landmarks, "mark")
        .shuffle_join(landmark_flags)
        .groupBy("digest", "first", "weight")
        .agg(sort_key)
    )
    nodes = add_running_totals(
        with_sort_key, ["place", "digest"], ["weight"]
    ).withColumnRenamed("weight_so_far", "node")
    with_text = join_texts(nodes.withColumn("row_key", F.col("first.row_key")), texts)
    block = F.expr(f"(node - weight) DIV {block_weight}").alias("block")
    return top_per_group(with_text, ["node"], ["node"], 1).select(
        "node", block, "digest", "first", "weight", "text"
    )
