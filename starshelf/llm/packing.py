"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the histogram of piece lengths, whose size depends on the sequence
capacity rather than the corpus size. Pieces are then assigned to slots by their global rank.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm import tokens
from starshelf.llm.arrays import to_binary_array, concat_ranges, split_batches
from starshelf.llm.frames import select_id_and_text, ensure_parallelism, stored
from starshelf.operators.ranking import add_row_numbers
from starshelf.session import local_frame

SEQUENCE_LENGTH = 2048
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, repeats bigint, first_sequence bigint, first_offset bigint"


class Pattern(NamedTuple):
    """A layout shared by ``n_packs`` sequences, each holding ``used`` tokens as ``runs`` of (length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    n_packs: int

    def extended(self, length: int, repeats: int, n_packs: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.used + length * repeats, tuple(runs.items()), n_packs)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the least-filled packs with room, updating whole patterns at a time."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                base, repeats = heapq.heappop(patterns), 1
                n_packs = min(base.n_packs, remaining)
                if n_packs < base.n_packs:
                    heapq.heappush(
                        patterns, base._replace(n_packs=base.n_packs - n_packs)
                    )
            else:
                # A new pack remains the least filled as long as another piece of this length fits, so fill it in one step.
                base = Pattern(0, (), 0)
                repeats = min(capacity // length, remaining)
                n_packs = remaining // repeats
            heapq.heappush(patterns, base.extended(length, repeats, n_packs))
            remaining -= repeats * n_packs
    return sorted(patterns, reverse=True)


def _assign_rank_ranges(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range for each run of each pattern, with pieces ranked by ascending length."""
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            runs.append(
                (length, repeats * pattern.n_packs, repeats, first_sequence, offset)
            )
            offset += length * repeats
        first_sequence += pattern.n_packs
    rank = 0
    for length, n_pieces, *slot_fields in sorted(runs):
        yield length, rank, rank + n_pieces, *slot_fields
        rank += n_pieces


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = tokens.END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents over ``capacity`` into full pieces plus a remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields one piece holding only the
    end id. Duplicate rows and rows with a null id are processed like any other.
    """
    get_encoder = tokens.broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, tokens.BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            token_counts = np.diff(offsets)
            n_pieces = -(-token_counts // capacity)
            rows = np.repeat(np.arange(len(token_counts)), n_pieces)
            starts = concat_ranges(np.zeros_like(token_counts), n_pieces) * capacity
            piece_offsets = np.append(offsets[rows] + starts, len(ids))
            piece_columns = {
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": token_counts[rows],
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    **piece_columns,
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    return select_id_and_text(ensure_parallelism(docs)).mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    assigned in order of ``doc_id`` and ``start``.
    """
    rows = stored(
        pieces.select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")
        )
    )
    histogram = dict(rows.groupBy("piece.length").count().take(capacity + 1))
    slots = local_frame(
        pieces.sparkSession,
        _assign_rank_ranges(plan_patterns(histogram, capacity)),
        SLOTS_SCHEMA,
    )

    ranked = add_row_numbers(
        rows, ["piece.length", "piece.doc_id", "piece.start", "row"], "rank"
    )
    join_condition = F.expr(
        "piece.length = length AND rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV repeats")
    offset = F.expr("first_offset + (rank - first_rank) % repeats * length")
    assigned_piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(F.broadcast(slots), join_condition)
        .select(assigned_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned pieces into one row per sequence: ``sequence_id``, ``doc_ids``, ``lengths`` and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("used")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("used") == 1, F.col("used")).otherwise(capacity).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.call_function(
            "rpad",
            concatenated_ids,
            4 * padded_length,
            F.lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )
