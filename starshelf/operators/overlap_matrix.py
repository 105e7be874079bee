"""Count the tokens shared between books as a blocked product of the token-by-book matrix with its transpose.

Each book has a ``slot`` in a ``block``, and a tile is a pair of blocks. Each tile is split into lanes (tasks)
in proportion to its load. A task accumulates overlap counts for its share of the tokens, the partial
rows are summed per book, and only each book's top neighbours in the tile are emitted. This avoids
materializing all book pairs as rows, and no hot token or hot book is concentrated in a single task.

Diagonal tiles (a block against itself) are computed first, giving each book a lower bound on the similarity
of its k-th neighbour. The book is then compared only with blocks whose set sizes are close enough to its own
to reach that bound. In those tiles, final counts too low for the bound are dropped before the shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.numeric import array_literal, sum_counts
from starshelf.operators.lookups import join_costly, join_lookup
from starshelf.operators.partitioning import hash_bucket
from starshelf.scratch import materialize

# A task's counter matrix takes four bytes per pair of slots: at most 256 MB.
BOOKS_PER_BLOCK = 8192
SLOTS_PER_TASK = 100_000_000
# Counters are updated and read in chunks to bound the task's remaining memory use.
CELLS_PER_CHUNK = 1 << 18
ROWS_PER_STRIP = 128
# A tile with fewer increments than this fraction of its cells is counted by sorting, bypassing the counter matrix.
SPARSE_DENSITY_THRESHOLD = 1 / 32
# Cross-block entries pack the slot into these low bits and the book's minimum required count into the higher bits.
SLOT_BITS = 16

TILE_KEYS = ["block", "other_block"]
PARTIAL_ROW_SCHEMA = "block INT, other_block INT, n_lanes INT, slot SMALLINT, other_slots BINARY, counts BINARY"
NEIGHBOUR_SCHEMA = "item_id BIGINT, other_id BIGINT, n_shared BIGINT, jaccard DOUBLE"

Batches = Iterator[pa.RecordBatch]


def _group_by_tile(batches: Batches) -> Iterator[Batches]:
    """Group sorted batches by tile lazily, without loading a whole tile into memory."""

    def split_at_tile_boundaries() -> Batches:
        for batch in batches:
            starts = np.flatnonzero(
                np.logical_or(*(np.diff(batch[name], prepend=-1) for name in TILE_KEYS))
            )
            yield from (
                batch[start:end]
                for start, end in zip(starts, [*starts[1:], len(batch)])
            )

    return (
        tile
        for _, tile in groupby(
            split_at_tile_boundaries(),
            lambda batch: [batch[name][0].as_py() for name in TILE_KEYS],
        )
    )


def _iter_outer_product_cells(
    token_batch: pa.RecordBatch, min_counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the flat cell indices of the outer product of each token's ``slots`` and ``other_slots``, in chunks.

    If this task processes the whole tile, its counts are final, so ``min_counts`` is updated in place
    with each book's minimum required count.
    """
    thresholds, slots = np.divmod(
        token_batch["slots"].flatten().to_numpy().astype(np.int64), 1 << SLOT_BITS
    )
    slots = slots.astype(np.int16)
    other_slots = token_batch["other_slots"]
    n_slots = len(min_counts)
    if token_batch["n_lanes"][0].as_py() == 1:
        min_counts[slots] = np.maximum(thresholds, 1)
    row_order = np.argsort(slots, kind="stable")
    token_indices = np.repeat(
        np.arange(len(token_batch)), token_batch["slots"].value_lengths()
    )
    cells_per_entry = other_slots.value_lengths().to_numpy()[token_indices]
    chunk_ids = np.cumsum(cells_per_entry[row_order], dtype=np.int64) // CELLS_PER_CHUNK
    for chunk in np.split(row_order, np.flatnonzero(np.diff(chunk_ids)) + 1):
        row_starts = np.repeat(
            slots[chunk].astype(np.int64) * n_slots, cells_per_entry[chunk]
        )
        yield row_starts + other_slots.take(token_indices[chunk]).flatten().to_numpy()


def _count_tile_cells(
    tile: Batches, counters: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cells of a tile that reach their row's minimum count, together with their counts.

    Cells are sorted and a row is never split across chunks. ``counters`` is left zeroed for reuse.
    """
    min_counts = np.ones(len(counters), np.uint32)
    chunks = chain.from_iterable(
        _iter_outer_product_cells(batch, min_counts) for batch in tile
    )
    buffered_chunks = []
    n_increments = 0
    while n_increments <= SPARSE_DENSITY_THRESHOLD * counters.size:
        if (chunk := next(chunks, None)) is None:
            cells, counts = np.unique(
                np.concatenate(buffered_chunks, dtype=np.int32), return_counts=True
            )
            meets_threshold = counts >= min_counts[cells // len(counters)]
            yield cells[meets_threshold], counts[meets_threshold]
            return
        buffered_chunks.append(chunk)
        n_increments += len(chunk)
    for chunk in chain(buffered_chunks, chunks):
        np.add.at(counters.ravel(), chunk, np.uint32(1))
    for start_row in range(0, len(counters), ROWS_PER_STRIP):
        strip = counters[start_row : start_row + ROWS_PER_STRIP]
        cells = np.flatnonzero(
            strip >= min_counts[start_row : start_row + ROWS_PER_STRIP, None]
        )
        yield start_row * len(counters) + cells, strip.take(cells)
        strip.fill(0)


def _pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    offsets = (np.concatenate(([0], np.cumsum(lengths))) * values.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _compute_partial_overlaps(batches: Batches, n_slots: int) -> Batches:
    """Aggregate a task's tokens into one ``PARTIAL_ROW_SCHEMA`` row per tile and book, with counts in the narrowest dtype."""
    counters = np.zeros((n_slots, n_slots), np.uint32)
    for tile in _group_by_tile(batches):
        first_batch = next(tile)
        for cells, counts in _count_tile_cells(chain([first_batch], tile), counters):
            slots, lengths = np.unique(cells // n_slots, return_counts=True)
            columns = {
                **{
                    name: pa.repeat(first_batch[name][0], len(slots))
                    for name in (*TILE_KEYS, "n_lanes")
                },
                "slot": slots.astype(np.int16),
                "other_slots": _pack_binary(
                    (cells % n_slots).astype(np.int16), lengths
                ),
                "counts": _pack_binary(
                    counts.astype(np.min_scalar_type(counts.max(initial=0))), lengths
                ),
            }
            yield pa.record_batch(columns)


def _sum_partial_rows(tile: Batches, n_slots: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sum partial rows per book, keeping one book's totals in memory at a time. Input must be sorted by slot."""
    columns = (
        batch.select(["slot", "other_slots", "counts"]).drop_null().to_pydict().values()
        for batch in tile
    )
    for slot, partial_rows in groupby(
        chain.from_iterable(starmap(zip, columns)), itemgetter(0)
    ):
        totals = np.zeros(n_slots, np.int64)
        for _, other_slots, counts in partial_rows:
            indices = np.frombuffer(other_slots, np.int16)
            totals[indices] += np.frombuffer(counts, f"u{len(counts) // len(indices)}")
        yield slot, totals


def _select_top_neighbours(batches: Batches, k: int, min_shared: int) -> Batches:
    """Yield each book's top ``k`` neighbours per tile. A tile's first row is a header listing the books of both blocks."""
    for tile in _group_by_tile(batches):
        first_batch = next(tile)
        _, ids, sizes, hot_masks = map(
            np.asarray, first_batch["books"][0].values.flatten()
        )
        _, other_ids, other_sizes, other_hot_masks = map(
            np.asarray, first_batch["other_books"][0].values.flatten()
        )
        neighbours = []
        for slot, totals in _sum_partial_rows(
            chain([first_batch], tile), len(other_ids)
        ):
            candidates = np.flatnonzero(totals > 0)
            n_shared = totals[candidates] + np.bitwise_count(
                hot_masks[slot] & other_hot_masks[candidates]
            )
            is_eligible = (n_shared >= min_shared) & (
                other_ids[candidates] != ids[slot]
            )
            candidates = candidates[is_eligible]
            n_shared = n_shared[is_eligible]
            jaccard = n_shared / (sizes[slot] + other_sizes[candidates] - n_shared)
            top_with_ties = np.flatnonzero(
                jaccard >= (np.partition(jaccard, -k)[-k] if len(jaccard) > k else 0)
            )
            top_k = top_with_ties[
                np.lexsort(
                    (other_ids[candidates[top_with_ties]], -jaccard[top_with_ties])
                )[:k]
            ]
            neighbours.append(
                (
                    np.full(len(top_k), ids[slot]),
                    other_ids[candidates[top_k]],
                    n_shared[top_k],
                    jaccard[top_k],
                )
            )
        if neighbours:
            columns = [np.concatenate(parts) for parts in zip(*neighbours)]
            yield pa.record_batch(
                columns, ["item_id", "other_id", "n_shared", "jaccard"]
            )


def _compute_candidate_block_ranges(
    books: DataFrame, same_block_neighbours: DataFrame, k: int
) -> DataFrame:
    """Return, per book, the ``first`` and ``last`` block that could match the similarity of its ``k``-th
    same-block neighbour, and an ``entry`` that packs its slot with its minimum required count.

    The Jaccard index is at most the smaller set's size over the larger one's, and at most the shared fraction of either set.
    """
    lower_bounds = same_block_neighbours.groupBy("item_id").agg(
        F.when(F.count("*") == k, F.min("jaccard")).alias("floor")
    )
    size_ranges = sorted(
        books.groupBy("block").agg(F.min("size"), F.max("size")).collect()
    )
    blocks, min_sizes, max_sizes = (
        array_literal(column, "bigint") for column in zip(*size_ranges)
    )

    def can_reach_bound(block: Column) -> Column:
        return F.least("size", max_sizes[block]) / F.greatest(
            "size", min_sizes[block]
        ) >= F.zeroifnull("floor")

    candidates = books.join(lower_bounds, "item_id", "left").withColumn(
        "blocks", F.filter(blocks.cast("array<int>"), can_reach_bound)
    )
    min_count_expr = "greatest(ceil(floor * size - 1e-6) - bit_count(hubs), 0)"
    entry_expr = f"({min_count_expr} << {SLOT_BITS}) + slot AS entry"
    return candidates.selectExpr(
        "block",
        "slot",
        entry_expr,
        "array_min(blocks) AS first",
        "array_max(blocks) AS last",
    )


def _build_cross_block_rows(
    posting_lists: DataFrame, block_ranges: DataFrame
) -> DataFrame:
    """Build one row per token and off-diagonal tile where the token's books in one block must be compared with the other's."""
    slots = posting_lists.select("token", "block", F.explode("slots").alias("slot"))
    slots_with_ranges = join_lookup(slots, block_ranges, ["block", "slot"])
    entries_by_range = slots_with_ranges.groupBy("token", "block", "first", "last").agg(
        F.collect_list("entry").alias("slots")
    )
    token_blocks = materialize(
        posting_lists.groupBy("token").agg(F.collect_list("block").alias("blocks"))
    )
    candidate_tiles = join_costly(entries_by_range, token_blocks, "token").withColumn(
        "other_block", F.explode("blocks")
    )
    tiles_in_range = candidate_tiles.filter(
        "other_block BETWEEN first AND last AND other_block != block"
    )
    probe_lists = tiles_in_range.groupBy("token", *TILE_KEYS).agg(
        F.flatten(F.collect_list("slots")).alias("slots")
    )
    other_lists = posting_lists.withColumnsRenamed(
        {"block": "other_block", "slots": "other_slots"}
    )
    return materialize(join_costly(probe_lists, other_lists, ["token", "other_block"]))


def _headers(tiles: DataFrame, books: DataFrame) -> DataFrame:
    """Build a header row for each lane that can receive partial rows, with its tile's ``books`` and ``other_books``."""
    book_struct = F.struct("slot", "item_id", "size", "hubs")
    block_books = materialize(
        books.groupBy("block").agg(
            F.sort_array(F.collect_list(book_struct)).alias("books")
        )
    )
    last_lane = F.least("n_lanes", F.lit(BOOKS_PER_BLOCK)) - 1
    lanes = tiles.withColumn("lane", F.explode(F.sequence(F.lit(0), last_lane)))
    return join_lookup(
        join_lookup(lanes, block_books, "block"),
        block_books.toDF("other_block", "other_books"),
        "other_block",
    )


def _best_in_tiles(
    visits: DataFrame, books: DataFrame, n_books: int, k: int, min_shared: int
) -> DataFrame:
    tile_loads = materialize(
        visits.groupBy(*TILE_KEYS).agg(
            F.sum(F.size("slots") + F.size("other_slots")).alias("load")
        )
    )
    total_load = tile_loads.agg(sum_counts("load")).first()[0]
    n_tasks = max(
        visits.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_load / SLOTS_PER_TASK),
    )
    tiles = tile_loads.select(
        *TILE_KEYS,
        F.ceil(F.col("load") / total_load * n_tasks).cast("int").alias("n_lanes"),
    )

    def repartition_by_lane(df: DataFrame, lane: Column) -> DataFrame:
        return df.repartitionById(
            n_tasks, hash_bucket(TILE_KEYS, F.lit(n_tasks)) + lane
        )

    partitioned = repartition_by_lane(
        join_lookup(visits, tiles, TILE_KEYS), hash_bucket(["token"], F.col("n_lanes"))
    ).drop("token")
    compute_overlaps = partial(
        _compute_partial_overlaps, n_slots=min(n_books, BOOKS_PER_BLOCK)
    )
    partial_rows = partitioned.sortWithinPartitions(*TILE_KEYS).mapInArrow(
        compute_overlaps, PARTIAL_ROW_SCHEMA
    )
    with_lanes = partial_rows.withColumn("lane", F.col("slot") % F.col("n_lanes"))
    with_headers = repartition_by_lane(
        with_lanes.unionByName(_headers(tiles, books), allowMissingColumns=True),
        F.col("lane"),
    )
    return with_headers.sortWithinPartitions(*TILE_KEYS, "slot").mapInArrow(
        partial(_select_top_neighbours, k=k, min_shared=min_shared), NEIGHBOUR_SCHEMA
    )


def top_neighbours_per_tile(
    posting_lists: DataFrame, books: DataFrame, n_books: int, k: int, min_shared: int
) -> DataFrame:
    """Return each book's top ``k`` neighbours in every candidate block it shares a token with, as ``NEIGHBOUR_SCHEMA``.

    ``posting_lists`` has ``token, block, slots``. ``books`` has ``block, slot, item_id, size`` and ``hubs``, a
    bitmask of the book's hot tokens, which are excluded from the posting lists.
    """
    same_block_rows = posting_lists.withColumns(
        {"other_block": F.col("block"), "other_slots": F.col("slots")}
    )
    if n_books <= BOOKS_PER_BLOCK:
        return _best_in_tiles(same_block_rows, books, n_books, k, min_shared)
    books = materialize(books)
    same_block_neighbours = materialize(
        _best_in_tiles(same_block_rows, books, n_books, k, min_shared)
    )
    cross_block_rows = _build_cross_block_rows(
        posting_lists,
        materialize(_compute_candidate_block_ranges(books, same_block_neighbours, k)),
    )
    return same_block_neighbours.union(
        _best_in_tiles(cross_block_rows, books, n_books, k, min_shared)
    )
