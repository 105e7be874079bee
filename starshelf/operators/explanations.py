"""Explain each suggestion with the user's most similar loved book: "because you loved this other book"."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.numeric import TIE_DECIMALS
from starshelf.operators.lookups import Lookup, join_lookup
from starshelf.operators.partitioning import hash_bucket
from starshelf.operators.ranking import top_per_group
from starshelf.operators.vector_kernels import split_batch, to_list_array, to_matrix
from starshelf.operators.vector_search import (
    get_vector_broadcast_threshold,
    normalize_vectors,
    estimate_vector_size,
)
from starshelf.scratch import materialize

LOVED_BOOKS_PER_SHELF = 1000
EXPLANATION_SCHEMA = "user_no STRING, rank INT, because_id BIGINT, cosine DOUBLE"
SUGGESTION_LIST_SCHEMA = "user_no STRING, ranks ARRAY<INT>, item_ids ARRAY<BIGINT>"
EXPLAINED_SUGGESTION_SCHEMA = (
    "user_no STRING, rank INT, item_id BIGINT, because_id BIGINT, cosine DOUBLE"
)


def _find_nearest_loved_items(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """For each book in a row's ``suggested``, find the nearest loved book in its ``shelf``, which is sorted by id."""
    for batch in batches:
        (suggested, suggested_offsets), (loved, loved_offsets) = (
            (
                batch[name].flatten(),
                np.cumsum([0, *batch[name].value_lengths().to_numpy()]),
            )
            for name in ("suggested", "shelf")
        )
        suggested_matrices = np.split(
            to_matrix(suggested.field("features"), width), suggested_offsets[1:-1]
        )
        loved_matrices = np.split(
            to_matrix(loved.field("features"), width), loved_offsets[1:-1]
        )
        nearest_idx, cosines = [], []
        for suggested_vectors, loved_vectors, offset in zip(
            suggested_matrices, loved_matrices, loved_offsets
        ):
            similarities = (suggested_vectors @ loved_vectors.T).round(TIE_DECIMALS)
            nearest_idx.append(offset + similarities.argmax(1))
            cosines.append(similarities.max(1))
        users = batch["user_no"].take(
            np.repeat(np.arange(len(batch)), np.diff(suggested_offsets))
        )
        matches = {
            "because_id": loved.field("item_id").take(np.concatenate(nearest_idx)),
            "cosine": np.concatenate(cosines),
        }
        yield pa.record_batch(
            {"user_no": users, "rank": suggested.field("rank"), **matches}
        )


def _chunk_loved_items(loved: DataFrame) -> DataFrame:
    """Split each user's loved books into chunks of bounded size, so that skewed users are spread across tasks."""
    chunk_counts = loved.groupBy("user_no").agg(
        F.ceil(F.count("*") / LOVED_BOOKS_PER_SHELF).alias("n_shelves")
    )
    grouped = join_lookup(loved, chunk_counts, "user_no").groupBy(
        "user_no", hash_bucket(["item_id"], F.col("n_shelves"))
    )
    chunk = F.sort_array(F.collect_list(F.struct("item_id", "features"))).alias("shelf")
    return materialize(grouped.agg(chunk).select("user_no", "shelf"))


def _explain_by_join(
    suggestions: DataFrame, loved: DataFrame, unit_vectors: DataFrame, width: int
) -> DataFrame:
    """Explain materialized suggestions for a catalog of any size by joining vectors to suggested and loved books."""
    suggested_items = F.collect_list(F.struct("rank", "features")).alias("suggested")
    suggestion_lists = (
        join_lookup(suggestions, unit_vectors, "item_id")
        .groupBy("user_no")
        .agg(suggested_items)
    )
    relevant_loved = join_lookup(
        loved, suggestions.select("user_no").distinct(), "user_no", "left_semi"
    )
    joined = Lookup(
        _chunk_loved_items(
            materialize(join_lookup(relevant_loved, unit_vectors, "item_id"))
        ),
        "user_no",
    ).shuffle_join(suggestion_lists)
    candidates = joined.mapInArrow(
        lambda batches: _find_nearest_loved_items(batches, width), EXPLANATION_SCHEMA
    )
    renamed_candidates = candidates.withColumnRenamed("rank", "place")
    best_matches = top_per_group(
        renamed_candidates, ["user_no", "place"], [F.desc("cosine"), "because_id"], 1
    )
    return suggestions.join(
        best_matches.selectExpr("user_no", "place AS rank", "because_id", "cosine"),
        ["user_no", "rank"],
        "left",
    )


def _collect_user_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect each user's consecutive rows into lists. Unsorted input is valid and just yields more lists per user."""
    for batch in batches:
        runs = pc.run_end_encode(batch["user_no"])
        lengths = np.diff(runs.run_ends.to_numpy(), prepend=0)
        list_columns = {
            f"{name}s": to_list_array(lengths, batch[name])
            for name in ("rank", "item_id")
        }
        yield pa.record_batch({"user_no": runs.values, **list_columns})


def _explain_batch(
    batch: pa.RecordBatch, item_ids: pa.Array, unit_vectors: np.ndarray
) -> pa.RecordBatch:
    """Explode suggestion lists into rows, each with the nearest loved book in ``shelf``, which is sorted by id."""
    (suggested_idx, suggested_offsets), (loved_idx, loved_offsets) = (
        (
            pc.index_in(batch[name].flatten(), value_set=item_ids)
            .fill_null(-1)
            .to_numpy(),
            np.append(0, batch[name].value_lengths().fill_null(0).to_numpy().cumsum()),
        )
        for name in ("item_ids", "shelf")
    )
    nearest_idx = np.full(len(suggested_idx), -1)
    cosines = np.full(len(suggested_idx), -np.inf)
    for row in np.flatnonzero(np.diff(loved_offsets)):
        positions = suggested_offsets[row] + np.flatnonzero(
            suggested_idx[suggested_offsets[row] : suggested_offsets[row + 1]] >= 0
        )
        suggested_vectors = unit_vectors[suggested_idx[positions]]
        user_loved_idx = loved_idx[loved_offsets[row] : loved_offsets[row + 1]]
        for start in range(0, len(user_loved_idx), LOVED_BOOKS_PER_SHELF):
            chunk = user_loved_idx[start : start + LOVED_BOOKS_PER_SHELF]
            similarities = (suggested_vectors @ unit_vectors[chunk].T).round(
                TIE_DECIMALS
            )
            best_idx = similarities.argmax(1)
            best_cosines = similarities[np.arange(len(positions)), best_idx]
            is_better = best_cosines > cosines[positions]
            nearest_idx[positions[is_better]], cosines[positions[is_better]] = (
                chunk[best_idx[is_better]],
                best_cosines[is_better],
            )
    return pa.record_batch(
        {
            "user_no": batch["user_no"].take(
                np.repeat(np.arange(len(batch)), np.diff(suggested_offsets))
            ),
            "rank": batch["ranks"].flatten(),
            "item_id": batch["item_ids"].flatten(),
            "because_id": item_ids.take(pa.array(nearest_idx, mask=nearest_idx < 0)),
            "cosine": pa.array(cosines, mask=nearest_idx < 0),
        }
    )


def _explain_by_broadcast(
    suggestions: DataFrame, loved: DataFrame, unit_vectors: DataFrame, width: int
) -> DataFrame:
    """Explain suggestions by broadcasting the item vectors, so that only ids are shuffled.

    The caller must check the catalog's size, which also bounds each user's list of loved books.
    """
    broadcast_catalog = suggestions.sparkSession.sparkContext.broadcast(
        unit_vectors.toArrow()
    )
    known_loved = loved.join(
        F.broadcast(unit_vectors.select("item_id")), "item_id", "left_semi"
    )
    loved_lists = known_loved.groupBy("user_no").agg(
        F.sort_array(F.collect_list("item_id")).alias("shelf")
    )

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_catalog.value["item_id"].combine_chunks().cast(pa.int64())
        vectors = to_matrix(broadcast_catalog.value["features"], width)
        for batch in batches:
            for sub_batch in split_batch(
                batch, pc.max(batch["ranks"].value_lengths()).as_py()
            ):
                yield _explain_batch(sub_batch, item_ids, vectors)

    suggestion_lists = suggestions.selectExpr(
        "user_no", "int(rank)", "bigint(item_id)"
    ).mapInArrow(_collect_user_lists, SUGGESTION_LIST_SCHEMA)
    return (
        suggestion_lists.hint("merge")
        .join(loved_lists, "user_no", "left")
        .mapInArrow(explain_partition, EXPLAINED_SUGGESTION_SCHEMA)
    )


def find_most_similar_loved(
    suggestions: DataFrame, loved: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Add the ``because_id`` and ``cosine`` of the user's nearest loved book to each ``user_no, rank, item_id``.

    ``loved`` must contain distinct user-book pairs. Ties are broken by lowest id, and both columns are null if no
    loved book has a defined cosine similarity to the suggestion. Similarities are computed by matrix multiplication,
    never by expanding pairs into rows. The size of the item vectors is estimated first, and they are shuffled with
    the suggestions only if they are too large to broadcast.
    """
    suggestion_rows = suggestions.select("user_no", "rank", "item_id")
    unit_vectors = normalize_vectors(items, "item_id", width)
    if estimate_vector_size(unit_vectors, "item_id", width)[
        1
    ] <= get_vector_broadcast_threshold(items.sparkSession):
        return _explain_by_broadcast(suggestion_rows, loved, unit_vectors, width)
    return _explain_by_join(materialize(suggestion_rows), loved, unit_vectors, width)
