"""NumPy helpers that tasks apply to Arrow batches of vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Queries are scored in slabs of about this many scores, which bounds a task's memory.
SCORES_PER_CHUNK = 1 << 19
# If at most this share of the scores clears its floor, sorting those is cheaper than partitioning all.
SPARSE_DENSITY_THRESHOLD = 1 / 16
# Running lists are sorted in groups of about this many places, which bounds a task's memory.
RESULTS_PER_GROUP = 1 << 15


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), width
    )


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def split_batch(batch: pa.RecordBatch, scores_per_row: int) -> Iterator[pa.RecordBatch]:
    step = max(1, SCORES_PER_CHUNK // max(1, scores_per_row))
    return (batch.slice(start, step) for start in range(0, len(batch), step))


def top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row, the columns of the ``k`` highest scores, best first. Lower columns win ties, also at the cut."""
    n_rows, n_columns = scores.shape
    if k >= n_columns:
        return np.argsort(-scores, axis=1, kind="stable")
    cut = np.partition(scores, n_columns - k, axis=1)[:, [n_columns - k]]
    chosen = scores >= cut
    surplus = chosen.sum(axis=1) - k
    for row in np.flatnonzero(surplus):
        chosen[row, np.flatnonzero(scores[row] == cut[row])[-surplus[row] :]] = False
    columns = np.flatnonzero(chosen).reshape(n_rows, k) % n_columns
    order = np.argsort(
        -np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(columns, order, axis=1)


def _top_k_above_thresholds(
    scores: np.ndarray, k: int, floors: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of :func:`best_columns` that score above their row's floor: the number per row, columns and scores."""
    above = scores > floors
    if np.count_nonzero(above) >= SPARSE_DENSITY_THRESHOLD * scores.size:
        columns = top_k_columns(scores, k)
        best = np.take_along_axis(scores, columns, axis=1)
        wanted = best > floors
        return wanted.sum(axis=1), columns[wanted], best[wanted]
    rows, columns = np.divmod(np.flatnonzero(above), scores.shape[1])
    found = scores[rows, columns]
    counts = np.bincount(rows, minlength=len(scores))
    kept = np.lexsort((-found, rows))[
        np.arange(len(rows)) - (counts.cumsum() - counts)[rows] < k
    ]
    return np.minimum(counts, k), columns[kept], found[kept]


def find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of each point's nearest centre."""
    half_norms = (centres**2).sum(axis=1) / 2
    parts = np.array_split(points, 1 + len(points) * len(centres) // SCORES_PER_CHUNK)
    return np.concatenate(
        [(part @ centres.T - half_norms).argmax(axis=1) for part in parts]
    )


class CandidateBlock:
    """Candidates (``candidate, features``) that fit in a task's memory, ready to be searched."""

    def __init__(self, table: pa.Table, width: int):
        ordered = table.sort_by("candidate")
        self.keys = ordered["candidate"].combine_chunks()
        self.matrix = to_matrix(ordered["features"], width)

    def search(
        self, queries: pa.RecordBatch, k: int, decimals: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Answer ``query, features`` with ``query, matches, scores``: the ``k`` highest dot products.

        Queries may also bring a list of ``excluded`` members of the block, and a ``floor`` under
        which scores are of no interest.
        """
        if "excluded" in queries.schema.names:
            positions = pc.index_in(queries["excluded"].flatten(), value_set=self.keys)
            lengths = queries["excluded"].value_lengths().fill_null(0).to_numpy()
            queries = queries.append_column("barred", to_list_array(lengths, positions))
        for slab in split_batch(queries, len(self.keys)):
            floors = (
                slab["floor"].to_numpy()[:, None]
                if "floor" in slab.schema.names
                else -np.inf
            )
            lengths, columns, best = _top_k_above_thresholds(
                self._scores(slab, decimals), k, floors
            )
            lists = (
                to_list_array(lengths, found)
                for found in (self.keys.take(columns), best)
            )
            yield pa.record_batch(
                [slab["query"], *lists], self._result_schema(slab.schema)
            )

    def search_table(self, queries: pa.Table, k: int, decimals: int | None) -> pa.Table:
        found = [
            answers
            for batch in queries.to_batches()
            for answers in self.search(batch, k, decimals)
        ]
        return pa.Table.from_batches(found, self._result_schema(queries.schema))

    def _scores(self, slab: pa.RecordBatch, decimals: int | None) -> np.ndarray:
        scores = to_matrix(slab["features"], self.matrix.shape[1]) @ self.matrix.T
        if decimals is not None:
            scores.round(decimals, out=scores)
        if "barred" in slab.schema.names:
            rows = np.repeat(
                np.arange(len(slab)), slab["barred"].value_lengths().to_numpy()
            )
            scores[rows, slab["barred"].flatten().to_numpy()] = -np.inf
        return scores

    def _result_schema(self, queries: pa.Schema) -> pa.Schema:
        lists = {"matches": pa.list_(self.keys.type), "scores": pa.list_(pa.float64())}
        return pa.schema({"query": queries.field("query").type, **lists})


class _TopKAccumulator:
    """The best ``k`` matches so far of the queries numbered from 0, and the ``floors`` that a new one must beat."""

    def __init__(self, n_queries: int, k: int):
        self.floors = np.full(n_queries, -np.inf)
        self._k = k
        self._entries: list[pa.RecordBatch] = []

    def add(self, answers: Iterator[pa.RecordBatch]) -> None:
        for found in answers:
            entries = {name: found[name].flatten() for name in ("matches", "scores")}
            query = found["query"].take(pc.list_parent_indices(found["matches"]))
            self._entries.append(pa.record_batch({"query": query, **entries}))
        if sum(map(len, self._entries)) >= self._k * (
            len(self.floors) + np.isfinite(self.floors).sum()
        ):
            self.cut()

    def cut(self) -> dict[str, pa.ListArray]:
        """Keep and return the lists. A floor rises to just under its list's last score, as a lower key wins a tie."""
        table = pa.Table.from_batches(self._entries)
        entries = pa.record_batch(
            [column.combine_chunks() for column in table.columns], table.schema
        )
        entries = entries.sort_by(
            [("query", "ascending"), ("scores", "descending"), ("matches", "ascending")]
        )
        query = entries["query"].to_numpy()
        counts = np.bincount(query, minlength=len(self.floors))
        places = np.arange(len(query)) - (counts.cumsum() - counts)[query]
        is_last = places == self._k - 1
        best = entries.filter(places < self._k)
        self.floors[query[is_last]] = np.nextafter(
            entries["scores"].to_numpy()[is_last], -np.inf
        )
        self._entries = [best]
        return {
            name: to_list_array(np.minimum(counts, self._k), best[name])
            for name in ("matches", "scores")
        }


def search_candidate_stream(
    queries: pa.Table,
    candidates: Iterator[pa.RecordBatch],
    width: int,
    k: int,
    decimals: int | None,
) -> Iterator[pa.RecordBatch]:
    """Answer queries whose lists fit in a task's memory from any number of batches of ``candidate, features``.

    Candidates may also bring a list of the queries that have ``excluded`` them. Without any there are no answers.
    """
    keys, features = (queries[name].combine_chunks() for name in ("query", "features"))
    step, groups = max(1, RESULTS_PER_GROUP // k), {}
    for batch in candidates:
        ordered = batch.sort_by("candidate")
        asking = {"query": np.arange(len(keys)) % step, "features": features}
        if "excluded" in ordered.schema.names:
            query_at = pc.index_in(
                ordered["excluded"].flatten(), value_set=keys
            ).to_numpy()
            candidate_at = pc.list_parent_indices(ordered["excluded"]).take(
                np.argsort(query_at)
            )
            asking["barred"] = to_list_array(
                np.bincount(query_at, minlength=len(keys)), candidate_at
            )
        block = CandidateBlock(pa.table(ordered), width)
        everyone = pa.record_batch(asking)
        for first in range(0, len(keys), step):
            group = everyone.slice(first, step)
            lists = groups.setdefault(first, _TopKAccumulator(len(group), k))
            lists.add(
                block.search(
                    group.append_column("floor", pa.array(lists.floors)), k, decimals
                )
            )
    for first, lists in groups.items():
        yield pa.record_batch({"query": keys.slice(first, step), **lists.cut()})
