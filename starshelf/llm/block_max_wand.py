"""Threshold retrieval with block-max WAND (Ding and Suel, 2011), vectorized across queries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starshelf.llm.arrays import mark_run_starts

POSTINGS_PER_BLOCK = 8


class BlockMaxIndex:
    """Inverted index of integer impact scores that stores the maximum impact per posting list and per block.

    Entry ids start at 0. Every posting list ends with a sentinel posting for ``_end``, which is not a valid entry.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        vocabulary, list_ids = np.unique(terms, return_inverse=True)
        self._terms = pa.array(vocabulary)
        self._end = int(entries.max(initial=0)) + 1
        stride = self._end + 1
        keys = np.concatenate(
            (
                list_ids * stride + entries,
                np.arange(len(vocabulary)) * stride + self._end,
            )
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.append(impacts, np.zeros(len(vocabulary), np.int64))[order]
        list_ids, self._entries = np.divmod(self._keys, stride)
        self._list_starts = np.flatnonzero(mark_run_starts(list_ids))
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)[list_ids]
        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - self._list_starts[list_ids]) % POSTINGS_PER_BLOCK
            == 0
        )
        self._block_max, self._block_last = (
            np.maximum.reduceat(values, block_starts)
            for values in (self._impacts, self._keys)
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list id of each term, or -1 if the term is not indexed."""
        return pc.index_in(terms, value_set=self._terms).fill_null(-1).to_numpy()

    def search(
        self, queries: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return all (query, entry, score) rows that reach a positive threshold. (query, list) pairs must be distinct."""
        cursors = self._list_starts[list_ids]
        matches = [np.zeros((0, 3), np.int64)]
        while len(cursors):
            queries, cursors, pivots = self._pivots(queries, cursors, threshold)
            is_query_start = mark_run_starts(queries)
            query_starts = np.flatnonzero(is_query_start)
            group_ids = np.cumsum(is_query_start) - 1
            entries = self._entries[cursors]
            up_to_pivot = entries <= pivots
            list_keys = self._keys[cursors] - entries

            blocks = np.searchsorted(self._block_last, list_keys + pivots)
            is_candidate = (
                np.add.reduceat(self._block_max[blocks] * up_to_pivot, query_starts)
                >= threshold
            )[group_ids]
            # If the pivot is pruned, no entry can reach the threshold until a block ends or another list contributes.
            block_ends = self._block_last[blocks] - list_keys + 1
            next_candidates = np.minimum.reduceat(
                np.where(up_to_pivot, block_ends, entries), query_starts
            )
            targets = np.where(
                is_candidate, pivots, np.minimum(next_candidates, self._end)[group_ids]
            )
            cursors[up_to_pivot] = np.searchsorted(
                self._keys, (list_keys + targets)[up_to_pivot]
            )

            on_pivot = is_candidate & (self._entries[cursors] == pivots)
            scores = np.add.reduceat(self._impacts[cursors] * on_pivot, query_starts)
            matches.append(
                np.stack((queries[query_starts], pivots[query_starts], scores), 1)[
                    scores >= threshold
                ]
            )
            cursors += on_pivot
            is_active = self._entries[cursors] < self._end
            queries = queries[is_active]
            cursors = cursors[is_active]
        return np.concatenate(matches)

    def _pivots(
        self, queries: np.ndarray, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Sort each query's cursors and find its pivot, the first entry at which the cumulative list upper bounds
        reach the threshold. Queries without a pivot are finished and are dropped."""
        order = np.argsort(
            queries * (self._end + 1) + self._entries[cursors], kind="stable"
        )
        queries, cursors = queries[order], cursors[order]
        is_query_start = mark_run_starts(queries)
        upper_bounds = self._list_max[cursors]
        query_starts = np.flatnonzero(is_query_start)
        group_ids = np.cumsum(is_query_start) - 1
        cumulative = np.cumsum(upper_bounds)
        meets_threshold = (
            cumulative - (cumulative - upper_bounds)[query_starts][group_ids]
            >= threshold
        )
        pivots = np.minimum.reduceat(
            np.where(meets_threshold, self._entries[cursors], self._end), query_starts
        )[group_ids]
        has_pivot = pivots < self._end
        return queries[has_pivot], cursors[has_pivot], pivots[has_pivot]
