"""Shingle sets and partition-based signatures for set similarity joins (Deng et al., 2015).

Sets in the same size band hash their shingles into the same segments. Suppose two sets differ in at
most H shingles, and one allocates a budget of H + 1 units across its segments, at most two each. By the
pigeonhole principle, some segment then differs by fewer shingles than it has units. A segment's first
unit therefore probes for an exact match of its subset, and the second also probes one deletion away.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starshelf.llm.arrays import (
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from starshelf.llm.words import hash_ngrams, hash_whitespace_tokens

# Signatures are even, so the low bit is free to tag the posting lists of sets that match after one deletion.
DELETION_KEY_TAG = 1
# Having more segments than units lets the allocation pick the cheapest ones.
SEGMENTS_PER_UNIT = 1.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must lie between 50 and 100 percent"
            )

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the size band of each set and of its smallest possible match. Band b ends at 2 ** b shingles."""
        return tuple(
            np.frexp(n - 1)[1].astype(np.int64)
            for n in (sizes, -(-sizes * self.percent // 100))
        )

    def n_segments(self, bands: np.ndarray) -> np.ndarray:
        units = 2.0**bands * (100 - self.percent) / self.percent
        return np.maximum(np.ceil(SEGMENTS_PER_UNIT * units), 1).astype(np.int64)

    def units(
        self, sizes: np.ndarray, max_match_sizes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each set's probe budget: the maximum size of its symmetric difference with a match, plus one."""
        match_sizes = (
            sizes * 100 // self.percent if max_match_sizes is None else max_match_sizes
        )
        return (sizes + match_sizes) * (100 - self.percent) // (100 + self.percent) + 1

    def shingles(self, text: pa.Scalar) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of one text as word tuples, without hashing."""
        words = text.as_buffer().to_pybytes().lower().split()
        n = self.shingle_words
        return set(zip(*(words[shift:] for shift in range(min(n, len(words))))))


class ShingleSets(NamedTuple):
    """The sorted shingle hashes of multiple texts, stored as one flat array with offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, row: int) -> np.ndarray:
        return self.shingles[self.offsets[row] : self.offsets[row + 1]]


def build_shingle_sets(texts: pa.Array, similarity: SimilarityConfig) -> ShingleSets:
    words, word_offsets = hash_whitespace_tokens(texts)
    n_words = np.diff(word_offsets)
    padding = similarity.shingle_words - 1
    # Zero-pad between texts so that a text with too few words still produces one shingle.
    starts = word_offsets[:-1] + padding * np.arange(len(texts))
    padded = np.zeros(len(words) + padding * len(texts), np.uint64)
    padded[concat_ranges(starts, n_words)] = words
    counts = np.maximum(n_words - padding, n_words > 0)
    shingles = hash_ngrams(padded, padding + 1)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = mark_run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(shingles[is_first], lengths_to_offsets(is_first)[offsets])


class Segments(NamedTuple):
    """The segments of multiple sets: a signature and owning set per segment, and a segment index per shingle."""

    signatures: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray
    of_shingle: np.ndarray

    def after_deletion(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return self.signatures[self.of_shingle] - (self.shingles << 1)

    def filled(self) -> np.ndarray:
        return self.of_shingle[mark_run_starts(self.of_shingle)]


def partition_sets(
    sets: ShingleSets, rows: np.ndarray, bands: np.ndarray, similarity: SimilarityConfig
) -> Segments:
    """Partition each set in ``rows`` into the segments of its given band.

    A signature is the sum of a per-segment seed and the hashes of the shingles in that segment.
    """
    sizes = sets.sizes[rows]
    counts = similarity.n_segments(bands)
    shingles = sets.shingles[concat_ranges(sets.offsets[rows], sizes)]
    offsets = lengths_to_offsets(counts)
    segment_ids = np.repeat(offsets[:-1], sizes) + (
        (shingles >> 32).view(np.int64) * np.repeat(counts, sizes) >> 32
    )
    sums = mix64(concat_ranges(bands + 1 << 40, counts).view(np.uint64))
    np.add.at(sums, segment_ids, shingles)
    return Segments(
        sums << 1, offsets_to_parent_indices(offsets), shingles, segment_ids
    )


def partition_for_all_bands(
    sets: ShingleSets, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, Segments]:
    """Partition each set for every band in which it can match. A pair is compared in the band of its smaller set.

    Returns the row of each partitioning, whether it is for the band below the set's own, and the segments.
    """
    own_bands, min_bands = similarity.bands(sets.sizes)
    non_empty_rows = np.flatnonzero(sets.sizes)
    lower_band_rows = np.flatnonzero(min_bands < own_bands)
    rows = np.concatenate((non_empty_rows, lower_band_rows))
    is_lower_band = np.arange(len(rows)) >= len(non_empty_rows)
    return (
        rows,
        is_lower_band,
        partition_sets(sets, rows, own_bands[rows] - is_lower_band, similarity),
    )


def build_index_entries(
    sets: ShingleSets, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted index keys of all segments and their one-deletion neighbourhoods, and the row of each key."""
    rows, _, segments = partition_for_all_bands(sets, similarity)
    keys = np.concatenate(
        (segments.signatures, segments.after_deletion() | DELETION_KEY_TAG)
    )
    order = np.argsort(keys)
    return (
        keys[order],
        rows[np.concatenate((segments.owners, segments.owners[segments.of_shingle]))][
            order
        ],
    )


def select_cheapest_probes(
    sets: ShingleSets,
    similarity: SimilarityConfig,
    get_posting_sizes: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate each set's probe budget to the segments with the shortest posting lists.

    Sets must be non-empty. Returns the row and key of each probe, sorted by row.
    """
    segments = partition_sets(
        sets, np.arange(len(sets.sizes)), similarity.bands(sets.sizes)[0], similarity
    )
    exact = segments.signatures
    superset = segments.signatures | DELETION_KEY_TAG
    subset = segments.after_deletion()
    first_cost = get_posting_sizes(exact)
    second_cost = get_posting_sizes(superset) + np.bincount(
        segments.of_shingle, get_posting_sizes(subset), len(exact)
    )
    # A segment's second unit requires its first, so clamp the second cost to be at least the first.
    owners = np.tile(segments.owners, 2)
    order = np.lexsort(
        (np.concatenate((first_cost, np.maximum(first_cost, second_cost))), owners)
    )
    selected = order[
        concat_ranges(
            np.flatnonzero(mark_run_starts(owners[order])), similarity.units(sets.sizes)
        )
    ]
    units = np.bincount(selected % max(len(exact), 1), minlength=len(exact))

    probe_mask = np.concatenate((units > 0, units > 1, units[segments.of_shingle] > 1))
    rows = np.concatenate((owners, segments.owners[segments.of_shingle]))[probe_mask]
    row_order = np.argsort(rows, kind="stable")
    return (
        rows[row_order],
        np.concatenate((exact, superset, subset))[probe_mask][row_order],
    )


class BlockIndex:
    """An inverted signature index over a bounded block of non-empty texts, called its members."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        self._texts, self._similarity = texts, similarity
        sets = build_shingle_sets(texts, similarity)
        self._starts = sets.offsets[:-1]
        self._sizes = sets.sizes
        self._keys, self._members = build_index_entries(sets, similarity)
        self._universe, self._elements, self._uses = np.unique(
            sets.shingles, return_inverse=True, return_counts=True
        )

    def _lists(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self._keys, keys)
        return starts, np.searchsorted(self._keys, keys, "right") - starts

    def _common_elements(self, shingles: np.ndarray, is_member: bool) -> np.ndarray:
        """Return the element ids of a set's shingles that also occur in some other member."""
        indices = np.searchsorted(self._universe, shingles) % len(self._universe)
        return indices[
            (self._universe[indices] == shingles) & (self._uses[indices] > is_member)
        ]

    def _overlaps(self, common_elements: np.ndarray, members: np.ndarray) -> np.ndarray:
        is_common = np.zeros(len(self._universe), bool)
        is_common[common_elements] = True
        elements = self._elements[
            concat_ranges(self._starts[members], self._sizes[members])
        ]
        return np.add.reduceat(
            is_common[elements],
            lengths_to_offsets(self._sizes[members])[:-1],
            dtype=np.int64,
        )

    def links(
        self, queries: pa.Array, predicate: Callable[[int, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[int, ...]]:
        """Yield (query, member, intersection size, union size) for each match, verified on the unhashed shingles.

        ``predicate`` returns a mask of the members to compare with a query. It is re-evaluated after each
        comparison, so its result may change as matches are yielded.
        """
        similarity = self._similarity
        is_self_join = queries is self._texts
        sets = build_shingle_sets(queries, similarity)
        rows, keys = select_cheapest_probes(
            sets, similarity, lambda keys: self._lists(keys)[1]
        )
        starts, lengths = self._lists(keys)
        offsets = np.searchsorted(rows, np.arange(len(queries) + 1))
        for query, size in enumerate(sets.sizes):
            elements = self._common_elements(sets.of(query), is_self_join)
            probes = slice(*offsets[query : query + 2])
            can_match = similarity.holds(
                np.minimum(len(elements), self._sizes), size, self._sizes
            )
            if not can_match.any():
                continue
            candidates = np.flatnonzero(
                np.bincount(
                    self._members[concat_ranges(starts[probes], lengths[probes])]
                )
            )
            candidates = candidates[
                can_match[candidates] & predicate(query, candidates)
            ]
            pending = candidates[
                similarity.holds(
                    self._overlaps(elements, candidates), size, self._sizes[candidates]
                )
            ]
            query_set = similarity.shingles(queries[query]) if len(pending) else set()
            while len(pending):
                member_set = similarity.shingles(self._texts[pending[0]])
                if similarity.holds(
                    overlap := len(query_set & member_set),
                    len(query_set),
                    len(member_set),
                ):
                    yield query, pending[0], overlap, len(query_set) + len(
                        member_set
                    ) - overlap
                pending = pending[1:][predicate(query, pending[1:])]

    def merge_groups(
        self, queries: pa.Array, query_groups: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge the groups of matching texts under their smallest group id, and return the query and member groups.

        Texts already in the same group are skipped, so near-duplicates cost one comparison each, not one per pair.
        """
        labels = np.concatenate((groups, query_groups))
        query_labels = labels[len(groups) :]
        for query, member, *_ in self.links(
            queries, lambda query, members: labels[members] != query_labels[query]
        ):
            min_label, max_label = sorted((query_labels[query], labels[member]))
            labels[labels == max_label] = min_label
        return query_labels, labels[: len(groups)]
