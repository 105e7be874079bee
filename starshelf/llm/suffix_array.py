"""Suffix array and longest common prefix (LCP) array construction for one shard of bytes."""

import numpy as np

from starshelf.llm.arrays import mark_run_starts, sliding_uint64

# Each sort key packs two ranks and a position into one integer, which avoids an indirect sort.
POSITION_BITS = 21
MAX_BYTES = (1 << POSITION_BITS) - 1
INITIAL_SORT_DEPTH = 5


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group, ranked by its position in the array. Sorting a
    group by the ranks ``depth`` bytes ahead doubles the depth. Singleton groups are already sorted and are skipped.
    """
    n = len(data)
    if n > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    order = np.empty(n, np.int64)
    ranks = np.zeros(n + 1, np.int32)
    slots = np.arange(n)
    depth = INITIAL_SORT_DEPTH
    # Include the length in the key to distinguish a suffix that ends from one that continues with zero bytes.
    prefixes = sliding_uint64(data)[:n].byteswap() >> 24 << 24
    keys = prefixes | (np.minimum(n - slots, depth) << POSITION_BITS | slots).view(
        np.uint64
    )
    while len(slots):
        keys.sort()
        suffixes = order[slots] = (keys & MAX_BYTES).view(np.int64)
        is_group_start = mark_run_starts(keys >> POSITION_BITS)
        groups = ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            groups[tied] << POSITION_BITS | ranks.take(suffixes + depth, mode="clip")
        ) << POSITION_BITS | suffixes
        depth *= 2
    return order


def _compute_match_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing wider blocks as fewer pairs remain."""
    n, windows = len(data), sliding_uint64(data)
    limits = n - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    pending, width = np.arange(len(left_starts)), 1
    while len(pending):
        offsets = lengths[pending, None] + 8 * np.arange(width)
        left, right = (
            windows[np.minimum(side[pending, None] + offsets, n)]
            for side in (left_starts, right_starts)
        )
        mismatches = (left ^ right).view(np.uint8) != 0
        has_mismatch = mismatches.any(1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(1), 8 * width)
        pending = pending[~has_mismatch & (lengths[pending] < limits[pending])]
        width = max(min(2 * width, n // (len(pending) + 1)), 1)
    return np.minimum(lengths, limits)


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in ``suffix_array``, based on Kasai et al. (2001).

    In text order, each LCP is at least the previous LCP minus one, and exactly that if the previous
    match was non-empty and the predecessor also advanced by one position. The end of the match is carried
    forward in that case, and bytes are compared only at the remaining (irreducible) positions.
    """
    n = len(data)
    predecessors, starts = np.full(n, n), np.arange(n)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    reducible = np.zeros(n, bool)
    reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~reducible)
    match_ends = np.zeros(n, np.int64)
    match_ends[irreducible] = irreducible + _compute_match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - starts)[suffix_array]
