"""Vectorized NumPy word segmentation for whole Arrow batches of comments."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Segmentations whose log probabilities differ by at most this much are treated as tied.
TIE_TOLERANCE = 1e-9
N_CODE_POINTS = 0x110000
ROOT_NODE = -1


def _offsets(lengths: pa.Array) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths.to_numpy(), dtype=np.int64)))


def _find_best_word_starts(scores: Mapping[int, np.ndarray]) -> np.ndarray:
    """Return a mask of the word starts on the most probable path, plus the end of the text.

    Ties favour longer words at earlier positions. The text splits into independent spans at every
    boundary that no candidate word crosses. Backward dynamic programming runs on all spans at once,
    so the number of iterations is only the length of the longest span.
    """
    n_chars = len(scores[1])
    is_start = np.ones(n_chars + 1, bool)
    for length, score in scores.items():
        is_start[np.flatnonzero(score > -np.inf)[:, None] + np.arange(1, length)] = (
            False
        )

    best_suffix_score = np.zeros(n_chars + max(scores))
    word_length = np.ones(n_chars, np.int64)
    positions = np.flatnonzero(is_start[1:])
    while len(positions):
        best_score = np.full(len(positions), -np.inf)
        for length, score in scores.items():
            path_score = score[positions] + best_suffix_score[positions + length]
            word_length[positions[path_score >= best_score - TIE_TOLERANCE]] = length
            best_score = np.maximum(best_score, path_score)
        is_interior = ~is_start[positions]
        best_suffix_score[positions[is_interior]] = best_score[is_interior]
        positions = positions[is_interior] - 1

    positions = np.flatnonzero(is_start[:-1])
    while len(positions):
        positions = positions + word_length[positions]
        positions = positions[~is_start[positions]]
        is_start[positions] = True
    return is_start


class TrieSegmenter:
    """Word segmenter backed by a lexicon trie. Each node is keyed by its parent's ID and its own last character."""

    def __init__(self, word_log_probs: Mapping[str, float], unknown_log_prob: float):
        """Build the trie. ``unknown_log_prob`` is the log probability of a single out-of-vocabulary character."""
        prefixes = list(
            {word[:end] for word in word_log_probs for end in range(1, len(word) + 1)}
        )
        node_ids = {"": ROOT_NODE} | {
            prefix: node_id for node_id, prefix in enumerate(prefixes)
        }
        self._edges = pa.array(
            [
                node_ids[prefix[:-1]] * N_CODE_POINTS + ord(prefix[-1])
                for prefix in prefixes
            ],
            pa.int64(),
        )
        self._node_scores = np.array(
            [word_log_probs.get(prefix, -np.inf) for prefix in prefixes]
        )
        self._unknown = unknown_log_prob

    def cut(self, runs: pa.ListArray, is_han: pa.ListArray) -> pa.ListArray:
        """Segment each comment's script runs into a list of words. Non-Han runs are not split."""
        text = "".join(runs.flatten().to_numpy(zero_copy_only=False))
        run_starts = _offsets(pc.utf8_length(runs.flatten()))
        han_run_ends = run_starts[1:] * is_han.flatten().to_numpy(zero_copy_only=False)
        remaining_chars = np.repeat(han_run_ends, np.diff(run_starts)) - np.arange(
            len(text)
        )

        is_start = _find_best_word_starts(
            self._word_scores(
                np.frombuffer(text.encode("utf-32-le"), "<u4"), remaining_chars
            )
        )
        is_start[:-1] &= remaining_chars > 0
        is_start[run_starts] = True
        word_starts = np.flatnonzero(is_start)

        utf8_bytes = np.frombuffer(text.encode() + b" ", np.uint8)
        byte_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[word_starts].astype(
            np.int32
        )
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)
        )
        list_offsets = np.searchsorted(
            word_starts, run_starts[_offsets(runs.value_lengths())]
        )
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), words)

    def _word_scores(
        self, code_points: np.ndarray, remaining_chars: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map each word length, in ascending order, to the log probability of the word starting at each position."""
        scores = {1: np.full(len(code_points), self._unknown)}
        starts = np.flatnonzero(remaining_chars > 0)
        length = 1
        node_ids = np.full(len(starts), ROOT_NODE)
        while len(starts):
            child_ids = pc.index_in(
                node_ids * N_CODE_POINTS + code_points[starts + length - 1],
                value_set=self._edges,
            )
            starts = starts[child_ids.is_valid().to_numpy(zero_copy_only=False)]
            node_ids = child_ids.drop_null().to_numpy().astype(np.int64)
            if (is_word := self._node_scores[node_ids] > -np.inf).any():
                score = scores.setdefault(length, np.full(len(code_points), -np.inf))
                score[starts[is_word]] = self._node_scores[node_ids[is_word]]
            can_extend = remaining_chars[starts] > length
            starts = starts[can_extend]
            node_ids = node_ids[can_extend]
            length = length + 1
        return scores
