"""Noisy-channel decoding of obfuscated words such as ``1d10t``, ``i d i o t`` and ``idiooot``.

Each input character has a few candidate decodings: itself, a letter it resembles, a word boundary,
or nothing (epsilon). The Viterbi algorithm finds the path through this lattice that minimizes the
channel cost plus the surprisal under the character language model.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starshelf.llm.arrays import (
    mark_run_starts,
    to_binary_array,
    flatten_strings,
    mask_to_spans,
    lengths_to_offsets,
    concat_ranges,
    slice_texts_by_bytes,
)
from starshelf.llm.character_model import (
    SPACE_CODE,
    HISTORY_MASK,
    PUNCTUATION,
    WORD_START_HISTORY,
    to_code_points,
    compute_surprisal,
    code_points_to_symbols,
)
from starshelf.llm.words import is_space

# Maps leetspeak digits and symbols to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Channel cost of each edit, as a negative log probability.
HOMOGLYPH_COST = 1.0
HOMOGLYPH_AS_SPACE_COST = 1.5
SEPARATOR_COST = 0.5
DOUBLED_CHAR_COST = 5.0
ELONGATION_COST = 0.5

EPSILON_SYMBOL = 0
# Longer words are split into chunks (lanes) of this many characters, which are decoded in lockstep.
LANE_CHARS = 48
LANES_PER_BATCH = 4096
LATTICE_BYTES = 1 << 19


def _is_letter(codes: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(codes.view("<U1"))


def _build_lattice(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate decodings and their costs for each character. Every word must end in a space."""
    is_letter = _is_letter(codes)
    is_run_start = mark_run_starts(codes)
    candidates = np.zeros((len(codes), 4), np.uint32)
    costs = np.full((len(codes), 4), np.inf)
    candidates[:, 0], costs[:, 0] = np.where(is_letter, codes, SPACE_CODE), 0
    costs[~is_letter, 1] = SEPARATOR_COST
    for glyph, letters in HOMOGLYPHS.items():
        positions = np.flatnonzero(codes == ord(glyph))
        candidates[positions, 2 : 2 + len(letters)] = list(map(ord, letters))
        costs[positions, : 2 + len(letters)] = (
            HOMOGLYPH_AS_SPACE_COST,
            np.inf,
            *[HOMOGLYPH_COST] * len(letters),
        )
    run_ids = np.cumsum(is_run_start)
    costs[~is_run_start, 1] = np.where(
        np.bincount(run_ids)[run_ids[~is_run_start]] == 2,
        DOUBLED_CHAR_COST,
        ELONGATION_COST,
    )
    costs[offsets[1:] - 1, 1] = np.inf
    return candidates, costs


def viterbi(
    candidates: np.ndarray,
    costs: np.ndarray,
    lane_offsets: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return the minimum-cost decoding of each lane delimited by ``lane_offsets``, without beam pruning."""
    lanes = np.arange(len(lane_offsets) - 1)
    positions, histories, path_costs = (
        lane_offsets[:-1],
        np.full(len(lanes), WORD_START_HISTORY, np.uint64),
        np.zeros(len(lanes)),
    )
    survivors, backpointers = lanes, []
    while len(lanes):
        paths, arcs = np.nonzero(np.isfinite(costs[positions]))
        lanes, positions, histories = lanes[paths], positions[paths], histories[paths]
        outputs, path_costs = (
            candidates[positions, arcs],
            path_costs[paths] + costs[positions, arcs],
        )
        outputs[(outputs == SPACE_CODE) & (histories == WORD_START_HISTORY)] = (
            EPSILON_SYMBOL
        )
        emitting = np.flatnonzero(outputs)
        ngrams = histories[emitting] << 8 | code_points_to_symbols(outputs[emitting])
        path_costs[emitting] += compute_surprisal(counts, ngrams)
        histories[emitting] = np.where(
            outputs[emitting] == SPACE_CODE, WORD_START_HISTORY, ngrams & HISTORY_MASK
        )

        is_final = positions + 1 == lane_offsets[lanes + 1]
        states = lanes << 32 | np.where(is_final, 0, histories.view(np.int64))
        order = np.lexsort((path_costs, states))
        best = order[mark_run_starts(states[order])]
        backpointers.append(
            (
                survivors[paths[best]],
                positions[best],
                outputs[best],
                np.flatnonzero(is_final[best]),
            )
        )
        survivors = np.flatnonzero(~is_final[best])
        active = best[survivors]
        lanes, positions, histories, path_costs = (
            array[active] for array in (lanes, positions + 1, histories, path_costs)
        )

    decoded = np.zeros(len(candidates), np.uint32)
    traced = np.zeros(0, np.int64)
    for parents, positions, outputs, final_states in reversed(backpointers):
        traced = np.concatenate((traced, final_states))
        decoded[positions[traced]], traced = outputs[traced], parents[traced]
    return decoded


def _decode(words: pa.Array, counts: np.ndarray) -> pa.Array:
    codes, offsets = to_code_points(pc.binary_join_element_wise(words, "", " "))
    n_lanes = -(-np.diff(offsets) // LANE_CHARS)
    starts = (
        np.repeat(offsets[:-1], n_lanes)
        + concat_ranges(np.zeros_like(n_lanes), n_lanes) * LANE_CHARS
    )
    (candidates, costs), lane_offsets, decoded = (
        _build_lattice(codes, offsets),
        np.append(starts, len(codes)),
        [],
    )
    for first_lane in range(0, len(starts), LANES_PER_BATCH):
        bounds = lane_offsets[first_lane : first_lane + LANES_PER_BATCH + 1]
        decoded.append(
            viterbi(
                candidates[bounds[0] : bounds[-1]],
                costs[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                counts,
            )
        )
    lines = np.insert(np.concatenate(decoded), offsets[1:-1], ord("\n"))
    return pc.ascii_rtrim_whitespace(
        pa.array(
            lines[lines != EPSILON_SYMBOL].tobytes().decode("utf-32-le").split("\n")
        )
    )


def _split_raw_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on whitespace into words and per-text offsets. Runs of three or more single characters form one word."""
    data, offsets = flatten_strings(texts)
    starts, ends = mask_to_spans(~is_space(data), offsets)
    is_single_char = ends - starts <= 1 + (data[starts] >= 0xC0) + np.isin(
        data[ends - 1], list(b".,;:!?"), kind="table"
    )
    run_starts, run_ends = mask_to_spans(
        is_single_char, np.searchsorted(starts, offsets)
    )
    is_spelled_out = run_ends - run_starts >= 3
    starts = np.delete(
        starts,
        concat_ranges(
            run_starts[is_spelled_out] + 1, (run_ends - run_starts)[is_spelled_out] - 1
        ),
    )
    words = (
        to_binary_array(data, np.append(starts, len(data)))
        .view(pa.string())
        .dictionary_encode()
    )
    return words, np.searchsorted(starts, offsets)


def deobfuscate(texts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Return each text's most likely decoding as space-separated lowercase words. Each distinct word is decoded once."""
    raw_words, word_offsets = _split_raw_words(texts)
    normalized = pc.ascii_trim(
        pc.utf8_lower(raw_words.dictionary), PUNCTUATION + " \t\n\v\f\r"
    ).dictionary_encode()
    codes, offsets = to_code_points(normalized.dictionary)
    is_letter = _is_letter(codes)
    is_repeat = np.append(~mark_run_starts(codes), False)
    is_repeat[offsets] = False
    has_letter, has_alternatives = (
        np.diff(lengths_to_offsets(mask)[offsets]) > 0
        for mask in (is_letter, ~is_letter | is_repeat[:-1])
    )
    ambiguous = normalized.dictionary.filter(has_letter & has_alternatives)
    decoded = [
        _decode(ambiguous[chunk], counts)
        for chunk in slice_texts_by_bytes(ambiguous, LATTICE_BYTES)
    ]
    vocabulary = pc.replace_with_mask(
        normalized.dictionary,
        has_letter & has_alternatives,
        pa.concat_arrays([ambiguous[:0], *decoded]),
    )
    words = vocabulary.take(normalized.indices).take(raw_words.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(word_offsets.astype(np.int32), words), " "
    )
