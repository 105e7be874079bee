"""Build a suffix automaton for a reference text (the exemplar) and greedily parse many texts against it."""

from typing import NamedTuple

import numpy as np

from starshelf.llm.arrays import lengths_to_offsets, concat_ranges

# Texts are split into lanes of this many bytes, which are parsed in lockstep. Each lane starts a new phrase.
LANE_BYTES = 256
# This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF


class SuffixAutomaton(NamedTuple):
    """The transitions of a suffix automaton, which recognizes a text's substrings. State 0 is the initial state."""

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray


def build_automaton(exemplar: bytes) -> SuffixAutomaton:
    """Build a suffix automaton with the online algorithm of Blumer et al. (1985).

    The result has fewer than two states and three transitions per input byte.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, depth: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for byte in exemplar:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (source, label, target)
        for source, outgoing in enumerate(transitions)
        for label, target in outgoing.items()
    ]
    return SuffixAutomaton(*np.array(edges, np.int32).reshape(-1, 3).T.copy())


def to_lanes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded lanes. Return a matrix with one column per lane, and each text's column offset."""
    sizes = np.diff(offsets)
    lane_offsets = lengths_to_offsets(-(-sizes // LANE_BYTES))
    lanes = np.full(lane_offsets[-1] * LANE_BYTES, PAD_BYTE, np.uint8)
    lanes[concat_ranges(lane_offsets[:-1] * LANE_BYTES, sizes)] = data
    return np.ascontiguousarray(lanes.reshape(-1, LANE_BYTES).T), lane_offsets


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense transition table and a byte-to-column lookup. A missing transition starts a new phrase.

    The first rows, one per column, are restart states for a phrase that has just started with that column's
    byte. The automaton's states follow. Entries are row offsets into the flattened table.
    """
    alphabet = automaton.labels[automaton.sources == 0]
    width = len(alphabet) + 2
    byte_to_column = np.full(256, width - 2, np.int32)
    byte_to_column[alphabet], byte_to_column[PAD_BYTE] = (
        np.arange(len(alphabet)),
        width - 1,
    )
    restart_states = np.append(np.arange(width - 1), width).astype(np.int32) * width
    table = np.tile(restart_states, (width + automaton.targets.max(initial=0) + 1, 1))
    table[width + automaton.sources, byte_to_column[automaton.labels]] = (
        width + automaton.targets
    ) * width
    table[: len(alphabet)] = table[width + automaton.targets[automaton.sources == 0]]
    return table, byte_to_column


def count_phrases(automaton: SuffixAutomaton, lanes: np.ndarray) -> np.ndarray:
    """Greedily parse each lane into longest substrings of the exemplar and return the phrase counts.

    A byte that does not occur in the exemplar counts as one phrase.
    """
    table, byte_to_column = _build_transition_table(automaton)
    flat_table = table.ravel()
    restart_rows_end = table.shape[1] ** 2
    states = np.full(lanes.shape[1], (table.shape[1] - 2) * table.shape[1], np.int32)
    phrase_counts = np.zeros(lanes.shape[1], np.int16)
    for current_bytes in lanes:
        states = flat_table.take(states + byte_to_column.take(current_bytes))
        phrase_counts += states < restart_rows_end
    return phrase_counts
