"""Cross-parsing of texts into the longest phrases found in a reference text (Ziv and Merhav, 1993).

The reference text is stored as a suffix automaton. In its transition table, a missing edge leads to the state that
starts a new phrase with that byte, so parsing takes one lookup per byte. The input is split into fixed-size lanes, and
each step is vectorized across them.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np

LANE_BYTES = 512
WARMUP_BYTES = 48

# Random letters and foreign scripts parse into phrases of one to three bytes and rarely reach this length.
LONG_PHRASE_BYTES = 5
# Roughly one sentence: short enough to be monolingual, but too long to match another language by chance.
SEGMENT_BYTES = 128


def suffix_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` and return its edges as (state, byte, next state), rooted at state 0.

    There are at most three edges per byte of text (Blumer et al., 1985).
    """
    edges = [{}]
    suffix_link = [-1]
    depth = [0]
    last = 0
    for byte in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = edges[state][byte]
        if depth[target] > depth[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_link[state]
            suffix_link[target] = suffix_link[last] = clone
    return np.array(
        [
            (state, *edge)
            for state, out_edges in enumerate(edges)
            for edge in out_edges.items()
        ],
        np.int32,
    )


def segment_offsets(texts: Sequence[bytes]) -> np.ndarray:
    """Return text boundaries as segment offsets. Each text has at least one segment, and its last one is partial."""
    return np.cumsum([0, *(len(text) // SEGMENT_BYTES + 1 for text in texts)])


class CrossParser:
    """Parses texts against a reference automaton. Neither may contain a null byte, which is the text delimiter."""

    def __init__(self, automaton: np.ndarray) -> None:
        states, labels, targets = automaton.T
        alphabet = np.unique(labels)
        # Symbol 0 is any byte absent from the reference. State s < width marks a new phrase starting with symbol s.
        symbols = np.zeros(256, np.uint8)
        symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        width = len(alphabet) + 1
        table = np.tile(
            np.arange(width, dtype=np.int32), (width + targets.max() + 1, 1)
        )
        table[width + states, symbols[labels]] = width + targets
        table[:width] = table[table[width]]
        table *= width
        self._symbols = symbols.tobytes()
        self._moves = table.ravel()
        self._opening = width * width

    def parse(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a two-row array: each text's phrase count, and its number of bytes covered by long phrases.

        A byte absent from the reference text counts as its own phrase.
        """
        phrase_counts, covered_bytes = self.parse_stretches(texts)
        return np.array(
            [phrase_counts, np.add.reduceat(covered_bytes, segment_offsets(texts)[:-1])]
        )

    def parse_stretches(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`parse`, but count the bytes in long phrases per ``SEGMENT_BYTES`` segment of each text."""
        joined = b"\0".join(texts)
        joined += bytes(LANE_BYTES - len(joined) % LANE_BYTES)
        lanes = np.frombuffer(joined.translate(self._symbols), np.uint8).reshape(
            -1, LANE_BYTES
        )
        text_starts = list(accumulate((len(text) + 1 for text in texts), initial=0))
        phrase_starts = np.flatnonzero(
            self._phrase_openings(lanes).ravel()[: text_starts[-1]]
        )
        lengths = np.diff(phrase_starts, append=text_starts[-1])
        first_ids = np.searchsorted(phrase_starts, text_starts)
        bounds = segment_offsets(texts)
        segment_starts = np.repeat(
            text_starts[:-1] - bounds[:-1] * SEGMENT_BYTES, np.diff(bounds)
        )
        segment_starts += np.arange(bounds[-1]) * SEGMENT_BYTES
        is_long = lengths >= LONG_PHRASE_BYTES
        phrase_ids = np.searchsorted(phrase_starts, segment_starts, "right") - 1
        prefix_sums = np.cumulative_sum(lengths * is_long, include_initial=True)
        covered_before = (
            prefix_sums[phrase_ids]
            + (segment_starts - phrase_starts[phrase_ids]) * is_long[phrase_ids]
        )
        return np.diff(first_ids) - 1, np.diff(covered_before, append=prefix_sums[-1])

    def _phrase_openings(self, lanes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the symbols that start a phrase.

        Parses from different offsets converge quickly, so each lane speculates its start state by warming up on the
        end of the previous lane. The few mispredicted lanes are reparsed, so the result is exact.
        """
        steps = np.ascontiguousarray(lanes.T)
        start_states = np.zeros(len(lanes), np.int32)
        for symbols in steps[-WARMUP_BYTES:]:
            start_states[1:] = self._moves.take(start_states[1:] + symbols[:-1])
        is_start = np.empty(steps.shape, bool)
        end_states = start_states
        for symbols, step_mask in zip(steps, is_start):
            end_states = self._moves.take(end_states + symbols)
            np.less(end_states, self._opening, out=step_mask)
        table = memoryview(self._moves)
        for lane in np.flatnonzero(start_states[1:] != end_states[:-1]) + 1:
            while lane < len(lanes) and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = state = int(end_states[lane - 1])
                is_start[:, lane] = [
                    (state := table[state + symbol]) < self._opening
                    for symbol in lanes[lane].tolist()
                ]
                end_states[lane] = state
                lane += 1
        return is_start.T
