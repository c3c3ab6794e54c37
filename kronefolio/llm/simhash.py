"""SimHash fingerprints of sliding windows (Charikar, 2002) and exact Hamming-distance search."""

from collections.abc import Sequence

import numpy as np

MAX_WEIGHT = 7

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOW_BATCH_SIZE = 2048


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, sizes: Sequence[int]
) -> list[np.ndarray]:
    """Return the 64-bit fingerprint of every sliding window of each size. Weights must be 1 to ``MAX_WEIGHT``.

    A bit is set if the features whose hashes have that bit outweigh the rest. Prefix sums of these weights make the
    cost per window independent of the window size.
    """
    fingerprints = [
        np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in sizes
    ]
    span = _WINDOW_BATCH_SIZE + max(sizes) - 1
    for start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
        prefix_sums = _cumulative_bit_weights(
            hashes[start : start + span], weights[start : start + span]
        )
        for size, size_fingerprints in zip(sizes, fingerprints):
            windows = size_fingerprints[start : start + _WINDOW_BATCH_SIZE]
            bits = prefix_sums[size : size + len(windows)] > prefix_sums[: len(windows)]
            windows[:] = np.packbits(bits, bitorder="little").view(np.uint64)
    return fingerprints


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a probe (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into four 16-bit blocks, each with its own radius. Exceeding all four radii takes more than
    ``radius`` differing bits, so a match is within the radius of at least one block. Each fingerprint is indexed under
    every value within the radius of each of its blocks, so a probe only looks up its own four block values.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        bit_counts = np.bitwise_count(np.arange(_BLOCK_VALUES))
        for block, values in enumerate(_blocks(fingerprints)[: radius + 1]):
            flip_masks = np.flatnonzero(
                bit_counts <= (radius - block) // _BLOCKS
            ).astype(np.uint16)
            buckets = (values[:, None] ^ flip_masks).ravel()
            counts = np.bincount(buckets, minlength=_BLOCK_VALUES)
            offsets = np.cumulative_sum(counts, include_initial=True).astype(
                np.min_scalar_type(len(buckets))
            )
            postings = (np.argsort(buckets, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((counts > 0, offsets, postings))

    def search(self, probes: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (distance, probe index, stored fingerprint index) for every match within the radius."""
        matches = set()
        for (occupied, offsets, postings), values in zip(self._tables, _blocks(probes)):
            probe_idx = np.flatnonzero(occupied.take(values))
            buckets = values[probe_idx].astype(np.intp)
            cursors = offsets.take(buckets)
            ends = offsets[1:].take(buckets)
            while len(probe_idx):
                stored_idx = postings.take(cursors)
                distances = np.bitwise_count(
                    probes.take(probe_idx) ^ self._fingerprints.take(stored_idx)
                )
                hits = np.flatnonzero(distances <= self._radius)
                matches.update(
                    zip(
                        distances[hits].tolist(),
                        probe_idx[hits].tolist(),
                        stored_idx[hits].tolist(),
                    )
                )
                cursors += 1
                active = np.flatnonzero(cursors < ends)
                probe_idx = probe_idx[active]
                cursors = cursors[active]
                ends = ends[active]
        return matches


def _cumulative_bit_weights(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return per-bit prefix sums, starting at 0, of +weight where the bit is set and -weight where it is not."""
    lane_dtype = np.int16 if 2 * MAX_WEIGHT * len(hashes) < 1 << 15 else np.int32
    bit_weights = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .astype(lane_dtype)
        .view(np.uint64)
    )
    bit_weights *= weights.astype(np.uint64)[:, None]
    # No lane can overflow into the next, so several lanes are summed at once in each 64-bit word.
    totals = np.cumulative_sum(bit_weights, axis=0, include_initial=True).view(
        lane_dtype
    )
    return (
        totals
        + totals
        - np.cumulative_sum(weights, dtype=lane_dtype, include_initial=True)[:, None]
    )


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
