"""A bit-sliced index over one block of integer vectors (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

Slice s of an attribute is the bitmap of rows whose value has bit s set. A weighted sum of attributes is also a set of
slices, computed with bitwise AND, OR and XOR. Its top-k rows are found by scanning from the most significant slice.
"""

import numpy as np


def slice_attributes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each attribute's minimum and bitmaps of the deltas from it, indexed by (slice, attribute, 64-row word)."""
    min_values = values.min(axis=0)
    deltas = np.pad(values - min_values, ((0, -len(values) % 64), (0, 0))).T
    bit_depth = max(int(deltas.max()).bit_length(), 1)
    slices = [
        np.packbits((deltas >> bit & 1).astype(bool), axis=1, bitorder="little")
        for bit in range(bit_depth)
    ]
    return min_values, np.ascontiguousarray(slices).view("<u8")


class SlicedBlock:
    """Index for top-k inner product queries, built from the output of :func:`slice_attributes`."""

    def __init__(self, least: np.ndarray, slices: np.ndarray) -> None:
        # Store complements for negative weights: subtracting a value equals adding its complement minus a constant.
        self._least = least.tolist()
        self._depth = len(slices)
        self._bitmaps = np.stack([slices, ~slices])

    def top(
        self, query: np.ndarray, eligible: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        """Return (row, score) for the ``k`` highest-scoring eligible rows, breaking ties by lowest row index."""
        weights = query[: len(self._least)]
        offset = sum(
            weight * (min_value + (weight < 0) * ((1 << self._depth) - 1))
            for weight, min_value in zip(weights.tolist(), self._least)
        )
        sum_slices = [
            int.from_bytes(bitmap, "little") for bitmap in self._weighted_sum(weights)
        ]
        rows = _top_rows(
            sum_slices,
            int.from_bytes(np.packbits(eligible, bitorder="little"), "little"),
            k,
        )
        return [
            (
                row,
                offset
                + sum(
                    (bitmap >> row & 1) << bit for bit, bitmap in enumerate(sum_slices)
                ),
            )
            for row in rows
        ]

    def _weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Compute the weighted sum by shift-and-add: bit b of a weight adds attribute slice s to output slice b + s."""
        shifts, attributes = np.nonzero(np.abs(weights) >> np.arange(63)[:, None] & 1)
        signs = (weights[attributes] < 0).astype(int)
        sum_slices, carries = [], []
        while carries or len(sum_slices) < shifts.max(initial=0) + self._depth:
            slice_ids = len(sum_slices) - shifts
            mask = (slice_ids >= 0) & (slice_ids < self._depth)
            total, carries = _carry_save_add(
                [
                    self._bitmaps[signs[mask], slice_ids[mask], attributes[mask]],
                    *carries,
                ]
            )
            sum_slices.append(total)
        return sum_slices


def _carry_save_add(
    bitmap_groups: list[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance with full adders (3:2 compressors) and return the sum bitmap and carries."""
    operands = np.concatenate(bitmap_groups)
    carries = []
    while n_adders := len(operands) // 3:
        a = operands[:n_adders]
        b = operands[n_adders : 2 * n_adders]
        c = operands[2 * n_adders : 3 * n_adders]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        operands = operands[2 * n_adders :]
    if len(operands) == 2:
        carries.append(operands[:1] & operands[1:])
    return np.bitwise_xor.reduce(operands), carries


def _top_rows(slices: list[int], eligible: int, k: int) -> list[int]:
    """Return the top ``k`` eligible rows, narrowing candidates slice by slice. Any left at the end are exact ties."""
    selected, candidates = 0, eligible
    for bitmap in reversed(slices):
        with_bit_set = candidates & bitmap
        if (selected | with_bit_set).bit_count() > k:
            candidates = with_bit_set
        else:
            selected = selected | with_bit_set
            candidates = candidates ^ with_bit_set
    rows = []
    for bitmap in (selected, candidates):
        while bitmap and len(rows) < k:
            rows.append((bitmap & -bitmap).bit_length() - 1)
            bitmap &= bitmap - 1
    return rows
