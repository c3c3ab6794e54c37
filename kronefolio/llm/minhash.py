"""Shingling, MinHash signatures, and a sequential Bayesian similarity test.

Signatures use b-bit MinHash with one byte per minimum (Li and König, 2010). Each band is eight bytes, so a signature
is a row of 64-bit LSH bucket keys. The similarity test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np

from kronefolio.llm.texts import SHINGLE_WORDS, hash_words

BAND_HASHES = 8
BATCH_HASHES = 32
CHUNK_SHINGLES = 1 << 18

_SHINGLES_PER_BATCH = 1 << 15
# Fibonacci hashing constant (2^64 divided by the golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes) -> np.ndarray:
    """Return the sorted 64-bit hashes of the text's distinct shingles.

    Text with too few words for a full shingle yields one shorter shingle. Words are split on ASCII whitespace, and
    only ASCII letters are lowercased.
    """
    word_hashes = hash_words(text.lower().split())
    width = min(len(word_hashes), SHINGLE_WORDS)
    num_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, width):
        shingles = (shingles ^ (shingles >> 32)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + num_shingles
        ]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def bands_needed(threshold: float, miss_probability: float) -> int:
    """Return the minimum band count with a false negative rate of at most ``miss_probability`` at ``threshold``."""
    band_match_probability = _match_probability(threshold) ** BAND_HASHES
    return (
        math.ceil(math.log(miss_probability) / math.log1p(-band_match_probability))
        if band_match_probability < 1
        else 1
    )


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], num_bands: int
) -> np.ndarray:
    """Compute MinHash signatures, with one row of ``num_bands`` bucket keys per shingle set."""
    multipliers = (
        hash_words(b"%d" % seed for seed in range(num_bands * BAND_HASHES)).astype(
            np.uint32
        )
        | 1
    )
    shingle_hashes = ((np.concatenate(shingle_sets) * _HASH_MULTIPLIER) >> 32).astype(
        np.uint32
    ) | 1
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    min_hashes = np.full(
        (len(multipliers), len(shingle_sets)), np.iinfo(np.uint32).max, np.uint32
    )
    for start in range(0, len(shingle_hashes), _SHINGLES_PER_BATCH):
        batch = shingle_hashes[start : start + _SHINGLES_PER_BATCH]
        batch_set_ids, set_offsets = np.unique(
            set_ids[start : start + _SHINGLES_PER_BATCH], return_index=True
        )
        batch_minima = [
            np.minimum.reduceat(batch * multiplier, set_offsets)
            for multiplier in multipliers
        ]
        min_hashes[:, batch_set_ids] = np.minimum(
            min_hashes[:, batch_set_ids], batch_minima
        )
    return np.ascontiguousarray((min_hashes.T * _HASH_MULTIPLIER) >> 56, np.uint8).view(
        "<i8"
    )


class SequentialTest:
    """Compares signatures in batches and prunes pairs that are unlikely to reach the similarity threshold.

    Under a uniform prior, the match rate after m matches in n hashes has the posterior Beta(m + 1, n - m + 1). A pair
    is pruned when the posterior mass at or above the threshold is less than the per-batch share of ``miss_probability``.
    """

    def __init__(
        self, threshold: float, miss_probability: float, num_bands: int
    ) -> None:
        num_hashes = num_bands * BAND_HASHES
        batches = [
            slice(start, min(start + BATCH_HASHES, num_hashes))
            for start in range(0, num_hashes, BATCH_HASHES)
        ]
        match_rate = _match_probability(threshold)
        batch_miss_probability = miss_probability / len(batches)
        self._steps = [
            (batch, _min_matches(batch.stop, match_rate, batch_miss_probability))
            for batch in batches
        ]

    def survivors(
        self, signatures: np.ndarray, probe_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the row indices in ``candidates`` whose similarity to row ``probe_index`` may reach the threshold."""
        hashes = signatures.view(np.uint8)
        match_counts = np.zeros(len(candidates), np.int32)
        for batch, min_matches in self._steps:
            if not len(candidates):
                break
            match_counts += (
                hashes[candidates, batch] == hashes[probe_index, batch]
            ).sum(axis=1, dtype=np.uint8)
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
        return candidates


def _match_probability(similarity: float) -> float:
    """Return the probability that a signature byte matches, allowing for 1/256 collisions between different minima."""
    return similarity + (1 - similarity) / 256


def _min_matches(
    num_hashes: int, match_rate: float, batch_miss_probability: float
) -> int:
    """Return the minimum number of matching hashes a pair needs to avoid being pruned.

    The Beta posterior's mass above ``match_rate`` equals a binomial CDF with one extra trial.
    """
    if match_rate == 1:
        return num_hashes
    trials = num_hashes + 1
    log_pmf = (
        math.log(math.comb(trials, m))
        + m * math.log(match_rate)
        + (trials - m) * math.log1p(-match_rate)
        for m in range(num_hashes)
    )
    return sum(
        posterior < batch_miss_probability
        for posterior in accumulate(map(math.exp, log_pmf))
    )
