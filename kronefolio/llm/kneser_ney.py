"""One shard of a trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

A trigram (u, v, w) is stored as a context, an integer with v in the high bits and u in the low bits, and a last word w.
Setting u to ``WILDCARD_ID`` gives the bigram (v, w), which has a continuation count: the number of distinct words that
precede it. Contexts sort by middle word, so all the bigram and trigram data for P(w | u, v) is co-located.
"""

from typing import NamedTuple

import numpy as np
import zstandard

ID_BITS = 31
WILDCARD_ID = (1 << ID_BITS) - 1
UNKNOWN, BOUNDARY, FIRST_WORD = range(3)

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])


class Ngrams(NamedTuple):
    """Distinct n-grams, sorted by context and last word."""

    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def trigrams(
    ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context, word id and text index of every token, including the end marker of each non-empty text."""
    ends = lengths.cumsum()[lengths > 0]
    padded = np.insert(ids, np.concatenate([[0, 0], ends]), BOUNDARY)
    first = padded[:-2]
    middle = padded[1:-1]
    last = padded[2:]
    text_indices = np.repeat(
        np.arange(len(lengths), dtype=np.int32), lengths + (lengths > 0)
    )
    return (
        pack_id_pairs(middle, np.where(middle == BOUNDARY, BOUNDARY, first)),
        last,
        text_indices,
    )


def pack_id_pairs(high: np.ndarray, low: np.ndarray | int) -> np.ndarray:
    """Pack each pair of ids into one 64-bit integer."""
    return high.astype(np.int64) << ID_BITS | low


def unpack_id_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the high and low ids packed by :func:`pack_id_pairs`."""
    return pairs >> ID_BITS, pairs & WILDCARD_ID


def count_ngrams(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> Ngrams:
    """Sum the counts by n-gram. Three ids do not fit in 64 bits, so the grouping key uses the context's rank."""
    unique_contexts, ranks = np.unique_inverse(contexts)
    keys = pack_id_pairs(ranks, words)
    order = np.argsort(keys)
    keys, counts = sum_by(keys[order], counts[order])
    ranks, words = unpack_id_pairs(keys)
    return Ngrams(unique_contexts[ranks], words, counts)


def continuation_bigrams(known: Ngrams) -> Ngrams:
    """Return the suffix bigrams of the given trigrams with their continuation counts."""
    pairs, continuation_counts = np.unique_counts(
        pack_id_pairs(known.contexts >> ID_BITS, known.words)
    )
    return Ngrams(pairs | WILDCARD_ID, pairs & WILDCARD_ID, continuation_counts)


def compress(*columns: np.ndarray) -> bytes:
    """Compress equal-length uint32 columns. Byte planes are encoded separately, so small values take few bits."""
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    planes = (
        plane
        for column in columns
        for plane in column.astype("<u4").view(np.uint8).reshape(-1, 4).T
    )
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def decompress(compressed: bytes, num_columns: int) -> np.ndarray:
    """Restore the columns encoded by :func:`compress`."""
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(compressed), np.uint8
    )
    return np.ascontiguousarray(
        planes.reshape(num_columns, 4, -1).transpose(0, 2, 1)
    ).view("<u4")[..., 0]


def sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the values for each. ``keys`` must be sorted."""
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(values, group_starts, dtype=np.int64)


def context_stats(ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct contexts, each with its total count and its number of n-grams with count 1, 2 and 3+."""
    counts = ngrams.counts
    contexts, totals = sum_by(ngrams.contexts, counts)
    bucket_counts = (
        sum_by(ngrams.contexts, mask)[1]
        for mask in (counts == 1, counts == 2, counts > 2)
    )
    return contexts, np.column_stack([totals, *bucket_counts])


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with a count of exactly 1, 2, 3 and 4."""
    return np.bincount(counts.clip(max=5), minlength=6)[1:5]


def discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the :func:`counts_of_counts` of an entire n-gram order."""
    if not histogram.all():
        return _FALLBACK_DISCOUNTS
    count = np.arange(1, 4)
    estimates = (
        count
        - (count + 1)
        * histogram[0]
        / (histogram[0] + 2 * histogram[1])
        * histogram[1:]
        / histogram[:-1]
    )
    return (
        np.concatenate([[0], estimates])
        if (estimates > 0).all()
        else _FALLBACK_DISCOUNTS
    )


class Unigrams:
    """The unigram distribution over a vocabulary of ``size`` ids, based on continuation counts.

    ``num_seen`` words have a nonzero count. ``total`` is the sum of those counts, and ``histogram`` is their
    :func:`counts_of_counts`.
    """

    def __init__(
        self, size: int, num_seen: int, total: int, histogram: np.ndarray
    ) -> None:
        once, twice = histogram[:2]
        self._taken = discounts(histogram)
        self._total = total or 1
        self._even_share = (
            self._taken[1:] @ [once, twice, num_seen - once - twice] if total else 1
        ) / size

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the probabilities of words with these counts, interpolated with the uniform distribution."""
        return (
            counts - self._taken[counts.clip(max=3)] + self._even_share
        ) / self._total


class Shard:
    """The bigram and trigram tables of one shard. ``spread`` holds global statistics for cross-shard contexts."""

    def __init__(
        self, known: Ngrams, spread: np.ndarray, *discounts_by_order: np.ndarray
    ) -> None:
        bigram_discounts, trigram_discounts = discounts_by_order
        self._bigrams = _NgramOrder(
            continuation_bigrams(known), spread, bigram_discounts
        )
        self._trigrams = _NgramOrder(known, spread, trigram_discounts)

    def probabilities(
        self, contexts: np.ndarray, words: np.ndarray, unigram_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(word | context) for each word, given its unigram probability."""
        return np.multiply(*self.factors(contexts, words, unigram_probs))

    def factors(
        self, contexts: np.ndarray, words: np.ndarray, unigram_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Factor each of the :meth:`probabilities` into its context's backoff weight and a residual.

        If this shard has no trigrams for a context, the residual is correct even without that context's statistics.
        """
        # Search in sorted order for CPU cache locality.
        order, (weights, residuals) = np.argsort(contexts), np.empty((2, len(words)))
        contexts, words = contexts[order], words[order]
        bigram_probs = np.multiply(
            *self._bigrams.factors(contexts | WILDCARD_ID, words, unigram_probs[order])
        )
        weights[order], residuals[order] = self._trigrams.factors(
            contexts, words, bigram_probs
        )
        return weights, residuals

    def weights(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's backoff weight: the probability mass left for bigrams, or 1 for an unseen context."""
        return self._trigrams.weights(contexts)


class _NgramOrder:
    def __init__(
        self, known: Ngrams, spread: np.ndarray, discount_table: np.ndarray
    ) -> None:
        contexts, stats = context_stats(known)
        # Global statistics come first, so they override local ones. A trailing sentinel entry handles lookup misses.
        contexts, first_indices = np.unique(
            np.concatenate([spread[:, 0], contexts]), return_index=True
        )
        stats = np.concatenate([spread[:, 1:], stats])[first_indices]
        ngrams = pack_id_pairs(np.searchsorted(contexts, known.contexts), known.words)
        counts = known.counts
        sentinel = np.iinfo(np.int64).max
        self._ngrams = np.append(ngrams, sentinel)
        self._kept = np.append(counts - discount_table[counts.clip(max=3)], 0)
        self._contexts = np.append(contexts, sentinel)
        self._freed = np.append(stats[:, 1:] @ discount_table[1:], 1)
        self._weights = self._freed / np.append(stats[:, 0], 1)

    def weights(self, contexts: np.ndarray) -> np.ndarray:
        return self._weights[_find_sorted(self._contexts, contexts)]

    def factors(
        self, contexts: np.ndarray, words: np.ndarray, backoff_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the backoff weight and residual of each P(word | context), given the lower-order probabilities."""
        context_indices = _find_sorted(self._contexts, contexts)
        discounted_counts = self._kept[
            _find_sorted(self._ngrams, pack_id_pairs(context_indices, words))
        ]
        return (
            self._weights[context_indices],
            backoff_probs + discounted_counts / self._freed[context_indices],
        )


def _find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(keys, queries)
    return np.where(keys[indices] == queries, indices, -1)
