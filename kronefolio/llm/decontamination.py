"""Benchmark decontamination: detect benchmark items inside documents.

A sliding window of each item size moves over each text with a stride of one word. Each window gets a SimHash of its
words, weighted by word length, and a multi-index search returns every item within Hamming distance ``radius``. Each
candidate is then verified against the aligned text span using the exact Jaccard similarity of their five-word shingles,
weighted by length and frequency. Case, punctuation and whitespace are ignored.

To limit the number of window sizes, item lengths are rounded down to three significant bits, a reduction of under 20%.
Each item is indexed by its first and last window of that size. Verbatim copies are always found. A copy with several
edits is missed if more than ``radius`` bits differ. Lookup cost grows with the number of items, and drops to about a
third when the radius is two bits smaller.

A single edit can change five shingles and many bits of a short item's fingerprint, so single-edit copies use a separate
exact search. The edit leaves either the first or the last half of the item intact. Prefix and suffix windows of at most
half the item are looked up by exact fingerprint, and the text at each hit is compared with the item word by word.

Documents are never shuffled. The benchmark is sent to the tasks in size-bounded shards, with one scan per shard.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kronefolio.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    materialize_findings,
    valid_text,
    join_findings,
)
from kronefolio.llm.simhash import MAX_WEIGHT, HammingIndex, window_fingerprints
from kronefolio.llm.texts import (
    SHINGLE_WORDS,
    chunk_by_size,
    normalize_texts,
    hash_words,
)
from kronefolio.operators.joins import skewed_join

MIN_SIMILARITY = 0.8
RADIUS = 11
SHARD_BYTES = 1 << 21
# Minimum item length at which any single-word edit leaves at least one shingle intact.
EDITABLE_WORDS = 2 * SHINGLE_WORDS

_SIZE_BITS = 3
_CHUNK_WORDS = 1 << 16
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {"item_hash": pa.int64(), "similarity": pa.float64(), "word_start": pa.int64()}
    )
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``word_start`` for each benchmark item found in a document.

    An item matches if a span of the document reaches ``min_similarity``. Unless that threshold is 1, an item of at
    least ``EDITABLE_WORDS`` words also matches if it appears with one word substituted, inserted or deleted,
    regardless of similarity.

    If several spans match, the most similar is returned, with ties broken by earliest position. Duplicate rows yield
    one result. Null text and text without words never match, on either side. An item shorter than one shingle could
    be any common phrase, so it only matches a document that contains no other words.
    """
    matches = _find_matches(docs, benchmark, min_similarity, radius, shard_bytes)
    items = benchmark.select(
        "item_id", F.xxhash64(valid_text()).alias("item_hash")
    ).distinct()
    with_item_ids = skewed_join(matches, items, ["item_hash"], "inner")
    return with_item_ids.select(
        "doc_id", "item_id", "similarity", "word_start"
    ).distinct()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_items` and return the rest unchanged."""
    matches = _find_matches(docs, benchmark, min_similarity, radius, shard_bytes)
    return join_findings(docs, matches.select(*DOCUMENT_KEY), "anti").select(
        "document.*"
    )


def shingle_weights(words: Sequence[bytes]) -> Counter:
    """Map each shingle to its total byte length across all occurrences."""
    weights = Counter()
    for shingle in map(
        b" ".join, zip(*(words[offset:] for offset in range(SHINGLE_WORDS)))
    ):
        weights[shingle] += len(shingle)
    return weights


def weighted_jaccard(left: Counter, right: Counter) -> float:
    """Return the weighted Jaccard similarity: intersection weight divided by union weight."""
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float,
    radius: int,
    shard_bytes: int,
) -> DataFrame:
    items = (
        benchmark.select(valid_text().alias("text"))
        .distinct()
        .withColumn("item_hash", F.xxhash64("text"))
    )
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    shard_results = []
    for shard_id in range(n_shards):
        shard = items.where(F.pmod("item_hash", F.lit(n_shards)) == shard_id).toArrow()
        matches = _search_shard(valid_text(), shard, min_similarity, radius)
        shard_results.append(
            materialize_findings(
                docs.select(*document_key(), F.inline(matches)), "benchmark-matches"
            )
        )
    return reduce(DataFrame.unionByName, shard_results)


def _search_shard(
    text: Column, items: pa.Table, min_similarity: float, radius: int
) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _ItemIndex(items, min_similarity, radius)
        for texts in batches:
            chunks = chunk_by_size(
                map(bytes.split, normalize_texts(texts)), _CHUNK_WORDS
            )
            yield pa.array(
                [matches for chunk in chunks for matches in index.matches(chunk)],
                _MATCHES_TYPE,
            )

    return search(text)


def _fingerprints(words: list[bytes], sizes: set[int]) -> dict[int, np.ndarray]:
    weights = np.fromiter(map(len, words), np.int64).clip(max=MAX_WEIGHT)
    return dict(
        zip(sizes, window_fingerprints(hash_words(words), weights, list(sizes)))
    )


def _starts_with_within_one_edit(words: list[bytes], item: list[bytes]) -> bool:
    """Check whether ``words`` starts with ``item``, allowing at most one substitution, insertion or deletion."""
    edit_pos = next(
        (pos for pos, (a, b) in enumerate(zip(words, item)) if a != b),
        min(len(words), len(item)),
    )
    suffixes = (
        (edit_pos + 1, item[edit_pos + 1 :]),
        (edit_pos + 1, item[edit_pos:]),
        (edit_pos, item[edit_pos + 1 :]),
    )
    return any(words[pos : pos + len(suffix)] == suffix for pos, suffix in suffixes)


class _ItemIndex:
    """Indexes one benchmark shard: a Hamming index per window size and an exact index per prefix/suffix size."""

    def __init__(self, items: pa.Table, min_similarity: float, radius: int) -> None:
        self._min_similarity = min_similarity
        self._words = dict(
            zip(
                items["item_hash"].to_pylist(),
                map(bytes.split, normalize_texts(items["text"])),
            )
        )
        self._short = defaultdict(list)
        self._windows = defaultdict(list)
        fingerprints = defaultdict(list)
        self._ends = defaultdict(list)
        end_fingerprints = defaultdict(list)
        for item_hash, words in self._words.items():
            if len(words) >= SHINGLE_WORDS:
                remainder = len(words) % (
                    1 << max(len(words).bit_length() - _SIZE_BITS, 0)
                )
                size = len(words) - remainder
                item_fingerprints = _fingerprints(words, {size})[size]
                for offset in {0, remainder}:
                    self._windows[size].append((item_hash, offset))
                    fingerprints[size].append(item_fingerprints[offset])
            elif words:
                self._short[tuple(words)].append((item_hash, 1.0, 0))
            if len(words) >= EDITABLE_WORDS and min_similarity < 1:
                size = max(1 << len(words).bit_length() - 2, SHINGLE_WORDS)
                item_fingerprints = _fingerprints(words, {size})[size]
                for offset in (0, len(words) - size):
                    self._ends[size].append((item_hash, offset))
                    end_fingerprints[size].append(item_fingerprints[offset])
        self._indexes = {
            size: HammingIndex(np.array(values), radius)
            for size, values in fingerprints.items()
        }
        self._end_indexes = {
            size: HammingIndex(np.array(values), 0)
            for size, values in end_fingerprints.items()
        }

    def matches(self, texts: list[list[bytes]]) -> list[list[tuple[int, float, int]]]:
        """Return the (item hash, similarity, word offset) matches for each tokenized text."""
        results = [
            list(self._short.get(tuple(words[:SHINGLE_WORDS]), ())) for words in texts
        ]
        if not self._indexes:
            return results
        bounds = list(accumulate(map(len, texts), initial=0))
        probes = _fingerprints(
            list(chain.from_iterable(texts)), {*self._indexes, *self._end_indexes}
        )
        candidates = self._candidates(self._indexes, self._windows, probes, bounds)
        single_edit_matches = set()
        for (text_idx, item_hash), starts in self._candidates(
            self._end_indexes, self._ends, probes, bounds
        ).items():
            for start in dict.fromkeys(starts):
                if self._is_within_one_edit(
                    texts[text_idx], self._words[item_hash], start
                ):
                    single_edit_matches.add((text_idx, item_hash))
                    # An edit near either end can shift the best-matching span by up to one shingle.
                    candidates[text_idx, item_hash] += range(
                        max(start - SHINGLE_WORDS, 0), start + SHINGLE_WORDS + 1
                    )
        for (text_idx, item_hash), starts in candidates.items():
            similarity, start = self._best_place(
                texts[text_idx], self._words[item_hash], starts
            )
            if (
                similarity >= self._min_similarity
                or (text_idx, item_hash) in single_edit_matches
            ):
                results[text_idx].append((item_hash, similarity, start))
        return results

    @staticmethod
    def _candidates(
        indexes: dict, windows: dict, probes: dict, bounds: list[int]
    ) -> dict[tuple[int, int], list[int]]:
        """Return candidate start offsets per (text index, item hash), ordered by ascending Hamming distance."""
        candidates = defaultdict(list)
        for size, index in indexes.items():
            for _, position, window_idx in sorted(index.search(probes[size])):
                text_idx = bisect_right(bounds, position) - 1
                if position + size <= bounds[text_idx + 1]:
                    item_hash, offset = windows[size][window_idx]
                    candidates[text_idx, item_hash].append(
                        position - bounds[text_idx] - offset
                    )
        return candidates

    @staticmethod
    def _is_within_one_edit(words: list[bytes], item: list[bytes], start: int) -> bool:
        """Check whether a span within one edit of ``item`` begins at ``start`` or ends at ``start + len(item)``."""
        end = start + len(item)
        span = words[max(start, 0) : end + 1]
        reversed_span = words[max(start - 1, 0) : end][::-1]
        return _starts_with_within_one_edit(span, item) or _starts_with_within_one_edit(
            reversed_span, item[::-1]
        )

    @staticmethod
    def _best_place(
        words: list[bytes], item: list[bytes], starts: list[int]
    ) -> tuple[float, int]:
        item_weights, spans = shingle_weights(item), []
        for start in dict.fromkeys(starts):
            offset = max(start, 0)
            spans.append(
                (
                    weighted_jaccard(
                        item_weights, shingle_weights(words[offset : start + len(item)])
                    ),
                    offset,
                )
            )
            if spans[-1][0] == 1:
                break
        return max(spans, key=lambda span: (span[0], -span[1]))
