"""Executor-side helpers for splitting text into words and shingles."""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 22

_MEMO_ENTRIES = 600_000
_ROW_BATCH_SIZE = 256
_WORD_BATCH_SIZE = 8192
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]+"
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

Item = TypeVar("Item")


class WordCache:
    """Memoises a function over arrays of distinct words. The cache is reset when full.

    Words and results are stored in two Arrow arrays, which use far less memory than the equivalent Python objects.
    """

    def __init__(self, func: Callable[[pa.Array], pa.Array]) -> None:
        self._translate = func
        self._words = self._results = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words is None or len(self._words) >= _MEMO_ENTRIES:
            self._words, self._results = words, self._translate(words)
            return self._results
        # Look up the cached words in the input so that the hash table is built on the smaller side.
        input_idx = pc.index_in(self._words, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        ).to_numpy()
        is_miss = cache_idx < 0
        new_words = words.filter(is_miss)
        cache_idx[is_miss] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._translate(new_words)])
        return self._results.take(cache_idx)


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating nulls as empty."""
    encoded = texts.cast(pa.large_binary())
    for start in range(0, len(encoded), _ROW_BATCH_SIZE):
        for text in encoded[start : start + _ROW_BATCH_SIZE].to_pylist():
            yield text or b""


def normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    """Lowercase each text and replace everything except letters, marks and digits with spaces."""
    for start in range(0, len(texts), _ROW_BATCH_SIZE):
        lowercased = pc.utf8_lower(texts[start : start + _ROW_BATCH_SIZE])
        for text in iter_text_bytes(
            pc.replace_substring_regex(lowercased, _NON_ASCII_SEPARATORS, " ")
        ):
            yield text.translate(_PUNCTUATION_TO_SPACE)


def in_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch of non-null texts into slices of about ``size`` bytes, so each slice's words fit in memory.

    Python workers are reused across tasks, so unused Arrow memory is released after the batch.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // size
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]
    pa.default_memory_pool().release_unused()


def translate_words(
    texts: pa.ListArray, func: Callable[[pa.Array], pa.Array]
) -> pa.LargeBinaryArray:
    """Map words to bytes with ``func`` and concatenate the results per text. Each distinct word is mapped once."""
    words = texts.flatten().dictionary_encode()
    _, offsets, data = func(words.dictionary).take(words.indices).buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[texts.offsets.to_numpy()]
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(text_offsets), data]
    )


def vectorize(func: Callable[[str], bytes]) -> Callable[[pa.Array], pa.Array]:
    """Wrap a per-word function to take an Arrow array, converting only one batch at a time to Python objects."""

    def apply_in_batches(words: pa.Array) -> pa.Array:
        batches = (
            words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        )
        results = (map(func, batch.to_numpy(zero_copy_only=False)) for batch in batches)
        return pa.chunked_array(results, pa.large_binary()).combine_chunks()

    return apply_in_batches


def unpack_uint32(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`translate_words` into a flat uint32 array and per-text offsets."""
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64) // 4
    return np.frombuffer(data or b"", "<u4", text_offsets[-1]), text_offsets


def pack_uint32(values: Sequence[int]) -> bytes:
    """Pack values as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(values)}I", *values)


def chunk_by_size(
    items: Iterable[Item], size: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, closing each chunk once its total size reaches ``size``."""
    chunk, total_size = [], 0
    for item in items:
        chunk.append(item)
        total_size += size_fn(item)
        if total_size >= size:
            yield chunk
            chunk, total_size = [], 0
    if chunk:
        yield chunk


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")
