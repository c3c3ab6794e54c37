"""Working on the words of texts inside tasks."""

import random

import pyarrow as pa
import pytest

from kronefolio.llm import texts


@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_a_function_of_one_word_is_applied_to_all(size):
    words = [f"w{number}" for number in range(size)]
    assert texts.vectorize(str.encode)(
        pa.array(words, pa.string())
    ).to_pylist() == list(map(str.encode, words))


@pytest.mark.parametrize("entries", [30, 1000])
def test_a_memo_computes_each_word_once_until_it_is_full(monkeypatch, entries):
    monkeypatch.setattr(texts, "_MEMO_ENTRIES", entries)
    chance = random.Random(23)
    vocabulary = ["", *(f"ø{number}" for number in range(99))]
    computed = []
    memo = texts.WordCache(
        texts.vectorize(lambda word: computed.append(word) or word.encode())
    )
    for size in (0, 20, 0, 50, 100, 7, 100):
        words = chance.sample(vocabulary, size)
        assert memo(pa.array(words, pa.string())).to_pylist() == list(
            map(str.encode, words)
        )
    assert (len(computed) == len(vocabulary)) == (entries > len(vocabulary))
