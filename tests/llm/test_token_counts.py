"""Tests that validate token counts against reference tokenizers."""

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from kronefolio.llm.__main__ import main
from kronefolio.llm.queries import unigram_token_counts
from kronefolio.llm.tables import COUNTING_VOCABULARY, PACKING_TOKENIZER, tokenizer_file
from kronefolio.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.tables import read_rows


def load_reference_tokenizer(vocabulary):
    reserved = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256 * vocabulary.byte_fallback)),
    ]
    pieces = [*((piece, 0.0) for piece in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(
        models.Unigram(pieces, unk_id=0, byte_fallback=vocabulary.byte_fallback)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def count_reference_tokens(rows, vocabulary):
    encoded = load_reference_tokenizer(vocabulary).encode_batch(
        [text or "" for _, text in rows]
    )
    return sort_rows(
        (doc_id, len(encoding)) for (doc_id, _), encoding in zip(rows, encoded)
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("step", [1.0, 0.1])
def test_tie_breaking_and_unknown_characters_match_reference_tokenizer(
    spark, byte_fallback, step
):
    rng = random.Random(17)
    pieces = [
        "▁",
        "a",
        "b",
        *("".join(rng.choices("▁aabbc漢", k=rng.randint(2, 4))) for _ in range(80)),
    ]
    scores = {piece: -step * (len(piece) + rng.randint(0, 1)) for piece in pieces}
    texts = [
        "".join(rng.choices("aaaabbbbc漢é ▁\n", k=rng.randrange(30)))
        for _ in range(3000)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert collect_sorted_tuples(
        count_tokens(documents(spark, rows), vocabulary)
    ) == count_reference_tokens(rows, vocabulary)


def test_sample_counts_match_reference_tokenizer(spark, data_root):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_rows(f"{data_root}/sf0.01", "documents")
    ]
    vocabulary = UnigramVocabulary.load(tokenizer_file(COUNTING_VOCABULARY))
    assert collect_sorted_tuples(
        unigram_token_counts(spark, f"{data_root}/sf0.01")
    ) == count_reference_tokens(rows, vocabulary)


def test_vocabulary_load_requires_unigram_model(tmp_path):
    path = str(tmp_path / "tokenizer.json")
    load_reference_tokenizer(UnigramVocabulary({"▁a": -1.5})).save(path)
    assert UnigramVocabulary.load(path) == UnigramVocabulary({"<unk>": 0.0, "▁a": -1.5})
    with pytest.raises(ValueError, match="BPE"):
        UnigramVocabulary.load(tokenizer_file(PACKING_TOKENIZER))


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(documents(spark, []), UnigramVocabulary({"a": -1.0})).collect()
        == []
    )


def test_cli_writes_parquet_output(spark, data_root, tmp_path):
    main(["unigram_token_counts", f"{data_root}/sf0.001", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_rows(f"{data_root}/sf0.001", "documents")
    )
