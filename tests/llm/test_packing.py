"""Tests for tokenization, chunking and sequence packing."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kronefolio.llm import bins
from kronefolio.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_sequence_offsets,
)
from kronefolio.llm.queries import packed_sequences
from kronefolio.llm.tables import PACKING_TOKENIZER, tokenizer_file
from kronefolio.llm.tokenizing import build_text_encoder
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.tables import read_rows, collect_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def encode_texts(texts, tokenizer_name=PACKING_TOKENIZER):
    encoded = Tokenizer.from_file(tokenizer_file(tokenizer_name)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def expected_pieces(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, encode_texts(text or "" for _, text in rows)
    ):
        for piece, start in enumerate(range(0, len(token_ids) + 1, capacity)):
            chunk = [*token_ids[start : start + capacity], 0][:capacity]
            yield doc_id, piece, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def count_sequence_tokens(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    return list(token_counts.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *map(chr, range(0x260)),
        *" " * 90,
        *"'" * 30,
        *"stdm" * 8,
        *"́ 　Σ漢😀",
        "<|endoftext|>",
    ]
    texts = [
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)),
    ]
    encode = build_text_encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    assert [
        token_ids.tolist() for token_ids in encode(pa.array(texts))
    ] == encode_texts(texts, name)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_adds_bins(lengths):
    packed = bins.pack(lengths, 30)
    assert sorted(item for items in packed for item in items) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in items) <= 30 for items in packed)
    assert len(packed) <= len(bins.best_fit_decreasing(lengths, 30))


@pytest.mark.parametrize(
    "start, fullest",
    [
        pytest.param([[12], [8]], [[8, 12]], id="move"),
        pytest.param([[10, 8], [10, 6], [6]], [[6, 6, 8], [10, 10]], id="one for one"),
        pytest.param(
            [[10, 4, 4], [10, 7], [5]], [[4, 4, 5, 7], [10, 10]], id="two for one"
        ),
    ],
)
def test_each_move_or_swap_type_can_eliminate_a_bin(start, fullest):
    assert sorted(map(sorted, bins.improve(start, 20))) == fullest


def test_local_search_beats_best_fit_when_short_items_are_scarce():
    rng = random.Random(2)
    lengths = [rng.randint(400, 900) for _ in range(3000)]
    assert len(bins.pack(lengths, 2048)) < 0.98 * len(
        bins.best_fit_decreasing(lengths, 2048)
    )


def test_sample_packing_is_near_optimal(spark, data_root):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_rows(f"{data_root}/sf0.01", "documents")
    ]
    pieces = collect_rows(packed_sequences(spark, f"{data_root}/sf0.01"))
    assert sort_rows(
        tuple(piece[name] for name in PIECE_COLUMNS) for piece in pieces
    ) == sort_rows(expected_pieces(rows, 2048))
    token_counts = count_sequence_tokens(pieces)
    assert (
        max(token_counts) <= 2048 and len(token_counts) < sum(token_counts) / 2048 + 2
    )


def test_edge_case_token_ids_round_trip_through_packing(spark, no_broadcast):
    rows = make_edge_case_rows()
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path, 512, group_pieces=3, with_ids=True
    )
    assert collect_sorted_tuples(packed_df, *PIECE_COLUMNS) == sort_rows(
        expected_pieces(rows, 512)
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    pieces = collect_rows(packed_df)
    assert max(count_sequence_tokens(pieces)) == 512
    for piece in pieces:
        assert (
            sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
            == piece["ids"]
        )


def test_equal_length_pieces_fill_all_sequences_across_groups(spark):
    pieces_df = spark.range(4000).selectExpr("id AS piece_no", "10L AS length")
    piece_counts = Counter(
        row["sequence_id"]
        for row in assign_sequence_offsets(pieces_df, 100, group_pieces=200).collect()
    )
    assert list(piece_counts.values()) == [10] * 400


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_file(PACKING_TOKENIZER)
    ).isEmpty()
