"""Tests for benchmark decontamination. The benchmark items and documents are synthetic."""

import random

import numpy as np
import pytest

from kronefolio.llm.decontamination import decontaminate, find_benchmark_items
from kronefolio.llm.queries import benchmark_leaks
from kronefolio.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.corpus import (
    documents,
    mutate_words,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.tables import read_rows


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


def similarity(left_words, right_words):
    left_shingles, right_shingles = (
        [" ".join(words[start : start + 5]) for start in range(len(words) - 4)]
        for words in (left_words, right_words)
    )
    weights = [
        (
            len(shingle) * left_shingles.count(shingle),
            len(shingle) * right_shingles.count(shingle),
        )
        for shingle in {*left_shingles, *right_shingles}
    ]
    return sum(map(min, weights)) / sum(map(max, weights))


def test_sliding_fingerprints_match_per_window_simhash():
    rng = np.random.default_rng(9)
    hashes = rng.integers(0, 2**64, 5000, np.uint64)
    weights = rng.integers(1, 8, 5000)
    hashes[1000:4000], weights[1000:4000] = hashes[0], 7
    votes = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    for window_sizes in ([5, 48], [7, 3000, 6000]):
        for size, fingerprints in zip(
            window_sizes, window_fingerprints(hashes, weights, window_sizes)
        ):
            expected_bits = [
                votes[start : start + size].sum(axis=0) > 0
                for start in range(len(hashes) - size + 1)
            ]
            assert (
                fingerprints.tobytes()
                == np.packbits(
                    np.array(expected_bits, bool), bitorder="little"
                ).tobytes()
            )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] * 2
    probes = [
        rng.choice(fingerprints)
        ^ sum(1 << bit for bit in rng.sample(range(64), n % 14))
        for n in range(3000)
    ]
    pairs = (
        ((probe ^ fingerprint).bit_count(), i, j)
        for i, probe in enumerate(probes)
        for j, fingerprint in enumerate(fingerprints)
    )
    matches = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(probes, np.uint64)
    )
    assert matches == {pair for pair in pairs if pair[0] <= radius}


def test_near_duplicate_detection_matches_brute_force_window_search(spark):
    rng = random.Random(10)
    items = [generate_words(rng, size) for size in range(5, 205, 2)]
    texts = [
        generate_words(rng, 9)
        + mutate_words(rng, item, len(item) % 3)
        + generate_words(rng, 9)
        for item in items
    ]
    max_similarities = [
        max(similarity(item, text[start : start + len(item)]) for start in range(19))
        for item, text in zip(items, texts)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    matches = collect_sorted_tuples(
        find_benchmark_items(docs_df, benchmark_df), "doc_id", "item_id", "similarity"
    )
    single_edit_ids = {
        item_id
        for item_id, item in enumerate(items)
        if len(item) % 3 == 1 and len(item) >= 10
    }
    leaked_ids = [
        item_id
        for item_id, score in enumerate(max_similarities)
        if score >= 0.8 or item_id in single_edit_ids
    ]
    assert matches == [
        (item_id, item_id, pytest.approx(max_similarities[item_id]))
        for item_id in leaked_ids
    ]
    assert (
        collect_sorted_tuples(
            find_benchmark_items(docs_df, benchmark_df, shard_bytes=30_000),
            "doc_id",
            "item_id",
            "similarity",
        )
        == matches
    )


def test_finds_all_copies_with_single_word_edit(spark):
    # The items and their corrupted copies are synthetic test data.
    rng = random.Random(22)
    items, copies = [
        generate_words(rng, size) for size in (10, 11, 15, 16, 20, 31, 32, 48, 70)
    ], []
    for item_id, item in enumerate(items):
        for index in range(len(item)):
            for replacement in (["other"], ["other", item[index]], []):
                copy = item[:index] + replacement + item[index + 1 :]
                copies += [
                    (item_id, copy),
                    (item_id, generate_words(rng, 7) + copy + generate_words(rng, 7)),
                ]
    two_edit_copies = [
        item[:-4] + ["other", item[-3], "other", item[-1]] for item in items[:4]
    ]
    partial_copies = [
        item[: len(item) // 2] + generate_words(rng, 40) for item in items
    ]
    docs_df = documents(
        spark,
        enumerate(
            map(
                " ".join,
                [copy for _, copy in copies] + two_edit_copies + partial_copies,
            )
        ),
    )
    matches_df = find_benchmark_items(
        docs_df, benchmark(spark, enumerate(map(" ".join, items)))
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id") == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(copies)
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark, no_broadcast):
    item = "Which of these four fjords is the deepest, and by how many metres?"
    items = [(1, item), (1, item), (None, item), (2, None), (3, "…"), (4, "Forty two")]
    contaminated_rows = [
        (1, item.upper().replace(" ", " —\n")),
        *[(2, "so " * 80_000 + item + item)] * 2,
        (None, "forty-two!"),
    ]
    clean_rows = [
        (3, item[:30]),
        (4, item[30:]),
        (5, "about forty two of them"),
        (1, "another text"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = benchmark(spark, items)
    expected_matches = [
        (1, 1, 1.0, 0),
        (1, None, 1.0, 0),
        (2, 1, 1.0, 80_000),
        (2, None, 1.0, 80_000),
        (None, 4, 1.0, 0),
    ]
    assert (
        collect_sorted_tuples(find_benchmark_items(docs_df, benchmark_df))
        == expected_matches
    )
    decontaminated_df = decontaminate(docs_df, benchmark_df)
    assert decontaminated_df.dtypes == docs_df.dtypes and collect_sorted_tuples(
        decontaminated_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_empty_tables_produce_no_matches(spark):
    assert (
        decontaminate(
            documents(spark, [(1, "a b c d e f")]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_benchmark_items(
        documents(spark, []), benchmark(spark, [(1, "a b c d e f")])
    ).isEmpty()


def test_finds_benchmark_items_in_sample_data(spark, data_root):
    docs, items = (
        read_rows(f"{data_root}/sf0.01", name) for name in ("documents", "benchmark")
    )
    exact_matches = [
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    ]
    assert exact_matches and collect_sorted_tuples(
        benchmark_leaks(spark, f"{data_root}/sf0.01"), "doc_id", "item_id"
    ) == sort_rows(exact_matches)
