"""Tests for exact top-k vector search."""

import math
import random

import numpy as np
import pytest

from kronefolio.llm.bit_slices import SlicedBlock, slice_attributes
from kronefolio.llm.queries import best_matching_vectors
from kronefolio.llm.vector_search import build_index, quantise, search
from tests.llm.corpus import collect_sorted_tuples, with_conflicting_columns
from tests.tables import read_rows


def find_neighbours_by_brute_force(rows, is_query, k):
    valid_rows = [
        (i, x)
        for i, x in rows
        if None not in (i, x) and all(c is not None and abs(c) < 1e9 for c in x)
    ]
    vectors = [
        (vec_id, tuple(math.floor(256 * component) for component in vector))
        for vec_id, vector in valid_rows
    ]
    neighbours = []
    for query_id, query in sorted({row for row in vectors if is_query(row[0])}):
        scores = sorted(
            (-math.sumprod(query[: len(x)], x[: len(query)]), i)
            for i, x in vectors
            if i != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return neighbours


def make_quantised_vectors(spark, rows):
    return quantise(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )


@pytest.mark.parametrize(
    "rows, reach", [(1, 1), (63, 1), (64, 2), (65, 300), (500, 1), (200, 10**8)]
)
def test_bit_sliced_block_returns_top_k_inner_products(rows, reach):
    rng = np.random.default_rng(rows)
    values = rng.integers(-reach, reach + 1, (rows, 7))
    block = SlicedBlock(*slice_attributes(values))
    for query in [np.zeros(7, int), *rng.integers(-reach, reach + 1, (20, 7))]:
        eligible, scores = rng.random(rows) < 0.9, values @ query
        top_rows = sorted(np.flatnonzero(eligible), key=lambda row: -scores[row])[:5]
        assert sorted(block.top(query, eligible, 5)) == [
            (row, scores[row]) for row in sorted(top_rows)
        ]


def test_multi_block_search_matches_brute_force_with_edge_cases_and_ties(spark):
    rng = random.Random(18)
    rows = [
        (vec_id, [rng.randint(-3, 3) / 300 for _ in range(4)])
        for vec_id in range(-20, 150)
    ]
    rows += [(vec_id, [0.01] * 4) for vec_id in range(200, 300)]
    edge_cases = [
        None,
        [],
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
        [0.5],
        [0.0] * 6 + [9.0],
        [-4000.0] * 4,
    ]
    rows += [
        *zip(range(300, 400, 10), edge_cases),
        (None, [9.0] * 4),
        *[(400, [0.0, 0.0, -0.3, 0.2])] * 2,
    ]
    vectors_df = make_quantised_vectors(spark, rows)
    result_df = search(
        build_index(vectors_df, block_vectors=40),
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        block_queries=8,
    )
    assert collect_sorted_tuples(result_df) == find_neighbours_by_brute_force(
        rows, lambda vec_id: vec_id % 10 == 0, 5
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_search_handles_fewer_than_k_candidates(spark, size):
    rows = [(vec_id, [1.0, float(vec_id)]) for vec_id in range(size)]
    vectors_df = make_quantised_vectors(spark, rows)
    assert collect_sorted_tuples(
        search(build_index(vectors_df), vectors_df, 5)
    ) == find_neighbours_by_brute_force(rows, lambda _: True, 5)


def test_sample_search_has_full_recall(spark, data_root):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(f"{data_root}/sf0.1", "embeddings")
    ]
    result_df = best_matching_vectors(spark, f"{data_root}/sf0.1")
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(result_df) == find_neighbours_by_brute_force(
        rows, lambda vec_id: vec_id % 50 == 0, 5
    )


def test_duplicate_rows_are_distributed_across_blocks(spark):
    duplicates_df = spark.range(0, 640, numPartitions=32).selectExpr(
        "7L AS vec_id", "array(0.5, 0.25) AS embedding"
    )
    block_sizes = [
        len(ids)
        for (ids,) in build_index(quantise(duplicates_df), block_vectors=80)
        .select("vec_ids")
        .collect()
    ]
    assert sum(block_sizes) == 640 and max(block_sizes) <= 200
