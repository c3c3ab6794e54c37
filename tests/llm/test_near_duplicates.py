"""Tests for near-duplicate detection."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from kronefolio.llm.crowds import count_exclusive_shingles, prune_candidates
from kronefolio.llm.minhash import SequentialTest, bands_needed, compute_signatures
from kronefolio.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from kronefolio.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    documents,
    mutate_words,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted_tuples,
)
from tests.tables import read_rows
from tests.work import measure


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_by_brute_force(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and 0 < 85 * max(len(left), len(right)) <= 100 * min(
            len(left), len(right)
        ):
            if 185 * len(left & right) >= 85 * (len(left) + len(right)):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    return [
        sort_rows(row for row, label in zip(rows, labels) if label == cluster_id)
        for cluster_id in set(labels)
    ]


def expected(rows):
    return sort_rows(
        (doc_id, len(get_shingles(text)), cluster[0][0], doc_id == cluster[0][0])
        for cluster in cluster_by_brute_force(rows)
        for doc_id, text in cluster
    )


def test_minhash_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(11)
    bands = bands_needed(0.85, 1e-6)
    sequential_test = SequentialTest(0.85, 1e-6, bands)
    pass_counts = {170: 0, 100: 0}
    for overlap in [*pass_counts] * 300:
        union = rng.integers(0, 2**64, 200, np.uint64)
        pair = compute_signatures(
            [union[: 100 + overlap // 2], union[100 - overlap // 2 :]], bands
        )
        pass_counts[overlap] += (pair[0] == pair[1]).any() and len(
            sequential_test.survivors(pair, 0, np.array([1]))
        )
    assert pass_counts == {170: 300, 100: 0}


def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, no_broadcast
):
    rng = random.Random(12)
    base = generate_words(rng, 160)
    chain_words = generate_words(rng, 400)
    exact = [f"w{i}" for i in range(104)]
    cluster = [mutate_words(rng, base, rng.randint(1, 4)) for _ in range(150)]
    variants = [mutate_words(rng, member, 1) for member in cluster[:60]]
    chain = [chain_words[start : start + 120] for start in range(0, 280, 7)]
    borderline = [exact, exact[:89], [*exact[:16:-1], "x"], exact[::-1]]
    texts = [
        *map(" ".join, cluster + variants + chain + borderline),
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *((doc_id, texts[0]) for doc_id in range(1000, 1150)),
        *make_edge_case_rows(),
    ]
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows), block_shingles=15_000)
    ) == expected(rows)


def test_shuffle_volume_is_linear_in_cluster_size(spark, no_broadcast):
    rng, size = random.Random(13), 3000
    base = generate_words(rng, 100)
    rows = enumerate(
        map(" ".join, [*(mutate_words(rng, base, 1) for _ in range(size)), base])
    )
    with measure(spark) as metrics:
        assert collect_sorted_tuples(
            find_near_duplicates(documents(spark, rows))
            .select("component_id")
            .distinct()
        ) == [(0,)]
    assert metrics.shuffled_rows < 300 * size


def generate_texts_with_shared_passage(rng, size, suffix_lengths):
    passage = generate_words(rng, 160)
    return [
        " ".join(passage + generate_words(rng, rng.choice(suffix_lengths)))
        for _ in range(size)
    ]


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, no_broadcast):
    size = 2000
    texts = generate_texts_with_shared_passage(random.Random(20), size, range(18, 30))
    rows = enumerate([*texts, *(f"{text} more" for text in texts[:100])])
    with measure(spark) as metrics:
        actual = collect_sorted_tuples(
            find_near_duplicates(documents(spark, rows), block_shingles=20_000),
            "doc_id",
            "component_id",
        )
    assert actual == [(doc_id, doc_id % size) for doc_id in range(size + 100)]
    assert metrics.shuffled_rows < 700 * size


@pytest.mark.parametrize(
    "own_words", [range(5, 40), [*range(14, 30)] * 4 + [2], range(16, 30)]
)
def test_pruning_keeps_both_endpoints_and_a_probe_for_every_edge(spark, own_words):
    texts = generate_texts_with_shared_passage(random.Random(21), 150, own_words)
    shingle_sets = [get_shingles(text) for text in texts]
    rows = [
        (node % 2, node, len(shingle_sets[node]), node, node > 1, text)
        for node, text in enumerate(texts)
    ]
    candidates_df = spark.createDataFrame(
        rows, ["group", "node", "n_shingles", "component", "is_probe", "text"]
    )
    is_probe = dict(
        collect_sorted_tuples(
            prune_candidates(
                candidates_df.drop("text"), candidates_df, Fraction(85, 100)
            ),
            "node",
            "is_probe",
        )
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if i % 2 == j % 2 and 100 * len(left & right) >= 85 * len(left | right):
            assert is_probe[i] | is_probe[j]
    assert sum(is_probe.values()) < len(texts) / 3


def test_counts_shingles_exclusive_to_one_component(spark, no_broadcast):
    rng = random.Random(22)
    rows = [
        (node, node // 3, " ".join(rng.choices("abcd", k=rng.randint(1, 40))))
        for node in range(90)
    ]
    other_shingles = [
        set().union(
            *(get_shingles(text) for _, other, text in rows if other != current)
        )
        for current in range(30)
    ]
    counts = [
        (node, len(get_shingles(text) - other_shingles[component]))
        for node, component, text in rows
    ]
    result_df = count_exclusive_shingles(
        spark.createDataFrame(rows, ["node", "component", "text"]).repartition(3)
    )
    assert collect_sorted_tuples(result_df) == [row for row in counts if row[1]]


def test_repeating_decimal_threshold_is_compared_exactly(spark):
    words = [f"w{i}" for i in range(9004)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:6004])),
        (3, " ".join(words[-6003:])),
    ]
    result_df = find_near_duplicates(documents(spark, rows), threshold=2 / 3)
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_deduplication_keeps_one_row_per_cluster(spark, no_broadcast):
    text = " ".join(generate_words(random.Random(14), 200))
    rows = [
        (5, text),
        (5, f"{text} more"),
        (None, text),
        (7, text.upper()),
        (8, ""),
        (8, ""),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        (cluster[0][0],) for cluster in cluster_by_brute_force(list(set(rows)))
    )


def test_sample_components_match_brute_force(spark, data_root):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_rows(f"{data_root}/sf0.01", "documents")
    ]
    assert collect_sorted_tuples(
        near_duplicate_components(spark, f"{data_root}/sf0.01")
    ) == expected(rows)


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
