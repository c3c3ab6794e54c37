"""Tests for the general-purpose DataFrame operators."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kronefolio.operators import timeseries
from kronefolio.operators.columns import normalize_text_columns
from kronefolio.operators.fuzzy import candidate_pairs, find_nearest_matches
from kronefolio.operators.graph import connected_components
from kronefolio.operators.joins import lookup, skewed_join, sparse_join
from kronefolio.operators.merge import upsert, upsert_versioned
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.operators.tiles import TILE_KEY, assign_tiles
from kronefolio.session import settings
from tests.brute_force import edit_distance, group_rows
from tests.compare import assert_tables_equal
from tests.tables import june, collect_rows


@pytest.fixture
def series(spark):
    rows = [
        ("a", june(1), None, 1),
        ("a", june(2), 5, None),
        ("a", june(5), None, 3),
        ("b", june(4), 7, 7),
    ]
    return spark.createDataFrame(rows, "name string, date date, x int, y int")


@pytest.mark.parametrize("join", [skewed_join, sparse_join])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_joins_match_standard_join(spark, no_broadcast, join, how, null_safe):
    left_df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "id", "decode(id % 3, 0, 0, 1, NULL, id) AS key"
    )
    right_df = spark.range(100).selectExpr("nullif(id % 50, 7) AS key", "id AS value")
    renamed_df = right_df.withColumnRenamed("key", "other")
    expected_df = left_df.join(
        renamed_df, F.expr("key <=> other" if null_safe else "key = other"), how
    ).drop("other")
    assert_tables_equal(join(left_df, right_df, ["key"], how, null_safe), expected_df)


@pytest.mark.parametrize("join", [lookup, skewed_join, sparse_join])
def test_int_and_long_join_keys_match(spark, no_broadcast, join):
    left_df = spark.range(0, 100, numPartitions=4).selectExpr("1 AS key")
    assert (
        join(left_df, spark.range(2).selectExpr("id AS key"), ["key"], "inner").count()
        == 100
    )


def test_skewed_join_spreads_duplicate_rows_across_partitions(spark, no_broadcast):
    left_df = spark.range(0, 48_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    right_df = spark.range(48_000).selectExpr("id AS key", "id AS value")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        partition_counts = (
            skewed_join(left_df, right_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 48_000 / 8


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr(
        "nullif(id, 0) AS key", "IF(id = 10, -0.0d, 0.0d) AS zero"
    )
    keys_df = spark.range(0, 200_000, 10).selectExpr(
        "nullif(id, 0) AS key", "0.0d AS zero"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["key", "zero"])
    assert unmatched_df.filter("key IS NULL OR key % 10 = 0").isEmpty()
    assert 200_000 - unmatched_df.count() == candidates_df.count() < 20_020


def test_skewed_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skewed_join(spark.range(1), spark.range(1), ["id"], "full")


def test_upserts(spark):
    schema = "key string, value string, version int"
    target_df = spark.createDataFrame(
        [("a", "old", 1), ("a", "old", 2), (None, "old", None), ("c", "old", 1)], schema
    )
    source_df = spark.createDataFrame(
        [("a", None, 1), (None, "new", None), ("d", "new", 1)], schema
    )
    expected = [
        ("a", None, 1),
        ("a", None, 1),
        (None, "new", None),
        ("c", "old", 1),
        ("d", "new", 1),
    ]
    assert_tables_equal(upsert(target_df, source_df, ["key"]), expected)
    expected_versioned = [
        ("a", "old", 1, "kept"),
        ("a", None, 1, "updated"),
        (None, "old", None, "kept"),
        ("c", "old", 1, "kept"),
        ("d", "new", 1, "inserted"),
    ]
    assert_tables_equal(
        upsert_versioned(target_df, source_df, ["key"]), expected_versioned
    )


def test_forward_fill_is_independent_per_column_and_series(series):
    aligned_df = timeseries.align_to_calendar(
        timeseries.date_spine(series, ["name"]), series
    )
    expected = [
        ("a", june(1), None, 1),
        *(("a", june(n), 5, 1) for n in (2, 3, 4)),
        ("a", june(5), 5, 3),
    ]
    assert_tables_equal(
        timeseries.forward_fill(aligned_df, ["x", "y"], by=["name"]),
        [*expected, ("b", june(4), 7, 7)],
    )


def test_carry_forward_stops_at_end_date(series):
    filled_df = timeseries.carry_forward(series, ["name"], until=F.lit(june(3)))
    assert_tables_equal(
        filled_df.select("date", "as_of"),
        [(june(1), june(1)), (june(2), june(2)), (june(3), june(2))],
    )


def test_latest_rows_keeps_ties(series):
    assert_tables_equal(
        timeseries.latest_rows(series.union(series)), [("a", june(5), None, 3)] * 2
    )


def test_lookback_defaults_to_current_date(spark):
    dates_df = spark.sql(
        "SELECT age, current_date() - age AS date FROM VALUES (-9), (3), (9) AS ages(age)"
    )
    assert_tables_equal(
        timeseries.within_lookback(dates_df, days=5).select("age"), [(-9,), (3,)]
    )


def test_only_string_columns_are_normalized(spark):
    df = spark.createDataFrame(
        [("\xa0 a b\n", " \t", 0)], "text string, blank string, number int"
    )
    assert_tables_equal(normalize_text_columns(df, df.columns), [("a b", None, 0)])


def test_each_pair_in_group_is_assigned_to_exactly_one_tile(spark):
    members_df = spark.range(70).selectExpr("id", "id < 64 AS in_large")
    tiles = group_rows(
        collect_rows(assign_tiles(members_df, ["in_large"], "id", 8)),
        "in_large",
        *TILE_KEY,
    )
    pair_counts = Counter(
        frozenset((a["id"], b["id"]))
        for (_, low_block, high_block), tile in tiles.items()
        for a, b in combinations(tile, 2)
        if low_block == high_block or a["block"] != b["block"]
    )
    assert pair_counts == Counter(
        map(frozenset, [*combinations(range(64), 2), *combinations(range(64, 70), 2)])
    )
    assert max(map(len, tiles.values())) <= 32


@pytest.mark.parametrize("remainder_edges", [0, 50, 10_000])
def test_connected_components_finds_chain_star_and_pair(spark, remainder_edges):
    chain = [(n, n + 1) for n in range(300)]
    star = [(n, 1000) for n in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1), (-5, -5), (-6, None)], "src long, dst long"
    )
    components = group_rows(
        collect_rows(connected_components(edges_df, remainder_edges)), "component"
    ).values()
    component_nodes = sorted(
        sorted(row["node"] for row in component) for component in components
    )
    assert component_nodes == [[-2, -1], list(range(301)), list(range(1000, 1200))]


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index] + rng.choice(["", "a", "b"]) + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("is_crowded", [True, False])
def test_nearest_matches_agree_with_brute_force_search(spark, is_crowded):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab솔🙂", k=rng.randrange(12))) for _ in range(1100)]
    query_texts, candidates = sorted(set(texts[:500])), texts[500:]
    if not is_crowded:
        candidates = ["".join(rng.choices("aaab\0", k=25)) for _ in range(80)]
        query_texts = sorted({add_typos(rng, text) for text in candidates * 2})
    nearest_matches = [
        (
            text,
            *min(
                (edit_distance(text, candidate), rank)
                for rank, candidate in enumerate(candidates)
            ),
        )
        for text in query_texts
    ]
    result_df = find_nearest_matches(
        spark.createDataFrame(zip(query_texts), "text string"),
        spark.createDataFrame(enumerate(candidates), "rank long, text string"),
    )
    assert_tables_equal(result_df, [row for row in nearest_matches if row[1] <= 2])


@pytest.mark.parametrize("names", [200, 400])
def test_candidate_pairs_scale_linearly_with_long_common_prefix(
    spark, no_broadcast, names
):
    candidates_df = spark.range(names).selectExpr(
        "id AS rank", "concat(repeat('stem ', 150), md5(string(id))) AS text"
    )
    assert (
        names
        <= candidate_pairs(
            candidates_df.selectExpr("concat(text, '!') AS text"), candidates_df
        ).count()
        <= 2 * names
    )


def test_exact_match_excludes_other_candidates(spark):
    candidates_df = spark.range(100).selectExpr(
        "id AS rank", "concat('fund ', id) AS text"
    )
    assert_tables_equal(
        candidate_pairs(candidates_df.select("text"), candidates_df),
        candidates_df.select("text", "rank"),
    )
