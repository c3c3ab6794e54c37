"""Exact nearest-match search within an edit distance of two, without a cross join.

Two strings within that distance become equal after deleting at most two characters from each (FastSS: Bocek, Hunt
and Stiller, 2007), so the search is an equi-join on deletion variants. Deleting at the first and last mismatch is
always sufficient, so variants are generated only at a string's *mismatch positions*: where it diverges from a string
on the other side of the join after a common prefix or suffix. A shared prefix or suffix adds none, whatever its length.

Candidates that produce the same variant from the same deletion positions are equidistant from any query matching them
that way. Only the one with the lowest rank is kept, so join fan-out does not grow with the number of candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.operators.joins import sparse_join
from kronefolio.operators.merge import union_all
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.operators.sizing import ensure_parallelism
from kronefolio.sinks.scratch import materialize

MAX_EDITS = 2


def find_nearest_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the nearest candidate's ``rank`` and edit ``distance`` for each distinct ``text`` in ``queries``.

    ``candidates`` must have a ``text`` and a unique integer ``rank``. Ties are broken by lowest rank. Queries with
    no candidate within ``MAX_EDITS`` are omitted.
    """
    pairs = candidate_pairs(queries, candidates).join(
        candidates.selectExpr("rank", "text AS candidate"), "rank"
    )
    return (
        pairs.withColumn("distance", F.levenshtein("text", "candidate", MAX_EDITS))
        .filter("distance >= 0")
        .groupBy("text")
        .agg(F.min(F.struct("distance", "rank")).alias("nearest"))
        .selectExpr("text", "nearest.*")
    )


def candidate_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Generate the (query ``text``, candidate ``rank``) pairs whose edit distance must be computed."""
    combined = union_all(
        [
            queries.selectExpr("text", "true AS is_asked"),
            candidates.select("text", "rank"),
        ]
    )
    texts = combined.groupBy("text").agg(
        F.min("rank").alias("rank"), F.bool_or("is_asked").alias("is_asked")
    )
    texts = materialize(
        texts.withColumn("id", F.monotonically_increasing_id()), "texts"
    )
    # An exact match is always nearest, so only queries without one (null rank) need fuzzy matching.
    exact_matches = texts.filter("is_asked AND rank IS NOT NULL").select("text", "rank")
    variants = _deletion_hashes(
        ensure_parallelism(
            materialize(texts.join(_mismatch_positions(texts), "id", "left"), "forks"),
            "id",
        )
    )
    query_variants = variants.filter("rank IS NULL").select("text", "remainder")
    candidate_variants, _ = split_by_bloom_filter(
        variants.filter("rank IS NOT NULL"), query_variants, ["remainder"]
    )
    # The aggregation and join share one shuffle. Hint a sort-merge join, as Spark's size estimate ignores exploded rows.
    min_ranks = (
        candidate_variants.repartition("remainder")
        .groupBy("remainder", "i", "j")
        .agg(F.min("rank").alias("rank"))
    )
    return (
        query_variants.join(min_ranks.hint("merge"), "remainder")
        .select("text", "rank")
        .distinct()
        .union(exact_matches)
    )


def _mismatch_positions(texts: DataFrame) -> DataFrame:
    """Find each string's possible first (``firsts``) and last (``lasts``) mismatch positions against the other side."""
    prefixes = (
        ensure_parallelism(texts, "id")
        .selectExpr(
            "id",
            "rank IS NULL AS is_sought",
            "posexplode(array(text, reverse(text))) AS (backwards, text)",
        )
        .selectExpr("*", "explode(sequence(0, length(text))) AS shared")
        .selectExpr(
            "id",
            "is_sought",
            "backwards",
            "xxhash64(backwards, left(text, shared)) AS stem",
            "ascii(substr(text, shared + 1, 1)) + int(shared < length(text)) AS next",
            "IF(backwards = 1, length(text) - shared, shared + 1) AS place",
        )
    )
    is_branching = F.expr("min(next) < max(next) AND min(is_sought) < max(is_sought)")
    branch_points = materialize(
        prefixes.groupBy("stem").agg(is_branching.alias("is_fork")).filter("is_fork"),
        "forking-stems",
    )
    position_aggs = (
        F.expr(f"collect_list(IF(backwards = {direction}, place, NULL))")
        for direction in (0, 1)
    )
    return (
        sparse_join(prefixes, branch_points, ["stem"], "semi")
        .groupBy("id")
        .agg(*position_aggs)
        .toDF("id", "firsts", "lasts")
    )


def _deletion_hashes(texts: DataFrame) -> DataFrame:
    """Hash each string with its 1-based positions ``i`` and ``j`` deleted. 0 and ``none`` mean no deletion."""
    variant_expr = (
        "concat(left(text, i - 1), substr(text, i + 1, j - i - 1), substr(text, j + 1))"
    )
    return (
        texts.selectExpr(
            "*",
            "length(text) + 1 AS none",
            "explode(concat(array(0), nvl(firsts, array()))) AS i",
        )
        .selectExpr(
            "*", "explode(array_union(array(i + 1, none), nvl(lasts, array()))) AS j"
        )
        .filter("i < j AND j <= none")
        .selectExpr(
            "text",
            "rank",
            "i",
            "nullif(j, none) AS j",
            f"xxhash64({variant_expr}) AS remainder",
        )
    )
