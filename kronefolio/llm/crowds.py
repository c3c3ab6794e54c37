"""Lossless candidate pruning for oversized LSH buckets.

Documents made of shared boilerplate plus a little unique text hash to the same buckets but stay below the similarity
threshold. Comparing all pairs is quadratic. Counting each document's *exclusive* shingles, which occur in no other
component of the oversized buckets, is linear and prunes most candidates. For members a and b of different components,
with n shingles of which p are exclusive:

- The intersection is at most n(a) - p(a) and the union at least n(a) + p(b). A member that falls below the threshold t
  even with its bucket's minimum p has no edge in that bucket.
- The smaller document of a matching pair shares at least 2t / (1 + t) of its shingles (Xiao et al., WWW 2008). The
  members that can reach this overlap, the *core*, include an endpoint of every edge and can be the bucket's probes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.llm.minhash import CHUNK_SHINGLES, shingle_set
from kronefolio.llm.rows import materialize_findings
from kronefolio.llm.texts import iter_text_bytes, chunk_by_size
from kronefolio.operators.joins import skewed_join, sparse_join
from kronefolio.sinks.scratch import materialize


def prune_candidates(
    members: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the bucket members that may match another component in their group, minimizing the number of probes.

    ``members`` has the columns ``group``, ``node``, ``n_shingles``, ``component`` and ``is_probe``; ``texts`` has the
    ``text`` of each ``node``. The result has the same columns as ``members``.
    """
    nodes = materialize(members.select("node", "component").distinct(), "crowd-nodes")
    exclusive_counts = count_exclusive_shingles(
        sparse_join(texts.select("node", "text"), nodes, ["node"], "inner")
    )
    with_counts = materialize(
        members.join(exclusive_counts, "node", "left").fillna(0, "n_private"), "crowds"
    )

    minima = materialize(
        with_counts.groupBy("group").agg(F.min("n_private").alias("least_private")),
        "least-private",
    )
    size = F.col("n_shingles")
    max_overlap = F.col("n_shingles") - F.col("n_private")
    may_match = (
        max_overlap * threshold.denominator
        >= (size + F.col("least_private")) * threshold.numerator
    )
    is_core = (
        max_overlap * (threshold.denominator + threshold.numerator)
        >= size * 2 * threshold.numerator
    )
    candidates = (
        skewed_join(with_counts, minima, ["group"], "inner")
        .filter(may_match)
        .withColumn("is_core", is_core)
    )
    candidates = materialize(candidates, "thinned-crowds")

    stats = candidates.groupBy("group").agg(
        F.count_if("is_core").alias("cores"), F.count_if("is_probe").alias("probes")
    )
    active_groups = materialize(stats.filter("cores > 0 AND probes > 0"), "open-crowds")
    retained = skewed_join(candidates, active_groups, ["group"], "inner")
    return retained.withColumn(
        "is_probe", F.expr("IF(cores < probes, is_core, is_probe)")
    ).select(members.columns)


def count_exclusive_shingles(nodes: DataFrame) -> DataFrame:
    """Count the shingles in each ``node``'s ``text`` that occur in no other ``component``, as ``n_private``.

    Nodes with no exclusive shingles are omitted.
    """
    raw_postings = nodes.mapInArrow(
        _emit_shingle_postings,
        "shingle long, node long, component long, is_shared boolean",
    )
    postings = materialize_findings(raw_postings, "shingle-holders")
    is_shared = F.expr(
        "bool_or(is_shared) OR min(component) <> max(component) AS is_shared"
    )
    shared = materialize(
        postings.groupBy("shingle").agg(is_shared).filter("is_shared"),
        "shared-shingles",
    )
    return (
        sparse_join(postings, shared, ["shingle"], "anti")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )


def _emit_shingle_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (shingle, node), collapsing a shingle shared across components within a chunk to one row."""
    for batch in batches:
        shingle_sets = map(shingle_set, iter_text_bytes(batch["text"]))
        rows = zip(
            batch["node"].to_pylist(), batch["component"].to_pylist(), shingle_sets
        )
        for chunk in chunk_by_size(rows, CHUNK_SHINGLES, lambda row: len(row[-1])):
            *id_columns, chunk_shingles = zip(*chunk)
            nodes, components = np.repeat(
                id_columns, list(map(len, chunk_shingles)), axis=1
            )
            shingles = np.concatenate(chunk_shingles).view(np.int64)
            _, first_indices, inverse = np.unique(
                shingles, return_index=True, return_inverse=True
            )
            first_row = first_indices[inverse]
            is_shared = np.zeros(len(shingles), bool)
            is_shared[first_row[components != components[first_row]]] = True
            postings = {
                "shingle": shingles,
                "node": nodes,
                "component": components,
                "is_shared": is_shared,
            }
            yield pa.record_batch(postings).filter(is_shared | ~is_shared[first_row])
