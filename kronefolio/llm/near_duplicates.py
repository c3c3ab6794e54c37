"""Near-duplicate detection: MinHash LSH, sequential Bayesian pruning, exact verification, connected components.

Documents with identical shingle sets are first collapsed into one node. LSH buckets are then resolved in two steps:

1. Compare every member with its bucket's pivot, the member with the most bucket collisions. This is linear in the
   bucket size and connects a cluster of near duplicates of any size.
2. Exhaustively search buckets whose non-pivot members are not yet all connected. Only members outside the largest
   component are compared with the rest, in tiles of bounded size. When there are many, :mod:`kronefolio.llm.crowds`
   first prunes members with too much unique text to match any other.

Bucket sizes are not capped, and every edge is verified against the full shingle sets. For a pair exactly at the
threshold, banding and pruning each have a false negative rate of about ``miss_probability``. The rate is much lower
for more similar pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.llm.minhash import (
    CHUNK_SHINGLES,
    SequentialTest,
    bands_needed,
    shingle_set,
    compute_signatures,
)
from kronefolio.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    materialize_findings,
    valid_text,
    join_findings,
)
from kronefolio.llm.texts import iter_text_bytes, chunk_by_size
from kronefolio.llm.verification import BLOCK_SHINGLES, Verifier
from kronefolio.operators.graph import connected_components
from kronefolio.operators.joins import skewed_join, sparse_join
from kronefolio.sinks.scratch import materialize

THRESHOLD = 0.85
MISS_PROBABILITY = 1e-6

# Similarities are compared with integer arithmetic. Limit the threshold's denominator to avoid 64-bit overflow.
_THRESHOLD_STEPS = 10**6


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    miss_probability: float = MISS_PROBABILITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept`` (the
    two ids are equal) for every input row. Text that is null or has no words has no shingles or edges. Duplicate rows
    are treated like any other duplicates. Null ids sort last, so ``component_id`` is null only if the component has no
    other id.
    """
    clustered = _with_canonical_rows(docs, threshold, miss_probability, block_shingles)
    return clustered.selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    miss_probability: float = MISS_PROBABILITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per component found by :func:`find_near_duplicates`."""
    clustered = _with_canonical_rows(docs, threshold, miss_probability, block_shingles)
    is_canonical = F.expr("doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash")
    duplicate_keys = (
        clustered.groupBy(*DOCUMENT_KEY, is_canonical.alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    duplicate_keys = materialize(duplicate_keys.drop("count"), "duplicates")
    unique_docs = join_findings(docs, duplicate_keys, "anti")
    deduplicated_docs = join_findings(
        docs, duplicate_keys.filter("stays"), "semi"
    ).dropDuplicates(list(DOCUMENT_KEY))
    return unique_docs.unionByName(deduplicated_docs).select("document.*")


def _with_canonical_rows(
    docs: DataFrame, threshold: float, miss_probability: float, block_shingles: int
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``keeper``, a struct with the key of its component's canonical row."""
    num_bands = bands_needed(threshold, miss_probability)
    sketches = docs.select(
        *document_key(), _sketch(valid_text(), num_bands).alias("sketch")
    )
    sketches = materialize_findings(
        sketches.select(
            *DOCUMENT_KEY, "sketch.*", F.monotonically_increasing_id().alias("node")
        ),
        "sketches",
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), *DOCUMENT_KEY, "node")
    by_digest = sketches.filter("n_shingles > 0").groupBy("set_digest")
    duplicate_sets = by_digest.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1")
    rows = sparse_join(
        sketches, materialize(duplicate_sets, "repeated-sets"), ["set_digest"]
    )
    rows = rows.withColumn("first", F.coalesce("first", sort_key))

    members = _bucket_members(rows.filter("n_shingles > 0 AND node = first.node"))
    candidates = materialize(
        sparse_join(sketches, members, ["node"], "semi"), "candidate-nodes"
    )
    sequential_test = SequentialTest(threshold, miss_probability, num_bands)
    threshold_ratio = Fraction(threshold).limit_denominator(_THRESHOLD_STEPS)
    verifier = Verifier(
        _with_texts(candidates, docs), threshold_ratio, sequential_test, block_shingles
    )

    linked_nodes = candidates.select("node", sort_key.alias("first")).join(
        _connected_components(members, verifier), "node"
    )
    with_representatives = sparse_join(
        rows.selectExpr(*DOCUMENT_KEY, "n_shingles", "first", "first.node"),
        _component_representatives(linked_nodes),
        ["node"],
    )
    return with_representatives.select(
        *DOCUMENT_KEY, "n_shingles", F.coalesce("leader", "first").alias("keeper")
    )


def _component_representatives(linked_nodes: DataFrame) -> DataFrame:
    """Map each ``node`` to its representative (``leader``), the minimum ``first`` value in its ``component``."""
    linked_nodes = materialize(linked_nodes, "linked-nodes")
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return materialize(
        skewed_join(linked_nodes, representatives, ["component"], "inner").select(
            "node", "leader"
        ),
        "leaders",
    )


def _sketch(text: Column, num_bands: int) -> Column:
    @F.arrow_udf("n_shingles long, set_digest binary, signature array<long>")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, digests, signatures = [], [], []
            for shingle_sets in chunk_by_size(
                map(shingle_set, iter_text_bytes(texts)), CHUNK_SHINGLES
            ):
                sizes += map(len, shingle_sets)
                digests += map(xxhash.xxh3_128_digest, shingle_sets)
                signatures.append(compute_signatures(shingle_sets, num_bands))
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands
            fields = [
                pa.array(sizes),
                pa.array(digests),
                pa.ListArray.from_arrays(offsets, np.vstack(signatures).ravel()),
            ]
            yield pa.StructArray.from_arrays(
                fields, ["n_shingles", "set_digest", "signature"]
            )

    return compute_sketches(text)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``band``, ``node``, ``n_shingles`` and ``pivot`` for each member of a non-singleton bucket."""
    entries = nodes.select(
        "node", "n_shingles", F.posexplode("signature").alias("band", "key")
    )
    entries = entries.withColumn("bucket", F.xxhash64("band", "key")).drop("key")
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    members = materialize(
        sparse_join(entries, shared_buckets, ["bucket"], "inner"), "bucket-members"
    )
    neighbour_counts = members.groupBy("node").agg(F.sum("count").alias("neighbours"))
    pivot = F.max(F.struct("neighbours", "node"))["node"].alias("pivot")
    pivots = members.join(neighbour_counts, "node").groupBy("bucket").agg(pivot)
    return materialize(
        skewed_join(members.drop("count"), pivots, ["bucket"], "inner"), "pivots"
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(*document_key(), valid_text().alias("text"))
    node_texts = sparse_join(texts, nodes, DOCUMENT_KEY, "inner", null_safe=True)
    return materialize(
        node_texts.select("node", "signature", "text").distinct(), "candidate-texts"
    )


def _with_probe_flags(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Select the members of ``groups`` and flag those outside the ``largest`` component as probes."""
    group_members = skewed_join(
        members, groups.select("group", "largest"), ["group"], "inner"
    )
    return group_members.withColumn("is_probe", F.expr("component <> largest")).drop(
        "largest"
    )


def _connected_components(members: DataFrame, verifier: Verifier) -> DataFrame:
    """Return the ``component`` of every ``node`` with at least one edge."""
    pivot_groups = members.selectExpr("pivot AS group", "node", "n_shingles").distinct()
    pivot_groups = pivot_groups.selectExpr(
        "*", "node AS component", "node = `group` AS is_probe", "0 AS band"
    )
    pivot_components = connected_components(verifier.links(pivot_groups))

    non_pivots = members.filter("node <> pivot").join(pivot_components, "node", "left")
    non_pivots = non_pivots.selectExpr(
        "bucket AS group",
        "band",
        "node",
        "n_shingles",
        "nvl(component, node) AS component",
    )
    non_pivots = materialize(non_pivots, "other-members")
    component_sizes = non_pivots.groupBy("group", "component").count().groupBy("group")
    largest_component = F.max(F.struct("count", "component"))["component"].alias(
        "largest"
    )
    probe_count = (F.sum("count") - F.max("count")).alias("probes")
    unresolved_buckets = materialize(
        component_sizes.agg(largest_component, probe_count).filter("probes > 0"),
        "divided-buckets",
    )
    is_oversized = F.col("probes") > verifier.block_members
    unresolved_members = _with_probe_flags(
        non_pivots, unresolved_buckets.filter(~is_oversized)
    )
    if not (oversized_buckets := unresolved_buckets.filter(is_oversized)).isEmpty():
        unresolved_members = unresolved_members.unionByName(
            verifier.thinned(_with_probe_flags(non_pivots, oversized_buckets))
        )
    merges = connected_components(verifier.links(unresolved_members))

    relabeled = skewed_join(
        pivot_components,
        merges.selectExpr("node AS component", "component AS merged"),
        ["component"],
    )
    return (
        relabeled.selectExpr("node", "nvl(merged, component) AS component")
        .unionByName(merges)
        .distinct()
    )
