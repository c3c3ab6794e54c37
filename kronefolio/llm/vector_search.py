"""Exact top-k inner product search over quantised vectors, using a bit-sliced index.

The index is a regular table with one row per block of vectors. Queries are also hash-partitioned into blocks. Each task
searches one index block for one block of queries and emits only the top-k rows per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.llm.bit_slices import SlicedBlock, slice_attributes

SCALE = 256
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 512

# By the Cauchy-Schwarz inequality, vectors with squared norms below this have inner products that fit in 64 bits.
_MAX_SQUARED_LENGTH = 9.2e18
_TILE_KEY = ("block", "query_block")


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with floor(scale * x) for each component x of ``embedding``.

    Drops rows with a null id or embedding, a null or non-finite component, or a norm large enough that a score could
    overflow.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid = embeddings.filter(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return valid.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Build a bit-sliced index over the output of :func:`quantise`. Shorter vectors are zero-padded."""

    def build_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        lengths = pc.list_value_length(block["vector"]).to_numpy()
        values = np.zeros((len(block), max(lengths.max(), 1)), np.int64)
        values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
            block["vector"]
        ).to_numpy()
        minimums, slices = slice_attributes(values)
        row = {
            "block": key[0],
            "vec_ids": block["vec_id"].to_numpy(),
            "least": minimums,
            "slices": slices.tobytes(),
        }
        return pa.table({name: [value] for name, value in row.items()})

    # Include the source partition id in the hash so that even duplicate rows are spread across blocks.
    block_id = _hash_block_id(
        vectors.count(), block_vectors, F.col("vec_id"), F.spark_partition_id()
    )
    schema = "block long, vec_ids array<long>, least array<long>, slices binary"
    return (
        vectors.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(build_block, schema)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches of each quantised query.

    Ties are broken by lowest ``vec_id``, and rows with the query's own id are excluded. Duplicate index rows are ranked
    separately. Queries are deduplicated, and distinct queries with the same id share one ranking.
    """

    def search_tile(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        matches = []
        for index_row in index_rows.to_pylist():
            ids, minimums = np.array(index_row["vec_ids"]), np.array(index_row["least"])
            slices = np.frombuffer(index_row["slices"], "<u8").reshape(
                -1, len(minimums), math.ceil(len(ids) / 64)
            )
            block = SlicedBlock(minimums, slices)
            for query_id, vector in zip(
                query_rows["vec_id"].to_pylist(), query_rows["vector"].to_pylist()
            ):
                top_k = block.top(np.array(vector, np.int64), ids != query_id, k)
                matches += [(query_id, ids[row], score) for row, score in top_k]
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 3).T),
            ["query_id", "vec_id", "score"],
        )

    queries = queries.select("vec_id", "vector").distinct()
    count = queries.count()
    last_block = index.agg(F.max("block")).first()[0] or 0
    blocks = index.withColumn(
        "query_block", _explode_range(max(count - 1, 0) // block_queries)
    )
    probes = queries.withColumn(
        "query_block",
        _hash_block_id(count, block_queries, F.col("vec_id"), F.col("vector")),
    )
    tiles = blocks.groupBy(*_TILE_KEY).cogroup(
        probes.withColumn("block", _explode_range(last_block)).groupBy(*_TILE_KEY)
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _hash_block_id(row_count: int, block_size: int, *columns: Column) -> Column:
    return F.pmod(
        F.xxhash64(*columns), F.lit(max(math.ceil(row_count / block_size), 1))
    )


def _explode_range(last: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last)))
