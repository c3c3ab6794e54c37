"""Partitioning and broadcast helpers based on Spark's DataFrame size estimates."""

from pyspark.sql import DataFrame


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return _get_sql_conf(df).numShufflePartitions()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark would broadcast ``df`` unasked, under ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate does not count rows that a generator adds. Store a DataFrame first if they multiply it many times.
    """
    return _estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def ensure_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Inputs with at least one full file split per four cores are returned unchanged to avoid a large shuffle.
    ``columns`` should form a high-cardinality partition key.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _estimated_bytes(df)
        >= num_cores / 4 * _get_sql_conf(df).filesMaxPartitionBytes()
    ):
        return df
    return df.repartition(num_cores, *columns)


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to at most one partition per core before grouping by a frequently repeated key.

    Partial aggregation shuffles one row per key per task. With one task per file split, that is splits times keys,
    and both grow with the table. Coalescing limits this to one row per key per core and needs no shuffle itself.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
