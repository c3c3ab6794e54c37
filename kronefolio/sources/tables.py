"""Batch and streaming readers for Parquet tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kronefolio.schemas import SOURCES


def source_path(root: str, name: str) -> str:
    """Return the path of a source table under ``root``, which may be a single file or a directory."""
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """Read Parquet data with the schema of the source table ``name``."""
    return spark.read.schema(SOURCES[name]).parquet(*paths)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a source table from a data directory."""
    return read_table(spark, name, source_path(root, name))


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader, optionally limited to ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def stream_table(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` as they arrive."""
    reader = stream_reader(spark, files_per_batch).schema(SOURCES[name])
    # The streaming file source rejects a single-file path, but accepts a glob matching only that file or directory.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def stream_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream a source table from a data directory."""
    return stream_table(spark, name, source_path(root, name))
