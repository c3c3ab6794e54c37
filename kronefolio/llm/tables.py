"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from kronefolio.sources.tables import source_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``labels``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(source_path(data_dir, name))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory`` (default: ``$TOKENIZER_DIR``). Executors do not need the file."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
