"""Helpers for materializing per-document findings and joining them back to the source table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.llm.texts import SLICE_BYTES
from kronefolio.operators.joins import sparse_join
from kronefolio.session import settings
from kronefolio.sinks.scratch import materialize

# Ids may be null or duplicated, so the document key also includes the text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def valid_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def materialize_findings(findings: DataFrame, label: str) -> DataFrame:
    """Materialize Python UDF results in small Arrow batches, since both the JVM and Python hold each batch in memory."""
    with settings(
        findings.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)},
    ):
        return materialize(findings, label)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to findings on ``DOCUMENT_KEY`` without shuffling unmatched documents.

    The original columns are nested in a ``document`` struct to avoid column name collisions.
    """
    keyed_docs = docs.select(*document_key(), F.struct("*").alias("document"))
    return sparse_join(keyed_docs, findings, DOCUMENT_KEY, how, null_safe=True)
