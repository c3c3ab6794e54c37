"""Perplexity-based quality filtering with a language model trained on trusted text (Wenzek et al., LREC 2020)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.llm.language_model import LanguageModel, cross_entropies
from kronefolio.llm.rows import document_key
from kronefolio.operators.joins import skewed_join, sparse_join
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.sinks.scratch import materialize

KEEP_FRACTION = 0.9

# Cross-entropy bin width in nats. Binning bounds the size of each language's histogram.
_STEP = 1e-4


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Select documents whose labels are all high quality and never toxic. Null labels are ignored."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted_ids = materialize(
        doc_labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id"),
        "trusted-ids",
    )
    # Too many documents match to shuffle their text, so anti-join only the Bloom filter's few false positives.
    candidates, _ = split_by_bloom_filter(
        docs.select("doc_id", "text"), trusted_ids, ["doc_id"]
    )
    false_positives = skewed_join(
        candidates.select("doc_id"), trusted_ids, ["doc_id"], "anti"
    ).distinct()
    return sparse_join(
        candidates,
        materialize(false_positives, "untrusted-ids"),
        ["doc_id"],
        "anti",
        null_safe=True,
    )


def classify_quality(
    docs: DataFrame, model: LanguageModel, kept_share: float = KEEP_FRACTION
) -> DataFrame:
    """Flag documents as ``kept`` if their perplexity is at or below the ``kept_share`` quantile for their ``lang``.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` for every row, including duplicates.
    Perplexities are rounded to 0.01%, and ties at the threshold are kept. A null ``lang`` forms its own group. Text that
    is null or has no tokens has null perplexity, is excluded from the quantile and is not kept.
    """
    doc_keys = materialize(
        docs.select(*document_key(), F.col("lang").cast("string")), "documents"
    )
    entropy_bins = cross_entropies(docs, model).select(
        "text_hash", F.round(F.col("cross_entropy") / _STEP).alias("step")
    )
    scored = materialize(
        skewed_join(doc_keys, entropy_bins, ["text_hash"]), "perplexities"
    )

    lang_window = Window.partitionBy("lang")
    cumulative_share = F.sum("count").over(lang_window.orderBy("step")) / F.sum(
        "count"
    ).over(lang_window)
    histogram = (
        scored.dropna(subset="step")
        .groupBy("lang", "step")
        .count()
        .withColumn("share", cumulative_share)
    )
    thresholds = (
        histogram.filter(F.col("share") >= kept_share)
        .groupBy("lang")
        .agg(F.min("step").alias("limit"))
    )
    return skewed_join(
        scored, materialize(thresholds, "thresholds"), ["lang"], null_safe=True
    ).select(
        "doc_id",
        "lang",
        F.exp(F.col("step") * _STEP).alias("perplexity"),
        F.exp(F.col("limit") * _STEP).alias("threshold"),
        F.coalesce(F.col("step") <= F.col("limit"), F.lit(False)).alias("kept"),
    )
