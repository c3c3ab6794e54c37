"""Queries that run the corpus operators on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kronefolio.llm.decontamination import find_benchmark_items
from kronefolio.llm.language import identify_languages, train_language_profiles
from kronefolio.llm.language_model import train_language_model
from kronefolio.llm.licenses import scan_licenses
from kronefolio.llm.near_duplicates import find_near_duplicates
from kronefolio.llm.packing import pack_documents
from kronefolio.llm.personal_data import DISCOVERED_KIND, find_personal_data
from kronefolio.llm.quality import classify_quality, select_trusted_documents
from kronefolio.llm.revisits import (
    deduplicate,
    resolve_revisits,
    build_response_records,
)
from kronefolio.llm.spans import PII_PATTERNS, format_spans
from kronefolio.llm.tables import (
    COUNTING_VOCABULARY,
    PACKING_TOKENIZER,
    read_corpus_table,
    tokenizer_file,
)
from kronefolio.llm.token_counts import UnigramVocabulary, count_tokens
from kronefolio.llm.vector_search import build_index, quantise, search
from kronefolio.llm.warc import read_archives, write_archives
from kronefolio.sinks.scratch import materialize, scratch_folder


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the placement of each piece."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(PACKING_TOKENIZER),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts by kind, a digest of the regex spans, and all spans formatted as text."""
    doc_spans = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    counts = (
        F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in PII_PATTERNS
    )
    return doc_spans.select(
        "doc_id",
        *counts,
        F.sha2(format_spans(_filter_spans_by_kind(*PII_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(_filter_spans_by_kind(DISCOVERED_KIND))
        .cast("long")
        .alias("n_discovered"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC files in the scratch folder, read them back and return record metadata."""
    path = f"{scratch_folder(spark, 'archives')}/pages"
    write_archives(
        deduplicate(
            build_response_records(read_corpus_table(spark, data_dir, "pages"))
        ),
        path,
    )
    return resolve_revisits(read_archives(spark, path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% of documents marked ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "coverage"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document as a comma-separated string."""
    doc_licenses = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return doc_licenses.withColumns(
        {"n_licenses": F.size("licenses"), "licenses": F.array_join("licenses", ",")}
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination, returning one row per document and matching benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether it is the canonical document."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using a model trained on all trusted documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(
        docs, train_language_model(select_trusted_documents(docs, labels))
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using unigram segmentation."""
    vocabulary = UnigramVocabulary.load(tokenizer_file(COUNTING_VOCABULARY))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return search(
        materialize(build_index(vectors), "vector-index"),
        vectors.filter("vec_id % 50 = 0"),
        k=5,
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))
