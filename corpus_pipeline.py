"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from kronefolio.llm.decontamination import decontaminate
from kronefolio.llm.language import filter_known_languages, train_language_profiles
from kronefolio.llm.near_duplicates import drop_near_duplicates
from kronefolio.llm.packing import pack_documents
from kronefolio.llm.personal_data import redact_personal_data
from kronefolio.llm.tables import PACKING_TOKENIZER, read_corpus_table, tokenizer_file
from kronefolio.sinks.scratch import scratch_folder, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language does not match any of the corpus's language labels."""
    return filter_known_languages(docs, train_language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs, threshold=0.8, miss_probability=1e-4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared scratch directory.

    A stage's intermediate tables are deleted once its output is written, so they do not accumulate during the run.
    """
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{scratch_folder(spark, name)}/rows"
        with scratch_scope():
            result = stage(spark, df, sf_dir)
            result.write.parquet(path)
        df = spark.read.schema(result.schema).parquet(path)
    return df
