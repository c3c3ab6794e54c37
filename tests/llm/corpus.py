"""Helpers for building small test corpora. All text, addresses and numbers in this directory are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_salt",
    "_word",
    "block",
    "count",
    "digest",
    "document",
    "found",
    "group",
    "ids",
    "kept",
    "length",
    "masked",
    "node",
    "payload",
    "rank",
    "row_no",
    "score",
    "sketch",
    "spans",
    "stays",
    "text_hash",
    "value",
    "vector",
)

_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).withColumn("dotted.name", F.lit(1))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang])`` rows, with the conflicting columns added."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows], _DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def generate_words(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi tu ren sa vo phi nu ex",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    mutated_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        mutated_words[index] = f"edit{rng.getrandbits(40):x}"
    return mutated_words


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rng = random.Random(first_id)
    long_text, duplicate_text, same_id_text, null_id_text = (
        " ".join(generate_words(rng, num_words)) for num_words in (60_000, 30, 30, 30)
    )
    texts = [None, "", " \t\n", "😀 1,2 — …", "x" * 70_000, long_text, duplicate_text]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], same_id_text),
        (None, null_id_text),
        (None, None),
    ]
