"""Tests for the pipeline from raw documents to packed sequences. The email address in the corpus is fictitious."""

import random
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from kronefolio.sinks.scratch import materialize
from kronefolio.sources.tables import source_path
from tests.llm.corpus import (
    documents,
    mutate_words,
    sort_rows,
    generate_words,
    collect_sorted_tuples,
)


def write_corpus(spark, data_dir, doc_rows, benchmark_rows):
    documents(spark, doc_rows).write.parquet(source_path(str(data_dir), "documents"))
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        source_path(str(data_dir), "benchmark")
    )
    return str(data_dir)


def test_each_stage_cleans_target_rows_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(19)
    clean = [
        (doc_id, " ".join(generate_words(rng, 150)), "aa")
        for doc_id in (*range(30), None)
    ]
    benchmark_text = " ".join(generate_words(rng, 25))
    prefix = " ".join(generate_words(rng, 60))
    rejected = [(40, None, "aa"), (41, "12 34", None), (42, "全く別の文字です", None)]
    duplicates = [
        clean[0],
        (43, clean[1][1], None),
        (44, " ".join(mutate_words(rng, clean[2][1].split(), 1)), "aa"),
    ]
    contaminated = (45, f"{prefix} {benchmark_text}", "aa")
    pii = (46, f"{prefix} pat@example.org", "aa")
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean, *rejected, *duplicates, contaminated, pii],
        [(0, benchmark_text)],
    )

    docs_df = source_df = spark.read.parquet(source_path(data_dir, "documents"))
    remaining_by_stage = [
        [*duplicates, contaminated, pii],
        [contaminated, pii],
        [pii],
        [(46, f"{prefix} [EMAIL]", "aa")],
    ]
    for (name, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == source_df.dtypes
        assert collect_sorted_tuples(docs_df, "doc_id", "text", "lang") == sort_rows(
            clean + remaining
        )
    assert collect_sorted_tuples(
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_intermediate_tables_are_deleted_after_stage_completes(
    spark, tmp_path, monkeypatch
):
    files = []

    def drop_first_row(spark, docs_df, sf_dir):
        remaining_df = materialize(docs_df.orderBy("doc_id").offset(1), "rest")
        files.extend(Path(urlparse(uri).path) for uri in remaining_df.inputFiles())
        return remaining_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("once", drop_first_row), ("again", drop_first_row)]
    )
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, enumerate("abc"), [])
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [(2, "c")]
    assert files and not any(file.exists() for file in files)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
