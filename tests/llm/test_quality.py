"""Tests for the language model and the quality classifier."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kronefolio.llm import kneser_ney as kn
from kronefolio.llm.language_model import cross_entropies, train_language_model
from kronefolio.llm.quality import classify_quality, select_trusted_documents
from kronefolio.llm.queries import document_quality
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_words,
    collect_sorted_tuples,
)
from tests.tables import read_rows, collect_rows


def tokenize(text):
    return re.findall(
        r"[^\W_]+|(?:[^\w\s]|_)+", re.sub("[0-9]", "0", (text or "").lower())
    )


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, following its recursive definition."""

    def __init__(self, texts):
        token_counts = Counter(token for text in texts for token in tokenize(text))
        self.words = {word for word in token_counts if token_counts[word] > 1}
        self.rare = len(token_counts) - len(self.words)
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        self.after = defaultdict(Counter)
        self.discounts = {}
        for context_length in (2, 1, 0):
            for (*context, word), count in counts.items():
                self.after[tuple(context)][word] = count
            self.discounts[context_length] = self.estimate_discounts(
                Counter(counts.values())
            )
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate_discounts(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def trigrams(self, text):
        words = [
            "<s>",
            "<s>",
            *(word if word in self.words else "<unk>" for word in tokenize(text)),
            "<s>",
        ]
        return list(zip(words, words[1:], words[2:])) if len(words) > 3 else []

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 2)
        )
        if not (counts := self.after.get(context)):
            return lower_order_prob
        discounts = {
            next_word: self.discounts[len(context)][min(count, 3)]
            for next_word, count in counts.items()
        }
        return (
            counts[word]
            - discounts.get(word, 0)
            + sum(discounts.values()) * lower_order_prob
        ) / counts.total()

    def cross_entropy(self, text):
        trigrams = self.trigrams(text)
        class_sizes = {"<unk>": self.rare + 1}
        return -sum(
            math.log(self.probability((u, v), w) / class_sizes.get(w, 1))
            for u, v, w in trigrams
        ) / len(trigrams)


def generate_sentences(rng, count):
    words = ["the", "of", "And", "3,14", *generate_words(rng, 200)]
    zipf_weights = [1 / rank**1.2 for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, zipf_weights, k=rng.randint(1, 60))) + "."
        for _ in range(count)
    ]


@pytest.mark.parametrize("shard_tokens, passes", [(1_000_000, 1), (400, 3)])
def test_cross_entropy_matches_reference_regardless_of_sharding(
    spark, shard_tokens, passes
):
    rng = random.Random(15)
    texts = generate_sentences(rng, 230)
    train_texts = [*texts[:200], "", None]
    eval_texts = [*texts[190:], texts[0], texts[0], "never seen!!", "the " * 500]
    reference = ReferenceKneserNeyModel(train_texts)
    for context in (("<s>", "<s>"), ("of", "the"), ("unheard", "of")):
        probabilities = (
            reference.probability(context, word)
            for word in (*reference.words, "<s>", "<unk>")
        )
        assert sum(probabilities) == pytest.approx(1)
    model = train_language_model(
        documents(spark, enumerate(train_texts)), 100, shard_tokens
    )
    docs_df = documents(spark, enumerate(eval_texts)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    result_df = docs_df.join(cross_entropies(docs_df, model, passes), "text_hash")
    assert dict(
        collect_sorted_tuples(result_df, "text", "cross_entropy")
    ) == pytest.approx({t: reference.cross_entropy(t) for t in eval_texts})


def test_broadcast_vocabulary_size_does_not_affect_cross_entropy(spark, no_broadcast):
    texts = generate_sentences(random.Random(20), 120)
    train_texts = texts[:100]
    eval_texts = [*texts[90:], "never seen!!"]
    docs_df = documents(spark, enumerate(eval_texts)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    models = (
        train_language_model(documents(spark, enumerate(train_texts)), size, 1000)
        for size in (0, 30, 10_000)
    )
    empty_vocab_scores, partial_vocab_scores, full_vocab_scores = (
        dict(
            collect_sorted_tuples(
                docs_df.join(cross_entropies(docs_df, model, 1), "text_hash"),
                "text",
                "cross_entropy",
            )
        )
        for model in models
    )
    reference = ReferenceKneserNeyModel(train_texts)
    assert (
        empty_vocab_scores
        == partial_vocab_scores
        == full_vocab_scores
        == pytest.approx({text: reference.cross_entropy(text) for text in eval_texts})
    )


def test_frequent_word_contexts_are_not_replicated_to_all_shards(spark):
    rng = random.Random(22)
    words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(1500)]

    def build_skewed_texts(tokens):
        return [
            " the ".join(tokens[start : start + 50])
            for start in range(0, len(tokens), 50)
        ]

    train_texts = build_skewed_texts(rng.sample(words * 2, 3000))
    model = train_language_model(
        documents(spark, enumerate(train_texts)), shard_tokens=300
    )
    shards = model.shards.toArrow()
    assert model.vocabulary.spread.max() == 20
    assert shards["spread"].nbytes < shards["counts"].nbytes

    eval_texts = [*train_texts[:3], *build_skewed_texts(words[:150]), "the the", "the"]
    reference = ReferenceKneserNeyModel(train_texts)
    docs_df = documents(spark, enumerate(eval_texts)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    result_df = docs_df.join(cross_entropies(docs_df, model, 1), "text_hash")
    assert dict(
        collect_sorted_tuples(result_df, "text", "cross_entropy")
    ) == pytest.approx({t: reference.cross_entropy(t) for t in eval_texts})


def test_largest_word_ids_give_same_probabilities_as_small_ids():
    def compute_probabilities(word_ids):
        contexts, words, _ = kn.trigrams(word_ids, np.array([len(word_ids)]))
        ngram_counts = kn.count_ngrams(
            contexts[:400], words[:400], np.ones(400, np.int64)
        )
        shard = kn.Shard(
            ngram_counts, np.zeros((0, 5), np.int64), *[kn.discounts(np.zeros(4))] * 2
        )
        return shard.probabilities(contexts, words, np.full(len(words), 0.1)).tolist()

    word_ids = np.random.default_rng(21).integers(0, 10, 600)
    assert compute_probabilities(
        kn.WILDCARD_ID - 1 - (word_ids << 24)
    ) == compute_probabilities(kn.FIRST_WORD + word_ids)


def test_uses_per_language_quantile_and_classifies_edge_case_rows(spark, no_broadcast):
    rng = random.Random(16)
    texts = generate_sentences(rng, 140)
    model = train_language_model(documents(spark, enumerate(texts[:100])))
    foreign_rows = [
        (doc_id, " ".join(generate_words(rng, 20 + doc_id, "zz qy")), "far")
        for doc_id in range(20)
    ]
    rows = [
        *((0, text, "near") for text in texts[100:]),
        *foreign_rows,
        *[(1, "the same", "tied")] * 4,
        *make_edge_case_rows(),
    ]
    results = collect_rows(
        classify_quality(documents(spark, rows), model, kept_share=0.75)
    )
    assert len(results) == len(rows)
    assert [row["kept"] for row in results if row["perplexity"] is None] == [False] * 4
    for lang in ("near", "far", "tied", None):
        scored = [row for row in results if row["lang"] == lang and row["perplexity"]]
        quantile = sorted(row["perplexity"] for row in scored)[
            math.ceil(0.75 * len(scored)) - 1
        ]
        assert all(
            (row["threshold"], row["kept"]) == (quantile, row["perplexity"] <= quantile)
            for row in scored
        )


def test_documents_are_trusted_only_if_all_labels_pass(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, 1, None),
        (5, None, 0),
        (6, 1, 0),
        (6, 0, 0),
    ]
    labels_df = spark.createDataFrame(
        [*labels, (None, 1, 0)], "doc_id long, quality int, toxic int"
    )
    docs_df = documents(spark, [(doc_id, "text") for doc_id in (*range(8), None)])
    assert collect_sorted_tuples(
        select_trusted_documents(docs_df, labels_df), "doc_id"
    ) == [(1,), (4,)]


def test_empty_training_set_gives_uniform_model_and_empty_input_returns_no_rows(spark):
    model = train_language_model(documents(spark, []))
    result_df = classify_quality(documents(spark, [(1, "any words")]), model)
    assert collect_sorted_tuples(result_df, "perplexity", "kept") == [
        (pytest.approx(2, rel=1e-3), True)
    ]
    assert classify_quality(documents(spark, []), model).isEmpty()


def test_keeps_most_sample_documents_and_drops_most_low_quality_ones(spark, data_root):
    is_kept = dict(
        collect_sorted_tuples(
            document_quality(spark, f"{data_root}/sf0.01"), "doc_id", "kept"
        )
    )
    low_quality_ids = [
        label["doc_id"]
        for label in read_rows(f"{data_root}/sf0.01", "labels")
        if not label["quality"]
    ]
    assert sum(is_kept.values()) >= 0.9 * len(is_kept)
    assert sum(is_kept[doc_id] for doc_id in low_quality_ids) < 0.5 * len(
        low_quality_ids
    )
