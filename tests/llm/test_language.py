"""Tests for language identification."""

import random
import zlib

import pytest

from kronefolio.llm.cross_parsing import (
    LONG_PHRASE_BYTES,
    CrossParser,
    suffix_automaton,
)
from kronefolio.llm.language import (
    MAX_LANGUAGES,
    identify_languages,
    filter_known_languages,
    train_language_profiles,
)
from kronefolio.llm.queries import document_languages
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted_tuples,
)
from tests.tables import read_rows, collect_rows

SYLLABLES = {
    "aa": "ka lo mi tu ren sa vo phi nu ex",
    "bb": "sch ung ber ä tz ein keit",
    "cc": "да но пре ст ый ка",
}


def greedy_parse(text, reference):
    phrase_lengths, start = [], 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_lengths.append(end - start)
        start = end
    return [
        len(phrase_lengths),
        sum(length for length in phrase_lengths if length >= LONG_PHRASE_BYTES),
    ]


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(4)
    rows = [
        (0, " ".join(generate_words(rng, 80, SYLLABLES[lang])), lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]
    rows += [*[rows[0]] * 300, (1, "unlabelled"), (2, "1 2", "dd"), (3, None, "ee")]
    return train_language_profiles(documents(spark, rows))


@pytest.mark.parametrize(
    "known",
    [b"a", b"aaaaa", b"abcab", bytes(random.Random(5).choices(b"abc ", k=3000))],
)
def test_phrase_counts_match_greedy_parse(known):
    rng = random.Random(6)
    texts = [
        bytes(rng.choices(b"aabbcc z", k=size))
        for size in (0, 1, 511, 512, 513, 40, 5000, 0)
    ]
    texts += [b"a" * 7001, b"abcab" * 900, known * 2]
    parse_stats = CrossParser(suffix_automaton(known)).parse(texts)
    assert parse_stats.T.tolist() == [greedy_parse(text, known) for text in texts]


def test_classifies_held_out_documents(spark, data_root):
    predictions = {
        row["doc_id"]: row
        for row in collect_rows(document_languages(spark, f"{data_root}/sf0.01"))
    }
    docs = read_rows(f"{data_root}/sf0.01", "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    ) > 0.98 * len(held_out)
    assert len(predictions) == len(docs) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )


def test_trains_only_on_labelled_alphabetic_text_and_classifies_edge_case_rows(
    spark, languages
):
    assert [language.name for language in languages] == list(SYLLABLES)
    rows = make_edge_case_rows()
    expected_predictions = [
        (doc_id, "aa" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        identify_languages(documents(spark, rows), languages), "doc_id", "lang_pred"
    ) == sort_rows(expected_predictions)


def test_prediction_uses_full_text_and_ignores_label(spark, languages):
    rng = random.Random(7)
    text = " ".join(
        generate_words(rng, 3000, SYLLABLES["aa"])
        + generate_words(rng, 9000, SYLLABLES["cc"])
    ).upper()
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, text, "aa")]), languages), "lang_pred"
    ) == [("cc",)]


def test_breaks_ties_by_language_name(spark):
    docs_df = documents(spark, [(1, "same words", "yy"), (2, "same words", "xx")])
    assert (
        collect_sorted_tuples(
            identify_languages(docs_df, train_language_profiles(docs_df)),
            "lang_pred",
            "score",
        )
        == [("xx", 0.5)] * 2
    )


def test_filter_drops_documents_matching_no_known_language(spark, languages):
    rng = random.Random(8)
    aa_text, cc_text = (
        " ".join(generate_words(rng, 200, SYLLABLES[lang])) for lang in ("aa", "cc")
    )
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=900))
    docs_df = documents(
        spark,
        enumerate(
            [aa_text, f"{aa_text} {cc_text}", noise, "完全に別の文字", "12 345", None]
        ),
    )
    filtered_df = filter_known_languages(docs_df, languages)
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(0,), (1,)]
    assert filter_known_languages(docs_df, []).count() == 4


@pytest.mark.parametrize("unlearned", ["en", "es"])
def test_filter_drops_unknown_language_in_known_script(spark, data_root, unlearned):
    # Sample documents may mix languages, so generate each text from the words of documents sharing a single label.
    rng = random.Random(24)
    sample_docs = read_rows(f"{data_root}/sf0.01", "documents")
    rows = []
    for lang in ("de", "en", "es", "fr"):
        words = [
            word
            for doc in sample_docs
            if doc["lang"] == lang
            for word in doc["text"].split()
        ]
        for _ in range(60):
            rows.append(
                (
                    len(rows),
                    " ".join(rng.choices(words, k=300)),
                    None if lang == unlearned else lang,
                )
            )
    docs_df = documents(spark, rows)
    filtered_df = filter_known_languages(docs_df, train_language_profiles(docs_df))
    assert collect_sorted_tuples(filtered_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _, lang in rows if lang
    )


def test_filter_keeps_document_mixing_many_known_languages(spark):
    rng = random.Random(23)
    alphabets = ["ab c", "de f", "gh i", "jk l", "mn o", "pq r", "st u", "vw x"]
    profiles = train_language_profiles(
        documents(
            spark,
            [
                (0, " ".join(generate_words(rng, 900, alphabet)), alphabet)
                for alphabet in alphabets
            ],
        )
    )
    mixed_text = " ".join(
        word for alphabet in alphabets for word in generate_words(rng, 60, alphabet)
    )
    assert (
        filter_known_languages(documents(spark, [(1, mixed_text)]), profiles).count()
        == 1
    )


def test_predicts_undetermined_without_training_labels(spark):
    empty_profiles = train_language_profiles(documents(spark, []))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, "words")]), empty_profiles)
    ) == [(1, "und", 0.0, None)]


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="distinct"):
        train_language_profiles(
            documents(
                spark,
                [(index, "text", str(index)) for index in range(MAX_LANGUAGES + 1)],
            )
        )
