"""Language identification by cross-parsing.

Each language is modelled as a suffix automaton over labelled reference text. A document is greedily parsed into the
longest phrases found in that text. The phrase count times the log of the reference size estimates the document's code
length in bits, and the language with the shortest code length is predicted. Case, digits and punctuation are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.llm.cross_parsing import CrossParser, segment_offsets, suffix_automaton
from kronefolio.llm.rows import (
    document_key,
    materialize_findings,
    valid_text,
    join_findings,
)
from kronefolio.llm.texts import chunk_by_size, in_slices, normalize_texts

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 500
REFERENCE_BYTES = 65_536
MAX_LANGUAGES = 200
# Coverage is about 0.25 for text in an unknown language with the same script, and about 0.9 for a trained language.
MIN_COVERAGE = 0.5

_PASSAGE_WORDS = 24
_CHUNK_BYTES = 1 << 20
_PARSER_CACHE_SIZE = 8
_DIGITS_TO_SPACES = bytes.maketrans(b"0123456789", b" " * 10)


@dataclass(frozen=True)
class LanguageProfile:
    """A language label with the size and suffix automaton of its reference text."""

    name: str
    known_bytes: int
    automaton: np.ndarray


def train_language_profiles(
    labelled: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    reference_bytes: int = REFERENCE_BYTES,
) -> list[LanguageProfile]:
    """Train a profile for each non-null ``lang`` from its texts that contain a letter.

    The sample is bounded: each language uses up to ``reference_bytes`` of passages from the ``sample_documents``
    distinct texts with the lowest hashes. Duplicates therefore count once, and the model, which is sent to every task,
    takes at most 36 times ``reference_bytes`` per language. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` labels.
    """

    def build_profile(key: tuple, sample: pa.Table) -> pa.Table:
        reference = _build_reference_text(
            sample["text"].combine_chunks(), reference_bytes
        )
        return pa.table(
            {
                "lang": [key[0]],
                "size": [len(reference)],
                "edges": [suffix_automaton(reference).tobytes()],
            }
        )

    texts = labelled.select(
        F.col("lang").cast("string"),
        valid_text().alias("text"),
        F.xxhash64("text").alias("draw"),
    )
    texts = texts.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    if labelled.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    sample_keys = (
        texts.select("lang", "draw")
        .distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_documents)
    )
    sample = (
        texts.join(F.broadcast(sample_keys), ["lang", "draw"], "semi")
        .select("lang", "text")
        .distinct()
    )
    rows = (
        sample.groupBy("lang")
        .applyInArrow(build_profile, "lang string, size long, edges binary")
        .collect()
    )
    return [
        LanguageProfile(name, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, size, edges in sorted(rows)
    ]


def identify_languages(docs: DataFrame, profiles: list[LanguageProfile]) -> DataFrame:
    """Return ``lang_pred``, ``score`` and ``coverage`` from :func:`detect_language` per row, keeping duplicates."""
    predictions = docs.select(
        "doc_id", detect_language(valid_text(), profiles).alias("found")
    )
    return predictions.select(
        "doc_id", "found.lang_pred", "found.score", "found.coverage"
    )


def filter_known_languages(
    docs: DataFrame, profiles: list[LanguageProfile], min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Drop documents that contain no letters or whose joint coverage is below ``min_coverage``.

    Documents that mix trained languages are kept. If ``profiles`` is empty, every document with a letter is kept.
    """
    if not profiles:
        return docs.filter(valid_text().rlike(r"\p{L}"))
    coverage = F.coalesce(
        detect_language(valid_text(), profiles)["joint_coverage"], F.lit(-1)
    )
    rejected = materialize_findings(
        docs.filter(coverage < min_coverage).select(*document_key()),
        "rejected-documents",
    )
    return join_findings(docs, rejected, "anti").select("document.*")


def detect_language(text: Column, profiles: list[LanguageProfile]) -> Column:
    """Classify a full, non-null text into a struct of ``lang_pred``, ``score``, ``coverage`` and ``joint_coverage``.

    ``score`` is the predicted language's probability among the trained languages, and ``coverage`` is the fraction of
    the text matched by long phrases of that language. ``joint_coverage`` uses the best-covering language for each
    segment of the text. Ties resolve to the first profile. If the text has no letters or ``profiles`` is empty, the
    result is ``und`` with score 0 and both coverage fields null.
    """
    labels = np.array([profile.name for profile in profiles] + [UNDETERMINED], object)
    bits_per_phrase = np.array(
        [[math.log2(profile.known_bytes)] for profile in profiles]
    )

    @F.arrow_udf(
        "lang_pred string, score double, coverage double, joint_coverage double"
    )
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_parser = lru_cache(_PARSER_CACHE_SIZE)(
            lambda index: CrossParser(profiles[index].automaton)
        )
        for texts in chain.from_iterable(map(in_slices, batches)):
            label_indices, (score, coverage, joint_coverage) = np.full(
                len(texts), -1
            ), np.zeros((3, len(texts)))
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            if profiles and has_letter.any():
                chunks = list(
                    chunk_by_size(
                        map(_join_padded, _tokenize(texts.filter(has_letter))),
                        _CHUNK_BYTES,
                    )
                )
                parses = (
                    zip(*map(get_parser(index).parse_stretches, chunks))
                    for index in range(len(profiles))
                )
                phrase_counts, covered = map(
                    np.stack,
                    zip(*(map(np.concatenate, by_chunk) for by_chunk in parses)),
                )
                bits = phrase_counts * bits_per_phrase
                label_indices[has_letter] = best = bits.argmin(axis=0)
                score[has_letter] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
                normalized_texts = list(chain.from_iterable(chunks))
                sizes = list(map(len, normalized_texts))
                offsets = segment_offsets(normalized_texts)[:-1]
                coverage[has_letter] = (
                    np.add.reduceat(covered, offsets, axis=1)[
                        best, np.arange(len(best))
                    ]
                    / sizes
                )
                joint_coverage[has_letter] = (
                    np.add.reduceat(covered.max(axis=0), offsets) / sizes
                )
            coverage_fields = (
                pa.array(values, mask=label_indices < 0)
                for values in (coverage, joint_coverage)
            )
            fields = [
                pa.array(labels[label_indices], pa.string()),
                pa.array(score),
                *coverage_fields,
            ]
            yield pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "coverage", "joint_coverage"]
            )

    return predict_language(text)


def _tokenize(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        text.translate(_DIGITS_TO_SPACES).split() for text in normalize_texts(texts)
    )


def _join_padded(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def _build_reference_text(texts: pa.Array, max_bytes: int) -> bytes:
    """Concatenate distinct passages up to ``max_bytes``, sampled round-robin so that no long text dominates."""
    ranked_passages = []
    for words in _tokenize(texts):
        passages = {
            b" ".join(words[start : start + _PASSAGE_WORDS])
            for start in range(0, len(words), _PASSAGE_WORDS)
        }
        ranked_passages += enumerate(
            sorted((xxhash.xxh3_64_intdigest(passage), passage) for passage in passages)
        )
    return _join_padded(
        list(dict.fromkeys(passage for _, (_, passage) in sorted(ranked_passages)))
    )[:max_bytes]
