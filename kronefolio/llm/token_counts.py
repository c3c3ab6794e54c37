"""Token counting for unigram tokenizers (Kudo, ACL 2018) without materialising the tokens.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character of a word. The Viterbi pass keeps only
the best score and its token count at each position, so it needs no lattice or backtracking.

The rules match the ``tokenizers`` library's unigram model with the Metaspace pre-tokenizer:

- Every space starts a word and is replaced with U+2581, which also prefixes the first word. Text is not normalised.
- Scores are summed in double precision from the start of the word.
- Ties between paths are broken by the longest last piece.
- An out-of-vocabulary character scores 10 less than the lowest-scoring piece. With byte fallback it counts as one token
  per UTF-8 byte; otherwise, consecutive such characters count as a single unknown token.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.llm.rows import valid_text
from kronefolio.llm.texts import (
    WordCache,
    in_slices,
    vectorize,
    pack_uint32,
    translate_words,
    unpack_uint32,
)

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces with their scores, and whether unknown characters fall back to bytes."""

    scores: dict[str, float]
    byte_fallback: bool = False

    @classmethod
    def load(cls, path: str) -> "UnigramVocabulary":
        """Load a vocabulary from a ``tokenizers`` unigram JSON file or a SentencePiece model.

        Non-unigram SentencePiece models also have scores and are accepted. Token counts then reflect unigram
        segmentation over their pieces, not the model's own encoder.
        """
        if path.endswith(".json"):
            model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
            if model["type"] != "Unigram":
                raise ValueError(
                    f"{path} holds a {model['type']} model, which has no scores"
                )
            return cls(dict(model["vocab"]), model.get("byte_fallback", False))
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved = (model.is_unknown, model.is_control, model.is_unused, model.is_byte)
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved)
        }
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, including duplicates. Null or empty text has zero tokens."""
    return docs.select(
        "doc_id", token_count(valid_text(), vocabulary).alias("n_tokens")
    )


def token_count(text: Column, vocabulary: UnigramVocabulary) -> Column:
    """Return the number of tokens in a non-null text column. Per-word counts are cached within each task."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_pieces = WordCache(vectorize(_build_piece_counter(vocabulary)))
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        _sum_token_counts(chunk, count_pieces)
                        for chunk in in_slices(texts)
                    ]
                )
            )

    return count(text)


def _sum_token_counts(texts: pa.Array, count_pieces: WordCache) -> np.ndarray:
    words = pc.split_pattern(pc.replace_substring(texts, WORD_START, " "), " ")
    counts, offsets = unpack_uint32(translate_words(words, count_pieces))
    # Skip an empty first word, which means the text is empty or already has a leading space.
    starts = offsets[:-1] + (
        pc.binary_length(pc.list_element(words, 0)).to_numpy() == 0
    )
    prefix_sums = np.cumulative_sum(counts, dtype=np.int64, include_initial=True)
    return prefix_sums[offsets[1:]] - prefix_sums[starts]


def _build_piece_counter(vocabulary: UnigramVocabulary) -> Callable[[str], bytes]:
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score, 0))
    automaton.make_automaton()
    known_chars = {piece for piece in vocabulary.scores if len(piece) == 1}
    unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY

    def count_pieces(word: str) -> bytes:
        word = WORD_START + word
        # Matches are ordered by end position, then longest first.
        matches = automaton.iter(word)
        if not known_chars.issuperset(word):
            unknown_positions = (
                i for i, char in enumerate(word) if char not in known_chars
            )
            unknown_matches = [
                (i, (1, unknown_score, len(word[i].encode())))
                for i in unknown_positions
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        # The last element, accessed as index -1, represents the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        unknown_ends = set()
        for end, (length, score, unknown_bytes) in matches:
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                increment = 1
                if unknown_bytes:
                    increment = (
                        unknown_bytes
                        if vocabulary.byte_fallback
                        else end - 1 not in unknown_ends
                    )
                    unknown_ends.add(end)
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + increment,
                )
        return pack_uint32([counts[-2]])

    return count_pieces
