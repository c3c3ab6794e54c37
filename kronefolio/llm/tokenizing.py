"""Encode texts to token ids, matching the output of the ``tokenizers`` library."""

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kronefolio.llm.texts import (
    WordCache,
    iter_text_bytes,
    in_slices,
    vectorize,
    pack_uint32,
    translate_words,
    unpack_uint32,
)

# Configuration of a lowercasing byte-level tokenizer that drops whitespace, so tokens never cross word boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Visible Latin characters that are unchanged by NFC and stable across Unicode versions. Excludes "<", which starts
# special tokens, and the dotted capital I, which lowercases to two characters.
_LATIN_WORD = "^[!-;=-~¡-įı-ɏ]*$"


def build_text_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Build a function that encodes non-null texts to token ids, without adding special tokens, padding or truncating.

    If tokens cannot cross word boundaries, each distinct word is encoded only once, which is several times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return pack_uint32(tokenizer.encode(text, add_special_tokens=False).ids)

    if not _supports_per_word_encoding(tokenizer):
        return lambda texts: (
            np.frombuffer(encode(text.decode()), "<u4")
            for text in iter_text_bytes(texts)
        )

    tokenize = tokenizer.model.tokenize
    alphabet = _byte_alphabet()

    def encode_pretoken(pretoken: str) -> bytes:
        byte_chars = (
            pretoken
            if pretoken.isascii()
            else pretoken.encode().decode("latin-1").translate(alphabet)
        )
        return pack_uint32([token.id for token in tokenize(byte_chars)])

    encode_pretokens = WordCache(vectorize(encode_pretoken))

    def encode_words(words: pa.Array) -> pa.Array:
        use_fallback = pc.invert(pc.match_substring_regex(words, _LATIN_WORD))
        parts = pc.replace_substring_regex(
            pc.utf8_lower(pc.if_else(use_fallback, "", words)), _WORD_PATTERN, r"\0 "
        )
        latin_ids = translate_words(pc.ascii_split_whitespace(parts), encode_pretokens)
        return pc.replace_with_mask(
            latin_ids, use_fallback, vectorize(encode)(words.filter(use_fallback))
        )

    def encode_by_word(texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in in_slices(texts):
            ids, offsets = unpack_uint32(
                translate_words(pc.ascii_split_whitespace(chunk), encode_words)
            )
            yield from np.split(ids, offsets[1:])[:-1]

    return encode_by_word


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    steps = (tokenizer.normalizer, tokenizer.pre_tokenizer)
    normalizer, pre_tokenizer = (
        {} if step is None else json.loads(step.__getstate__()) for step in steps
    )
    return (
        normalizer.get("normalizers") == _WORD_NORMALIZERS
        and pre_tokenizer.get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S*", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _byte_alphabet() -> str:
    """Return the byte-level alphabet. Visible bytes map to themselves, the rest to code points starting at U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )
