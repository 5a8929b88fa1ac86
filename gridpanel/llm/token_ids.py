"""Encode texts to the exact ids of a ``tokenizers`` file, encoding each distinct word once."""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridpanel.llm.arrays import as_blobs, to_list_array
from gridpanel.llm.words import Words

ID_TYPE = np.dtype("<u4")

_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = f"^(?P<letters>{_LETTER}+)(?P<marks>[[:punct:]]*)$"

# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, ID_TYPE).tobytes()


def make_text_encoder(tokenizer_json: bytes) -> Callable[[pa.Array], pa.BinaryArray]:
    """Build an encoder from texts to packed ids, without special tokens, padding or truncation.

    A lowercasing tokenizer with an end-of-word suffix encodes words independently, so only the
    distinct words in a batch need encoding. Any other tokenizer, or one whose per-word output
    differs on the probe texts, falls back to encoding whole texts.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_encoder = partial(_encode_by_word, tokenizer)
    text_encoder = partial(_encode_whole, tokenizer)
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return text_encoder
    letters = re.findall(_LETTER, "".join(map(chr, range(256))))
    suffix_cases = (f"Café{char} word{char}{char}" for char in string.printable)
    probe = pa.array(["".join(letters), *letters, *suffix_cases, "it's 2024"])
    return (
        word_encoder
        if word_encoder(probe).equals(text_encoder(probe))
        else text_encoder
    )


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    decoded = (
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    )
    return _pack_id_lists(
        tokenizer.encode(text, add_special_tokens=False).ids for text in decoded
    )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    """Apply BPE directly to the letters of plain words, and the full tokenizer to the rest."""

    def encode_words(words: pa.Array) -> pa.BinaryArray:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        letter_ids = _encode_distinct(
            pc.utf8_lower(letters.fill_null("")), partial(_apply_bpe_merges, tokenizer)
        )
        remaining_ids = _encode_distinct(
            pc.coalesce(punctuation, words), partial(_encode_whole, tokenizer)
        )
        return pc.binary_join_element_wise(letter_ids, remaining_ids, b"")

    words = Words(texts)
    return pc.binary_join(
        to_list_array(_encode_distinct(words.values, encode_words), words.bounds), b""
    )


def _apply_bpe_merges(tokenizer: Tokenizer, pre_tokens: pa.Array) -> pa.BinaryArray:
    joined = b" ".join(pre_tokens.cast(pa.binary()).to_pylist())
    byte_level_words = (
        joined.decode("latin-1")
        .translate(_BYTE_TO_UNICODE)
        .split(_BYTE_TO_UNICODE[ord(" ")])
    )
    tokenized = map(tokenizer.model.tokenize, byte_level_words)
    return _pack_id_lists([token.id for token in tokens] for tokens in tokenized)


def _encode_distinct(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _pack_id_lists(id_lists: Iterable[list[int]]) -> pa.BinaryArray:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return as_blobs(np.array(ids, ID_TYPE), np.array(offsets))
