"""Batch text encoding with a tokenizer from the ``tokenizers`` library."""

import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from repostnet.llm.words import WordCache, chunk_texts, concat_lists

# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IDS = pa.list_(pa.uint32())
_SEPARATORS, _PUNCTUATION = " \n", ".,"
_IS_SEPARATOR = 1
_IS_PUNCTUATION = 2
_IS_LETTER = 4
_IS_VISIBLE = 8
# Latin and Cyrillic characters that are classified as letters in every Unicode version.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſЀ-џ]+")
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}


class TextEncoder:
    """Encodes texts to the same token ids as the library, without adding special tokens.

    A byte-level tokenizer never merges across the start of a word, or between a letter and a
    following period or comma. Texts are split at those boundaries and each distinct chunk is encoded
    once and cached, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        self._memo = (
            WordCache(self._encode_chunks) if self._encodes_chunks_alike() else None
        )

        self._traits = np.where(np.arange(256) > ord(" "), _IS_VISIBLE, 0).astype(
            np.uint8
        )
        # An added token terminates the preceding text, which changes how its whitespace is grouped.
        self._traits[
            [*_SPACE_LEAD_BYTES, *(t.content.encode()[0] for t in self._added)]
        ] = 0
        self._traits[list(_SEPARATORS.encode())] |= _IS_SEPARATOR
        self._traits[list(_PUNCTUATION.encode())] |= _IS_PUNCTUATION
        self._traits[list(string.ascii_letters.encode())] |= _IS_LETTER

    @property
    def n_ids(self) -> int:
        """The highest token id in the vocabulary plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._memo is None:
            return pa.array([self._encode(text) for text in texts.to_pylist()], _IDS)
        chunks, offsets = chunk_texts(texts, self._may_cut)
        return concat_lists(self._memo(chunks), offsets)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize

        def encode_chunk(chunk: str) -> list[int]:
            if not _PLAIN_WORD.fullmatch(chunk):
                return self._encode(chunk)
            # A plain word needs no pre-tokenization, so apply the BPE merges directly.
            byte_level_word = (
                chunk.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            )
            return [token.id for token in tokenize(byte_level_word)]

        return pa.array([encode_chunk(chunk) for chunk in chunks], _IDS)

    def _encodes_chunks_alike(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        delimiters = set(_SEPARATORS + _PUNCTUATION)
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in self._added
            )
            and not any(token.content.isalpha() for token in self._added)
            and all(delimiters.isdisjoint(token.content) for token in self._added)
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        flags = np.pad(self._traits[data], 1)
        prev_flags = flags[:-2]
        curr_flags = flags[1:-1]
        next_flags = flags[2:]
        is_word_start = np.logical_and(
            curr_flags & _IS_SEPARATOR, next_flags & _IS_VISIBLE
        )
        return is_word_start | np.logical_and(
            curr_flags & _IS_PUNCTUATION, prev_flags & _IS_LETTER
        )
