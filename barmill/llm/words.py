"""Encode individual words with a ``tokenizers`` tokenizer.

The library spends most of its time per word on normalization, pre-tokenization and offset tracking.
A *plain* word is a run of letters with optional leading whitespace and trailing punctuation. Its
preprocessed form is known in advance, so it takes a fast path straight to the model.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import product
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barmill.llm.batches import build_binary_array

ID_BYTES = 4

# Latin, Greek and Cyrillic letters. No two of them combine under Unicode composition.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_BLANKS = ("", " ", "\n", "\n\n")
_MARKS = f"[{re.escape(punctuation)}]{{0,8}}"
_PLAIN_WORD_PART_PATTERN = re.compile(f"[ \n]*[{_LETTERS}]*{_MARKS}")


class WordEncoder:
    """Encode words to the same token ids as the library, without adding special tokens.

    Plain words are identified by probing the tokenizer with letters, whitespace and punctuation.
    The fast path is disabled if the handling of a letter depends on its neighbours, or if an added
    token could occur inside a plain word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        # Translation table from each letter to its preprocessed form.
        self._spelling: dict[int, str] = {}
        # Maps leading whitespace to its own token ids and the prefix it adds to the letters.
        self._blanks: dict[str, tuple[list[int], str]] = {}
        self._marks = lru_cache(4096)(self._ids_of_marks)
        self._plain = re.compile(self._plain_pattern() or "(?!)").fullmatch

    def encode(self, words: pa.Array) -> pa.BinaryArray:
        """Return each word's token ids as little-endian unsigned 32-bit integers."""
        ids, offsets = array("I"), array("q", [0])
        for word in words.cast(pa.binary()).to_numpy(zero_copy_only=False):
            ids.fromlist(self.ids_of(word.decode(errors="replace")))
            offsets.append(len(ids))
        return build_binary_array(
            np.asarray(ids, "<u4").view(np.uint8), ID_BYTES * np.asarray(offsets)
        )

    def ids_of(self, word: str) -> list[int]:
        match = self._plain(word)
        if not match or (trailing_ids := self._marks(match[3])) is None:
            return self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
                0
            ].ids
        leading_ids, prefix = self._blanks[match[1]]
        tokens = self._tokenize(prefix + match[2].translate(self._spelling))
        return leading_ids + [token.id for token in tokens] + trailing_ids

    def _plain_pattern(self) -> str | None:
        """Populate the letter and whitespace tables and return the plain-word regex, if any."""
        base_pieces = self._pieces("a")
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_added_words = any(
            _PLAIN_WORD_PART_PATTERN.fullmatch(token.content) for token in added_tokens
        )
        if len(base_pieces) != 1 or not base_pieces[0].endswith("a") or has_added_words:
            return None
        for letter in _LETTERS:
            pieces = self._pieces(f"a{letter}a")
            if len(pieces) == 1 and (
                match := re.fullmatch(re.escape(*base_pieces) + "(.+)a", *pieces)
            ):
                self._spelling[ord(letter)] = match[1]
        for whitespace in _BLANKS:
            *leading_pieces, last_piece = self._pieces(f"{whitespace}a")
            self._blanks[whitespace] = self._ids_of_pieces(
                leading_pieces
            ), last_piece.removesuffix("a")

        letters = "".join(map(chr, self._spelling))
        pairs = "".join(
            map("".join, product(sorted({*letters} & {*ascii_letters}), repeat=2))
        )
        expected = base_pieces[0] + (letters + pairs).translate(self._spelling)
        if not letters or self._pieces(f"a{letters}{pairs}") != [expected]:
            return None
        return f"({'|'.join(_BLANKS)})([{letters}]+)({_MARKS})"

    def _ids_of_marks(self, suffix: str) -> list[int] | None:
        """Return token ids for trailing punctuation, or None if it is not split from the word."""
        first_piece, *trailing_pieces = self._pieces(f"a{suffix}")
        return (
            self._ids_of_pieces(trailing_pieces)
            if [first_piece] == self._pieces("a")
            else None
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into the pieces passed to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]

    def _ids_of_pieces(self, pieces: Iterable[str]) -> list[int]:
        return [token.id for piece in pieces for token in self._tokenize(piece)]
