"""Tokenizer loading and fast text encoding inside Spark tasks.

Token ids are passed in *packed* form: one binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barmill.llm.batches import build_binary_array, byte_lengths, flatten_bytes
from barmill.llm.words import ID_BYTES, WordEncoder

# Bytes of text that a task encodes at a time.
ENCODING_BATCH_BYTES = 4 << 20

_PROBE_TEXT = "It's 12  naïve words,\n\n\tone (more) line. \n"


def load_tokenizer(path: str | os.PathLike) -> Tokenizer:
    """Load a Hugging Face tokenizer file with truncation and padding disabled.

    Texts are encoded word by word, so the tokenizer must end a token wherever whitespace begins, as
    byte-level and word-level BPE do. Other tokenizers raise ``ValueError``.
    """
    tokenizer = Tokenizer.from_file(os.fspath(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    (ids,) = unpack_ids(TextEncoder(tokenizer).encode(pa.array([_PROBE_TEXT]))).tolist()
    if ids != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids:
        raise ValueError(f"{path} cannot be applied word by word")
    return tokenizer


def unpack_ids(packed_ids: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(packed_ids)
    return pa.ListArray.from_arrays(
        pa.array(offsets // ID_BYTES, pa.int32()), data.view("<i4")
    )


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, calling it only for uncached words.

    The cache holds up to ``capacity`` words and evicts the least frequently used when it overflows.
    """

    _LONGEST_REMEMBERED = 48

    def __init__(self, tokenizer: Tokenizer, capacity: int = 1_500_000):
        self.word_encoder = WordEncoder(tokenizer)
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.BinaryArray:
        """Return the packed token ids for each text, appending ``end_id`` if given."""
        packed_ids = self._encode_words(texts)
        if end_id is not None:
            packed_ids = pc.binary_join_element_wise(
                packed_ids, end_id.to_bytes(ID_BYTES, "little"), b""
            )
        # Arrow would otherwise retain its peak memory allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return packed_ids

    def _encode_words(self, texts: pa.Array) -> pa.BinaryArray:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return build_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        self._uses[cache_hits] += 1
        take_indices = np.full(len(distinct_words), -1)
        take_indices[word_indices[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(take_indices < 0)
        take_indices[cache_misses] = len(cache_hits) + np.arange(len(cache_misses))

        new_words = distinct_words.take(cache_misses)
        new_ids = self.word_encoder.encode(new_words)
        ids = pa.concat_arrays([self._ids.take(cache_hits), new_ids]).take(take_indices)
        is_cacheable = byte_lengths(new_words) <= self._LONGEST_REMEMBERED
        self._remember(new_words.filter(is_cacheable), new_ids.filter(is_cacheable))
        return ids

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._uses = np.append(self._uses, np.ones(len(words), np.int32))
        if len(self._words) > self._capacity:
            retained_indices = np.argsort(-self._uses, kind="stable")[
                : self._capacity * 3 // 4
            ]
            self._words, self._ids = self._words.take(retained_indices), self._ids.take(
                retained_indices
            )
            self._uses = self._uses[retained_indices] // 2


def broadcast_encoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer and return a function that gets the current worker's encoder.

    Executors do not need the tokenizer file. Workers reuse broadcast values across tasks, so the
    encoder's word cache is reused too.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def get_encoder() -> TextEncoder:
        state = broadcast_state.value
        if "encoder" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = TextEncoder(Tokenizer.from_str(state["definition"]))
        return state["encoder"]

    return get_encoder


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and where a space or newline follows non-whitespace.

    Non-ASCII whitespace starts with the UTF-8 bytes C2 or E1 to E3. Missing a split is harmless.
    """
    whitespace_offsets = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    prev1 = data[whitespace_offsets - 1]
    prev2 = data[whitespace_offsets - 2]
    prev3 = data[whitespace_offsets - 3]
    follows_word = (
        (prev1 > 0x20) & (prev1 < 0x7F)
        | (prev2 > 0xC2)
        | (prev3 == 0xE0)
        | (prev3 > 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_offsets[follows_word]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
