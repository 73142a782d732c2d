"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1/-1 values. A trigram *binds* its letter vectors by
rotating each by its position and multiplying them. A profile *bundles* trigrams by summing them.
Texts that share trigrams have profiles with high cosine similarity, regardless of alphabet size.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from barmill.llm.batches import (
    Batches,
    sizes_to_offsets,
    byte_lengths,
    find_run_offsets,
    slice_by_cost,
    split_batches,
)
from barmill.llm.documents import doc_id, filter_in_parallel, text_bytes
from barmill.operators.partitioning import spread

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

# Profile texts in batches of about 1 MiB and at most about 256 texts.
_GROUP_BYTES, _TEXT_OVERHEAD = 1 << 20, 1 << 12
_CHARACTERS_AT_ONCE = 1 << 20
_COMMON_AT_ONCE = 512
_RARE_AT_ONCE = 2048
# Approximate per-profile speedup of adding a trigram by matrix product rather than individually.
_PRODUCT_GAIN = 3
# Overhead of preparing a trigram for that product, as an equivalent number of extra profiles.
_COLUMN_COST = 8
# Rare trigrams are summed in 8-bit integers, so any that reach this weight are treated as common.
_MAX_RARE_WEIGHT = 128


@dataclass(frozen=True)
class LetterVectorSpace:
    """Random letter vectors determined by ``seed``. ``dimensions`` must be a multiple of 8."""

    dimensions: int = 4096
    seed: int = 0

    def profiles(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Compute one trigram profile per group of texts. Group ids start at 0.

        A trigram is weighted by the square root of its count in a text, so that a repeated word
        cannot dominate. Weights are rounded up to integers, making the sums exact in any order.

        Each trigram is bound once. Common trigrams are added to all profiles by a matrix product,
        and rare ones only to the profiles that contain them.
        """
        letters, text_indices, codes, counts = _count_trigrams(texts)
        rows = group_ids[text_indices]
        weights = np.ceil(np.sqrt(counts, dtype=np.float32))
        trigrams, columns = np.unique(codes, return_inverse=True)

        # Signs are stored as bits, so multiplication is XOR. Rotations shift by whole bytes.
        vectors = np.stack([self._vector(letter) for letter in letters])
        first, second, third = (np.roll(vectors, shift, axis=1) for shift in (2, 1, 0))

        def bind_trigrams(indices: np.ndarray) -> np.ndarray:
            a, b, c = np.unravel_index(trigrams[indices], (len(letters),) * 3)
            return np.unpackbits(first[a] ^ second[b] ^ third[c], axis=1)

        negative_sums = np.zeros((group_ids.max() + 1, self.dimensions))
        min_common_weight = min(
            (len(negative_sums) + _COLUMN_COST) / _PRODUCT_GAIN, _MAX_RARE_WEIGHT
        )
        is_common = np.bincount(columns, weights) >= min_common_weight
        for block_columns, block in _iter_dense_blocks(
            rows, columns, weights, is_common, len(negative_sums)
        ):
            negative_sums += block @ bind_trigrams(block_columns).astype(np.float32)
        for block_columns, entries, positions in _iter_sparse_blocks(
            rows, columns, ~is_common
        ):
            _accumulate_sparse(
                negative_sums,
                bind_trigrams(block_columns),
                rows[entries],
                positions,
                weights[entries].astype(np.uint8),
            )
        return (
            np.bincount(rows, weights, len(negative_sums))[:, None] - 2 * negative_sums
        )

    def _vector(self, letter: int) -> np.ndarray:
        digest = hashlib.shake_128(f"{self.seed} {letter}".encode()).digest(
            self.dimensions // 8
        )
        return np.frombuffer(digest, np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one prototype vector per language, sorted alphabetically by language."""

    space: LetterVectorSpace
    languages: Sequence[str]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.array([*self.languages, UNDETERMINED])
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        prototypes = _normalize_vectors(self.prototypes)
        chunks = slice_by_cost(byte_lengths(texts) + _TEXT_OVERHEAD, _GROUP_BYTES)
        for chunk in chunks if self.languages else ():
            profiles = self.space.profiles(
                texts[chunk], np.arange(chunk.stop - chunk.start)
            )
            similarities = (_normalize_vectors(profiles) @ prototypes.T).round(9)
            label_indices[chunk] = np.where(
                profiles.any(axis=1), similarities.argmax(axis=1), -1
            )
            scores[chunk] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [labels[label_indices], scores], ["lang_pred", "score"]
        )

    def prediction(self) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for the ``text`` column."""

        @arrow_udf("lang_pred string, score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            return self.predict(texts)

        return nearest_language(text_bytes())


def fit_languages(
    docs: DataFrame, space: LetterVectorSpace = LetterVectorSpace()
) -> LanguageModel:
    """Fit one prototype per ``lang`` by summing the profiles of its texts.

    Each task pre-aggregates its texts, so only one vector per task and language is shuffled. Rows
    with a null language or no letters are ignored, and duplicate rows count each time.
    """

    def aggregate_profiles(batches: Batches) -> Batches:
        sums = {}
        for batch in split_batches(batches, "text", _GROUP_BYTES, _TEXT_OVERHEAD):
            langs = batch["lang"].dictionary_encode()
            profiles = space.profiles(
                batch["text"], langs.indices.to_numpy().astype(np.int64)
            )
            for lang, profile in zip(
                langs.dictionary.tolist(), profiles.astype(np.int64)
            ):
                sums[lang] = sums.get(lang, 0) + profile
        for lang, profile in sums.items():
            if profile.any():
                yield pa.record_batch({"lang": [lang], "profile": [profile]})

    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"), text_bytes()
    ).dropna()
    lang_profiles = sorted(
        spread(labelled_df)
        .mapInArrow(aggregate_profiles, "lang string, profile array<long>")
        .select("lang", posexplode("profile").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "value")))["value"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_profiles) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has over {MAX_LANGUAGES} different values")
    prototypes = np.array([profile for _, profile in lang_profiles], float).reshape(
        -1, space.dimensions
    )
    return LanguageModel(space, [lang for lang, _ in lang_profiles], prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, nearest language ``lang_pred`` and cosine similarity ``score``.

    Predictions use the full text and no other column. Null text or text without letters gets
    ``und`` with score 0, as does every text if the model has no languages. Negative similarities
    are clipped to 0, and ties are broken alphabetically. Duplicate rows and null ids are preserved.
    """
    texts_df = spread(docs.select(doc_id(), "text"))
    return texts_df.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.06,
) -> DataFrame:
    """Return the rows identified as one of ``languages`` (default: all in the model), unchanged.

    Unrelated profiles have a cosine similarity of about ``dimensions ** -0.5``. The default
    ``min_score`` is nearly four times that, so it rejects texts in scripts not seen in training.
    A model with no languages only rejects texts without letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = model.prediction()
    allowed = list(model.languages if languages is None else languages)
    return filter_in_parallel(
        docs, prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _count_trigrams(
    texts: pa.Array,
) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and each text's distinct trigrams as (text index, code, count) arrays.

    A trigram is a letter with its two adjacent characters. Runs of non-letters count as one space.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts.tolist()]
    joined = "".join(padded)
    offsets = sizes_to_offsets([len(text) for text in padded])

    def iter_code_point_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(joined) - 2, _CHARACTERS_AT_ONCE):
            chunk = joined[start : start + _CHARACTERS_AT_ONCE + 2]
            yield start, np.frombuffer(chunk.encode("utf-32-le"), np.int32)

    is_present = np.zeros(sys.maxunicode + 1, bool)
    for _, code_points in iter_code_point_chunks():
        is_present[code_points] = True
    unique_code_points = np.flatnonzero(is_present).tolist()
    letters = [
        ord(" "),
        *(code_point for code_point in unique_code_points if chr(code_point).isalpha()),
    ]
    base = len(letters)
    # Sorting the keys dominates the runtime, and 32-bit keys sort twice as fast.
    key_type = np.int32 if len(padded) * base**3 < 2**31 else np.int64
    symbol_lookup = np.zeros(len(is_present), np.int32)
    symbol_lookup[letters] = np.arange(base)

    keys = counts = np.zeros(0, np.int64)
    for start, code_points in iter_code_point_chunks():
        symbols = symbol_lookup.take(code_points)
        sizes = np.diff(offsets.clip(start + 1, start + len(code_points) - 1))
        text_indices = np.repeat(np.arange(len(padded), dtype=key_type), sizes)
        chunk_keys = (
            (text_indices * base + symbols[:-2]) * base + symbols[1:-1]
        ) * base + symbols[2:]
        keys, counts = _merge_counts(keys, counts, chunk_keys[symbols[1:-1] > 0])
    return letters, *np.divmod(keys, base**3), counts


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``keys`` and their ``counts`` with ``occurrences`` merged in."""
    new_keys, new_counts = np.unique(occurrences, return_counts=True)
    if not len(keys):
        return new_keys, new_counts
    positions = np.searchsorted(keys, new_keys)
    is_existing = keys.take(positions, mode="clip") == new_keys
    counts = counts.copy()
    counts[positions[is_existing]] += new_counts[is_existing]
    insert_positions, new_keys, new_counts = (
        array[~is_existing] for array in (positions, new_keys, new_counts)
    )
    return np.insert(keys, insert_positions, new_keys), np.insert(
        counts, insert_positions, new_counts
    )


def _iter_dense_blocks(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    is_common: np.ndarray,
    num_profiles: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the common columns of a sparse weight matrix as dense (columns, weights) blocks."""
    common_columns = np.flatnonzero(is_common)
    entry_mask = is_common[columns]
    dense = np.zeros((num_profiles, len(common_columns)), np.float32)
    flat_indices = (
        rows[entry_mask] * len(common_columns)
        + sizes_to_offsets(is_common)[columns[entry_mask]]
    )
    np.add.at(dense.ravel(), flat_indices, weights[entry_mask])
    for start in range(0, len(common_columns), _COMMON_AT_ONCE):
        block_slice = slice(start, start + _COMMON_AT_ONCE)
        yield common_columns[block_slice], dense[:, block_slice]


def _iter_sparse_blocks(
    rows: np.ndarray, columns: np.ndarray, is_rare: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of rare columns as (columns, entry indices, each entry's column in the block).

    Nearly all trigrams are rare in a script with thousands of letters. Columns are sorted by a row
    that contains them, so each profile touches few blocks and the work scales with text length.
    """
    row_by_column, positions = np.zeros((2, len(is_rare)), np.int32)
    row_by_column[columns] = rows
    rare_columns = np.flatnonzero(is_rare)[np.argsort(row_by_column[is_rare])]
    positions[rare_columns] = np.arange(len(rare_columns))
    entries = np.flatnonzero(is_rare[columns])
    block_ids = positions[columns[entries]] // _RARE_AT_ONCE
    entries = np.split(
        entries[np.argsort(block_ids, kind="stable")], np.cumsum(np.bincount(block_ids))
    )
    for start, block_entries in zip(
        range(0, len(rare_columns), _RARE_AT_ONCE), entries
    ):
        yield rare_columns[start : start + _RARE_AT_ONCE], block_entries, positions[
            columns[block_entries]
        ] - start


def _accumulate_sparse(
    sums: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    positions: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add each ``weight * vectors[position]`` to ``sums[row]``, in runs of total weight < 256."""
    weight_offsets = find_run_offsets(
        np.cumsum(weights, dtype=np.int64) // (256 - int(weights.max()))
    )
    for start, stop in pairwise(
        np.union1d(find_run_offsets(rows), weight_offsets).tolist()
    ):
        run = slice(start, stop)
        sums[rows[start]] += np.einsum(
            "t,td->d", weights[run], vectors.take(positions[run], axis=0)
        )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
