"""Tests for language identification: vector algebra, held-out accuracy and edge cases."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barmill.llm.language import (
    LetterVectorSpace,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from barmill.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import rows, values


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (i, generate_text(i, lang=lang), lang)
        for lang in SYLLABLES
        for i in range(100, 110)
    ]
    return fit_languages(
        documents(spark, [*records, (1, "123", "xx"), (2, generate_text(2), None)])
    )


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    space = LetterVectorSpace(dimensions=64)
    text = "Banana, bánd 42 a-ha ananas"
    words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    trigrams = Counter(word[i : i + 3] for word in words for i in range(len(word) - 2))
    expected = np.zeros(64)
    for trigram, count in trigrams.items():
        signs = [
            1 - 2.0 * np.unpackbits(space._vector(ord(letter))) for letter in trigram
        ]
        trigram_vector = np.roll(signs[0], 16) * np.roll(signs[1], 8) * signs[2]
        expected += math.ceil(math.sqrt(count)) * trigram_vector
    profiles = space.profiles(pa.array(["other", text], pa.binary()), np.arange(2))
    assert profiles[1].tolist() == expected.tolist()


def test_profiles_are_independent_of_grouping_and_chunking(monkeypatch):
    # Synthetic texts; the CJK ones use a large alphabet, so they share almost no trigrams.
    space = LetterVectorSpace(dimensions=64)
    rng = random.Random(0)
    cjk_texts = [
        "".join(chr(0x4E00 + rng.randrange(900)) for _ in range(50)) for _ in range(40)
    ]
    texts = pa.array(
        ["", "12", *cjk_texts, *(generate_text(i, 20) for i in range(40))], pa.binary()
    )
    group_ids = np.arange(len(texts)) % 41
    text_profiles = np.vstack(
        [space.profiles(texts[i : i + 1], group_ids[:1]) for i in range(len(texts))]
    )
    monkeypatch.setattr("barmill.llm.language._CHARACTERS_AT_ONCE", 7)
    assert (
        space.profiles(texts, np.arange(len(texts))).tolist() == text_profiles.tolist()
    )
    assert (
        space.profiles(texts, group_ids).tolist()
        == (text_profiles[:41] + text_profiles[41:]).tolist()
    )


def reference_profile(space, text):
    words = [
        f" {word} "
        for word in re.findall(r"[^\W\d]+", text.decode(errors="replace").lower())
    ]
    trigrams = Counter(word[i : i + 3] for word in words for i in range(len(word) - 2))
    profile = np.zeros(space.dimensions)
    for trigram, count in trigrams.items():
        a, b, c = (
            1 - 2.0 * np.unpackbits(space._vector(ord(letter))) for letter in trigram
        )
        profile += math.ceil(math.sqrt(count)) * np.roll(a, 16) * np.roll(b, 8) * c
    return profile


@pytest.mark.parametrize("letters", [20, 3000])
@pytest.mark.parametrize("groups", [1, 3, 600])
def test_profiles_match_reference_for_edge_cases_and_frequent_trigrams(letters, groups):
    # Synthetic texts: no letters, invalid UTF-8, duplicates, and trigram weights near 128 and 256.
    space = LetterVectorSpace(dimensions=64)
    rng = random.Random(0)
    cjk_text = "".join(
        chr(0x4E00 + rng.randrange(letters)) for _ in range(5000)
    ).encode()
    repetitive_texts = [
        f"{word} ".encode() * n**2
        for word, n in (("abcde", 127), ("fg", 128), ("hi", 257))
    ]
    texts = [b"12", b"\xffab\xc3", cjk_text, cjk_text, *repetitive_texts, *[b""] * 593]
    group_ids = np.arange(len(texts)) % groups
    expected = np.zeros((groups, 64))
    np.add.at(expected, group_ids, [reference_profile(space, text) for text in texts])
    assert (
        space.profiles(pa.array(texts, pa.binary()), group_ids).tolist()
        == expected.tolist()
    )


def test_trigram_vectors_are_computed_once_even_for_rare_trigrams(monkeypatch):
    def unpackbits_spy(packed, axis):
        batch_sizes.append(len(packed))
        return original_unpackbits(packed, axis=axis)

    original_unpackbits = np.unpackbits
    batch_sizes = []
    monkeypatch.setattr(np, "unpackbits", unpackbits_spy)
    texts = pa.array([f"a {chr(0x4E00 + i // 2)}" for i in range(100)], pa.binary())
    LetterVectorSpace(dimensions=64).profiles(texts, np.arange(100))
    assert sum(batch_sizes) == 51


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample_documents):
    predictions = rows(document_languages(spark, sample_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, *_ in sample_documents
    ]
    is_correct = [
        row[2] == document[2]
        for row, document in zip(predictions, sample_documents)
        if row[1]
    ]
    assert np.mean(is_correct) >= 0.99


def test_identify_languages_handles_edge_cases(spark, model):
    predictions = rows(identify_languages(documents(spark, EDGE_CASE_ROWS), model))
    assert model.languages == ["de", "en", "ru"]
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (1, 2, 3, 6)
    ]
    expected = {(None, "de"), (None, "en"), (-5, "ru"), (10, "en"), (2**62, "en")}
    assert {row[:2] for row in predictions if row[2] > 0.7} == expected


def test_language_filter_uses_only_text_column(spark, model):
    texts = [
        generate_text(1),
        generate_text(2, 3, "de"),
        generate_text(3, lang="ru"),
        "ελληνικό κείμενο εδώ",
        "12",
        None,
    ]
    docs = documents(spark, [(doc_id, text, "de") for doc_id, text in enumerate(texts)])
    assert filter_by_language(docs, model).columns == docs.columns
    assert values(filter_by_language(docs, model), "doc_id") == [0, 1, 2]
    assert values(filter_by_language(docs, model, ["ru"]), "doc_id") == [2]


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, generate_text(1), "zz"), (2, generate_text(1), "aa")])
    assert values(identify_languages(docs, fit_languages(docs)), "lang_pred") == [
        "aa",
        "aa",
    ]


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "word"), (2, "12")])
    untrained_model = fit_languages(empty_df)
    assert rows(identify_languages(empty_df, model)) == []
    assert rows(identify_languages(docs, untrained_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert values(filter_by_language(docs, untrained_model), "doc_id") == [1]
