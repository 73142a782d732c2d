"""Test BPE encoding and decoding against the tokenizers library applied to full texts."""

from hashlib import sha256
from itertools import product
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from barmill.llm import bpe
from barmill.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    get_tokenizer_path,
)
from barmill.llm.tokens import TextEncoder, load_tokenizer
from barmill.llm.words import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ids_of,
    load_reference_tokenizer,
    serialize_token_ids,
    table,
)
from tests.support import configured, get_query_plan, rows

FRAGMENTS = [*" \n\t\r\x85\xa0  　́aZé1.'sΣ日ก😀", "'ll", "<|endoftext|>"]


@pytest.mark.parametrize(
    "name, broadcast_words",
    [(WORD_TOKENIZER, 0), (WORD_TOKENIZER, 10**6), (BYTE_TOKENIZER, 200)],
)
def test_edge_case_round_trip_matches_reference(spark, name, broadcast_words):
    tokenizer = load_reference_tokenizer(name)
    path = get_tokenizer_path(name)
    encodings = [(row[0], ids_of(tokenizer, row[1])) for row in EDGE_CASE_ROWS]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "701"}):
        encoded_df = bpe.encode(documents(spark, EDGE_CASE_ROWS), path, broadcast_words)
        assert rows(bpe.decode(encoded_df, path)) == rows(
            (
                doc_id,
                serialize_token_ids(ids),
                tokenizer.decode(ids, skip_special_tokens=False),
            )
            for doc_id, ids in encodings
        )


def test_sample_corpus_digests_match_reference(spark, sample_dir, sample_documents):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text, *_ in sample_documents:
        ids = ids_of(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = [
            sha256(content).hexdigest()
            for content in (serialize_token_ids(ids), decoded)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert rows(bpe_round_trip(spark, sample_dir)) == expected


def test_decode_skips_null_and_unknown_ids_without_shuffle(spark):
    records = [
        (1, None),
        (2, []),
        (3, [None, 320, 999_999, -1, 320]),
        (None, [999_999]),
    ]
    encoded_df = table(spark, records, "doc_id long, ids array<int>")
    decoded_df = bpe.decode(encoded_df, get_tokenizer_path(WORD_TOKENIZER))
    assert rows(decoded_df.select("doc_id", "text", "position")) == [
        (doc_id, "a</w> a</w>" if doc_id == 3 else "", "extra")
        for doc_id in (None, 1, 2, 3)
    ]
    assert "BroadcastHashJoin" in get_query_plan(decoded_df)
    assert "partitioning" not in get_query_plan(decoded_df)


def test_empty_input_returns_no_rows(spark):
    path = get_tokenizer_path(WORD_TOKENIZER)
    assert rows(bpe.decode(bpe.encode(documents(spark, []), path), path)) == []


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encoder_matches_reference_under_cache_eviction(name):
    tokenizer = load_reference_tokenizer(name)
    encoder = TextEncoder(tokenizer, capacity=20)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
        )
    )
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()), end_id=7)
        assert encoded.tolist() == [
            serialize_token_ids([*ids_of(tokenizer, text), 7]) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_match_reference_for_each_character_and_position(name):
    tokenizer = load_reference_tokenizer(name)
    encoder = WordEncoder(tokenizer)
    templates = [
        "{0}",
        " {0}{0}.",
        "\n{0}s,",
        "\n\nThe{0}?",
        " é{0}Σ",
        " it{0}{0}'",
        "x,{0}!",
    ]
    for template, code_point in product(templates, range(0x600)):
        word = template.format(chr(code_point))
        assert encoder.ids_of(word) == ids_of(tokenizer, word), word


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_only_complex_words_fall_back_to_full_tokenizer(name):
    tokenizer = Mock(
        wraps=load_reference_tokenizer(name),
        normalizer=load_reference_tokenizer(name).normalizer,
    )
    WordEncoder(tokenizer).encode(pa.array([" Größe,***", "\nслово", "it's"]))
    tokenizer.encode_batch_fast.assert_called_once_with(
        ["it's"], add_special_tokens=False
    )


def test_respects_added_tokens_and_multi_character_normalizers():
    with_added_token = load_reference_tokenizer(BYTE_TOKENIZER)
    with_normalizer = load_reference_tokenizer(BYTE_TOKENIZER)
    with_added_token.add_tokens(["aphi"])
    with_normalizer.normalizer = normalizers.Replace("ph", "f")
    for tokenizer in (with_added_token, with_normalizer):
        assert WordEncoder(tokenizer).ids_of(" graphic") == ids_of(
            tokenizer, " graphic"
        )


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        str(tmp_path / "own.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(tmp_path / "own.json")
