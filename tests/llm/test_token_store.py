"""Tests for the ORC token store: lossless round trips and file layout."""

import zlib
from itertools import accumulate, pairwise

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from barmill.llm.queries import WORD_TOKENIZER, stored_tokens, get_tokenizer_path
from barmill.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ids_of,
    load_reference_tokenizer,
    serialize_token_ids,
    generate_text,
)
from tests.support import configured, rows


def round_trip_token_store(spark, records, store_dir, **write_options):
    docs = documents(spark, records)
    write_token_store(
        docs, store_dir, get_tokenizer_path(WORD_TOKENIZER), 2, **write_options
    )
    return read_token_store(spark, store_dir)


def count_scanned_rows(spark, df) -> int:
    """Execute the query and return the number of rows decoded by the token file scan."""
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_sample_corpus_round_trips_in_order(spark, sample_dir, sample_documents):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    tokenized_docs = [[*ids_of(tokenizer, text), 2] for _, text, *_ in sample_documents]
    assert rows(stored_tokens(spark, sample_dir)) == [
        (document[0], start, len(token_ids), zlib.crc32(serialize_token_ids(token_ids)))
        for document, token_ids, start in zip(
            sample_documents,
            tokenized_docs,
            accumulate(map(len, tokenized_docs), initial=0),
        )
    ]


def test_edge_case_rows_round_trip_with_contiguous_offsets(spark, tmp_path):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    store = round_trip_token_store(spark, EDGE_CASE_ROWS, tmp_path)
    expected = rows((row[0], [*ids_of(tokenizer, row[1]), 2]) for row in EDGE_CASE_ROWS)
    assert rows(store.select("doc_id", "ids")) == expected
    starts, lengths, doc_ids = zip(*rows(store.select("start", "n_tokens", "doc_id")))
    assert starts == tuple(accumulate(lengths[:-1], initial=0))
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    assert rows(round_trip_token_store(spark, [], tmp_path)) == []
    with pytest.raises(AnalysisException, match="already exists"):
        round_trip_token_store(spark, [(1, "text")], tmp_path)


def test_orc_layout_supports_splits_and_data_skipping(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    records = [(2 * i, generate_text(i % 50, 30)) for i in range(3000 * parallelism)]
    store = round_trip_token_store(spark, records, tmp_path, stripe_bytes=1 << 16)
    files = [orc.ORCFile(path) for path in sorted((tmp_path / "tokens").glob("*.orc"))]
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)
    assert all(file.file_version == "0.12" for file in files)
    doc_ids = [
        value for file in files for value in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert all(a < b for a, b in pairwise(doc_ids)) and len(doc_ids) == len(records)

    assert 0 < count_scanned_rows(spark, store.filter("doc_id = 500")) <= 1000
    # This odd ID is absent but within a row group's min/max range, so only a Bloom filter rules it out.
    assert count_scanned_rows(spark, store.filter("doc_id = 501")) == 0
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        partition_ids = (
            read_token_store(spark, tmp_path)
            .selectExpr("spark_partition_id()")
            .distinct()
        )
        assert partition_ids.count() > len(files)
