"""Per-stage and end-to-end tests for the corpus pipeline."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from barmill.llm.queries import BYTE_TOKENIZER, SEQUENCE_END_ID, SEQUENCE_LENGTH
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ids_of,
    load_reference_tokenizer,
    generate_text,
)
from tests.llm.test_packing import assert_lossless_packing
from tests.support import rows, values

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, lang=lang), lang)
    for doc_id, lang in enumerate(["en", "de"] * 150, 100)
]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id).replace(" ", " | ")) for doc_id in range(500, 520)
]
PASSAGE = generate_text(1, 100)


def write_tables(spark, data_dir, records):
    docs = documents(spark, records).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = {row[0]: 1 for row in CLEAN_DOCS} | {
        row[0]: 0 for row in LOW_QUALITY_DOCS[:10]
    }
    columns = {"doc_id": list(labels), "quality": list(labels.values())}
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_stages_drop_expected_documents_and_pack_the_rest(spark, scratch, tmp_path):
    injected_records = [
        (600, "12 34 56"),
        (601, None),
        (602, generate_text(602, 10)),
        (603, CLEAN_DOCS[0][1]),
        (604, CLEAN_DOCS[2][1].replace(" ", "  ")),
        (605, f"{generate_text(605)}({PASSAGE})"),
        (606, f"[{PASSAGE}]{generate_text(606)}"),
    ]
    docs = write_tables(
        spark, tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + injected_records
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = scratch.save(stage(spark, docs, str(tmp_path)))
        dropped_ids[name] = sorted(
            set(values(input_docs, "doc_id")) - set(values(docs, "doc_id"))
        )
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
    assert dropped_ids == {
        "language_id": [600, 601],
        "quality_rules": [*range(500, 520), 602],
        "simhash_near_dedup": [603, 604],
        "suffix_array_dedup": [],
    }
    texts = {row[0]: row[1] for row in CLEAN_DOCS} | {
        605: f"{generate_text(605)}()",
        606: f"[]{generate_text(606)}",
    }
    expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    assert rows(docs.select("doc_id", "text", "n_chars")) == expected
    assert_lossless_packing(corpus_pipeline.run(spark, str(tmp_path)).collect(), texts)


@pytest.mark.parametrize(
    "name, copies, null_texts",
    [
        ("language_id", 2, 0),
        ("quality_rules", 2, 0),
        ("simhash_near_dedup", 1, 1),
        ("suffix_array_dedup", 0, 1),
    ],
)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, copies, null_texts):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = values(
        stage(spark, write_tables(spark, tmp_path, EDGE_CASE_ROWS), str(tmp_path)),
        "text",
    )
    assert (texts.count(generate_text(10)), texts.count(None)) == (copies, null_texts)
    assert {generate_text(11), generate_text(12), generate_text(15, 30_000)} <= set(
        texts
    )


def test_removes_duplicate_passage_of_many_short_words(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    assert len(passage) < 400
    records = [
        (1, f"{generate_text(1)} {passage} end"),
        (2, f"start {passage} {generate_text(2)}"),
        CLEAN_DOCS[0],
    ]
    docs = write_tables(spark, tmp_path, records)
    deduplicated = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    expected = [
        (1, f"{generate_text(1)}  end"),
        (2, f"start  {generate_text(2)}"),
        CLEAN_DOCS[0][:2],
    ]
    assert rows(deduplicated.select("doc_id", "text")) == expected


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_failed_build_resumes_and_writes_padded_sequences(
    spark, tmp_path, monkeypatch, capsys
):
    write_tables(spark, tmp_path, CLEAN_DOCS[:12])
    first_stage = Mock(
        side_effect=lambda spark, docs, data_dir: docs.filter(col("lang") == "en")
    )
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), corpus_pipeline.STAGES[-1]]
    )
    with monkeypatch.context() as env_patch, pytest.raises(
        RuntimeError, match="TOKENIZER_DIR"
    ):
        env_patch.delenv("TOKENIZER_DIR")
        corpus_pipeline.build(spark, data_dir, output_dir)

    corpus_pipeline.main([data_dir, output_dir])

    assert "first: 6 rows" in capsys.readouterr().out
    stored_ids = []
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    output_paths = corpus_pipeline.build(spark, data_dir, output_dir)
    for _, lengths, packed_ids in rows(spark.read.parquet(output_paths["sequences"])):
        token_ids = np.frombuffer(packed_ids, "<u4").tolist()
        assert token_ids[sum(lengths) :] == [0] * (SEQUENCE_LENGTH - sum(lengths))
        stored_ids += token_ids[: sum(lengths)]
    expected = [
        [*ids_of(tokenizer, text), SEQUENCE_END_ID] for _, text, _ in CLEAN_DOCS[:12:2]
    ]
    assert sorted(stored_ids) == sorted(sum(expected, []))
    assert first_stage.call_count == 1
    with pytest.raises(ValueError, match="made from"):
        corpus_pipeline.build(spark, str(tmp_path / "other tables"), output_dir)
