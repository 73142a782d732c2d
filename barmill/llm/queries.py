"""Queries that run the corpus operators with production parameters on a data directory's tables.

Each query takes ``(spark, data_dir)``. Where an operator returns texts or token ids, its query
returns their digests so that runs can be compared. Tokenizer files are loaded from the directory
set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from barmill.llm import (
    bpe,
    language,
    licenses,
    packing,
    quality,
    repeats,
    search,
    simhash,
    urls,
)
from barmill.llm.token_store import read_token_store, write_token_store
from barmill.queries.dataset import table_location
from barmill.storage import work_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
SEQUENCE_END_ID = 1
STORE_END_ID = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
REPEAT_BYTES, PASSAGE_WORDS = 400, 50
URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, name))


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Flag a deterministic 20% of documents to exclude from language identification training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    encoded = bpe.encode(read_corpus_table(spark, data_dir), tokenizer_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        "ids",
    )
    return (
        bpe.decode(encoded, tokenizer_path)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` at their existing source proportions and checksum each chunk's token ids."""
    chunks = packing.pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_END_ID, SEQUENCE_LENGTH
    )
    chunk_columns = [
        "doc_id",
        "start",
        "length",
        crc32("packed_ids").alias("ids_crc32"),
    ]
    return chunks.select(
        *chunk_columns, "doc_tokens", "sequence_id", "offset", "source", "packed_ids"
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_with_checksums(read_corpus_table(spark, data_dir)).drop("packed_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by quantized inner product for every 50th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = search.quantize(embeddings, "vec_id", "embedding")
    hits = search.search_top_k(
        vectors.filter(col("id") % 50 == 0), vectors, k=5, skip_own_id=True
    )
    return hits.withColumnRenamed("id", "vec_id")


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, coalesce(list_sum(list_transform(
        list_zip(asked.weights, other.weights), lambda pair: pair[1] * pair[2]
    )), 0)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    return urls.classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new ORC token store and read back each document's position, length and checksum."""

    @arrow_udf("long")
    def checksum(token_lists: pa.Array) -> pa.Array:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_lists
        ]
        return pa.array(checksums, pa.int64())

    docs = read_corpus_table(spark, data_dir)
    store_path = work_folder(spark, "tokens")
    write_token_store(
        docs, store_path, get_tokenizer_path(WORD_TOKENIZER), STORE_END_ID
    )
    return (
        read_token_store(spark, store_path)
        .withColumn("ids_crc32", checksum("ids"))
        .drop("ids")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document."""
    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir), licenses.fit_licenses(spark)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text stats and whether it passes the rules calibrated per language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(
        docs, quality.calibrate_thresholds(docs, labels)
    )
    return evaluated.select(
        "doc_id", *stat_columns, "base_failed", "kept", "broken_rules"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long duplicate substrings, and hash the remaining text.

    ``n_passage_bytes`` counts the bytes in long repeated word sequences, whether removed or not.
    """
    docs = read_corpus_table(spark, data_dir)
    deduplicated = repeats.remove_repeats(docs, REPEAT_BYTES, words=PASSAGE_WORDS)
    passage_bytes = aggregate(
        "passages", lit(0), lambda acc, span: acc + (span.stop - span.start)
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )
