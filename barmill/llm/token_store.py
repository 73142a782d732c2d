"""ORC storage for token ids, supporting parallel reads and document lookups in training jobs.

A store is a directory. ``tokens`` holds one row per document, sharded by ascending ``doc_id``. Token
ids are an integer column, which ORC run-length encodes. ``shards`` records each shard's start offset
in the global token stream. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from barmill.llm.batches import Batches, sizes_to_offsets, byte_lengths, split_batches
from barmill.llm.documents import doc_id, text_bytes
from barmill.llm.tokens import (
    ENCODING_BATCH_BYTES,
    load_tokenizer,
    broadcast_encoder,
    unpack_ids,
)
from barmill.llm.words import ID_BYTES
from barmill.operators.joins import join_lookup
from barmill.operators.partitioning import estimate_partition_count
from barmill.storage import Location

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = (
    "shard int, first_id long, last_id long, documents long, tokens long, start long"
)


def write_token_store(
    docs: DataFrame,
    location: Location,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize every document, append ``end_id`` and write a new store, failing if one exists.

    Stripes of about ``stripe_bytes`` are the unit of read parallelism. Each group of
    ``row_index_stride`` rows has an index entry with its ``doc_id`` range and a Bloom filter, which
    readers use for data skipping.

    Every row is stored, with null or empty text encoded as just ``end_id``. Null ids sort first, and
    rows with the same id are ordered by text hash. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, load_tokenizer(tokenizer_path))

    def encode_partition(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in split_batches(batches, "text", ENCODING_BATCH_BYTES):
            packed_ids = get_encoder().encode(batch["text"], end_id)
            token_counts = byte_lengths(packed_ids) // ID_BYTES
            columns = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "offset": tokens_written + sizes_to_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
                "ids": unpack_ids(packed_ids),
            }
            tokens_written += token_counts.sum()
            yield pa.record_batch(columns)

    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(row_index_stride, 1000),
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    # Sort before tokenizing, because the text is smaller than its token ids.
    texts = docs.select(doc_id(), text_bytes())
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        estimate_partition_count(texts), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **orc_options
    ).orc(f"{location}/tokens")
    _compute_shard_metadata(_read_tokens(spark, location)).write.orc(
        f"{location}/shards"
    )


def read_token_store(spark: SparkSession, location: Location) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to ORC, which skips stripes and row groups by their metadata.
    """
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{location}/shards")
        .select("shard", "start")
    )
    return join_lookup(
        _read_tokens(spark, location), shards, ["shard"], salt_by=["shard"]
    ).select("doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids")


def _read_tokens(spark: SparkSession, location: Location) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{location}/tokens")


def _compute_shard_metadata(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    # An unpartitioned window is safe: one row per file is no more than any reader's file listing.
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("shard"))
    return shards.withColumn("start", cumulative_tokens - col("tokens"))
