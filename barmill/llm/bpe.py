"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a join."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from barmill.llm.batches import (
    Batches,
    build_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    rebatch_by_group,
)
from barmill.llm.documents import document_key, text_or_empty
from barmill.llm.tokens import load_tokenizer, broadcast_encoder, unpack_ids
from barmill.llm.words import ID_BYTES
from barmill.operators.partitioning import spread
from barmill.storage import Scratch

# A word has at most a few token ids per byte, so this bounds the size of a broadcast row.
_MAX_BROADCAST_WORD_LENGTH = 24
# Number of words or ids looked up per row; must be a power of two. Sending a row to Python costs
# far more than a join.
_PER_ROW = 16


def encode(
    docs: DataFrame, tokenizer_path: str | os.PathLike, broadcast_words: int = 500_000
) -> DataFrame:
    """Encode each document to the same ids as the tokenizers library, adding no special tokens.

    Returns ``doc_id``, ``ids`` and ``packed_ids``, the same ids as little-endian 32-bit integers.

    Spark splits the texts into words, and each distinct word is encoded once. Up to
    ``broadcast_words`` of the most frequent words are broadcast-joined back, since they are the hot
    keys and make up most of the text. Only occurrences of the remaining words are shuffled, then
    merged back by position.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty text produces no ids. A task holds one whole document in memory at a time, however long.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    texts_df = spread(docs.select(document_key(), text_or_empty()))
    words = _words(tokenizer)
    result_scratch = Scratch(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        words_df = scratch.save(build_word_table(texts_df, tokenizer))
        is_frequent = _is_frequent(words_df, broadcast_words)
        frequent_df = result_scratch.save(
            words_df.filter(is_frequent).select("word", "ids")
        )
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_df = result_scratch.save(
            texts_df.select("key", posexplode(words).alias("position", "word"))
            .join(broadcast(frequent_df), "word", "left_anti")
            .join(words_df.filter(~is_frequent), "word")
            .groupBy("key")
            .agg(
                array_join(ordered_ids.cast("array<string>"), "")
                .cast("binary")
                .alias("rare")
            )
        )
    joined_df = _broadcast_join_items(
        texts_df.join(rare_df, "key", "left"),
        words,
        frequent_df,
        ["key.doc_id", "rare"],
    )
    assemble = partial(_assemble_ids, _get_word_end_sentinel(tokenizer))
    return joined_df.mapInArrow(
        assemble, "doc_id long, ids array<int>, packed_ids binary"
    )


def build_word_table(texts_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build a table of each distinct ``word`` with its ``count`` and token ``ids``.

    The ids are packed as bytes using the narrowest unsigned type that has room for a sentinel
    value, which terminates each word.
    """
    get_encoder = broadcast_encoder(texts_df.sparkSession, tokenizer)
    sentinel = _get_word_end_sentinel(tokenizer)

    def add_ids(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = flatten_bytes(
                get_encoder().word_encoder.encode(batch["word"])
            )
            downcast_ids = data.view("<u4").astype(sentinel.dtype)
            ids = build_binary_array(
                downcast_ids.view(np.uint8), offsets // ID_BYTES * sentinel.itemsize
            )
            yield batch.append_column(
                "ids", pc.binary_join_element_wise(ids, sentinel.tobytes(), b"")
            )

    counts_df = (
        texts_df.select(explode(_words(tokenizer)).alias("word"))
        .groupBy("word")
        .count()
    )
    return counts_df.mapInArrow(add_ids, "word string, count long, ids binary")


def decode(encoded_df: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Replace ``ids`` with ``text`` as decoded by the tokenizers library, keeping special tokens.

    Ids are broadcast-joined to the vocabulary, so there is no shuffle. Other columns are preserved,
    except that an existing ``text`` column is replaced. Null and unknown ids are skipped, and a
    null or empty array decodes to an empty string.
    """
    spark = encoded_df.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    vocab = tokenizer.get_vocab()
    decoder = tokenizer.decoder
    vocab_table = pa.table(
        {"id": pa.array(vocab.values(), pa.int32()), "piece": list(vocab)}
    )
    # Materialize the vocabulary, or its rows would be embedded in the query plan once per join.
    vocab_df = Scratch(spark).save(spark.createDataFrame(vocab_table))
    passthrough_schema = encoded_df.drop("ids", "text").schema

    def decode_batches(batches: Batches) -> Batches:
        for tokens, doc_offsets, (_, *passthrough_columns) in _iter_document_batches(
            batches
        ):
            valid_offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )
            offsets = pa.array(valid_offsets[doc_offsets], pa.int32())
            token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
            if decoder is None:
                texts = pc.binary_join(token_lists, " ")
            else:
                texts = pa.array(
                    [decoder.decode(doc_tokens.as_py()) for doc_tokens in token_lists],
                    pa.string(),
                )
            yield pa.record_batch(
                [*passthrough_columns, texts], [*passthrough_schema.names, "text"]
            )

    joined_df = _broadcast_join_items(
        encoded_df,
        col("ids"),
        vocab_df,
        [lit(0), *map(_quoted_column, passthrough_schema.names)],
    )
    return joined_df.mapInArrow(
        decode_batches,
        StructType([*passthrough_schema, StructField("text", StringType())]),
    )


def _words(tokenizer: Tokenizer) -> Column:
    """Split ``text`` into one or more words, keeping leading whitespace if it produces tokens."""
    if tokenizer.encode(" \n", add_special_tokens=False).ids:
        return split("text", r"(?=[ \n])(?<=\P{IsWhite_Space})")
    return split(replace("text", lit("\n"), lit(" ")), " ")


def _is_frequent(words_df: DataFrame, max_words: int) -> Column:
    """Build a predicate that selects up to ``max_words`` of the most frequent short words."""
    is_short = octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    frequency_bucket = floor(16 * log2("count"))
    num_words = 0
    for bucket, count in sorted(
        words_df.filter(is_short).groupBy(frequency_bucket).count().collect()
    )[::-1]:
        num_words += count
        if num_words > max_words:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _broadcast_join_items(
    docs: DataFrame,
    items: Column,
    lookup_df: DataFrame,
    passthrough_columns: list[Column | str],
) -> DataFrame:
    """Look up each of a document's ``items`` in a small table of (key, value) rows.

    Explode and broadcast joins keep a document's rows contiguous and in order, so
    :func:`_iter_document_batches` can reassemble them without a shuffle.
    """
    position = col("position")
    num_items = greatest(size("items"), lit(1))
    df = docs.select(
        items.alias("items"), struct(*passthrough_columns).alias("carried")
    )
    df = df.withColumn(
        "position", explode(sequence(lit(0), num_items - 1, lit(_PER_ROW)))
    )
    value_columns = [f"value_{i}" for i in range(_PER_ROW)]
    for i, name in enumerate(value_columns):
        keyed_df = df.withColumn("item", get("items", position.bitwiseOR(i)))
        df = keyed_df.join(broadcast(lookup_df.toDF("item", name)), "item", "left")
    # Use an empty array after a document's first row, because long runs of nulls are slow to send.
    passthrough = when(position == 0, array("carried")).otherwise(array())
    values = when(num_items - position >= _PER_ROW, array(*value_columns))
    values = values.otherwise(F.slice(array(*value_columns), 1, num_items - position))
    return df.select(values.alias("values"), passthrough.alias("carried"))


def _iter_document_batches(
    batches: Batches,
) -> Iterator[tuple[pa.Array, np.ndarray, list[pa.Array]]]:
    """Yield batches of whole documents as (joined values, offsets, passthrough columns)."""

    def get_document_starts(batch: pa.RecordBatch) -> np.ndarray:
        return batch["carried"].value_parent_indices().to_numpy()

    for batch, doc_offsets in rebatch_by_group(
        batches, get_document_starts, rows=20_000
    ):
        value_offsets = batch["values"].offsets.to_numpy()
        yield batch["values"].flatten(), value_offsets[doc_offsets], batch[
            "carried"
        ].flatten().flatten()


def _get_word_end_sentinel(tokenizer: Tokenizer) -> np.unsignedinteger:
    id_dtype = np.min_scalar_type(max(tokenizer.get_vocab().values()) + 1)
    return id_dtype.type(np.iinfo(id_dtype).max)


def _assemble_ids(end: np.unsignedinteger, batches: Batches) -> Batches:
    for frequent_ids, doc_offsets, (doc_ids, rare_ids) in _iter_document_batches(
        batches
    ):
        data, _ = flatten_bytes(rare_ids)
        word_offsets = np.append(0, np.flatnonzero(data.view(end.dtype) == end) + 1)
        rare_word_ids = build_binary_array(data, word_offsets * end.itemsize)
        data, word_offsets = flatten_bytes(
            pc.replace_with_mask(frequent_ids, frequent_ids.is_null(), rare_word_ids)
        )
        ids = data.view(end.dtype)
        id_offsets = word_offsets[doc_offsets] // end.itemsize - doc_offsets
        packed = build_binary_array(
            ids[ids != end].astype("<u4").view(np.uint8), ID_BYTES * id_offsets
        )
        yield pa.record_batch(
            {"doc_id": doc_ids, "ids": unpack_ids(packed), "packed_ids": packed}
        )
