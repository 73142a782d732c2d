"""Helpers for reading document tables, which have at least ``doc_id`` and ``text`` columns.

Operators select the columns they need before adding new ones, so other columns may have any name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from barmill.operators.evaluation import add_pushdown_barrier
from barmill.operators.partitioning import spread

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"

_PIECE = re.compile(rb".{1,65536}\S*", re.DOTALL)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks split on word boundaries, so a long text is never held as one list of words."""
    return (match[0] for match in _PIECE.finditer(text))


def document_key() -> Column:
    """Build a join key that distinguishes texts even when their ids are null or duplicated."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("digest")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and nest its columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def filter_in_parallel(docs: DataFrame, predicate: Column) -> DataFrame:
    """Filter by an expensive predicate on all cores, even if the input is a single small file."""
    flagged_df = spread(docs).select(
        struct("*").alias("row"), predicate.alias("is_kept")
    )
    return add_pushdown_barrier(flagged_df, "is_kept").filter("is_kept").select("row.*")
