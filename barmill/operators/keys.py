"""Surrogate key generation and validation without a sequence service or a global window."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from barmill.storage import Scratch

# Each file offset takes 16 bytes, so this caps the broadcast at 64 MB.
_MAX_BROADCAST_FILES = 4_000_000


def count_rows_by_file(scan_df: DataFrame, **conditions: Column) -> list[Row]:
    """Return the row count (``rows``) of each file in a Parquet scan, in storage order.

    The same pass counts the rows matching each of ``conditions``, in a field of the same name.
    """
    counts_df = scan_df.groupBy(col("_metadata.file_path").alias("path")).agg(
        count("*").alias("rows"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return sorted(
        counts_df.withColumn("file", xxhash64("path")).collect(),
        key=lambda stats: [int(digits) for digits in re.findall(r"\d+", stats.path)],
    )


def add_row_numbers(
    scan_df: DataFrame,
    start: int = 1,
    into: str = "id",
    file_stats: Sequence[Row] | None = None,
) -> DataFrame:
    """Add consecutive row numbers to an unfiltered Parquet scan, in storage order, with no shuffle.

    A row's number is its index within its file plus the row count of all preceding files. Neither
    depends on how the scan is partitioned, so numbering is deterministic across task retries and
    cluster sizes. Only one count per file is collected, on top of the file listing Spark already
    holds. To reuse an existing :func:`count_rows_by_file` result, pass it as ``file_stats``.
    """
    if not scan_df.inputFiles():
        if not scan_df.isEmpty():
            raise ValueError(
                "only rows read from Parquet files can be numbered; save them first"
            )
        return scan_df.select(lit(start).cast("long").alias(into), "*")

    path = col("_metadata.file_path")
    file_stats = count_rows_by_file(scan_df) if file_stats is None else file_stats
    offsets = list(accumulate((stats.rows for stats in file_stats), initial=start))[:-1]
    offsets_df = scan_df.sparkSession.createDataFrame(
        pa.table(
            [[stats.file for stats in file_stats], offsets],
            schema=pa.schema({"_file": pa.int64(), "_first": pa.int64()}),
        )
    )
    if len(file_stats) <= _MAX_BROADCAST_FILES:
        offsets_df = broadcast(offsets_df)
    return (
        scan_df.withColumns(
            {"_file": xxhash64(path), "_position": col("_metadata.row_index")}
        )
        .join(offsets_df, "_file")
        .select((col("_first") + col("_position")).alias(into), *scan_df.columns)
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    scratch: Scratch,
    start: int = 1,
    into: str = "id",
) -> DataFrame:
    """Assign consecutive ids in ``order_by`` order, regardless of input order or partitioning.

    Rows are range-partitioned, sorted and written to ``scratch``, then numbered. Ties are broken by
    source partition id, which distributes even a very large group of equal rows across many tasks.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    return add_row_numbers(scratch.save(sorted_df), start, into)


def find_key_violations(
    df: DataFrame, key: str = "id", batch_col: str | None = None
) -> DataFrame:
    """Return the null or duplicate values of ``key``, each with its ``row_count``.

    With ``batch_col``, also return ``batch_count``, the number of distinct batches with that value.
    """
    if batch_col is None:
        counts_df = df.groupBy(key).agg(count("*").alias("row_count"))
    else:
        counts_df = (
            df.groupBy(key, batch_col)
            .count()
            .groupBy(key)
            .agg(F.sum("count").alias("row_count"), count("*").alias("batch_count"))
        )
    return counts_df.filter(col(key).isNull() | (col("row_count") > 1))


class KeySummary(NamedTuple):
    """Summary of an id column. ``offending_rows`` counts nulls and duplicates beyond the first."""

    offending_rows: int
    lowest: int | None
    highest: int | None


def summarize_key(df: DataFrame, key: str = "id") -> KeySummary:
    """Validate an integer key exactly, using bitmaps to shuffle one bit per id instead of a row."""
    key_col = col(key).cast("long")
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_col.bitwiseAND(63).cast("int")
    )
    bucket_stats_df = df.groupBy(shiftright(key_col, 6)).agg(
        (count("*") - coalesce(bit_count(bit_or(mask)), lit(0))).alias("offending"),
        F.min(key_col).alias("lowest"),
        F.max(key_col).alias("highest"),
    )
    violation_count, min_id, max_id = bucket_stats_df.agg(
        F.sum("offending"), F.min("lowest"), F.max("highest")
    ).first()
    return KeySummary(violation_count or 0, min_id, max_id)
