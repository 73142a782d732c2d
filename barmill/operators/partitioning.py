"""Repartitioning and salting helpers for skewed keys and small but compute-heavy inputs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence, xxhash64

from barmill.functions.numbers import as_column
from barmill.operators.evaluation import as_non_nullable

NUM_SALT_BUCKETS = 4096


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` from available plan statistics, without running a job."""
    unknown_size = _get_sql_conf(rows).defaultSizeInBytes()
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < unknown_size)


def estimate_partition_count(rows: DataFrame, size: int | None = None) -> int:
    """Return a partition count that uses every core and stays within ``maxPartitionBytes``.

    ``size`` is the number of bytes the rows represent; it defaults to their estimated input size.
    """
    size = estimate_input_bytes(rows) if size is None else size
    partitions_by_size = math.ceil(size / _get_sql_conf(rows).filesMaxPartitionBytes())
    return max(rows.sparkSession.sparkContext.defaultParallelism, partitions_by_size)


def repartition_by_size(
    rows: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Repartition to :func:`estimate_partition_count`, where Spark would use too few partitions."""
    return rows.repartition(estimate_partition_count(rows, size), *keys)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition compute-heavy rows if their files are too few and too small to use every core.

    Any other input keeps its partitioning, so this never reduces the partition count.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_files = len(rows.inputFiles())
    num_splits = (
        num_files
        + estimate_input_bytes(rows) // _get_sql_conf(rows).filesMaxPartitionBytes()
    )
    return (
        rows.repartition(parallelism)
        if num_files and num_splits < parallelism
        else rows
    )


def salt(columns: Sequence[str], num_buckets: int = NUM_SALT_BUCKETS) -> Column:
    """Return a salt for splitting hot keys, hashed from the row so retries are deterministic."""
    return as_non_nullable(pmod(xxhash64(*columns), num_buckets))


def expand_range(
    rows: DataFrame,
    start: Column | str,
    end: Column | str,
    into: str,
    piece: int = 65_536,
) -> DataFrame:
    """Emit each row once per integer from ``start`` to ``end`` inclusive, stored in ``into``.

    Ranges are split into chunks of ``piece`` values and repartitioned before being exploded, so one
    very long range does not cause a straggler task.
    """
    start = as_column(start).cast("long")
    end = as_column(end).cast("long")
    chunks_df = rows.filter(start <= end).withColumn(
        "_from", explode(sequence(start, end, lit(piece).cast("long")))
    )
    values = sequence("_from", least(col("_from") + (piece - 1), end))
    return (
        repartition_by_size(chunks_df).withColumn(into, explode(values)).drop("_from")
    )


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
