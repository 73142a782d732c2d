"""Skew-aware joins between a large DataFrame and a per-key lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from barmill.operators.partitioning import salt

# Lookup tables hold a key and a few numeric columns, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 250_000

# Number of hash buckets for skew detection, and the multiple of the mean size that counts as skew.
_BUCKETS, _CROWDED = 1 << 15, 8
# This Bloom filter density gives about 2% false positives; more once the size cap is reached.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_MAX_WORDS = 1 << 20


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    *,
    salt_by: Sequence[str],
    few_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table with one narrow row per key.

    The lookup table is counted and broadcast if it is small. Otherwise both sides are shuffled:
    skewed keys are salted with the hash of ``salt_by``, and their lookup rows are replicated only
    for the salts that actually occur. With ``few_match``, an inner or semi join uses a Bloom filter
    to drop most unmatched rows before the shuffle.
    """
    keys, lookup_count = list(keys), lookup_df.count()
    if not lookup_count and how == "left_anti":
        return rows.select(*keys, *rows.drop(*keys).columns)
    if lookup_count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), keys, how)
    key_schema = rows.select(keys).union(lookup_df.select(keys)).schema
    digest = xxhash64(*[col(field.name).cast(field.dataType) for field in key_schema])
    bucket = pmod(digest, _BUCKETS)
    skewed_buckets = _find_skewed_buckets(rows, bucket)
    if few_match and how in ("inner", "left_semi"):
        rows = _apply_bloom_filter(
            rows, lookup_df, digest, min(lookup_count // _KEYS_PER_WORD + 1, _MAX_WORDS)
        )
    if not skewed_buckets:
        return rows.join(lookup_df, keys, how)
    is_skewed = bucket.isin(skewed_buckets)
    salted_df = rows.withColumn("_salt", when(is_skewed, salt(salt_by)).otherwise(0))
    salted_lookup_df = salted_df.filter(is_skewed).select(*keys, "_salt").distinct()
    salted_lookup_df = salted_lookup_df.join(
        lookup_df.filter(is_skewed), keys
    ).unionByName(lookup_df.filter(~is_skewed).withColumn("_salt", lit(0)))
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def _find_skewed_buckets(rows: DataFrame, bucket: Column) -> list[int]:
    """Return the hash buckets whose row count is far above the mean."""
    counts = rows.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    threshold = _CROWDED * sum(counts["count"]) / _BUCKETS
    return sorted(
        bucket_id
        for bucket_id, size in zip(counts["bucket"], counts["count"])
        if size > threshold
    )


def _apply_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, digest: Column, words: int
) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter of the lookup keys, ``words`` 64-bit words in size.

    All matching rows are kept, along with a few false positives.
    """
    word_index = pmod(shiftrightunsigned(digest, 6 * _BITS_PER_KEY), words)
    mask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftrightunsigned(digest, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")
