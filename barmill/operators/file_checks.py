"""Check landing files without loading them. Each file is a row with an id, a feed and content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from barmill.operators.windows import with_group_aggregates
from barmill.sources.csv_files import summarize_file_validation, parse_bars
from barmill.storage import Scratch

_FILE_KEY = ("file_id", "feed_id")


def validate_files(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each file's ``verdict``, with ``feed_loads`` true if all files in its feed pass."""
    records = parse_bars(files.select(*_FILE_KEY, "content"))
    verdicts = scratch.save(
        summarize_file_validation(records, _FILE_KEY).drop("unstorable_close")
    )
    aggregates = {"feed_loads": ("min", col("verdict") == "ok")}
    return with_group_aggregates(verdicts, ["feed_id"], aggregates, salt_by=["file_id"])


def find_duplicate_files(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Find non-empty files with identical content, shuffling digests instead of the content."""
    size = octet_length("content").cast("long")
    digests = scratch.save(
        files.filter(size > 0).select(
            *_FILE_KEY,
            size.alias("size_bytes"),
            unhex(sha2("content", 256)).alias("digest"),
        )
    )
    aggregates = {"first_file_id": ("min", "file_id"), "copies": ("sum", lit(1))}
    return (
        with_group_aggregates(
            digests, ["digest", "size_bytes"], aggregates, salt_by=["file_id"]
        )
        .filter(col("copies") > 1)
        .select(*_FILE_KEY, *aggregates, "size_bytes")
    )
