"""Change detection between successive full snapshots of a feed.

Each snapshot is compared only with its predecessor, using an equi-join on consecutive sequence
numbers. A feed with a very large number of downloads therefore does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, struct, when

from barmill.operators.keys import assign_ids
from barmill.schemas import MEASURES
from barmill.sources.archives import DOWNLOAD_COLUMNS, DOWNLOAD_ORDER, select_downloads
from barmill.sources.chunks import is_last_chunk
from barmill.sources.csv_files import is_bar, parse_bars
from barmill.sources.landing import is_bar_file
from barmill.storage import Scratch


def parse_entries(
    entries_df: DataFrame, exact: bool = False, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse and validate each archive's bar files, keeping one extra row for the archive itself.

    An archive is loadable on its own if and only if none of its rows has a ``reason``.
    """
    is_archive = col("path").isNull()
    return (
        parse_bars(entries_df.filter(is_archive | is_bar_file()), exact, formats)
        .withColumn("reason", when(is_archive, col("error")).otherwise(col("reason")))
        .drop("error", "size_bytes", "original", "record_count")
    )


def validate_archives(records_df: DataFrame) -> DataFrame:
    """Reduce :func:`parse_entries` output to one row per archive, with its first ``problem``.

    ``problem`` is null for a valid archive.
    """
    has_error = col("reason").isNotNull()
    error_message = when(has_error, concat_ws(": ", "path", "reason"))
    return (
        records_df.filter(col("path").isNull() | has_error)
        .groupBy(*DOWNLOAD_COLUMNS)
        .agg(F.min(error_message).alias("problem"))
    )


def detect_file_changes(entries_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the files added, modified or removed by each accepted archive."""
    state = struct("size_bytes", "sha256")
    states_df = scratch.save(entries_df.withColumn("state", state).drop("content"))
    accepted_df = select_downloads(states_df).filter(col("error").isNull())
    return (
        _pair_snapshot_states(
            states_df.filter(is_last_chunk()), accepted_df, ["path"], scratch
        )
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "archive_id",
            "path",
            "feed_id",
            _change_type("added", "removed", "modified"),
            col("old.size_bytes").alias("old_size"),
            col("new.size_bytes").alias("new_size"),
        )
    )


def detect_bar_changes(entries_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the bars inserted, updated or deleted by each loadable archive.

    Bars are keyed by file path and timestamp. For duplicate timestamps, the file's last record
    is used.
    """
    records_df = scratch.save(parse_entries(entries_df))
    loadable_df = validate_archives(records_df).filter(col("problem").isNull())
    bars = records_df.filter(is_bar()).withColumn(
        "state", struct("record_no", struct(*MEASURES).alias("measures"))
    )
    return (
        _pair_snapshot_states(bars, loadable_df, ["path", "datetime"], scratch)
        .filter(~col("old.measures").eqNullSafe(col("new.measures")))
        .select(
            "archive_id",
            "path",
            "datetime",
            "feed_id",
            _change_type("inserted", "deleted", "updated"),
            col("old.measures.close").alias("old_close"),
            col("new.measures.close").alias("new_close"),
        )
    )


def _pair_snapshot_states(
    states_df: DataFrame, snapshots_df: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return each key's maximum ``state`` in a snapshot (``new``) and its predecessor (``old``)."""
    numbered_df = assign_ids(
        snapshots_df.select(*DOWNLOAD_COLUMNS),
        ["feed_id", *DOWNLOAD_ORDER],
        scratch,
        into="number",
    )
    successors_df = numbered_df.select(
        "feed_id",
        (col("number") - 1).alias("number"),
        col("archive_id").alias("successor"),
    )
    pairs_df = scratch.save(
        numbered_df.join(successors_df, ["feed_id", "number"], "left")
    )
    is_current = col("compared_in") == col("archive_id")
    return (
        states_df.select("archive_id", *keys, "state")
        .join(pairs_df, "archive_id")
        .withColumn("compared_in", explode(array("archive_id", "successor")))
        .filter(col("compared_in").isNotNull())
        .groupBy("compared_in", "feed_id", *keys)
        .agg(
            F.max(when(~is_current, col("state"))).alias("old"),
            F.max(when(is_current, col("state"))).alias("new"),
        )
        .withColumnRenamed("compared_in", "archive_id")
    )


def _change_type(insert_label: str, delete_label: str, update_label: str) -> Column:
    label = when(col("old").isNull(), insert_label).when(
        col("new").isNull(), delete_label
    )
    return label.otherwise(update_label).alias("change_type")
