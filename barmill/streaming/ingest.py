"""Ingest archives and files exactly once as they arrive, instead of reloading them daily."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from barmill.functions.conversions import is_unstorable
from barmill.operators.snapshots import validate_archives, parse_entries
from barmill.plans.curate import build_curated_rows
from barmill.plans.load import append_bars, stores_decimals
from barmill.plans.reports import report_errors
from barmill.schemas import EXACT, LONG, TEXT, TIME, TableDefinition, columns
from barmill.sources.archives import unpack
from barmill.sources.csv_files import summarize_file_validation, is_bar, parse_bars
from barmill.sources.landing import discover_csv
from barmill.storage import Scratch
from barmill.streaming.runner import Progress, start
from barmill.tables import Mark, Table

# Curated table that tracks the source archive of each price.
ARCHIVE_CURATED = TableDefinition(
    columns(id=LONG, archive_id=LONG, date=TIME, price_usd=EXACT), key="id"
)
REJECTED_FILES = TableDefinition(
    columns(file_id=LONG, feed_id=LONG, path=TEXT, verdict=TEXT, first_bad=LONG)
)


def archives_to_curated(
    archives: DataFrame,
    progress: Progress,
    raw: Table,
    curated: Table,
    rejected: Table,
    formats: Sequence[str] = (),
) -> StreamingQuery:
    """Append bars from incoming archives to ``raw`` and their close prices to ``curated``.

    An archive that fails extraction or loading, or contains a close that cannot be stored, is
    excluded from both tables and recorded in ``rejected``.
    """

    def load_batch(batch_df: DataFrame, mark: Mark) -> None:
        with Scratch(raw.spark) as scratch:
            reason = coalesce(
                "reason", when(is_unstorable("close"), "unstorable_close")
            )
            parsed_df = parse_entries(unpack(batch_df), stores_decimals(raw), formats)
            records_df = scratch.save(parsed_df.withColumn("reason", reason))
            rejected_df = scratch.save(
                validate_archives(records_df).filter(col("problem").isNotNull())
            )
            report_errors(rejected_df, "archives were set aside", rejected, mark)

            bars_df = records_df.filter(is_bar()).join(
                rejected_df, "archive_id", "left_anti"
            )
            append_bars(
                bars_df.withColumn("loaded_at", col("fetched_at")), raw, scratch, mark
            )
            closes_df = scratch.save(bars_df.select("archive_id", "datetime", "close"))
            curated.append(build_curated_rows(closes_df, curated), mark)

    return start(archives, progress, load_batch)


def files_to_raw(
    files: DataFrame,
    progress: Progress,
    raw: Table,
    rejected: Table,
    formats: Sequence[str] = (),
) -> StreamingQuery:
    """Append each incoming bar file to ``raw`` in full, or record it in ``rejected`` if invalid."""
    key_cols = ["file_id", "feed_id", "path"]

    def load_batch(batch_df: DataFrame, mark: Mark) -> None:
        with Scratch(raw.spark) as scratch:
            parsed_df = parse_bars(batch_df, stores_decimals(raw), formats)
            records_df = scratch.save(parsed_df.drop("original"))
            rejected_df = scratch.save(
                summarize_file_validation(records_df, key_cols).filter(
                    col("verdict") != "ok"
                )
            )
            report_errors(rejected_df, "files were set aside", rejected, mark)
            bars_df = records_df.filter(is_bar()).join(
                rejected_df, "file_id", "left_anti"
            )
            append_bars(bars_df, raw, scratch, mark)

    loaded_at = col("modified_at").alias("loaded_at")
    return start(
        discover_csv(files).select(*key_cols, loaded_at, "content"),
        progress,
        load_batch,
    )
