"""Load CSV files into the raw table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from barmill.functions.conversions import to_price
from barmill.operators.windows import with_group_aggregates
from barmill.plans.reports import logger, report_errors
from barmill.schemas import (
    BYTES,
    DOUBLE_MEASURES,
    LONG,
    MEASURES,
    TEXT,
    TIME,
    TableDefinition,
    columns,
)
from barmill.sources.csv_files import (
    summarize_file_validation,
    is_bar,
    parse_bars,
    parse_listed_bars,
)
from barmill.sources.landing import Landing, discover_csv, extract_symbol
from barmill.storage import Scratch
from barmill.tables import Mark, Table

INVALID_FILES = TableDefinition(
    columns(feed_id=LONG, loaded_at=TIME, path=TEXT, verdict=TEXT, first_bad=LONG)
)
# Raw table with record-level lineage: the source file and record number of each bar.
RECORD_RAW = TableDefinition(
    columns(file_id=LONG, record_no=LONG, datetime=TIME, **DOUBLE_MEASURES)
)
QUARANTINE = TableDefinition(
    columns(
        file_id=LONG,
        feed_id=LONG,
        path=TEXT,
        record_no=LONG,
        reason=TEXT,
        original=BYTES,
    )
)

_FILE_KEY = ["feed_id", "path"]


def load_landing(
    landing: Landing,
    raw: Table,
    error_table: Table,
    feeds: DataFrame | None = None,
    loaded_at: datetime | None = None,
    formats: Sequence[str] = (),
    mark: Mark | None = None,
) -> int:
    """Append the bar files of ``feeds`` (default: all) to ``raw``, atomically per folder.

    Files are read once. A folder containing an invalid file is skipped, and that file is recorded
    in ``error_table``; rows from all other folders are appended in a single commit. Rows are not
    deduplicated, so a second call appends the same bars again unless it uses the same ``mark``.
    Returns the number of invalid files.
    """
    load_time = _load_time(loaded_at)
    with Scratch(raw.spark) as scratch:
        listing = scratch.save(
            discover_csv(landing.list(feeds)).select(*_FILE_KEY, "size_bytes")
        )
        parsed = parse_listed_bars(listing, landing.read, stores_decimals(raw), formats)
        records = scratch.save(parsed.drop("size_bytes"))
        validation_results = with_group_aggregates(
            summarize_file_validation(records, _FILE_KEY),
            ["feed_id"],
            {"feed_fails": ("max", col("verdict") != "ok")},
            salt_by=["path"],
        )
        failed_feed_files = validation_results.filter("feed_fails").withColumn(
            "loaded_at", load_time
        )
        # Prune the unused counts so the per-file results and per-feed aggregates share one scan.
        unused_cols = set(failed_feed_files.columns) - {
            *_FILE_KEY,
            "verdict",
            *error_table.definition.schema.names,
        }
        skipped_files = scratch.save(failed_feed_files.drop(*unused_cols))
        # Join on file rather than feed to avoid skew from large feeds.
        bars = records.filter(is_bar()).join(skipped_files, _FILE_KEY, "left_anti")
        append_bars(bars.withColumn("loaded_at", load_time), raw, scratch, mark)
        invalid_files = skipped_files.filter(col("verdict") != "ok")
        return report_errors(
            invalid_files, "files failed the load of their folder", error_table, mark
        )


def load_with_quarantine(
    files: DataFrame,
    raw: Table,
    quarantine: Table,
    loaded_at: datetime | None = None,
    formats: Sequence[str] = (),
    mark: Mark | None = None,
) -> None:
    """Append valid records to ``raw`` and route invalid records and files to ``quarantine``."""
    with Scratch(raw.spark) as scratch:
        files = discover_csv(files).select("file_id", *_FILE_KEY, "content")
        records = scratch.save(parse_bars(files, stores_decimals(raw), formats))
        invalid_records = records.filter(col("reason").isNotNull())
        report_errors(
            invalid_records, "records and files were quarantined", quarantine, mark
        )
        bars = records.filter(is_bar()).withColumn("loaded_at", _load_time(loaded_at))
        append_bars(bars, raw, scratch, mark)


def append_bars(
    bars: DataFrame, raw: Table, scratch: Scratch, mark: Mark | None = None
) -> None:
    """Append parsed bars to ``raw``, generating IDs and casting to decimals as its schema requires."""
    if raw.has(mark):
        return
    schema = raw.definition.schema
    key_col = raw.definition.key
    bars = bars.withColumn("symbol", extract_symbol("path")).select(
        *[name for name in schema.names if name != key_col]
    )
    if key_col:
        bars = raw.with_new_ids(scratch.save(bars))
    if stores_decimals(raw):
        bars = bars.withColumns(
            {name: to_price(name, schema[name].dataType.scale) for name in MEASURES}
        )
    raw.append(bars, mark)
    logger.info("appended bars to %s", raw)


def stores_decimals(raw: Table) -> bool:
    return isinstance(raw.definition.schema["close"].dataType, DecimalType)


def _load_time(loaded_at: datetime | None) -> Column:
    """Return ``loaded_at`` as a ``timestamp_ntz`` literal, defaulting to the current UTC time."""
    return lit((loaded_at or datetime.now(UTC)).isoformat()).cast("timestamp_ntz")
