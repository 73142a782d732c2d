"""Upserts and backfills for tables partitioned by day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from barmill.functions.clock import hours_interval
from barmill.operators.bars import convert_records
from barmill.operators.partitioning import spread
from barmill.plans.reports import report_errors
from barmill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    LONG,
    MEASURES,
    TEXT,
    TIME,
    TableDefinition,
    columns,
)
from barmill.storage import Scratch
from barmill.tables import ParquetTable, Table

REJECTED_RECORDS = TableDefinition(
    columns(
        row_id=LONG,
        feed_id=LONG,
        symbol=TEXT,
        received_at=TIME,
        reason=TEXT,
        original=columns(**dict.fromkeys(BAR_COLUMNS, TEXT)),
    )
)


def upsert_bars(
    cells: DataFrame,
    bars: ParquetTable,
    quarantine: Table,
    scratch: Scratch,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Insert new bars and update existing ones from records received after their ``loaded_at``.

    Invalid records go to ``quarantine``. Only affected day partitions are read, and only changed
    ones are rewritten, in a single commit. Returns the key and ``outcome`` of each change.
    """
    key_cols = list(BAR_KEY)
    records = scratch.save(convert_records(spread(cells), formats))
    report_errors(
        records.filter(col("reason").isNotNull()),
        "records were quarantined",
        quarantine,
    )

    valid_records = records.filter(col("reason").isNull())
    latest_record = F.max(
        struct(col("received_at").alias("loaded_at"), "row_id", *MEASURES)
    )
    existing_bars = bars.read_periods(bars.periods_in(valid_records))
    is_new = col("stored_at").isNull()
    changes = scratch.save(
        valid_records.groupBy(*key_cols)
        .agg(latest_record.alias("row"))
        .select(*key_cols, "row.*")
        .join(
            existing_bars.select(*key_cols, col("loaded_at").alias("stored_at")),
            key_cols,
            "left",
        )
        .filter(is_new | (col("loaded_at") > col("stored_at")))
        .withColumn("outcome", when(is_new, "inserted").otherwise("updated"))
    )
    bars.upsert(changes, key_cols)
    return changes.select(*key_cols, "outcome")


def backfill_day(source: DataFrame, bars: ParquetTable, day: date) -> None:
    """Overwrite one day partition of ``bars`` from ``source``, pushing the filter down to the scan."""
    if (bars.definition.split_by, bars.definition.period) != ("datetime", "day"):
        raise ValueError(f"{bars} is not split by day")
    bar_time = col("datetime")
    day_start = lit(day.isoformat()).cast("timestamp_ntz")
    day_bars = source.filter(
        (bar_time >= day_start) & (bar_time < day_start + hours_interval(24))
    )
    bars.replace_periods({day.isoformat()}, day_bars)
