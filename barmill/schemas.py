"""Column names, input schemas and table definitions."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume")
BAR_COLUMNS = ("datetime", *MEASURES)
SERIES_KEY = ("feed_id", "symbol")
BAR_KEY = (*SERIES_KEY, "datetime")

LONG = LongType()
TEXT = StringType()
BYTES = BinaryType()
TIME, DAY = TimestampNTZType(), DateType()
DOUBLE, EXACT = DoubleType(), DecimalType(38, 18)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableDefinition:
    """Schema, primary key and partitioning of a stored table.

    ``key`` names a bigint primary key generated from the table's sequence. ``split_by`` names a
    time column used to partition the table by calendar ``period``, so that each partition can be
    read and overwritten independently. ``period_column``, if set, exposes the partition's start
    date to readers, and filtering on it prunes other partitions. ``bucket_by`` names a column used
    to hash-bucket the table or its partitions.
    """

    schema: StructType
    key: str | None = None
    split_by: str | None = None
    period: Literal["day", "week", "month"] = "day"
    period_column: str | None = None
    bucket_by: str | None = None
    buckets: int = 1


DOUBLE_MEASURES = dict.fromkeys(MEASURES, DOUBLE)

ARCHIVES = columns(archive_id=LONG, feed_id=LONG, fetched_at=TIME, content=BYTES)
LANDING_FILES = columns(
    file_id=LONG, feed_id=LONG, path=TEXT, modified_at=TIME, content=BYTES
)
BAR_CELLS = columns(
    row_id=LONG,
    feed_id=LONG,
    symbol=TEXT,
    received_at=TIME,
    **dict.fromkeys(BAR_COLUMNS, TEXT),
)
STAGED_PRICES = columns(batch_id=LONG, id=LONG, date=TIME, price_usd=EXACT)

# The loaders accept any of three raw table variants: bar columns only, bars with a primary key
# and exact decimals, and bars with feed, file and load lineage.
RAW = TableDefinition(columns(datetime=TIME, **DOUBLE_MEASURES))
KEYED_RAW = TableDefinition(
    columns(id=LONG, datetime=TIME, **dict.fromkeys(MEASURES, EXACT)), key="id"
)
RAW_WITH_LINEAGE = TableDefinition(
    columns(feed_id=LONG, symbol=TEXT, loaded_at=TIME, datetime=TIME, **DOUBLE_MEASURES)
)
RAW_BY_DAY = TableDefinition(
    RAW_WITH_LINEAGE.schema, split_by="datetime", period_column="bar_day"
)

CURATED = TableDefinition(columns(id=LONG, date=TIME, price_usd=EXACT), key="id")
# Some databases limit decimal precision to 31 digits, which leaves a scale of 11.
PORTABLE_CURATED = TableDefinition(
    columns(id=LONG, date=TIME, price_usd=DecimalType(31, 11)), key="id"
)

LATEST_BARS = TableDefinition(
    columns(
        feed_id=LONG, symbol=TEXT, datetime=TIME, **DOUBLE_MEASURES, loaded_at=TIME
    ),
    split_by="datetime",
)
