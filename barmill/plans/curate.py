"""Full refresh, incremental refresh and batch append for the curated closing price table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
)
from pyspark.sql.types import DecimalType

from barmill.functions.conversions import is_unstorable
from barmill.operators.bars import to_close_prices
from barmill.operators.joins import join_lookup
from barmill.operators.keys import count_rows_by_file
from barmill.operators.partitioning import expand_range
from barmill.operators.windows import with_group_aggregates
from barmill.plans.reports import logger, report_errors
from barmill.schemas import DOUBLE, LONG, TIME, TableDefinition, columns
from barmill.storage import Location, Scratch
from barmill.tables import Mark, Table

REJECTED_BATCHES = TableDefinition(
    columns(batch_id=LONG, offending_rows=LONG, first_bad_id=LONG)
)

# Raw bars as a table, a DataFrame or a path to Parquet files.
RawSource = Table | DataFrame | Location


class RefreshFailed(ValueError):
    """Raised when a raw close cannot be stored in the curated table. No changes are written."""


def refresh_curated(raw: RawSource, curated: Table, mark: Mark | None = None) -> None:
    """Overwrite the curated table with one row per raw row, assigning previously unused ids.

    No rows are shuffled. Readers see the old rows until the new ones are written and validated.
    """
    if curated.has(mark):
        return
    with Scratch(curated.spark) as scratch:
        bars, file_stats = _scan_validated_closes(raw, curated, scratch, by_file=True)
        curated.replace(build_curated_rows(bars, curated, file_stats), mark)
    logger.info("refreshed %s", curated)


def try_refresh(raw: RawSource, curated: Table, mark: Mark | None = None) -> bool:
    """Run a full refresh and return whether it succeeded.

    A :class:`RefreshFailed` is logged and leaves the existing rows unchanged.
    """
    try:
        refresh_curated(raw, curated, mark)
    except RefreshFailed as exc:
        logger.error("%s", exc)
        return False
    return True


def refresh_changes(raw: RawSource, curated: Table) -> None:
    """Apply only the inserts and deletes needed to match the dates and prices of a full refresh.

    Excess duplicates of a date and price are deleted, highest ids first. Nothing is written if
    there are no differences.
    """
    with Scratch(curated.spark) as scratch:
        bars, _ = _scan_validated_closes(raw, curated, scratch)
        expected_df = to_close_prices(bars, scale=_get_price_scale(curated)).withColumn(
            "is_old", lit(False)
        )
        existing_df = curated.read()
        diff_df = scratch.save(
            expected_df.unionByName(
                existing_df.select("date", "price_usd", lit(True).alias("is_old"))
            )
            .groupBy("date", "price_usd")
            .agg(
                count_if("is_old").alias("held"),
                count_if(~col("is_old")).alias("wanted"),
            )
            .filter(col("held") != col("wanted"))
        )
        if diff_df.isEmpty():
            return
        missing_df = expand_range(diff_df, col("held") + 1, "wanted", "copy_no")
        inserts_df = curated.with_new_ids(
            scratch.save(missing_df.select("date", "price_usd"))
        )
        deletes_df = scratch.save(_find_surplus_ids(existing_df, diff_df))
        if deletes_df.isEmpty():
            curated.append(inserts_df)
        else:
            curated.amend(deletes_df, inserts_df)


def quarantine_unstorable_rows(raw: Table, quarantine_table: Table) -> int:
    """Move raw rows whose close would fail a refresh to ``quarantine_table``; return their count.

    Rows are copied before they are deleted, so an interruption can duplicate but never lose them.
    """
    bars = raw.read()
    if count := report_errors(
        bars.filter(_fails_refresh(bars)), "raw rows were set aside", quarantine_table
    ):
        raw.replace(bars.filter(isnull("close") | ~_fails_refresh(bars)))
    return count


def append_valid_batches(
    staged_df: DataFrame, curated: Table, rejected_table: Table
) -> None:
    """Append, in one commit, the staged batches whose ids are all non-null, unique and unused.

    Any other batch is rejected in full and recorded in ``rejected_table``. Two batches that share
    an id are both rejected, so the result does not depend on batch order.
    """
    with Scratch(curated.spark) as scratch:
        id_counts_df = (
            staged_df.select("id", "batch_id")
            .unionByName(curated.read().select("id"), allowMissingColumns=True)
            .groupBy(struct("id").alias("key"), "batch_id")
            .count()
        )
        rejected_df = scratch.save(
            with_group_aggregates(
                id_counts_df, ["key"], {"uses": ("sum", "count")}, salt_by=["batch_id"]
            )
            .filter(
                col("batch_id").isNotNull() & (isnull("key.id") | (col("uses") > 1))
            )
            .groupBy("batch_id")
            .agg(
                F.sum("count").alias("offending_rows"),
                F.min("key.id").alias("first_bad_id"),
            )
        )
        accepted_df = join_lookup(
            staged_df, rejected_df, ["batch_id"], "left_anti", salt_by=["id", "date"]
        )
        curated.append(accepted_df)
        report_errors(rejected_df, "batches were refused", rejected_table)


def build_curated_rows(
    scan_df: DataFrame, curated: Table, file_stats: Sequence[Row] | None = None
) -> DataFrame:
    """Build new rows for ``curated`` from a Parquet scan of timestamps and closes.

    ``file_stats`` holds the scan's per-file row counts, if already computed.
    """
    bars = curated.with_new_ids(scan_df, file_stats)
    return to_close_prices(
        bars, *bars.drop("datetime", "close").columns, scale=_get_price_scale(curated)
    )


def _get_price_scale(curated: Table) -> int:
    return curated.definition.schema["price_usd"].dataType.scale


def _scan_validated_closes(
    raw: RawSource, curated: Table, scratch: Scratch, by_file: bool = False
) -> tuple[DataFrame, list[Row] | None]:
    """Return a Parquet snapshot of raw timestamps and closes, checking each close fits a decimal.

    With ``by_file``, the validation pass also returns the per-file row counts used to assign ids.
    """
    required_cols = ("datetime", "close")
    if isinstance(raw, Table):
        bars = raw.snapshot(scratch, *required_cols)
    elif isinstance(raw, DataFrame):
        bars = scratch.save(raw.select(*required_cols))
    else:
        bars = curated.spark.read.parquet(str(raw)).select(*required_cols)
    time_type, close_type = (field.dataType for field in bars.schema)
    # Spark would implicitly cast other types, shifting zoned timestamps and adding noise to floats.
    if time_type != TIME or not (
        close_type == DOUBLE or isinstance(close_type, DecimalType)
    ):
        raise TypeError(
            f"raw bars need a zoneless time and a double or decimal, not {bars.dtypes}"
        )
    if by_file and bars.inputFiles():
        file_stats = count_rows_by_file(bars, unstorable=_fails_refresh(bars))
        invalid_count = sum(stats.unstorable for stats in file_stats)
    else:
        file_stats, invalid_count = None, bars.filter(_fails_refresh(bars)).count()
    if invalid_count:
        raise RefreshFailed(
            f"{invalid_count} closes are infinite or too large; {curated} is unchanged"
        )
    return bars, file_stats


def _fails_refresh(bars: DataFrame) -> Column:
    """Flag closes that the curated table cannot store. Decimal closes always fit."""
    return (
        is_unstorable("close")
        if bars.schema["close"].dataType == DOUBLE
        else lit(False)
    )


def _find_surplus_ids(existing_df: DataFrame, diff_df: DataFrame) -> DataFrame:
    """Return the ids of existing rows that exceed the expected count for their date and price.

    Duplicates are ranked within blocks of ids, where ``room`` is the quota remaining after the
    preceding blocks. Date and price are wrapped in a struct to make the join key null-safe.
    """
    join_key = struct("date", "price_usd").alias("pair")
    block_keys = ["pair", "block"]
    surplus_keys_df = diff_df.filter(col("held") > col("wanted")).select(
        join_key, "wanted"
    )
    keyed_df = existing_df.select("id", join_key, shiftright("id", 20).alias("block"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("pair").orderBy("block")
    ) - col("count")
    surplus_blocks_df = (
        keyed_df.groupBy(*block_keys)
        .count()
        .join(surplus_keys_df, "pair")
        .withColumn("room", col("wanted") - preceding_count)
        .filter(col("room") < col("count"))
    )
    return (
        keyed_df.join(surplus_blocks_df, block_keys)
        .withColumn(
            "rank", row_number().over(Window.partitionBy(*block_keys).orderBy("id"))
        )
        .filter(col("rank") > col("room"))
        .select("id")
    )
