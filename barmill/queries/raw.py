"""Queries for raw table keys, versioning, partitioning and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.clock import day_of
from barmill.operators import bars, history, keys, origins, quality, versions
from barmill.plans import merge
from barmill.queries.cells import CONVERTED_COLUMNS_SQL
from barmill.queries.dataset import (
    render_measures_sql,
    create_warehouse,
    raw_bars,
    read_table,
)
from barmill.schemas import BAR_KEY, LATEST_BARS, RAW_BY_DAY, TableDefinition
from barmill.storage import Scratch


def select_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six bar columns from the raw table."""
    return bars.select_bar_columns(raw_bars(spark, data_dir))


def union_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bars from the unkeyed and keyed raw tables."""
    return bars.union_bars(
        raw_bars(spark, data_dir), read_table(spark, data_dir, "keyed_bars")
    )


def recover_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each keyed bar's symbol and feed from the raw table's lineage, where unambiguous.

    The keyed table's loader did not record file names, so bars can only be matched by value.
    """
    keyed_df = read_table(spark, data_dir, "keyed_bars")
    return origins.recover_symbols(keyed_df, raw_bars(spark, data_dir), Scratch(spark))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to raw bars in value order, starting after the keyed table's max id.

    Ids are deterministic, so a migration to the keyed table can be rerun and verified.
    """
    (max_id,) = read_table(spark, data_dir, "keyed_bars").agg(F.max("id")).first()
    bars_df = select_bars(spark, data_dir)
    return keys.assign_ids(
        bars_df, bars_df.columns, Scratch(spark), start=(max_id or 0) + 1
    )


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each bar to a table and return its contents.

    Full reloads duplicate most bars many times. The row from the latest load is kept, valid or not.
    """
    latest_df = versions.latest_bars(raw_bars(spark, data_dir))
    table = create_warehouse(spark).table(
        "latest_bars", TableDefinition(latest_df.schema)
    )
    table.replace(latest_df)
    return table.read()


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming records into the latest bars table and return it with each row's ``outcome``.

    A record updates a bar only if it was received after that bar was loaded, so stale records never
    overwrite newer data.
    """
    warehouse = create_warehouse(spark)
    table = warehouse.table("latest_bars", LATEST_BARS)
    table.replace(versions.latest_bars(raw_bars(spark, data_dir)))
    changes_df = merge.upsert_bars(
        read_table(spark, data_dir, "bar_cells"),
        table,
        warehouse.table("refused_records", merge.REJECTED_RECORDS),
        Scratch(spark),
    )
    return (
        table.read().join(changes_df, list(BAR_KEY), "left").fillna({"outcome": "kept"})
    )


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with its validity interval (SCD Type 2).

    Filter on ``valid_from`` and ``valid_to`` for a point-in-time view of the bars.
    """
    return history.build_bar_history(raw_bars(spark, data_dir), Scratch(spark))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, late, restated, repeated and undated rows in each load."""
    return history.audit_loads(raw_bars(spark, data_dir), Scratch(spark))


def partition_raw_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table partitioned by day, backfill the latest day and read the table back.

    In this layout, reading or correcting one day only touches the files in that day's partition.
    """
    raw_df = raw_bars(spark, data_dir)
    table = create_warehouse(spark).table("raw_by_day", RAW_BY_DAY)
    table.replace(raw_df)
    if latest_day := raw_df.agg(day_of(F.max("datetime"))).first()[0]:
        merge.backfill_day(raw_df, table, latest_day)
    return table.read()


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values and summarize finite ones, per symbol and measure."""
    return quality.profile_measures(raw_bars(spark, data_dir))


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that fail the hourly bar quality checks, one row per violated rule.

    Loads only validate types, so they accept a high below the low or a timestamp not on the hour.
    """
    return quality.find_implausible_bars(raw_bars(spark, data_dir))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bars per symbol.

    Comparing it with the row count shows how many duplicates reloads have added, without having to
    deduplicate the table.
    """
    return quality.approx_distinct_bars(raw_bars(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of close and volume per symbol.

    These give each symbol a baseline range for validating later loads.
    """
    return quality.approx_quantiles(raw_bars(spark, data_dir))


# Break ties within a load by sorting the measures in descending order.
MEASURES_DESC_ORDER_SQL = """close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST, volume DESC NULLS LAST"""

BAR_COLUMNS_SQL = "SELECT datetime, open, high, low, close, volume FROM raw_bars"

BARS_BY_DAY_SQL = "SELECT *, datetime::DATE AS bar_day FROM raw_bars"

UNION_RAW_TABLES_SQL = f"""
SELECT NULL::BIGINT AS id, * FROM ({BAR_COLUMNS_SQL})
UNION ALL SELECT id, datetime, {render_measures_sql("{0}::VARCHAR::DOUBLE")} FROM keyed_bars
"""

BAR_LINEAGE_SQL = f"""
SELECT id, CASE WHEN count(DISTINCT symbol) = 1 THEN min(symbol) END AS symbol,
       CASE WHEN count(DISTINCT feed_id) = 1 THEN min(feed_id) END AS feed_id,
       count(DISTINCT symbol) AS symbol_count, count(DISTINCT feed_id) AS feed_count
FROM keyed_bars LEFT JOIN raw_bars ON keyed_bars.datetime = raw_bars.datetime
     AND {render_measures_sql("keyed_bars.{0}::VARCHAR::DOUBLE = raw_bars.{0}", " AND ")}
GROUP BY id
"""

NUMBERED_BARS_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM keyed_bars)
       + row_number() OVER (ORDER BY datetime NULLS FIRST, {render_measures_sql("{0} NULLS FIRST")}) AS id,
       *
FROM ({BAR_COLUMNS_SQL})
"""

LATEST_BARS_SQL = f"""
SELECT feed_id, symbol, datetime, open, high, low, close, volume, loaded_at,
       count(*) OVER (PARTITION BY feed_id, symbol, datetime) AS copies
FROM raw_bars WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed_id, symbol, datetime ORDER BY loaded_at DESC, {MEASURES_DESC_ORDER_SQL}) = 1
"""

MERGED_BARS_SQL = f"""
WITH delivered AS (
    SELECT * EXCLUDE (received_at), received_at AS loaded_at
    FROM (SELECT {CONVERTED_COLUMNS_SQL} FROM bar_cells)
    WHERE datetime IS NOT NULL AND {render_measures_sql("{0} IS NOT NULL", " AND ")}
)
SELECT feed_id, symbol, datetime, open, high, low, close, volume, loaded_at,
       CASE WHEN row_id IS NULL THEN 'kept'
            WHEN count(copies) OVER (PARTITION BY feed_id, symbol, datetime) = 0 THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM ({LATEST_BARS_SQL} UNION ALL BY NAME SELECT * FROM delivered)
QUALIFY row_number() OVER (
    PARTITION BY feed_id, symbol, datetime ORDER BY loaded_at DESC, row_id DESC NULLS FIRST) = 1
"""

BAR_HISTORY_SQL = f"""
WITH loads AS (
    SELECT * FROM raw_bars WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, symbol, datetime, loaded_at ORDER BY {MEASURES_DESC_ORDER_SQL}) = 1
), versions AS (
    SELECT * FROM loads
    QUALIFY [open, high, low, close, volume] IS DISTINCT FROM lag([open, high, low, close, volume])
        OVER (PARTITION BY feed_id, symbol, datetime ORDER BY loaded_at)
)
SELECT feed_id, symbol, datetime, (row_number() OVER bar)::INT AS version_no,
       open, high, low, close, volume, loaded_at AS valid_from, lead(loaded_at) OVER bar AS valid_to
FROM versions WINDOW bar AS (PARTITION BY feed_id, symbol, datetime ORDER BY loaded_at)
"""

LOAD_AUDIT_SQL = """
WITH kinds AS (
    SELECT feed_id, loaded_at, CASE
        WHEN datetime IS NULL THEN 'undated'
        WHEN loaded_at > min(loaded_at) OVER (
            PARTITION BY feed_id, symbol, datetime, open, high, low, close, volume) THEN 'repeated'
        WHEN loaded_at > min(loaded_at) OVER (
            PARTITION BY feed_id, symbol, datetime) THEN 'restated'
        WHEN datetime < max(datetime) OVER (
            PARTITION BY feed_id, symbol ORDER BY loaded_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) THEN 'late'
        ELSE 'new' END AS kind
    FROM raw_bars
)
SELECT feed_id, loaded_at, count(*) AS row_count,
       count(*) FILTER (kind = 'undated') AS undated_rows,
       count(*) FILTER (kind = 'repeated') AS repeated_rows,
       count(*) FILTER (kind = 'restated') AS restated_rows,
       count(*) FILTER (kind = 'late') AS late_rows,
       count(*) FILTER (kind = 'new') AS new_rows
FROM kinds GROUP BY feed_id, loaded_at
"""

MEASURE_PROFILES_SQL = """
SELECT symbol, measure, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM raw_bars UNPIVOT INCLUDE NULLS (value FOR measure IN (open, high, low, close, volume))
GROUP BY symbol, measure
"""

IMPLAUSIBLE_BARS_SQL = f"""
SELECT * FROM (
    SELECT feed_id, symbol, loaded_at, datetime, unnest([
        CASE WHEN datetime IS NULL THEN 'no_time' END,
        CASE WHEN datetime <> date_trunc('hour', datetime) THEN 'off_hour' END,
        CASE WHEN ({render_measures_sql("isfinite({0})", " AND ")}) IS NOT TRUE THEN 'not_finite' END,
        CASE WHEN len([p FOR p IN [open, high, low, close] IF isfinite(p) AND p <= 0]) > 0
             THEN 'price_not_positive' END,
        CASE WHEN isfinite(volume) AND volume < 0 THEN 'negative_volume' END,
        CASE WHEN len([p FOR p IN [open, high, low, close] IF isfinite(p)]) = 4
                  AND (least(open, close) < low OR greatest(open, close) > high)
             THEN 'outside_range' END
    ]) AS rule_name
    FROM raw_bars
) WHERE rule_name IS NOT NULL
"""
