"""Queries that backfill each streaming job from a stored table, restarting it between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.queries.dataset import create_warehouse, raw_bars, read_table
from barmill.queries.landing import PARSED_FILES_SQL
from barmill.queries.series import OHLCV_AGGREGATES_SQL, VALID_BARS_SQL
from barmill.storage import work_folder
from barmill.streaming.jobs import STREAM_JOBS


def stream_archives_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid archive to the curated table exactly once and return the table.

    Ingestion is incremental: prices are available as soon as their archive arrives.
    """
    return _run_stream_job(
        read_table(spark, data_dir, "snapshot_archives"), "archives", "curated"
    )


def stream_landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid landing file to the raw table exactly once and return the table.

    Folders are never reloaded, and an invalid file does not block other files.
    """
    return _run_stream_job(read_table(spark, data_dir, "landing_files"), "files", "raw")


def stream_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream to one row per distinct version of each bar.

    Duplicates are dropped no matter how late they arrive, so consumers only see new versions.
    """
    return _run_stream_job(raw_bars(spark, data_dir), "distinct_bars", "distinct_bars")


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close for each series.

    A late-arriving bar never overwrites a newer one, but a restatement of the latest bar does.
    """
    return _run_stream_job(raw_bars(spark, data_dir), "latest_prices", "latest_prices")


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into daily bars for each series.

    Results stay correct when hourly bars are duplicated, restated or late.
    """
    return _run_stream_job(raw_bars(spark, data_dir), "daily_bars", "daily_bars")


def _run_stream_job(history_df: DataFrame, job_name: str, table_name: str) -> DataFrame:
    warehouse = create_warehouse(history_df.sparkSession)
    STREAM_JOBS[job_name].backfill(
        history_df, work_folder(warehouse.spark, "inbox"), warehouse
    )
    return warehouse.table(table_name).read()


VALID_FILE_BARS_SQL = f"""{PARSED_FILES_SQL}
SELECT file_id, record_no, datetime, open, high, low, close, volume
FROM checked JOIN verdicts USING (file_id) WHERE verdict = 'ok'
"""

DISTINCT_BARS_SQL = """
SELECT DISTINCT feed_id, symbol, datetime, open, high, low, close, volume FROM raw_bars
"""

LATEST_PRICES_SQL = """
SELECT feed_id, symbol, datetime, loaded_at, close,
       count(*) OVER (PARTITION BY feed_id, symbol) AS rows_seen
FROM raw_bars WHERE datetime IS NOT NULL AND isfinite(close) AND close > 0
QUALIFY row_number() OVER (
    PARTITION BY feed_id, symbol ORDER BY datetime DESC, loaded_at DESC, close DESC) = 1
"""

DAILY_BARS_SQL = f"""
SELECT feed_id, symbol, datetime::DATE AS bar_day, {OHLCV_AGGREGATES_SQL}
FROM ({VALID_BARS_SQL}) GROUP BY feed_id, symbol, bar_day
"""
