"""The daily job and other queries over downloaded archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import snapshots
from barmill.plans import extract
from barmill.plans.daily import DailyJob
from barmill.queries.dataset import create_warehouse, read_table
from barmill.sources.archives import unpack
from barmill.sources.landing import Landing
from barmill.storage import Scratch, work_folder


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job once per download and return the curated table.

    A run extracts its archive into the feed's folder, appends all bar files there to the raw table,
    and rebuilds the curated table. A failed run does not stop later ones.
    """
    job = _create_daily_job(spark)
    job.run(_read_archives(spark, data_dir))
    return job.curated.read()


def daily_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return its log, with each download's status and appended row count.

    Use it to find feeds that need attention. ``status`` is "extract_failed", "load_failed",
    "refresh_failed" or "ok".
    """
    return (
        _create_daily_job(spark)
        .run(_read_archives(spark, data_dir))
        .drop("fetched_at", "problem")
    )


def daily_run_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each feed's raw rows with its latest valid snapshot and return the curated table.

    Unlike append mode, this stores each snapshot once regardless of how often the job is run.
    """
    job = _create_daily_job(spark)
    job.replace(_read_archives(spark, data_dir))
    return job.curated.read()


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all archives and return a manifest of the files in the landing folders.

    Each row includes the archive that last wrote the file and a checksum for verification.
    """
    warehouse = create_warehouse(spark)
    manifest = warehouse.table("landed_files", extract.LANDED_FILES)
    extract.extract_archives(
        unpack(_read_archives(spark, data_dir)),
        Landing(spark, work_folder(spark, "landing")),
        manifest,
        warehouse.table("rejected_archives", extract.REJECTED_ARCHIVES),
    )
    return manifest.read()


def snapshot_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that each download added, modified or removed.

    Unlisted files do not need reloading. Removed files remain in their landing folder.
    """
    return snapshots.detect_file_changes(
        unpack(_read_archives(spark, data_dir)), Scratch(spark)
    )


def snapshot_bar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that each download inserted, updated or deleted.

    This provides change data capture (CDC) for feeds that only publish full snapshots.
    """
    return snapshots.detect_bar_changes(
        unpack(_read_archives(spark, data_dir)), Scratch(spark)
    )


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_archives")


def _create_daily_job(spark: SparkSession) -> DailyJob:
    return DailyJob(
        spark, work_folder(spark, "landing"), work_folder(spark, "warehouse")
    )
