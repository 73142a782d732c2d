"""Extract archives into per-feed landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from barmill.plans.reports import report_errors
from barmill.schemas import ARCHIVES, LONG, TEXT, TIME, TableDefinition, columns
from barmill.sources.archives import (
    DOWNLOAD_ORDER,
    MEMBER_KEY,
    select_downloads,
    select_file_chunks,
    unpack,
)
from barmill.sources.chunks import is_last_chunk
from barmill.sources.downloads import Downloads
from barmill.sources.landing import Landing
from barmill.storage import Location, Scratch
from barmill.tables import Table

REJECTED_ARCHIVES = TableDefinition(
    columns(archive_id=LONG, feed_id=LONG, fetched_at=TIME, problem=TEXT)
)
LANDED_FILES = TableDefinition(
    columns(feed_id=LONG, path=TEXT, archive_id=LONG, size_bytes=LONG, sha256=TEXT)
)

# Supported inputs: ZIP files in storage, a DataFrame of their bytes, or its Parquet location.
Archives = Downloads | DataFrame | Location


def unpack_new_archives(
    spark: SparkSession,
    archives: Archives,
    scratch: Scratch,
    known: DataFrame | None = None,
) -> DataFrame | None:
    """Return the entries of archives whose ``archive_id`` is not in ``known``; None if none are new."""
    if isinstance(archives, Downloads):
        listing = scratch.save(archives.list())
    elif isinstance(archives, DataFrame):
        listing = archives
    else:
        listing = spark.read.schema(ARCHIVES).parquet(str(archives))
    if known is not None:
        listing = listing.join(known, "archive_id", "left_anti")
    if listing.isEmpty():
        return None
    return (
        archives.unpack(listing, scratch)
        if isinstance(archives, Downloads)
        else unpack(listing)
    )


def extract_archives(
    entries: DataFrame, landing: Landing, manifest: Table, rejected: Table
) -> int:
    """Write unpacked entries to the landing zone as if the archives were extracted sequentially.

    Files with the same path are overwritten and others are retained. Written files are recorded
    in ``manifest``. Corrupt archives are skipped and recorded in ``rejected``.
    Returns the number of rejected archives.
    """
    with Scratch(entries.sparkSession) as scratch:
        entries = scratch.save(entries)
        latest_files = get_latest_files(select_file_chunks(entries), scratch)
        landing.write(latest_files)
        manifest.append(latest_files.filter(is_last_chunk()))
        downloads = select_downloads(entries).withColumnRenamed("error", "problem")
        corrupt_archives = downloads.filter(col("problem").isNotNull())
        return report_errors(corrupt_archives, "archives were rejected", rejected)


def get_latest_files(file_chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate files by feed and path, keeping the version from the latest archive.

    Unless the backlog is long, few files are superseded, so the anti join shuffles no content.
    """
    latest_archive_id = F.max(struct(*DOWNLOAD_ORDER))["archive_id"]
    file_versions = file_chunks.filter(is_last_chunk())
    latest_versions = file_versions.groupBy("feed_id", "path").agg(
        latest_archive_id.alias("archive_id")
    )
    superseded = scratch.save(
        file_versions.select(*MEMBER_KEY).join(
            latest_versions, list(MEMBER_KEY), "left_anti"
        )
    )
    return file_chunks.join(superseded, list(MEMBER_KEY), "left_anti")
