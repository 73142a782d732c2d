"""Single-archive job: one ZIP file, one flat landing folder, and the raw and curated tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import SparkSession

from barmill.plans.curate import try_refresh
from barmill.plans.extract import (
    LANDED_FILES,
    REJECTED_ARCHIVES,
    extract_archives,
    unpack_new_archives,
)
from barmill.plans.load import INVALID_FILES, load_landing
from barmill.schemas import CURATED, RAW
from barmill.sources.downloads import Downloads
from barmill.sources.landing import Landing
from barmill.storage import Location, Scratch
from barmill.tables import Table, Warehouse


def run_archive(
    spark: SparkSession,
    archive: Location,
    landing: Location,
    warehouse: Location,
    raw: Table | None = None,
    curated: Table | None = None,
    formats: Sequence[str] = (),
) -> Literal["extract_failed", "load_failed", "refresh_failed", "ok"]:
    """Extract ``archive``, append the whole folder to the raw table, and rebuild the curated table.

    The warehouse and its tables are created if missing. A failed step makes no changes and ends
    the run; the cause is logged and recorded in ``rejected_archives`` or ``faulty_files``. Unlike
    :class:`~barmill.plans.daily.DailyJob`, this keeps no run log, so every call reloads the folder.
    """
    store = Warehouse(spark, warehouse)
    landing_zone = Landing(spark, landing, flat=True)
    raw = raw or store.table("raw", RAW)
    curated = curated or store.table("curated", CURATED)
    manifest = store.table("landed_files", LANDED_FILES)
    rejected = store.table("rejected_archives", REJECTED_ARCHIVES)
    with Scratch(spark) as scratch:
        if (
            entries := unpack_new_archives(spark, Downloads(spark, archive), scratch)
        ) is None:
            raise FileNotFoundError(f"there is no ZIP file at {archive}")
        if extract_archives(entries, landing_zone, manifest, rejected):
            return "extract_failed"
    if load_landing(
        landing_zone, raw, store.table("faulty_files", INVALID_FILES), formats=formats
    ):
        return "load_failed"
    return "ok" if try_refresh(raw, curated) else "refresh_failed"
