"""Shared query helpers for reading input tables and creating output storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barmill import schemas
from barmill.storage import work_folder
from barmill.tables import Database, Warehouse

INPUT_TABLES = {
    "snapshot_archives": schemas.ARCHIVES,
    "landing_files": schemas.LANDING_FILES,
    "bar_cells": schemas.BAR_CELLS,
    "raw_bars": schemas.RAW_WITH_LINEAGE.schema,
    "keyed_bars": schemas.KEYED_RAW.schema,
    "prior_prices": schemas.CURATED.schema,
    "staged_prices": schemas.STAGED_PRICES,
}


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_location(data_dir, name))


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_bars")


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse on the cluster's shared storage."""
    return Warehouse(spark, work_folder(spark, "warehouse"))


@contextmanager
def finite_database(spark: SparkSession, given: Database | None) -> Iterator[Database]:
    """Yield the given database, or an embedded one, configured to store NaN and infinity as null."""
    with nullcontext(given) if given else Database.embedded(spark) as database:
        yield replace(database, finite_only=True)


def render_measures_sql(template: str, separator: str = ", ") -> str:
    """Render a SQL template per measure, with ``{0}`` as the column name, and join the results."""
    return separator.join(template.format(name) for name in schemas.MEASURES)
