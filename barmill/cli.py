"""Run the jobs, or any query, from a shell or a scheduler.

The exit status is 1 if a batch job set something aside or could not refresh the curated table.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from barmill.plans import curate, extract, load
from barmill.plans.daily import DailyJob
from barmill.plans.prepare import describe_tables
from barmill.plans.reports import logger
from barmill.plans.single import run_archive
from barmill.queries.catalog import all_queries
from barmill.schemas import CURATED, KEYED_RAW, PORTABLE_CURATED, RAW, RAW_WITH_LINEAGE
from barmill.session import get_session
from barmill.sources.downloads import Downloads
from barmill.sources.landing import Landing
from barmill.storage import Scratch
from barmill.streaming.jobs import STREAM_JOBS
from barmill.tables import Database, Store, Table, Warehouse

RAW_FORMS = {"traced": RAW_WITH_LINEAGE, "plain": RAW, "keyed": KEYED_RAW}
CURATED_FORMS = {"standard": CURATED, "portable": PORTABLE_CURATED}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    return 0 if options.command(get_session(), options) else 1


def _daily(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Extract each new archive, load its feed's folder, and rebuild the curated table."""
    archives = _resolve_archives(spark, options)
    job = DailyJob(
        spark,
        _resolve_landing(spark, archives, options),
        options.warehouse,
        *_resolve_tables(spark, options),
        formats=options.time_format,
    )
    before = job.failure_count()
    if not options.replace:
        job.run(archives)
    elif not job.replace(archives):
        return False
    return job.failure_count() == before


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Extract one ZIP file into a flat folder, load that folder, and rebuild the curated table."""
    places = (options.archive, options.landing, options.warehouse)
    return (
        run_archive(
            spark, *places, *_resolve_tables(spark, options), options.time_format
        )
        == "ok"
    )


def _prepare(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Create the raw and curated tables if absent, and show their columns."""
    raw, curated = _resolve_tables(spark, options)
    describe_tables({options.raw: raw, options.curated: curated}).show(truncate=False)
    return True


def _extract(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Extract archives into the landing folders."""
    warehouse = Warehouse(spark, options.warehouse)
    archives = _resolve_archives(spark, options)
    with Scratch(spark) as scratch:
        entries = extract.unpack_new_archives(spark, archives, scratch)
        return entries is None or not extract.extract_archives(
            entries,
            _resolve_landing(spark, archives, options),
            warehouse.table("landed_files", extract.LANDED_FILES),
            warehouse.table("rejected_archives", extract.REJECTED_ARCHIVES),
        )


def _load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Append the landing folders to the raw table."""
    raw, _ = _resolve_tables(spark, options)
    faulty_files = Warehouse(spark, options.warehouse).table(
        "faulty_files", load.INVALID_FILES
    )
    landing = Landing(spark, options.landing, options.flat)
    return not load.load_landing(
        landing, raw, faulty_files, formats=options.time_format
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Bring the curated table in line with the raw table."""
    raw, curated = _resolve_tables(spark, options)
    if options.set_aside:
        set_aside = Warehouse(spark, options.warehouse).table(
            "unstorable_bars", raw.definition
        )
        curate.quarantine_unstorable_rows(raw, set_aside)
    refresh = curate.refresh_changes if options.changes_only else curate.refresh_curated
    try:
        refresh(raw, curated)
    except curate.RefreshFailed as failure:
        logger.error("%s", failure)
        return False
    return True


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Keep warehouse tables up to date from the Parquet files that arrive in a folder."""
    warehouse = Warehouse(spark, options.warehouse)
    STREAM_JOBS[options.name].start(
        options.inbox, warehouse, options.every
    ).awaitTermination()
    return True


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a query over a folder of input tables."""
    result = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return True


def _resolve_archives(
    spark: SparkSession, options: argparse.Namespace
) -> extract.Archives:
    return (
        Downloads(spark, options.downloads) if options.downloads else options.archives
    )


def _resolve_landing(
    spark: SparkSession, archives: extract.Archives, options: argparse.Namespace
) -> Landing:
    """Archives that belong to no feed are extracted into one flat folder."""
    return Landing(
        spark, options.landing, isinstance(archives, Downloads) and archives.flat
    )


def _open_database(
    spark: SparkSession, create: dict[str, str] | None = None, **settings
) -> Database:
    database = Database(spark, **settings)
    if create:
        database.create_if_absent(**create)
    return database


def _resolve_tables(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Table, Table]:
    store: Store = Warehouse(spark, options.warehouse, options.catalog_name)
    if options.database:
        store = _open_database(spark, **json.loads(options.database.read_text()))
    return (
        store.table(options.raw, RAW_FORMS[options.raw_form]),
        store.table(options.curated, CURATED_FORMS[options.curated_form]),
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse, tables, landing, archives, times = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the tables and logs"
    )
    tables.add_argument(
        "--database",
        type=Path,
        help="JSON settings of a database to hold raw and curated instead",
    )
    tables.add_argument(
        "--catalog-name", help="database in Spark's catalog that shows the tables"
    )
    tables.add_argument("--raw", default="raw", help="name of the raw table")
    tables.add_argument(
        "--curated", default="curated", help="name of the curated table"
    )
    tables.add_argument(
        "--raw-form", choices=RAW_FORMS, default="traced", help="if it is new"
    )
    tables.add_argument(
        "--curated-form", choices=CURATED_FORMS, default="standard", help="if it is new"
    )
    landing.add_argument(
        "--landing", required=True, help="folder that the files land in"
    )
    source = archives.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--downloads", help="a ZIP file, or a folder of [<feed number>/]<name>.zip"
    )
    source.add_argument(
        "--archives", help="Parquet table with the bytes of each download"
    )
    times.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a further Spark datetime pattern",
    )

    parser = argparse.ArgumentParser(prog="barmill", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        added = commands.add_parser(name, parents=parents, help=command.__doc__)
        added.set_defaults(command=command)
        return added

    add(_daily, archives, landing, warehouse, tables, times).add_argument(
        "--replace",
        action="store_true",
        help="let each feed's newest snapshot replace its rows",
    )
    add(_run, landing, warehouse, tables, times).add_argument(
        "--archive", required=True, help="the ZIP file"
    )
    add(_prepare, warehouse, tables)
    add(_extract, archives, landing, warehouse)
    add(_load, landing, warehouse, tables, times).add_argument(
        "--flat",
        action="store_const",
        const=True,
        help="even if subfolders are named like feeds",
    )
    refresh = add(_refresh, warehouse, tables)
    refresh.add_argument(
        "--changes-only", action="store_true", help="keep unchanged rows' ids"
    )
    refresh.add_argument(
        "--set-aside",
        action="store_true",
        help="first move unstorable closes out of the raw table",
    )
    stream = add(_stream, warehouse)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the input arrives"
    )
    stream.add_argument(
        "--every", help='such as "1 minute"; else it stops when it has caught up'
    )
    query = add(_query)
    query.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    query.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet inputs"
    )
    query.add_argument(
        "--output", help="new folder for the result; else a few rows are shown"
    )
    return parser
