"""Daily job: extract each archive, append its folder to the raw table, rebuild the curated table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from barmill.operators.partitioning import spread
from barmill.plans.curate import try_refresh
from barmill.plans.extract import (
    REJECTED_ARCHIVES,
    Archives,
    get_latest_files,
    unpack_new_archives,
)
from barmill.plans.load import append_bars, stores_decimals
from barmill.plans.reports import logger, report_errors
from barmill.plans.runs import (
    RUN_OUTCOME_SCHEMA,
    Runs,
    with_cumulative_feed_rows,
    with_phase,
)
from barmill.schemas import (
    CURATED,
    LONG,
    TEXT,
    TIME,
    RAW_WITH_LINEAGE,
    TableDefinition,
    columns,
)
from barmill.sources.archives import (
    DOWNLOAD_COLUMNS,
    DOWNLOAD_ORDER,
    ENTRY_SCHEMA,
    MEMBER_KEY,
    select_downloads,
    select_file_chunks,
)
from barmill.sources.csv_files import (
    summarize_file_validation,
    is_bar,
    parse_listed_bars,
)
from barmill.sources.landing import Landing, discover_csv, extract_symbol
from barmill.storage import Location, Scratch
from barmill.tables import Mark, Table, Warehouse

RUN_LOG = TableDefinition(
    columns(
        archive_id=LONG,
        feed_id=LONG,
        fetched_at=TIME,
        status=TEXT,
        csv_files=LONG,
        rows_appended=LONG,
        feed_rows=LONG,
        problem=TEXT,
    )
)


class DailyJob:
    """Daily ingestion job for one landing zone and one warehouse. Creates any missing tables.

    Pass ``raw`` and ``curated`` to use tables with a different schema or backend, such as a
    relational database. The run log and job state are always stored in the warehouse. If
    ``landing`` is a location, it is laid out with one folder per feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: Landing | Location,
        warehouse: Location,
        raw: Table | None = None,
        curated: Table | None = None,
        formats: Sequence[str] = (),
    ):
        self.spark, self._formats = spark, formats
        self.landing = (
            landing if isinstance(landing, Landing) else Landing(spark, landing, False)
        )
        self.warehouse = Warehouse(spark, warehouse)
        self.raw = raw or self.warehouse.table("raw", RAW_WITH_LINEAGE)
        self.curated = curated or self.warehouse.table("curated", CURATED)
        self.log = self.warehouse.table("run_log", RUN_LOG)
        self.rejected = self.warehouse.table("rejected_archives", REJECTED_ARCHIVES)
        self._backlog = self.warehouse.table(
            "backlog_entries", TableDefinition(ENTRY_SCHEMA)
        )
        self._outcomes = self.warehouse.table(
            "backlog_outcomes", TableDefinition(RUN_OUTCOME_SCHEMA)
        )
        # A new run log gets a new job ID so that commit markers from earlier jobs do not match.
        if not self.log.folder.has_file("job_id"):
            self.log.folder.write("job_id", f"daily-{uuid.uuid4().hex}".encode())
        self._name = self.log.folder.read("job_id").decode()

    def run(self, archives: Archives) -> DataFrame:
        """Execute one run per archive not yet in the run log, and return the log.

        Runs are ordered by ``(fetched_at, archive_id)``. A failed step makes no changes and ends
        its run; later runs continue. Folders are never cleared and rows are not deduplicated, so
        files left by earlier runs are loaded again.

        Each step commits a marker together with its output. After an interruption at any point,
        the next call resumes from the first step without a commit marker.
        """
        if self._backlog.has(self._mark("unpacked")):
            self._work_off_backlog()
        with Scratch(self.spark) as scratch:
            entries = unpack_new_archives(
                self.spark, archives, scratch, known=self.log.read()
            )
            if entries is None:
                return self.log.read()
            self._backlog.replace(entries, self._mark("unpacked"))
        self._work_off_backlog()
        return self.log.read()

    def replace(self, archives: Archives) -> bool:
        """Overwrite each feed's raw rows with its latest valid archive, then refresh once.

        Each archive is extracted into its own staging folder, which is deleted after the load, so
        this mode is safe to rerun. Only raw data files containing a replaced feed are rewritten.
        Requires a raw table with ``feed_id`` and ``loaded_at`` columns. Returns whether the
        curated refresh succeeded.
        """
        if self.raw.definition.schema.names != RAW_WITH_LINEAGE.schema.names:
            raise ValueError(f"{self.raw} does not tell which feed a row belongs to")
        with Scratch(self.spark) as scratch:
            if (
                entries := unpack_new_archives(self.spark, archives, scratch)
            ) is not None:
                self._replace_feeds(scratch.save(entries), scratch)
        return try_refresh(self.raw, self.curated)

    def failure_count(self) -> int:
        """Return the total number of failed runs plus archives rejected by :meth:`replace`."""
        return (
            self.log.read().filter(col("status") != "ok").count()
            + self.rejected.read().count()
        )

    def _mark(self, step: str) -> Mark:
        """Return a step's commit marker for the current backlog, the first one not yet logged."""
        return Mark(
            f"{self._name} {step}", self.log.last_step(f"{self._name} logged") + 1
        )

    def _work_off_backlog(self) -> None:
        with Scratch(self.spark) as scratch:
            self._extract(scratch)
            # Parse lazily so that a restart only reparses the files if a remaining step needs them.
            get_runs = cache(lambda: self._parse(scratch))
            if not self._outcomes.has(self._mark("checked")):
                self._outcomes.replace(get_runs().outcomes(), self._mark("checked"))
            outcomes, phases = with_phase(self._outcomes.read())

            # Each refresh overwrites the previous one, so refresh only once per phase.
            failed_refresh_phases = []
            for phase in phases:
                mark = self._mark(f"phase {phase}")
                if not self.raw.has(mark):
                    bars = get_runs().bars_of(outcomes.filter(col("phase") == phase))
                    append_bars(bars, self.raw, scratch, mark)
                if not try_refresh(self.raw, self.curated, mark):
                    failed_refresh_phases.append(phase)
        self._log_runs(outcomes, failed_refresh_phases)
        self._backlog.clear()
        self._outcomes.clear()

    def _parse(self, scratch: Scratch) -> Runs:
        entries = self._backlog.read()
        records = parse_listed_bars(
            discover_csv(select_file_chunks(entries)),
            lambda files: spread(files.select(*MEMBER_KEY, "content", "chunk")),
            stores_decimals(self.raw),
            self._formats,
        )
        return Runs(select_downloads(entries), scratch.save(records), scratch)

    def _extract(self, scratch: Scratch) -> None:
        """Record leftover landing files, then write the backlog's new files to the landing zone."""
        leftovers_mark = self._mark("leftovers noted")
        landed_mark = self._mark("landed")
        if not self._backlog.has(leftovers_mark):
            if self.landing.root.exists():
                self._backlog.append(
                    self._leftovers(self._backlog.read(), scratch), leftovers_mark
                )
            else:
                self._backlog.record(leftovers_mark)
        if not self._backlog.has(landed_mark):
            new_chunks = select_file_chunks(self._backlog.read()).filter(
                col("fetched_at").isNotNull()
            )
            self.landing.write(get_latest_files(new_chunks, scratch))
            self._backlog.record(landed_mark)
            logger.info("extracted the new archives into %s", self.landing.root)

    def _leftovers(self, entries: DataFrame, scratch: Scratch) -> DataFrame:
        """Return existing bar files that each feed's first accepted archive does not overwrite.

        The files are attributed to that archive, but with a null ``fetched_at``.
        """
        first_archive_id = F.min(struct(*DOWNLOAD_ORDER))["archive_id"]
        feeds = (
            select_downloads(entries)
            .filter(col("error").isNull())
            .groupBy("feed_id")
            .agg(first_archive_id.alias("archive_id"))
        )
        leftover_files = discover_csv(self.landing.list(feeds)).join(
            entries, list(MEMBER_KEY), "left_anti"
        )
        chunks = self.landing.read(scratch.save(leftover_files))
        return chunks.withColumns({"fetched_at": lit(None), "error": lit(None)})

    def _log_runs(self, outcomes: DataFrame, failed_refresh_phases: list[int]) -> None:
        refresh_failed = col("phase").isin(failed_refresh_phases)
        runs = outcomes.withColumns(
            {
                "status": when(refresh_failed, "refresh_failed").otherwise(
                    col("status")
                ),
                "problem": when(refresh_failed, "a raw close is unstorable").otherwise(
                    col("problem")
                ),
            }
        )
        self.log.append(
            with_cumulative_feed_rows(runs, self.log.read()), self._mark("logged")
        )
        if failed_count := runs.filter(col("status") != "ok").count():
            logger.warning(
                "%d runs failed, listed with their archives in %s",
                failed_count,
                self.log,
            )

    def _load_alone(self, entries: DataFrame, scratch: Scratch) -> DataFrame:
        """Stage each accepted archive in a folder named after its ID and return the parsed records."""
        staging_folder = self.landing.root.new_subfolder("snapshots-")
        try:
            staging_zone = Landing(self.spark, staging_folder, flat=False)
            staging_zone.write(select_file_chunks(entries), folder_by="archive_id")
            folder_ids = select_downloads(entries).select(
                col("archive_id").alias("feed_id")
            )
            listing = scratch.save(
                discover_csv(staging_zone.list(folder_ids)).drop("modified_at")
            )
            records = parse_listed_bars(
                listing, staging_zone.read, formats=self._formats
            )
            return scratch.save(records.withColumnRenamed("feed_id", "archive_id"))
        finally:
            staging_folder.remove()

    def _replace_feeds(self, entries: DataFrame, scratch: Scratch) -> None:
        records = self._load_alone(entries, scratch)
        validation_errors = (
            summarize_file_validation(records, MEMBER_KEY)
            .filter(col("verdict") != "ok")
            .groupBy("archive_id")
            .agg(F.min(concat_ws(": ", "path", "verdict")).alias("fault"))
        )
        validation_results = select_downloads(entries).join(
            validation_errors, "archive_id", "left"
        )
        validation_results = scratch.save(
            validation_results.withColumn("problem", coalesce("error", "fault"))
        )
        rejected_archives = validation_results.filter(col("problem").isNotNull())
        report_errors(rejected_archives, "archives were rejected", self.rejected)

        existing_bars = self.raw.read()
        latest_archives = scratch.save(
            validation_results.filter(col("problem").isNull())
            .groupBy("feed_id")
            .agg(F.max(struct(*DOWNLOAD_ORDER)).alias("newest"))
            .select("feed_id", "newest.*")
            .join(
                existing_bars.groupBy("feed_id").agg(F.max("loaded_at").alias("held")),
                "feed_id",
                "left",
            )
            .filter(col("held").isNull() | (col("fetched_at") >= col("held")))
            .select(*DOWNLOAD_COLUMNS)
        )
        new_bars = (
            records.filter(is_bar())
            .join(latest_archives, "archive_id")
            .withColumns(
                {"symbol": extract_symbol("path"), "loaded_at": col("fetched_at")}
            )
        )
        self.raw.amend(latest_archives.select("feed_id"), new_bars)
