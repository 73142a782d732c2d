"""Compute the results of a backlog of sequential daily runs in a single batch.

A run extracts its archive into its feed's folder and then loads the whole folder. A file is
therefore loaded by the run that delivered it and by every later run until it is overwritten.
Numbering runs by feed and time gives each file a run range, so it is parsed only once regardless
of how many runs load it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    when,
)
from pyspark.sql.types import BooleanType

from barmill.functions.clock import epoch_micros, floor_div
from barmill.operators.keys import assign_ids
from barmill.operators.partitioning import repartition_by_size, expand_range
from barmill.operators.windows import accumulate, with_group_aggregates
from barmill.schemas import BAR_COLUMNS, LONG, TEXT, TIME, columns
from barmill.sources.archives import DOWNLOAD_COLUMNS, DOWNLOAD_ORDER, MEMBER_KEY
from barmill.sources.csv_files import summarize_file_validation, is_bar
from barmill.storage import Scratch

# Maximum number of runs of one feed or file that a single task processes.
RUNS_PER_BLOCK = 1024

RUN_OUTCOME_SCHEMA = columns(
    run_no=LONG,
    archive_id=LONG,
    feed_id=LONG,
    fetched_at=TIME,
    status=TEXT,
    csv_files=LONG,
    rows_appended=LONG,
    problem=TEXT,
    unstorable_close=BooleanType(),
)


class Runs:
    """A batch of daily runs, built from ``downloads`` and their bar files' parsed ``records``."""

    def __init__(self, downloads: DataFrame, records: DataFrame, scratch: Scratch):
        self._records, self._scratch = records, scratch
        order_cols = ["feed_id", *DOWNLOAD_ORDER]
        self._runs = assign_ids(downloads, order_cols, scratch, into="run_no")
        self._files = scratch.save(
            self._with_run_range(summarize_file_validation(records, MEMBER_KEY))
        )
        self._folders = expand_range(self._files, "first_run", "last_run", "run_no")

    def outcomes(self) -> DataFrame:
        """Return one row per run with its pre-refresh status: "extract_failed", "load_failed" or "ok"."""
        file_error = when(col("verdict") != "ok", concat_ws(": ", "path", "verdict"))
        folder_stats = self._folders.groupBy("run_no").agg(
            count("*").alias("files"),
            F.sum("record_count").alias("records"),
            bool_or("unstorable_close").alias("unstorable_close"),
            F.min(file_error).alias("fault"),
        )
        extract_ok = col("error").isNull()
        load_ok = extract_ok & col("fault").isNull()
        status = (
            when(load_ok, "ok")
            .when(extract_ok, "load_failed")
            .otherwise("extract_failed")
        )
        return self._runs.join(folder_stats, "run_no", "left").select(
            "run_no",
            *DOWNLOAD_COLUMNS,
            status.alias("status"),
            when(extract_ok, coalesce("files", lit(0))).alias("csv_files"),
            coalesce(when(load_ok, col("records")), lit(0)).alias("rows_appended"),
            coalesce("error", "fault").alias("problem"),
            (load_ok & col("unstorable_close")).alias("unstorable_close"),
        )

    def bars_of(self, runs: DataFrame) -> DataFrame:
        """Return the bars that the given successful ``runs`` append, with feed, file and load time."""
        loads = runs.select("run_no", "feed_id", col("fetched_at").alias("loaded_at"))
        file_loads = self._scratch.save(
            self._folders.select("run_no", *MEMBER_KEY).join(loads, "run_no")
        )
        bars = self._records.filter(is_bar()).select(*MEMBER_KEY, *BAR_COLUMNS)
        join_keys = list(MEMBER_KEY)
        long_lived_files = self._files.filter(
            col("last_run") - col("first_run") >= RUNS_PER_BLOCK
        )
        if not long_lived_files.isEmpty():
            file_loads = file_loads.withColumn("block", _block("run_no"))
            bars = bars.join(
                file_loads.select(*join_keys, "block").distinct(), join_keys
            )
            join_keys.append("block")
            bars = repartition_by_size(bars, *join_keys)
        return bars.join(file_loads, join_keys)

    def _with_run_range(self, files: DataFrame) -> DataFrame:
        """Add the first and last run during which each file is present in its landing folder."""
        runs = with_group_aggregates(
            self._runs.select(
                "archive_id", "feed_id", col("run_no").alias("first_run")
            ),
            ["feed_id"],
            {"final_run": ("max", "first_run")},
            salt_by=["archive_id"],
        )
        file_versions = accumulate(
            files.join(runs, "archive_id"),
            "min",
            "first_run",
            "overwritten_by",
            keys=["feed_id", "path"],
            order="first_run",
            block=_block("first_run"),
            include_own=False,
            backwards=True,
        )
        last_run = coalesce(col("overwritten_by") - 1, "final_run")
        return file_versions.select(
            *files.columns, "first_run", last_run.alias("last_run")
        )


def with_phase(outcomes: DataFrame) -> tuple[DataFrame, list[int]]:
    """Add a ``phase`` to each run whose load succeeds, and also return the phases present.

    Phase 1 starts at the first run, across all feeds, that loads a close outside the decimal range.
    That close stays in the raw table, so every refresh after phase 0 fails.
    """
    sort_key = array(epoch_micros("fetched_at"), "archive_id")
    load_ok = col("status") == "ok"
    first_load_key, first_overflow_key = outcomes.agg(
        F.min(when(load_ok, sort_key)), F.min(when(col("unstorable_close"), sort_key))
    ).first()
    phase_boundary = lit(first_overflow_key).cast("array<bigint>")
    phase = (sort_key >= phase_boundary).cast("int") if first_overflow_key else lit(0)
    has_phase = {
        0: first_load_key != first_overflow_key,
        1: first_overflow_key is not None,
    }
    return outcomes.withColumn("phase", when(load_ok, phase)), [
        n for n in has_phase if has_phase[n]
    ]


def with_cumulative_feed_rows(
    outcomes: DataFrame, previous_runs: DataFrame
) -> DataFrame:
    """Add ``feed_rows``, the running total of rows appended per feed, including the current run."""
    previous_totals = previous_runs.groupBy("feed_id").agg(
        lit(0).alias("run_no"), F.sum("rows_appended").alias("rows_appended")
    )
    running_totals = accumulate(
        outcomes.unionByName(previous_totals, allowMissingColumns=True),
        "sum",
        "rows_appended",
        "feed_rows",
        keys=["feed_id"],
        order="run_no",
        block=_block("run_no"),
    )
    return running_totals.filter(col("archive_id").isNotNull())


def _block(run_no: str) -> Column:
    return floor_div(run_no, RUNS_PER_BLOCK)
