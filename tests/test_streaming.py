"""Tests for streaming jobs with mid-batch failures and out-of-order records."""

from __future__ import annotations

import random
import re
from functools import partial, partialmethod

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barmill.plans.extract import REJECTED_ARCHIVES
from barmill.plans.load import RECORD_RAW
from barmill.queries import streams
from barmill.queries.dataset import INPUT_TABLES
from barmill.schemas import BAR_COLUMNS, RAW_WITH_LINEAGE
from barmill.storage import Scratch
from barmill.streaming import bars, ingest
from barmill.streaming.jobs import STREAM_JOBS
from barmill.streaming.runner import Progress, read_inbox
from barmill.tables import ParquetTable
from tests import plain
from tests.support import (
    make_arrow_table,
    assert_new_unique_ids,
    assert_rows_equal,
    at,
    run_sql,
    read_input_rows,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path, awkward_dir, monkeypatch):
    """Stream a table in two shuffled halves, compacting eagerly and failing after every commit."""
    original_commit = ParquetTable._commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise ConnectionError("made-up outage")

    def run_with_restarts(job, table_name):
        records = read_input_rows(awkward_dir, table_name)
        schema = INPUT_TABLES[table_name]
        random.Random(8).shuffle(records)
        (tmp_path / "inbox").mkdir()
        restarts = 0
        for batch_id in range(2):
            batch = make_arrow_table(records[batch_id::2], schema)
            pq.write_table(batch, tmp_path / f"inbox/{batch_id}.parquet")
            while True:
                try:
                    stream_df = read_inbox(spark, tmp_path / "inbox", schema)
                    job(stream_df, Progress(tmp_path / "progress")).awaitTermination()
                    break
                except StreamingQueryException as exc:
                    assert "made-up outage" in str(exc)
                    restarts += 1
        assert restarts >= 2

    monkeypatch.setattr(ParquetTable, "_commit", commit_and_fail)
    monkeypatch.setattr(
        ParquetTable, "compact", partialmethod(ParquetTable.compact, max_folders=1)
    )
    return run_with_restarts


def read_valid_archives(data_dir):
    """Yield the ID and bars of each archive that can be loaded and curated independently."""
    for archive_id, _, files in plain.unzip_in_run_order(
        read_input_rows(data_dir, "snapshot_archives")
    ):
        if (parsed := plain.parse_folder_bars(files)) is not None:
            if (
                plain.curated_rows(archive_bars := [bar for _, bar in parsed])
                is not None
            ):
                yield archive_id, archive_bars


def expected_curated_rows(data_dir):
    return [
        (n, *row)
        for n, archive_bars in read_valid_archives(data_dir)
        for row in plain.curated_rows(archive_bars)
    ]


def test_replayed_archives_produce_curated_rows(spark, data_dir):
    result = streams.stream_archives_to_curated(spark, data_dir)
    assert_rows_equal(result.drop("id"), expected_curated_rows(data_dir))
    assert_new_unique_ids(result)


def test_each_archive_is_appended_or_rejected_exactly_once(
    deliver, warehouse, awkward_dir
):
    raw = warehouse.table("raw", RAW_WITH_LINEAGE)
    curated = warehouse.table("curated", ingest.ARCHIVE_CURATED)
    rejected = warehouse.table("rejected", REJECTED_ARCHIVES)

    job = partial(
        ingest.archives_to_curated, raw=raw, curated=curated, rejected=rejected
    )
    deliver(job, "snapshot_archives")

    valid_archives = dict(read_valid_archives(awkward_dir))
    assert_rows_equal(
        raw.read().select(*BAR_COLUMNS),
        [bar for records in valid_archives.values() for bar in records],
    )
    assert_rows_equal(curated.read().drop("id"), expected_curated_rows(awkward_dir))
    assert_new_unique_ids(curated.read())
    archive_ids = [row[0] for row in read_input_rows(awkward_dir, "snapshot_archives")]
    assert values(rejected.read(), "archive_id") == [
        n for n in archive_ids if n not in valid_archives
    ]


def test_each_file_is_appended_or_rejected_exactly_once(
    deliver, warehouse, awkward_dir
):
    raw = warehouse.table("raw", RECORD_RAW)
    rejected = warehouse.table("rejected", ingest.REJECTED_FILES)
    deliver(partial(ingest.files_to_raw, raw=raw, rejected=rejected), "landing_files")
    assert_rows_equal(raw.read(), run_sql(awkward_dir, streams.VALID_FILE_BARS_SQL))
    assert values(rejected.read(), "file_id") == [
        file_id
        for file_id, _, path, _, content in read_input_rows(
            awkward_dir, "landing_files"
        )
        if plain.parse_folder_bars({path: content}) is None
    ]


def test_distinct_bars(deliver, warehouse, awkward_dir):
    table = warehouse.table("bars", bars.DISTINCT_BARS)
    deliver(partial(bars.keep_distinct_bars, bars=table), "raw_bars")
    assert_rows_equal(table.read(), run_sql(awkward_dir, streams.DISTINCT_BARS_SQL))


def test_latest_prices(deliver, warehouse, awkward_dir):
    table = warehouse.table("prices", bars.LATEST_PRICES)
    deliver(partial(bars.keep_latest_prices, prices=table), "raw_bars")
    assert_rows_equal(table.read(), run_sql(awkward_dir, streams.LATEST_PRICES_SQL))


def test_daily_bars(deliver, warehouse, awkward_dir):
    hourly = warehouse.table("hourly", bars.HOURLY_VERSIONS)
    daily = warehouse.table("daily", bars.DAILY_BARS)
    deliver(partial(bars.keep_daily_bars, hourly=hourly, daily=daily), "raw_bars")
    assert_rows_equal(
        daily.read(), run_sql(awkward_dir, streams.DAILY_BARS_SQL), tolerance=1e-9
    )


def stream_hourly_bars(warehouse, inbox, batch_id, records):
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(records, RAW_WITH_LINEAGE.schema),
        inbox / f"{batch_id}.parquet",
    )
    STREAM_JOBS["daily_bars"].start(inbox, warehouse).awaitTermination()


def test_hourly_bar_batch_is_not_copied_to_scratch(warehouse, tmp_path, monkeypatch):
    def record_save(scratch, df):
        saved_df = original_save(scratch, df)
        row_counts.append(saved_df.count())
        return saved_df

    original_save, row_counts = Scratch.save, []
    monkeypatch.setattr(Scratch, "save", record_save)
    for batch_id in range(2):
        hourly_bars = [
            (1, "A", at(batch_id), at(hour), *[batch_id + 1.0] * 5)
            for hour in range(48)
        ]
        stream_hourly_bars(warehouse, tmp_path / "inbox", batch_id, hourly_bars)
    assert set(row_counts) == {2}
    assert values(warehouse.table("daily_bars").read(), "volume") == [48.0, 48.0]


def test_daily_bars_handle_null_keys_duplicates_and_batches_without_valid_rows(
    warehouse, tmp_path
):
    def make_bar(feed_id, symbol, load_time, bar_time, price):
        return (feed_id, symbol, load_time, bar_time, *[price] * 5)

    initial_bars = [
        make_bar(1, "A", at(0), at(0), 9.0),
        make_bar(1, "A", None, at(1), 8.0),
    ]
    batches = [
        [make_bar(1, "A", at(0), None, 1.0)],
        [
            *initial_bars,
            *initial_bars,
            make_bar(None, "A", at(0), at(0), 4.0),
            make_bar(1, None, at(0), at(0), 5.0),
        ],
        [],
        [make_bar(1, "A", at(2), at(0), -1.0), make_bar(1, "A", at(2), at(1), None)],
        [make_bar(1, "A", at(1), at(0), 2.0), make_bar(1, None, at(1), at(1), 6.0)],
    ]
    for batch_id, records in enumerate(batches):
        stream_hourly_bars(warehouse, tmp_path / "inbox", batch_id, records)
    day = at(0).date()
    # A null key matches its hourly versions but not an existing daily row, so the upsert inserts a new one.
    expected = [
        (1, "A", day, 2.0, 8.0, 2.0, 8.0, 10.0, 2),
        (None, "A", day, 4.0, 4.0, 4.0, 4.0, 4.0, 1),
        (1, None, day, 5.0, 5.0, 5.0, 5.0, 5.0, 1),
        (1, None, day, 5.0, 6.0, 5.0, 6.0, 11.0, 2),
    ]
    assert_rows_equal(warehouse.table("daily_bars").read(), expected)


def test_running_stream_picks_up_new_files(warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    query = STREAM_JOBS["latest_prices"].start(
        tmp_path / "inbox", warehouse, "100 milliseconds"
    )
    try:
        for hour in (1, 0):
            bar = (1, "A", at(0), at(hour), *[hour + 1.0] * 5)
            pq.write_table(
                make_arrow_table([bar], RAW_WITH_LINEAGE.schema), tmp_path / "arriving"
            )
            (tmp_path / "arriving").rename(tmp_path / "inbox" / f"{hour}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        warehouse.table("latest_prices").read(), [(1, "A", at(1), at(0), 2.0, 2)]
    )


@pytest.mark.parametrize("name", ["distinct_bars", "daily_bars"])
def test_full_feed_resend_reads_and_writes_only_its_bucket(
    warehouse, tmp_path, monkeypatch, name
):
    def stream_batch(batch_id, feeds):
        records = [
            (n, "A", at(batch_id), at(h), *[batch_id + 1.0] * 5)
            for n in feeds
            for h in (0, 999)
        ]
        pq.write_table(
            make_arrow_table(records, RAW_WITH_LINEAGE.schema),
            tmp_path / f"inbox/{batch_id}.parquet",
        )
        STREAM_JOBS[name].start(tmp_path / "inbox", warehouse).awaitTermination()

    def list_data_files():
        tables = map(warehouse.table, STREAM_JOBS[name].tables)
        return {file for table in tables for file in table.read().inputFiles()}

    def get_bucket_ids(paths):
        return {re.search(r"week=[0-9-]+\.([0-9]+)", path)[1] for path in paths}

    def record_scan(table, paths):
        scanned_paths.extend(paths)
        return original_scan(table, paths)

    (tmp_path / "inbox").mkdir()
    stream_batch(0, feeds=range(20))
    files_before = list_data_files()
    original_scan = ParquetTable._scan
    scanned_paths = []
    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "_scan", record_scan)
        stream_batch(1, feeds=[3])
    assert len(get_bucket_ids(files_before)) > 4
    assert len(get_bucket_ids(scanned_paths)) == 1 and get_bucket_ids(
        files_before ^ list_data_files()
    ) == get_bucket_ids(scanned_paths)
