"""Tests for reruns and failure handling in the load, refresh, merge and layout jobs."""

from __future__ import annotations

import math
from datetime import date

import pytest

from barmill.plans import curate, load, merge
from barmill.schemas import (
    BAR_CELLS,
    CURATED,
    LANDING_FILES,
    LATEST_BARS,
    RAW_BY_DAY,
    STAGED_PRICES,
    RAW_WITH_LINEAGE,
)
from barmill.sources.csv_files import LARGE_FILE_BYTES
from barmill.sources.landing import Landing, discover_csv
from barmill.storage import Scratch
from barmill.tables import Mark
from tests.support import (
    assert_rows_equal,
    at,
    csv_of,
    make_df,
    get_query_plan,
    rows,
    values,
)


def make_raw_rows(*closes, time=at(0)):
    return [(1, "A", at(100), time, 1.0, 1.0, 1.0, close, 1.0) for close in closes]


def make_raw_df(spark, *closes, time=at(0)):
    return make_df(spark, make_raw_rows(*closes, time=time), RAW_WITH_LINEAGE.schema)


@pytest.fixture
def landing(spark, tmp_path):
    files = {
        "1/_A.csv": csv_of(1),
        "1/.B [2]%20.csv": csv_of(2),
        "1/year=2024/C.csv": b"",
        "1/D.CSV": b"",
        "2/A.csv": csv_of(3),
        "2/empty.csv": b"",
        "2/halted.csv": csv_of(4, "halted"),
        "not a feed/A.csv": csv_of(5),
    }
    for name, content in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(content)
    return Landing(spark, tmp_path / "landing")


def test_listing_includes_files_spark_treats_as_hidden(landing):
    assert rows(discover_csv(landing.list()).select("feed_id", "path")) == [
        (1, ".B [2]%20.csv"),
        (1, "_A.csv"),
        (2, "A.csv"),
        (2, "empty.csv"),
        (2, "halted.csv"),
    ]


def test_invalid_file_blocks_only_its_folder_and_is_reported_once(landing, warehouse):
    raw = warehouse.table("raw", RAW_WITH_LINEAGE)
    invalid_files = warehouse.table("faulty", load.INVALID_FILES)
    for _ in range(2):
        load.load_landing(
            landing, raw, invalid_files, loaded_at=at(26.5), mark=Mark("nightly", 0)
        )
    assert rows(raw.read().select("feed_id", "symbol", "loaded_at", "close")) == [
        (1, ".B [2]%20", at(26.5), 2),
        (1, "_A", at(26.5), 1),
    ]
    assert rows(invalid_files.read().drop("loaded_at")) == [
        (2, "empty.csv", "malformed", None),
        (2, "halted.csv", "bad_records", 2),
    ]


def test_load_scans_records_once_for_validation(landing, warehouse, monkeypatch):
    def record_save(scratch, df):
        if "verdict" in df.columns:
            df.collect()
            final_plan = get_query_plan(df, "simple").partition("== Initial Plan ==")[0]
            scans.append(
                (final_plan.count("FileScan"), final_plan.count("ReusedExchange"))
            )
        return original_save(scratch, df)

    original_save, scans = Scratch.save, []
    monkeypatch.setattr(Scratch, "save", record_save)
    raw = warehouse.table("raw", RAW_WITH_LINEAGE)
    invalid_files = warehouse.table("faulty", load.INVALID_FILES)
    assert load.load_landing(landing, raw, invalid_files) == 2
    assert scans == [(1, 1)]


def test_loads_large_file_in_splits_alongside_small_files(landing, warehouse, tmp_path):
    (tmp_path / "landing/1/large.csv").write_bytes(csv_of(*range(3, 70_000)))
    (tmp_path / "landing/2/large.csv").write_bytes(csv_of(*range(69_999), "halted"))
    assert (tmp_path / "landing/1/large.csv").stat().st_size > LARGE_FILE_BYTES
    raw = warehouse.table("raw", RAW_WITH_LINEAGE)
    invalid_files = warehouse.table("faulty", load.INVALID_FILES)

    assert load.load_landing(landing, raw, invalid_files) == 3

    assert values(raw.read(), "close") == list(range(1, 70_000))
    assert values(invalid_files.read(), "first_bad") == [None, 2, 70_000]


def test_restore_keeps_files_with_duplicate_names_and_prevents_path_traversal(
    spark, tmp_path
):
    names = ["a.csv", "a.csv", "../../b.csv"]
    files = make_df(
        spark, [(n, 1, name, at(0), b"") for n, name in enumerate(names)], LANDING_FILES
    )
    landing_zone = Landing(spark, tmp_path / "landing")
    landing_zone.restore(files)
    assert values(discover_csv(landing_zone.list()), "path") == ["0~a.csv", "1~a.csv"]
    output_dirs = {path.parent for path in tmp_path.rglob("*") if path.is_file()}
    assert output_dirs == {tmp_path / "landing/1"}


def test_refresh_validates_and_counts_raw_rows_in_one_pass(
    spark, warehouse, monkeypatch
):
    def track_input_files(action):
        def wrapper(df):
            scans.append(set(df.inputFiles()))
            return action(df)

        return wrapper

    raw = warehouse.table("raw", RAW_WITH_LINEAGE)
    scans = []
    raw.append(make_raw_df(spark, 1.0, 2.0))
    df_class = type(raw.read())
    for name in ("count", "collect"):
        monkeypatch.setattr(df_class, name, track_input_files(getattr(df_class, name)))
    curate.refresh_curated(raw, warehouse.table("curated", CURATED))
    assert scans.count(set(raw.read().inputFiles())) == 1


def test_refresh_with_empty_null_duplicate_and_out_of_range_input(spark, warehouse):
    raw = warehouse.table("raw", RAW_WITH_LINEAGE)
    curated = warehouse.table("curated", CURATED)
    for closes in [(), (None, math.nan, 2.0, 2.0)]:
        curate.refresh_curated(raw, curated)
        assert rows(curated.read()) == []
        raw.append(make_raw_df(spark, *closes, time=None))
    curate.refresh_curated(raw, curated)
    for close in (math.inf, -1e20):
        raw.append(make_raw_df(spark, 1.0, close))
    with pytest.raises(curate.RefreshFailed, match="^2 closes"):
        curate.refresh_curated(raw, curated)
    assert rows(curated.read()) == [
        (1, None, None),
        (2, None, None),
        (3, None, 2),
        (4, None, 2),
    ]


@pytest.mark.parametrize(
    "name, kind", [("datetime", "timestamp_ltz"), ("close", "float")]
)
def test_refresh_rejects_raw_types_that_would_change_values(
    spark, warehouse, name, kind
):
    raw = make_raw_df(spark, 0.1)
    curated = warehouse.table("curated", CURATED)
    with pytest.raises(TypeError, match="raw bars need"):
        curate.refresh_curated(raw.withColumn(name, raw[name].cast(kind)), curated)


@pytest.mark.parametrize("wanted", [0, 4, 10])
def test_incremental_refresh_keeps_lowest_ids_of_duplicates_with_sparse_ids(
    spark, warehouse, wanted
):
    curated = warehouse.table("curated", CURATED)
    ids = list(range(0, 9_000_000, 300_000))
    curated.append(
        make_df(spark, [(row_id, None, None) for row_id in ids], CURATED.schema)
    )
    curate.refresh_changes(make_raw_df(spark, *[math.nan] * wanted, time=None), curated)
    assert values(curated.read(), "id") == ids[:wanted]


def test_incremental_refresh_rerun_writes_nothing(spark, warehouse):
    curated = warehouse.table("curated", CURATED)
    raw = make_raw_df(spark, 1.0, 1.0, None)
    curate.refresh_changes(raw, curated)
    files_before = curated.read().inputFiles()
    curate.refresh_changes(raw, curated)
    assert curated.read().inputFiles() == files_before


def test_quarantining_out_of_range_closes_unblocks_refresh(spark, warehouse):
    raw = warehouse.table("raw", RAW_WITH_LINEAGE)
    quarantine = warehouse.table("aside", RAW_WITH_LINEAGE)
    raw.append(make_raw_df(spark, None, 1.0, math.nan, -math.inf, 1e20))

    assert [curate.quarantine_unstorable_rows(raw, quarantine) for _ in range(2)] == [
        2,
        0,
    ]

    assert_rows_equal(raw.read(), make_raw_rows(None, 1.0, math.nan))
    assert_rows_equal(quarantine.read(), make_raw_rows(-math.inf, 1e20))
    assert curate.try_refresh(raw, warehouse.table("curated", CURATED))


def test_rejected_batches_are_reported(spark, warehouse):
    curated = warehouse.table("curated", CURATED)
    curated.append(make_df(spark, [(1, None, None)], CURATED.schema))
    batch_and_row_ids = [
        (10, 1),
        (10, 2),
        (20, None),
        (30, 3),
        (40, 3),
        (50, 4),
        (50, 4),
        (60, 5),
    ]
    staged = make_df(
        spark, [(*ids, None, None) for ids in batch_and_row_ids], STAGED_PRICES
    )
    rejected = warehouse.table("refused", curate.REJECTED_BATCHES)

    curate.append_valid_batches(staged, curated, rejected)

    assert values(curated.read(), "id") == [1, 5]
    assert rows(rejected.read()) == [
        (10, 1, 1),
        (20, 1, None),
        (30, 1, 3),
        (40, 1, 3),
        (50, 2, 4),
    ]


def test_upsert_quarantines_invalid_records_and_is_idempotent(
    spark, warehouse, scratch
):
    bars = warehouse.table("bars", LATEST_BARS)
    quarantine = warehouse.table("quarantine", merge.REJECTED_RECORDS)
    bars.append(make_raw_df(spark, 1.0))
    times = [str(at(0)), str(at(24)), "pending"]
    source_df = make_df(
        spark,
        [(n, 1, "A", at(101), time, *["2"] * 5) for n, time in enumerate(times)],
        BAR_CELLS,
    )

    changes = merge.upsert_bars(source_df, bars, quarantine, scratch)

    assert rows(changes.select("datetime", "outcome")) == [
        (at(0), "updated"),
        (at(24), "inserted"),
    ]
    rejected_df = quarantine.read().select("reason", "original.datetime")
    assert rows(rejected_df) == [("bad_time", "pending")]
    files_before = bars.read().inputFiles()
    assert merge.upsert_bars(source_df, bars, quarantine, scratch).isEmpty()
    assert bars.read().inputFiles() == files_before


def test_backfill_overwrites_only_target_day_partition(spark, warehouse):
    def make_daily_bars(close):
        records = [
            row
            for time in (at(0), at(26.5), None)
            for row in make_raw_rows(close, time=time)
        ]
        return make_df(spark, records, RAW_WITH_LINEAGE.schema)

    table = warehouse.table("raw", RAW_BY_DAY)
    table.append(make_daily_bars(1.0))
    files_before = set(table.read().inputFiles())
    merge.backfill_day(make_daily_bars(2.0), table, date(2024, 3, 10))

    assert rows(table.read().select("datetime", "close")) == [
        (None, 1),
        (at(0), 1),
        (at(26.5), 2),
    ]
    assert len(files_before & set(table.read().inputFiles())) == 2
