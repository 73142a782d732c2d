"""Tests comparing the daily job with a reference that runs its steps once per archive."""

from __future__ import annotations

import random
from decimal import Decimal
from functools import partial
from itertools import count

import pytest

from barmill.plans import runs
from barmill.plans.daily import DailyJob
from barmill.queries import archives as queries
from barmill.schemas import ARCHIVES, BAR_COLUMNS, KEYED_RAW, RAW
from barmill.tables import ParquetTable
from tests import plain
from tests.awkward_data import VALID_FILES
from tests.support import (
    assert_new_unique_ids,
    assert_rows_equal,
    at,
    csv_of,
    make_df,
    rows,
    read_input_rows,
    values,
    make_zip,
)


class SimulatedCrash(BaseException):
    """Aborts the job as if its process had been killed."""


@pytest.fixture
def new_job(spark, tmp_path):
    return partial(DailyJob, spark, tmp_path / "landing", tmp_path / "warehouse")


def downloads(*daily_files):
    """Build one archive row per day for feed 1."""
    return [
        (day, 1, at(24 * day), make_zip(files)) for day, files in enumerate(daily_files)
    ]


def make_random_downloads(seed: int, size: int):
    rng = random.Random(seed)

    def make_archive():
        names = rng.sample(["a.csv", "b.csv", "c.csv", "d.txt"], rng.randrange(4))
        closes = [
            "made-up bad text" if rng.random() < 0.1 else rng.random() for _ in names
        ]
        return (
            None
            if rng.random() < 0.1
            else make_zip(dict(zip(names, map(csv_of, closes))))
        )

    return [
        (n, rng.choice([1, 1, 2, 3]), at(n // 3), make_archive()) for n in range(size)
    ]


def assert_state(job: DailyJob, archives):
    expected = plain.DailyRuns(archives)
    assert_rows_equal(job.log.read().drop("fetched_at", "problem"), expected.log)
    assert_rows_equal(job.raw.read().select(*BAR_COLUMNS), expected.raw)
    assert_rows_equal(job.curated.read().drop("id"), expected.curated)
    assert_new_unique_ids(job.curated.read())


def test_curated_table(spark, data_dir):
    result = queries.daily_run(spark, data_dir)
    assert_rows_equal(
        result.drop("id"),
        plain.DailyRuns(read_input_rows(data_dir, "snapshot_archives")).curated,
    )
    assert_new_unique_ids(result)


def test_run_log(spark, data_dir):
    expected = plain.DailyRuns(read_input_rows(data_dir, "snapshot_archives")).log
    assert_rows_equal(queries.daily_run_status(spark, data_dir), expected)


def test_processes_archives_incrementally(spark, new_job):
    archives = make_random_downloads(seed=1, size=45)
    archives[25] = (25, 4, at(8), make_zip({"a.csv": csv_of("inf")}))
    for num_archives in (10, 30, 45):
        new_job().run(make_df(spark, archives[:num_archives], ARCHIVES))
        assert_state(new_job(), archives[:num_archives])


def test_later_run_overwrites_landed_files_with_edge_case_names(spark, new_job):
    archives = downloads(VALID_FILES, VALID_FILES, {}, VALID_FILES)
    for num_archives in (1, 2, 4):
        new_job().run(make_df(spark, archives[:num_archives], ARCHIVES))
    assert_state(new_job(), archives)


def test_feed_with_runs_spanning_multiple_blocks(spark, new_job, monkeypatch):
    monkeypatch.setattr(runs, "RUNS_PER_BLOCK", 4)
    archives = make_random_downloads(seed=2, size=80)
    new_job().run(make_df(spark, archives, ARCHIVES))
    assert_state(new_job(), archives)


def test_crash_before_each_commit_causes_no_data_loss_or_duplicates(
    spark, new_job, monkeypatch
):
    archives = downloads(
        {"a.csv": csv_of(1), "b.csv": csv_of(2)},
        {"a.csv": csv_of(3)},
        {"b.csv": csv_of(4), "c.csv": csv_of(5)},
        {"c.csv": csv_of("inf")},
    )
    new_job().run(make_df(spark, archives[:1], ARCHIVES))
    original_commit = ParquetTable._commit
    attempts = count()
    crash_count = 0

    def crash_on_alternate_commits(*args):
        if next(attempts) % 2 == 0:
            raise SimulatedCrash
        original_commit(*args)

    monkeypatch.setattr(ParquetTable, "_commit", crash_on_alternate_commits)
    while True:
        try:
            new_job().run(make_df(spark, archives, ARCHIVES))
            break
        except SimulatedCrash:
            crash_count += 1
            assert new_job().raw.read().count() in (2, 7, 10)
            assert new_job().curated.read().count() in (2, 7)
    assert crash_count >= 7
    assert_state(new_job(), archives)


def test_rerun_without_new_archives_writes_nothing(spark, new_job, tmp_path):
    archives = make_df(spark, downloads({"a.csv": csv_of(1)}), ARCHIVES)
    new_job().run(archives)
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    new_job().run(archives)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_records_row_lineage_and_failure_reasons(spark, new_job):
    archives = downloads({"ABC.csv": csv_of(1)}, {"b.csv": b""}, {"../x.csv": b""})
    log = new_job().run(make_df(spark, archives, ARCHIVES))
    assert rows(new_job().raw.read().drop(*BAR_COLUMNS)) == [(1, "ABC", at(0))]
    errors = dict(rows(log.select("archive_id", "problem")))
    assert (errors[0], errors[1]) == (None, "b.csv: malformed")
    assert "../x.csv" in errors[2]


def test_keyed_raw_table_rejects_out_of_range_measures_on_load(
    spark, new_job, warehouse
):
    job = new_job(raw=warehouse.table("keyed", KEYED_RAW))
    archives = downloads(
        {"a.csv": csv_of(0.1, "")}, {"a.csv": csv_of("inf")}, {"a.csv": csv_of(2)}
    )
    log = job.run(make_df(spark, archives, ARCHIVES))
    assert rows(log.select("archive_id", "status")) == [
        (0, "ok"),
        (1, "load_failed"),
        (2, "ok"),
    ]
    assert values(job.raw.read(), "id") == [1, 2, 3]
    assert values(job.curated.read(), "price_usd") == [None, Decimal("0.1"), Decimal(2)]


def test_replace_keeps_latest_valid_snapshot_per_feed(spark, data_dir):
    latest_by_feed = {
        feed_id: bars
        for _, feed_id, files in plain.unzip_in_run_order(
            read_input_rows(data_dir, "snapshot_archives")
        )
        if (bars := plain.parse_folder_bars(files)) is not None
    }
    expected = plain.curated_rows(
        [bar for bars in latest_by_feed.values() for _, bar in bars]
    )
    assert_rows_equal(queries.daily_run_replace(spark, data_dir).drop("id"), expected)


def test_replace_is_idempotent_and_ignores_stale_snapshots(spark, new_job):
    archives = downloads({"a.csv": csv_of(1)}, {"b.csv": csv_of(2, 2)}, {"b.csv": b""})
    other_feed = (9, 2, at(0), make_zip({"a.csv": csv_of(3)}))
    for batch in ([*archives, other_feed], archives, archives[:1]):
        assert new_job().replace(make_df(spark, batch, ARCHIVES))
        assert values(new_job().curated.read(), "price_usd") == [2, 2, 3]


def test_replace_cleans_up_landing_and_preserves_other_feeds_files(
    spark, new_job, tmp_path
):
    new_job().replace(
        make_df(spark, [(9, 2, at(0), make_zip({"a.csv": csv_of(3)}))], ARCHIVES)
    )
    file_path_col = "_metadata.file_path"
    files_before = values(new_job().raw.read(), file_path_col)
    for close in (1, 2):
        new_job().replace(make_df(spark, downloads({"a.csv": csv_of(close)}), ARCHIVES))
    assert (
        values(new_job().raw.read().filter("feed_id = 2"), file_path_col)
        == files_before
    )
    assert values(new_job().raw.read(), "close") == [2, 3]
    assert list((tmp_path / "landing").iterdir()) == []


def test_replace_requires_feed_id_column(spark, new_job, warehouse):
    with pytest.raises(ValueError, match="which feed"):
        new_job(raw=warehouse.table("plain", RAW)).replace(make_df(spark, [], ARCHIVES))
