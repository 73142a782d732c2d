"""End-to-end CLI tests, from ZIP files on storage to the curated table."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from barmill.cli import main
from barmill.schemas import ARCHIVES
from tests.support import HEADER, make_arrow_table, at, csv_of, rows, values, make_zip


@pytest.fixture
def download(tmp_path):
    """Return a function that overwrites the previous day's archive, like a scheduled download."""
    (tmp_path / "downloads" / "1").mkdir(parents=True)

    def write_archive(day: int, content: bytes):
        target = tmp_path / "downloads" / "1" / "bars.zip"
        target.write_bytes(content)
        os.utime(target, (86_400 * day, 86_400 * day))

    return write_archive


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, *folders, extra_args=()):
        return main(
            [
                name,
                *[f"--{folder}={tmp_path / folder}" for folder in folders],
                *extra_args,
            ]
        )

    return run_command


def test_daily_processes_each_download_once(download, run, warehouse):
    daily_args = ("daily", "downloads", "landing", "warehouse")
    download(1, make_zip({"A.csv": csv_of(1)}))
    assert run(*daily_args) == run(*daily_args) == 0
    download(2, make_zip({"B.csv": csv_of(2)}))
    assert run(*daily_args) == 0
    download(3, b"<html>A made-up error page</html>")
    assert run(*daily_args) == 1
    assert values(warehouse.table("curated").read(), "price_usd") == [1, 1, 2]


def test_single_archive_with_flat_landing_zone(run, tmp_path, warehouse, caplog):
    archive = tmp_path / "bars.zip"
    archive.write_bytes(make_zip({"A.csv": csv_of(1), "old/B.csv": csv_of(2)}))
    assert run("run", "landing", "warehouse", extra_args=[f"--archive={archive}"]) == 0
    assert (tmp_path / "landing" / "A.csv").is_file() and "['old']" in caplog.text
    assert run("load", "landing", "warehouse") == 0
    assert (
        run("daily", "landing", "warehouse", extra_args=[f"--downloads={archive}"]) == 0
    )
    assert values(warehouse.table("curated").read(), "price_usd") == [1, 1, 1]

    for content, error_table in (
        (b"", "rejected_archives"),
        (make_zip({"C.csv": b""}), "faulty_files"),
    ):
        archive.write_bytes(content)
        assert (
            run("run", "landing", "warehouse", extra_args=[f"--archive={archive}"]) == 1
        )
        assert [
            warehouse.table(name).read().count() for name in (error_table, "raw")
        ] == [1, 3]


def test_time_format_and_catalog_name_options(spark, download, run):
    records = ["10.03.2024 02:30,1,1,1,1,1", "2024-03-09,1,1,1,2,1"]
    download(1, make_zip({"A.csv": "\n".join([HEADER, *records])}))
    daily_args = ("daily", "downloads", "landing", "warehouse")
    extra_args = ["--time-format=dd.MM.yyyy HH:mm", "--catalog-name=prices"]
    assert run(*daily_args, extra_args=extra_args) == 0
    assert rows(spark.table("prices.curated").drop("id")) == [(at(0), 2), (at(26.5), 1)]

    download(2, make_zip({"A.csv": f"{HEADER}\n1.3.2024 02:30 or so,1,1,1,1,1"}))
    assert run(*daily_args, extra_args=extra_args) == 1


def test_replace_keeps_existing_rows_when_download_is_invalid(download, run, warehouse):
    daily_args = ("daily", "downloads", "landing", "warehouse")
    download(1, make_zip({"A.csv": csv_of(1)}))
    assert run(*daily_args, extra_args=["--replace"]) == 0
    download(2, b"")
    assert run(*daily_args, extra_args=["--replace"]) == 1
    assert values(warehouse.table("curated").read(), "price_usd") == [1]


def test_stream_resumes_after_restart(run, tmp_path, warehouse):
    (tmp_path / "inbox").mkdir()
    for day in range(2):
        archive = (day, 1, at(24 * day), make_zip({"A.csv": csv_of(day)}))
        pq.write_table(
            make_arrow_table([archive], ARCHIVES), tmp_path / "inbox" / f"{day}.parquet"
        )
        assert run("stream", "inbox", "warehouse", extra_args=["archives"]) == 0
    assert rows(warehouse.table("curated").read().select("id", "price_usd")) == [
        (1, 0),
        (2, 1),
    ]
