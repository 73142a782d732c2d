"""Tests for atomic writes, keys and sequences in Parquet and database tables."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from barmill.schemas import KEYED_RAW, PORTABLE_CURATED, RAW
from barmill.storage import Folder
from barmill.tables import ParquetTable, Warehouse
from tests.support import assert_rows_equal, at, make_df, get_query_plan, rows, values

RAW_BY_WEEK = replace(RAW, split_by="datetime", period="week")


def make_prices_df(spark, *ids):
    return make_df(
        spark, [(n, at(26.5), Decimal("0.1")) for n in ids], PORTABLE_CURATED.schema
    )


def make_bars_df(spark, *timestamps, close=1.0):
    return make_df(
        spark,
        [(timestamp, 1.0, 1.0, 1.0, close, None) for timestamp in timestamps],
        RAW.schema,
    )


@pytest.fixture
def curated(spark, store):
    table = store.table("curated", PORTABLE_CURATED)
    table.append(make_prices_df(spark, 1, 2, 4))
    return table


def test_reader_keeps_snapshot_after_replace(spark, warehouse):
    table = warehouse.table("curated", PORTABLE_CURATED)
    table.append(make_prices_df(spark, 1))
    snapshot_df = table.read()
    table.replace(make_prices_df(spark, 2))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([1], [2])
    assert len(table.unused_folders()) == 1


def test_amend_rewrites_only_files_with_deleted_rows(spark, warehouse):
    table = warehouse.table("curated", PORTABLE_CURATED)
    table.append(make_prices_df(spark, *range(30)).repartition(3))
    files_before = set(table.read().inputFiles())
    table.amend(make_prices_df(spark, 7).select("id"), make_prices_df(spark, 30))
    assert values(table.read(), "id") == [n for n in range(31) if n != 7]
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert table.unused_folders() == []


def test_failed_audit_aborts_write(spark, tmp_path):
    def validate_timestamps(staged_df):
        if not staged_df.filter("datetime IS NULL").isEmpty():
            raise ValueError("undated rows")

    table = ParquetTable(spark, tmp_path, RAW, audit=validate_timestamps)
    table.append(make_bars_df(spark, at(0)))
    with pytest.raises(ValueError, match="undated rows"):
        table.replace(make_bars_df(spark, at(1), None))
    assert values(table.read(), "datetime") == [at(0)]
    assert table.unused_folders() == []


def test_write_fails_after_concurrent_commit(spark, tmp_path):
    concurrent_writer = ParquetTable(spark, tmp_path, RAW)
    slow_writer = ParquetTable(
        spark,
        tmp_path,
        audit=lambda _: concurrent_writer.append(make_bars_df(spark, at(0))),
    )
    with pytest.raises(RuntimeError, match="another writer"):
        slow_writer.append(make_bars_df(spark, at(1)))
    assert values(slow_writer.read(), "datetime") == [at(0)]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("raw", RAW_BY_WEEK)
    table.append(make_bars_df(spark, at(0), at(24), at(48), None))
    unaffected_periods = {"2024-03-11", "undated"}
    unaffected_files = set(table.read_periods(unaffected_periods).inputFiles())

    table.upsert(make_bars_df(spark, at(24), at(26.5), close=2.0), ["datetime"])

    assert values(table.read().filter("close = 1"), "datetime") == [None, at(0), at(48)]
    assert values(table.read().filter("close = 2"), "datetime") == [at(24), at(26.5)]
    assert len(unaffected_files) == 2 and unaffected_files < set(
        table.read().inputFiles()
    )


def test_compact_rewrites_only_fragmented_partitions(spark, warehouse):
    table = warehouse.table("raw", RAW_BY_WEEK)
    for timestamp in (at(0), at(1), at(2), at(48), at(49)):
        table.append(make_bars_df(spark, timestamp))
    snapshot_df = table.read()
    table.compact(max_folders=2)
    assert_rows_equal(table.read(), snapshot_df)
    assert len(table.read().inputFiles()) == 3


@pytest.mark.parametrize("definition", [RAW, RAW_BY_WEEK])
def test_named_warehouse_commits_are_visible_to_spark_sql(spark, tmp_path, definition):
    table = Warehouse(spark, tmp_path, "market").table("raw", definition)
    assert spark.table("market.raw").isEmpty()
    table.append(make_bars_df(spark, at(0), at(48)))
    table.append(make_bars_df(spark, None))
    assert_rows_equal(
        spark.table("market.raw"), make_bars_df(spark, None, at(0), at(48))
    )
    table.replace(make_bars_df(spark))
    assert spark.table("market.raw").isEmpty()


def test_day_filter_prunes_partitions(spark, tmp_path):
    raw_by_day = replace(RAW, split_by="datetime", period_column="bar_day")
    table = Warehouse(spark, tmp_path, "days").table("raw", raw_by_day)
    assert spark.table("days.raw").dtypes == table.read().dtypes
    table.append(make_bars_df(spark, at(0), at(24), None))
    table.append(make_bars_df(spark, at(25), at(48)))
    for stored_df in (table.read(), spark.table("days.raw")):
        assert values(stored_df.filter("bar_day IS NULL"), "datetime") == [None]
        day_df = stored_df.filter("bar_day = DATE '2024-03-10'").select("datetime")
        assert sorted(day_df.collect()) == [(at(24),), (at(25),)]
        assert re.search(r"PartitionFilters: \[.*2024-03-10", get_query_plan(day_df))
        scan = day_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() == 2


def test_only_first_concurrent_commit_succeeds(spark, tmp_path, monkeypatch):
    def commit_concurrently(staged_df):
        ParquetTable(spark, tmp_path).append(make_bars_df(spark, at(1)))
        # Simulate a race where this commit lands just after the other writer's conflict check.
        monkeypatch.setattr(Folder, "has_file", lambda folder, name: False)

    with pytest.raises(RuntimeError, match="another writer"):
        ParquetTable(spark, tmp_path, RAW, audit=commit_concurrently).append(
            make_bars_df(spark, at(2))
        )
    monkeypatch.undo()
    assert values(ParquetTable(spark, tmp_path).read(), "datetime") == [at(1)]
