"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest

from barmill.operators.bars import to_close_prices
from barmill.operators.keys import add_row_numbers
from barmill.operators.partitioning import (
    repartition_by_size,
    estimate_input_bytes,
    spread,
)
from barmill.queries import cells, market, raw, series
from barmill.queries.dataset import raw_bars, read_table
from barmill.sources.csv_files import is_bar, parse_bars
from barmill.sources.landing import Landing
from tests.support import (
    assert_rows_equal,
    at,
    configured,
    get_query_plan,
    run_sql,
    write_dataset,
)


def test_refresh_reads_two_columns_without_shuffle(spark, sample_dir):
    plan = get_query_plan(
        to_close_prices(add_row_numbers(raw_bars(spark, sample_dir)), "id")
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert [field for field in read_schema.split(",") if not field.startswith("_")] == [
        "datetime:timestamp_ntz",
        "close:double",
    ]
    assert not re.search(r"\bExchange", plan)


@pytest.mark.parametrize(
    "query",
    [
        cells.to_bar_time,
        cells.to_price,
        raw.assign_ids,
        raw.load_audit,
        series.missing_hours,
        series.fill_hourly_closes,
        series.moving_average,
        series.exponential_averages,
        series.backtest_crossover,
        series.max_drawdown,
        market.market_beta,
    ],
)
def test_plan_has_no_python_udf_single_partition_or_cross_join(
    spark, sample_dir, query
):
    forbidden_pattern = (
        "EvalPython|InPandas|InArrow|SinglePartition|CartesianProduct|NestedLoop"
    )
    assert not re.search(forbidden_pattern, get_query_plan(query(spark, sample_dir)))


@pytest.mark.parametrize(
    "query",
    [
        series.missing_hours,
        series.price_spikes,
        series.max_drawdown,
        series.exponential_averages,
        market.market_beta,
        market.return_correlations,
    ],
)
def test_self_joins_scan_raw_table_once(spark, sample_dir, query):
    result = query(spark, sample_dir)
    result.collect()
    final_plan = get_query_plan(result, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize("query", [series.hourly_returns, series.moving_average])
def test_deduplication_and_windows_share_one_shuffle(spark, sample_dir, query):
    assert get_query_plan(query(spark, sample_dir), "simple").count("Exchange") == 1


@pytest.mark.parametrize(
    "query, sql",
    [
        (series.hourly_returns, series.HOURLY_RETURNS_SQL),
        (series.moving_average, series.MOVING_AVERAGES_SQL),
    ],
    ids=["returns", "averages"],
)
def test_window_parallelism_scales_with_input_size(spark, tmp_path, query, sql):
    bars = [(n % 50, "A", at(0), at(n // 50), *[1.0 + n] * 5) for n in range(1500)]
    data_dir = write_dataset(tmp_path, raw_bars=bars)
    cores = spark.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(raw_bars(spark, data_dir))
    partition_counts = []
    for partition_bytes in (8 * input_bytes // cores, 2 * input_bytes // cores):
        with configured(
            spark, {"spark.sql.files.maxPartitionBytes": str(partition_bytes)}
        ):
            result = query(spark, data_dir)
            partition_counts.append(result.rdd.getNumPartitions())
            assert_rows_equal(result, run_sql(data_dir, sql), tolerance=1e-9)
    assert partition_counts == pytest.approx([2 * cores, 8 * cores], abs=1)


def test_partition_count_scales_with_size_and_spread_never_reduces_it(spark, tmp_path):
    def count_partitions(df) -> int:
        return df.rdd.getNumPartitions()

    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        for scale_factor in (0, 2 * cores, 8 * cores):
            path = str(tmp_path / str(scale_factor))
            ids_df = spark.range(0, 1000 * scale_factor + 9, numPartitions=1)
            ids_df.selectExpr("xxhash64(id)").write.parquet(path)
            input_df = spark.read.parquet(path)
            assert count_partitions(spread(input_df)) == max(
                cores, count_partitions(input_df)
            )
            partition_counts.append(count_partitions(repartition_by_size(input_df)))
    assert partition_counts == pytest.approx(
        [cores, 2 * cores, 8 * cores], rel=0.1, abs=1
    )


def test_landing_zone_read_parallelism_scales_with_listed_file_sizes(spark, tmp_path):
    listing_df = spark.range(1000).selectExpr(
        "id feed_id", "'a.csv' path", "20000000L size_bytes"
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100000000"}):
        assert "RoundRobinPartitioning(200)" in get_query_plan(
            Landing(spark, tmp_path).read(listing_df)
        )


def test_close_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_query_plan(series.hourly_returns(spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(close,0.0\)", plan)
    assert "volume" not in plan


def test_rank_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(market.top_movers(spark, sample_dir)),
    )


def test_filtering_parsed_records_does_not_reparse(spark, sample_dir):
    parsed_df = parse_bars(read_table(spark, sample_dir, "landing_files"))
    assert get_query_plan(parsed_df.where(is_bar())).count("regexp_") == get_query_plan(
        parsed_df
    ).count("regexp_")


def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        parsed_df = parse_bars(
            read_table(spark, sample_dir, "landing_files"), exact=True
        )
        for result in (parsed_df, cells.to_price(spark, sample_dir)):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(result, "codegen")
            )
            assert max(map(int, method_sizes)) < 8000
