"""Tests for ID assignment, block-wise windows and connected components, with keys spanning many blocks."""

from __future__ import annotations

import random
from itertools import accumulate as running

import pytest
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from barmill.functions.clock import floor_div
from barmill.operators import joins
from barmill.operators.components import connected_components
from barmill.operators.keys import (
    assign_ids,
    find_key_violations,
    add_row_numbers,
    summarize_key,
)
from barmill.operators.partitioning import expand_range
from barmill.operators.windows import accumulate, with_group_aggregates
from barmill.schemas import DOUBLE, LONG, columns
from tests.support import (
    assert_rows_equal,
    configured,
    make_df,
    get_query_plan,
    rows,
    values,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_independent_of_file_splits(spark, scratch):
    saved_df = scratch.save(spark.range(0, 5000, 1, 12).toDF("value"))
    numbered_df = add_row_numbers(saved_df, start=100)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert rows(numbered_df) == [(100 + value, value) for value in range(5000)]


def test_add_row_numbers_requires_materialized_input(spark):
    with pytest.raises(ValueError, match="save them first"):
        add_row_numbers(spark.range(3))


def test_assign_ids_distributes_skewed_key_across_tasks(spark, scratch):
    input_df = spark.range(0, 9000, 1, 16).select(
        greatest(col("id"), lit(8000)).alias("value")
    )
    with configured(
        spark, {**NO_COALESCE_CONF, "spark.sql.files.maxRecordsPerFile": "90"}
    ):
        numbered_df = assign_ids(input_df, ["value"], scratch, start=7)
    assert rows(numbered_df) == list(enumerate(values(input_df, "value"), start=7))
    assert len({path.rpartition("/")[2][:10] for path in numbered_df.inputFiles()}) == 8


def test_key_checks_detect_nulls_and_duplicates(spark):
    ids = [None, None, -(2**63), -1, -1, 0, 63, 64, 64, 64, 2**63 - 1]
    input_df = make_df(spark, [(row_id,) for row_id in ids], columns(id=LONG))
    assert rows(find_key_violations(input_df)) == [(None, 2), (-1, 2), (64, 3)]
    assert summarize_key(input_df) == (5, -(2**63), 2**63 - 1)
    assert summarize_key(input_df.dropna().distinct()).offending_rows == 0


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("include_own", [False, True])
@pytest.mark.parametrize(
    "fold, step", [("min", min), ("max", max), ("sum", int.__add__)]
)
def test_cumulative_aggregates_span_blocks(spark, fold, step, include_own, backwards):
    rng, expected = random.Random(4), []
    for key, size in enumerate([1, 3, 60]):
        positions = sorted(rng.sample(range(-50, 50), size), reverse=backwards)
        amounts = [rng.randrange(-99, 99) for _ in positions]
        totals = [None] * (not include_own) + list(running(amounts, step))
        expected += [(key, *row) for row in zip(positions, amounts, totals)]
    input_df = make_df(
        spark, [row[:3] for row in expected], columns(key=LONG, place=LONG, amount=LONG)
    )
    result = accumulate(
        input_df,
        fold,
        "amount",
        "total",
        keys=["key"],
        order="place",
        block=floor_div("place", 7),
        include_own=include_own,
        backwards=backwards,
    )
    assert_rows_equal(result, expected)


def test_group_aggregates_combine_all_salt_buckets(spark):
    input_df = spark.range(100).withColumn("key", least("id", lit(2)))
    aggregates = {"size": ("sum", lit(1)), "last": ("max", "id")}
    result = with_group_aggregates(
        input_df, ["key"], aggregates, salt_by=["id"], salts=5
    )
    assert rows(result) == [
        (0, 0, 1, 0),
        (1, 1, 1, 1),
        *[(n, 2, 98, 99) for n in range(2, 100)],
    ]


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit, is_salted", [(2, False), (1, True)])
def test_lookup_join_is_salted_above_broadcast_threshold(
    spark, monkeypatch, how, limit, is_salted
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    input_df = spark.range(100).withColumn("key", least("id", lit(2)))
    lookup_df = make_df(spark, [(2, 20), (3, 30)], columns(key=LONG, value=LONG))
    result = joins.join_lookup(input_df, lookup_df, ["key"], how, salt_by=["id"])
    assert ("_salt" in get_query_plan(result)) == is_salted
    assert_rows_equal(result, input_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "key, is_salted", [("id", False), ("nullif(least(id, 30000), 7)", True)]
)
def test_large_lookup_join_salts_only_hot_keys(spark, monkeypatch, how, key, is_salted):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    input_df = spark.range(100_000).selectExpr("id", f"int({key}) AS key")
    lookup_df = spark.range(0, 200_000, 100).selectExpr("id AS key", "-id AS value")
    result = joins.join_lookup(
        input_df, lookup_df, ["key"], how, salt_by=["id"], few_match=True
    )
    assert ("_salt" in get_query_plan(result)) == is_salted
    expected = input_df.join(lookup_df, "key", how).toArrow().sort_by("id")
    assert result.toArrow().sort_by("id").to_pydict() == expected.to_pydict()


def test_bloom_filter_keeps_matches_and_drops_most_unmatched_rows(spark):
    lookup_ids = range(0, 60_000, 100)
    lookup_df = spark.range(lookup_ids.start, lookup_ids.stop, lookup_ids.step)
    candidate_ids = values(
        joins._apply_bloom_filter(spark.range(60_000), lookup_df, xxhash64("id"), 100),
        "id",
    )
    assert set(lookup_ids) <= set(candidate_ids)
    assert len(candidate_ids) < 3000


def test_large_lookup_join_treats_signed_zeros_as_equal(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    input_df = make_df(
        spark, [(1, -0.0), (2, 0.0), (3, None), (4, 1.0)], columns(id=LONG, key=DOUBLE)
    )
    lookup_df = make_df(spark, [(0.0,)], columns(key=DOUBLE))
    result = joins.join_lookup(
        input_df, lookup_df, ["key"], salt_by=["id"], few_match=True
    )
    assert values(result, "id") == [1, 2]


def test_expand_range_distributes_long_range_across_tasks(spark):
    input_df = make_df(
        spark, [(1, 1000), (5, 5), (3, 2)], columns(first=LONG, last=LONG)
    )
    result = expand_range(input_df, "first", "last", "number", piece=30)
    assert values(result, "number") == sorted([5, *range(1, 1001)])
    num_partitions = result.select(spark_partition_id()).distinct().count()
    assert num_partitions == min(35, spark.sparkContext.defaultParallelism)


def test_connected_components_of_chain_star_and_cycle_graphs(spark, scratch):
    chain = random.Random(5).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(400, leaf) for leaf in range(300, 400)]]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    result = connected_components(
        make_df(spark, edges, columns(one=LONG, other=LONG)), scratch
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in range(301, 401)
    ]
    assert rows(result) == [*expected, (501, 500), (502, 500)]


def test_anti_join_with_empty_lookup_keeps_all_rows_without_rescanning(spark, scratch):
    input_df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, None)], "name string, id long"
    )
    result = joins.join_lookup(
        input_df, scratch.save(spark.range(0)), ["id"], "left_anti", salt_by=["name"]
    )
    assert rows(result) == [(None, None), (1, "a"), (1, "a")]
    assert result.inputFiles() == []
