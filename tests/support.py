"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import warnings
import zipfile
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barmill.queries.dataset import INPUT_TABLES

HEADER = "datetime,open,high,low,close,volume"
# The day before New York's DST transition, when clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 9)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def csv_of(*closes) -> bytes:
    """Build a CSV file of hourly bars, one per close price."""
    records = [f"{at(hour)},1,2,0.5,{close},10" for hour, close in enumerate(closes)]
    return "\n".join([HEADER, *records, ""]).encode()


def make_zip(members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive from a dict, or from (name, content) pairs to allow duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_arrow_table(records, schema) -> pa.Table:
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, records, schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_dataset(data_dir, **tables) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[tuple]:
    return rows(
        pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=INPUT_TABLES[table_name].names
        )
    )


def run_sql(data_dir: str, sql: str, *extra_tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in (*INPUT_TABLES, *extra_tables):
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def rows(result) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable as tuples, using a null- and NaN-safe sort."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df.select(column))]


def assert_rows_equal(actual, expected, tolerance: float = 0.0) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} is not {expected_row}"


def assert_new_unique_ids(df: DataFrame, previous_max_id: int = 0) -> None:
    ids = values(df, "id")
    assert len(set(ids)) == len(ids)
    assert all(row_id > previous_max_id for row_id in ids)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sort_key(value) -> tuple:
    return (0,) if value is None else (2,) if value != value else (1, value)


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-5
        )
    return a == b
