"""Create the jobs' target tables and describe their stored columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from barmill.schemas import CURATED, KEYED_RAW, RAW, TableDefinition
from barmill.tables import Store, Table

STANDARD_TABLES = {"raw": RAW, "keyed_raw": KEYED_RAW, "curated": CURATED}


def prepare_tables(
    store: Store, definitions: Mapping[str, TableDefinition] = STANDARD_TABLES
) -> dict[str, Table]:
    """Create any missing tables. Existing tables keep their definition and data."""
    return {
        name: store.table(name, definition) for name, definition in definitions.items()
    }


def describe_tables(tables: Mapping[str, Table]) -> DataFrame:
    """Return one row per stored column with its position, type, row count and non-null count."""

    def describe_table(table_name: str) -> DataFrame:
        df = tables[table_name].read()
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(position).alias("column_no"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                count(field.name).alias("filled_count"),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return reduce(DataFrame.unionByName, map(describe_table, tables))
