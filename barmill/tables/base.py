"""Table interfaces shared by all storage backends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from barmill.operators.keys import add_row_numbers, summarize_key
from barmill.schemas import TableDefinition
from barmill.storage import Scratch


class KeyViolation(ValueError):
    """Raised when a write would introduce a null or duplicate primary key."""


class Mark(NamedTuple):
    """Idempotency key for a write: a ``writer`` ID and a ``step`` that increases from 0.

    A table commits the mark atomically with the rows and skips steps it has already committed,
    so a restarted job can retry a write without creating duplicates.
    """

    writer: str
    step: int


class Table(ABC):
    """A table with atomic writes. Supports only one writer at a time."""

    spark: SparkSession
    definition: TableDefinition

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the committed rows."""

    @abstractmethod
    def snapshot(self, scratch: Scratch, *columns: str) -> DataFrame:
        """Return the given columns as a Parquet scan isolated from later writes."""

    @abstractmethod
    def append(self, df: DataFrame, mark: Mark | None = None) -> None:
        """Append rows, matching columns by name and dropping those not in the table schema."""

    @abstractmethod
    def replace(self, df: DataFrame, mark: Mark | None = None) -> None:
        """Overwrite all rows, preserving the table definition and ID sequence."""

    @abstractmethod
    def amend(self, deleted_keys_df: DataFrame, df: DataFrame) -> None:
        """Atomically delete rows matching the single-column ``deleted_keys_df`` and insert ``df``."""

    @abstractmethod
    def next_id(self) -> int:
        """Return a positive ID greater than any ID the table has ever contained."""

    @abstractmethod
    def last_step(self, writer: str) -> int:
        """Return the last step committed by ``writer``, or -1 if there is none."""

    def has(self, mark: Mark | None) -> bool:
        return mark is not None and self.last_step(mark.writer) >= mark.step

    def with_new_ids(
        self, df: DataFrame, file_counts: Sequence[Row] | None = None
    ) -> DataFrame:
        """Assign IDs from the table's sequence to the rows of a Parquet scan for the next write.

        ``file_counts`` optionally provides the scan's precomputed per-file row counts.
        """
        return add_row_numbers(df, self.next_id(), self.definition.key, file_counts)

    def _conform(self, df: DataFrame, exclude_col: str | None = None) -> DataFrame:
        fields = [
            field for field in self.definition.schema if field.name != exclude_col
        ]
        return df.select(*[col(field.name).cast(field.dataType) for field in fields])

    def _checked_last_id(
        self, new_df: DataFrame, read_retained_rows: Callable[[], DataFrame]
    ) -> int:
        """Validate the primary key and return the ID sequence's high-water mark after the write."""
        key = self.definition.key
        last_id = self.next_id() - 1
        if key not in new_df.columns:
            return last_id
        violation_count, min_id, max_id = summarize_key(new_df, key)
        # IDs above the high-water mark cannot collide, so most appends skip reading existing rows.
        if not violation_count and min_id is not None and min_id <= last_id:
            existing_df = read_retained_rows().filter(col(key).between(min_id, max_id))
            violation_count = new_df.join(existing_df, key, "left_semi").count()
        if violation_count:
            raise KeyViolation(
                f"{violation_count} rows for {self} have a null or repeated {key}"
            )
        return max(last_id, max_id or 0)


class Store(Protocol):
    """Storage backend for named tables: a Parquet warehouse or a relational database."""

    def table(self, name: str, definition: TableDefinition) -> Table:
        """Open a table, creating it if it does not exist. An existing table keeps its definition."""
