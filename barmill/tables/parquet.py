"""Parquet tables with atomic writes backed by a commit log.

Spark's overwrite mode deletes the target first, and its append mode can fail partway through a
commit. Here every write goes to a new directory under ``data/`` and becomes visible once a small
manifest under ``commits/`` references it. Failed writes are never referenced, and superseded
directories are retained for in-flight readers.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from barmill.functions.clock import day_of
from barmill.schemas import TEXT, TableDefinition, columns
from barmill.storage import Folder, Location, OwnFolder, Scratch, parquet_writer
from barmill.tables.base import Mark, Table

_WRITE = "write"


@dataclass
class _Commit:
    number: int = 0
    paths: list[str] = field(default_factory=list)
    last_id: int = 0
    steps: dict[str, int] = field(default_factory=dict)


class ParquetTable(Table):
    """A Parquet table at ``location``, created from ``definition`` if it does not exist.

    ``view`` names a Spark catalog view that is kept in sync with the latest commit. ``audit`` is
    called with the rows of each write after they are staged but before they are committed, and may
    raise to abort the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        definition: TableDefinition | None = None,
        view: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ):
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self._view, self._audit = view, audit
        self._data, self._commits = self.folder / "data", self.folder / "commits"
        self._written: list[OwnFolder] = []
        if definition and not self.folder.has_file("definition.json"):
            metadata = {**vars(definition), "schema": definition.schema.jsonValue()}
            self.folder.write("definition.json", json.dumps(metadata).encode())
        stored = json.loads(self.folder.read("definition.json"))
        self.definition = TableDefinition(
            StructType.fromJson(stored.pop("schema")), **stored
        )
        # List the commit log only once; later commits are found by probing the next version number.
        names = [file.base_name.removesuffix(".json") for file in self._commits.files()]
        self._known = _Commit(max(map(int, filter(str.isdigit, names)), default=1) - 1)
        self._update_view()

    def __str__(self) -> str:
        return self.folder.uri

    def read(self) -> DataFrame:
        paths = self._head().paths
        return (
            self._dated(paths) if self.definition.period_column else self._scan(paths)
        )

    def snapshot(self, scratch: Scratch, *columns: str) -> DataFrame:
        return self.read().select(*columns)

    def append(self, df: DataFrame, mark: Mark | None = None) -> None:
        head = self._head()
        self._publish(head, head.paths, df, mark)

    def replace(self, df: DataFrame, mark: Mark | None = None) -> None:
        self._publish(self._head(), [], df, mark)

    def amend(self, deleted_keys: DataFrame, df: DataFrame) -> None:
        """Delete rows by key and append ``df``, rewriting only files that contain a deleted row."""
        head, (key,) = self._head(), deleted_keys.columns
        existing_df = self._scan(head.paths)
        files = set(map(_get_relative_path, existing_df.inputFiles()))
        affected_files = set()
        if files:
            deleted_df = existing_df.select(key, "_metadata.file_path").join(
                deleted_keys, key, "left_semi"
            )
            affected_files = {
                _get_relative_path(uri)
                for (uri,) in deleted_df.select("file_path").distinct().collect()
            }
        retained_df = self._scan(sorted(affected_files)).join(
            deleted_keys, key, "left_anti"
        )
        self._publish(
            head,
            sorted(files - affected_files),
            retained_df.unionByName(self._conform(df)),
            None,
        )

    def next_id(self) -> int:
        return self._head().last_id + 1

    def last_step(self, writer: str) -> int:
        return self._head().steps.get(writer, -1)

    def record(self, mark: Mark) -> None:
        """Commit a writer's progress marker without writing any rows."""
        head = self._head()
        self._commit(head, head.paths, head.last_id, mark)

    def periods_in(self, df: DataFrame) -> set[str]:
        """Collect the partition values in ``df``; the date range and bucket count bound the size."""
        return {
            partition for (partition,) in df.select(self._period()).distinct().collect()
        }

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return self._head().number

    def read_since(self, version: int) -> DataFrame:
        """Read the committed rows that were written after ``version``."""
        previous_paths = set(self._paths_at(version))
        return self._scan(
            [path for path in self._head().paths if path not in previous_paths]
        )

    def read_periods(
        self, partitions: Collection[str], version: int | None = None
    ) -> DataFrame:
        """Read ``partitions`` at ``version`` (default: latest) without listing other directories."""
        paths = self._head().paths if version is None else self._paths_at(version)
        return self._scan(
            [path for path in paths if _get_partition_value(path) in partitions]
        )

    def replace_periods(
        self, partitions: Collection[str], df: DataFrame, mark: Mark | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving the files of other partitions untouched."""
        head = self._head()
        retained_paths = [
            path for path in head.paths if _get_partition_value(path) not in partitions
        ]
        self._publish(head, retained_paths, df, mark)

    def upsert(
        self, staged_df: DataFrame, keys: Sequence[str], mark: Mark | None = None
    ) -> None:
        """Upsert already materialized rows on ``keys``, rewriting only their partitions."""
        if partitions := self.periods_in(staged_df):
            unmatched_df = self.read_periods(partitions).join(
                staged_df, list(keys), "left_anti"
            )
            self.replace_periods(
                partitions, unmatched_df.unionByName(self._conform(staged_df)), mark
            )

    def compact(
        self,
        max_folders: int = 16,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact partitions that span more than ``max_folders`` directories, applying ``merge``."""
        counts = Counter(map(_get_partition_value, self._head().paths))
        if fragmented := {
            partition for partition in counts if counts[partition] > max_folders
        }:
            self.replace_periods(fragmented, merge(self.read_periods(fragmented)))

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and failed writes, for a retention policy to delete."""
        referenced = {path.partition("/")[0] for path in self._head().paths}
        return sorted(
            (self._data / name).uri
            for name in set(self._data.subfolders()) - referenced
        )

    def clear(self) -> None:
        """Truncate a work table and delete this instance's writes. Unsafe with other readers."""
        head = self._head()
        self._commit(head, [], head.last_id, None)
        while self._written:
            self._written.pop().remove()

    def _publish(
        self, head: _Commit, retained_paths: list[str], df: DataFrame, mark: Mark | None
    ) -> None:
        if self.has(mark):
            return
        # Partition discovery only works across writes if their directories are also named key=value.
        prefix = f"{_WRITE}=" if self.definition.period_column else ""
        target = self._data.new_subfolder(prefix)
        last_id = head.last_id
        try:
            new_paths = self._write(self._conform(df), target)
            if self.definition.key:
                last_id = self._checked_last_id(
                    self._scan(new_paths), lambda: self._scan(retained_paths)
                )
            if self._audit:
                self._audit(self._scan(new_paths))
        except Exception:
            target.remove()
            raise
        self._written.append(target)
        self._commit(head, retained_paths + new_paths, last_id, mark)

    def _write(self, df: DataFrame, target: Folder) -> list[str]:
        if not (self.definition.split_by or self.definition.bucket_by):
            parquet_writer(df).parquet(target.uri)
            return [target.name]
        # Rebalancing avoids small files while still splitting partitions too large for one task.
        partition_col = self.definition.period if self.definition.split_by else "bucket"
        rebalanced_df = df.withColumn(partition_col, self._period()).hint(
            "rebalance", partition_col
        )
        parquet_writer(rebalanced_df).partitionBy(partition_col).parquet(target.uri)
        return [
            f"{target.name}/{partition_dir}" for partition_dir in target.subfolders()
        ]

    def _period(self) -> Column:
        """Build the partition value from period start date and bucket; empty if unpartitioned."""
        definition, parts = self.definition, []
        if definition.split_by:
            day = day_of(definition.split_by)
            period_start = (
                day if definition.period == "day" else trunc(day, definition.period)
            )
            parts.append(coalesce(period_start.cast("string"), lit("undated")))
        if definition.bucket_by:
            parts.append(pmod(xxhash64(definition.bucket_by), definition.buckets))
        return concat_ws(".", *parts)

    def _dated(self, paths: list[str]) -> DataFrame:
        """Read ``paths``, adding the period start date parsed from the partition directory names."""
        if not paths:
            return self.spark.sql(self._no_rows(dated=True))
        schema = StructType(
            [*self.definition.schema, *columns(**{self.definition.period: TEXT})]
        )
        reader = self.spark.read.schema(schema.add(_WRITE, TEXT)).option(
            "basePath", self._data.uri
        )
        df = reader.parquet(*[(self._data / path).uri for path in paths])
        return df.selectExpr(*self._visible_columns())

    def _visible_columns(self) -> list[str]:
        select_exprs = list(map(_quote_identifier, self.definition.schema.names))
        if name := self.definition.period_column:
            select_exprs.append(
                f"try_cast({self.definition.period} AS date) AS {_quote_identifier(name)}"
            )
        return select_exprs

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.sql(self._no_rows())
        uris = [(self._data / path).uri for path in paths]
        return self.spark.read.schema(self.definition.schema).parquet(*uris)

    def _no_rows(self, dated: bool = False) -> str:
        dtypes = {
            column.name: column.dataType.simpleString()
            for column in self.definition.schema
        }
        if dated and self.definition.period_column:
            dtypes[self.definition.period_column] = "date"
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {_quote_identifier(name)}"
            for name, dtype in dtypes.items()
        ]
        return f"SELECT {', '.join(null_exprs)} WHERE FALSE"

    def _head(self) -> _Commit:
        while self._commits.has_file(name := f"{self._known.number + 1}.json"):
            self._known = _Commit(**json.loads(self._commits.read(name)))
        return self._known

    def _paths_at(self, version: int) -> list[str]:
        return (
            json.loads(self._commits.read(f"{version}.json"))["paths"]
            if version
            else []
        )

    def _commit(
        self, head: _Commit, paths: list[str], last_id: int, mark: Mark | None
    ) -> None:
        steps = {**head.steps, mark.writer: mark.step} if mark else head.steps
        commit = _Commit(head.number + 1, paths, last_id, steps)
        try:
            self._commits.write_new(
                f"{commit.number}.json", json.dumps(asdict(commit)).encode()
            )
        except FileExistsError as exc:
            raise RuntimeError(
                f"another writer changed {self} during this write"
            ) from exc
        self._update_view()

    def _update_view(self) -> None:
        if not self._view:
            return
        query = self._no_rows(dated=True)
        if paths := self._head().paths:
            pattern = paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}"
            source = f"parquet.{_quote_identifier((self._data / pattern).uri)}"
            if self.definition.period_column:
                source += f" WITH (basePath = {self._data.uri!r})"
            query = f"SELECT {', '.join(self._visible_columns())} FROM {source}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {query}")


class Warehouse:
    """A database of Parquet tables: a root directory, created if missing, with one per table below.

    If ``name`` is given, it is also registered in the Spark catalog, with a SQL view for each table.
    """

    def __init__(
        self, spark: SparkSession, location: Location, name: str | None = None
    ):
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self.name = name
        self.folder.create()
        if name:
            catalog_uri = (self.folder / "_catalog").uri
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {catalog_uri!r}"
            )

    def table(
        self, name: str, definition: TableDefinition | None = None
    ) -> ParquetTable:
        """Open a table, creating it if missing. An existing table keeps its stored definition."""
        view = self.name and f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"
        return ParquetTable(self.spark, self.folder / name, definition, view)


def _get_relative_path(uri: str) -> str:
    return uri.rpartition("/data/")[2]


def _get_partition_value(path: str) -> str:
    partition_path = path.partition("/")[2]
    return partition_path.partition("=")[2].partition("/")[0]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
