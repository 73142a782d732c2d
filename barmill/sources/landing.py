"""List, read and write landing zone files on shared storage from the executors."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, filterfalse, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, left, length, when
from pyspark.sql.types import StructType

from barmill.functions.numbers import as_column
from barmill.operators.partitioning import repartition_by_size, spread
from barmill.schemas import LONG, TEXT, TIME, columns
from barmill.sources.chunks import (
    CHUNK_BYTES,
    CHUNK_COLUMNS,
    is_last_chunk,
    read_chunks,
)
from barmill.sources.tasks import flat_map_rows
from barmill.storage import Folder, Location

# Feed ID assigned to all files in a flat layout.
DEFAULT_FEED_ID = 0

_SUFFIX, _NAME_SUFFIX = ".csv", ".name"
_FEED_NAME = re.compile(r"0|-?[1-9][0-9]*")
_HASHED_NAME = re.compile(r"~[0-9a-f]{64}")
# Name and path length limits of common file systems and object stores.
_LONG_NAME_BYTES, _LONG_PATH_BYTES = 255, 1024

logger = logging.getLogger("barmill")


def is_bar_file(path: Column | str = "path") -> Column:
    """Check whether a file is eligible for loading, i.e. is a top-level ``.csv`` file."""
    path = as_column(path)
    return path.endswith(_SUFFIX) & ~path.contains("/")


def is_bar_file_name(path: str) -> bool:
    """Apply the :func:`is_bar_file` check to a Python string."""
    return path.endswith(_SUFFIX) and "/" not in path


def extract_symbol(path: Column | str = "path") -> Column:
    """Extract the symbol from a bar file name by removing the extension."""
    return left(path, length(path) - len(_SUFFIX))


def discover_csv(files_df: DataFrame) -> DataFrame:
    """Filter a file listing to the CSV files eligible for loading."""
    return files_df.filter(is_bar_file())


@dataclass(frozen=True)
class FeedFolders:
    """Serializable accessor for each feed's files, for use on executors.

    Storage may reject a name that is too long or is needed for both a file and a folder. Such files
    are stored as ``~<SHA-256 of the name>``, with the original name in a ``.name`` sidecar file.
    """

    root: Folder
    flat: bool

    def of(self, feed_id: int) -> Folder:
        return self.root if self.flat else self.root / str(feed_id)

    def files(self, feed_id: int) -> Iterator[dict]:
        folder = self.of(feed_id)
        files = {file.base_name: file for file in folder.files()}
        for name in [name for name in files if _HASHED_NAME.fullmatch(name)]:
            if files.pop(name + _NAME_SUFFIX, None):
                files[folder.read(name + _NAME_SUFFIX).decode()] = files.pop(name)
        for name, file in files.items():
            yield {"path": name, "size_bytes": file.size, "modified_at": file.mtime}

    def open(self, feed_id: int, path: str):
        folder = self.of(feed_id)
        try:
            return folder.open(
                path if _is_canonical_path(path) else _make_hashed_name(path)
            )
        except OSError:
            if not folder.has_file(_make_hashed_name(path)):
                raise
        return folder.open(_make_hashed_name(path))

    def write(self, feed_id: int, path: str, chunks: Iterable[bytes]) -> None:
        folder = self.of(feed_id)
        with folder.draft(chunks) as temp_name:
            try:
                if _is_canonical_path(path):
                    return folder.publish(temp_name, path)
            except OSError:
                if not _is_invalid_path(folder, path):
                    raise
            folder.write(_make_hashed_name(path) + _NAME_SUFFIX, path.encode())
            folder.publish(temp_name, _make_hashed_name(path))


class Landing:
    """Landing zone at ``location``, with either one subfolder per feed ID or a flat layout.

    If ``flat`` is not given, a flat layout is inferred when the root contains CSV or ZIP files
    but no feed folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        flat: bool | None = None,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        self.spark, self._chunk_bytes = spark, chunk_bytes
        self.root = Folder.at(spark, location).for_executors()
        if flat is None:
            has_feeds = any(map(_FEED_NAME.fullmatch, self.root.subfolders()))
            flat = not has_feeds and bool(self._loose_files())
        self.folders = FeedFolders(self.root, flat)

    def feeds(self) -> DataFrame:
        """Return the ``feed_id`` of each feed folder and log any :meth:`skipped` entries."""
        if skipped := self.skipped():
            logger.warning(
                "skipped %d entries of %s: %s", len(skipped), self.root, skipped[:20]
            )
        names = filter(_FEED_NAME.fullmatch, self.root.subfolders())
        feed_ids = pa.array(
            [DEFAULT_FEED_ID] if self.folders.flat else map(int, names), pa.int64()
        )
        return self.spark.createDataFrame(pa.table({"feed_id": feed_ids}))

    def skipped(self) -> list[str]:
        """Return the subfolders and root-level CSV and ZIP files that do not belong to a feed."""
        names = self.root.subfolders()
        if self.folders.flat:
            return sorted(names)
        return sorted(filterfalse(_FEED_NAME.fullmatch, names)) + self._loose_files()

    def list(self, feeds_df: DataFrame | None = None) -> DataFrame:
        """List the path, size and mtime of top-level files in the given feeds (default: all)."""
        folders = self.folders
        feeds_df = self.feeds() if feeds_df is None else feeds_df

        def list_folder(feed: dict) -> Iterator[dict]:
            return (feed | file for file in folders.files(feed["feed_id"]))

        file_schema = columns(path=TEXT, size_bytes=LONG, modified_at=TIME)
        return flat_map_rows(
            repartition_by_size(feeds_df),
            list_folder,
            StructType([*feeds_df.schema, *file_schema]),
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Read a materialized listing's files in parallel as :mod:`~barmill.sources.chunks`."""
        folders = self.folders
        chunk_bytes = self._chunk_bytes

        def read_file(file: dict) -> Iterator[dict]:
            with folders.open(file["feed_id"], file["path"]) as stream:
                for chunk in read_chunks(
                    stream, is_bar_file_name(file["path"]), chunk_bytes
                ):
                    yield file | chunk

        total_bytes = listing_df.agg(F.sum("size_bytes")).first()[0] or 0
        schema = StructType([*listing_df.schema, *CHUNK_COLUMNS])
        return flat_map_rows(
            repartition_by_size(listing_df, size=total_bytes), read_file, schema
        )

    def write(self, files_df: DataFrame, folder_by: str = "feed_id") -> None:
        """Write whole or chunked files to their ``path``, overwriting existing files.

        Only multi-chunk files are shuffled by key, so one task writes each file's chunks in order.
        """
        folders = self.folders
        file_key = [folder_by, "path"]

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for (folder_id, path), chunks in groupby(rows, itemgetter(*file_key)):
                folders.write(folder_id, path, map(itemgetter("content"), chunks))
            yield from ()

        def write_in_order(df: DataFrame) -> None:
            result_df = df.select(*file_key, "content").mapInArrow(
                write_partition, "path string"
            )
            result_df.write.format("noop").mode("append").save()

        if "chunk" in files_df.columns:
            is_single_chunk = is_last_chunk() & (col("chunk.offset") == 0)
            if chunk_count := files_df.filter(~is_single_chunk).count():
                chunks_df = repartition_by_size(
                    files_df.filter(~is_single_chunk),
                    *file_key,
                    size=chunk_count * self._chunk_bytes,
                )
                write_in_order(
                    chunks_df.sortWithinPartitions(*file_key, "chunk.offset")
                )
            files_df = files_df.filter(is_single_chunk)
        write_in_order(spread(files_df))

    def restore(self, files_df: DataFrame) -> None:
        """Write out a table of files, prefixing duplicate paths within a feed with ``file_id``."""
        duplicates_df = (
            files_df.groupBy("feed_id", "path").count().filter(col("count") > 1)
        )
        if not duplicates_df.isEmpty():
            prefix = when(col("count").isNotNull(), col("file_id"))
            files_df = files_df.join(duplicates_df, ["feed_id", "path"], "left")
            files_df = files_df.withColumn("path", concat_ws("~", prefix, "path"))
        self.write(files_df)

    def _loose_files(self) -> list[str]:
        names = (file.base_name for file in self.root.files())
        return sorted(name for name in names if name.endswith((_SUFFIX, ".zip")))


def _make_hashed_name(path: str) -> str:
    return f"~{hashlib.sha256(path.encode()).hexdigest()}"


def _is_canonical_path(path: str) -> bool:
    """Check that storage would use the path as is, without normalizing it to a different one."""
    return "\0" not in path and not {"", ".", ".."} & set(path.split("/"))


def _is_invalid_path(folder: Folder, path: str) -> bool:
    """Check whether a write failure is caused by ``path`` itself and is therefore not retryable."""
    if max(map(len, path.encode().split(b"/"))) > _LONG_NAME_BYTES:
        return True
    if len((folder / path).uri.encode()) > _LONG_PATH_BYTES:
        return True
    parents = accumulate(path.split("/")[:-1], "{}/{}".format)
    return (folder / path).exists() or any(map(folder.has_file, parents))
