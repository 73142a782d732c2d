"""Read ZIP archives from shared storage, splitting large archives across multiple tasks."""

from __future__ import annotations

import io
import pickle
from collections.abc import Iterator
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from barmill.operators.partitioning import repartition_by_size
from barmill.schemas import BYTES, LONG, TEXT, TIME, columns
from barmill.sources.archives import (
    CORRUPT_ARCHIVE_ERRORS,
    ENTRY_SCHEMA,
    select_file_chunks,
    list_members,
    read_entries,
)
from barmill.sources.chunks import CHUNK_BYTES, is_last_chunk
from barmill.sources.landing import FeedFolders, Landing
from barmill.sources.tasks import flat_map_rows
from barmill.storage import Folder, Location, Scratch

# `content` holds the split's central directory records; null if the directory is empty or corrupt.
_DOWNLOAD_TASK_SCHEMA = columns(
    archive_id=LONG, feed_id=LONG, fetched_at=TIME, name=TEXT, content=BYTES, size=LONG
)
_SMALL_ARCHIVE_BYTES = 1 << 20
_SUFFIX = ".zip"


class Downloads:
    """Reader for a single ``.zip`` file or a folder of archives with a landing zone layout.

    Large archives and their members are read in place rather than loaded fully into memory. Members
    are grouped into splits of about ``share_bytes``, so one archive can be extracted in parallel.
    The central directory is read once, and each split receives only the records of its own members.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        share_bytes: int = 16 << 20,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        parent, _, name = Folder.at(spark, location).uri.rpartition("/")
        if name.endswith(_SUFFIX):
            self._area = Landing(spark, parent, flat=True)
            self._is_archive = col("path") == name
        else:
            self._area = Landing(spark, location)
            self._is_archive = col("path").endswith(_SUFFIX)
        self.flat = self._area.folders.flat
        self._share_bytes = share_bytes
        self._chunk_bytes = chunk_bytes

    def list(self) -> DataFrame:
        """Return one row per archive. A re-downloaded file gets a new ``archive_id``."""
        return (
            self._area.list()
            .filter(self._is_archive)
            .select(
                xxhash64("feed_id", "path", "modified_at", "size_bytes").alias(
                    "archive_id"
                ),
                "feed_id",
                col("modified_at").alias("fetched_at"),
                col("path").alias("name"),
            )
        )

    def unpack(self, listing_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Extract the listed archives. Output matches :func:`barmill.sources.archives.unpack`."""
        folders = self._area.folders
        share_bytes = self._share_bytes
        chunk_bytes = self._chunk_bytes

        def plan_splits(row: dict) -> Iterator[dict]:
            with _open_archive(folders, row) as source:
                try:
                    members = list_members(source)
                except CORRUPT_ARCHIVE_ERRORS:
                    members = []
            # A member is decompressed by a single task, so cap its weight at one split.
            sizes = [min(member.file_size, share_bytes) for member, _ in members]
            end_offsets = list(accumulate(sizes))
            for _, split in groupby(
                range(len(end_offsets)), lambda i: end_offsets[i] // share_bytes
            ):
                indices = list(split)
                pickled_members = pickle.dumps([members[i] for i in indices])
                yield dict(
                    row, content=pickled_members, size=sum(sizes[i] for i in indices)
                )
            if not sizes:
                yield dict(row, size=0)

        def unpack_split(row: dict) -> Iterator[dict]:
            members = row["content"] and pickle.loads(row["content"])
            with _open_archive(folders, row) as source:
                yield from read_entries(row, source, chunk_bytes, members)

        splits_df = scratch.save(
            flat_map_rows(
                repartition_by_size(listing_df), plan_splits, _DOWNLOAD_TASK_SCHEMA
            )
        )
        total_bytes = splits_df.agg(F.sum("size")).first()[0] or 0
        return flat_map_rows(
            repartition_by_size(splits_df, size=total_bytes), unpack_split, ENTRY_SCHEMA
        )

    def manifest(self, scratch: Scratch) -> DataFrame:
        """List the verified files in each valid archive with their sizes. No content is stored."""
        listing_df = scratch.save(self.list())
        entries_df = scratch.save(self.unpack(listing_df, scratch).drop("content"))
        files_df = (
            select_file_chunks(entries_df)
            .filter(is_last_chunk())
            .select("archive_id", "path", "size_bytes")
        )
        return files_df.join(listing_df, "archive_id").select(
            "feed_id", col("name").alias("archive"), "path", "size_bytes"
        )


def _open_archive(folders: FeedFolders, download: dict):
    """Open an archive for random access. Small archives are fetched in a single request."""
    source = folders.open(download["feed_id"], download["name"])
    if source.size() > _SMALL_ARCHIVE_BYTES:
        return source
    with source:
        return io.BytesIO(source.read())
