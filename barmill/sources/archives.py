"""Extract downloaded ZIP archives on the executors.

Extraction decompresses each member once and produces *entries*: the
:mod:`~barmill.sources.chunks` of each file, plus at least one status row per archive. A status row
has a null ``path`` and holds the rejection reason, if any, in ``error``.

The whole archive is rejected if it is not a complete ZIP, a member is corrupt, or a member's path
escapes the target folder. Corruption may not be detected until the last byte, so entries can
include files from rejected archives. Directories are skipped, and if member names are duplicated,
the last occurrence is kept.
"""

from __future__ import annotations

import io
import lzma
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barmill.operators.joins import join_lookup
from barmill.operators.partitioning import spread
from barmill.schemas import ARCHIVES, LONG, TEXT, TIME, columns
from barmill.sources.chunks import CHUNK_BYTES, CHUNK_COLUMNS, read_chunks
from barmill.sources.landing import is_bar_file_name
from barmill.sources.tasks import flat_map_rows

DOWNLOAD_COLUMNS = ("archive_id", "feed_id", "fetched_at")
DOWNLOAD_ORDER = ("fetched_at", "archive_id")
MEMBER_KEY = ("archive_id", "path")
_ENTRY_METADATA_SCHEMA = columns(
    archive_id=LONG,
    feed_id=LONG,
    fetched_at=TIME,
    error=TEXT,
    path=TEXT,
    size_bytes=LONG,
)
ENTRY_SCHEMA = StructType([*_ENTRY_METADATA_SCHEMA, *CHUNK_COLUMNS])

# Exceptions the ZIP reader raises on corrupt data. MemoryError is excluded so that running out of
# memory fails the task and triggers a retry instead of rejecting a valid archive.
CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)
# bzip2 is the only decompressor that reports corrupt data as an OSError, using this message.
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"
_EMPTY_ZIP = b"PK\5\6" + bytes(18)

# A member's central directory record, and whether to include the member in the output.
Member = tuple[ZipInfo, bool]


def unpack(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Extract entries from the archives stored in the binary ``content`` column."""

    def unpack_row(row: dict) -> Iterator[dict]:
        return read_entries(row, io.BytesIO(row["content"] or b""), chunk_bytes)

    return flat_map_rows(
        spread(archives_df.select(*ARCHIVES.names)), unpack_row, ENTRY_SCHEMA
    )


def select_downloads(entries_df: DataFrame) -> DataFrame:
    """Return one row per archive, with a null ``error`` if it was accepted."""
    status_df = entries_df.filter(col("path").isNull())
    return status_df.groupBy(*DOWNLOAD_COLUMNS).agg(F.min("error").alias("error"))


def select_file_chunks(entries_df: DataFrame) -> DataFrame:
    """Select the file chunks of accepted archives from materialized entries."""
    rejected_df = entries_df.filter(col("error").isNotNull()).select("archive_id")
    files_df = entries_df.filter(col("path").isNotNull()).drop("error")
    return join_lookup(
        files_df,
        rejected_df,
        ["archive_id"],
        "left_anti",
        salt_by=["path", "chunk.offset"],
    )


def read_entries(
    row: dict,
    source: BinaryIO,
    chunk_bytes: int,
    members: Iterable[Member] | None = None,
) -> Iterator[dict]:
    """Yield an archive's entries. Given ``members``, read only those and skip the ZIP directory."""
    download = {name: row[name] for name in DOWNLOAD_COLUMNS}
    try:
        # ZipFile parses the whole central directory on open, but does not need it to decompress.
        archive = ZipFile(io.BytesIO(_EMPTY_ZIP))
        archive.fp = source
        for member, is_included in list_members(source) if members is None else members:
            metadata = dict(
                download, path=member.filename, size_bytes=min(member.file_size, 2**62)
            )
            with archive.open(member) as stream:
                # Excluded members are still read to verify their checksums.
                for chunk in read_chunks(
                    stream, is_bar_file_name(member.filename), chunk_bytes
                ):
                    if is_included:
                        yield metadata | chunk
        yield download
    except (*CORRUPT_ARCHIVE_ERRORS, OSError) as exc:
        # Storage I/O errors must fail the task rather than reject the archive.
        if isinstance(exc, OSError) and str(exc) != _BZIP2_CORRUPTION_MESSAGE:
            raise
        yield dict(download, error=repr(exc))


def list_members(source: BinaryIO) -> list[Member]:
    """Read an archive's central directory. Raises if it is corrupt or any member is unsafe."""
    archive = ZipFile(source)
    for member in archive.infolist():
        if member.filename.startswith("/") or ".." in member.filename.split("/"):
            raise BadZipFile(f"Member {member.filename!r} points outside the folder")
        if not 0 <= member.header_offset <= archive.start_dir:
            raise BadZipFile(f"Member {member.filename!r} lies outside the archive")
    files = {
        member.filename: member for member in archive.infolist() if not member.is_dir()
    }
    return [
        (member, files.get(member.filename) is member) for member in archive.infolist()
    ]
