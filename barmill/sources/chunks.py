"""Split files into chunks of bounded size before loading them into Spark.

Each file becomes one or more rows whose ``content`` values concatenate to the original bytes. The
``chunk`` struct holds the byte ``offset`` and whether the chunk is the last. CSV files are split
only at record boundaries, and ``chunk`` carries the metadata needed to parse each row
independently: the file's ``header`` line (unless the chunk contains it), the number of preceding
data records (``records_before``), and whether the file has been found malformed so far
(``is_broken``).
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import BooleanType

from barmill.schemas import BYTES, LONG, TEXT, columns

CHUNK_BYTES = 1 << 20
# A record must fit in one Spark value. If it is unterminated past this size, the file is malformed.
MAX_RECORD_BYTES = 128 << 20

CHUNK_SCHEMA = columns(
    offset=LONG,
    is_last=BooleanType(),
    header=BYTES,
    records_before=LONG,
    is_broken=BooleanType(),
)
# The last chunk also carries the SHA-256 digest of the whole file.
CHUNK_COLUMNS = columns(content=BYTES, chunk=CHUNK_SCHEMA, sha256=TEXT)

_FIELD = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_FIELDS = re.compile(_FIELD + rb"(?:," + _FIELD + rb")*+")
_RECORD = re.compile(_FIELDS.pattern + rb"\n")


def whole_file_chunk() -> Column:
    """Build the ``chunk`` struct for a row that contains an entire file."""
    return struct(*map(lit, (0, True, b"", 0, False))).cast(CHUNK_SCHEMA)


def is_last_chunk() -> Column:
    return col("chunk.is_last")


def read_chunks(
    stream: BinaryIO, is_csv: bool, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[dict]:
    """Yield a file's chunks in one sequential pass. The last also has the file's ``size_bytes``."""
    digest = hashlib.sha256()
    offset = 0
    header = b""
    record_count = 0
    is_broken = False
    buffer = stream.read(chunk_bytes)
    while True:
        # While a record is unterminated, roughly double the buffer before scanning it again.
        lookahead = stream.read(
            max(chunk_bytes, len(buffer) - chunk_bytes) if is_csv else chunk_bytes
        )
        metadata = {"header": header, "records_before": record_count}
        end = len(buffer)
        if is_csv and (lookahead or len(buffer) > chunk_bytes):
            has_bom = not offset and buffer.startswith(codecs.BOM_UTF8)
            end, lines = _split_complete_records(buffer, len(codecs.BOM_UTF8) * has_bom)
            if lines and not header:
                header = codecs.BOM_UTF8 + lines.pop(0) + b"\n"
            record_count += len(lines)
            tail = buffer[end:]
            is_tail_valid = (
                len(tail) <= MAX_RECORD_BYTES if lookahead else _FIELDS.fullmatch(tail)
            )
            is_broken = not (is_tail_valid and _is_utf8(buffer[:end]))
            if is_broken or not lookahead:
                end, is_csv = len(buffer), False
            elif not header:
                end = 0
        step = chunk_bytes if is_broken else max(end, 1)
        for start in range(0, end if lookahead else max(end, 1), step):
            content = buffer[start : min(start + step, end)]
            is_last = not lookahead and start + step >= end
            chunk = dict(metadata, offset=offset, is_last=is_last, is_broken=is_broken)
            digest.update(content)
            offset += len(content)
            file_summary = (
                {"size_bytes": offset, "sha256": digest.hexdigest()} if is_last else {}
            )
            yield dict(file_summary, content=content, chunk=chunk)
        if not lookahead:
            return
        buffer = buffer[end:] + lookahead


def _split_complete_records(data: bytes, start: int) -> tuple[int, list[bytes]]:
    """Return the end offset of the last complete record and the non-empty records up to it."""
    if b'"' in data:
        end, lines = start, []
        while record := _RECORD.match(data, end):
            end = record.end()
            lines.append(record[0][:-1])
    else:
        end = max(start, data.rfind(b"\n") + 1)
        lines = data[start:end].split(b"\n")
    return end, [line for line in lines if line not in (b"", b"\r")]


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True
