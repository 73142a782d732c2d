"""Parse CSV files into bars, resolving columns from each file's own header.

Spark's CSV reader maps columns by position for all files in a scan, cannot number records, and
accepts invalid encodings and unclosed quotes. Files are therefore passed in as rows with a binary
``content`` column and parsed with built-in string functions, without Python UDFs. Every function
passes a file's other columns through to its output. :func:`parse_bars` also accepts file
:mod:`~barmill.sources.chunks`.

Text is UTF-8 with an optional byte-order mark. LF or CRLF ends a record, and empty lines are
skipped. A field that starts with a double quote may contain commas, line breaks and doubled quotes.
A file is *malformed* if it is not UTF-8, has no header or has an unclosed quote.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    transform,
    try_validate_utf8,
    when,
)

from barmill.functions.conversions import is_unstorable
from barmill.operators.bars import conversion_error_reason, build_cell_conversions
from barmill.operators.evaluation import add_pushdown_barrier
from barmill.operators.partitioning import repartition_by_size, spread
from barmill.schemas import BAR_COLUMNS
from barmill.sources.chunks import CHUNK_COLUMNS, is_last_chunk, whole_file_chunk

# Maximum records per slice. Longer files are sliced so that tasks can convert them in parallel.
SLICE_RECORDS = 16_384
LARGE_FILE_BYTES = 2 << 20

Transform = Callable[[DataFrame], DataFrame]

# All quantifiers are possessive, so matching takes linear time and constant stack for any field.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_REST_OF_FIELD = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_REST_OF_FIELD}'
_WELL_FORMED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_WELL_FORMED_RECORD = rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"
# Matches each part of a quoted field: text, then an escaped quote or the closing quote and suffix.
_QUOTES = r'(?s)(?:\A"|\G)([^"]*+)"(?:(")|(.*))'


def check_headers(files_df: DataFrame) -> DataFrame:
    """Validate the header of each well-formed file against the six bar columns.

    A file is ``accepted`` if no column is missing or if it has no data records.
    """
    header = col("_header")
    missing = col("_missing")
    return (
        add_pushdown_barrier(_split_records(files_df), "_header", "_missing", "_fault")
        .filter(header.isNotNull())
        .select(
            *_get_passthrough_columns(files_df),
            F.size(header).alias("column_count"),
            array_join(missing, ",").alias("missing_names"),
            (F.size(header) - len(BAR_COLUMNS) + F.size(missing)).alias("extra_count"),
            (header == lit(list(BAR_COLUMNS))).alias("standard"),
            col("_fault").isNull().alias("accepted"),
        )
    )


def scan_csv(files_df: DataFrame) -> DataFrame:
    """Return one row per data record, with ``record_no``, ``surplus`` and six string columns.

    A value is null if it is empty, the record is too short or the column is not in the header. For
    duplicate column names, the first occurrence is used. Malformed files produce no rows.
    """
    readable_records = when(col("_header").isNotNull(), col("_records"))
    records_df = _extract_cells(_split_records(files_df), readable_records, spread)
    cells = [nullif(col(name), lit("")).alias(name) for name in BAR_COLUMNS]
    return records_df.filter(col("record_no") > 0).select(
        *_get_passthrough_columns(files_df), "record_no", "surplus", *cells
    )


def parse_bars(
    files_df: DataFrame,
    exact: bool = False,
    formats: Sequence[str] = (),
    repartition_fn: Transform = spread,
) -> DataFrame:
    """Parse and validate every record.

    Each file produces a summary row with ``record_no`` 0, its ``record_count`` and, if the file is
    unusable, the ``reason`` "malformed" or "missing_column". A usable file also produces one row
    per record: either a bar, or the reason "surplus_fields", "bad_time" or "bad_measure". Rejected
    rows keep the ``original`` bytes. With ``exact``, measures that do not fit a decimal column are
    also rejected. ``formats`` lists additional timestamp patterns. ``repartition_fn`` may
    repartition the file slices before they are converted.

    A multi-chunk file may produce rows for its first records before it is found to be malformed.
    """
    file_error = col("_fault")
    is_record = col("record_no") > 0
    split_df = _split_records(files_df).withColumns(
        {
            "_count": when(col("_header").isNotNull(), col("_count")),
            "_unusable": when(file_error.isNotNull(), col("content")),
        }
    )
    records = when(file_error.isNull(), col("_records"))
    typed_df = _extract_cells(split_df, records, repartition_fn).withColumns(
        build_cell_conversions(formats)
    )
    reason = (
        when(~is_record, file_error)
        .when(col("surplus"), "surplus_fields")
        .otherwise(conversion_error_reason(exact))
    )
    original = coalesce("_unusable", col("_record").cast("binary"))
    bars_df = typed_df.withColumn("reason", reason).select(
        *_get_passthrough_columns(files_df),
        "record_no",
        "reason",
        *[when(is_bar(), col(name)).alias(name) for name in BAR_COLUMNS],
        when(~is_record, col("_count")).alias("record_count"),
        when(col("reason").isNotNull(), original).alias("original"),
    )
    return add_pushdown_barrier(bars_df, "reason", *BAR_COLUMNS, "original")


def parse_listed_bars(
    listing_df: DataFrame,
    read_fn: Transform,
    exact: bool = False,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`parse_bars` to the files in a stored listing that includes ``size_bytes``.

    ``read_fn`` reads the listed files into chunks. Small files are parsed in the task that reads
    them, while chunks of large files are repartitioned first. The original bytes are dropped.
    """

    def parse_chunks(chunks_df: DataFrame) -> DataFrame:
        return parse_bars(chunks_df, exact, formats, lambda df: df)

    is_large = col("size_bytes") > LARGE_FILE_BYTES
    records_df = parse_chunks(read_fn(listing_df.filter(~is_large)))
    large_df = listing_df.filter(is_large)
    if (
        size := _ensure_chunk_column(large_df)
        .filter(is_last_chunk())
        .agg(F.sum("size_bytes"))
        .first()[0]
    ):
        records_df = records_df.unionByName(
            parse_chunks(repartition_by_size(read_fn(large_df), size=size))
        )
    return records_df.drop("original")


def is_bar() -> Column:
    """Return a predicate matching the successfully parsed bars in :func:`parse_bars` output."""
    return (col("record_no") > 0) & col("reason").isNull()


def summarize_file_validation(records_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate :func:`parse_bars` output into one validation ``verdict`` per file.

    The verdict is "malformed", "missing_column", "bad_records" or "ok". ``unstorable_close`` flags
    files containing a close that cannot be stored in the curated table.
    """
    is_bad = (col("record_no") > 0) & col("reason").isNotNull()
    file_error = F.max(when(col("record_no") == 0, col("reason")))
    bad_count = count_if(is_bad)
    first_bad = F.min(when(is_bad, col("record_no")))
    # Derive the verdict from first_bad so that queries with and without that column share one scan.
    verdict = coalesce(
        file_error, when(first_bad.isNotNull(), "bad_records").otherwise("ok")
    )
    return (
        records_df.filter(~is_bar() | is_unstorable("close"))
        .groupBy(*keys)
        .agg(
            verdict.alias("verdict"),
            F.max("record_count").alias("record_count"),
            when(file_error.isNull(), bad_count).alias("bad_count"),
            when(file_error.isNull(), first_bad).alias("first_bad"),
            (file_error.isNull() & bool_or(is_bar())).alias("unstorable_close"),
        )
    )


def _get_passthrough_columns(files_df: DataFrame) -> list[str]:
    return [name for name in files_df.columns if name not in CHUNK_COLUMNS.names]


def _ensure_chunk_column(files_df: DataFrame) -> DataFrame:
    """Default a missing or null ``chunk`` to a whole-file chunk."""
    existing_cols = ["chunk"] if "chunk" in files_df.columns else []
    return files_df.withColumn("chunk", coalesce(*existing_cols, whole_file_chunk()))


def _split_records(files_df: DataFrame) -> DataFrame:
    """Add columns for each file's records, header (null if malformed) and file-level error."""
    text = col("_text")
    records = col("_records")
    header = col("_header")
    content = when(~col("chunk.is_broken"), concat("chunk.header", "content"))
    decoded = try_validate_utf8(content.cast("string"))
    lines = when(text.contains('"'), regexp_extract_all(text, lit(_RECORD))).otherwise(
        split(replace(text, lit("\r\n"), lit("\n")), "\n")
    )
    # An unclosed quote consumes the rest of the file, so only the last record needs checking.
    is_well_formed = get(records, F.size(records) - 1).rlike(_WELL_FORMED_RECORD)
    lacks_column = (F.size("_missing") > 0) & (col("_count") > 0)
    return (
        _ensure_chunk_column(files_df)
        .withColumn("_text", regexp_replace(decoded, "\\A\ufeff", ""))
        .withColumn("_records", array_remove(lines, ""))
        .withColumn("_count", col("chunk.records_before") + array_size(records) - 1)
        .withColumn("_header", when(is_well_formed, _fields(get(records, 0))))
        .withColumn("_missing", array_except(lit(list(BAR_COLUMNS)), header))
        .withColumn(
            "_fault",
            when(header.isNull(), "malformed").when(lacks_column, "missing_column"),
        )
    )


def _extract_cells(
    split_df: DataFrame, records: Column, repartition_fn: Transform
) -> DataFrame:
    """Explode records, numbering the header 0, and extract the six bar fields by header name."""
    positions = {
        f"_{name}_at": array_position("_header", name).cast("int") - 1
        for name in BAR_COLUMNS
    }
    starts = sequence(lit(1), array_size(records), lit(SLICE_RECORDS))
    slices = transform(starts, lambda start: F.slice(records, start, SLICE_RECORDS))
    position = col("_slice_no").cast("long") * SLICE_RECORDS + col("_position")
    record_offset = col("chunk.records_before")
    return (
        split_df.withColumns({**positions, "_width": F.size("_header")})
        .select("*", posexplode_outer(slices).alias("_slice_no", "_slice"))
        .transform(repartition_fn)
        .select("*", posexplode_outer("_slice").alias("_position", "_record"))
        .filter((position > 0) | is_last_chunk())
        .withColumn("_fields", _fields(col("_record")))
        .withColumns(
            {
                "record_no": when(position > 0, record_offset + position).otherwise(0),
                "surplus": F.size("_fields") > col("_width"),
                **{name: get("_fields", f"_{name}_at") for name in BAR_COLUMNS},
            }
        )
    )


def _fields(record: Column) -> Column:
    """Split a record into unquoted fields, using a plain split in the common case of no quotes."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_WELL_FORMED_FIELD}),")
    )
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, _QUOTES, "$1$2$3")
    return when(field.startswith('"'), unquoted).otherwise(field)
