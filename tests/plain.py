"""Sequential pure-Python reference implementation of the loading rules, used to verify the jobs."""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from barmill.functions.conversions import MISSING_TOKENS
from barmill.schemas import BAR_COLUMNS

_TIME = re.compile(
    r"(?:(\d{4})-(\d\d)-(\d\d)|(\d\d)/(\d\d)/(\d{4}))"
    r"(?:[ T](\d\d):(\d\d)(?::(\d\d)(\.\d+)?)?(?:Z|[+-](\d\d)(?::(\d\d))?)?)?",
    re.ASCII,
)


def bar_time(text):
    if not (match := _TIME.fullmatch((text or "").strip(" "))):
        return None
    date_parts = match.group(1, 2, 3) if match[1] else match.group(6, 4, 5)
    *time_parts, fraction, offset_hours, offset_minutes = match.groups("0")[6:]
    if int(offset_hours) > 23 or int(offset_minutes) > 59:
        return None
    micros = int(Decimal(fraction).scaleb(6).quantize(1, ROUND_HALF_UP))
    try:
        return datetime(*map(int, [*date_parts, *time_parts])) + timedelta(
            microseconds=micros
        )
    except ValueError:
        return None


def measure(text):
    text = (text or "").strip(" ")
    if text in MISSING_TOKENS:
        return math.nan
    if (
        not text.isascii()
        or "_" in text
        or text != text.strip()
        or "nan" in text.lower()
    ):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def to_decimal_price(value, scale=18):
    if value is None or not abs(value) < 1e20:
        return None
    return Decimal(repr(value)).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(60)
    )


def parse_csv_records(content: bytes):
    """Parse CSV content into records, header first. Return None if it is malformed."""
    try:
        text = content.decode().removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    records, fields, state = [], [""], "line start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), "\n"]:
        if state == "quoted":
            state = "closed" if token == '"' else state
            fields[-1] += "" if token == '"' else token
        elif token == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token == ",":
            fields, state = [*fields, ""], "field start"
        elif token in ("\n", "\r\n"):
            records += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        else:
            fields[-1] += token
            state = "plain"
    return None if state == "quoted" else records or None


def parse_cells(content: bytes):
    """Yield each record's number, whether it has extra fields, and its six bar column values."""
    header, *records = parse_csv_records(content) or [[]]
    for record_number, fields in enumerate(records, start=1):
        fields_by_name = dict(reversed(list(zip(header, fields))))
        yield record_number, len(fields) > len(header), *[
            fields_by_name.get(name) or None for name in BAR_COLUMNS
        ]


def parse_file_bars(content: bytes):
    """Parse a CSV file into bars. Return None if it cannot be loaded."""
    records = parse_csv_records(content)
    if records is None or (records[1:] and not set(BAR_COLUMNS) <= set(records[0])):
        return None
    bars = [
        (None if has_extra_fields else bar_time(timestamp), *map(measure, measures))
        for _, has_extra_fields, timestamp, *measures in parse_cells(content)
    ]
    return None if any(None in bar for bar in bars) else bars


def filter_bar_files(files: dict) -> dict:
    return {
        path: data
        for path, data in files.items()
        if path.endswith(".csv") and "/" not in path
    }


def parse_folder_bars(files):
    """Return a folder's (path, bar) pairs, or None if it is missing or cannot be loaded."""
    if files is None:
        return None
    bars_by_path = {
        path: parse_file_bars(content)
        for path, content in filter_bar_files(files).items()
    }
    if None in bars_by_path.values():
        return None
    return [(path, bar) for path, bars in bars_by_path.items() for bar in bars]


def unzip(content):
    """Return an archive's files by name, or None if it is unreadable or contains unsafe paths."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            (member.filename, archive.read(member)) for member in archive.infolist()
        ]
    except Exception:
        return None
    if any(name.startswith("/") or ".." in name.split("/") for name, _ in members):
        return None
    return {name: data for name, data in members if not name.endswith("/")}


def unzip_in_run_order(archives):
    """Yield (archive_id, feed_id, files) for each archive in run order."""
    for archive_id, feed_id, _, content in sorted(
        archives, key=lambda row: (row[2], row[0])
    ):
        yield archive_id, feed_id, unzip(content)


def curated_rows(bars):
    """Return each bar's timestamp and price, or None if any close overflows the decimal type."""
    if any(abs(bar[4]) >= 1e20 for bar in bars):
        return None
    return [(bar[0], to_decimal_price(bar[4])) for bar in bars]


class DailyRuns:
    """Expected state after running the daily job once per archive."""

    def __init__(self, archives):
        self.folders, self.writers = defaultdict(dict), {}
        self.raw, self.curated, self.log = [], [], []
        totals_by_feed = defaultdict(int)
        for archive_id, feed_id, files in unzip_in_run_order(archives):
            status, csv_file_count, bars = "extract_failed", None, None
            if files is not None:
                self.folders[feed_id].update(files)
                self.writers.update({(feed_id, path): archive_id for path in files})
                status = "load_failed"
                csv_file_count = len(filter_bar_files(self.folders[feed_id]))
                bars = parse_folder_bars(self.folders[feed_id])
            if bars is not None:
                self.raw += [bar for _, bar in bars]
                totals_by_feed[feed_id] += len(bars)
                status = "refresh_failed"
                if (curated := curated_rows(self.raw)) is not None:
                    status, self.curated = "ok", curated
            appended_count = len(bars or [])
            self.log.append(
                (
                    archive_id,
                    feed_id,
                    status,
                    csv_file_count,
                    appended_count,
                    totals_by_feed[feed_id],
                )
            )
