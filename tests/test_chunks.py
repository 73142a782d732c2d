"""Tests for chunked reads and file names that storage may reject. All files are synthetic."""

from __future__ import annotations

import hashlib
import io
import random

import pytest

from barmill.plans.daily import DailyJob
from barmill.plans.extract import LANDED_FILES, REJECTED_ARCHIVES, extract_archives
from barmill.plans.load import INVALID_FILES, load_landing
from barmill.queries.dataset import read_table
from barmill.schemas import ARCHIVES, BAR_COLUMNS, BYTES, LONG, columns
from barmill.sources import chunks
from barmill.sources.archives import unpack
from barmill.sources.chunks import CHUNK_SCHEMA, read_chunks
from barmill.sources.csv_files import summarize_file_validation, parse_bars
from barmill.sources.downloads import Downloads
from barmill.sources.landing import Landing
from tests import plain
from tests.awkward_data import BAD_FILES, VALID_FILES
from tests.support import (
    HEADER,
    assert_rows_equal,
    at,
    csv_of,
    make_df,
    values,
    make_zip,
)


def test_chunked_parsing_matches_whole_file_for_any_chunk_boundary(spark, scratch):
    rng = random.Random(4)
    tokens = [
        *'",,\n\n\ré日',
        '""',
        "\r\n",
        "﻿",
        "2024-01-01,1,2,3,4,5",
        "2024-01-02\n",
    ]
    prefixes = ["", "\n\r\n", "﻿", "﻿﻿", "\n﻿"]
    headers = ["", f"{HEADER}\n", f'"a\nb",{HEADER}\r\n', f"{HEADER}\r\r\n"]
    contents = [*VALID_FILES.values(), *BAD_FILES.values()]
    for _ in range(3000):
        parts = [rng.choice(prefixes), rng.choice(headers), *rng.choices(tokens, k=20)]
        contents.append("".join(parts).encode().replace(b"5\xc3", b"5"))
    chunk_rows = []
    for file_id, content in enumerate(contents):
        file_chunks = list(
            read_chunks(io.BytesIO(content), True, rng.choice([1, 2, 7, 30]))
        )
        assert b"".join(row["content"] for row in file_chunks) == content
        chunk_rows += [(file_id, row["content"], row["chunk"]) for row in file_chunks]

    files_df = make_df(spark, enumerate(contents), columns(number=LONG, content=BYTES))
    chunks_df = make_df(
        spark, chunk_rows, columns(number=LONG, content=BYTES, chunk=CHUNK_SCHEMA)
    )
    expected, actual = (
        scratch.save(parse_bars(df.repartition(4))) for df in (files_df, chunks_df)
    )
    assert_rows_equal(
        summarize_file_validation(actual, ["number"]),
        summarize_file_validation(expected, ["number"]),
    )
    invalid_files_df = expected.filter("record_no = 0 AND reason IS NOT NULL")
    assert_rows_equal(
        *[df.join(invalid_files_df, "number", "left_anti") for df in (actual, expected)]
    )


@pytest.mark.parametrize("start", [b"", b'"open', b"\xff"])
@pytest.mark.parametrize("longest_record", [1000, 10**6])
def test_chunk_size_is_bounded_regardless_of_file_size(
    monkeypatch, start, longest_record
):
    monkeypatch.setattr(chunks, "MAX_RECORD_BYTES", longest_record)
    content = start + csv_of(*range(2000))
    *_, last_chunk = file_chunks = list(
        read_chunks(io.BytesIO(content), True, chunk_bytes=200)
    )
    assert max(len(row["content"]) for row in file_chunks) <= 400
    assert last_chunk["sha256"] == hashlib.sha256(content).hexdigest()
    assert last_chunk["chunk"]["is_broken"] == bool(start)


def test_daily_job_preserves_files_and_symbols_with_small_chunks(spark, tmp_path):
    files = {
        "n" * 260 + ".csv": csv_of(*range(30)),
        "b.csv": csv_of(1, 2),
        "c.bin": bytes(999),
    }
    landing = Landing(spark, tmp_path / "landing", flat=True, chunk_bytes=50)
    job = DailyJob(spark, landing, tmp_path / "warehouse")
    for name, members in (("first.zip", files), ("second.zip", {})):
        (tmp_path / name).write_bytes(make_zip(members))
        job.run(Downloads(spark, tmp_path / name, share_bytes=100, chunk_bytes=50))
    expected = [
        (path.removesuffix(".csv"), *bar)
        for path, bar in plain.parse_folder_bars(files)
    ]
    assert_rows_equal(job.raw.read().select("symbol", *BAR_COLUMNS), expected * 2)
    assert (tmp_path / "landing" / "c.bin").read_bytes() == files["c.bin"]


def test_extract_preserves_paths_and_content_and_rejects_partly_corrupt_archive(
    spark, tmp_path, warehouse
):
    long_path = "/".join(["d" * 100] * 8) + "/x.bin"
    content = random.Random(1).randbytes(5000)
    valid_zip = make_zip({long_path: content, "a.csv": csv_of(*range(50))})
    corrupt_zip = bytearray(make_zip({"a.csv": csv_of(7), "z.bin": content}))
    corrupt_zip[4000] ^= 1
    archives = make_df(
        spark, [(1, 7, at(1), valid_zip), (2, 7, at(2), bytes(corrupt_zip))], ARCHIVES
    )
    landed = warehouse.table("landed", LANDED_FILES)
    rejected = warehouse.table("rejected", REJECTED_ARCHIVES)

    extract_archives(
        unpack(archives, 100), Landing(spark, tmp_path / "landing"), landed, rejected
    )

    assert (
        len(long_path) == 813
        and (tmp_path / "landing" / "7" / long_path).read_bytes() == content
    )
    assert (tmp_path / "landing" / "7" / "a.csv").read_bytes() == csv_of(*range(50))
    assert_rows_equal(
        landed.read().filter("path <> 'a.csv'"),
        [(7, long_path, 1, 5000, hashlib.sha256(content).hexdigest())],
    )
    assert values(rejected.read(), "archive_id") == [2]
