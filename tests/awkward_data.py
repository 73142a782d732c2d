"""A small edge-case dataset for tests. All data is synthetic, including the corrupt files."""

from __future__ import annotations

import math
import random
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

from tests import plain
from tests.support import HEADER, at, csv_of, make_zip

TIME_TEXTS = [
    *(
        "2024-01-01 05:00",
        "2024-01-01T05:00:00Z",
        "2024-01-01 05:00:00-03:00",
        "2024-01-01",
    ),
    *(
        "2024-03-10 02:30:00",
        "03/10/2024T02:30+01",
        " 02/29/2024 ",
        "0001-01-01",
        "1582-10-10",
    ),
    *(
        "2024-12-31 23:59:59.9999995",
        "2024-01-01 00:00:00.12345649999",
        "9999-12-31 23:59:59.5",
    ),
    *(
        None,
        "",
        " ",
        "2024",
        "1704067200",
        "2023-02-29",
        "13/01/2024",
        "0000-01-01",
        "2024-1-1",
    ),
    *(
        "2024-01-01 24:00",
        "2024-01-01 05:60",
        "2024-01-01 05:00:60",
        "2024-01-01 05",
        "NA",
    ),
    *(
        "2024-01-01t05:00",
        "2024-01-01 05:00z",
        "2024-01-01Z",
        "2024-01-01 05:00.5",
        "01/01/0000",
    ),
    *(
        "2024-01-01  05:00",
        "2024-01-01\n",
        "\t2024-01-01",
        "２０２４-01-01",
        "2024-01-01 05:00+0530",
    ),
]

NUMBER_TEXTS = [
    *(
        "0.1",
        "0.30000000000000004",
        "-5",
        "+8.",
        ".5",
        " 1E3 ",
        "-0",
        "1e-19",
        "2.5e-18",
        "5e-19",
    ),
    *(
        "1e20",
        "-1e20",
        "99999999999999983616",
        "2.82879384806159e17",
        "1e999",
        "1e-999",
    ),
    *(
        "inf",
        "-INFINITY",
        "+Inf",
        None,
        "",
        "  ",
        "NA",
        " null ",
        "#N/A N/A",
        "-1.#QNAN",
        "-nan",
    ),
    *(
        "none",
        "NAN",
        "+nan",
        "1,204.75",
        "12.5d",
        "1f",
        "0x10",
        "1_0",
        ".",
        "-",
        "1e",
        "e5",
    ),
    *("1.2.3", "１２", "5\n", "\t5", "infinit", "1 2"),
]

_RECORD = "2024-03-10 02:30,1,2,0.5,1.5,10"

VALID_FILES = {
    "plain.csv": csv_of(0.1, 0.1, "", "NA"),
    "_hidden.csv": b"volume,close,low,high,open,datetime\r\n\r\n1,2,3,4,5,2024-01-01\r\n",
    ".dotted.csv": f"\ufeff\n\n{HEADER}\n{_RECORD}".encode(),
    "a [1]%20é{x}*.csv": f'note,{HEADER},close\n"a,""b""\r\nc\\",{_RECORD},9\n'.encode(),
    "quoted.csv": b'"datetime","open","high","low","close","volume"\n"2024-01-01","1","",3,"4"\n',
    "inner quote.csv": f'{HEADER},note\n{_RECORD},5" disk\n{_RECORD},"a"b"c\n'.encode(),
    "long cell.csv": f'{HEADER},note\n{_RECORD},"{'x,""\n' * 20_000}"\n'.encode(),
    "short.csv": f"{HEADER}\n2024-01-01\n2024-01-01,1\n".encode(),
    "header only.csv": b"when,price\n",
    ".csv": csv_of(2),
    "é" * 200 + ".csv": csv_of(3),
}
IGNORED_FILES = {
    "UPPER.CSV": b"",
    "notes.txt": b"\xff",
    "old.csv.bak": csv_of(1),
    "year=2024/nested.csv": b"",
    "./dotted folder.csv": b"",
    "notes.txt/inside a file.csv": b"",
}
BAD_FILES = {
    "empty.csv": b"",
    "blank.csv": b"\xef\xbb\xbf\r\n\n",
    "latin.csv": f"{HEADER},note\n{_RECORD},é\n".encode("latin-1"),
    "open quote.csv": f'{HEADER}\n{_RECORD}\n2024-01-01,"1""\n'.encode(),
    "case.csv": csv_of(1).replace(b"close", b"Close"),
    "semicolons.csv": csv_of(1).replace(b",", b";"),
    "surplus.csv": f"{HEADER}\n{_RECORD}\n{_RECORD},\n".encode(),
    "spaces.csv": f"{HEADER}\n \n{_RECORD}\n".encode(),
    "lone return.csv": f"{HEADER}\n{_RECORD}\r".encode(),
    "numbers.csv": csv_of(1, "halted", 2, "1e"),
}


def make_corrupt_archives() -> list[bytes | None]:
    uncompressed = make_zip(
        [("a.csv", csv_of(77)), ("a.csv", csv_of(1))], zipfile.ZIP_STORED
    )
    methods = (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA)
    compressed = [make_zip({"a.csv": csv_of(*range(50))}, method) for method in methods]
    return [
        None,
        b"",
        b"<html>Service unavailable</html>",
        uncompressed[:-10],
        uncompressed[20:],
        uncompressed.replace(b",77,", b",78,"),
        *[archive[:40] + bytes(20) + archive[60:] for archive in compressed],
        make_zip({"a.csv": csv_of(1), "sub/../../x.csv": b""}),
        make_zip({"/x.csv": csv_of(1)}),
        make_zip({"../": b""}),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    raw = _make_raw_bars(rng)
    prior = [
        (3 * i - 6, row[3], plain.to_decimal_price(row[7]))
        for i, row in enumerate(rng.choices(raw[:400], k=900))
    ] + [(5000, datetime(2020, 1, 1), Decimal(1)), (1 << 40, None, None)]
    staged = [(1, 1, None, None), (1, 2, at(0), Decimal(2)), (2, None, at(0), None)]
    staged += [
        (3, 3, at(0), None),
        (4, 4, None, None),
        (4, 4, None, None),
        (4, 5, None, None),
    ]
    staged += [
        (5, 7, None, None),
        (6, 7, None, None),
        (6, 8, None, None),
        (7, -1, None, None),
    ]
    max_decimal = Decimal("99999999999999999999.999999999999999999")
    keyed = [
        (7, None, *[None] * 5),
        (9, at(26.5), *[max_decimal] * 5),
        (12, at(0), *[Decimal(0)] * 5),
    ]
    return {
        "snapshot_archives": _make_archives(),
        "landing_files": _make_landing_files(),
        "bar_cells": _make_bar_cells(rng, raw),
        "raw_bars": raw,
        "keyed_bars": keyed,
        "prior_prices": prior,
        "staged_prices": staged,
    }


def _make_archives() -> list[tuple]:
    restated = csv_of(1, 9, "") + csv_of(5).split(b"\n")[1]
    feeds = {
        1: [
            {"a.csv": csv_of(1, 2, "NA", 4), "b.csv": csv_of(3)},
            {"a.csv": restated},
            {},
        ],
        2: [
            {"a.csv": csv_of(1), "bad.csv": b""},
            {"a.csv": csv_of(2)},
            {"bad.csv": csv_of(3)},
        ],
        3: [VALID_FILES | IGNORED_FILES] * 2,
        4: [
            [("a.csv", b""), ("sub/", b""), ("a.csv", csv_of(6))],
            {"notes.txt": b"no bars"},
        ],
        -5: [
            {"notes.txt": b""},
            {"a.csv": csv_of(7)},
            {"a.csv": csv_of(8)},
            {"b.csv": csv_of(9)},
        ],
        6: [{"a.csv": csv_of(1)}, {"a.csv": csv_of(1)}, {"a.csv": csv_of("1e20")}, {}],
    }
    downloads = [
        (feed_id, at(24 * day), make_zip(members))
        for feed_id, snapshots in feeds.items()
        for day, members in reversed(list(enumerate(snapshots)))
    ]
    downloads += [(1, at(24), content) for content in make_corrupt_archives()] + [
        (7, at(0), None)
    ]
    return [(i, *download) for i, download in enumerate(downloads)]


def _make_landing_files() -> list[tuple]:
    folders = [
        VALID_FILES | IGNORED_FILES,
        IGNORED_FILES,
        {"a.csv": csv_of(1, "-inf")},
        BAD_FILES,
    ]
    folders += [
        {"copy.csv": csv_of(2), path: content} for path, content in BAD_FILES.items()
    ]
    files = [
        (feed, *file) for feed, folder in enumerate(folders) for file in folder.items()
    ]
    return [
        (i, feed, path, at(-i * 100), content)
        for i, (feed, path, content) in enumerate(files)
    ]


def _make_bar_cells(rng: random.Random, raw: list[tuple]) -> list[tuple]:
    records = [(1, "A", at(0), time, *["1"] * 5) for time in TIME_TEXTS]
    records += [(9, "N", at(0), "2024-03-09", *[text] * 5) for text in NUMBER_TEXTS]
    for feed_id, symbol, loaded_at, time, *_ in rng.choices(raw[:300], k=300):
        received_at = loaded_at + timedelta(days=rng.choice([-1, 0, 0, 100]))
        measures = rng.choices(["1", "2.5", "NA"], k=5)
        records.append((feed_id, symbol, received_at, time and str(time), *measures))
    return [(i, *record) for i, record in enumerate(records)]


def _make_raw_bars(rng: random.Random) -> list[tuple]:
    load_times = [at(3000 + hours) for hours in (0, 24, 48, 2000)]

    def random_walk(hours, step=0.01):
        close = 100.0
        for hour in hours:
            open_ = close
            close = round(close * math.exp(rng.gauss(0, step)), 2)
            high = max(open_, close) + step
            low = min(open_, close) - step
            yield at(hour), open_, high, low, close, float(rng.randrange(50))

    base_bars = list(random_walk(range(150)))
    series = {
        (1, "A"): base_bars,
        (2, "A"): base_bars[:60] + list(random_walk(range(60, 150))),
        (2, "a"): base_bars[100:118],
        (3, "A"): list(random_walk(range(90))),
        (1, "long"): list(
            random_walk(h for h in range(2600) if h % 500 < 470 and rng.random() < 0.97)
        ),
        (1, "long too"): list(random_walk(range(0, 2400))),
        (1, "outage"): list(random_walk([*range(30), 53, 77, 102, *range(2300, 2340)])),
        (1, "\uffff"): list(random_walk(half_hour / 2 for half_hour in range(120))),
        (1, "😀"): list(random_walk(hour + 0.5 for hour in range(60))),
        (1, "pegged"): list(random_walk(range(80), step=0)),
        (3, ""): list(random_walk([26.25])),
        (3, "before 1970"): list(random_walk(range(-475_010, -474_950))),
    }
    edge_values = [None, math.nan, 0.0, -0.0, -1.0, 1000.0, 10.0]
    raw = []
    for key, bars in series.items():
        for bar in bars:
            for _ in range(rng.choice([1, 1, 2, 5])):
                row = [*key, rng.choice(load_times), *bar]
                if rng.random() < 0.05:
                    row[rng.randrange(4, 9)] = rng.choice(edge_values)
                if rng.random() < 0.01:
                    row[3] = None
                raw.append(tuple(row))
    raw += [(4, "undated", load_times[0], None, *[None] * 5)] * 3
    raw += [
        (4, "infinite", load_times[1], at(0), -math.inf, math.inf, 1.0, 1.0, math.inf)
    ] * 2
    return raw
