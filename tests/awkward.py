"""Small synthetic versions of all input tables, covering edge cases."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from shelfcast.sources import tables
from tests.support import arrow_table, day, add_row_seq, timestamp_at_hour, series

LARGE_ID = 2**40 + 1
N_DAYS = 400
SERIES = [
    (1, 1),
    (1, 2),
    (1, 3),
    (2, 1),
    (2, 2),
    (3, 3),
    (-4, 4),
    (LARGE_ID, 1),
    (LARGE_ID, LARGE_ID),
]
UNMATCHED_SERIES = [
    (9, 9),
    (None, 1),
    (1, None),
    (None, None),
    (5, 5),
    (6, 6),
    (7, 7),
    (8, 8),
]

# The malformed lines below are synthetic test data.
UPLOADS = [
    (
        "history",
        "﻿date,store,item,sales\r\n2024-02-29,1,2,-3.5\r\n\r\n2023-02-29,1,2,3\r\n",
    ),
    (
        "history",
        'sales,"item",note,store,date\n 4 ,"2","a, ""b""",007, 2024-01-05\nNA,,x,N/A,null',
    ),
    (
        "history",
        'date,store,item,sales\n2024-01-01,1,2\n2024-01-01,1,2,3,4\n"2024-01-01,1,2,3\n',
    ),
    (
        "history",
        'date,store,item,sales\n2024-01-01,1,2"x,3\n2024-01-01, "1",2,3\n"a"b,1,2,3\n \n',
    ),
    (
        "history",
        "date,store,item,sales\n2024-1-5,1,2,3\n2024-01-05,1.0,2,3\n2024-01-05,1,2,1e3\n",
    ),
    ("history", f"date,store,item,sales\n0000-01-01,1,2,3\n,{'9' * 19},2,3\n"),
    ("history", f"date,store,item,sales\n,{'9' * 18},2,3\n,1,٢,3\n,,,.5"),
    (
        "history",
        "date,store,item,sales,sales\n2024-01-01,1,2,3,x\n2024-01-01,1,2,\t3,4\n,,,,\n",
    ),
    ("history", "Date,store,item,sales\n2024-01-01,1,2,3\n"),
    ("history", "date, store,item,sales\n2024-01-01,1,2,3\n"),
    ("history", '"date,store,item,sales\n2024-01-01,1,2,3\n'),
    ("history", "\ndate,store,item,sales\n2024-01-01,1,2,3\n"),
    (
        "history",
        'date,store,item,sales,note\n2024-01-01,1,2,3,"' + 'é,""' * 20_000 + '"\n',
    ),
    ("history", "date,store,item,sales,note\n2024-01-01,1,2,3,a\rb c\\\n"),
    ("history", "date,store,item,sales"),
    ("history", "﻿"),
    ("history", ""),
    ("history", None),
    ("History", "date,store,item,sales\n2024-01-01,1,2,3\n"),
    (
        "requests",
        "id,date,store,item\n9,2025-01-01,1,1\n-1,2025-01-01,1,1\n9,2025-01-01,1,1\n",
    ),
    (
        "requests",
        "item,store,date,id\n\n1,2,01/02/2025,3\n,,,\nitem,store,date,id\n1,2,,3",
    ),
    ("requests", "date,store,item\n2025-01-01,1,1\n"),
    ("template", 'id,label\n1,0\n2\n"3", NA \n\n,\n'),
    ("template", '﻿id,Label,"x,y"\r\n1,0,"棚 ""卸"" 📦"\r\n'),
    ("template", 'id\n""\n \n5'),
    ("template", "\n1\n2\n"),
    ("template", 'id,"label\n1,0\n'),
]

POLICIES = [
    (1, 0.8, 3, 0.5, 2.5),
    (2, 95.0, 0, -1.0, math.nan),
    (3, 0.3, None, 2.0, 1.0),
    (4, math.nan, 14, 0.1, 50.0),
    (LARGE_ID, 0.5, 1, None, 0.0),
    (77, 1.0, -2, 0.0, None),
]


def generate_tables(seed: int = 1) -> dict[tables.Table, list[tuple]]:
    rng = random.Random(seed)
    requests = _generate_requests(rng)
    template = [(request[0], rng.choice([0.0, None])) for request in requests[:-3]]
    template[10:20] = template[19:9:-1]
    template[30] = (123456, -1.0)
    return {
        tables.HISTORY: add_row_seq(_generate_history(rng)),
        tables.REQUESTS: add_row_seq(requests),
        tables.TEMPLATE: add_row_seq(template),
        tables.REPORTS: _generate_reports(rng),
        tables.STOCK_COUNTS: add_row_seq(
            _generate_lines(rng, 300, N_DAYS - 20, N_DAYS + 20)
        ),
        tables.ITEM_POLICIES: POLICIES,
        tables.UPLOADS: [
            (7 * n - 9, kind, "a/b.csv", content)
            for n, (kind, content) in enumerate(UPLOADS)
        ],
    }


def write_tables(
    folder: Path, rows_by_table: Mapping[tables.Table, list[tuple]]
) -> str:
    """Write each table as Parquet with its rows in random order."""
    for table, rows in rows_by_table.items():
        shuffled = random.Random(0).sample(rows, len(rows))
        pq.write_table(arrow_table(table.schema, shuffled), table.path(str(folder)))
    return str(folder)


def _random_quantity(rng: random.Random) -> float | None:
    return rng.choices([rng.randint(-8, 160) / 4, None, math.nan], [96, 2, 2])[0]


def _generate_lines(
    rng: random.Random, count: int, first_day: int, last_day: int
) -> list[tuple]:
    rows = []
    for _ in range(count):
        date = day(rng.randint(first_day, last_day)) if rng.random() > 0.02 else None
        rows.append(
            (
                date,
                *rng.choice(3 * SERIES + UNMATCHED_SERIES[:4]),
                _random_quantity(rng),
            )
        )
    return rows


def _generate_history(rng: random.Random) -> list[tuple]:
    rows = [
        *series(1, 1, [20.0 + 5 * (n % 7) + rng.randint(0, 3) for n in range(N_DAYS)]),
        *series(1, 2, [5.0] * N_DAYS),
        *series(1, 3, [float(n) for n in range(40)]),
        *series(2, 1, [rng.choice([0.0] * 9 + [300.0]) for _ in range(N_DAYS)]),
        *rng.sample(series(2, 2, [_random_quantity(rng) for _ in range(N_DAYS)]), 250),
        *series(3, 3, [-rng.randint(1, 9) + 0.1 for _ in range(N_DAYS)])[300:],
        *series(
            -4, 4, [rng.choice([9.0, 10.0, 11.0] * 9 + [90.0]) for _ in range(N_DAYS)]
        )[200:],
        *series(5, 5, [0.0]),
        *series(6, 6, [None, math.nan]),
        *[(None, 7, 7, float(n)) for n in range(35)],
        *series(8, 8, [1.0, 4.0, 2.0] * 130)[::43],
        *series(None, 1, [100.0] * 40),
        *series(1, None, [1.0, None]),
        *series(LARGE_ID, LARGE_ID, [_random_quantity(rng) for _ in range(N_DAYS)])[
            320:
        ],
        (None, 2, 2, 12.0),
    ]
    # Simulate data skew: one series holds a third of all rows, on a few repeated dates.
    skewed_dates = [
        day(rng.choice([10, 305, 330, 331, 399])) for _ in range(len(rows) // 2)
    ]
    return rows + [(date, LARGE_ID, 1, _random_quantity(rng)) for date in skewed_dates]


def _generate_requests(rng: random.Random) -> list[tuple]:
    dates = [day(n) for n in range(N_DAYS, N_DAYS + 35) if n % 9] + [
        day(0),
        day(331),
        None,
    ]
    rows = [(date, *key) for key in SERIES + UNMATCHED_SERIES for date in dates]
    rows += rows[:40] + [rows[0]] * 300
    return [
        (rng.choices([LARGE_ID + n, 7, None], [90, 8, 2])[0], *row)
        for n, row in enumerate(rows)
    ]


def _generate_reports(rng: random.Random) -> list[tuple]:
    rows = _generate_lines(rng, 500, N_DAYS - 3, N_DAYS + 20) + _generate_lines(
        rng, 40, 0, N_DAYS
    )
    rows.append((day(3), 1, 2, 5.0))
    report_ids = rng.sample(range(10_000), len(rows))
    reports = [
        (n, timestamp_at_hour(rng.randint(800, 830) + 0.5), *row)
        for n, row in zip(report_ids, rows)
    ]
    return reports + reports[:30] + [reports[0]] * 250
