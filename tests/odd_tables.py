"""Small input tables covering the edge cases their data contracts allow.

All rows, including the deliberately corrupted lines, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedgauge.functions.periods import DAY, date_range, utc
from feedgauge.sources import schemas
from tests.support import make_feed_row, make_message_row

SCHEMAS = {
    "feed_actions": schemas.FEED_ACTIONS,
    "message_actions": schemas.MESSAGE_ACTIONS,
    "log_export_lines": schemas.LOG_EXPORT_LINES,
    "unit_files": schemas.UNIT_FILES,
    "stored_cube": schemas.LEGACY_CUBE,
    "experiment_plan": schemas.EXPERIMENT_PLAN,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_USERS = [0, -1, 2**63 - 1, -(2**63), *range(1, 70)]
_TEXTS = [None, "", " ", "0", "iOS ", "ios", 'a,"b"', "two\nlines", "cr\rlf\r\n", "\\N"]
_TEXTS += ["\u00e9", "e\u0301", "\uffee", "\U0001f600", "x" * 500]
_EDGE_CASE_VALUES = {
    "gender": [None, 0, 2, -1],
    "age": [None, 0, 18, 19, 25, 35, 50, 51, 2**31 - 1, -(2**31)],
    "os": _TEXTS,
    "source": _TEXTS,
    "city": _TEXTS,
    "exp_group": [None, 0, 1, 2, 3, 7, -1],
}
_BOUNDARY_TIMES = [
    "00:00:00",
    "10:58:59.999999",
    "10:59:00",
    "11:15:00",
    "11:30:00",
    "11:45:00",
]
_BOUNDARY_TIMES += ["11:45:00.000001", "11:59:59.999999", "12:00:00", "23:59:59.5"]
_LOAD_DELAYS_SECONDS = [0] * 8 + [
    -3600,
    -0.5,
    900,
    900.000001,
    1800,
    1801,
    87_300,
    87_301,
    400_000,
    2_000_000,
]

_LOG_EXPORT_LINES = [
    ("feed", "1\t2023-01-01 00:00:00\tview\t1\t20\tiOS\tads\t2"),
    ("feed", "1\t2023-01-01 00:00:00\tview\t1\t20\tiOS\tads\t2"),
    ("feed", '-007\t2023-03-12 02:30:00\t\t\\N\t-0\t "x" \t\\N\t\\N'),
    (
        "feed",
        "9223372036854775807\t0001-01-01 00:00:00\tview\t1\t2147483647\tiOS\tads\t2",
    ),
    ("feed", "1\t1582-10-10 23:59:59\tview\t1\t20\tiOS\tads\t2"),
    ("feed", "9223372036854775808\t2023-01-01 00:00:00\tview\t1\t20\tiOS\tads\t2"),
    ("feed", "1\t2023-01-01 00:00:00\tview\t1\t2147483648\tiOS\tads\t2"),
    *(
        ("feed", f"1\t2023-01-01 00:00:00\tview\t1\t20\tiOS\tads\t{arm}")
        for arm in ("2\n", "+2", " 2", "", "2.0", "٢", "-")
    ),
    *(
        ("message", f"1\t2\t{time}\t1\t20\tiOS")
        for time in (
            "2024-02-29 23:59:59",
            "2023-02-29 00:00:00",
            "2023-01-01 24:00:00",
            "2023-01-01 23:59:60",
            "2023-1-1 00:00:00",
            "2023-01-01T00:00:00",
            "2023-01-01 00:00:00.5",
            "0000-00-00 00:00:00",
            "\\N",
            "",
        )
    ),
    ("message", "\\N\tx\t2023-01-01 00:00:00\t1\t20\tiOS"),
    ("message", "1\t\\N\t2023-01-01 00:00:00\t1\t20\t"),
    ("message", "1\t2\t2023-01-01 00:00:00\t1\t20\tiOS\t"),
    ("Feed", "1\t2023-01-01 00:00:00\tview\t1\t20\tiOS\tads\t2"),
    ("feed", ""),
    ("feed", None),
]

_HEADER = "exp_group,user_id,likes,views"
_UNIT_FILES = [
    (
        "a",
        f",{_HEADER},CTR\r\n0,1,1,1,4,x\r\n\r\n1,1,2,3,6,\r\n2,2,3,3,5,inf\r\n3,2,4,0,9,0\r\n",
    ),
    (
        "a",
        "views,likes,user_id,exp_group,views\n8,2,1,1,x\n9,2,1,1,x\n0,1,3,2,x\n7,7,5,2,x\n5,1,9,3,",
    ),
    (
        "a",
        f"{_HEADER}\n0,8,1,0\n{_HEADER}\n-1,1,1,1\n2147483648,1,1,1\n1,1,1\n1, 1,1,1\n \n1,7,1,2\r",
    ),
    ("b", f"{_HEADER}\n1,1,1,2\n1,2,2,4\n2,3,1,3\n2,9223372036854775807,0002,6"),
    ("", "exp_group,user_id,likes\n1,1,1"),
    ("c", f"\n{_HEADER}\n1,1,1,1"),
    ("c", _HEADER),
    ("c", ""),
    ("c", None),
]

_CUBE_ROWS = [
    ("2023-01-01", "age", "20", 5.0),
    ("2023-01-01", "age", "20", 5.0),
    ("2023-01-01", "age", "20.0", 7.0),
    ("2023-01-01", "age", "20.0.0", 2.0**53),
    ("2023-01-01", "os", "1.0", -0.0),
    ("2023-01-04", "gender", ".0", 1.0),
    ("2023-02-21", "gender", "1", 1.0),
    ("2023-01-01", "Age", "1", 1.0),
    *(
        ("2023-01-02", "os", "iOS", count)
        for count in (-1.0, 0.5, 2.0**53 + 2, float("inf"))
    ),
    *(
        (day, "os", "iOS", 1.0)
        for day in ("", "2023-02-30", "2023-1-5", " 2023-02-21", "a/b=c")
    ),
]

_EXPERIMENT_PLAN = [
    (1, 2, date(2023, 1, 1), date(2023, 1, 7)),
    (1, 2, date(2023, 1, 1), date(2023, 1, 7)),
    (0, 3, date(2022, 12, 1), None),
    (2, 2, date(2023, 1, 1), date(2023, 1, 7)),
    (0, 1, date(2023, 2, 5), date(2023, 1, 30)),
    (1, 99, date(2023, 1, 1), date(2023, 1, 7)),
    (99, 1, date(2023, 1, 1), date(2023, 1, 7)),
    (0, 1, date(2030, 1, 1), None),
]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return all input tables as lists of rows, keyed by table name."""
    static_rows = {
        "log_export_lines": [
            (row_id, *row) for row_id, row in enumerate(_LOG_EXPORT_LINES)
        ],
        "unit_files": [(row_id, *row) for row_id, row in enumerate(_UNIT_FILES)],
        "stored_cube": [(*row, 1.0, 2.0, 3.0, 4.0, 5.0) for row in _CUBE_ROWS],
        "experiment_plan": [
            (row_id, *row) for row_id, row in enumerate(_EXPERIMENT_PLAN)
        ],
    }
    tables = {
        name: [dict(zip(SCHEMAS[name], row)) for row in rows]
        for name, rows in static_rows.items()
    }
    feed, messages = _generate_logs(random.Random(seed))
    return tables | {"feed_actions": feed, "message_actions": messages}


def write(output_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write each table to ``<name>.parquet`` in ``output_dir``."""
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, SCHEMAS[name])


def write_parquet(path: Path, rows: list[dict], schema: dict[str, str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def _generate_logs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate events at day, slot and run-time boundaries, with a two-week gap in January."""
    days = [
        *date_range("2022-12-10", "2023-01-15"),
        *date_range("2023-01-30", "2023-02-23"),
    ]
    feed, messages = [], []
    for _ in range(3000):
        user = 5 if rng.random() < 1 / 3 else rng.choice(_USERS)
        time = utc(f"{rng.choice(days[user % 30 :])} {rng.choice(_BOUNDARY_TIMES)}")
        loaded_at = time + timedelta(seconds=rng.choice(_LOAD_DELAYS_SECONDS))
        attributes = {"gender": user % 2, "age": 15 + user % 45, "exp_group": user % 4}
        attributes |= {
            "os": "iOS" if user % 3 else "Android",
            "city": "AB"[user % 5 < 2],
        }
        attributes |= {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.04
        }
        if user % 10 == 9 or (user % 10 != 8 and rng.random() < 0.3):
            receiver = rng.choice([None, user, 0, 1000, user ^ 1, user ^ 2])
            log = messages
            row = make_message_row(user, receiver, time, loaded_at, **attributes)
        else:
            action = rng.choice(
                ["view"] * 9 + ["like"] * 4 + [None, "", "View", " like"]
            )
            post = rng.choice([None, *range(16)])
            log = feed
            row = make_feed_row(
                user, time, action, loaded_at, post_id=post, **attributes
            )
        log.append(row)
        if rng.random() < 0.1:
            log.append(row | {"loaded_at": loaded_at + rng.choice([0, 30]) * DAY})
    return feed, messages
