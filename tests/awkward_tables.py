"""Generate small edge-case tables: ties, skewed keys, boundary values, unusual text and malformed CSV lines.

All data, including the deliberately corrupted text, is synthetic.
"""

import math
import random
from datetime import datetime, timedelta

from beatbook.sources.schemas import EXPORT_HEADER, INCIDENT_COLUMNS
from tests.helpers import date_text

# U+FF5E sorts before the bicycle emoji (U+1F6B2) by code point, but after it in UTF-16.
PRIMARY_TYPES = [
    "THEFT",
    "theft",
    "THEFT ",
    "",
    "NULL",
    "CAFÉ",
    "CAFÉ",
    "～",
    "\U0001f6b2",
    'A, "B"',
    "X",
    None,
]
TEXTS = [
    "STREET",
    " padded ",
    "",
    "NULL",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    '"',
    "#1",
    "地下",
    "x" * 30_000,
    None,
]
LINE_BREAKS = ["two\nlines", "two\r\nlines", "cr\r", "\n"]
INVALID_DATES = [
    None,
    "",
    "02/30/2024 01:00:00 AM",
    "02/29/1900 01:00:00 AM",
    "03/01/2024 13:00:00 PM",
    "03/01/2024 00:10:00 AM",
    "03/01/2024 01:00:60 AM",
    "3/1/2024 1:00:00 AM",
    " 03/01/2024 01:00:00 AM",
    "03/01/2024 01:00:00 AM approx",
    "03/01/202٤ 01:00:00 AM",
]
EDGE_CASE_DATES = [
    "02/29/2000 12:00:00 pm",
    "12/31/1969 11:59:59 Pm",
    "10/10/1582 12:00:00 AM",
    "12/01/9999 11:00:00 PM",
]
EDGE_CASE_CELLS = [
    "TRUE",
    "Y",
    "1",
    " 7",
    "+007",
    "-0",
    "1.5",
    ".5e-3",
    "1e",
    str(2**31),
    str(2**63),
    '""',
    "n/a",
]
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    ",",
    "ID",
    '"ID",x',
    "id,x",
    "IDx",
    "-- resumed --",
    "#note",
    '"',
    '1,"',
    '1,"a""',
]
# 02:30 on this date does not exist in the test session's time zone.
DST_GAP = datetime(2024, 3, 10, 2, 30)
TIME_OFFSETS = [
    timedelta(hours=hours, seconds=seconds)
    for hours in (0, 24, 168, 720)
    for seconds in (-1, 0, 0, 1)
]


def _random_timestamp(rng):
    return (
        DST_GAP
        + rng.choice(TIME_OFFSETS) * rng.choice((-1, 1))
        + rng.choice(TIME_OFFSETS) * rng.choice((0, 1, 5))
    )


def _record(rng, incident_id, texts=TEXTS):
    return {
        "incident_id": incident_id,
        "case_number": rng.choice(
            [None, "", f"C{rng.randrange(200)}", f"C{rng.randrange(200)}"]
        ),
        "date_text": (
            date_text(_random_timestamp(rng))
            if rng.random() < 0.85
            else rng.choice(INVALID_DATES + EDGE_CASE_DATES)
        ),
        "block": rng.choice(["HOT", "HOT", "hot", "", None, f"B{rng.randrange(40)}"]),
        "primary_type": rng.choice(PRIMARY_TYPES[:1] * 5 + PRIMARY_TYPES),
        "description": rng.choice(texts),
        "location_description": rng.choice(texts),
        "arrest": rng.choice([True, True, True, False, False, False, False, None]),
        "domestic": rng.choice([True, True, False, False, False, False, False, None]),
        "district": rng.choice([1, 1, 1, 2, 3, 0, -4, 2**31 - 1, None]),
        "x_coord": rng.choice(
            [
                None,
                -(2**31),
                *[rng.randrange(-12, 12) * 100 + 25_600] * 4,
                rng.randrange(-401, 401),
            ]
        ),
        "y_coord": rng.choice([None, 2**31 - 1, *[rng.randrange(-12, 12) * 100] * 6]),
        "incident_year": rng.choice(
            [2024, 2024, 2023, 2021, 2020, 9, -(2**31), 2**31 - 1, None]
        ),
        "updated_at": _random_timestamp(rng)
        + timedelta(microseconds=rng.choice((0, 0, 1, 999_999))),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_incidents(rng):
    records = [
        _record(
            rng, rng.choice([7, -1, *rng.sample(range(900), 8)]), TEXTS + LINE_BREAKS
        )
        for _ in range(1800)
    ]
    records.append({**_record(rng, 2**63 - 1), "date_text": "03/01/2024 01:00:00 AM\n"})
    return _add_duplicates(
        rng,
        list(
            {(row["incident_id"], row["updated_at"]): row for row in records}.values()
        ),
    )


def _generate_feed(rng, incidents):
    messages = []
    for message_id in rng.sample(range(10_000), 1200):
        record = _record(rng, rng.choice([7, *rng.sample(range(800, 1000), 3)]))
        if rng.random() < 0.1:
            existing = rng.choice(incidents)
            record.update(
                incident_id=existing["incident_id"], updated_at=existing["updated_at"]
            )
        change_kind = rng.choice(
            ["new"] * 5 + ["amend"] * 3 + ["withdraw", "NEW", "withdraw "]
        )
        messages.append(
            {"message_id": message_id, "change_kind": change_kind, **record}
        )
    return _add_duplicates(rng, messages)


def _quote_cell(cell):
    return '"' + cell.replace('"', '""') + '"'


def _generate_csv_line(rng):
    record = _record(rng, rng.randrange(10**10))
    record["updated_at"] = rng.choice(
        [date_text(record["updated_at"])] * 30 + INVALID_DATES
    )
    cells = [
        "" if record[column] is None else str(record[column])
        for column in INCIDENT_COLUMNS
    ]
    cells = [
        _quote_cell(cell) if set(cell) & set(',"') or rng.random() < 0.1 else cell
        for cell in cells
    ]
    if rng.random() < 0.3:
        cells[rng.randrange(len(cells))] = rng.choice(EDGE_CASE_CELLS)
    line = ",".join(cells)
    return rng.choice(
        [line] * 8
        + [
            line[: rng.randrange(len(line))],
            line + ",surplus",
            rng.choice(MALFORMED_LINES),
        ]
    )


def _generate_csv_lines(rng):
    file_names = [
        "a.csv",
        "a.csv",
        "_hidden.csv",
        "with space+%41.csv",
        "../up/x=1.csv",
        "007",
        "",
    ]
    file_lines = [
        (name, ",".join(EXPORT_HEADER)) for name in [*file_names, "only_header.csv"]
    ]
    file_lines += _add_duplicates(
        rng, [(rng.choice(file_names), _generate_csv_line(rng)) for _ in range(900)]
    )
    rows = [
        {"line_id": 3 * i, "file_name": name, "line_text": text}
        for i, (name, text) in enumerate(file_lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_legacy_incidents(rng, incidents):
    legacy_rows = [dict(row) for row in incidents if rng.random() < 0.9]
    for row in rng.sample(legacy_rows, 200):
        column = rng.choice(
            [
                "primary_type",
                "location_description",
                "arrest",
                "incident_year",
                "incident_id",
            ]
        )
        row[column] = _record(rng, rng.randrange(1200))[column]
    return legacy_rows


def _generate_runs(rng):
    durations = [10.0, 10.0, 10.0, 20.0, 20.0, 5.0, 0.0, -1.0, math.inf, math.nan, None]
    configs = [
        (sweep, name)
        for sweep in range(6)
        for name in ("logistic", "forest", "boosted", "Forest")[: sweep + 1]
    ]
    return [
        {
            "run_id": run_id,
            "sweep_id": sweep,
            "model_name": name,
            "train_order": rng.randint(1, 2),
            "started_at": DST_GAP,
            "train_seconds": rng.choice(durations),
        }
        for run_id, (sweep, name) in enumerate(configs)
    ]


def _generate_scores(rng):
    def random_score():
        cutoff = rng.randrange(101) / 100
        candidates = [
            cutoff,
            math.nextafter(cutoff, 0),
            math.nextafter(cutoff, 2),
            rng.random(),
            rng.random() * 1e-300,
        ]
        return rng.choice(candidates * 3 + [0.0, -0.0, 1.0, -1.0, math.nan, None])

    rows = [
        {
            "run_id": rng.choice([*range(2, 15), 14, 14, 14, 99]),
            "incident_id": rng.choice([7, 5000, *rng.sample(range(60), 5)]),
            "label": rng.choice([0, 0, 0, 1, 1, 1, 2, None]),
            "score": random_score(),
            "prediction": rng.choice([0, 0, 0, 1, 1, 1, -1, None]),
            "scored_at": _random_timestamp(rng),
        }
        for _ in range(1500)
    ]
    rows = _add_duplicates(rng, rows)
    base_rows = [row for row in rows if row["run_id"] == 14]
    rows += [{**row, "run_id": 15} for row in base_rows] + [
        {**row, "run_id": 16, "prediction": 0} for row in base_rows
    ]
    return rows + [{**row, "run_id": 17, "label": 0} for row in base_rows]


def generate_tables(seed=1):
    rng = random.Random(seed)
    incidents = _generate_incidents(rng)
    return {
        "incidents": incidents,
        "incident_feed": _generate_feed(rng, incidents),
        "incident_csv": _generate_csv_lines(rng),
        "legacy_incidents": _generate_legacy_incidents(rng, incidents),
        "model_runs": _generate_runs(rng),
        "model_scores": _generate_scores(rng),
    }
