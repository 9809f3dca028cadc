"""Generate synthetic, deliberately corrupted data that is more adversarial than any real download.

Rows cluster in a few city blocks and weeks, so ties, exact time boundaries and chains are common.
Every column has nulls or edge cases, and the data is skewed to one report number and one location.
"""

from __future__ import annotations

import csv
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from beatbook.feeds import ARREST, CRIME, FEEDS, Feed
from beatbook.sources.downloads import LINE_COLUMNS
from tests.rows import arrest, crime, format_csv_line, write_parquet

_SKEWED_KEY = 2**40
_AREAS = {"01": "North", "02": 'Süd, "Old" Town', "3": "Docks"}
_VALID_TIMES = ("0", "45", "0230", "930", "1200", "1201", "2359", "2400")

# The date ranges cover a daylight saving transition, a leap day and year boundaries.
_START_DATES = (
    date(2018, 12, 20),
    date(2020, 2, 20),
    date(2021, 3, 5),
    date(2023, 12, 20),
)

_EDGE_CASE_DATES = (
    "2015-02-30",
    "2021-3-1",
    "03/01/2021",
    "0000-00-00",
    " 2021-03-01",
    "2021-03-01T9",
)
_EDGE_CASE_TIMES = (
    "2401",
    "1260",
    "60",
    "UNK",
    "12345",
    "-100",
    "+930",
    " 930",
    "930\n",
    "９３０",
)
_EDGE_CASE_VALUES = {
    "string": (
        "",
        " ",
        "m",
        "M ",
        "NA",
        "NORTH",
        "99999",
        'a,"b"',
        "straße é",
        "😀",
        "～",
    ),
    "int": (0, -1, 3, 99, 120, 121, 9999, 10_000, 32_767, 32_768, -(2**31), 2**31 - 1),
    "bigint": (0, -1, 2**63 - 1, -(2**63)),
    "double": (
        0.0,
        -0.0,
        30.0,
        40.0,
        -110.0,
        85.0,
        180.0,
        1e39,
        math.nan,
        math.inf,
        -math.inf,
    ),
}
_EDGE_CASE_CSV_FIELDS = (
    "12x",
    " 7",
    "+7",
    "1e3",
    "7.",
    "2147483648",
    'a"b',
    '"a"b',
    '"open',
    "1,2",
    "a\rb",
)


def write_fuzzed_tables(folder: Path, seed: int = 0) -> None:
    """Write a full set of fuzzed input tables to `folder`."""
    rng = random.Random(seed)
    for feed in FEEDS:
        archive, current = _generate_download(rng, feed, 900), _generate_download(
            rng, feed, 600
        )
        overlapping_rows = [
            row if rng.random() < 0.8 else _corrupt_row(rng, feed, row)
            for row in current[50:]
        ]
        downloads = {
            "archive": archive + current[:10],
            "current": current,
            "previous": overlapping_rows + _generate_download(rng, feed, 50),
        }
        for suffix, rows in downloads.items():
            write_parquet(folder / f"{feed.name}_{suffix}.parquet", feed.raw, rows)
        updates = _updates(rng, feed, 500)
        write_parquet(
            folder / f"{feed.name}_updates.parquet", feed.update_columns, updates
        )
    write_parquet(folder / "feed_lines.parquet", LINE_COLUMNS, _lines(rng))


def _generate_valid_row(rng: random.Random, feed: Feed, numbers: int) -> dict:
    choice = rng.choice
    report_id = _SKEWED_KEY if rng.random() < 0.1 else rng.randrange(numbers)
    event_date = choice(_START_DATES) + timedelta(rng.randrange(22))
    recorded_date = event_date + timedelta(choice((-1, 0, 0, 1, 3, 30, 31, 400)))
    area, area_name = choice(list(_AREAS.items()))
    lat_offset, lon_offset = (
        (0, 0) if rng.random() < 0.3 else (choice(range(160)), choice(range(160)))
    )
    location = {
        "area_name": area_name,
        "address": choice(
            (
                "1 MAIN ST",
                " 1  main st ",
                "2 Élm AV",
                "2 éLM av",
                f"{lat_offset} HILL RD",
            )
        ),
        "lat": round(35.4 + lat_offset * 0.00005, 5),
        "lon": round(-115.7 + lon_offset * 0.00005, 5),
    }
    if feed is ARREST:
        return arrest(
            report_id,
            arrest_date=str(event_date),
            arrest_time=choice(_VALID_TIMES),
            booking_date=f"{recorded_date} 00:00:00",
            booking_time=choice(_VALID_TIMES),
            booking_location=choice(("Desk A", "Desk B")),
            booking_location_code=choice((1, 2)),
            area_id=area,
            reporting_district=choice((101, 102, 103)),
            age=rng.randrange(80),
            charge_group_code=choice((1, 2, 3)),
            charge=choice(("459", "484(A)", "211")),
            **location,
        )
    return crime(
        report_id,
        date_occ=f"{event_date} 00:00:00",
        time_occ=choice(_VALID_TIMES),
        date_rptd=str(recorded_date),
        area=area,
        rpt_dist_no=choice((101, 102, 103)),
        crm_cd=choice((110, 110, 110, 120, 130, 140, 150, 160)),
        crm_cd_1=choice((110, 120)),
        mocodes=" ".join(
            rng.choices(("0101", "101", "0202", "0303", "0404", "é", ""), k=5)
        ),
        vict_age=choice((0, 17, 18, 30, 30, 30, 64, 65)),
        weapon_used_cd=choice((None, 400)),
        status=choice(("OP", "CA", None)),
        **location,
    )


def _corrupt_row(rng: random.Random, feed: Feed, row: dict) -> dict:
    """Return a copy of `row` with one column set to null or an edge-case value."""
    column = rng.choice([*feed.raw, "lat", "lon", "area_name", feed.key])
    edge_cases = _EDGE_CASE_VALUES[feed.raw[column]]
    edge_cases = (
        _EDGE_CASE_DATES
        if "date" in column
        else _EDGE_CASE_TIMES if "time" in column else edge_cases
    )
    return {**row, column: None if rng.random() < 0.3 else rng.choice(edge_cases)}


def _generate_row(rng: random.Random, feed: Feed, numbers: int = 4000) -> dict:
    row = _generate_valid_row(rng, feed, numbers)
    while rng.random() < 0.4:
        row = _corrupt_row(rng, feed, row)
    return row


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _generate_download(rng: random.Random, feed: Feed, num_rows: int) -> list[dict]:
    return _with_duplicates(rng, [_generate_row(rng, feed) for _ in range(num_rows)])


def _updates(rng: random.Random, feed: Feed, num_rows: int) -> list[dict]:
    def generate_received_at() -> datetime:
        seconds = rng.choice((0, 0, 0.5, 3599, 3600, 9000))
        return datetime(2021, 3, 9) + timedelta(5 * rng.randrange(12), seconds)

    rows = [
        {
            "update_id": update_id,
            "received_at": generate_received_at(),
            **_generate_row(rng, feed, numbers=200),
        }
        for update_id in range(num_rows)
    ]
    return _with_duplicates(rng, rows)


def _lines(rng: random.Random) -> list[dict]:
    files = {("crime", "empty.csv"): [""], ("other", "x.csv"): ["a,b", "1,2"]}
    files["arrest", "broken.csv"] = ['"Report ID,Age']
    for file_index, feed in enumerate([CRIME, ARREST] * 3):
        header = [
            rng.choice((name, name, name.upper(), "A B", "ab", "")) for name in feed.raw
        ]
        records = [_generate_csv_line(rng, feed) for _ in range(200)]
        files[feed.name, f"{file_index}.csv"] = [
            format_csv_line(header),
            *records,
            format_csv_line(feed.raw),
            "",
        ]
    lines = [
        {"feed": feed, "file_name": name, "line_no": line_no, "line_text": text}
        for (feed, name), file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _generate_csv_line(rng: random.Random, feed: Feed) -> str:
    quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
    values = list(_generate_row(rng, feed).values())
    if rng.random() < 0.7:
        return format_csv_line(values, quoting)
    values[rng.randrange(len(values))] = "@"
    return format_csv_line(values).replace("@", rng.choice(_EDGE_CASE_CSV_FIELDS))
