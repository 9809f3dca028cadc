"""Check scalar SQL expressions against plain Python. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest

from beatbook.functions import csv_text, geo, metrics, numbers, text, times, vectors
from tests.rows import format_csv_line, create_df_from_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    """Evaluate a SQL expression for each input row or scalar, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_sql(sql, schema, rows):
        rows = (row if isinstance(row, tuple) else (row,) for row in rows)
        return (
            create_df_from_tuples(session, schema, rows)
            .selectExpr(f"{sql} AS v")
            .toArrow()["v"]
            .to_pylist()
        )

    return evaluate_sql


def round_half_up(value: Fraction, decimals: int) -> float:
    return math.floor(value * 10**decimals + Fraction(1, 2)) / 10**decimals


def test_parses_date_from_first_ten_characters(evaluate):
    cases = {
        "2020-02-29": date(2020, 2, 29),
        "2020-02-29 00:00:00": date(2020, 2, 29),
        "2020-02-291": date(2020, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2021-02-29", "2021-2-9", "2021", " 2021-02-09", "02/09/2021", "", None]
        ),
    }
    assert evaluate(times.try_parse_date("t"), "t string", cases) == list(
        cases.values()
    )


def test_csv_date_parser_accepts_month_first_format(evaluate):
    date_strings = ["02/09/2021 12:00:00 AM", "2021-02-09", "13/01/2021", "2/9/2021"]
    expected = [date(2021, 2, 9), date(2021, 2, 9), None, None]
    assert evaluate(times.try_parse_csv_date("t"), "t string", date_strings) == expected


def test_hhmm_to_minutes_handles_all_inputs_up_to_four_digits(evaluate):
    def to_minutes(hhmm):
        hours, minutes = divmod(int(hhmm), 100)
        return hours * 60 + minutes if minutes < 60 and int(hhmm) <= 2400 else None

    time_strings = [
        str(value).zfill(width) for width in range(1, 5) for value in range(10**width)
    ]
    assert evaluate(times.hhmm_to_minutes("t"), "t string", time_strings) == list(
        map(to_minutes, time_strings)
    )


def test_hhmm_to_minutes_returns_null_for_malformed_input(evaluate):
    time_strings = ["", "00930", "+930", "-1", " 930", "930\n", "9:30", "９３０", None]
    assert evaluate(times.hhmm_to_minutes("t"), "t string", time_strings) == [
        None
    ] * len(time_strings)


def test_times_roll_over_at_2400_and_ignore_daylight_saving(evaluate):
    cases = {
        ("2020-12-31", "2400"): datetime(2021, 1, 1),
        ("2020-02-28 00:00:00", "2400"): datetime(2020, 2, 29),
        ("2021-03-14", "0230"): datetime(2021, 3, 14, 2, 30),
        ("1969-12-31", "130"): datetime(1969, 12, 31, 1, 30),
        ("2021-03-14", None): None,
        (None, "0230"): None,
    }
    assert evaluate(times.event_time("d", "t"), "d string, t string", cases) == list(
        cases.values()
    )


def test_week_and_month_starts_across_unix_epoch(evaluate):
    days = [date(1969, 11, 20) + timedelta(n) for n in range(80)]
    date_strings = [str(day) for day in days]
    week_starts = evaluate(
        times.week_start(times.to_week_index("date(d)")), "d string", date_strings
    )
    month_starts = evaluate(
        times.month_start(times.to_month_index("date(d)")), "d string", date_strings
    )
    assert week_starts == [day - timedelta(day.weekday()) for day in days]
    assert month_starts == [day.replace(day=1) for day in days]


def test_number_parser_rejects_non_digits_and_overflow(evaluate):
    values = ["07", "32767", "32768", " 7", "+7", "7.0", "NA", ""]
    sql = numbers.try_parse_number("t", numbers.DIGITS_PATTERN, "smallint")
    assert evaluate(sql, "t string", values) == [7, 32767] + [None] * 6


def test_floats_must_be_finite(evaluate):
    values = [1.5, 1e39, math.inf, -math.inf, math.nan]
    assert (
        evaluate(numbers.fitting("v", "float"), "v double", values)
        == [1.5] + [None] * 4
    )


def test_grid_cells_round_half_away_from_zero(evaluate):
    degrees = [
        base + n * 0.00005 for base in (0, 35.4, -115.7) for n in range(-500, 500)
    ]
    expected = [
        int(Decimal(value * 10_000).quantize(1, ROUND_HALF_UP)) for value in degrees
    ]
    assert evaluate(geo.cell("v"), "v double", degrees) == expected


def test_distance_km_for_quarter_of_equator(evaluate):
    actual = evaluate(geo.distance_km("0", "0", "0", "lon"), "lon double", [90.0])
    assert actual == [pytest.approx(6371 * math.pi / 2)]


def test_metric_rounding_matches_exact_arithmetic(evaluate):
    counts = list(product(range(0, 260), (2, 7, 8, 16, 160, 399, 800, 1999)))
    schema = "a bigint, b bigint"
    assert evaluate(metrics.arrest_ratio("a", "b"), schema, counts) == [
        round_half_up(Fraction(a + 1, b + 1), 3) for a, b in counts
    ]
    assert evaluate(metrics.clearance_percent("a", "b"), schema, counts) == [
        round_half_up(Fraction(100 * a, b), 2) for a, b in counts
    ]
    assert evaluate(metrics.weighted_safety_score("3", "a", "b"), schema, counts) == [
        round_half_up(Fraction(12, 10) + Fraction(6 * a, 10 * b), 2) / 1000
        for a, b in counts
    ]


def test_clearance_percent_handles_trillion_row_counts(evaluate):
    counts = [(10**12, 3 * 10**12)]
    assert evaluate(
        metrics.clearance_percent("a", "b"), "a bigint, b bigint", counts
    ) == [33.33]


def test_caption_rounding_matches_python_percent_format(evaluate):
    ratios = [n / 1000 for n in range(3000)]
    expected = [f"Low Arrest Rate: {ratio:.0%}" for ratio in ratios]
    assert (
        evaluate(metrics.format_marker_caption("low", "r"), "r double", ratios)
        == expected
    )


def test_address_key_normalizes_only_spaces_and_ascii_case(evaluate):
    cases = {
        "  1   main st ": "1 MAIN ST",
        "é straße": "é STRAßE",
        "\ta": "\tA",
        "  ": None,
    }
    assert evaluate(text.address_key("t"), "t string", cases) == list(cases.values())


@pytest.mark.parametrize("value", ["O'Darrow \\ x", 0.1, -7])
def test_sql_literals_round_trip(evaluate, value):
    assert evaluate(text.literal(value), "n int", [1]) == [value]


def test_array_literal_preserves_precision(evaluate):
    sql = vectors.array_literal([0.1 + 0.2, -1e-300], "array<double>")
    assert evaluate(f"{sql}[n]", "n int", [0, 1]) == [0.1 + 0.2, -1e-300]


def test_arbitrary_text_round_trips_through_csv(evaluate):
    rng = random.Random(0)
    columns = {"n": "int", "a": "string", "b": "string"}

    def random_field():
        return "".join(rng.choices('a ",\\\0\r\n#é😀￿', k=rng.randrange(4))) or None

    records = [{"n": n, "a": random_field(), "b": random_field()} for n in range(2000)]
    quoting_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    lines = [
        format_csv_line(record.values(), rng.choice(quoting_modes))
        for record in records
    ]
    assert (
        evaluate(csv_text.parse_strict_record("t", columns), "t string", lines)
        == records
    )


def test_malformed_csv_lines_parse_to_null(evaluate):
    lines = [
        "",
        "1",
        "1,a,b",
        '1,a"b',
        '1,"a"b',
        '1,"a',
        '1, "a"',
        "x,a",
        "2147483648,a",
        "1 ,a",
    ]
    sql = csv_text.parse_strict_record("t", {"n": "int", "a": "string"})
    assert evaluate(sql, "t string", lines) == [None] * len(lines)


def test_long_csv_field_is_not_truncated(evaluate):
    value = 'say "a, b" ' * 50_000
    sql = csv_text.parse_strict_record("t", {"a": "string"})
    assert evaluate(sql, "t string", [format_csv_line([value])]) == [{"a": value}]
