"""Check leads and crime counts around arrests against brute force on synthetic boundary cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from math import floor

import pytest

from beatbook.feeds import ARREST, CRIME
from beatbook.plans.patterns import leads
from beatbook.plans.patterns.deterrence import compare_around_arrests
from tests.compare import collect_sorted_rows
from tests.rows import arrest, crime, create_events_df, create_df_from_tuples

CASE_SCHEMA = "dr_no bigint, area_name string, crm_cd int, mocodes string, datetime_occ timestamp_ntz"


def create_cases_df(spark, cases):
    """Create a curated crimes DataFrame with even report numbers marked as cleared."""
    return create_df_from_tuples(spark, CASE_SCHEMA, cases).selectExpr(
        "*", "dr_no % 2 = 0 AS was_arrested"
    )


def find_leads_brute_force(cases, max_leads, max_days, min_shared, min_similarity):
    valid_cases = [
        (
            dr_no,
            (area, offence),
            set((codes or "").split(" ")) - {""},
            occurred_at.date(),
        )
        for dr_no, area, offence, codes, occurred_at in cases
        if None not in (area, offence, occurred_at)
    ]
    for dr_no, group, codes, day in (case for case in valid_cases if case[0] % 2):
        candidates = sorted(
            (
                -Fraction(len(codes & lead_codes), len(codes | lead_codes)),
                abs((day - lead_day).days),
                lead_no,
                codes & lead_codes,
            )
            for lead_no, lead_group, lead_codes, lead_day in valid_cases
            if lead_no % 2 == 0
            and lead_group == group
            and len(codes & lead_codes) >= min_shared
        )
        matches = [
            lead
            for lead in candidates
            if -lead[0] >= min_similarity and lead[1] <= max_days
        ]
        for rank, (neg_similarity, days_apart, lead_no, shared_codes) in enumerate(
            matches[:max_leads], start=1
        ):
            yield dr_no, rank, lead_no, len(shared_codes), float(
                -neg_similarity
            ), days_apart


@pytest.mark.parametrize(
    "limits", [(3, 365, 2, Fraction(1, 2)), (2, 1, 1, Fraction(1, 3))]
)
def test_leads_match_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(leads, "_LANE_SETS", 3)
    rng = random.Random(1)
    code_pool = [f"{code:04d}" for code in range(90)]

    def random_codes():
        short_codes = rng.choices(
            ["1", "01", "2", "3", "4", "5", "a\tb", ""], k=rng.randrange(7)
        )
        return rng.choice(
            [None, " ".join(rng.sample(code_pool, 60)), *[" ".join(short_codes)] * 8]
        )

    def random_timestamp():
        offset_days = rng.choice([-366, -365, -1, 0, 1, 364, 365, 366, 730])
        return datetime(1970, 1, 1, rng.choice([0, 23])) + timedelta(offset_days)

    cases = [
        (
            n,
            rng.choice(["N", "N", "N", "n", None]),
            rng.choice([1, 1, 1, 2, None]),
            random_codes(),
        )
        + (random_timestamp() if n % 25 else None,)
        for n in range(1_500)
    ]
    expected = list(find_leads_brute_force(cases, *limits))
    assert len(expected) > 300
    assert (
        collect_sorted_rows(leads.find_leads(create_cases_df(spark, cases), *limits))
        == expected
    )


def test_identical_cases_avoid_pairwise_comparison(spark):
    cases_df = spark.range(200_000).selectExpr(
        *("id AS dr_no", "'N' AS area_name", "1 AS crm_cd", "'1 2' AS mocodes"),
        *("timestamp_ntz '2021-03-01' AS datetime_occ", "id % 2 = 0 AS was_arrested"),
    )
    lead_counts_df = leads.find_leads(cases_df).groupBy("place", "lead_no").count()
    assert collect_sorted_rows(lead_counts_df) == [
        (1, 0, 100_000),
        (2, 2, 100_000),
        (3, 4, 100_000),
    ]


def test_crime_counts_around_arrests_match_brute_force(spark):
    rng = random.Random(2)

    def random_location():
        lat, lon = (start + rng.randrange(6) / 1000 for start in (35.4005, -115.7005))
        return {"lat": lat, "lon": lon, "area_name": rng.choice(["North", None])}

    def random_date():
        return str(
            date(2021, 3, 1) + timedelta(rng.choice([-29, -28, -1, 0, 1, 28, 29]))
        )

    report_ids = [None, 7, 7, 7, *range(8)]
    crimes = [
        crime(rng.choice(report_ids), date_occ=random_date(), **random_location())
        for _ in range(400)
    ]
    arrests = [
        arrest(
            rng.choice(report_ids),
            arrest_date=random_date(),
            charge_group_code=n,
            **random_location(),
        )
        for n in [1, None] * 100
    ]
    expected = defaultdict(Counter)
    for arrest_row in arrests:
        counts = expected[arrest_row["area_name"], arrest_row["charge_group_code"]]
        counts["arrests"] += 1
        for crime_row in crimes:
            cell_distance = max(
                abs(floor(1000 * arrest_row[x]) - floor(1000 * crime_row[x]))
                for x in ("lat", "lon")
            )
            date_diff = date.fromisoformat(crime_row["date_occ"]) - date.fromisoformat(
                arrest_row["arrest_date"]
            )
            is_same_report = (
                crime_row["dr_no"] is not None
                and crime_row["dr_no"] == arrest_row["report_id"]
            )
            if (
                cell_distance <= 3
                and 1 <= abs(date_diff.days) <= 28
                and not is_same_report
            ):
                zone = "near" if cell_distance <= 1 else "ring"
                period = "after" if date_diff.days > 0 else "before"
                counts[f"{zone}_{period}"] += 1

    expected["Remote", 1] = Counter(arrests=1)
    arrests.append(arrest(1, lat=39.0, area_name="Remote"))
    invalid_arrests = [arrest(1, lat=0.0), arrest(1, arrest_date="?")]
    result_df = compare_around_arrests(
        create_events_df(spark, CRIME, crimes),
        create_events_df(spark, ARREST, arrests + invalid_arrests),
    )
    count_columns = result_df.columns[2:]
    assert {
        row[:2]: Counter(dict(zip(count_columns, row[2:])))
        for row in collect_sorted_rows(result_df)
    } == expected


def test_empty_input_returns_empty_output(spark):
    assert leads.find_leads(create_cases_df(spark, [])).isEmpty()
    empty_dfs = (create_events_df(spark, feed, []) for feed in (CRIME, ARREST))
    assert compare_around_arrests(*empty_dfs).isEmpty()
