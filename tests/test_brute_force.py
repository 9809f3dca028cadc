"""Tests for spatiotemporal jobs against brute-force references on synthetic boundary cases.

Reports are clustered on a few blocks and timestamped within a minute of midnight. Many pairs
therefore share a timestamp, or fall just inside or outside a one-day, one-week or two-week window,
across block and period boundaries.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, groupby, product
from statistics import fmean, pstdev, pvariance

import pytest

from beatbook.catalog import entry_points
from beatbook.feeds import ARREST, CRIME
from tests.compare import collect_sorted_rows
from tests.rows import arrest, crime, write_downloads

Report = namedtuple("Report", "number at y x offence codes booked")


def generate_reports(count, seed, candidate_ids):
    rng = random.Random(seed)
    for report_id in rng.sample(candidate_ids, count):
        year_start = datetime(rng.choice([2017, 2018, 2021, 2021, 2021]), 1, 1)
        occurred_at = year_start + timedelta(
            rng.randint(-20, 20), minutes=rng.choice([0, 0, 1, -1])
        )
        y, x = (origin + int(rng.triangular(0, 9, 1)) for origin in (35_398, -115_702))
        x += rng.choice([0, 0, 30])
        codes = rng.choices(["01", "1", "02", "A", "é", ""], k=rng.randint(0, 7))
        booked_at = occurred_at + timedelta(rng.randint(-1, 4))
        yield Report(
            report_id, occurred_at, y, x, rng.choice([110, 120, None]), codes, booked_at
        )


CRIMES = list(generate_reports(700, 0, range(700)))
ARRESTS = list(generate_reports(500, 1, range(1000)))
CRIME_COUNTS_BY_BLOCK = Counter((report.y, report.x) for report in CRIMES)


def position(report):
    return {"lat": (report.y + 0.4) / 1000, "lon": (report.x + 0.4) / 1000}


def near(a, b):
    return abs(a.y - b.y) <= 1 and abs(a.x - b.x) <= 1


def find_connected_components(nodes, is_linked):
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(is_linked(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [sum(adjacent, [node])]
    return components


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    def split_timestamp(timestamp, date_col, time_col):
        return {date_col: f"{timestamp:%Y-%m-%d}", time_col: f"{timestamp:%H%M}"}

    crimes = [
        crime(r.number, crm_cd=r.offence, mocodes=" ".join(r.codes), **position(r))
        | split_timestamp(r.at, "date_occ", "time_occ")
        | {"rpt_dist_no": r.y % 100}
        for r in CRIMES
    ]
    arrests = [
        arrest(r.number, booking_location_code=r.offence, **position(r))
        | split_timestamp(r.at, "arrest_date", "arrest_time")
        | split_timestamp(r.booked, "booking_date", "booking_time")
        for r in ARRESTS
    ]
    data_dir = write_downloads(
        tmp_path_factory.mktemp("crowded"), {CRIME: crimes, ARREST: arrests}
    )

    def assert_job_output(job_name, expected):
        actual = collect_sorted_rows(entry_points()[job_name](spark, data_dir))
        assert actual
        for actual_row, expected_row in zip(actual, sorted(expected), strict=True):
            assert list(actual_row) == [
                pytest.approx(v) if isinstance(v, float) else v for v in expected_row
            ]

    return assert_job_output


def test_near_repeat_counts(check):
    def expected_row(a):
        prior = [
            b for b in CRIMES if near(a, b) and a.at - timedelta(14) <= b.at < a.at
        ]
        return (
            a.number,
            a.at,
            len(prior),
            sum(a.offence == (b.offence or 0) for b in prior),
        )

    check("near_repeat_counts", map(expected_row, CRIMES))


def test_next_arrest_nearby(check):
    def expected_row(a):
        candidates = [
            b for b in ARRESTS if near(a, b) and a.at <= b.at <= a.at + timedelta(1)
        ]
        if not candidates:
            return a.number, a.at, None, None, None
        arrested_at, arrest_id = min((b.at, b.number) for b in candidates)
        return (
            a.number,
            a.at,
            arrest_id,
            (arrested_at - a.at) // timedelta(minutes=1),
            arrest_id == a.number,
        )

    check("next_arrest_nearby", map(expected_row, CRIMES))


def test_crime_series(check):
    def is_linked(a, b):
        return (
            a.offence == b.offence and near(a, b) and abs(a.at - b.at) <= timedelta(7)
        )

    components = find_connected_components(
        [report for report in CRIMES if report.offence], is_linked
    )
    series = (
        [report.number for report in component]
        for component in components
        if len(component) > 1
    )
    check(
        "crime_series",
        [
            (n, min(report_ids), len(report_ids))
            for report_ids in series
            for n in report_ids
        ],
    )


def test_hot_zones(check):
    hot_blocks = [
        block
        for block, count in CRIME_COUNTS_BY_BLOCK.items()
        if count * len(CRIME_COUNTS_BY_BLOCK) >= len(CRIMES)
    ]
    zones = find_connected_components(hot_blocks, lambda a, b: math.dist(a, b) < 2)
    totals = [
        (zone, len(zone), sum(map(CRIME_COUNTS_BY_BLOCK.get, zone))) for zone in zones
    ]
    check(
        "hot_zones",
        [
            (*b, CRIME_COUNTS_BY_BLOCK[b], *min(zone), *sums)
            for zone, *sums in totals
            for b in zone
        ],
    )


def test_mo_code_itemsets(check):
    baskets = [
        basket for report in CRIMES if (basket := sorted(set(report.codes) - {""}))
    ]
    itemset_counts = Counter(
        c for basket in baskets for n in range(1, 5) for c in combinations(basket, n)
    )

    def expected_row(codes):
        support = itemset_counts[codes] / len(baskets)
        independent_support = math.prod(
            itemset_counts[code,] / len(baskets) for code in codes
        )
        return (
            " ".join(codes),
            len(codes),
            itemset_counts[codes],
            support,
            support / independent_support,
        )

    check(
        "mo_code_itemsets",
        [
            expected_row(codes)
            for codes in itemset_counts
            if len(codes) > 1 and itemset_counts[codes] >= 5
        ],
    )


def test_significant_hot_blocks(check):
    log_counts = {
        block: math.log1p(count) for block, count in CRIME_COUNTS_BY_BLOCK.items()
    }
    n = len(log_counts)
    mean = fmean(log_counts.values())
    stddev = pstdev(log_counts.values())

    def expected_row(block):
        neighbourhood = [
            value for other, value in log_counts.items() if math.dist(block, other) < 2
        ]
        w = len(neighbourhood)
        z = (sum(neighbourhood) - w * mean) / (
            stddev * math.sqrt(w * (n - w) / (n - 1))
        )
        return (
            *block,
            CRIME_COUNTS_BY_BLOCK[block],
            w,
            z,
            "hot" if z > 1.96 else "cold" if z < -1.96 else "none",
        )

    check("significant_hot_blocks", map(expected_row, CRIME_COUNTS_BY_BLOCK))


def compute_yearly_hotspots():
    counts = defaultdict(Counter)
    for report in CRIMES:
        counts[report.at.year][report.y, report.x] += 1
    return counts, {
        year: [
            block
            for block, n in block_counts.items()
            if n * len(block_counts) >= 2 * block_counts.total()
        ]
        for year, block_counts in counts.items()
    }


def test_hotspot_persistence(check):
    _, hotspots = compute_yearly_hotspots()

    def expected_row(block):
        years = sorted(year for year in hotspots if block in hotspots[year])
        run_lengths = Counter(year - index for index, year in enumerate(years))
        return (
            *block,
            len(years),
            years[0],
            years[-1],
            max(run_lengths.values()),
            CRIME_COUNTS_BY_BLOCK[block],
        )

    check("hotspot_persistence", map(expected_row, set().union(*hotspots.values())))


def test_hotspot_hit_rate(check):
    counts, hotspots = compute_yearly_hotspots()

    def expected_row(year):
        prev_hits, hits = (
            sum(counts[y][block] for block in hotspots[year - 1])
            for y in (year - 1, year)
        )
        prev_total = counts[year - 1].total()
        total = counts[year].total()
        return (
            year,
            len(hotspots[year - 1]),
            prev_hits / prev_total,
            total,
            hits,
            hits / total,
        )

    check(
        "hotspot_hit_rate",
        [expected_row(year) for year in counts if hotspots.get(year - 1)],
    )


def test_crime_concentration(check):
    running_totals = list(
        accumulate(sorted(CRIME_COUNTS_BY_BLOCK.values(), reverse=True))
    )
    blocks_needed = (
        1 + sum(total * divisor < len(CRIMES) for total in running_totals)
        for divisor in (4, 2)
    )
    abs_diff_sum = sum(
        abs(a - b) for a, b in product(CRIME_COUNTS_BY_BLOCK.values(), repeat=2)
    )
    gini = abs_diff_sum / (2 * len(CRIME_COUNTS_BY_BLOCK) * len(CRIMES))
    check(
        "crime_concentration",
        [("North", len(CRIMES), len(CRIME_COUNTS_BY_BLOCK), *blocks_needed, gini)],
    )


def test_smoothed_heat_surface(check):
    density = defaultdict(lambda: [0.0, 0.0])
    for feed_index, reports in enumerate((CRIMES, ARRESTS)):
        for report, dy, dx in product(reports, range(-4, 5), range(-4, 5)):
            if dy**2 + dx**2 < 16:
                density[report.y + dy, report.x + dx][feed_index] += (
                    1 - (dy**2 + dx**2) / 16
                ) ** 2
    check(
        "smoothed_heat_surface",
        [(*b, c, a, (a + 1) / (c + 1)) for b, (c, a) in density.items()],
    )


def test_heat_tile_pyramid(check):
    tiles = defaultdict(lambda: [0, 0])
    for feed_index, reports in enumerate((CRIMES, ARRESTS)):
        for report, zoom in product(reports, range(11, 18)):
            lat, lon = position(report).values()
            mercator_y = (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2
            tiles[
                zoom, int(2**zoom * (lon + 180) / 360), int(2**zoom * mercator_y)
            ][feed_index] += 1
    check("heat_tile_pyramid", [(*tile, *counts) for tile, counts in tiles.items()])


def test_time_to_arrest(check):
    arrest_dates = {report.number: report.at.date() for report in ARRESTS}
    censor_date = max(report.at for report in CRIMES + ARRESTS).date()
    durations = {
        r.number: (arrest_dates.get(r.number, censor_date) - r.at.date()).days
        for r in CRIMES
    }
    arrest_counts = Counter(
        days
        for report_id, days in durations.items()
        if report_id in arrest_dates and days >= 0
    )
    expected, survival = [], 1.0
    for days in sorted(arrest_counts):
        at_risk = sum(duration >= days for duration in durations.values())
        survival *= 1 - arrest_counts[days] / at_risk
        expected.append(("North", days, at_risk, arrest_counts[days], survival))
    check("time_to_arrest", expected)


def test_booking_backlog_peaks(check):
    waits = sorted(
        (r.offence, r.at, r.booked) for r in ARRESTS if r.offence and r.booked > r.at
    )
    expected = []
    for (location, year), arrivals in groupby(
        waits, lambda wait: (wait[0], wait[1].year)
    ):
        arrival_times = [ts for _, ts, _ in arrivals]
        backlog = [
            sum(loc == location and start <= ts < end for loc, start, end in waits)
            for ts in arrival_times
        ]
        expected.append(
            (
                location,
                year,
                len(arrival_times),
                max(backlog),
                arrival_times[backlog.index(max(backlog))],
            )
        )
    check("booking_backlog_peaks", expected)


def test_weekly_spikes(check):
    weekly_counts = Counter(
        (r.y % 100, r.at.date() - timedelta(r.at.weekday())) for r in CRIMES
    )
    first_eligible_week = min(
        week_start for _, week_start in weekly_counts
    ) + timedelta(weeks=52)
    expected = []
    for (district, week_start), count in weekly_counts.items():
        baseline = [
            Fraction(weekly_counts[district, week_start - timedelta(weeks=n)])
            for n in range(1, 53)
        ]
        excess = max(0, count - sum(baseline) / 52)
        if (
            week_start >= first_eligible_week
            and count >= 3
            and excess**2 > 9 * pvariance(baseline)
        ):
            expected.append(
                (district, week_start, count, fmean(baseline), pstdev(baseline))
            )
    check("weekly_spikes", expected)
