"""Check that sketches and samples match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from string import ascii_lowercase, ascii_uppercase

import pytest

from beatbook.plans.maps.points import heat_point_sample, sample_points
from beatbook.plans.sketches import distinct_counts, distributions
from tests.compare import fetch_duckdb_rows, collect_sorted_rows


@pytest.fixture(params=["large_sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_address_counts_are_within_tolerance(spark, data):
    exact = fetch_duckdb_rows(
        data,
        "valid_crimes",
        """SELECT area_name, year(event_date) AS year, count(*), count(DISTINCT address)
        FROM valid_crimes WHERE area_name NOTNULL AND address NOTNULL AND event_date NOTNULL
        GROUP BY CUBE (area_name, year)""",
    )
    estimates = collect_sorted_rows(distinct_counts.approx_distinct_places(spark, data))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == [
        pytest.approx(row[3], rel=0.05, abs=2) for row in exact
    ]


def test_clearance_is_exact_below_sketch_capacity(spark, data):
    assert collect_sorted_rows(
        distinct_counts.approx_clearance(spark, data)
    ) == fetch_duckdb_rows(
        data,
        "valid_crimes",
        """SELECT year(event_date), count(DISTINCT dr_no), count(DISTINCT dr_no) FILTER (cleared)
        FROM valid_crimes WHERE dr_no NOTNULL AND event_date NOTNULL GROUP BY 1""",
    )


def test_clearance_is_within_tolerance_above_sketch_capacity(spark):
    crimes_df = spark.range(2_000_000).selectExpr(
        "'crime' AS feed", "id AS report_no", "DATE '2020-01-01' AS event_date"
    )
    arrests_df = spark.range(1_800_000, 3_000_000).selectExpr(
        "'arrest' AS feed", "id AS report_no"
    )
    sketches_df = distinct_counts.sketch_report_numbers(crimes_df, arrests_df)
    assert collect_sorted_rows(distinct_counts.estimate_clearance(sketches_df)) == [
        (2020, pytest.approx(2_000_000, rel=0.03), pytest.approx(200_000, rel=0.05))
    ]
    no_arrests_df = distinct_counts.estimate_clearance(
        sketches_df.filter("feed = 'crime'")
    )
    assert collect_sorted_rows(no_arrests_df, "cleared") == [(0,)]


def test_booking_quantiles_are_within_rank_error(spark, data):
    exact = fetch_duckdb_rows(
        data,
        "valid_arrests",
        """SELECT booking_location_code, list_sort(list(date_diff('minute', event_at, booked_at)))
        FROM valid_arrests WHERE booking_location_code NOTNULL AND booked_at >= event_at
        GROUP BY ROLLUP (booking_location_code)""",
    )
    estimates = collect_sorted_rows(distributions.approx_booking_quantiles(spark, data))
    assert [row[:2] for row in estimates] == [
        (location, len(delays)) for location, delays in exact
    ]
    for row, (_, delays) in zip(estimates, exact):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert estimate in delays
            assert bisect_right(delays, estimate) >= (quantile - 0.005) * len(delays)
            assert bisect_left(delays, estimate) <= (quantile + 0.005) * len(delays)


def test_finds_frequent_addresses_above_sketch_capacity(spark):
    address_expr = (
        "CASE WHEN id % 500 = 1 THEN 'Café' WHEN id % 1100 = 2 THEN 'RARE'"
        " WHEN id % 10 = 5 THEN ' 1  main st' ELSE string(id) END"
    )
    df = spark.range(300_000).selectExpr(
        "'crime' AS feed", f"explode(array({address_expr}, ' ', NULL)) AS address"
    )
    assert collect_sorted_rows(distributions.estimate_frequent_addresses(df)) == [
        ("crime", "1 MAIN ST", pytest.approx(30_000, abs=300), 300_000),
        ("crime", "CAFé", pytest.approx(600, abs=300), 300_000),
    ]
    assert distributions.estimate_frequent_addresses(
        df.filter("address IS NULL")
    ).isEmpty()


def test_finds_frequent_addresses_in_both_feeds(spark, data):
    exact = fetch_duckdb_rows(
        data,
        "raw_crimes raw_arrests",
        f"""SELECT feed, translate(regexp_replace(trim(address, ' '), ' +', ' ', 'g'),
            '{ascii_lowercase}', '{ascii_uppercase}'), count(*), sum(count(*)) OVER same::BIGINT
        FROM (SELECT 'crime' AS feed, address FROM raw_crimes
            UNION ALL SELECT 'arrest', address FROM raw_arrests)
        WHERE trim(address, ' ') <> '' GROUP BY 1, 2 WINDOW same AS (PARTITION BY feed)""",
    )
    estimates = collect_sorted_rows(distributions.approx_busiest_addresses(spark, data))
    estimates_by_key = {row[:2]: row[2:] for row in estimates}
    for feed, address, count, total in exact:
        if count >= 0.002 * total or (feed, address) in estimates_by_key:
            assert count >= 0.001 * total
            assert estimates_by_key.pop((feed, address)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
    assert not estimates_by_key


def test_sample_is_representative_of_each_area(spark, data):
    population = fetch_duckdb_rows(
        data,
        "curated_crime",
        "SELECT dr_no, area_name, lat, lon FROM curated_crime WHERE lat NOTNULL AND lon NOTNULL",
    )
    sample = collect_sorted_rows(heat_point_sample(spark, data))
    assert len({row[:4] for row in sample} & set(population)) == len(sample)
    for area in {row[1] for row in population}:
        area_population, area_sample = (
            [row for row in rows if row[1] == area] for rows in (population, sample)
        )
        assert len(area_sample) == min(len(area_population), 200)
        assert sum(row[4] for row in area_sample) == pytest.approx(len(area_population))
        for column in (0, 2, 3):
            population_values, sample_values = (
                sorted(row[column] for row in rows)
                for rows in (area_population, area_sample)
            )
            for value in sample_values:
                expected_rank = bisect_left(population_values, value) / len(
                    population_values
                )
                assert bisect_left(sample_values, value) / len(
                    sample_values
                ) == pytest.approx(expected_rank, abs=0.2)


def test_sample_is_independent_of_row_order(spark):
    crimes_df = spark.range(1000).selectExpr(
        "id AS dr_no", "id % 3 AS area_name", "0 lat", "0 lon"
    )
    reordered_df = crimes_df.orderBy(-crimes_df.dr_no).repartition(5)
    assert collect_sorted_rows(sample_points(crimes_df, 10)) == collect_sorted_rows(
        sample_points(reordered_df, 10)
    )
