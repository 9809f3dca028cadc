"""Tests on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from beatbook.catalog import entry_points
from beatbook.errors import LayoutError
from beatbook.feeds import ARREST, CRIME
from beatbook.plans.events import read_crime_events
from beatbook.plans.trends.nowcast import nowcast
from tests.compare import collect_sorted_rows
from tests.rows import arrest, crime, create_events_df, write_downloads, write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on downloads where only the archives and the specified crime parts contain rows."""

    def run_job(name, crimes=(), arrests=(), **crime_parts):
        input_dir = write_downloads(tmp_path, {CRIME: crimes, ARREST: arrests})
        for part, rows in crime_parts.items():
            write_parquet(tmp_path / f"crime_{part}.parquet", CRIME.raw, rows)
        return entry_points()[name](spark, input_dir)

    return run_job


def test_drift_when_half_of_rows_change_value(run):
    archive, current = ([crime(1), crime(2, crm_cd=code)] for code in (None, 120))
    drift_df = run("era_drift", archive, [arrest(1)], current=current * 3)
    assert collect_sorted_rows(
        drift_df.filter("feed = 'crime' AND column_name IN ('crm_cd', 'address')")
    ) == [
        ("crime", "address", 0.0, 0.0, 0, 0),
        ("crime", "crm_cd", 0.5, 0.5, 1, 1),
    ]


def test_download_diff_compares_distinct_versions(run):
    previous = [crime(1), crime(2), crime(3), crime(4), crime(None)]
    current = [crime(1), crime(1), crime(3, lat=1.0, mocodes="")]
    current += [crime(4), crime(4, area="02"), crime(5)]
    assert collect_sorted_rows(
        run("download_diff", previous=previous, current=current)
    ) == [
        (2, "removed", 1, 0, None),
        (3, "changed", 1, 1, "mocodes,lat"),
        (4, "changed", 1, 2, None),
        (5, "added", 0, 1, None),
    ]


def test_imputes_coordinates_from_most_frequent_cell_per_address(run):
    geocoded = [
        crime(0, address="1 É ST", lat=lat) for lat in (36.0, 36.0, 35.00004, 30.0)
    ]
    missing_coords = [
        crime(n, address=a, lat=None)
        for n, a in enumerate([" 1  É st ", "1 é ST", "  "], 1)
    ]
    arrests = [arrest(0, address="1 É St", lat=35.0)]
    assert collect_sorted_rows(
        run("coordinate_repair", geocoded + missing_coords, arrests)
    ) == [
        ("crime", 1, "1 É ST", 35.0, -115.7, 2),
        ("crime", 2, "1 é ST", None, None, 0),
        ("crime", 3, None, None, None, 0),
    ]


def test_area_name_variants_map_to_canonical_name(run):
    crimes = [crime(1), crime(2), crime(3, area_name="NORTH ")]
    crimes += [crime(4, area="02", area_name="Dock")]
    arrests = [
        arrest(1, area_name="N Side"),
        arrest(9, area_id="02", area_name="Docks"),
    ]
    assert collect_sorted_rows(run("area_name_variants", crimes, arrests)) == [
        (1, "N Side", 0, 1, "North"),
        (1, "NORTH ", 1, 0, "North"),
        (1, "North", 2, 0, "North"),
        (2, "Dock", 1, 0, "Dock"),
        (2, "Docks", 0, 1, "Dock"),
    ]
    scorecard = collect_sorted_rows(run("harmonised_scorecard", crimes, arrests))
    assert [row[:4] for row in scorecard] == [
        ("Dock", 1, 1, 0.0),
        ("North", 3, 1, 33.33),
    ]


def test_clearance_is_adjusted_for_case_mix(run):
    crimes = [crime(n, area_name="Dock" if n < 4 else "North") for n in range(8)]
    crimes += [crime(8, crm_cd=120), crime(9, weapon_used_cd=1)]
    arrests = [arrest(n) for n in (0, 1, 2, 4, 8, 9)]
    assert collect_sorted_rows(run("case_mix_clearance", crimes, arrests)) == [
        ("Dock", 4, 3, 2.0, 1.5, 1.0),
        ("North", 6, 3, 4.0, 0.75, -1.0),
    ]


def test_nowcast_fills_missing_months_and_ignores_outlier_dates(spark):
    def make_reports(count, occurred_month, reported_month, **overrides):
        dates = {
            "date_occ": f"{occurred_month}-01",
            "date_rptd": f"{reported_month}-02",
        }
        return [crime(0, **dates, **overrides)] * count

    rows = make_reports(10, "2024-01", "2024-01") + make_reports(
        12, "2024-01", "2024-02"
    )
    rows += make_reports(2, "2024-01", "2024-01", area_name="Dock") + make_reports(
        8, "2024-02", "2024-02"
    )
    rows += make_reports(1, "2024-02", "2042-02") + make_reports(
        1, "2024-02", "2025-02"
    )
    nowcast_df = nowcast(create_events_df(spark, CRIME, rows), months=2)
    assert collect_sorted_rows(
        nowcast_df, "* EXCEPT (expected)", "round(expected, 2)"
    ) == [
        ("Dock", date(2024, 1, 1), 2, 1.0, 2.0),
        ("Dock", date(2024, 2, 1), 0, 0.5, 0.67),
        ("North", date(2024, 1, 1), 22, 1.0, 22.0),
        ("North", date(2024, 2, 1), 8, 0.5, 18.0),
    ]
    assert nowcast(create_events_df(spark, CRIME, [])).isEmpty()


def test_nowcast_backtest_has_lower_error_than_raw_counts(spark, large_sample):
    crimes_df = read_crime_events(spark, large_sample)
    backtest_rows = collect_sorted_rows(nowcast(crimes_df, date(2022, 6, 30), months=6))
    final_counts = Counter(
        {
            row[:2]: row[2]
            for row in collect_sorted_rows(nowcast(crimes_df, date(2024, 6, 30), 30))
        }
    )
    raw_sse, nowcast_sse = (
        sum((row[col_index] - final_counts[row[:2]]) ** 2 for row in backtest_rows)
        for col_index in (2, 4)
    )
    assert nowcast_sse < 0.7 * raw_sse


def test_empty_tables_are_profiled_and_rolled_up(run):
    profile = collect_sorted_rows(
        run("column_profile"), "* EXCEPT (source_table, column_name)"
    )
    assert profile == [(0, 0, 0, None, None, None)] * 106
    assert collect_sorted_rows(run("district_rollup")) == [
        ("city", None, None, 0, 0, 0, 0, 0, None)
    ]


def test_jobs_resolve_renamed_columns_by_position(spark, tmp_path):
    input_dir = write_downloads(tmp_path, {CRIME: [crime(1)], ARREST: [arrest(1)]})
    renamed_schema = {
        name.replace("vict_sex", "Victim Sex"): dtype
        for name, dtype in CRIME.raw.items()
    }
    row = dict(zip(renamed_schema, crime(2).values()))
    write_parquet(tmp_path / "crime_current.parquet", renamed_schema, [row])
    assert entry_points()["curated_crime"](spark, input_dir).count() == 2
    assert collect_sorted_rows(
        entry_points()["neighborhood_safety"](spark, input_dir), "total_crimes"
    ) == [(2,)]

    write_parquet(
        tmp_path / "crime_previous.parquet" / "1.parquet", renamed_schema, [row]
    )
    write_parquet(
        tmp_path / "crime_previous.parquet" / "2.parquet", CRIME.raw, [crime(3)]
    )
    with pytest.raises(LayoutError):
        entry_points()["download_diff"](spark, input_dir)
