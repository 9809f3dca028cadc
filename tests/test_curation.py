"""Test curation, and check the scorecard and map against a small hand-computed example."""

from __future__ import annotations

import math

import pytest

from beatbook.errors import CurationError
from beatbook.feeds import ARREST, CRIME, FEEDS
from beatbook.plans.curation.tables import (
    curate,
    curation,
    flag_arrested,
    write_curated,
)
from beatbook.plans.maps.ratios import map_markers, build_ratio_layer
from beatbook.plans.scorecards.areas import build_area_scorecard, neighborhood_safety
from beatbook.sources.downloads import read_feed
from beatbook.sources.tables import Table
from tests.compare import collect_sorted_rows
from tests.rows import arrest, crime, create_df

SQUARE_LOCATION = {"lat": 34.0522, "lon": -118.2437}
PARK_LOCATION = {"lat": 34.0625, "lon": -118.25}
UNKNOWN_LOCATION = {"area_name": "Quiet", "lat": 0.0, "lon": 0.0}

CRIMES = [
    crime(1, **SQUARE_LOCATION),
    crime(2, vict_age=0, **SQUARE_LOCATION),
    crime(3, vict_age=120, crm_cd_desc="ARSON", **PARK_LOCATION),
    crime(4, area_name="Solo", vict_age=40, lat=None, lon=None),
    crime(5, vict_age=20, crm_cd_desc=None, **UNKNOWN_LOCATION),
    crime(6, vict_age=40, **UNKNOWN_LOCATION),
    crime(7, vict_age=-1),
    crime(8, vict_age=121),
    crime(9, vict_sex="X"),
    crime(10, vict_age=None),
    crime(11, vict_sex=None),
]
ARRESTS = [
    arrest(1, age=20, **SQUARE_LOCATION),
    arrest(2, age=130, **SQUARE_LOCATION),
    arrest(4, area_name="Solo", age=50, lat=None),
    arrest(90, age=40, charge_group_description=None, **PARK_LOCATION),
    arrest(91, area_name="Dock", age=35, lat=33.75, lon=-118.28),
]


@pytest.fixture(scope="module")
def worked_case(spark):
    arrests_df = curate(create_df(spark, ARREST.raw, ARRESTS), ARREST)
    return (
        flag_arrested(curate(create_df(spark, CRIME.raw, CRIMES), CRIME), arrests_df),
        arrests_df,
    )


def test_only_valid_arrests_clear_a_crime(worked_case):
    crimes_df, _ = worked_case
    assert collect_sorted_rows(crimes_df, "dr_no", "was_arrested") == [
        (n, n in (1, 4)) for n in range(1, 7)
    ]


def test_scorecard_values_and_sort_order(worked_case):
    assert build_area_scorecard(*worked_case).collect() == [
        ("North", 3, 2, 33.33, 0.001, 2, 1, 50.0, 30.0),
        ("Quiet", 2, None, 0.0, 0.0, 1, None, 30.0, None),
        ("Dock", None, 1, None, None, None, 1, None, 35.0),
        ("Solo", 1, 1, 100.0, None, 1, 1, 40.0, 50.0),
    ]


def test_float_and_double_coordinates_map_to_same_cell(worked_case):
    select_exprs = ("* EXCEPT (normalized_ratio)", "round(normalized_ratio, 6)")
    assert collect_sorted_rows(build_ratio_layer(*worked_case), *select_exprs) == [
        ("Dock", 33.75, -118.28, None, 1, 2.0, 1.098612),
        ("North", 34.0522, -118.2437, 2, 1, 0.667, 0.511026),
        ("North", 34.0625, -118.25, 1, 1, 1.0, 0.693147),
        ("Quiet", 0.0, 0.0, 2, None, 0.333, 0.287432),
    ]


def test_markers_show_highest_and_lowest_arrest_rates(worked_case):
    assert collect_sorted_rows(
        map_markers(build_ratio_layer(*worked_case), count=1), "area", "marker"
    ) == [
        ("Dock", "High Arrest Rate: 200%"),
        ("Quiet", "Low Arrest Rate: 33%"),
    ]


def test_stored_scorecard_is_sorted_by_score_desc_nulls_last(spark, awkward):
    scores = [row.safety_score for row in neighborhood_safety(spark, awkward).collect()]
    sorted_scores = sorted(
        (score for score in scores if score is not None), reverse=True
    )
    assert scores == sorted_scores + [None] * (len(scores) - len(sorted_scores))


def test_rows_are_quarantined_with_first_matching_reason(spark):
    rows = [crime(1, vict_sex="m", time_occ="UNK"), crime(1)]
    rows += [crime(2, area="NA"), crime(2, area="NA"), crime(2)]
    rows += [crime(3)] * 3 + [crime(None)] * 2
    rows += [
        crime(4, time_occ="0930"),
        crime(4, time_occ="0930"),
        crime(4, time_occ="930"),
    ]
    raw_df = create_df(spark, CRIME.raw, rows)
    assert collect_sorted_rows(curate(raw_df, CRIME), "dr_no") == [(1,), (2,), (3,)]
    with curation(raw_df, CRIME) as (curated_df, quarantine_df):
        assert collect_sorted_rows(curated_df) == collect_sorted_rows(
            curate(raw_df, CRIME)
        )
        reason_counts = collect_sorted_rows(
            quarantine_df.groupBy("dr_no", "reason").count()
        )
    assert reason_counts == [
        (None, "copy", 1),
        (None, "null_key", 1),
        (1, "invalid_person", 1),
        (2, "bad_value", 2),
        (3, "copy", 2),
        (4, "copy", 1),
        (4, "key_conflict", 2),
    ]


def test_arrest_coordinates_must_be_finite(spark):
    rows = [arrest(1, lat=math.nan), arrest(2, lon=-math.inf), arrest(3, lat=1e300)]
    assert collect_sorted_rows(
        curate(create_df(spark, ARREST.raw, rows), ARREST), "report_id"
    ) == [(3,)]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_curated_and_quarantined_rows_reconcile_with_input(
    spark, awkward, tmp_path, feed
):
    raw_df = read_feed(spark, awkward, feed)
    curated_df = write_curated(raw_df, feed, tmp_path)
    quarantine_df = (
        Table(spark, tmp_path / f"{feed.name}_quarantine").read().drop("reason")
    )
    assert quarantine_df.exceptAll(raw_df).isEmpty()
    assert collect_sorted_rows(
        raw_df.exceptAll(quarantine_df), feed.key
    ) == collect_sorted_rows(curated_df, feed.key)


def test_failed_strict_load_preserves_existing_table(spark, tmp_path):
    def load(*rows):
        return write_curated(
            create_df(spark, ARREST.raw, rows), ARREST, tmp_path, strict=True
        )

    load(arrest(1), arrest(1, age=130))
    with pytest.raises(
        CurationError, match=r"bad_value \(1\), copy \(1\), null_key \(1\)"
    ):
        load(arrest(2), arrest(2), arrest(3, arrest_time="1260"), arrest(None))
    assert collect_sorted_rows(
        Table(spark, tmp_path / "arrest").read(), "report_id"
    ) == [(1,)]
