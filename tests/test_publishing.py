"""Test the monthly rebuild and other loads and exports. The malformed CSV lines are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from beatbook.errors import (
    CurationError,
    EmptyDownloadError,
    LayoutError,
    RejectedDownloadsError,
)
from beatbook.feeds import ARREST, CRIME
from beatbook.plans.curation.tables import read_curated
from beatbook.plans.ingest.records import CRIME_RECORDS, load_lines
from beatbook.plans.maps.features import export_layers
from beatbook.plans.publishing import monthly
from beatbook.plans.publishing.exports import export_by_year
from beatbook.plans.publishing.loads import EraTable, append_download, load_download
from beatbook.sources.csv_files import CsvDialect
from beatbook.sources.downloads import land_downloads, read_feed, read_lines
from beatbook.sources.snapshots import Run, get_latest_snapshot
from beatbook.sources.tables import Table
from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.rows import (
    arrest,
    crime,
    format_csv_line,
    create_df,
    create_df_from_tuples,
    write_csv,
)


def test_failed_rebuild_resumes_and_is_superseded_by_next_run(
    spark, downloads, tmp_path, monkeypatch
):
    write_csv(
        downloads / "crime_current.csv",
        CRIME,
        [crime(2), crime(3, vict_sex="X"), "4,cut"],
    )
    with monkeypatch.context() as patch:
        patch.setattr(monthly, "map_markers", None)
        with pytest.raises(TypeError):
            monthly.rebuild(spark, downloads, tmp_path, "may")
    assert get_latest_snapshot(spark, tmp_path) is None

    may_snapshot = monthly.rebuild(spark, downloads, tmp_path, "may")
    may_run = Run(
        spark, tmp_path, "may", may_snapshot.datasets["curated_crime"]["inputs"]
    )
    assert (
        collect_sorted_rows(may_run.history().filter("attempt = 2"), "stage")
        == [("ratio_hotspots",)] * 2
    )
    assert collect_sorted_rows(
        may_run.read("rejected_crime"), "dr_no", "reason", "malformed_line"
    ) == [
        (3, "invalid_person", None),
        (4, "malformed", "4,cut"),
    ]

    write_csv(downloads / "crime_current.csv", CRIME, [])
    with pytest.raises(RejectedDownloadsError, match="crime_current"):
        monthly.rebuild(spark, downloads, tmp_path)
    monthly.rebuild(spark, downloads, tmp_path, max_unusable_share=None)
    assert collect_sorted_rows(
        get_latest_snapshot(spark, tmp_path).read("curated_crime"), "dr_no"
    ) == [(1,)]
    assert collect_sorted_rows(may_snapshot.read("curated_crime"), "dr_no") == [
        (1,),
        (2,),
    ]


def test_changed_download_is_rebuilt_under_same_run_and_view_names(
    spark, downloads, tmp_path
):
    for crimes in ([crime(2)], [crime(2), crime(3)]):
        write_csv(downloads / "crime_current.csv", CRIME, crimes)
        monthly.rebuild(spark, downloads, tmp_path, "may").create_views("city")
        assert spark.sql("SELECT dr_no FROM city.curated_crime").count() == 1 + len(
            crimes
        )
    landing_paths = tmp_path.glob("landed/runs/*/lines/*")
    parse_counts = Counter(path.parts[-3].split("-")[0] for path in landing_paths)
    assert parse_counts == Counter(
        crime_archive=1, crime_current=2, arrest_archive=1, arrest_current=1
    )


def test_strict_rebuild_publishes_nothing_on_curation_error(spark, downloads, tmp_path):
    write_csv(downloads / "arrest_current.csv", ARREST, [arrest(1)])
    with pytest.raises(CurationError, match="copy"):
        monthly.rebuild(spark, downloads, tmp_path, strict=True)
    assert get_latest_snapshot(spark, tmp_path) is None


def test_strict_rerun_fails_on_rows_quarantined_by_lenient_run(
    spark, downloads, tmp_path
):
    write_csv(downloads / "arrest_current.csv", ARREST, [arrest(None)])
    monthly.rebuild(spark, downloads, tmp_path, "may", max_unusable_share=None)
    with pytest.raises(CurationError, match="null_key"):
        monthly.rebuild(
            spark, downloads, tmp_path, "may", strict=True, max_unusable_share=None
        )


def test_rebuild_writes_nothing_if_files_or_columns_are_missing(
    spark, downloads, tmp_path
):
    with pytest.raises(FileNotFoundError, match="arrest_current.csv"):
        monthly.rebuild(spark, tmp_path, tmp_path)
    write_csv(downloads / "crime_current.csv", ARREST, [arrest(2)])
    with pytest.raises(LayoutError):
        monthly.rebuild(spark, downloads, tmp_path)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_ingestion_preserves_values(spark, tmp_path, multiline):
    addresses = [
        'a "b", c',
        "  padded ",
        "0045",
        "Lomá 😀",
        "back\\slash\\",
        "#1",
        '"',
        "NULL",
    ]
    rows = [
        crime(n, address=address)
        for n, address in enumerate(addresses + ["two\nlines"] * multiline)
    ]
    invalid_age_line = format_csv_line(crime(99, vict_age="old").values())
    write_csv(tmp_path / "crime_archive.csv", CRIME, [*rows, invalid_age_line])
    assert land_downloads(spark, tmp_path, tmp_path, CsvDialect(multiline)) == [
        "crime_archive"
    ]
    landed_df = read_feed(spark, tmp_path, CRIME, "archive")
    assert collect_sorted_rows(landed_df) == [tuple(row.values()) for row in rows]
    malformed_df = spark.read.parquet(f"{tmp_path}/malformed/crime_archive.parquet")
    assert collect_sorted_rows(malformed_df, "malformed_line") == [(invalid_age_line,)]


def test_rejected_lines_are_preserved_verbatim(spark, awkward, tmp_path):
    lines_df = read_lines(spark, awkward).filter("feed = 'crime' AND line_no > 1")
    accepted_df, rejected_df = load_lines(
        lines_df, CRIME_RECORDS, Table(spark, tmp_path)
    )
    assert collect_sorted_rows(rejected_df.drop("verdict")) == collect_sorted_rows(
        lines_df.join(accepted_df, "line_id", "anti")
    )
    assert collect_sorted_rows(rejected_df.select("verdict").distinct()) == [
        ("bad_shape",),
        ("bad_value",),
    ]


def test_append_preserves_existing_files_and_rejects_column_count_mismatch(
    spark, tmp_path
):
    table = Table(spark, tmp_path)
    download_df = create_df(spark, ARREST.raw, [arrest(1)])
    existing_files = load_download(table, download_df, ARREST).inputFiles()
    append_download(table, download_df, ARREST, "current")
    with pytest.raises(LayoutError):
        append_download(
            table, download_df.selectExpr("*", "1 AS extra"), ARREST, "wider"
        )
    assert set(existing_files) < set(table.read().inputFiles())
    assert table.read().count() == 2


def test_refresh_overwrites_only_current_era(spark, tmp_path):
    table = EraTable(spark, tmp_path, CRIME)
    for archive_id, current_id in ((1, 10), (2, 20)):
        table.ensure_archive(create_df(spark, CRIME.raw, [crime(archive_id)]))
        table.refresh(create_df(spark, CRIME.raw, [crime(current_id)]))
    with pytest.raises(EmptyDownloadError):
        table.refresh(create_df(spark, CRIME.raw, []))
    assert collect_sorted_rows(table.read(), "era", "dr_no") == [
        ("archive", 1),
        ("current", 20),
    ]


def test_export_by_year_round_trips_across_time_zones(spark, awkward, tmp_path):
    arrests = read_curated(spark, awkward, ARREST)
    export_by_year(spark, {ARREST: arrests.limit(5)}, tmp_path)
    export_by_year(spark, {ARREST: arrests}, tmp_path)
    other_tz_session = spark.newSession()
    other_tz_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    snapshot = get_latest_snapshot(other_tz_session, tmp_path)
    assert_tables_equal(
        snapshot.read("arrest").drop("event_year").toArrow(), arrests.toArrow()
    )
    partition_df = other_tz_session.read.parquet(
        f"{snapshot.folder('arrest')}/event_year=2020"
    )
    assert (
        partition_df.count() == arrests.filter("year(arrest_datetime) = 2020").count()
    )


def test_geojson_features_put_longitude_first(spark, tmp_path):
    layer_df = create_df_from_tuples(
        spark, "area string, lat double, lon double, n int", [('"É"', 35.5, -115, None)]
    )
    export_layers(spark, {"cells": layer_df}, tmp_path)
    geojson = "".join(
        path.read_text("utf-8") for path in Path(tmp_path, "cells").glob("part-*")
    )
    assert json.loads(geojson) == {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [-115.0, 35.5]},
        "properties": {"area": '"É"', "n": None},
    }
