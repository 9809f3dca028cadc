"""End-to-end CLI tests, from CSV downloads to job output."""

from __future__ import annotations

from pathlib import Path

import pytest

from beatbook.catalog import entry_points
from beatbook.cli import main
from beatbook.feeds import CRIME
from beatbook.sources.snapshots import get_latest_snapshot
from beatbook.sources.tables import Table
from tests.compare import collect_sorted_rows
from tests.rows import crime, update, write_csv, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


def beatbook(*args: object) -> int:
    return main([str(arg) for arg in args])


def test_list_prints_every_job_with_summary(capsys):
    assert beatbook("list") == 0
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(entry_points())
    assert "scorecard" in summaries["neighborhood_safety"]


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in entry_points() if f"`{name}`" not in readme] == []


def test_land_then_run_and_audit(spark, downloads, tmp_path, capsys):
    write_csv(downloads / "crime_current.csv", CRIME, [crime(3, part_1_2=3)])
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "result"
    assert beatbook("run", "clearance_rate", data_dir) == 1
    assert beatbook("land", downloads, data_dir) == 0
    assert beatbook("run", "clearance_rate", data_dir, "--output", output_dir) == 0
    assert collect_sorted_rows(spark.read.parquet(str(output_dir))) == [
        ("North", 2, 50.0)
    ]
    assert beatbook("audit", "crime", data_dir) == 0
    assert beatbook("audit", "crime", data_dir, "--era", "current") == 1
    assert "not_accepted in part_1_2 (1)" in capsys.readouterr().err


def test_rebuild_then_export_geojson(downloads, tmp_path):
    day = "03/01/2021 12:00:00 AM"
    write_csv(
        downloads / "crime_current.csv", CRIME, [crime(2, date_occ=day, date_rptd=day)]
    )
    assert beatbook("geojson", tmp_path / "published", tmp_path / "maps") == 1
    assert beatbook("rebuild", downloads, tmp_path / "published", "--month-first") == 0
    assert beatbook("geojson", tmp_path / "published", tmp_path / "maps") == 0
    features = "".join(path.read_text() for path in tmp_path.glob("maps/*/part-*"))
    assert "High Arrest Rate: 100%" in features
    assert features.count('"datetime_occ":"2021-03-01T12:00') == 2


def test_unparseable_download_preserves_live_snapshot(
    spark, downloads, tmp_path, capsys
):
    command = ("rebuild", downloads, tmp_path, "--database", "live", "--fixed-paths")
    assert beatbook(*command) == 0
    write_csv(downloads / "crime_current.csv", CRIME, [crime(2, date_occ="03/01/2021")])
    assert beatbook(*command) == 1
    assert "crime_current (1 of 1 valid rows are unusable)" in capsys.readouterr().err
    assert beatbook(*command, "--no-guard") == 1
    assert "1 of 2 crime rows are unreadable" in capsys.readouterr().err
    assert get_latest_snapshot(spark, tmp_path).read("curated_crime").count() == 2
    assert (
        spark.table("live.curated_crime").count()
        == spark.table("live.crime").count()
        == 2
    )


def test_stream_ingests_inbox_files(spark, tmp_path):
    rows = [update(1, "2025-01-01", crime(7))]
    write_parquet(tmp_path / "inbox" / "1.parquet", CRIME.update_columns, rows)
    assert beatbook("stream", "ingest", tmp_path / "inbox", tmp_path / "job") == 0
    assert collect_sorted_rows(
        Table(spark, tmp_path / "job" / "clean").read(), "dr_no"
    ) == [(7,)]
