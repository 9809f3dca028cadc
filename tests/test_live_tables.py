"""Check live tables after rejected, corrected and failed runs. Malformed dates are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from beatbook.errors import KeyViolationError, RejectedDownloadsError
from beatbook.feeds import ARREST, CRIME, ERAS, FEEDS
from beatbook.plans.publishing import monthly, stable_names
from beatbook.sources.snapshots import Run, get_latest_snapshot
from tests.compare import fetch_duckdb_rows, collect_sorted_rows
from tests.rows import arrest, crime, create_df, write_downloads

AREA_SUMMARY_QUERY = """
SELECT neighborhood, safety_score,
    (SELECT count(*) FROM curated_crime WHERE area_name = neighborhood),
    (SELECT count(*) FROM curated_crime WHERE area_name = neighborhood AND was_arrested),
    (SELECT count(*) FROM curated_arrest WHERE area_name = neighborhood)
FROM neighborhood_safety WHERE neighborhood IS NOT NULL
"""


def offer(spark, crimes, arrests):
    return {
        feed: {
            era: create_df(spark, feed.raw, rows)
            for era, rows in zip(ERAS, rows_per_era)
        }
        for feed, rows_per_era in ((CRIME, crimes), (ARREST, arrests))
    }


def test_rejected_run_reports_all_failures_and_can_be_retried(spark, tmp_path):
    rows_at_threshold = [*map(crime, range(19)), crime(None), crime(None, vict_sex="X")]
    valid_downloads = offer(
        spark, (rows_at_threshold, [crime(50)]), ([arrest(1)], [arrest(2)])
    )
    monthly.validate_and_publish_downloads(spark, valid_downloads, tmp_path, "april")

    rows_with_bad_date = [crime(None, date_occ="2021/03/01"), crime(51)]
    invalid_downloads = offer(
        spark, (rows_at_threshold, rows_with_bad_date), ([arrest(1)], [])
    )
    with pytest.raises(
        RejectedDownloadsError, match="arrest_current.*crime_current"
    ) as exc_info:
        monthly.validate_and_publish_downloads(
            spark, invalid_downloads, tmp_path, "may"
        )
    assert collect_sorted_rows(exc_info.value.verdicts) == [
        ("arrest_archive", 1, 0, True),
        ("arrest_current", 0, 0, False),
        ("crime_archive", 20, 1, True),
        ("crime_current", 2, 1, False),
    ]
    unusable_df = spark.read.parquet(f"{tmp_path}/runs/may/unusable_crime/attempt-1")
    assert collect_sorted_rows(unusable_df, "download", "reason") == [
        ("crime_archive", "null_key"),
        ("crime_current", "bad_value"),
    ]
    assert get_latest_snapshot(spark, tmp_path).run == "april"

    corrected_downloads = offer(
        spark, (rows_at_threshold, [crime(50), crime(51)]), ([arrest(1)], [arrest(2)])
    )
    monthly.validate_and_publish_downloads(spark, corrected_downloads, tmp_path, "may")
    assert get_latest_snapshot(spark, tmp_path).read("curated_crime").count() == 21
    with pytest.raises(RejectedDownloadsError, match="crime_archive"):
        monthly.validate_and_publish_downloads(
            spark, corrected_downloads, tmp_path, "may", max_unusable_share=0.049
        )


def test_views_and_stable_paths_reflect_only_successful_runs(
    spark, tmp_path, monkeypatch
):
    def publish(*report_ids):
        crimes = map(crime, report_ids)
        arrests = [arrest(1)]
        raw_dfs = {
            CRIME: create_df(spark, CRIME.raw, crimes),
            ARREST: create_df(spark, ARREST.raw, arrests),
        }
        stable_names.publish_to_stable_paths(
            monthly.publish_tables(Run(spark, tmp_path), raw_dfs)
        )

    def raise_key_violation(_df, key):
        raise KeyViolationError(key)

    publish(1)
    reader_session = spark.newSession()
    stable_names.register_views(reader_session, tmp_path, "town")
    assert collect_sorted_rows(reader_session.sql("SELECT dr_no FROM town.crime")) == [
        (1,)
    ]

    publish(2, 3)
    monkeypatch.setattr(monthly, "require_primary_key", raise_key_violation)
    with pytest.raises(KeyViolationError):
        publish(4)
    assert collect_sorted_rows(reader_session.sql("SELECT dr_no FROM town.crime")) == [
        (2,),
        (3,),
    ]
    stable_path_table = pq.read_table(stable_names.stable_path(tmp_path, "crime"))
    assert sorted(stable_path_table["dr_no"].to_pylist()) == [2, 3]


def test_reads_by_name_and_path_return_complete_snapshots(spark, awkward, tmp_path):
    archives = {
        feed: pq.read_table(f"{awkward}/{feed.name}_archive.parquet").to_pylist()
        for feed in FEEDS
    }
    result_df = stable_names.stable_name_publish(spark, awkward)
    for run_no, data_dir in enumerate(
        [write_downloads(tmp_path, archives), awkward], start=1
    ):
        expected = list(
            map(
                pytest.approx,
                fetch_duckdb_rows(data_dir, "neighborhood_safety", AREA_SUMMARY_QUERY),
            )
        )
        for read_by in ("name", "path"):
            run_df = result_df.filter(f"run_no = {run_no} AND read_by = '{read_by}'")
            assert collect_sorted_rows(run_df.drop("run_no", "read_by")) == expected
