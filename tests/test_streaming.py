"""Tests for streaming jobs with late data and failures between the write and the checkpoint."""

from __future__ import annotations

import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from beatbook.feeds import ARREST, CRIME
from beatbook.operators.grouping import union_all
from beatbook.sources.tables import Table
from beatbook.streaming import cells, intake, matches, revisions
from tests.compare import collect_sorted_rows
from tests.rows import arrest, crime, update, write_parquet


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Write input batches and run a job, failing and restarting it after each of its writes."""
    original_append = Table.append

    def append_then_fail(table, rows, load=None):
        if original_append(table, rows, load):
            raise RuntimeError("killed before the checkpoint")
        return False

    monkeypatch.setattr(Table, "append", append_then_fail)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run_job(job, *batches):
        input_dirs = [tmp_path / f"inbox-{index}" for index in range(len(batches))]
        for input_dir, (columns, rows) in zip(input_dirs, batches):
            write_parquet(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet", columns, rows
            )
        for _attempt in range(4):
            try:
                return job(session, *map(str, input_dirs), str(tmp_path / "job"))
            except StreamingQueryException as exc:
                assert "killed before the checkpoint" in str(exc)
        raise AssertionError("the job keeps writing the same batch")

    return run_job


def make_crime_batch(*rows):
    return CRIME.update_columns, rows


def make_arrest_batch(*rows):
    return ARREST.update_columns, rows


def test_each_update_is_ingested_once(deliver):
    valid = update(1, "2025-01-01", crime(1))
    invalid = update(2, "2025-01-01", crime(1, time_occ="60"))
    deliver(intake.ingest_crime_updates, make_crime_batch(valid, invalid, valid))
    late = update(3, "2020-01-01", crime(None))
    clean, quarantine = deliver(
        intake.ingest_crime_updates, make_crime_batch(invalid, valid, late)
    )
    assert collect_sorted_rows(clean.read(), "update_id") == [(1,)]
    assert collect_sorted_rows(
        union_all([clean.read(), quarantine.read()]), "update_id", "outcome"
    ) == [
        (1, "accepted"),
        (2, "bad_time"),
        (3, "null_key"),
    ]


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    for index, mtime in enumerate([2_000_000_000, 1_000_000_000]):
        file = tmp_path / "inbox" / f"{index}.parquet"
        write_parquet(file, *make_crime_batch(update(index, "2025-01-01", crime(1))))
        os.utime(file, (mtime, mtime))
        clean, _ = intake.ingest_crime_updates(
            spark, str(file.parent), tmp_path / "job"
        )
    assert collect_sorted_rows(clean.read(), "update_id") == [(0,), (1,)]


def test_late_row_updates_audit_for_its_received_date(deliver):
    first = update(1, "2025-01-01", arrest(1))
    crimes = make_crime_batch(update(1, "2025-06-01", crime(1)))
    deliver(intake.audit_updates, crimes, make_arrest_batch(first))
    late = update(2, "2025-01-01 23:59", arrest(2, area_name=None))
    audit_df = deliver(
        intake.audit_updates, crimes, make_arrest_batch(first, late)
    ).read()
    assert collect_sorted_rows(audit_df.filter("column_name = 'area_name'")) == [
        ("arrest", date(2025, 1, 1), "area_name", 2, 1, False),
        ("crime", date(2025, 6, 1), "area_name", 1, 0, True),
    ]


def test_upsert_keeps_latest_version_when_updates_arrive_out_of_order(deliver):
    newer = update(1, "2025-03-01", arrest(7, charge=None))
    deliver(revisions.upsert_arrests, make_arrest_batch(newer))
    older = update(2, "2025-01-01", arrest(7, charge="459"))
    arrests_df = deliver(
        revisions.upsert_arrests, make_arrest_batch(older, newer)
    ).read()
    select_exprs = ("update_id", "charge", "versions", "month(first_received_at)")
    assert collect_sorted_rows(arrests_df, *select_exprs) == [(1, None, 2, 1)]
    assert set(ARREST.raw) < set(arrests_df.columns)


def test_revisions_reassign_and_retract_daily_counts(deliver):
    initial_updates = [
        update(report_no, "2021-03-20", crime(report_no)) for report_no in (1, 2, 3)
    ]
    deliver(revisions.count_daily_crimes, make_crime_batch(*initial_updates))
    revision_batch = make_crime_batch(
        update(4, "2021-04-01", crime(1, area_name=None)),
        update(5, "2021-04-01", crime(2, vict_sex="X")),
        update(6, "2021-03-08", crime(3, area_name="South")),
    )
    counts_df = deliver(revisions.count_daily_crimes, revision_batch).read()
    assert collect_sorted_rows(counts_df, "area_name", "crimes", "late_crimes") == [
        (None, 1, 1),
        ("North", 1, 0),
    ]


def test_matches_are_emitted_once_regardless_of_arrival_order(deliver):
    early_crime = update(1, "2025-01-31", crime(1))
    early_arrest = update(1, "2025-01-31", arrest(2))
    deliver(
        matches.match_updates,
        make_crime_batch(early_crime),
        make_arrest_batch(early_arrest),
    )
    matches_table = deliver(
        matches.match_updates,
        make_crime_batch(early_crime, update(2, "2025-01-31 00:00:01.5", crime(2))),
        make_arrest_batch(
            update(2, "2025-01-01", arrest(1)), update(3, "2024-12-31", arrest(1))
        ),
    )
    select_exprs = ("crime_update_id", "arrest_update_id", "lag_seconds")
    assert collect_sorted_rows(matches_table.read(), *select_exprs) == [
        (1, 2, -30 * 86_400),
        (2, 1, -1),
    ]


def test_ratio_layer_accumulates_counts_across_batches(deliver):
    deliver(
        cells.update_ratio_layer,
        (CRIME.raw, [crime(1), crime(2, lat=0.0)]),
        (ARREST.raw, []),
    )
    layer = deliver(
        cells.update_ratio_layer, (CRIME.raw, [crime(1)]), (ARREST.raw, [arrest(1)])
    )
    assert collect_sorted_rows(
        layer.read(), "lat_cell", "crimes", "arrests", "arrest_ratio"
    ) == [
        (0, 1, None, 0.5),
        (354_000, 2, 1, 0.667),
    ]


def test_late_row_merges_two_bursts(deliver):
    def make_batch(*days):
        return CRIME.raw, [crime(day, date_occ=f"2021-03-{day:02}") for day in days]

    select_exprs = ("day(first_at)", "day(last_at)", "reports")
    bursts = deliver(cells.update_bursts, make_batch(1, 4, 10, 11, 15, 25, 26))
    assert collect_sorted_rows(bursts.read(), *select_exprs) == [
        (1, 4, 2),
        (10, 11, 2),
        (25, 26, 2),
    ]
    bursts = deliver(cells.update_bursts, make_batch(7, 7, 18))
    assert collect_sorted_rows(bursts.read(), *select_exprs) == [
        (1, 11, 5),
        (15, 18, 2),
        (25, 26, 2),
    ]


def test_report_with_multiple_timestamps_counts_once_per_burst(deliver):
    def make_batch(*report_days):
        return CRIME.raw, [
            crime(report_no, date_occ=f"2021-03-{day:02}")
            for report_no, day in report_days
        ]

    select_exprs = ("day(first_at)", "day(last_at)", "reports")
    bursts = deliver(cells.update_bursts, make_batch((1, 1), (1, 4), (1, 10), (2, 11)))
    assert collect_sorted_rows(bursts.read(), *select_exprs) == [(10, 11, 2)]
    bursts = deliver(
        cells.update_bursts, make_batch((3, 7), (2, 11), (2, 14), (1, 20), (3, 20))
    )
    assert collect_sorted_rows(bursts.read(), *select_exprs) == [
        (1, 14, 3),
        (20, 20, 2),
    ]


def create_hot_key_updates(spark, updates_per_feed, days_apart):
    """Create updates one second apart for one report number, with arrests `days_apart` days after crimes."""
    offset_expr = f"make_dt_interval(int(id % 2) * {days_apart}, 0, 0, id div 2)"
    return matches.with_period(
        spark.range(2 * updates_per_feed).selectExpr(
            "if(id % 2 = 0, 'crime', 'arrest') AS feed",
            f"TIMESTAMP_NTZ '2025-01-01' + {offset_expr} AS received_at",
            *("id AS update_id", "7 AS report_no", "'' AS area_name", "'' AS charge"),
            "true AS is_new",
        ),
        days=30,
    )


@pytest.mark.parametrize("days_apart", [31, 90])
def test_hot_key_without_matches_completes_quickly(spark, days_apart):
    start_time = time.monotonic()
    assert (
        matches.find_new_matches(
            create_hot_key_updates(spark, 50_000, days_apart), days=30
        ).count()
        == 0
    )
    assert time.monotonic() - start_time < 60


def test_hot_key_matches_are_distributed_across_partitions(spark):
    matches_df = matches.find_new_matches(
        create_hot_key_updates(spark, 3000, 30), days=30
    )
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(
            matches_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 3000 * 3001 // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
