"""Check that merges are idempotent and independent of update batching and order."""

from __future__ import annotations

import pytest

from beatbook.feeds import ARREST, CRIME
from beatbook.plans.incremental.history import build_status_periods
from beatbook.plans.incremental.scorecard import IncrementalScorecard
from beatbook.plans.incremental.upserts import (
    merge_updates,
    init_upsert_table,
    init_arrest_flags,
    update_arrest_flags,
)
from beatbook.sources.tables import KeyedTable, Table
from tests.compare import collect_sorted_rows
from tests.rows import arrest, crime, create_events_df, create_df, update

BATCHES = {
    "old": [
        update(9, "2025-01-01", crime(1, status="OP")),
        update(2, "2025-01-01", crime(3)),
    ],
    "new": [
        update(3, "2025-02-01", crime(1, status=None)),
        update(4, "2025-01-01", crime(3, status="CA")),
        update(5, "2025-02-01", crime(None)),
    ],
}


@pytest.fixture
def stored_crimes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "crimes", ["dr_no"])
    rows = [
        crime(1, status="UR"),
        crime(1, status="SU"),
        crime(2),
        crime(2),
        crime(None),
    ]
    init_upsert_table(table, create_df(spark, CRIME.raw, rows))
    return table


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old", "new")])
def test_merge_keeps_latest_update_regardless_of_batch_order(
    spark, stored_crimes, tmp_path, order
):
    quarantine_table = Table(spark, tmp_path / "set-aside")
    for batch_name in order:
        updates_df = create_df(spark, CRIME.update_columns, BATCHES[batch_name])
        merge_updates(
            stored_crimes, updates_df, CRIME, quarantine_table, batch=batch_name
        )
    assert collect_sorted_rows(
        stored_crimes.read(), "dr_no", "status", "update_id", "outcome"
    ) == [
        (None, None, None, "kept"),
        (1, None, 3, "updated"),
        (2, None, None, "kept"),
        (2, None, None, "kept"),
        (3, "CA", 4, "inserted"),
    ]
    assert collect_sorted_rows(quarantine_table.read(), "update_id") == [(5,)]


def test_failed_merge_leaves_table_unchanged(spark, stored_crimes, tmp_path):
    original_rows = collect_sorted_rows(stored_crimes.read())
    updates_df = create_df(spark, CRIME.update_columns, BATCHES["old"]).repartition(2)
    failing_df = updates_df.selectExpr(
        "* EXCEPT (status)", "string(raise_error('lost task')) AS status"
    )
    with pytest.raises(Exception, match="lost task"):
        merge_updates(
            stored_crimes, failing_df, CRIME, Table(spark, tmp_path / "aside"), "old"
        )
    assert collect_sorted_rows(stored_crimes.read()) == original_rows


def test_flags_reflect_latest_arrest_version(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["dr_no"])
    crimes_df = create_events_df(
        spark, CRIME, [crime(1), crime(1), crime(2), crime(3), crime(None)]
    )
    init_arrest_flags(
        table, crimes_df, create_events_df(spark, ARREST, [arrest(1), arrest(3)])
    )
    newer = [
        update(1, "2025-02-01", arrest(1, age=130)),
        update(2, "2025-02-01", arrest(2)),
    ]
    older = [update(3, "2025-01-01", arrest(1)), update(4, "2025-01-01", arrest(77))]
    for batch in (newer, older, newer):
        update_arrest_flags(table, create_df(spark, ARREST.update_columns, batch))
        assert collect_sorted_rows(table.read(), "dr_no", "was_arrested") == [
            (1, False),
            (2, True),
            (3, True),
        ]


def test_refresh_matches_across_eras_and_excludes_removed_arrests(spark, tmp_path):
    IncrementalScorecard(spark, tmp_path).summarise_archives(
        create_events_df(spark, CRIME, [crime(1), crime(2), crime(2)]),
        create_events_df(spark, ARREST, [arrest(1), arrest(3)]),
    )
    job = IncrementalScorecard(spark, tmp_path)
    crimes_df = create_events_df(spark, CRIME, [crime(3)])
    for arrests, expected in (([arrest(1), arrest(2)], (4, 100.0)), ([], (2, 50.0))):
        scorecard_df = job.refresh(crimes_df, create_events_df(spark, ARREST, arrests))
        assert collect_sorted_rows(scorecard_df, "total_arrests", "clearance_rate") == [
            expected
        ]


def test_reverting_to_earlier_status_starts_new_period(spark):
    statuses = [
        ("09:00", "OP"),
        ("09:30", "OP"),
        ("11:00", "OP"),
        ("11:00", None),
        ("11:00", "OP"),
    ]
    rows = [
        update(update_id, f"2025-01-01 {update_time}", crime(1, status=status))
        for update_id, (update_time, status) in enumerate(statuses)
    ]
    periods_df = build_status_periods(create_df(spark, CRIME.update_columns, rows * 2))
    select_exprs = (
        "period_no",
        "status",
        "hour(valid_from)",
        "hour(valid_to)",
        "updates",
    )
    assert collect_sorted_rows(periods_df, *select_exprs) == [
        (1, "OP", 9, 11, 3),
        (2, None, 11, 11, 1),
        (3, "OP", 11, None, 1),
    ]
