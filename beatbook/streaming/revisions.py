"""Streaming tables that track the latest version of each report under out-of-order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import ARREST, CRIME, UPDATE_ORDER
from beatbook.functions.times import try_parse_date
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import lookup_join, with_keys_of
from beatbook.operators.keys import get_latest_per_key
from beatbook.sources.downloads import read_updates
from beatbook.sources.tables import KeyedTable
from beatbook.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    read_update_stream,
    replay,
)

# A crime is late if it was first received more than this many days after it occurred.
LATE_AFTER_DAYS = 7

_AREA_DAY_KEYS = ["area_name", "occurred_on"]
_ENTRY_TYPE = (
    "struct<received_at: timestamp_ntz, update_id: bigint, area_name: string, occurred_on: date,"
    " first_received_on: date>"
)
_LEDGER_SCHEMA = f"dr_no bigint, entry {_ENTRY_TYPE}, replaced {_ENTRY_TYPE}"
_COUNTS_SCHEMA = "area_name string, occurred_on date, crimes bigint, late_crimes bigint"


def upsert_arrests(spark: SparkSession, inbox: str, folder: str) -> KeyedTable:
    """Upsert the latest full record and `versions` count of each arrest with a non-null ID.

    The latest version is resolved from streaming state, so each micro-batch writes the affected
    arrests without reading the target table.
    """
    updates_df = read_update_stream(spark, inbox, ARREST).filter(
        "report_id IS NOT NULL"
    )
    latest_df = get_latest_per_key(
        deduplicate_stream(updates_df, "update_id"),
        ARREST.key,
        UPDATE_ORDER,
        "count(*) AS versions",
        "min(received_at) AS first_received_at",
    )
    arrests = KeyedTable(spark, f"{folder}/arrests", [ARREST.key]).create_if_absent(
        latest_df.schema
    )
    run_available_now(latest_df, folder, arrests.upsert, mode="update")
    return arrests


def stream_arrest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each arrest in the update stream."""
    arrests_df = replay(upsert_arrests, read_updates(spark, data_dir, ARREST)).read()
    detail_columns = ("area_name", "age", "charge", "disposition_description")
    return arrests_df.selectExpr(
        "report_id",
        "update_id",
        "received_at",
        *detail_columns,
        "versions",
        "first_received_at",
    )


def count_daily_crimes(spark: SparkSession, inbox: str, folder: str) -> KeyedTable:
    """Maintain `crimes` and `late_crimes` per area and day, using each report's latest version.

    A revision can move a report to another day or area, or invalidate it, and streaming
    aggregations do not support retractions. A ledger table therefore stores each report's current
    `entry` and the one it `replaced`, which are used to correct the counts. Each micro-batch reads
    only the ledger pages near its own report numbers. A day whose last report is retracted keeps
    its row with a count of 0.
    """
    ledger = KeyedTable(spark, f"{folder}/ledger", [CRIME.key], sorted_by=CRIME.key)
    ledger.create_if_absent(_LEDGER_SCHEMA)
    counts = KeyedTable(spark, f"{folder}/counts", _AREA_DAY_KEYS).create_if_absent(
        _COUNTS_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> bool:
        is_new_batch = ledger.upsert(
            _compute_ledger_updates(ledger.read_near(batch_df), batch_df), batch_name
        )
        counts.upsert(
            _apply_count_deltas(counts.read(), ledger.read_load(batch_name)), batch_name
        )
        return is_new_batch

    run_available_now(
        read_update_stream(spark, inbox, CRIME).filter("dr_no IS NOT NULL"),
        folder,
        write_batch,
    )
    return counts


def _compute_ledger_updates(ledger_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return new ledger rows for the updated reports. Entries with a null date are not counted."""
    incoming_df = updates_df.selectExpr(
        "dr_no",
        *UPDATE_ORDER,
        "area_name",
        f"if({CRIME.valid}, {try_parse_date('date_occ')}, NULL) AS occurred_on",
        "date(received_at) AS first_received_on",
    )
    existing_df = with_keys_of(ledger_df, updates_df, ["dr_no"]).selectExpr(
        "dr_no", "entry", "entry.*"
    )
    merged_df = aggregate(
        union_all([existing_df, incoming_df]),
        ["dr_no"],
        f"max(struct({', '.join([*UPDATE_ORDER, *_AREA_DAY_KEYS])})) AS latest",
        "min(first_received_on) AS first_received_on",
        "max(entry) AS replaced",
    )
    return merged_df.selectExpr(
        "dr_no", "struct(latest.*, first_received_on) AS entry", "replaced"
    )


def _apply_count_deltas(counts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return updated counts for each area and day affected by the ledger changes."""
    signed_entries_df = changes_df.selectExpr(
        "stack(2, 1, entry, -1, replaced) AS (step, entry)"
    ).selectExpr("step", "entry.*")
    is_late = f"datediff(first_received_on, occurred_on) > {LATE_AFTER_DAYS}"
    deltas_df = aggregate(
        signed_entries_df.filter("occurred_on IS NOT NULL"),
        _AREA_DAY_KEYS,
        "sum(step) AS more",
        f"sum(if({is_late}, step, 0)) AS more_late",
    )
    return lookup_join(deltas_df, counts_df, _AREA_DAY_KEYS).selectExpr(
        *_AREA_DAY_KEYS,
        "coalesce(crimes, 0) + more AS crimes",
        "coalesce(late_crimes, 0) + more_late AS late_crimes",
    )


def stream_daily_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total and late-arriving crime counts per area from the update stream."""
    counts = replay(count_daily_crimes, read_updates(spark, data_dir, CRIME))
    return counts.read().filter("crimes > 0")
