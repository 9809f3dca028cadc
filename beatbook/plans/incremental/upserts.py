"""Upsert new and revised reports into stored tables.

Each stored row records the update that wrote it, and only a newer update replaces it. Merges are
therefore idempotent and independent of how updates are batched or ordered. A merge reads a few
narrow columns of the table and writes only the rows that change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import ARREST, CRIME, UPDATE_COLUMNS, UPDATE_ORDER, Feed
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import salted_lookup_join
from beatbook.operators.keys import get_latest_per_key
from beatbook.parallel import run_in_parallel
from beatbook.plans.curation.tables import flag_arrested
from beatbook.plans.events import read_arrest_events, read_crime_events
from beatbook.sources.deliveries import RoundRobinBatches
from beatbook.sources.downloads import read_feed, read_updates
from beatbook.sources.scratch import create_scratch_folder
from beatbook.sources.tables import KeyedTable, Table, create_scratch_table

_VERSION_EXPR = f"struct({', '.join(UPDATE_ORDER)})"
# Nulls sort first, so any update is newer than a row from the initial load.
_NULL_UPDATE_COLUMNS = [
    f"cast(NULL AS {dtype}) AS {name}" for name, dtype in UPDATE_COLUMNS.items()
]


def get_latest_updates(updates: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest update for each non-null report key."""
    return get_latest_per_key(
        updates.filter(f"{feed.key} IS NOT NULL"), feed.key, UPDATE_ORDER
    )


def init_upsert_table(table: KeyedTable, raw: DataFrame) -> None:
    """Initialise a table for `merge_updates` from a raw download, with `outcome` set to 'kept'."""
    table.replace(raw.selectExpr("*", *_NULL_UPDATE_COLUMNS, "'kept' AS outcome"))


def merge_updates(
    table: KeyedTable, updates: DataFrame, feed: Feed, quarantine: Table, batch: str
) -> None:
    """Upsert `updates` under the load ID `batch`, appending rows with a null key to `quarantine`.

    An update fully replaces all stored rows with its key. Its `outcome` is 'updated' if the key
    was in the initial load and 'inserted' otherwise.
    """
    key = feed.key
    stored_versions = aggregate(
        salted_lookup_join(
            table.read(), updates.select(key).distinct(), [key], how="left_semi"
        ),
        [key],
        f"max({_VERSION_EXPR}) AS stored_version",
        "bool_or(outcome <> 'inserted') AS downloaded",
    )
    changes = (
        get_latest_updates(updates, feed)
        .join(stored_versions, key, "left")
        .filter(f"stored_version IS NULL OR {_VERSION_EXPR} > stored_version")
        .selectExpr(
            *feed.raw,
            *UPDATE_COLUMNS,
            "if(downloaded, 'updated', 'inserted') AS outcome",
        )
    )
    run_in_parallel(
        table.spark,
        lambda: table.upsert(changes, load=batch),
        lambda: quarantine.append(updates.filter(f"{key} IS NULL"), load=batch),
    )


def crime_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into the current crimes in two batches and return the stored rows."""
    table = KeyedTable(spark, create_scratch_folder(spark, "crimes"), [CRIME.key])
    quarantine = create_scratch_table(spark, "unnumbered-updates")
    _, batch_source = run_in_parallel(
        spark,
        lambda: init_upsert_table(table, read_feed(spark, data_dir, CRIME, "current")),
        lambda: RoundRobinBatches(read_updates(spark, data_dir, CRIME), count=2),
    )
    for batch_id, updates in enumerate(batch_source.batches()):
        merge_updates(table, updates, CRIME, quarantine, batch=f"batch-{batch_id}")
    columns = (
        "dr_no",
        "date_occ",
        "area_name",
        "crm_cd",
        "mocodes",
        "vict_age",
        "premis_cd",
    )
    return table.read().selectExpr(*columns, "status", "update_id", "outcome")


def init_arrest_flags(table: KeyedTable, crimes: DataFrame, arrests: DataFrame) -> None:
    """Store `was_arrested` for each crime key, preserving its initial value as `flag_at_load`."""
    crime_keys = crimes.select(CRIME.key).dropna().distinct()
    flags = flag_arrested(crime_keys, arrests.select(ARREST.key).distinct())
    table.replace(
        flags.selectExpr("*", "was_arrested AS flag_at_load", *_NULL_UPDATE_COLUMNS)
    )


def update_arrest_flags(table: KeyedTable, arrest_updates: DataFrame) -> None:
    """Set each crime's flag from its latest arrest update: true if valid, false otherwise.

    Updates with unmatched keys are ignored, so the table's row count does not change.
    """
    validated = arrest_updates.selectExpr(
        ARREST.key, *UPDATE_ORDER, f"{ARREST.valid} AS valid"
    )
    stored = table.read().selectExpr(
        "dr_no", "flag_at_load", f"{_VERSION_EXPR} AS stored_version"
    )
    table.upsert(
        get_latest_updates(validated, ARREST)
        .withColumnRenamed(ARREST.key, "dr_no")
        .join(stored, "dr_no")
        .filter(f"{_VERSION_EXPR} > stored_version")
        .selectExpr("dr_no", "valid AS was_arrested", "flag_at_load", *UPDATE_COLUMNS)
    )


def late_arrest_flag_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crimes whose flag a late or revised arrest changed, with the update responsible."""
    table = KeyedTable(spark, create_scratch_folder(spark, "arrest-flags"), [CRIME.key])
    init_arrest_flags(
        table, read_crime_events(spark, data_dir), read_arrest_events(spark, data_dir)
    )
    update_arrest_flags(table, read_updates(spark, data_dir, ARREST))
    return table.read().filter("was_arrested <> flag_at_load").drop("flag_at_load")
