"""Snapshot diffs between the previous and current monthly crime downloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import CRIME
from beatbook.operators.grouping import aggregate
from beatbook.plans.events import read_crime_events
from beatbook.sources.downloads import read_feed

_DOWNLOADS = ("previous", "current")


def _flag_presence(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct combination of `columns` with `in_old` and `in_new` flags."""
    combined_df = old_df.selectExpr(*columns, "true AS old").union(
        new_df.selectExpr(*columns, "false AS old")
    )
    return aggregate(
        combined_df, columns, "bool_or(old) AS in_old", "bool_or(NOT old) AS in_new"
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that were 'added', 'removed' or 'changed'.

    A key's *versions* are its distinct rows, so exact duplicates are ignored. If a key has exactly
    one version on each side, `changed_columns` lists the columns that differ. Only changed rows
    carry their values into the second shuffle.
    """
    key_not_null = f"{key} IS NOT NULL"
    value_columns = [name for name in old_df.columns if name != key]
    row_struct = f"struct({', '.join(value_columns)})"
    key_summary = aggregate(
        _flag_presence(
            old_df.filter(key_not_null), new_df.filter(key_not_null), old_df.columns
        ),
        [key],
        "count_if(in_old) AS old_versions",
        "count_if(in_new) AS new_versions",
        f"max(if(in_new, NULL, {row_struct})) AS gone",
        f"max(if(in_old, NULL, {row_struct})) AS come",
    )
    diff_exprs = ", ".join(
        f"if(gone.{name} <=> come.{name}, NULL, '{name}')" for name in value_columns
    )
    return key_summary.filter("gone IS NOT NULL OR come IS NOT NULL").selectExpr(
        key,
        "CASE WHEN old_versions = 0 THEN 'added' WHEN new_versions = 0 THEN 'removed'"
        " ELSE 'changed' END AS change_type",
        "old_versions",
        "new_versions",
        f"if(old_versions = 1 AND new_versions = 1, concat_ws(',', {diff_exprs}), NULL)"
        " AS changed_columns",
    )


def download_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crime reports added, removed or changed between two monthly downloads."""
    old_df, new_df = (
        read_feed(spark, data_dir, CRIME, download) for download in _DOWNLOADS
    )
    return diff_by_key(old_df, new_df, CRIME.key)


def find_restatements(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the areas and months whose report numbers differ between two crime event snapshots."""
    old_df, new_df = (
        df.filter("dr_no IS NOT NULL AND event_date IS NOT NULL").selectExpr(
            "area_name", "trunc(event_date, 'MONTH') AS month_start", "dr_no"
        )
        for df in (old_df, new_df)
    )
    return aggregate(
        _flag_presence(old_df, new_df, old_df.columns),
        ["area_name", "month_start"],
        "count_if(in_old) AS previous_count",
        "count_if(in_new) AS current_count",
        "count_if(NOT in_old) AS gained",
        "count_if(NOT in_new) AS lost",
    ).filter("gained > 0 OR lost > 0")


def restated_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current download's restatements of published crime counts per area and month."""
    return find_restatements(
        *(read_crime_events(spark, data_dir, download) for download in _DOWNLOADS)
    )
