"""Data quality checks for rejected rows, key violations and duplicate incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import CRIME, FEEDS, Feed
from beatbook.functions.text import address_key
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import salted_lookup_join
from beatbook.operators.keys import row_fingerprint
from beatbook.plans.curation.tables import read_curated
from beatbook.sources.downloads import read_by_era
from beatbook.sources.scratch import materialize

# Reports that match on all of these columns are treated as the same incident.
INCIDENT_COLUMNS = ("datetime_occ", "crm_cd", "vict_age", "vict_sex", "address_key")


def count_rejected(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows that pass and fail the age and sex filter, per `era` and offence.

    A row that fails both checks counts towards `bad_age` and `bad_sex`, but only once as rejected.
    """
    return aggregate(
        raw_df,
        [
            f"concat('{feed.name}_', era) AS source_table",
            f"{feed.offence_code} AS offence_code",
        ],
        "count(*) AS input_rows",
        f"count_if({feed.valid}) AS kept",
        f"count_if(NOT {feed.valid}) AS rejected",
        f"count_if(NOT {feed.valid_age}) AS bad_age",
        f"count_if(NOT {feed.valid_sex}) AS bad_sex",
    )


def rejected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the age and sex filter excludes from the totals, per download and offence."""
    return union_all(
        count_rejected(read_by_era(spark, data_dir, feed), feed) for feed in FEEDS
    )


def find_key_violations(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Find null and duplicate report numbers in raw rows that have an `era` column.

    `versions` counts the distinct rows per report number, using a 128-bit fingerprint so that only
    narrow rows are shuffled. Keys are enforced after the age and sex filter, so `blocks_load` is
    true only if the key is still null or duplicated among the valid rows.
    """
    fingerprint_exprs = [
        f"{row_fingerprint(feed.raw, seed)} AS half_{seed}" for seed in (1, 2)
    ]
    versions_df = aggregate(
        raw_df,
        [f"{feed.key} AS report_no", *fingerprint_exprs],
        "count(*) AS n",
        "count_if(era = 'archive') AS archived",
        f"count_if({feed.valid}) AS valid",
    )
    key_counts_df = aggregate(
        versions_df,
        ["report_no"],
        "sum(n) AS row_count",
        "count(*) AS versions",
        "sum(archived) NOT IN (0, sum(n)) AS in_both_eras",
        "sum(valid) AS valid_rows",
    )
    return key_counts_df.filter("report_no IS NULL OR row_count > 1").selectExpr(
        f"'{feed.name}' AS feed",
        "*",
        "valid_rows > if(report_no IS NULL, 0, 1) AS blocks_load",
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each null or duplicate report number and whether it would abort a strict load."""
    return union_all(
        find_key_violations(read_by_era(spark, data_dir, feed), feed) for feed in FEEDS
    )


def find_duplicate_incidents(crimes_df: DataFrame) -> DataFrame:
    """Find curated crimes that share an incident, labelled with its lowest report number."""
    keyed_df = (
        crimes_df.selectExpr("*", f"{address_key('address')} AS address_key")
        .selectExpr("dr_no", *INCIDENT_COLUMNS)
        .dropna()
    )
    reports_df = materialize(keyed_df)
    incidents_df = aggregate(
        reports_df,
        INCIDENT_COLUMNS,
        "min(dr_no) AS incident_no",
        "count(*) AS group_size",
    ).filter("group_size > 1")
    return salted_lookup_join(
        reports_df, incidents_df, INCIDENT_COLUMNS, how="inner"
    ).drop(*INCIDENT_COLUMNS)


def double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents that were recorded more than once under different report numbers."""
    return find_duplicate_incidents(read_curated(spark, data_dir, CRIME))
