"""Data quality rules for raw crimes and arrests.

An audit evaluates every rule and returns the full report. Callers that must stop on a failed
rule pass the report to `enforce`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import AGE_BOUNDS, ARREST, CRIME, FEEDS, Feed
from beatbook.functions.geo import LAT_BOUNDS, LON_BOUNDS
from beatbook.operators import rules
from beatbook.operators.grouping import union_all
from beatbook.operators.keys import compute_key_stats
from beatbook.parallel import run_in_parallel
from beatbook.sources.downloads import read_feed
from beatbook.sources.scratch import create_scratch_folder
from beatbook.sources.tables import Table

# Offence codes have three or four digits; the offence class is 1 (serious) or 2.
OFFENCE_CODE_BOUNDS = (100, 9999)
OFFENCE_CODE_COLUMNS = ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")
OFFENCE_CLASSES = (1, 2)

# Nulls in a required column fail the audit; nulls in a monitored column are only counted.
CRIME_REQUIRED = (
    "date_rptd",
    "date_occ",
    "time_occ",
    "area_name",
    "crm_cd",
    "crm_cd_desc",
)
CRIME_MONITORED = ("vict_descent", "premis_desc", "status", "address", "lat", "lon")
ARREST_REQUIRED = ("arrest_date", "area_name", "descent_code")
ARREST_MONITORED = (
    "arrest_time",
    "area_id",
    "charge",
    "disposition_description",
    "address",
    "location_point",
)

RULES: dict[Feed, list[rules.Rule]] = {
    CRIME: [
        *rules.with_error_severity(
            rules.duplicates("dr_no"),
            *map(rules.nulls, CRIME_REQUIRED),
            rules.not_accepted("part_1_2", OFFENCE_CLASSES),
        ),
        *map(rules.nulls, CRIME_MONITORED),
        rules.zero("vict_age"),
        rules.out_of_range("vict_age", *AGE_BOUNDS),
        *(
            rules.out_of_range(column, *OFFENCE_CODE_BOUNDS)
            for column in OFFENCE_CODE_COLUMNS
        ),
        rules.populated("weapon_used_cd"),
        rules.distinct_count_rule("vict_sex"),
    ],
    ARREST: [
        *rules.with_error_severity(
            rules.duplicates("report_id"), *map(rules.nulls, ARREST_REQUIRED)
        ),
        *map(rules.nulls, ARREST_MONITORED),
        rules.zero("age"),
        rules.out_of_range("age", *AGE_BOUNDS),
        rules.outside_box("lat", *LAT_BOUNDS),
        rules.outside_box("lon", *LON_BOUNDS),
        rules.distinct_count_rule("sex_code"),
        rules.distinct_count_rule("arrest_type_code"),
    ],
}


@dataclass(frozen=True)
class AuditResult:
    """The result of every rule, and the distinct values of the coded columns."""

    report: DataFrame
    values: DataFrame

    def enforce(self) -> None:
        """Raise a single `AuditError` listing all failed error-severity rules, if any."""
        rules.enforce(self.report)


def run_audit(raw_df: DataFrame, feed: Feed, output_dir: str) -> AuditResult:
    """Audit raw rows, overwriting the `report` and `values` tables in `output_dir`."""
    spark = raw_df.sparkSession
    report, values = run_in_parallel(
        spark,
        lambda: Table(spark, f"{output_dir}/report").replace(
            rules.evaluate_rules(raw_df, RULES[feed])
        ),
        lambda: Table(spark, f"{output_dir}/values").replace(
            rules.get_distinct_values(raw_df, RULES[feed])
        ),
    )
    return AuditResult(report, values)


def _audit_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    archive = read_feed(spark, data_dir, feed, "archive")
    return run_audit(archive, feed, create_scratch_folder(spark, "audit")).report


def crime_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 22 data quality rules on the raw crime archive."""
    return _audit_archive(spark, data_dir, CRIME)


def arrest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 16 data quality rules on the raw arrest archive."""
    return _audit_archive(spark, data_dir, ARREST)


def _run_check(
    spark: SparkSession, data_dir: str, rule_name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Evaluate `rule_name` rules on both eras of each feed, optionally limited to `columns`."""
    reports = []
    for feed, audit_rules in RULES.items():
        selected_rules = [
            rule
            for rule in audit_rules
            if rule.name == rule_name and (not columns or rule.column in columns)
        ]
        if selected_rules:
            reports.append(
                _with_feed_name(
                    rules.evaluate_rules(
                        read_feed(spark, data_dir, feed), selected_rules
                    ),
                    feed,
                )
            )
    return union_all(reports)


def _with_feed_name(df: DataFrame, feed: Feed) -> DataFrame:
    return df.selectExpr(f"'{feed.name}' AS feed", "*")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extra occurrences of report numbers across both eras of each feed, ignoring nulls."""
    return _run_check(spark, data_dir, "duplicates")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the report number can serve as the primary key of each feed's valid rows."""
    key_stats = union_all(
        _with_feed_name(
            compute_key_stats(
                read_feed(spark, data_dir, feed).filter(feed.valid), feed.key
            ),
            feed,
        )
        for feed in FEEDS
    )
    return key_stats.selectExpr("*", "bad_key_rows = 0 AS passed")


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required and monitored columns of both feeds."""
    return _run_check(spark, data_dir, "nulls")


def check_populated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crime reports that have a weapon code."""
    return _run_check(spark, data_dir, "populated")


def check_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ages of 0 in each feed. This sentinel means unknown and lowers the mean age."""
    return _run_check(spark, data_dir, "zero")


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range ages in each feed."""
    return _run_check(spark, data_dir, "out_of_range", [feed.age for feed in FEEDS])


def check_range_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values in each of the four offence code columns."""
    return _run_check(spark, data_dir, "out_of_range", OFFENCE_CODE_COLUMNS)


def check_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrest coordinates that are missing or outside the region's bounding box, per axis."""
    return _run_check(spark, data_dir, "outside_box")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crime reports with an offence class other than 1 or 2."""
    return _run_check(spark, data_dir, "not_accepted")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sex codes and arrest types in the feeds, including null."""
    return union_all(
        _with_feed_name(
            rules.get_distinct_values(read_feed(spark, data_dir, feed), RULES[feed]),
            feed,
        )
        for feed in FEEDS
    )
