"""Streaming validation of updates. Duplicates are dropped no matter how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import CRIME, FEEDS, Feed
from beatbook.functions.times import hhmm_to_minutes, event_time, try_parse_date
from beatbook.operators.conform import has_parse_failure
from beatbook.operators.grouping import aggregate, union_all
from beatbook.plans.quality.audits import RULES
from beatbook.sources.downloads import read_updates
from beatbook.sources.scratch import cached
from beatbook.sources.tables import KeyedTable, AppendLog
from beatbook.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    read_update_stream,
    replay,
)


def validate_crime_updates(updates_df: DataFrame) -> DataFrame:
    """Add `datetime_occ` and an `outcome` column naming the first failed check, or 'accepted'."""
    date_col, time_col = CRIME.moments["datetime_occ"]
    has_invalid_time = has_parse_failure(
        {date_col: try_parse_date(date_col), time_col: hhmm_to_minutes(time_col)}
    )
    return updates_df.selectExpr(
        "*",
        f"{event_time(date_col, time_col)} AS datetime_occ",
        f"CASE WHEN dr_no IS NULL THEN 'null_key' WHEN NOT {CRIME.valid} THEN 'invalid_person'"
        f" WHEN {has_invalid_time} THEN 'bad_time' ELSE 'accepted' END AS outcome",
    )


def ingest_crime_updates(
    spark: SparkSession, inbox: str, folder: str
) -> tuple[AppendLog, AppendLog]:
    """Deduplicate and validate crime updates, routing each to the `clean` or `quarantine` table."""
    updates_df = deduplicate_stream(
        read_update_stream(spark, inbox, CRIME), "update_id"
    )
    validated_df = validate_crime_updates(updates_df)
    clean_table = AppendLog(spark, f"{folder}/clean").create_if_absent(
        validated_df.schema
    )
    quarantine_table = AppendLog(spark, f"{folder}/quarantine").create_if_absent(
        validated_df.schema
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> bool:
        with cached(batch_df):
            clean_table.append(batch_df.filter("outcome = 'accepted'"), load_id)
            return quarantine_table.append(
                batch_df.filter("outcome <> 'accepted'"), load_id
            )

    run_available_now(validated_df, folder, write_batch)
    return clean_table, quarantine_table


def stream_crime_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay crime updates and return the deduplicated clean and quarantined rows with outcomes."""
    tables = replay(ingest_crime_updates, read_updates(spark, data_dir, CRIME))
    return union_all(table.read() for table in tables).selectExpr(
        "update_id",
        "received_at",
        "dr_no",
        "area_name",
        "crm_cd",
        "datetime_occ",
        "outcome",
    )


def _apply_row_rules(updates_df: DataFrame, feed: Feed) -> DataFrame:
    """Evaluate the feed's row-level, error-severity rules against each update."""
    rule_exprs = ", ".join(
        f"struct('{rule.column}' AS column_name, {rule.condition} AS violated)"
        for rule in RULES[feed]
        if rule.severity == "error" and rule.condition
    )
    return updates_df.selectExpr(
        f"'{feed.name}' AS feed",
        "update_id",
        "date(received_at) AS received_on",
        f"array({rule_exprs}) AS results",
    )


def audit_updates(
    spark: SparkSession, crime_inbox: str, arrest_inbox: str, folder: str
) -> KeyedTable:
    """Update audit results per feed, receipt date and rule. Failures are recorded, never raised."""
    rule_results_df = union_all(
        _apply_row_rules(read_update_stream(spark, inbox, feed), feed)
        for feed, inbox in zip(FEEDS, (crime_inbox, arrest_inbox))
    )
    summary_df = aggregate(
        deduplicate_stream(rule_results_df, "feed", "update_id").selectExpr(
            "*", "inline(results)"
        ),
        ["feed", "received_on", "column_name"],
        "count(*) AS checked",
        "count_if(violated) AS violations",
    ).selectExpr("*", "violations = 0 AS passed")
    audit_table = KeyedTable(
        spark, f"{folder}/report", ["feed", "received_on", "column_name"]
    )
    run_available_now(
        summary_df,
        folder,
        audit_table.create_if_absent(summary_df.schema).upsert,
        mode="update",
    )
    return audit_table


def stream_daily_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay crime and arrest updates and return daily violation counts per error-severity rule."""
    return replay(
        audit_updates, *(read_updates(spark, data_dir, feed) for feed in FEEDS)
    ).read()
