"""Detect clearances by joining crime and arrest updates on report number within a time window.

A stream-stream join without a watermark would keep every row in state indefinitely and send all
versions of a report to a single task. Instead, updates are appended to a log table and bucketed
into periods as wide as the maximum lag. Each micro-batch reads only its own and the adjacent
periods from that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import ARREST, CRIME, FEEDS
from beatbook.operators.grid import to_period_index
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import with_group_totals, with_keys_of
from beatbook.plans.events import events
from beatbook.sources.downloads import read_updates
from beatbook.sources.scratch import materialize
from beatbook.sources.tables import AppendLog
from beatbook.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    read_update_stream,
    replay,
)

# Target number of crime updates per salt bucket, for each report number and period.
UPDATES_PER_SALT_BUCKET = 256

_LOG_COLUMNS = ("feed", "update_id", "received_at", "report_no", "area_name", "charge")
_MATCH_SCHEMA = (
    "crime_update_id bigint, arrest_update_id bigint, dr_no bigint, area_name string,"
    " charge string, lag_seconds bigint"
)


def match_updates(
    spark: SparkSession,
    crime_inbox: str,
    arrest_inbox: str,
    folder: str,
    days: int = 30,
) -> AppendLog:
    """Append each matching pair of valid crime and arrest updates exactly once.

    Updates match if they share a report number and were received at most `days` apart.
    """
    updates_df = union_all(
        events(read_update_stream(spark, inbox, feed), feed)
        for feed, inbox in ((CRIME, crime_inbox), (ARREST, arrest_inbox))
    )
    keyed_df = updates_df.filter("report_no IS NOT NULL").selectExpr(*_LOG_COLUMNS)
    update_log = AppendLog(spark, f"{folder}/log", sorted_by="period")
    matches_table = AppendLog(spark, f"{folder}/matches").create_if_absent(
        _MATCH_SCHEMA
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> bool:
        appended = update_log.append(
            with_period(batch_df, days).selectExpr("*", f"'{load_id}' AS batch"),
            load_id,
        )
        new_df = update_log.read_load(load_id)
        candidates_df = materialize(
            with_keys_of(update_log.read_near(new_df, margin=1), new_df, ["report_no"])
        )
        matches_table.append(
            find_new_matches(
                candidates_df.selectExpr("*", f"batch = '{load_id}' AS is_new"), days
            ),
            load_id,
        )
        return appended

    run_available_now(
        deduplicate_stream(keyed_df, "feed", "update_id"), folder, write_batch
    )
    return matches_table


def with_period(updates_df: DataFrame, days: int) -> DataFrame:
    """Add a `period` column that buckets updates by receipt date.

    Updates received at most `days` apart fall in the same or adjacent periods.
    """
    period_expr = to_period_index("unix_date(date(received_at))", max(days, 1))
    return updates_df.selectExpr("*", f"{period_expr} AS period")


def find_new_matches(updates_df: DataFrame, days: int) -> DataFrame:
    """Return crime and arrest update pairs at most `days` apart where either side `is_new`.

    Each arrest is replicated only to the salt buckets that contain a crime within its time window.
    The work therefore scales with the number of matches, and hot keys are spread across tasks.
    """
    max_lag = f"INTERVAL '{days}' DAY"
    group_keys = ["report_no", "period", "is_new"]
    salted_keys = [*group_keys, "lane"]
    crimes_df = with_group_totals(
        updates_df.filter("feed = 'crime'"), group_keys, "count(*) AS n"
    ).selectExpr(
        *group_keys,
        f"pmod(xxhash64(update_id), ceil(n / {UPDATES_PER_SALT_BUCKET})) AS lane",
        "update_id AS crime_update_id",
        "received_at AS crime_at",
        "area_name",
    )
    bucket_bounds_df = aggregate(
        crimes_df, salted_keys, "min(crime_at) AS opens", "max(crime_at) AS closes"
    )
    arrests_df = updates_df.filter("feed = 'arrest'").selectExpr(
        "report_no",
        "explode(sequence(period - 1, period + 1)) AS period",
        "is_new AS arrest_is_new",
        "update_id AS arrest_update_id",
        "received_at AS arrest_at",
        "charge",
    )
    replicated_arrests_df = arrests_df.join(
        bucket_bounds_df, ["report_no", "period"]
    ).filter(
        f"(is_new OR arrest_is_new) AND arrest_at BETWEEN opens - {max_lag} AND closes + {max_lag}"
    )
    # Salt buckets cost far more to join than their size suggests, so AQE must not coalesce them.
    num_partitions = int(
        updates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        crimes_df.repartition(num_partitions, *salted_keys)
        .join(
            replicated_arrests_df.repartition(num_partitions, *salted_keys), salted_keys
        )
        .filter(f"abs(arrest_at - crime_at) <= {max_lag}")
        .selectExpr(
            "crime_update_id",
            "arrest_update_id",
            "report_no AS dr_no",
            "area_name",
            "charge",
            "bigint(arrest_at - crime_at) AS lag_seconds",
        )
    )


def stream_arrest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay crime and arrest updates and return all report number matches within 30 days."""
    return replay(
        match_updates, *(read_updates(spark, data_dir, feed) for feed in FEEDS)
    ).read()
