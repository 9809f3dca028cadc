"""Case status history as validity periods (SCD Type 2), which a monthly overwrite would lose.

Updates may be heavily skewed towards one report, so no task sorts all of a report's updates.
Status changes are counted within hourly buckets of `received_at`, and only one summary row per
hour is sorted across the whole report to number the periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import CRIME, UPDATE_ORDER
from beatbook.operators.grouping import aggregate
from beatbook.sources.downloads import read_updates
from beatbook.sources.tables import create_scratch_table

_REPORT_HOUR_KEY = ["dr_no", "hour"]
_HOUR_WINDOW = f"PARTITION BY dr_no, hour ORDER BY {', '.join(UPDATE_ORDER)}"
_REPORT_WINDOW = "PARTITION BY dr_no ORDER BY hour"


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Return one row per report and run of consecutive updates with the same status.

    Null counts as a status. A period lasts from its first update until the next period begins; the
    last period has a null `valid_to`.
    """
    # Also assign each update to the previous period, whose `valid_to` is the earliest such update.
    exploded_df = _number_periods(updates).selectExpr(
        "*", "explode(array(0, 1)) AS back"
    )
    return aggregate(
        exploded_df.filter("period_no > back"),
        ["dr_no", "int(period_no - back) AS period_no"],
        "max(status) FILTER (WHERE back = 0) AS status",
        "min(received_at) FILTER (WHERE back = 0) AS valid_from",
        "min(received_at) FILTER (WHERE back = 1) AS valid_to",
        "count_if(back = 0) AS updates",
    )


def _number_periods(updates: DataFrame) -> DataFrame:
    hour_expr = "unix_date(date(received_at)) * 24L + hour(received_at) AS hour"
    changed_expr = f"(struct(status) <> lag(struct(status)) OVER ({_HOUR_WINDOW})) IS TRUE AS changed"
    change_counts = (
        updates.filter("dr_no IS NOT NULL")
        .selectExpr("dr_no", *UPDATE_ORDER, "status", hour_expr)
        .distinct()
        .selectExpr("*", changed_expr)
        .selectExpr("*", f"count_if(changed) OVER ({_HOUR_WINDOW}) AS changes")
    )
    hourly_summary = aggregate(
        change_counts,
        _REPORT_HOUR_KEY,
        "min_by(struct(status), changes) AS opening",
        "max_by(struct(status), changes) AS closing",
        "max(changes) AS inside",
    )
    new_period_expr = (
        f"int(NOT opening <=> lag(closing) OVER ({_REPORT_WINDOW})) AS anew"
    )
    first_periods = hourly_summary.selectExpr("*", new_period_expr).selectExpr(
        *_REPORT_HOUR_KEY,
        f"sum(anew + inside) OVER ({_REPORT_WINDOW}) - inside AS first_period",
    )
    return change_counts.join(first_periods, _REPORT_HOUR_KEY).selectExpr(
        "*", "first_period + changes AS period_no"
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the status periods of every updated crime report."""
    periods = build_status_periods(read_updates(spark, data_dir, CRIME))
    return create_scratch_table(spark, "status-history").replace(periods)
