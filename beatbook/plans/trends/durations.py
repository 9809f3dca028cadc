"""Reporting delays, time to arrest and booking backlogs.

Durations are pre-aggregated by day or minute, so exact order statistics need only histograms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, product

from beatbook.feeds import ARREST, FEEDS
from beatbook.functions.times import try_parse_date
from beatbook.operators.grouping import aggregate
from beatbook.operators.ordered import running_total
from beatbook.plans.curation.tables import join_arrests, read_curated
from beatbook.plans.events import read_crime_events
from beatbook.sources.scratch import materialize, materialize_with_metrics

# Days from a crime event to its report; null if either date cannot be parsed.
REPORTING_DELAY = f"datediff({try_parse_date('date_rptd')}, event_date)"


def compute_delay_percentiles(
    crimes_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Summarize reporting delays per offence: mean, exact percentiles and count over 30 days.

    Percentiles use the nearest-rank method. Reports dated before their crime are counted as
    `negative_delays` and excluded from the other metrics.
    """
    histogram_df = aggregate(
        crimes_df.selectExpr("crm_cd", f"{REPORTING_DELAY} AS delay").filter(
            "delay IS NOT NULL"
        ),
        ["crm_cd", "delay"],
        "count_if(delay >= 0) AS n",
        "count_if(delay < 0) AS negative",
    ).selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY crm_cd ORDER BY delay) AS up_to",
        "sum(n) OVER (PARTITION BY crm_cd) AS total",
    )
    return aggregate(
        histogram_df,
        ["crm_cd"],
        "sum(n) AS reports",
        "sum(negative) AS negative_delays",
        "sum(if(delay > 30, n, 0)) AS over_30_days",
        "try_divide(sum(n * delay), sum(n)) AS mean_days",
        *(
            f"min(delay) FILTER (WHERE n > 0 AND 100 * up_to >= {p} * total) AS p{p}_days"
            for p in percentiles
        ),
    )


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting delay percentiles per offence, to show how incomplete recent months are."""
    return compute_delay_percentiles(read_crime_events(spark, data_dir))


def compute_clearance_curves(crimes_df: DataFrame, arrests_df: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves per area: the share of curated crimes `still_open` by day.

    A crime without an arrest is right-censored at the last date in either table, so recent open
    cases do not count as failures. Crimes whose arrest is undated or precedes them are excluded.
    """
    cases_df = join_arrests(
        crimes_df, arrests_df, "arrest_datetime", how="full"
    ).selectExpr(
        "area_name",
        "report_id IS NOT NULL AS closed",
        "unix_date(date(datetime_occ)) AS occurred",
        "unix_date(date(arrest_datetime)) AS arrested",
    )
    # Group open cases by occurrence date, because the censoring date is not known yet.
    cohorts_df, bounds = materialize_with_metrics(
        aggregate(
            cases_df,
            [
                "area_name",
                "closed",
                "if(closed, arrested - occurred, occurred) AS days",
            ],
            "count(*) AS n",
            "max(greatest(occurred, arrested)) AS latest",
        ),
        "coalesce(max(latest), 0) AS last",
    )
    durations_df = aggregate(
        cohorts_df,
        ["area_name", f"if(closed, days, {bounds['last']} - days) AS elapsed_days"],
        "sum(n) AS ending",
        "sum(if(closed, n, 0)) AS arrested",
    ).filter("area_name IS NOT NULL AND elapsed_days >= 0")
    risk_table_df = durations_df.selectExpr(
        "area_name",
        "elapsed_days",
        "sum(ending) OVER (PARTITION BY area_name ORDER BY elapsed_days DESC) AS at_risk",
        "arrested",
    ).filter("arrested > 0")
    cumulative_window = Window.partitionBy("area_name").orderBy("elapsed_days")
    return risk_table_df.withColumn(
        "still_open", product(expr("1 - arrested / at_risk")).over(cumulative_window)
    )


def time_to_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each area's crimes still without an arrest, by elapsed days."""
    return compute_clearance_curves(
        *(read_curated(spark, data_dir, feed) for feed in FEEDS)
    )


def find_backlog_peaks(arrests_df: DataFrame) -> DataFrame:
    """Find the peak backlog per booking location and year, and when it was first reached.

    Each curated arrest increments its location's backlog and its booking decrements it. The backlog
    is the running total of these deltas, partitioned by month to spread the work across tasks.
    """
    location_col = "booking_location_code"
    deltas_df = arrests_df.filter(
        f"{location_col} IS NOT NULL AND booking_datetime > arrest_datetime"
    ).selectExpr(
        location_col,
        "stack(2, arrest_datetime, 1, booking_datetime, -1) AS (moment, move)",
    )
    net_deltas_df = aggregate(
        deltas_df,
        [location_col, "moment"],
        "sum(move) AS net",
        "count_if(move > 0) AS arrived",
    )
    backlog_df = running_total(
        materialize(net_deltas_df),
        [location_col],
        "moment",
        "net",
        stretch="trunc(moment, 'MONTH')",
    )
    return aggregate(
        backlog_df.filter("arrived > 0"),
        [location_col, "year(moment) AS arrest_year"],
        "sum(arrived) AS arrests",
        "max(running_total) AS peak_waiting",
        "min(struct(-running_total, moment)).moment AS peak_at",
    )


def booking_backlog_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly peak number of arrestees awaiting booking at each location."""
    return find_backlog_peaks(read_curated(spark, data_dir, ARREST))
