"""Event counts by month, week and hour.

Window functions run on aggregated counts, so their size is bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.times import (
    MINUTES_PER_DAY,
    to_month_index,
    month_start,
    to_week_index,
    week_start,
)
from beatbook.operators.grouping import aggregate
from beatbook.operators.ordered import sum_preceding
from beatbook.plans.events import (
    COUNT_ARRESTS,
    COUNT_CRIMES,
    read_all_events,
    read_crime_events,
)
from beatbook.sources.scratch import materialize_with_metrics


def compute_monthly_trends(events_df: DataFrame) -> DataFrame:
    """Count crimes and arrests per area and month over the full date range, filling gaps with 0.

    `trailing_mean` is the 12-month moving average of crimes. `yearly_change` is the relative
    change from the same month of the previous year.
    """
    counts_df, bounds = materialize_with_metrics(
        aggregate(
            events_df.filter("area_name IS NOT NULL AND event_date IS NOT NULL"),
            ["area_name", f"{to_month_index('event_date')} AS month"],
            COUNT_CRIMES,
            COUNT_ARRESTS,
        ),
        "coalesce(min(month), 0) AS first",
        "coalesce(max(month), 0) AS last",
    )
    month_spine_df = (
        counts_df.selectExpr("area_name")
        .distinct()
        .selectExpr(
            "*", f"explode(sequence({bounds['first']}, {bounds['last']})) AS month"
        )
    )
    area_window = "PARTITION BY area_name ORDER BY month"
    prior_year_expr = f"lag(crimes, 12) OVER ({area_window})"
    moving_avg_expr = f"avg(crimes) OVER ({area_window} ROWS 11 PRECEDING)"
    return (
        month_spine_df.join(counts_df, ["area_name", "month"], "left")
        .fillna(0)
        .selectExpr(
            "area_name",
            f"{month_start('month')} AS month_start",
            "crimes",
            "arrests",
            f"if(month >= {bounds['first'] + 11}, {moving_avg_expr}, NULL) AS trailing_mean",
            f"try_divide(crimes - {prior_year_expr}, {prior_year_expr}) AS yearly_change",
        )
    )


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly crimes and arrests per area, with moving average and year-over-year change."""
    return compute_monthly_trends(read_all_events(spark, data_dir))


def find_spikes(
    crimes_df: DataFrame,
    baseline_weeks: int = 52,
    z_threshold: int = 3,
    min_crimes: int = 3,
) -> DataFrame:
    """Find weeks when a district's crimes exceed its baseline by `z_threshold` standard deviations.

    The baseline is the preceding `baseline_weeks`, including weeks with no crimes, so the first
    `baseline_weeks` of the data are not evaluated. The check uses integer arithmetic and needs no
    rows for empty weeks: for n weekly counts with sum S and sum of squares Q, the mean is S / n and
    the standard deviation is sqrt(nQ - S^2) / n.
    """
    counts_df, bounds = materialize_with_metrics(
        aggregate(
            crimes_df.filter("rpt_dist_no IS NOT NULL AND event_date IS NOT NULL"),
            ["rpt_dist_no", f"{to_week_index('event_date')} AS week"],
            "count(*) AS crimes",
        ),
        "coalesce(min(week), 0) AS first",
    )
    sum_expr = sum_preceding("crimes", "rpt_dist_no", "week", baseline_weeks)
    sum_squares_expr = sum_preceding(
        "crimes::decimal(14) * crimes::decimal(14)",
        "rpt_dist_no",
        "week",
        baseline_weeks,
    )
    baseline_df = counts_df.selectExpr(
        "*", f"{sum_expr}::decimal(16) AS total", f"{sum_squares_expr} AS squares"
    )
    scaled_df = baseline_df.selectExpr(
        "*",
        f"{baseline_weeks} * crimes - total AS excess",
        f"{baseline_weeks} * squares - total * total AS spread",
    )
    return scaled_df.filter(
        f"week >= {bounds['first'] + baseline_weeks} AND crimes >= {min_crimes}"
        f" AND excess > 0 AND excess * excess > {z_threshold**2} * spread"
    ).selectExpr(
        "rpt_dist_no",
        f"{week_start('week')} AS week_start",
        "crimes",
        f"double(total) / {baseline_weeks} AS baseline_mean",
        f"sqrt(spread) / {baseline_weeks} AS baseline_sd",
    )


def weekly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a district's crime count spiked above its 52-week baseline."""
    return find_spikes(read_crime_events(spark, data_dir))


def count_by_hour_of_week(events_df: DataFrame) -> DataFrame:
    """Count crimes and arrests per area, `week_day` (1 is Monday) and hour, with their shares."""
    hour_of_week_expr = f"pmod(minute + 3 * {MINUTES_PER_DAY}, 7 * {MINUTES_PER_DAY}) div 60 AS hour_of_week"
    counts_df = aggregate(
        events_df.filter("minute IS NOT NULL"),
        ["area_name", hour_of_week_expr],
        COUNT_CRIMES,
        COUNT_ARRESTS,
    )
    return counts_df.selectExpr(
        "area_name",
        "int(hour_of_week div 24 + 1) AS week_day",
        "int(hour_of_week % 24) AS hour_of_day",
        "crimes",
        "arrests",
        "try_divide(crimes, sum(crimes) OVER (PARTITION BY area_name)) AS crime_share",
        "try_divide(arrests, sum(arrests) OVER (PARTITION BY area_name)) AS arrest_share",
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's distribution of crimes and arrests by hour of the week."""
    return count_by_hour_of_week(read_all_events(spark, data_dir))
