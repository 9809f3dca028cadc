"""Nowcasts of recent monthly crime counts, adjusted for reporting delay.

Recent months are undercounted because some of their crimes have not been reported yet. Older months
provide development factors: the growth in a month's count from one month of age to the next. The
product of the remaining factors determines the unreported share of a recent month. That share of
the area's monthly baseline is added to the reported count. This is the actuarial Cape Cod method.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.times import to_month_index, month_start, try_parse_date
from beatbook.operators.grouping import aggregate
from beatbook.plans.events import read_crime_events
from beatbook.sources.scratch import materialize


def nowcast(
    crimes_df: DataFrame, as_of: date | None = None, months: int = 12, max_lag: int = 24
) -> DataFrame:
    """Compute `reported` and `expected` crimes per area for each of the `months` up to `as_of`.

    Only crimes reported within `max_lag` calendar months, and by the end of the `as_of` month, are
    counted. `as_of` defaults to the last month with at least 10% of the typical report volume, so a
    few mistyped dates do not shift it. `completeness` is the citywide share typically reported by a
    month's age. An area with a crime in any of these months gets a row for every month.
    """
    lags_df = crimes_df.selectExpr(
        "*", f"{try_parse_date('date_rptd')} AS reported_on"
    ).selectExpr(
        "area_name",
        f"{to_month_index('event_date')} AS month",
        f"{to_month_index('reported_on')} - {to_month_index('event_date')} AS lag",
    )
    valid_lags_df = lags_df.filter(f"lag BETWEEN 0 AND {max_lag}")
    counts_df = materialize(
        aggregate(valid_lags_df, ["area_name", "month", "lag"], "count(*) AS n")
    )
    as_of_month_expr = (
        to_month_index(f"DATE '{as_of}'")
        if as_of
        else _last_complete_month_expr(counts_df)
    )
    observed_df = counts_df.filter(f"month + lag <= {as_of_month_expr}").selectExpr(
        "*", f"{as_of_month_expr} - month AS age"
    )
    recent_df = observed_df.filter(f"age < {months}").select("area_name", "age", "n")
    spine_df = recent_df.select("area_name").distinct()
    spine_df = spine_df.selectExpr(
        "*", f"explode(sequence(0, {months - 1})) AS age", "0 AS n"
    )
    reported_df = aggregate(
        recent_df.union(spine_df), ["area_name", "age"], "sum(n) AS reported"
    )
    area_window = "OVER (PARTITION BY area_name)"
    baseline_expr = f"sum(reported) {area_window} / sum(completeness) {area_window}"
    return (
        reported_df.join(_estimate_completeness(observed_df, max_lag), "age", "left")
        .selectExpr("*", "coalesce(share, 1) AS completeness")
        .selectExpr(
            "area_name",
            f"{month_start(f'({as_of_month_expr} - age)')} AS month_start",
            "reported",
            "completeness",
            f"reported + (1 - completeness) * {baseline_expr} AS expected",
        )
    )


def _last_complete_month_expr(counts_df: DataFrame) -> str:
    """Return SQL for the last month with at least 10% of the report-weighted median volume."""
    monthly_df = aggregate(counts_df, ["month + lag AS month"], "sum(n) AS n")
    weighted_median = aggregate(monthly_df, [], "percentile(n, 0.5, n)").scalar()
    last_month = aggregate(
        monthly_df.filter(10 * monthly_df["n"] >= weighted_median), [], "max(month)"
    ).first()[0]
    return "int(NULL)" if last_month is None else str(last_month)


def _estimate_completeness(observed_df: DataFrame, max_lag: int) -> DataFrame:
    """Estimate the `share` of reports received by each `age`, using months older than that age."""
    steps_df = observed_df.selectExpr(
        "*", f"explode(sequence(lag, least(age, {max_lag}))) AS step"
    )
    factors_df = aggregate(
        steps_df, ["step"], "sum(n) / sum(n) FILTER (WHERE lag < step) AS factor"
    )
    remaining_factors_df = factors_df.filter("factor > 1").selectExpr(
        "*", "explode(sequence(0, step - 1)) AS age"
    )
    return aggregate(remaining_factors_df, ["age"], "exp(-sum(ln(factor))) AS share")


def reporting_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's crime counts for the last twelve months, adjusted for reporting delay."""
    return nowcast(read_crime_events(spark, data_dir))
