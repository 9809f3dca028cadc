"""Find events shortly before or after each crime in the same or an adjacent block.

To avoid a pairwise join, events are aggregated per block and minute, replicated to neighbouring
plots, and scanned in time order per plot and period. Each task therefore processes at most one
period of per-minute rows for a few blocks, however skewed the addresses are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.times import MINUTES_PER_DAY, epoch_minute_to_timestamp
from beatbook.operators.grid import (
    PLOT_KEY_EXPRS,
    adjacent_blocks_window_expr,
    to_period_index,
    explode_to_periods,
    explode_to_plots,
)
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import salted_lookup_join
from beatbook.operators.ordered import sum_preceding
from beatbook.plans.events import (
    read_arrest_events,
    read_crime_events,
    filter_valid_time_and_location,
)

_BLOCK_MINUTE_KEYS = ["y", "x", "minute"]
_SWEEP_PARTITION_KEYS = "plot_y, plot_x, period"

# Period length as a multiple of the time window, so one event in eight is replicated
# across a period boundary.
_WINDOWS_PER_PERIOD = 8


def _home_partition_exprs(period_minutes: int) -> dict[str, str]:
    return {**PLOT_KEY_EXPRS, "period": to_period_index("minute", period_minutes)}


def count_prior_nearby(crimes: DataFrame, days: int = 14) -> DataFrame:
    """Count strictly earlier nearby crimes within `days` days of each crime.

    Crimes without a valid time and location are excluded.
    """
    window_minutes = days * MINUTES_PER_DAY
    period_minutes = _WINDOWS_PER_PERIOD * window_minutes
    keys = [*_BLOCK_MINUTE_KEYS, "crm_cd"]
    points = filter_valid_time_and_location(crimes).selectExpr("dr_no", *keys)
    minute_counts = aggregate(points, keys, "count(*) AS n")
    replicated = explode_to_plots(
        explode_to_periods(
            minute_counts, "minute", f"minute + {window_minutes}", period_minutes
        )
    )

    def prior_count_expr(partition_by: str) -> str:
        return adjacent_blocks_window_expr(
            lambda is_nearby: sum_preceding(
                f"if({is_nearby}, n, 0)", partition_by, "minute", window_minutes
            )
        )

    is_original_expr = " AND ".join(
        f"{name} = {expr}"
        for name, expr in _home_partition_exprs(period_minutes).items()
    )
    prior_counts = replicated.selectExpr(
        *keys,
        f"{is_original_expr} AS original",
        f"{prior_count_expr(_SWEEP_PARTITION_KEYS)} AS prior_nearby",
        f"if(crm_cd IS NULL, 0, {prior_count_expr(f'{_SWEEP_PARTITION_KEYS}, crm_cd')}) AS prior_same_offence",
    )
    return salted_lookup_join(points, prior_counts.filter("original"), keys).selectExpr(
        "dr_no",
        f"{epoch_minute_to_timestamp('minute')} AS datetime_occ",
        "prior_nearby",
        "prior_same_offence",
    )


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nearby crimes in the two weeks before each crime, overall and for the same offence."""
    return count_prior_nearby(read_crime_events(spark, data_dir))


def match_next_arrest(
    crimes: DataFrame, arrests: DataFrame, hours: int = 24
) -> DataFrame:
    """Match each crime to the next nearby arrest within `hours` hours (a forward as-of join).

    Events need a report number and a valid time and location. An arrest in the same minute as the
    crime matches, and ties are broken by the lowest `report_id`.
    """
    window_minutes = hours * 60
    period_minutes = _WINDOWS_PER_PERIOD * window_minutes
    points = (
        filter_valid_time_and_location(crimes)
        .filter("dr_no IS NOT NULL")
        .selectExpr("dr_no", *_BLOCK_MINUTE_KEYS)
    )
    crime_keys = points.drop("dr_no").distinct()
    candidate_arrests = aggregate(
        filter_valid_time_and_location(arrests).filter("report_id IS NOT NULL"),
        _BLOCK_MINUTE_KEYS,
        "min(report_id) AS offer",
    )
    partition_exprs = (
        f"{expr} AS {name}"
        for name, expr in _home_partition_exprs(period_minutes).items()
    )
    timeline = union_all(
        [
            crime_keys.selectExpr("*", *partition_exprs),
            explode_to_plots(
                explode_to_periods(
                    candidate_arrests,
                    f"minute - {window_minutes}",
                    "minute",
                    period_minutes,
                )
            ),
        ]
    )
    descending_window = (
        f"PARTITION BY {_SWEEP_PARTITION_KEYS} ORDER BY minute DESC, offer DESC NULLS LAST"
        " ROWS UNBOUNDED PRECEDING"
    )

    def next_arrest_expr(column: str) -> str:
        value_expr = f"if(offer IS NULL, NULL, {column})"
        return adjacent_blocks_window_expr(
            lambda is_nearby: f"last(if({is_nearby}, {value_expr}, NULL)) IGNORE NULLS OVER ({descending_window})"
        )

    matches = timeline.selectExpr(
        *_BLOCK_MINUTE_KEYS,
        "offer",
        f"{next_arrest_expr('offer')} AS report_id",
        f"{next_arrest_expr('minute')} - minute AS wait",
    ).filter(f"offer IS NULL AND wait <= {window_minutes}")
    return salted_lookup_join(points, matches, _BLOCK_MINUTE_KEYS).selectExpr(
        "dr_no",
        f"{epoch_minute_to_timestamp('minute')} AS datetime_occ",
        "report_id",
        "int(wait) AS minutes_later",
        "report_id = dr_no AS same_number",
    )


def next_arrest_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link crimes to arrests by location and time instead of relying on matching report numbers."""
    return match_next_arrest(
        read_crime_events(spark, data_dir), read_arrest_events(spark, data_dir)
    )
