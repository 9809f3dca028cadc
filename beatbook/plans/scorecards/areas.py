"""The area scorecard: volumes, clearance, safety score, distinct offences and mean ages per area.

Rows are first reduced to partial aggregates: sums per feed, area and offence. Partial aggregates of
disjoint inputs can be merged and still give exact distinct counts. Area names are matched exactly,
so a misspelt name appears as a separate area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from beatbook.feeds import ARREST, CRIME, FEEDS, Feed
from beatbook.functions.metrics import clearance_percent, weighted_safety_score
from beatbook.operators.grouping import aggregate, union_all
from beatbook.plans.curation.tables import read_curated
from beatbook.sources.tables import create_scratch_table

_AGGREGATE_KEYS = ["feed", "neighborhood", "label"]
_CRIME_TOTALS = {
    "total_crimes": "sum(n)",
    "cleared_crimes": "sum(cleared)",
    "unique_crime_types": "sum(int(label IS NOT NULL))",
    "victim_ages": "sum(age_sum)",
}
_ARREST_TOTALS = {
    "total_arrests": "sum(n)",
    "unique_charge_types": "sum(int(label IS NOT NULL))",
    "arrestee_ages": "sum(age_sum)",
}


def _row_aggregate_exprs(feed: Feed) -> list[str]:
    """Return SQL expressions that map one row to a partial aggregate, excluding `cleared`."""
    return [
        f"'{feed.name}' AS feed",
        "area_name AS neighborhood",
        f"{feed.offence_label} AS label",
        "1L AS n",
        f"bigint({feed.age}) AS age_sum",
    ]


def merge_partial_aggregates(*partial_dfs: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per feed, area and offence."""
    sum_exprs = (f"sum({name}) AS {name}" for name in ("n", "age_sum", "cleared"))
    return aggregate(union_all(partial_dfs), _AGGREGATE_KEYS, *sum_exprs)


def build_partial_aggregates(crimes_df: DataFrame, arrests_df: DataFrame) -> DataFrame:
    """Build partial aggregates from arrests and from crimes already flagged with `was_arrested`."""
    return merge_partial_aggregates(
        crimes_df.selectExpr(
            *_row_aggregate_exprs(CRIME), "int(was_arrested) AS cleared"
        ),
        arrests_df.selectExpr(*_row_aggregate_exprs(ARREST)),
    )


def join_and_aggregate(crimes_df: DataFrame, arrests_df: DataFrame) -> DataFrame:
    """Join unflagged curated crimes to curated arrests and build their partial aggregates.

    One full outer join provides both the arrest flag and the arrest sums, so each side is computed
    only once.
    """
    crimes_df, arrests_df = (
        df.selectExpr(
            f"{feed.key} AS case_no",
            f"struct({', '.join(_row_aggregate_exprs(feed))}) {feed.name}",
        )
        for feed, df in zip(FEEDS, (crimes_df, arrests_df))
    )
    exploded_df = crimes_df.join(arrests_df, "case_no", "full").selectExpr(
        "inline(array(crime, arrest))", "int(arrest IS NOT NULL) AS cleared"
    )
    return merge_partial_aggregates(exploded_df.filter("feed IS NOT NULL"))


def compute_area_totals(merged_df: DataFrame) -> DataFrame:
    """Compute crime and arrest totals per area from merged partial aggregates.

    As in a full outer join on area name, totals are null rather than 0 where a feed has no rows.
    Crimes and arrests with a null area name stay in separate rows, because they are not known to
    belong to the same area.
    """
    agg_exprs = (
        f"{total_expr} FILTER (WHERE feed = '{feed.name}') AS {name}"
        for feed, total_exprs in zip(FEEDS, (_CRIME_TOTALS, _ARREST_TOTALS))
        for name, total_expr in total_exprs.items()
    )
    group_keys = ["neighborhood", "if(neighborhood IS NULL, feed, NULL)"]
    return aggregate(merged_df, group_keys, *agg_exprs).selectExpr(
        "neighborhood",
        "total_crimes",
        "cleared_crimes",
        "unique_crime_types",
        "victim_ages / total_crimes AS avg_victim_age",
        "total_arrests",
        "unique_charge_types",
        "arrestee_ages / total_arrests AS avg_arrestee_age",
    )


def score_areas(totals_df: DataFrame) -> DataFrame:
    """Compute the scorecard metrics from the output of `compute_area_totals`."""
    return totals_df.selectExpr(
        "neighborhood",
        "total_crimes",
        "total_arrests",
        f"{clearance_percent('cleared_crimes', 'total_crimes')} AS clearance_rate",
        f"{weighted_safety_score('total_arrests', 'cleared_crimes', 'total_crimes')} AS safety_score",
        "unique_crime_types",
        "unique_charge_types",
        "avg_victim_age",
        "avg_arrestee_age",
    )


def sort_by_score(scorecard_df: DataFrame) -> DataFrame:
    """Sort areas by descending safety score with nulls last, breaking ties by name."""
    return scorecard_df.orderBy(
        desc_nulls_last("safety_score"), asc_nulls_last("neighborhood")
    )


def build_area_scorecard(crimes_df: DataFrame, arrests_df: DataFrame) -> DataFrame:
    """Build the sorted scorecard from arrests and from crimes flagged with `was_arrested`."""
    return sort_by_score(
        score_areas(
            compute_area_totals(build_partial_aggregates(crimes_df, arrests_df))
        )
    )


def neighborhood_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the area scorecard for the curated tables, highest safety score first."""
    return sort_by_score(
        create_scratch_table(spark, "scorecard").replace(
            areas_by_score(spark, data_dir)
        )
    )


def area_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-area crime and arrest totals used to compute the scorecard."""
    return compute_area_totals(
        join_and_aggregate(*(read_curated(spark, data_dir, feed) for feed in FEEDS))
    )


def crime_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and cleared curated crimes, distinct offences and mean victim age per area."""
    totals_df = area_outer_join(spark, data_dir).filter("total_crimes IS NOT NULL")
    return totals_df.drop("total_arrests", "unique_charge_types", "avg_arrestee_age")


def arrest_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total curated arrests, distinct charge groups and mean arrestee age per area."""
    partial_df = read_curated(spark, data_dir, ARREST).selectExpr(
        *_row_aggregate_exprs(ARREST), "0 AS cleared"
    )
    return compute_area_totals(merge_partial_aggregates(partial_df)).selectExpr(
        "neighborhood", "total_arrests", "unique_charge_types", "avg_arrestee_age"
    )


def clearance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each area's crimes that have a matching arrest."""
    scorecard_df = score_areas(area_outer_join(spark, data_dir))
    return scorecard_df.selectExpr("neighborhood", "total_crimes", "clearance_rate")


def safety_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's safety score with its crime and arrest totals."""
    scorecard_df = score_areas(area_outer_join(spark, data_dir))
    return scorecard_df.selectExpr(
        "neighborhood", "total_crimes", "total_arrests", "safety_score"
    )


def areas_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sorted scorecard without writing it to a table."""
    return sort_by_score(score_areas(area_outer_join(spark, data_dir)))
