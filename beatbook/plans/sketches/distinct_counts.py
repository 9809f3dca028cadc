"""Approximate distinct counts of addresses and cleared reports, from stored sketches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.feeds import ERAS
from beatbook.operators.grouping import aggregate, aggregate_in_bundles, union_all
from beatbook.parallel import run_in_parallel
from beatbook.plans.events import read_arrest_events, read_crime_events
from beatbook.sources.tables import create_scratch_table

# 2^14 HyperLogLog buckets take 16 kB at most and have a standard error of 0.8%.
_ADDRESS_LG_K = 14

# A theta sketch of 2^18 hashes takes 2 MB. Intersections need more hashes than distinct counts do.
_REPORT_NUMBER_LG_K = 18
_THETA_UNION_EXPR = f"theta_union_agg(sketch, {_REPORT_NUMBER_LG_K})"


def sketch_addresses(crimes_df: DataFrame) -> DataFrame:
    """Compute an exact crime count and a HyperLogLog `sketch` of addresses per area and year."""
    # Hash first so that an empty string counts as an address; the sketch would otherwise skip it.
    partial_df = aggregate_in_bundles(
        crimes_df.filter(
            "area_name IS NOT NULL AND address IS NOT NULL AND event_date IS NOT NULL"
        ),
        ["area_name", "year(event_date) AS event_year"],
        "count(*) AS crimes",
        f"hll_sketch_agg(xxhash64(address), {_ADDRESS_LG_K}) AS sketch",
    )
    merge_exprs = ("sum(crimes) AS crimes", "hll_union_agg(sketch) AS sketch")
    return aggregate(partial_df, ["area_name", "event_year"], *merge_exprs)


def estimate_addresses(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct addresses over a cube of area and year; rolled-up dimensions are null."""
    return sketches_df.cube("area_name", "event_year").agg(
        expr("sum(crimes) AS crimes"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS addresses"),
    )


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct crime addresses per area and year, with subtotals and a grand total."""
    sketches_df = sketch_addresses(read_crime_events(spark, data_dir))
    return estimate_addresses(
        create_scratch_table(spark, "address-sketches").replace(sketches_df)
    )


def sketch_report_numbers(crimes_df: DataFrame, arrests_df: DataFrame) -> DataFrame:
    """Build theta sketches of report numbers: one per crime year and one for all arrests."""
    report_numbers_df = union_all(
        [
            crimes_df.filter("event_date IS NOT NULL").selectExpr(
                "feed", "report_no", "year(event_date) AS event_year"
            ),
            arrests_df.selectExpr("feed", "report_no"),
        ]
    )
    partial_df = aggregate_in_bundles(
        report_numbers_df.filter("report_no IS NOT NULL"),
        ["feed", "event_year"],
        f"theta_sketch_agg(report_no, {_REPORT_NUMBER_LG_K}) AS sketch",
    )
    return aggregate(
        partial_df, ["feed", "event_year"], f"{_THETA_UNION_EXPR} AS sketch"
    )


def estimate_clearance(sketches_df: DataFrame) -> DataFrame:
    """Estimate yearly distinct crime `reports` and those `cleared` by an arrest in any year."""
    arrest_sketch = aggregate(
        sketches_df.filter("feed = 'arrest'"), [], _THETA_UNION_EXPR
    ).scalar()
    crime_sketches_df = sketches_df.filter("feed = 'crime'")
    yearly_df = aggregate(
        crime_sketches_df, ["event_year"], f"{_THETA_UNION_EXPR} AS reported"
    )
    reports_expr = "theta_sketch_estimate(reported)"
    cleared_expr = "theta_sketch_estimate(theta_intersection(reported, arrested))"
    return yearly_df.withColumn("arrested", arrest_sketch).selectExpr(
        "event_year",
        f"{reports_expr} AS reports",
        f"least({cleared_expr}, {reports_expr}) AS cleared",
    )


def approx_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cleared crimes per year, as a quick check before a rebuild."""

    def write_sketches(era: str) -> DataFrame:
        event_dfs = read_crime_events(spark, data_dir, era), read_arrest_events(
            spark, data_dir, era
        )
        return create_scratch_table(spark, f"{era}-number-sketches").replace(
            sketch_report_numbers(*event_dfs)
        )

    return estimate_clearance(
        union_all(
            run_in_parallel(spark, *(partial(write_sketches, era) for era in ERAS))
        )
    )
