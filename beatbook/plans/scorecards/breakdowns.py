"""Scorecard metrics by year, district and offence, computed from crime and arrest events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.functions.metrics import (
    age_band,
    clearance_percent,
    weighted_safety_score,
)
from beatbook.operators.grouping import aggregate, union_all
from beatbook.plans.events import (
    COUNT_ARRESTS,
    COUNT_CRIMES,
    read_all_events,
    read_arrest_events,
    read_crime_events,
    with_arrest_flag,
)

OFFENCE_COLUMNS = ("crm_cd", "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")


def _flag_and_union(crimes_df: DataFrame, arrests_df: DataFrame) -> DataFrame:
    return union_all([with_arrest_flag(crimes_df, arrests_df), arrests_df])


def build_yearly_scorecard(crimes_df: DataFrame, arrests_df: DataFrame) -> DataFrame:
    """Compute totals and safety score per area and year, and rank the areas within each year.

    An arrest clears its crime regardless of the arrest's area or year. Tied areas share a rank.
    `crime_change` is the difference from the previous calendar year, or null if that has no row.
    """
    totals_df = aggregate(
        _flag_and_union(crimes_df, arrests_df).filter(
            "area_name IS NOT NULL AND event_date IS NOT NULL"
        ),
        ["area_name", "year(event_date) AS event_year"],
        "count_if(feed = 'crime') AS total_crimes",
        "count_if(was_arrested) AS cleared_crimes",
        "count_if(feed = 'arrest') AS total_arrests",
    )
    score_expr = weighted_safety_score(
        "total_arrests", "cleared_crimes", "total_crimes"
    )
    rank_expr = (
        "rank() OVER (PARTITION BY event_year ORDER BY safety_score DESC NULLS LAST)"
    )
    prior_year_window = "PARTITION BY area_name ORDER BY event_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return totals_df.selectExpr("*", f"{score_expr} AS safety_score").selectExpr(
        "*",
        f"if(safety_score IS NULL, NULL, {rank_expr}) AS score_rank",
        f"total_crimes - max(total_crimes) OVER ({prior_year_window}) AS crime_change",
    )


def scorecard_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly scorecard with ranks and the year-over-year change in crimes."""
    return build_yearly_scorecard(
        read_crime_events(spark, data_dir), read_arrest_events(spark, data_dir)
    )


def roll_up_districts(crimes_df: DataFrame, arrests_df: DataFrame) -> DataFrame:
    """Roll up totals, exact distinct counts and clearance to district, area and city `grain`.

    A rollup with two distinct counts replicates its input, so rows are pre-aggregated by district
    and description to keep that input small.
    """
    counts_df = aggregate(
        _flag_and_union(crimes_df, arrests_df),
        ["area_name", "district", "crm_cd_desc", "charge_group_description"],
        COUNT_CRIMES,
        COUNT_ARRESTS,
        "count_if(was_arrested) AS cleared",
    )
    # A rollup of empty input has no grand total, so add a row of zeros to guarantee the city row.
    zero_row_df = counts_df.sparkSession.range(1).selectExpr(
        "0L AS crimes", "0L AS arrests", "0L AS cleared"
    )
    totals_df = (
        union_all([counts_df, zero_row_df])
        .rollup("area_name", "district")
        .agg(
            expr("decode(grouping_id(), 0, 'district', 1, 'area', 'city') AS grain"),
            expr("sum(crimes) AS crimes"),
            expr("sum(cleared) AS cleared"),
            expr("sum(arrests) AS arrests"),
            expr("count(DISTINCT crm_cd_desc) AS crime_types"),
            expr("count(DISTINCT charge_group_description) AS charge_types"),
        )
    )
    return totals_df.filter("grain = 'city' OR crimes + arrests > 0").selectExpr(
        "grain",
        "* EXCEPT (grain)",
        "try_divide(100 * cleared, crimes) AS clearance_rate",
    )


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scorecard metrics for the city, each area and each reporting district."""
    return roll_up_districts(
        read_crime_events(spark, data_dir), read_arrest_events(spark, data_dir)
    )


def compute_offence_clearance(crimes_df: DataFrame, arrests_df: DataFrame) -> DataFrame:
    """Compute clearance by offence code and weapon use. A report counts once per distinct code."""
    offences_df = with_arrest_flag(crimes_df, arrests_df).selectExpr(
        f"explode(array_distinct(array({', '.join(OFFENCE_COLUMNS)}))) AS offence_code",
        "weapon_used_cd IS NOT NULL AS armed",
        "crm_cd",
        "was_arrested",
    )
    return aggregate(
        offences_df.filter("offence_code IS NOT NULL"),
        ["offence_code", "armed"],
        "count(*) AS crimes",
        "count_if(crm_cd = offence_code) AS as_main",
        "count_if(was_arrested) AS cleared",
    ).selectExpr("*", f"{clearance_percent('cleared', 'crimes')} AS clearance_rate")


def clearance_by_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clearance for each primary or secondary offence, with and without a weapon."""
    return compute_offence_clearance(
        read_crime_events(spark, data_dir), read_arrest_events(spark, data_dir)
    )


def compare_with_case_mix(crimes_df: DataFrame, arrests_df: DataFrame) -> DataFrame:
    """Compare each area's cleared crimes with the number `expected` for its case mix.

    The expected count applies the citywide clearance rate by offence and weapon use to the area's
    crimes. A `clearance_ratio` above 1 means the area outperforms the city on comparable cases. An
    absolute `z_score` above about 2 means the difference is statistically significant.
    """
    case_counts_df = aggregate(
        with_arrest_flag(crimes_df, arrests_df),
        ["area_name", "crm_cd", "weapon_used_cd IS NOT NULL AS armed"],
        "count(*) AS n",
        "count_if(was_arrested) AS solved",
    )
    case_type_window = "OVER (PARTITION BY crm_cd, armed)"
    area_totals_df = aggregate(
        case_counts_df.selectExpr(
            "*",
            f"sum(solved) {case_type_window} / sum(n) {case_type_window} AS city_share",
        ),
        ["area_name"],
        "sum(n) AS crimes",
        "sum(solved) AS cleared",
        "sum(n * city_share) AS expected",
        "sum(n * city_share * (1 - city_share)) AS variance",
    )
    return area_totals_df.selectExpr(
        "* EXCEPT (variance)",
        "try_divide(cleared, expected) AS clearance_ratio",
        "try_divide(cleared - expected, sqrt(variance)) AS z_score",
    )


def case_mix_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's clearance relative to the city, adjusted for case mix."""
    return compare_with_case_mix(
        read_crime_events(spark, data_dir), read_arrest_events(spark, data_dir)
    )


def rank_top_offences(crimes_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each district's `top_n` most frequent offences, breaking ties by lowest code.

    `location_quotient` is the offence's district share divided by its citywide share: 2 means twice
    as common in the district. The windows run on aggregated counts, one row per district and code.
    """
    counts_df = aggregate(
        crimes_df.filter("rpt_dist_no IS NOT NULL AND crm_cd IS NOT NULL"),
        ["rpt_dist_no", "crm_cd"],
        "count(*) AS crimes",
    )
    with_city_total_df = counts_df.withColumn(
        "city_crimes", aggregate(counts_df, [], "sum(crimes)").scalar()
    )
    shares_df = with_city_total_df.selectExpr(
        "rpt_dist_no",
        "row_number() OVER (PARTITION BY rpt_dist_no ORDER BY crimes DESC, crm_cd) AS place",
        "crm_cd",
        "crimes",
        "crimes / sum(crimes) OVER (PARTITION BY rpt_dist_no) AS district_share",
        "sum(crimes) OVER (PARTITION BY crm_cd) / city_crimes AS city_share",
    )
    return shares_df.filter(f"place <= {top_n}").selectExpr(
        "* EXCEPT (city_share)", "district_share / city_share AS location_quotient"
    )


def top_offences_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's five most frequent offences with their location quotients."""
    return rank_top_offences(read_crime_events(spark, data_dir))


def build_demographic_cube(events_df: DataFrame) -> DataFrame:
    """Build a cube of victim and arrestee counts over area, age band, sex and descent.

    `rolled_up` is the grouping ID: bits 8, 4, 2 and 1 mark the rolled-up dimensions, which
    distinguishes subtotals from null values. The cube has 16 grouping sets, so it runs on
    pre-aggregated counts rather than individual events.
    """
    counts_df = aggregate(
        events_df,
        ["area_name", f"{age_band('person_age')} AS age_band", "sex", "descent"],
        COUNT_CRIMES,
        COUNT_ARRESTS,
    )
    cube_df = counts_df.cube("area_name", "age_band", "sex", "descent").agg(
        expr("int(grouping_id()) AS rolled_up"),
        expr("sum(crimes) AS victims"),
        expr("sum(arrests) AS arrestees"),
    )
    return cube_df.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims and arrestees by every combination of area, age band, sex and descent."""
    return build_demographic_cube(read_all_events(spark, data_dir))
