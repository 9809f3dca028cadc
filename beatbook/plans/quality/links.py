"""Record linkage quality for curated crimes and arrests joined on report number.

All clearance metrics assume that matching report numbers identify the same case. These reports
test that assumption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import FEEDS
from beatbook.operators.grouping import aggregate
from beatbook.plans.curation.tables import join_arrests, read_curated


def measure_links(crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """Count joined pairs, location matches and implausible arrest times per crime area."""
    pairs = join_arrests(
        crimes,
        arrests,
        "area_name AS arrest_area",
        "reporting_district",
        "arrest_datetime",
    )
    return aggregate(
        pairs,
        ["area_name"],
        "count(*) AS pairs",
        "count_if(area_name = arrest_area) AS same_area",
        "count_if(rpt_dist_no = reporting_district) AS same_district",
        "count(datetime_occ, arrest_datetime) AS timed",
        "count_if(arrest_datetime < datetime_occ) AS arrest_first",
        "count_if(arrest_datetime > datetime_occ + INTERVAL '365' DAY) AS over_a_year",
    )


def link_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well matched crimes and arrests agree on location and time, per area."""
    return measure_links(*(read_curated(spark, data_dir, feed) for feed in FEEDS))


def count_charges_by_offence(crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """Count pairs per offence and charge group; `lift` is their frequency relative to chance."""
    pair_counts = aggregate(
        join_arrests(crimes, arrests, "charge_group_code"),
        ["int(crm_cd) AS crm_cd", "int(charge_group_code) AS charge_group_code"],
        "count(*) AS pairs",
    )
    total_pairs = aggregate(pair_counts, [], "sum(pairs)").scalar()
    shares = pair_counts.withColumn("all_pairs", total_pairs).selectExpr(
        "* EXCEPT (all_pairs)",
        "pairs / sum(pairs) OVER (PARTITION BY crm_cd) AS offence_share",
        "sum(pairs) OVER (PARTITION BY charge_group_code) / all_pairs AS charge_share",
    )
    return shares.selectExpr(
        "* EXCEPT (charge_share)", "offence_share / charge_share AS lift"
    )


def offence_charge_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of charge groups per reported offence, for crimes with an arrest."""
    return count_charges_by_offence(
        *(read_curated(spark, data_dir, feed) for feed in FEEDS)
    )
