"""Cluster reporting districts by offence mix, using k-means weighted by crime count.

Spark ML's k-means initialisation depends on partitioning, and it may return empty clusters. This
implementation initialises from the data alone and sums integers, so the same rows always produce
the same non-empty clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.errors import DataError
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import lookup_join, with_group_totals
from beatbook.plans.events import read_crime_events
from beatbook.sources.scratch import materialize

_DISTRICT_KEYS = ["rpt_dist_no"]


def cluster_districts(
    crimes: DataFrame, groups: int = 5, tolerance: float = 0.01, max_passes: int = 100
) -> DataFrame:
    """Return each district's `peer_group` and the `distance` of its offence shares to the centroid.

    All districts start in one cluster. An empty cluster is seeded with the district that has the
    largest crime-weighted squared distance to its nearest centroid. The algorithm converges once
    the districts due for reassignment hold at most a `tolerance` fraction of the crimes, and raises
    `DataError` if that takes more than `max_passes` iterations. Clusters are numbered in order of
    their lowest district number.
    """
    valid_crimes = crimes.filter("rpt_dist_no IS NOT NULL AND crm_cd IS NOT NULL")
    counts = materialize(
        aggregate(valid_crimes, [*_DISTRICT_KEYS, "crm_cd"], "count(*) AS n")
    )
    assignments = counts.selectExpr(*_DISTRICT_KEYS, "0 AS centre").distinct()
    for _ in range(max_passes):
        districts = _with_centroid_distances(counts, assignments, groups)
        stats = aggregate(
            districts,
            [],
            "sum(if(nearest = centre, 0, crimes)) / sum(crimes) AS moving",
            "count(DISTINCT centre) AS filled",
            "collect_set(nearest) AS wanted",
            "max(apart[centre]) AS widest",
            "max(struct(crimes * array_min(apart), rpt_dist_no)).rpt_dist_no AS worst",
        ).first()
        if not stats.moving and not stats.widest:
            return _assign_peer_group_ids(districts)
        if stats.filled == groups and stats.moving <= tolerance:
            return _assign_peer_group_ids(districts)
        empty_cluster = min(set(range(groups)) - set(stats.wanted), default="nearest")
        is_seed = f"rpt_dist_no = {stats.worst} AND array_min(apart) > 0"
        assignments = districts.selectExpr(
            *_DISTRICT_KEYS, f"if({is_seed}, {empty_cluster}, nearest) AS centre"
        )
    raise DataError(f"the peer groups have not settled after {max_passes} passes")


def _with_centroid_distances(
    counts: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Compute each district's squared distances to all centroids (`apart`) and the `nearest` one.

    `centre` is the district's current cluster. Profiles and centroids stay in long format, one row
    per offence code, to support any number of codes. Distances are derived from exact dot products,
    so they do not depend on row order.
    """
    assigned = lookup_join(counts, assignments, _DISTRICT_KEYS).selectExpr(
        "*", "cast(n AS decimal(18)) AS exact"
    )
    cluster_sums = (
        f"sum(if(centre = {cluster}, n, 0)) AS in_{cluster}" for cluster in range(k)
    )
    dot_products = ", ".join(f"sum(exact * in_{cluster})" for cluster in range(k))
    districts = materialize(
        aggregate(
            with_group_totals(assigned, ["crm_cd"], *cluster_sums),
            [*_DISTRICT_KEYS, "centre"],
            "sum(n) AS crimes",
            "sum(exact * n) AS squares",
            f"array({dot_products}) AS products",
        )
    )
    totals = aggregate(
        districts, ["centre"], "sum(crimes) AS n", "sum(products[centre]) AS squares"
    )
    centroids = aggregate(
        totals, [], "map_from_entries(collect_list((centre, (n, squares))))"
    )
    squared_distance = """double(squares) / (double(crimes) * crimes)
        - 2 * (double(product) / (double(crimes) * centres[g].n))
        + double(centres[g].squares) / (double(centres[g].n) * centres[g].n)"""
    return (
        districts.withColumn("centres", centroids.scalar())
        .selectExpr(
            "*",
            f"transform(products, (product, g) -> abs({squared_distance})) AS apart",
        )
        .selectExpr("*", "int(array_position(apart, array_min(apart))) - 1 AS nearest")
    )


def _assign_peer_group_ids(districts: DataFrame) -> DataFrame:
    min_districts = aggregate(districts, ["centre"], "min(rpt_dist_no) AS founder")
    cluster_order = aggregate(
        min_districts, [], "sort_array(collect_list((founder, centre))).centre"
    )
    return districts.withColumn("order", cluster_order.scalar()).selectExpr(
        "rpt_dist_no",
        "crimes",
        "int(array_position(order, centre)) AS peer_group",
        "sqrt(apart[centre]) AS distance",
    )


def district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts into five peer groups with a similar offence mix."""
    return cluster_districts(read_crime_events(spark, data_dir))
