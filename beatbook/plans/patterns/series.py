"""Detect crime series: connected components of same-offence crimes close in space and time.

Two crimes are linked if they are in the same or adjacent blocks and within a maximum time gap.
Enumerating all edges would be quadratic at a high-volume address, so the graph is contracted first:

1. Crimes with the same offence, block and time slot (one maximum gap long) are all linked.
   They form a *cluster*, identified by its lowest report number.
2. Blocks are adjacent if and only if they share a 2x2 square. Within a square only time matters,
   so its clusters form contiguous runs, and each needs only one edge to its predecessor.
3. A report number that appears in several clusters connects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.times import MINUTES_PER_DAY
from beatbook.operators.components import connected_components
from beatbook.operators.grid import to_period_index, explode_to_blocks
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import lookup_join, salted_lookup_join
from beatbook.plans.events import read_crime_events, filter_valid_time_and_location
from beatbook.sources.scratch import materialize

_CLUSTER_KEYS = ["crm_cd", "y", "x", "slot"]
_GRID_OFFSETS = ((0, 0), (0, 1), (1, 0), (1, 1))


def find_crime_series(crimes: DataFrame, days: int = 7) -> DataFrame:
    """Return reports in series of two or more, with each series' lowest report number and size."""
    max_gap_minutes = days * MINUTES_PER_DAY
    points = (
        filter_valid_time_and_location(crimes)
        .filter("dr_no IS NOT NULL AND crm_cd IS NOT NULL")
        .selectExpr(
            "dr_no",
            "crm_cd",
            "y",
            "x",
            "minute",
            f"{to_period_index('minute', max_gap_minutes)} AS slot",
        )
    )
    clusters = aggregate(
        points,
        _CLUSTER_KEYS,
        "min(dr_no) AS cluster",
        "min(minute) AS opens",
        "max(minute) AS closes",
    )
    members = materialize(
        salted_lookup_join(points, clusters, _CLUSTER_KEYS).drop("minute", "slot")
    )
    report_nodes = aggregate(
        members, ["dr_no"], "min(cluster) AS node", "max(cluster) AS farthest"
    )
    multi_cluster_reports = salted_lookup_join(
        members, report_nodes.filter("node <> farthest"), ["dr_no"], how="inner"
    )
    edges = _build_cluster_edges(
        members.drop("dr_no").distinct(), max_gap_minutes
    ).union(multi_cluster_reports.selectExpr("cluster", "node"))
    labelled = lookup_join(
        report_nodes, connected_components(edges), ["node"]
    ).selectExpr("dr_no", "coalesce(component, node) AS component")
    series = aggregate(
        labelled, ["component"], "min(dr_no) AS series_no", "count(*) AS series_size"
    )
    in_series = lookup_join(
        labelled, series.filter("series_size > 1"), ["component"], how="inner"
    )
    return in_series.drop("component")


def _build_cluster_edges(clusters: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Link each cluster to its predecessor in the same run, in each of its four 2x2 squares."""
    window_spec = "PARTITION BY crm_cd, y, x ORDER BY opens, closes, cluster"
    latest_end_expr = f"max(closes) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prev_cluster_expr = f"if(opens - {latest_end_expr} <= {max_gap_minutes}, lag(cluster) OVER ({window_spec}), NULL)"
    squares = explode_to_blocks(clusters, _GRID_OFFSETS)
    return squares.selectExpr("cluster AS a", f"{prev_cluster_expr} AS b").dropna()


def crime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of same-offence crimes linked by gaps of at most one block and one week."""
    return find_crime_series(read_crime_events(spark, data_dir))
