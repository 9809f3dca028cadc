"""Locate patrol centres by k-means clustering of crime locations (Lloyd's algorithm)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from beatbook.functions.geo import CELL_COLUMNS, IN_REGION, cell_to_degrees
from beatbook.functions.vectors import array_literal
from beatbook.operators.grouping import aggregate
from beatbook.plans.events import read_crime_events
from beatbook.sources.scratch import materialize

_CENTROIDS_SCHEMA = (
    "array<struct<centre_no: int, lat: double, lon: double, crimes: bigint>>"
)


def fit_centroids(crimes: DataFrame, k: int = 21, iterations: int = 10) -> DataFrame:
    """Fit `k` centroids, initialised at the highest-count cells and updated `iterations` times.

    Each iteration scans the materialised cell counts once and returns one row per centroid. Integer
    sums make the result independent of partitioning. The `crimes` column counts the crimes assigned
    to a centroid in the last iteration; the centroid of an empty cluster keeps its position.
    """
    counts = aggregate(crimes.filter(IN_REGION), CELL_COLUMNS, "count(*) AS n")
    cells = materialize(
        counts.selectExpr("double(lat_cell) lat", "double(lon_cell) lon", "n")
    )
    top_cells = cells.orderBy(desc("n"), "lat", "lon").take(k)
    centroids = [
        {"centre_no": centroid_id, "lat": cell.lat, "lon": cell.lon, "crimes": 0}
        for centroid_id, cell in enumerate(top_cells, start=1)
    ]
    for _ in range(iterations):
        updated = {
            row.centre_no: row.asDict()
            for row in _update_centroids(cells, centroids).collect()
        }
        centroids = [
            updated.get(centroid["centre_no"], {**centroid, "crimes": 0})
            for centroid in centroids
        ]

    return crimes.sparkSession.sql(
        f"SELECT inline({array_literal(centroids, _CENTROIDS_SCHEMA)})"
    ).selectExpr(
        "centre_no",
        f"{cell_to_degrees('lat')} AS lat",
        f"{cell_to_degrees('lon')} AS lon",
        "crimes",
    )


def _update_centroids(cells: DataFrame, centroids: list[dict]) -> DataFrame:
    """Assign cells to the nearest centroid and return each cluster's weighted mean and crime count.

    Ties are broken by the lowest `centre_no`.
    """
    squared_distance_expr = "pow(lat - centre.lat, 2D) + pow(lon - centre.lon, 2D)"
    distances_expr = f"transform({array_literal(centroids, _CENTROIDS_SCHEMA)}, centre -> {squared_distance_expr}) AS squares"
    return aggregate(
        cells.selectExpr("*", distances_expr),
        ["array_position(squares, array_min(squares)) AS centre_no"],
        "sum(n * bigint(lat)) / sum(n) AS lat",
        "sum(n * bigint(lon)) / sum(n) AS lon",
        "sum(n) AS crimes",
    )


def patrol_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 21 patrol centres to crime locations, for comparison with the existing areas."""
    return fit_centroids(read_crime_events(spark, data_dir))
