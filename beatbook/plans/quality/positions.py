"""Impute missing coordinates and detect location outliers that would distort the maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import CRIME, FEEDS
from beatbook.functions.geo import CELL_COLUMNS, IN_REGION, cell_to_degrees, distance_km
from beatbook.functions.text import address_key
from beatbook.operators.grouping import aggregate, unpivot_columns, union_all
from beatbook.operators.joins import salted_lookup_join
from beatbook.operators.ordered import exact_median
from beatbook.sources.downloads import read_feed
from beatbook.sources.scratch import materialize

# A district's coordinates are ranked in buckets about a metre wide, each in a separate task.
_MEDIAN_STEP_DEGREES = 1e-5


def impute_coordinates(df: DataFrame) -> DataFrame:
    """Impute missing or out-of-region coordinates from the most frequent grid cell per `address`.

    Only rows that need imputation are returned. Ties are broken by lowest latitude, then longitude.
    `support` is the number of rows backing the imputed cell, or 0 if there is no match. Columns
    other than the address and coordinates are passed through.
    """
    keyed_df = df.selectExpr(
        "* EXCEPT (address)", f"{address_key('address')} AS address_key"
    )
    cell_counts = aggregate(
        keyed_df.filter(IN_REGION), ["address_key", *CELL_COLUMNS], "count(*) AS n"
    )
    most_frequent_cells = aggregate(
        cell_counts.filter("address_key IS NOT NULL"),
        ["address_key"],
        "min(struct(-n, lat_cell, lon_cell, n)) AS best",
    )
    invalid_coords_df = keyed_df.filter(f"{IN_REGION} IS NOT TRUE")
    return salted_lookup_join(
        invalid_coords_df, most_frequent_cells, ["address_key"]
    ).selectExpr(
        "* EXCEPT (lat, lon, best)",
        f"{cell_to_degrees('best.lat_cell')} AS lat",
        f"{cell_to_degrees('best.lon_cell')} AS lon",
        "coalesce(best.n, 0) AS support",
    )


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid crime and arrest coordinates from rows with the same address."""
    locations = union_all(
        read_feed(spark, data_dir, feed).selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.key} AS report_no",
            "address",
            "lat",
            "lon",
        )
        for feed in FEEDS
    )
    return impute_coordinates(locations)


def find_location_outliers(crimes: DataFrame, max_km: float = 3.0) -> DataFrame:
    """Return in-region crimes that are more than `max_km` from the centre of their district.

    The centre is the exact median of each coordinate, which is robust to outliers.
    """
    points = crimes.filter(f"rpt_dist_no IS NOT NULL AND {IN_REGION}").selectExpr(
        "dr_no", "rpt_dist_no", "lat", "lon"
    )
    coordinates = unpivot_columns(points, ["lat", "lon"], "double", "rpt_dist_no")
    centres = aggregate(
        exact_median(
            coordinates, ["rpt_dist_no", "column_name"], "value", _MEDIAN_STEP_DEGREES
        ),
        ["rpt_dist_no"],
        "max(median) FILTER (WHERE column_name = 'lat') AS centre_lat",
        "max(median) FILTER (WHERE column_name = 'lon') AS centre_lon",
    )
    return (
        salted_lookup_join(points, materialize(centres), ["rpt_dist_no"])
        .selectExpr(
            "*",
            f"{distance_km('lat', 'lon', 'centre_lat', 'centre_lon')} AS distance_km",
        )
        .filter(f"distance_km > {max_km}D")
    )


def misplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw crimes more than 3 km from the centre of their reporting district."""
    return find_location_outliers(read_feed(spark, data_dir, CRIME))
