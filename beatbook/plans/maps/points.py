"""Point layers: one unweighted point per curated report, or a weighted sample of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import ARREST, CRIME, Feed
from beatbook.operators.grouping import TASK_BUNDLE, aggregate
from beatbook.operators.joins import lookup_join
from beatbook.plans.curation.tables import read_curated
from beatbook.sources.scratch import materialize
from beatbook.sources.tables import create_scratch_table

# Only rows with null coordinates are excluded from the maps; (0, 0) and outliers are included.
HAS_COORDINATES = "lat IS NOT NULL AND lon IS NOT NULL"


def heat_points(curated: DataFrame, feed: Feed) -> DataFrame:
    """Select the position, offence and event time of each curated row that has both coordinates."""
    return curated.filter(HAS_COORDINATES).selectExpr(
        "lat", "lon", feed.offence_label, feed.event_time
    )


def _materialize_points(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    points = heat_points(read_curated(spark, data_dir, feed), feed)
    return create_scratch_table(spark, f"{feed.name}-points").replace(points)


def crime_heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the point layer of the crime heat map."""
    return _materialize_points(spark, data_dir, CRIME)


def arrest_heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the point layer of the arrest heat map."""
    return _materialize_points(spark, data_dir, ARREST)


def sample_points(
    crimes: DataFrame, max_per_area: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `max_per_area` curated crimes per area; `weight` sums to the area's total.

    The reports with the smallest hashes are selected, so the sample is uniform, deterministic, and
    changes little from month to month. Spark applies the limit in every task before the shuffle,
    for `max_per_area` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    points = materialize(
        crimes.filter(HAS_COORDINATES).selectExpr("dr_no", "area_name", "lat", "lon")
    )
    sampled = points.selectExpr("*", TASK_BUNDLE)
    for partition_keys in ("area_name, bundle", "area_name"):
        rank = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY xxhash64({seed}, dr_no), dr_no)"
        sampled = (
            sampled.selectExpr("*", f"{rank} AS draw")
            .filter(f"draw <= {max_per_area}")
            .drop("draw")
        )
    weights = aggregate(
        points, ["area_name"], f"count(*) / least(count(*), {max_per_area}) AS weight"
    )
    return lookup_join(sampled, weights, ["area_name"]).drop("bundle")


def heat_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 200 crimes per area, small enough for a browser map."""
    return sample_points(read_curated(spark, data_dir, CRIME))
