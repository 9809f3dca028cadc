"""Measure whether arrests deter nearby crime, as the safety score assumes, or displace it.

Crime-arrest pairs are counted without materialising them. The bounding box around an arrest is
summed one axis at a time: daily counts along `x`, running totals over days, then sums along `y`.
Each task therefore processes one row per block and day, even with skewed addresses or report numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.geo import BLOCK_COLUMNS, IN_REGION
from beatbook.operators.grid import explode_to_blocks
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import lookup_join, with_keys_of
from beatbook.operators.ordered import sum_preceding
from beatbook.parallel import run_in_parallel
from beatbook.plans.events import read_arrest_events, read_crime_events
from beatbook.sources.scratch import materialize

_BLOCK_DAY_KEYS = ["y", "x", "day"]
_GROUP_KEYS = ["area_name", "charge_group_code"]
_COUNT_COLUMNS = ["near_before", "near_after", "ring_before", "ring_after"]
_SORT_ORDER_BY_DIRECTION = {"before": "day", "after": "day DESC"}


def compare_around_arrests(
    crimes: DataFrame,
    arrests: DataFrame,
    days: int = 28,
    near_radius: int = 1,
    ring_radius: int = 3,
) -> DataFrame:
    """Count `arrests`, and crimes 1 to `days` days before and after, per area and charge group.

    A crime is near if it is within `near_radius` blocks on both axes, and otherwise in the ring if
    within `ring_radius`. It counts once per arrest, excluding arrests with the same report number,
    which resulted from it. Events without a valid date or outside the region are excluded.
    """
    if days < 1 or not 0 <= near_radius <= ring_radius:
        raise ValueError(
            "the span needs a day or more, and the ring must enclose the near blocks"
        )
    daily_crimes, daily_arrests = run_in_parallel(
        crimes.sparkSession,
        lambda: _count_by_block_and_day(crimes),
        lambda: _count_by_block_and_day(arrests, *_GROUP_KEYS),
    )

    def count_pairs(
        crime_counts: DataFrame, arrest_counts: DataFrame, sign: int, *join_keys: str
    ) -> DataFrame:
        nearby_counts = _sum_nearby_crimes(
            crime_counts, arrest_counts, list(join_keys), days, near_radius, ring_radius
        )
        return lookup_join(
            arrest_counts, nearby_counts, [*join_keys, *_BLOCK_DAY_KEYS], how="inner"
        ).selectExpr(
            *_GROUP_KEYS, *(f"{sign} * n * {name} AS {name}" for name in _COUNT_COLUMNS)
        )

    matched_crimes = with_keys_of(
        daily_crimes.filter("report_no IS NOT NULL"), daily_arrests, ["report_no"]
    )
    matched_arrests = with_keys_of(
        daily_arrests.filter("report_no IS NOT NULL"), daily_crimes, ["report_no"]
    )
    partial_counts = [
        daily_arrests.selectExpr(*_GROUP_KEYS, "n AS arrests"),
        count_pairs(daily_crimes, daily_arrests, 1),
        count_pairs(matched_crimes, matched_arrests, -1, "report_no"),
    ]
    total_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in ("arrests", *_COUNT_COLUMNS)
    )
    return aggregate(union_all(partial_counts), _GROUP_KEYS, *total_exprs)


def _count_by_block_and_day(events: DataFrame, *extra_keys: str) -> DataFrame:
    valid_events = events.filter(f"{IN_REGION} AND event_date IS NOT NULL")
    keys = ["report_no", *BLOCK_COLUMNS, "unix_date(event_date) AS day", *extra_keys]
    return materialize(aggregate(valid_events, keys, "count(*) AS n"))


def _sum_nearby_crimes(
    crimes: DataFrame,
    arrests: DataFrame,
    join_keys: list[str],
    days: int,
    near_radius: int,
    ring_radius: int,
) -> DataFrame:
    """Compute `_COUNT_COLUMNS` per arrest block and day, over crimes that match on `join_keys`."""
    keys = [*join_keys, *_BLOCK_DAY_KEYS]
    offsets = range(-ring_radius, ring_radius + 1)
    crimes_along_x = explode_to_blocks(
        aggregate(crimes, keys, "sum(n) AS n"), [(0, dx) for dx in offsets]
    )
    arrests_along_y = explode_to_blocks(
        arrests.select(keys).distinct(), [(dy, 0) for dy in offsets]
    )
    partition_keys = [*join_keys, "y", "x"]
    strip_counts = aggregate(
        union_all([crimes_along_x.drop("dy"), arrests_along_y.drop("dx")]).repartition(
            *partition_keys
        ),
        keys,
        f"sum(n) FILTER (WHERE abs(dx) <= {near_radius}) AS narrow",
        "sum(n) AS wide",
        "collect_set(dy) AS asked_from",
    )
    rolling_sum_exprs = (
        f"{sum_preceding(width, ', '.join(partition_keys), order, days)} AS {width}_{direction}"
        for direction, order in _SORT_ORDER_BY_DIRECTION.items()
        for width in ("narrow", "wide")
    )
    rolling_counts = (
        strip_counts.selectExpr("*", *rolling_sum_exprs)
        .filter("wide_before + wide_after > 0")
        .selectExpr("*", "explode(asked_from) AS dy")
    )
    near_exprs = {
        direction: f"if(abs(dy) <= {near_radius}, narrow_{direction}, 0)"
        for direction in _SORT_ORDER_BY_DIRECTION
    }
    return aggregate(
        rolling_counts,
        [*join_keys, "y - dy AS y", "x", "day"],
        *(
            f"sum({near_exprs[direction]}) AS near_{direction}"
            for direction in _SORT_ORDER_BY_DIRECTION
        ),
        *(
            f"sum(wide_{direction} - {near_exprs[direction]}) AS ring_{direction}"
            for direction in _SORT_ORDER_BY_DIRECTION
        ),
    )


def crime_around_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes in the four weeks before and after arrests, nearby and in the outer ring."""
    return compare_around_arrests(
        read_crime_events(spark, data_dir), read_arrest_events(spark, data_dir)
    )
