"""Approximate percentiles and frequent items, each from one scan that shuffles only sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.feeds import FEEDS
from beatbook.functions.text import address_key
from beatbook.functions.times import to_epoch_minute, try_parse_date
from beatbook.operators.grouping import aggregate, aggregate_in_bundles, union_all
from beatbook.plans.events import read_arrest_events
from beatbook.sources.downloads import read_feed


def estimate_wait_percentiles(
    arrests_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    sketch_size: int = 4000,
) -> DataFrame:
    """Estimate percentiles of the minutes from arrest to booking, per booking location.

    The row with a null location covers all locations. Each estimate is an observed wait time. A KLL
    sketch of the default size has a normalized rank error of at most about 0.0007. Bookings dated
    before their arrest are excluded.
    """
    booking_minute_expr = to_epoch_minute(
        try_parse_date("booking_date"), "booking_time"
    )
    waits_df = arrests_df.selectExpr(
        "booking_location_code", f"{booking_minute_expr} - minute AS wait"
    ).filter("booking_location_code IS NOT NULL AND wait >= 0")
    partial_df = aggregate_in_bundles(
        waits_df,
        ["booking_location_code"],
        f"kll_sketch_agg_bigint(wait, {sketch_size}) AS sketch",
    )
    merged_df = partial_df.rollup("booking_location_code").agg(
        expr(f"kll_merge_agg_bigint(sketch, {sketch_size}) AS sketch")
    )
    return merged_df.selectExpr(
        "booking_location_code",
        "kll_sketch_get_n_bigint(sketch) AS bookings",
        *(
            f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}_minutes"
            for p in percentiles
        ),
    )


def approx_booking_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrest-to-booking wait percentiles, per booking location and citywide."""
    return estimate_wait_percentiles(read_arrest_events(spark, data_dir))


def estimate_frequent_addresses(
    addresses_df: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find the most frequent addresses per `feed` using a frequent-items sketch.

    The result includes every address whose share of rows is at least `min_support`, and none below
    half of that. Rows without an address are ignored. The error in a share is at most
    3.5 / max_items_tracked, under a fifth of `min_support`, and the cutoff is midway between the
    two bounds.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(20 / min_support)
    partial_df = aggregate_in_bundles(
        addresses_df.filter("trim(address) <> ''"),
        ["feed"],
        f"approx_top_k_accumulate({address_key('address')}, {max_items_tracked}) AS sketch",
        "count(*) AS feed_rows",
    )
    top_k_df = aggregate(
        partial_df,
        ["feed"],
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top",
        "sum(feed_rows) AS feed_rows",
    )
    candidates_df = top_k_df.selectExpr(
        "feed", "inline(top) AS (address_key, estimated_rows)", "feed_rows"
    )
    return candidates_df.filter(f"estimated_rows >= {0.75 * min_support}D * feed_rows")


def approx_busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's most frequent addresses, such as default locations that distort maps."""
    addresses_df = union_all(
        read_feed(spark, data_dir, feed).selectExpr(f"'{feed.name}' AS feed", "address")
        for feed in FEEDS
    )
    return estimate_frequent_addresses(addresses_df)
