"""Area name standardization.

The feeds spell some area names in several ways. The scorecard treats each variant as a separate
area, which splits arrests from their crimes. The area code is used to map all variants to one
canonical name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from beatbook.feeds import FEEDS, Feed
from beatbook.functions.numbers import DIGITS_PATTERN, try_parse_number
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import lookup_join, with_group_totals
from beatbook.plans.curation.tables import read_curated
from beatbook.plans.events import COUNT_ARRESTS, COUNT_CRIMES
from beatbook.plans.scorecards.areas import (
    compute_area_totals,
    sort_by_score,
    join_and_aggregate,
    score_areas,
)
from beatbook.sources.downloads import read_feed
from beatbook.sources.scratch import materialize


def count_area_name_variants(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count raw rows per area code and name; `usual_name` is the code's most frequent name."""
    area_names_df = union_all(
        raw_df.selectExpr(
            f"'{feed.name}' AS feed",
            f"{try_parse_number(feed.area_code, DIGITS_PATTERN, 'smallint')} AS area_code",
            "area_name",
        )
        for feed, raw_df in raw_by_feed.items()
    )
    variants_df = aggregate(
        area_names_df.dropna(), ["area_code", "area_name"], COUNT_CRIMES, COUNT_ARRESTS
    )
    canonical_name_expr = (
        "min(struct(-(crimes + arrests), area_name)).area_name AS usual_name"
    )
    return with_group_totals(variants_df, ["area_code"], canonical_name_expr)


def standardize_area_names(
    curated_df: DataFrame, feed: Feed, names_df: DataFrame
) -> DataFrame:
    """Replace `area_name` with the area code's `usual_name`, leaving unmatched rows unchanged."""
    lookup_df = names_df.selectExpr(f"area_code AS {feed.area_code}", "usual_name")
    return (
        lookup_join(curated_df, lookup_df, [feed.area_code])
        .withColumn("area_name", coalesce("usual_name", "area_name"))
        .drop("usual_name")
    )


def area_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area name variant with its row count per feed and its canonical name."""
    return count_area_name_variants(
        {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    )


def harmonised_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the area scorecard with name variants merged under their canonical name."""
    variants_df = area_name_variants(spark, data_dir)
    names_df = materialize(variants_df.filter("area_name = usual_name"))
    standardized_dfs = (
        standardize_area_names(read_curated(spark, data_dir, feed), feed, names_df)
        for feed in FEEDS
    )
    return sort_by_score(
        score_areas(compute_area_totals(join_and_aggregate(*standardized_dfs)))
    )
