"""Valid crimes and arrests in a common event schema, the input to most analyses.

Unlike the curated tables, events need no shuffle: rows are not deduplicated, and a row with an
unparseable time is kept in every analysis that does not use the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import ARREST, CRIME, FEEDS, Feed
from beatbook.functions.geo import BLOCK_COLUMNS, IN_REGION
from beatbook.functions.times import to_epoch_minute, try_parse_date
from beatbook.operators.grouping import union_all
from beatbook.operators.joins import flag_matches
from beatbook.sources.downloads import read_feed

COUNT_CRIMES = "count_if(feed = 'crime') AS crimes"
COUNT_ARRESTS = "count_if(feed = 'arrest') AS arrests"


def events(raw: DataFrame, feed: Feed) -> DataFrame:
    """Filter to rows with a valid age and sex, and add the columns common to both feeds.

    `event_date` is the date as recorded and `minute` is minutes since the Unix epoch, so a time of
    2400 rolls only `minute` over to the next day. Each is null if it cannot be parsed.
    """
    date_column, time_column = feed.moments[feed.event_time]
    return raw.filter(feed.valid).selectExpr(
        "*",
        f"'{feed.name}' AS feed",
        f"{feed.key} AS report_no",
        f"{feed.district} AS district",
        f"{feed.offence_code} AS offence_code",
        f"{feed.age} AS person_age",
        f"{feed.sex} AS sex",
        f"{feed.descent} AS descent",
        f"{try_parse_date(date_column)} AS event_date",
        f"{to_epoch_minute(try_parse_date(date_column), time_column)} AS minute",
    )


def read_crime_events(spark: SparkSession, data_dir: str, *downloads: str) -> DataFrame:
    """Read valid crime events from the named downloads (default: archive and current)."""
    return events(read_feed(spark, data_dir, CRIME, *downloads), CRIME)


def read_arrest_events(
    spark: SparkSession, data_dir: str, *downloads: str
) -> DataFrame:
    """Read valid arrest events from the named downloads (default: archive and current)."""
    return events(read_feed(spark, data_dir, ARREST, *downloads), ARREST)


def read_all_events(spark: SparkSession, data_dir: str, *downloads: str) -> DataFrame:
    """Union valid crime and arrest events, so one aggregation can count both without a join."""
    return union_all(
        events(read_feed(spark, data_dir, feed, *downloads), feed) for feed in FEEDS
    )


def with_arrest_flag(crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """Add `was_arrested`, true for *cleared* crimes: those whose report number has an arrest."""
    return flag_matches(crimes, CRIME.key, arrests, ARREST.key, "was_arrested")


def filter_valid_time_and_location(df: DataFrame) -> DataFrame:
    """Filter to in-region events with a non-null time, and add block coordinates `y` and `x`."""
    return df.filter(f"{IN_REGION} AND minute IS NOT NULL").selectExpr(
        "*", *BLOCK_COLUMNS
    )
