"""Individual curation steps, for inspecting the effect of each on a download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.feeds import ARREST, CRIME
from beatbook.functions.geo import IN_REGION
from beatbook.functions.times import try_parse_date
from beatbook.operators.conform import (
    curated_column_exprs,
    has_bad_value,
    set_where,
    with_timestamps,
)
from beatbook.plans.curation.tables import flag_arrested, read_curated
from beatbook.sources.downloads import read_feed


def filter_valid_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw crimes with a victim age of 0 to 120 and a sex code of exactly M or F."""
    return read_feed(spark, data_dir, CRIME).filter(CRIME.valid)


def filter_valid_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw arrests with an age of 0 to 120 and a sex code of exactly M or F."""
    return read_feed(spark, data_dir, ARREST).filter(ARREST.valid)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the four date and time columns from raw arrests."""
    return read_feed(spark, data_dir, ARREST).selectExpr(*ARREST.carried)


def occurrence_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the date and time strings in raw crimes with a single occurrence timestamp."""
    return with_timestamps(read_feed(spark, data_dir, CRIME), CRIME)


def arrest_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the four date and time strings in raw arrests with arrest and booking timestamps."""
    return with_timestamps(read_feed(spark, data_dir, ARREST), ARREST)


def report_date_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the report date in raw crimes, setting unparseable values to null."""
    report_date = expr(try_parse_date("date_rptd"))
    return read_feed(spark, data_dir, CRIME).withColumn("date_rptd", report_date)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw crimes to the curated schema; `bad_value` flags rows with a failed cast."""
    return read_feed(spark, data_dir, CRIME).selectExpr(
        *curated_column_exprs(CRIME), f"{has_bad_value(CRIME)} AS bad_value"
    )


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `in_region` to raw crimes: true for plausible coordinates, false otherwise."""
    crimes = read_feed(spark, data_dir, CRIME)
    return set_where(crimes, "in_region", "true", where=IN_REGION, default="false")


def was_arrested_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated crime's report number and whether it matches a curated arrest."""
    crimes, arrests = (read_curated(spark, data_dir, feed) for feed in (CRIME, ARREST))
    return flag_arrested(crimes, arrests).selectExpr(CRIME.key, "was_arrested")
