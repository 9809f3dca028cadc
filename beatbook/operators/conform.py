"""Conform downloads to a feed's schema.

Header spelling varies between downloads but column order does not, so columns are identified by
position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.errors import LayoutError
from beatbook.feeds import Feed
from beatbook.functions.numbers import DIGITS_PATTERN, fitting, try_parse_number
from beatbook.functions.times import hhmm_to_minutes, event_time, try_parse_date
from beatbook.operators.grouping import union_all


def strip_header_spaces(df: DataFrame) -> DataFrame:
    """Remove all spaces from column names, raising `LayoutError` on case-insensitive collisions."""
    names = [name.replace(" ", "") for name in df.columns]
    name_counts = Counter(name.lower() for name in names)
    colliding = [
        old for old, new in zip(df.columns, names) if name_counts[new.lower()] > 1
    ]
    if colliding:
        raise LayoutError(f"these headers collide without their spaces: {colliding}")
    return df.toDF(*names)


def validate_column_count(num_columns: int, feed: Feed) -> None:
    """Raise `LayoutError` unless `num_columns` matches the feed's raw schema."""
    if num_columns != len(feed.raw):
        raise LayoutError(
            f"{feed.name} downloads have {len(feed.raw)} columns, not {num_columns}"
        )


def rename_by_position(download: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's column names by position, raising `LayoutError` if the counts differ."""
    validate_column_count(len(download.columns), feed)
    return download.toDF(*feed.raw)


def union_downloads(feed: Feed, *downloads: DataFrame) -> DataFrame:
    """Union a feed's downloads by column position, without deduplicating rows."""
    return union_all(rename_by_position(download, feed) for download in downloads)


def _timestamp_exprs(feed: Feed) -> list[str]:
    return [
        f"{event_time(*source_cols)} AS {name}"
        for name, source_cols in feed.moments.items()
    ]


def with_timestamps(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace each pair of date and time columns with a timestamp column appended at the end."""
    return raw_df.selectExpr(*feed.carried, *_timestamp_exprs(feed))


def _conversion_expr(feed: Feed, column_name: str) -> str:
    target_type = feed.converted.get(column_name)
    if target_type is None:
        return column_name
    if target_type == "date":
        return try_parse_date(column_name)
    if feed.raw[column_name] == "string":
        return try_parse_number(column_name, DIGITS_PATTERN, target_type)
    return fitting(column_name, target_type)


def curated_column_exprs(feed: Feed) -> list[str]:
    """Return SQL that derives each curated column from a raw row. Failed conversions yield null."""
    return [
        f"{_conversion_expr(feed, name)} AS {name}" for name in feed.carried
    ] + _timestamp_exprs(feed)


def has_parse_failure(parse_exprs: Mapping[str, str]) -> str:
    """Return a SQL predicate that is true if any non-null column parses to null."""
    failures = (
        f"{name} IS NOT NULL AND {expr} IS NULL" for name, expr in parse_exprs.items()
    )
    return f"({' OR '.join(failures)})"


def has_bad_value(feed: Feed) -> str:
    """Return a SQL predicate for raw rows with a value `curated_column_exprs` cannot convert."""
    parse_exprs = {name: _conversion_expr(feed, name) for name in feed.converted}
    for date_col, time_col in feed.moments.values():
        parse_exprs |= {
            date_col: try_parse_date(date_col),
            time_col: hhmm_to_minutes(time_col),
        }
    return has_parse_failure(parse_exprs)


def set_where(
    df: DataFrame, column_name: str, value: str, where: str, default: str = "NULL"
) -> DataFrame:
    """Set a column to `value` in the rows that match `where`.

    Other rows keep their value, or get `default` if the column is new.
    """
    otherwise = column_name if column_name in df.columns else default
    return df.withColumn(column_name, F.expr(f"if({where}, {value}, {otherwise})"))
