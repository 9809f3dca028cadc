"""Validate CSV headers. Columns load by position, so only the header can reveal schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.csv_text import split_fields, unescape_field, is_well_formed
from beatbook.functions.text import ascii_upper
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import lookup_join
from beatbook.sources.downloads import read_lines


def parse_header_fields(lines: DataFrame) -> DataFrame:
    """Return one row per field of each well-formed header; `clean_name` has spaces removed."""
    headers = lines.filter(
        f"line_no = 1 AND line_text <> '' AND {is_well_formed('line_text')}"
    )
    return (
        headers.selectExpr(
            "*", f"posexplode({split_fields('line_text')}) AS (position, field)"
        )
        .selectExpr(
            "file_name",
            "position + 1 AS field_no",
            "feed",
            f"{unescape_field('field')} AS raw_name",
        )
        .selectExpr("*", "replace(raw_name, ' ', '') AS clean_name")
    )


def detect_header_issues(lines: DataFrame) -> DataFrame:
    """Return every header field, flagged for duplicate names and schema drift.

    `collides` is true if the clean name is repeated within the header, ignoring ASCII case.
    `drifted` is true if it differs from `usual_name`, the feed's most common name at that position.
    """
    fields = parse_header_fields(lines)
    position_keys = ["feed", "field_no"]
    expected_names = aggregate(
        aggregate(fields, [*position_keys, "clean_name"], "count(*) AS files"),
        position_keys,
        "min(struct(-files, clean_name)).clean_name AS usual_name",
    )
    name_count = f"count(*) OVER (PARTITION BY file_name, {ascii_upper('clean_name')})"
    return lookup_join(
        fields.selectExpr("*", f"{name_count} > 1 AS collides"),
        expected_names,
        position_keys,
    ).selectExpr("*", "clean_name <> usual_name AS drifted")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised header fields of all CSV files, with name collision and drift flags."""
    return detect_header_issues(read_lines(spark, data_dir))
