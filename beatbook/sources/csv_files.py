"""Readers for CSV downloads with a header row. A download is a file or a folder of files.

Schemas are explicit because inference costs an extra pass and reads the time 0045 as the number 45.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr

from beatbook.feeds import Feed, to_ddl
from beatbook.functions.times import us_date_to_iso
from beatbook.operators.conform import validate_column_count, strip_header_spaces

MALFORMED_LINE = "malformed_line"


@dataclass(frozen=True)
class CsvDialect:
    """Publisher-specific CSV format options.

    With `multiline`, quoted fields may contain line breaks. Such files are not splittable, so a
    large download should be a folder of many files. With `month_first`, dates in MM/dd/yyyy format
    are converted to yyyy-MM-dd.
    """

    multiline: bool = False
    month_first: bool = False


DEFAULT_DIALECT = CsvDialect()


def _create_reader(spark: SparkSession, dialect: CsvDialect) -> DataFrameReader:
    return spark.read.options(header=True, escape='"', multiLine=dialect.multiline)


def _read_validated_header(
    spark: SparkSession, path: str, feed: Feed, dialect: CsvDialect
) -> list[str]:
    column_names = _create_reader(spark, dialect).csv(path).columns
    validate_column_count(len(column_names), feed)
    return column_names


def _normalize_dates(df: DataFrame, feed: Feed, dialect: CsvDialect) -> DataFrame:
    if not dialect.month_first:
        return df
    return df.withColumns({name: expr(us_date_to_iso(name)) for name in feed.dates})


def read_csv_with_source_names(
    spark: SparkSession, path: str, feed: Feed, dialect: CsvDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read a download with the feed's raw types and the file's column names, stripped of spaces.

    A malformed line raises an error when it is read.
    """
    column_names = _read_validated_header(spark, path, feed, dialect)
    raw_df = _create_reader(spark, dialect).csv(
        path, schema=to_ddl(feed.raw), mode="FAILFAST"
    )
    return strip_header_spaces(
        _normalize_dates(raw_df, feed, dialect).toDF(*column_names)
    )


def read_csv_download(
    spark: SparkSession, path: str, feed: Feed, dialect: CsvDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read a download into the feed's raw schema by position, adding a `malformed_line` column.

    That column holds the raw text of a line with the wrong number of fields or with text in a
    numeric field, and is otherwise null. Because of column pruning, Spark validates only the fields
    a plan reads, so materialize all columns before selecting a subset. Empty fields are null and
    nothing is trimmed. A missing path or a header with the wrong column count raises an error.
    """
    _read_validated_header(spark, path, feed, dialect)
    raw_df = _create_reader(spark, dialect).csv(
        path,
        schema=to_ddl({**feed.raw, MALFORMED_LINE: "string"}),
        columnNameOfCorruptRecord=MALFORMED_LINE,
    )
    return _normalize_dates(raw_df, feed, dialect)


def filter_valid_lines(download_df: DataFrame) -> DataFrame:
    """Return the raw rows from `read_csv_download` that parsed successfully."""
    return download_df.filter(f"{MALFORMED_LINE} IS NULL").drop(MALFORMED_LINE)


def filter_malformed_lines(download_df: DataFrame) -> DataFrame:
    """Return the malformed rows, each with its raw text and any fields that could be parsed."""
    return download_df.filter(f"{MALFORMED_LINE} IS NOT NULL")
