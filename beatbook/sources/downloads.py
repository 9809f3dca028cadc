"""Ingest CSV downloads as Parquet and read the landed data.

A data directory contains `<feed>_<part>.parquet` entries, each a file or a directory of files. The
parts are `archive`, `current`, `previous` (last month's download) and `updates` (the update
stream).
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from beatbook.feeds import ARREST, CRIME, ERAS, FEEDS, Feed, to_ddl
from beatbook.operators.conform import validate_column_count, union_downloads
from beatbook.operators.grouping import union_all
from beatbook.parallel import run_in_parallel
from beatbook.sources.csv_files import (
    DEFAULT_DIALECT,
    CsvDialect,
    filter_malformed_lines,
    read_csv_download,
    filter_valid_lines,
)
from beatbook.sources.files import Folder

LINE_COLUMNS = {
    "line_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}


def _path(data_dir: str, feed: Feed, part: str) -> str:
    return f"{data_dir}/{feed.name}_{part}.parquet"


def land_downloads(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> list[str]:
    """Convert each `<feed>_<part>.csv` in `input_dir` to Parquet and return the dataset names.

    Malformed lines are written to `malformed/`. Raises if a download already exists in `data_dir`,
    so use a new directory each month.
    """
    input_folder = Folder(spark, input_dir)
    feeds_by_name = {
        f"{feed.name}_{part}": feed for feed in FEEDS for part in (*ERAS, "previous")
    }
    found_names = [name for name in feeds_by_name if input_folder.has(f"{name}.csv")]
    if not found_names:
        raise FileNotFoundError(
            f"{input_dir} holds none of {', '.join(feeds_by_name)} as .csv"
        )

    def convert_to_parquet(name: str) -> None:
        raw_df = read_csv_download(
            spark, f"{input_folder.path}/{name}.csv", feeds_by_name[name], dialect
        )
        filter_valid_lines(raw_df).write.parquet(f"{data_dir}/{name}.parquet")
        filter_malformed_lines(raw_df).write.parquet(
            f"{data_dir}/malformed/{name}.parquet"
        )

    run_in_parallel(spark, *(partial(convert_to_parquet, name) for name in found_names))
    return found_names


def read_feed(spark: SparkSession, data_dir: str, feed: Feed, *parts: str) -> DataFrame:
    """Read raw rows from the given parts (both eras by default), mapping columns by position.

    Raises `LayoutError` if a part has the wrong column count or its files have different column
    names. Parts with identical column names are read in a single scan.
    """
    paths = [_path(data_dir, feed, part) for part in parts or ERAS]
    part_columns = run_in_parallel(
        spark, *(partial(_read_column_names, spark, path) for path in paths)
    )
    paths_by_columns = defaultdict(list)
    for path, columns in zip(paths, part_columns):
        validate_column_count(len(columns), feed)
        paths_by_columns[columns].append(path)
    raw_schema = StructType.fromDDL(to_ddl(feed.raw))

    def scan(columns: tuple[str, ...]) -> DataFrame:
        fields = [
            StructField(name, field.dataType)
            for name, field in zip(columns, raw_schema)
        ]
        return spark.read.schema(StructType(fields)).parquet(*paths_by_columns[columns])

    return union_downloads(feed, *map(scan, paths_by_columns))


def _read_column_names(spark: SparkSession, path: str) -> tuple[str, ...]:
    return tuple(spark.read.parquet(path, mergeSchema=True).columns)


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw crime and arrest feeds for both eras."""
    return read_feed(spark, data_dir, CRIME), read_feed(spark, data_dir, ARREST)


def read_by_era(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read raw rows from both eras, tagging each row with its source `era`."""
    return union_all(
        read_feed(spark, data_dir, feed, era).selectExpr("*", f"'{era}' AS era")
        for era in ERAS
    )


def read_updates(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read every delivery of a new or revised report, with its `update_id` and `received_at`."""
    return spark.read.schema(to_ddl(feed.update_columns)).parquet(
        _path(data_dir, feed, "updates")
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered text lines of the CSV extracts. Line 1 of each file is its header."""
    return spark.read.schema(to_ddl(LINE_COLUMNS)).parquet(
        f"{data_dir}/feed_lines.parquet"
    )
