"""Builders for test rows and small DataFrames. All people, places and reports are fictional."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import ARREST, CRIME, Feed, to_ddl
from beatbook.plans.events import events

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_LOCATION = {
    "area_name": "North",
    "address": "1 MAIN ST",
    "lat": 35.4,
    "lon": -115.7,
}


def crime(dr_no: int | None, **values: object) -> dict:
    """Build a raw crime record with valid defaults, overridden by `values`."""
    defaults = {
        "date_rptd": "2021-03-02",
        "date_occ": "2021-03-01",
        "time_occ": "1200",
        "area": "01",
        "rpt_dist_no": 101,
        "part_1_2": 1,
        "crm_cd": 110,
        "crm_cd_desc": "THEFT",
        "vict_age": 30,
        "vict_sex": "F",
    }
    return {
        **dict.fromkeys(CRIME.raw),
        "dr_no": dr_no,
        **defaults,
        **_DEFAULT_LOCATION,
        **values,
    }


def arrest(report_id: int | None, **values: object) -> dict:
    """Build a raw arrest record with valid defaults, overridden by `values`."""
    defaults = {
        "arrest_date": "2021-03-01",
        "arrest_time": "1300",
        "area_id": "01",
        "reporting_district": 101,
        "age": 25,
        "sex_code": "M",
        "descent_code": "A",
        "charge_group_code": 1,
        "charge_group_description": "Larceny",
    }
    return {
        **dict.fromkeys(ARREST.raw),
        "report_id": report_id,
        **defaults,
        **_DEFAULT_LOCATION,
        **values,
    }


def update(update_id: int, received_at: str, row: dict) -> dict:
    """Build an update record from a crime or arrest row."""
    return {
        "update_id": update_id,
        "received_at": datetime.fromisoformat(received_at),
        **row,
    }


def create_arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows), to_ddl(columns))


def create_df_from_tuples(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'key int, label string'."""
    columns = dict(column.split() for column in schema.split(","))
    return create_df(spark, columns, (dict(zip(columns, row)) for row in rows))


def create_events_df(
    spark: SparkSession, feed: Feed, rows: Iterable[dict]
) -> DataFrame:
    return events(create_df(spark, feed.raw, rows), feed)


def write_parquet(path: Path, columns: Mapping[str, str], rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(columns, rows), path)


def write_downloads(data_dir: Path, archives: Mapping[Feed, Iterable[dict]]) -> str:
    """Write each feed's archive and an empty current download, and return the directory path."""
    for feed, rows in archives.items():
        write_parquet(data_dir / f"{feed.name}_archive.parquet", feed.raw, rows)
        write_parquet(data_dir / f"{feed.name}_current.parquet", feed.raw, [])
    return str(data_dir)


def format_csv_line(values: Iterable[object], quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format values as a single CSV line without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv(path: Path, feed: Feed, rows: Iterable[dict | str]) -> None:
    """Write a CSV download with a header row. String rows are written verbatim."""
    header = format_csv_line(name.replace("_", " ").title() for name in feed.raw)
    lines = (
        row if isinstance(row, str) else format_csv_line(row.values()) for row in rows
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines, ""]), encoding="utf-8")
