"""Comparing results with DuckDB's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from beatbook.catalog import prepend_sql_dependencies


def run_duckdb_query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a complete statement over the tables of a data folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def fetch_duckdb_rows(data_dir: Path | str, views: str, sql: str) -> list[tuple]:
    """The rows of a statement that may use the named views of the library."""
    return _rows(
        run_duckdb_query(data_dir, prepend_sql_dependencies(f"-- uses: {views}\n{sql}"))
    )


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """A frame's rows as sorted tuples, nulls first."""
    return _rows((frame.selectExpr(*columns) if columns else frame).toArrow())


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Same column names, types and rows, in any order; doubles may differ in their last digits."""
    assert _describe_columns(found) == _describe_columns(
        expected
    ), f"{_describe_columns(found)} != {_describe_columns(expected)}"
    for ours, theirs in zip(_rows(found), _rows(expected)):
        assert ours == theirs or all(
            map(_is_close, ours, theirs)
        ), f"{ours} != {theirs}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} != {expected.num_rows} rows"


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_nulls_first_key(value) for value in row])


def _nulls_first_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.11g}"))
    return (0,) if value is None else (1, value)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-12)
    return ours == theirs
