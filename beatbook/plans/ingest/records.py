"""Parse the lines of CSV extracts into typed records.

Fields are mapped by position, regardless of the header. Empty fields become null and nothing is
trimmed. Each line gets a validation status in `verdict`:

- `bad_shape`: the field count does not match the feed's schema, or the quoting is malformed.
- `bad_value`: a number, date or time cannot be parsed, as in a repeated header row.
- `accepted`: all other lines. There is no filter on age or sex, and no deduplication.

Lines are validated independently of each other, so a large load needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import ARREST, CRIME, Feed
from beatbook.functions.csv_text import parse_strict_record, is_well_formed
from beatbook.functions.times import (
    hhmm_to_minutes,
    to_epoch_minute,
    epoch_minute_to_timestamp,
    try_parse_csv_date,
)
from beatbook.operators.conform import has_parse_failure
from beatbook.operators.grouping import aggregate, union_all
from beatbook.sources.downloads import read_lines
from beatbook.sources.tables import Table, create_scratch_table

_LINEAGE_COLUMNS = ("feed", "file_name", "line_no", "line_text")


@dataclass(frozen=True)
class RecordLayout:
    """A feed's declared schema and the string columns to parse as dates or timestamps."""

    feed: Feed
    dates: tuple[str, ...] = ()
    moments: Mapping[str, tuple[str, str]] = field(default_factory=dict)


CRIME_RECORDS = RecordLayout(CRIME, dates=("date_rptd", "date_occ"))
ARREST_RECORDS = RecordLayout(ARREST, moments=ARREST.moments)


def _datetime_parse_exprs(layout: RecordLayout) -> dict[str, str]:
    """Map each date and time column to the SQL expression that parses it."""
    parse_exprs = {date_col: try_parse_csv_date(date_col) for date_col in layout.dates}
    for date_col, time_col in layout.moments.values():
        parse_exprs |= {
            date_col: try_parse_csv_date(date_col),
            time_col: hhmm_to_minutes(time_col),
        }
    return parse_exprs


def parse_and_validate_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse the feed's non-header lines into typed columns and add a validation `verdict`."""
    columns = layout.feed.raw
    parse_exprs = _datetime_parse_exprs(layout)
    typed_cols = {name: f"typed_{name}" for name in parse_exprs}
    timestamp_parts = {column for pair in layout.moments.values() for column in pair}
    is_valid = f"record IS NOT NULL AND NOT {has_parse_failure(typed_cols)}"
    return (
        lines.filter(f"feed = '{layout.feed.name}' AND line_no <> 1")
        .selectExpr("*", f"{parse_strict_record('line_text', columns)} AS record")
        .selectExpr("*", "record.*")
        .selectExpr(
            "*", *(f"{parse_exprs[name]} AS {typed_cols[name]}" for name in parse_exprs)
        )
        .selectExpr(
            *_LINEAGE_COLUMNS,
            f"CASE WHEN {is_valid} THEN 'accepted' WHEN {is_well_formed('line_text', len(columns))}"
            " THEN 'bad_value' ELSE 'bad_shape' END AS verdict",
            "line_id",
            *(
                f"{typed_cols.get(name, name)} AS {name}"
                for name in columns
                if name not in timestamp_parts
            ),
            *(
                f"{epoch_minute_to_timestamp(to_epoch_minute(typed_cols[date_col], time_col))} AS {name}"
                for name, (date_col, time_col) in layout.moments.items()
            ),
        )
    )


def load_lines(
    lines: DataFrame, layout: RecordLayout, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Overwrite `table` with a feed's lines and return the accepted and quarantined records.

    Both are partitions of the same table, so each line is parsed once and they update together.
    The quarantine holds each rejected line verbatim, with its file name and line number.
    """
    validated = parse_and_validate_lines(lines, layout).selectExpr(
        "* EXCEPT (line_text)", "if(verdict = 'accepted', NULL, line_text) AS line_text"
    )
    stored = table.replace(validated, partition_by=["verdict"])
    accepted = stored.filter("verdict = 'accepted'").drop(*_LINEAGE_COLUMNS, "verdict")
    rejected = stored.filter("verdict <> 'accepted'").selectExpr(
        "line_id", *_LINEAGE_COLUMNS, "verdict"
    )
    return accepted, rejected


def crime_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crime CSV files and return the typed records; malformed lines are quarantined."""
    table = create_scratch_table(spark, "crime-lines")
    accepted, _ = load_lines(read_lines(spark, data_dir), CRIME_RECORDS, table)
    return accepted


def arrest_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the arrest CSV files and return typed records with arrest and booking timestamps."""
    table = create_scratch_table(spark, "arrest-lines")
    accepted, _ = load_lines(read_lines(spark, data_dir), ARREST_RECORDS, table)
    return accepted


def summarize_line_statuses(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status; `first_bad_line` is where a strict load would fail."""
    layouts = (CRIME_RECORDS, ARREST_RECORDS)
    feed_names = tuple(layout.feed.name for layout in layouts)
    # Headers have a null verdict; include them so that a file without records still gets a row.
    headers = lines.filter(f"line_no = 1 AND feed IN {feed_names}")
    validated = (
        parse_and_validate_lines(lines, layout).selectExpr(*_LINEAGE_COLUMNS, "verdict")
        for layout in layouts
    )
    return aggregate(
        union_all([*validated, headers]),
        ["feed", "file_name"],
        "count(verdict) AS records",
        "count_if(verdict = 'accepted') AS accepted",
        "count_if(verdict = 'bad_shape') AS bad_shape",
        "count_if(verdict = 'bad_value') AS bad_value",
        "min(line_no) FILTER (WHERE verdict <> 'accepted') AS first_bad_line",
    )


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, malformed and unparseable lines in each CSV file."""
    return summarize_line_statuses(read_lines(spark, data_dir))
