"""Load downloads into stored tables by overwriting, appending or refreshing a single era."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from beatbook.errors import EmptyDownloadError
from beatbook.feeds import ARREST, CRIME, ERAS, Feed
from beatbook.operators.conform import rename_by_position, with_timestamps
from beatbook.operators.grouping import aggregate, union_all
from beatbook.parallel import run_in_parallel
from beatbook.sources.downloads import read_feed
from beatbook.sources.scratch import create_scratch_folder
from beatbook.sources.tables import Table, create_scratch_table


def load_download(table: Table, download: DataFrame, feed: Feed) -> DataFrame:
    """Create or replace a table from a download, parsing its dates and times into timestamps."""
    return table.replace(with_timestamps(rename_by_position(download, feed), feed))


def append_download(table: Table, download: DataFrame, feed: Feed, name: str) -> bool:
    """Append a download, matching columns by position. Idempotent for a given load `name`."""
    return table.append(
        with_timestamps(rename_by_position(download, feed), feed), load=name
    )


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite last month's crime download with this month's and return the stored table."""
    table = create_scratch_table(spark, "crimes")
    for download_name in ("previous", "current"):
        load_download(table, read_feed(spark, data_dir, CRIME, download_name), CRIME)
    return table.read()


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the current download to the arrest archive, retry the append, and return the table."""
    archive, current = (read_feed(spark, data_dir, ARREST, era) for era in ERAS)
    table = create_scratch_table(spark, "arrests")
    load_download(table, archive, ARREST)
    for _attempt in range(2):
        append_download(table, current, ARREST, name="current")
    return table.read()


def arrest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the appended arrest table by year: rows, reports, bookings and time range."""
    return aggregate(
        table_append(spark, data_dir),
        ["year(arrest_datetime) AS arrest_year"],
        "count(*) AS row_count",
        "count(DISTINCT report_id) AS reports",
        "count(booking_datetime) AS booked",
        "min(arrest_datetime) AS first_arrest",
        "max(arrest_datetime) AS last_arrest",
    )


class EraTable:
    """A feed's raw rows, stored as one table per era.

    The archive, which is most of the data, is written once; a monthly refresh writes only the
    current era.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed) -> None:
        self.feed = feed
        self.eras = {era: Table(spark, f"{path}/{era}") for era in ERAS}

    def ensure_archive(self, download: DataFrame) -> None:
        """Write the archive unless it already exists."""
        if not self.eras["archive"].exists():
            self._store("archive", download)

    def refresh(self, download: DataFrame) -> None:
        """Overwrite the current era, dropping any of its reports that are not in `download`."""
        self._store("current", download)

    def read(self) -> DataFrame:
        """Return all stored rows with an `era` column."""
        return union_all(
            table.read().selectExpr("*", f"'{era}' AS era")
            for era, table in self.eras.items()
        )

    def _store(self, era: str, download: DataFrame) -> None:
        df = rename_by_position(download, self.feed)
        if df.isEmpty():
            raise EmptyDownloadError(f"the {era} {self.feed.name} download has no rows")
        self.eras[era].replace(df)


def era_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and reports per era, area and status after a monthly refresh of current crimes.

    The table starts with last month's download. After the refresh, an empty download simulates a
    failed transfer and must be rejected.
    """
    archive, previous, current = (
        read_feed(spark, data_dir, CRIME, name)
        for name in ("archive", "previous", "current")
    )
    table = EraTable(spark, create_scratch_folder(spark, "eras"), CRIME)
    run_in_parallel(
        spark, lambda: table.ensure_archive(archive), lambda: table.refresh(previous)
    )
    table.refresh(current)
    with suppress(EmptyDownloadError):
        table.refresh(current.filter("false"))
    return aggregate(
        table.read(),
        ["era", "area_name", "status"],
        "count(*) AS row_count",
        "count(DISTINCT dr_no) AS reports",
    )
