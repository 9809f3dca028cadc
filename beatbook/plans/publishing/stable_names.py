"""Expose the latest tables under Parquet paths and SQL names that are stable across monthly runs.

    <root>/current/<table>/          the current version, for any Parquet reader
    <root>/editions/<name>/<table>/  in-progress or superseded versions

All three tables are swapped together by renaming their parent directory. This requires a file
system with atomic renames, such as HDFS; on an object store, use `Snapshot.create_views` instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import ERAS, FEEDS
from beatbook.operators.grouping import aggregate, union_all
from beatbook.parallel import run_in_parallel
from beatbook.plans.publishing.monthly import publish_tables
from beatbook.sources.downloads import read_feed
from beatbook.sources.files import Folder
from beatbook.sources.scratch import materialize, create_scratch_folder
from beatbook.sources.snapshots import (
    COMPRESSION,
    Run,
    Snapshot,
    create_parquet_views,
    new_run_name,
)

# Maps each stable table name to its source dataset.
TABLES = {
    "crime": "curated_crime",
    "arrest": "curated_arrest",
    "neighborhood_safety": "neighborhood_safety",
}


def stable_path(root: str, table: str) -> str:
    """Return the stable Parquet path for a table in `TABLES`."""
    return f"{root}/current/{table}"


def publish_to_stable_paths(snapshot: Snapshot) -> None:
    """Copy a snapshot's `TABLES` to a staging directory and swap it in, keeping the old version.

    The paths never hold a mix of two runs, but are briefly missing between the two renames. If
    the job fails in that window, call this again with the result of `get_latest_snapshot`.
    """
    root = Folder(snapshot.spark, snapshot.root)
    staging_dir = f"editions/{new_run_name()}"

    def copy_table(table: str) -> None:
        df = snapshot.read(TABLES[table])
        df.write.parquet(f"{root.path}/{staging_dir}/{table}", compression=COMPRESSION)

    run_in_parallel(snapshot.spark, *(partial(copy_table, table) for table in TABLES))
    if root.has("current"):
        root.rename("current", f"{staging_dir}-predecessor")
    root.rename(staging_dir, "current")


def register_views(spark: SparkSession, root: str, database: str) -> None:
    """Register views over the stable paths in `database`. They remain valid for later runs.

    No table data is written, so a session without a persistent catalog can call this at startup.
    """
    create_parquet_views(
        spark, database, {table: stable_path(root, table) for table in TABLES}
    )


def stable_name_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archives, then both eras, and report each result as read by name and by path."""
    root = create_scratch_folder(spark, "stable-names")
    database = f"beatbook_{uuid.uuid4().hex}"
    readers = {
        "name": lambda table: spark.sql(f"SELECT * FROM {database}.{table}"),
        "path": lambda table: spark.read.parquet(stable_path(root, table)),
    }
    spark.sql(f"CREATE DATABASE {database} LOCATION {{place}}", place=f"{root}/catalog")
    try:
        reports = []
        for run_no, eras in enumerate([["archive"], ERAS], start=1):
            raw = {feed: read_feed(spark, data_dir, feed, *eras) for feed in FEEDS}
            publish_to_stable_paths(publish_tables(Run(spark, root), raw))
            register_views(spark, root, database)
            area_counts = (
                _count_rows_by_area(read_table).selectExpr(
                    f"{run_no} AS run_no", f"'{read_by}' AS read_by", "*"
                )
                for read_by, read_table in readers.items()
            )
            reports.append(materialize(union_all(area_counts)))
        return union_all(reports)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def _count_rows_by_area(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return each non-null scorecard area with its score and crime, cleared and arrest counts."""
    event_dfs = [
        read_table("crime").selectExpr(
            "area_name", "true AS crimes", "was_arrested AS cleared"
        ),
        read_table("arrest").selectExpr("area_name", "true AS arrests"),
    ]
    measures = ["crimes", "cleared", "arrests"]
    counts = aggregate(
        union_all(event_dfs),
        ["area_name AS neighborhood"],
        *(f"count_if({name}) AS {name}" for name in measures),
    )
    areas = read_table("neighborhood_safety").filter("neighborhood IS NOT NULL")
    scores = areas.select("neighborhood", "safety_score")
    return scores.join(counts, "neighborhood", "left").fillna(0, measures)
