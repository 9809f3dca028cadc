"""Publish the crime and arrest tables as one snapshot, only if both primary keys are valid."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from beatbook.feeds import ERAS, FEEDS, Feed
from beatbook.operators.grouping import union_all
from beatbook.operators.keys import drop_invalid_keys, compute_key_stats
from beatbook.parallel import run_in_parallel
from beatbook.sources.downloads import read_feed
from beatbook.sources.scratch import create_scratch_folder
from beatbook.sources.snapshots import Run, get_latest_snapshot


@dataclass(frozen=True)
class PublishResult:
    """Whether a snapshot was published, and the `compute_key_stats` result for each feed."""

    published: bool
    health: Mapping[Feed, Row]


def validate_and_publish_snapshot(
    run: Run, tables: Mapping[Feed, DataFrame]
) -> PublishResult:
    """Stage the tables, validate the staged keys, and publish all tables or none."""

    def stage_and_compute_stats(feed: Feed) -> Row:
        return compute_key_stats(
            run.stage(feed.name, lambda: tables[feed]), feed.key
        ).first()

    key_stats = run_in_parallel(
        run.spark, *(partial(stage_and_compute_stats, feed) for feed in tables)
    )
    keys_valid = not any(row.bad_key_rows for row in key_stats)
    if keys_valid:
        run.publish(feed.name for feed in tables)
    return PublishResult(keys_valid, dict(zip(tables, key_stats)))


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three publish attempts on valid rows and report what readers see after each.

    Run 1 uses the archives with invalid keys dropped, run 2 both eras as is, and run 3 both eras
    with invalid keys dropped. If run 2 has a null or duplicate key, readers still see run 1.
    """
    root = create_scratch_folder(spark, "publish-drill")
    attempts = [(["archive"], True), (ERAS, False), (ERAS, True)]
    reports = []
    for run_no, (eras, drop_invalid) in enumerate(attempts, start=1):
        tables = {
            feed: read_feed(spark, data_dir, feed, *eras).filter(feed.valid)
            for feed in FEEDS
        }
        if drop_invalid:
            tables = {
                feed: drop_invalid_keys(df, feed.key) for feed, df in tables.items()
            }
        result = validate_and_publish_snapshot(Run(spark, root, str(run_no)), tables)
        latest_snapshot = get_latest_snapshot(spark, root)
        reports += [
            latest_snapshot.read(feed.name).selectExpr(
                f"{run_no} AS run_no",
                f"'{feed.name}' AS table_name",
                f"{key_stats.row_count}L AS offered_rows",
                f"{key_stats.bad_key_rows}L AS bad_key_rows",
                f"{result.published} AS published",
                f"{latest_snapshot.run} AS visible_run",
                "count(*) AS visible_rows",
            )
            for feed, key_stats in result.health.items()
        ]
    return union_all(reports)
