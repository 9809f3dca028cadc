"""Parquet exports of the curated tables for downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import FEEDS, Feed
from beatbook.operators.grouping import aggregate, union_all
from beatbook.parallel import run_in_parallel
from beatbook.plans.curation.tables import read_curated_feeds
from beatbook.plans.publishing.monthly import describe_snapshot
from beatbook.plans.scorecards.areas import build_area_scorecard
from beatbook.sources.scratch import create_scratch_folder
from beatbook.sources.snapshots import Run, Snapshot


def export_tables(crimes: DataFrame, arrests: DataFrame, output_dir: str) -> Snapshot:
    """Publish flagged crimes, arrests and their scorecard as one snapshot in `output_dir`."""
    run = Run(crimes.sparkSession, output_dir)
    staged_dfs = run_in_parallel(
        run.spark,
        partial(run.stage, "crime", lambda: crimes),
        partial(run.stage, "arrest", lambda: arrests),
    )
    run.stage("neighborhood_safety", lambda: build_area_scorecard(*staged_dfs))
    return run.publish(["crime", "arrest", "neighborhood_safety"])


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both curated tables and the scorecard, and return the output's row and null counts."""
    crimes, arrests = read_curated_feeds(spark, data_dir)
    return describe_snapshot(
        export_tables(crimes, arrests, create_scratch_folder(spark, "export"))
    )


def export_by_year(
    spark: SparkSession, curated: Mapping[Feed, DataFrame], output_dir: str
) -> Snapshot:
    """Publish each feed's table partitioned by `event_year`, plus a `manifest`, to `output_dir`.

    Rows without an event time go to the null partition. Rebalancing produces a few large files per
    year and splits a large year across tasks. The manifest is computed from the written files and
    published with them, so a consumer can verify a copy against it.
    """
    run = Run(spark, output_dir)

    def export_feed(feed: Feed) -> DataFrame:
        df = curated[feed].selectExpr("*", f"year({feed.event_time}) AS event_year")
        rebalanced_df = df.hint("rebalance", "event_year")
        staged_df = run.stage(
            feed.name, lambda: rebalanced_df, partition_by="event_year"
        )
        return aggregate(
            staged_df,
            [f"'{feed.name}' AS dataset", "event_year"],
            "count(*) AS row_count",
            f"min({feed.key}) AS min_key",
            f"max({feed.key}) AS max_key",
            f"min({feed.event_time}) AS first_event",
            f"max({feed.event_time}) AS last_event",
        )

    manifest = union_all(
        run_in_parallel(spark, *(partial(export_feed, feed) for feed in curated))
    )
    run.stage("manifest", lambda: manifest)
    return run.publish([*(feed.name for feed in curated), "manifest"])


def partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated tables partitioned by year and return the manifest."""
    curated = dict(zip(FEEDS, read_curated_feeds(spark, data_dir)))
    return export_by_year(spark, curated, create_scratch_folder(spark, "export")).read(
        "manifest"
    )
