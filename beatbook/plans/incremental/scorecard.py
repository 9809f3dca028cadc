"""Incremental monthly refresh of the area scorecard, without rescanning the archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.parallel import run_in_parallel
from beatbook.plans.events import (
    read_arrest_events,
    read_crime_events,
    with_arrest_flag,
)
from beatbook.plans.scorecards.areas import (
    compute_area_totals,
    merge_partial_aggregates,
    score_areas,
    build_partial_aggregates,
)
from beatbook.sources.scratch import create_scratch_folder
from beatbook.sources.tables import Table


class IncrementalScorecard:
    """An area scorecard built from stored archive summaries and the current events.

    Partial aggregates per area and description are additive and keep distinct counts exact. A
    current arrest can clear an archived crime and vice versa, so the report numbers of archived
    arrests and of uncleared archived crimes are stored as well.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.archive_tally = Table(spark, f"{folder}/archive_tally")
        self.open_crimes = Table(spark, f"{folder}/open_crimes")
        self.arrest_numbers = Table(spark, f"{folder}/arrest_numbers")
        self.scorecard = Table(spark, f"{folder}/scorecard")

    def summarise_archives(self, crimes: DataFrame, arrests: DataFrame) -> None:
        """Write the archives' partial aggregates and report numbers for later refreshes."""
        flagged_crimes = with_arrest_flag(crimes, arrests)
        uncleared_crimes = flagged_crimes.filter(
            "dr_no IS NOT NULL AND NOT was_arrested"
        )
        run_in_parallel(
            self.spark,
            lambda: self.archive_tally.replace(
                build_partial_aggregates(flagged_crimes, arrests)
            ),
            lambda: self.open_crimes.replace(
                uncleared_crimes.selectExpr("dr_no", "area_name")
            ),
            lambda: self.arrest_numbers.replace(arrests.selectExpr("report_id")),
        )

    def refresh(self, crimes: DataFrame, arrests: DataFrame) -> DataFrame:
        """Overwrite the scorecard using the archive summaries and the given current events."""
        all_arrest_keys = self.arrest_numbers.read().union(
            arrests.selectExpr("report_id")
        )
        current_aggregates = build_partial_aggregates(
            with_arrest_flag(crimes, all_arrest_keys), arrests
        )
        newly_cleared = (
            with_arrest_flag(self.open_crimes.read(), arrests)
            .filter("was_arrested")
            .selectExpr("'crime' AS feed", "area_name AS neighborhood", "1 AS cleared")
        )
        totals = compute_area_totals(
            merge_partial_aggregates(
                self.archive_tally.read(), newly_cleared, current_aggregates
            )
        )
        return self.scorecard.replace(score_areas(totals))


def incremental_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run last month's refresh, then this month's, and return the scorecard of all valid rows."""
    job = IncrementalScorecard(spark, create_scratch_folder(spark, "scorecard"))
    job.summarise_archives(
        read_crime_events(spark, data_dir, "archive"),
        read_arrest_events(spark, data_dir, "archive"),
    )
    arrests = read_arrest_events(spark, data_dir, "current")
    job.refresh(read_crime_events(spark, data_dir, "previous"), arrests)
    return job.refresh(read_crime_events(spark, data_dir, "current"), arrests)
