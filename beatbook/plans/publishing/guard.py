"""Input validation that fails a run early if a download is empty or has too many unusable rows."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from beatbook.errors import RejectedDownloadsError
from beatbook.feeds import FEEDS, Feed
from beatbook.operators.conform import has_bad_value
from beatbook.operators.grouping import union_all
from beatbook.parallel import run_in_parallel
from beatbook.sources.snapshots import Run

MAX_UNUSABLE_SHARE = 0.05

# Raw DataFrames keyed by feed, then by era.
Downloads = Mapping[Feed, Mapping[str, DataFrame]]


def validate_downloads(
    run: Run, downloads: Downloads, max_share: float = MAX_UNUSABLE_SHARE
) -> None:
    """Validate every download and raise a single `RejectedDownloadsError` listing any failures.

    A download passes if it has rows with a valid age and sex, and at most `max_share` of those have
    a null key or a bad value. Unusable rows are written with their `reason` to the `unusable_crime`
    and `unusable_arrest` stages. The `verdicts` stage holds one result row per download.
    """
    numerator, denominator = Fraction(max_share).limit_denominator().as_integer_ratio()

    def validate_feed(feed: Feed) -> DataFrame:
        valid = {
            f"{feed.name}_{era}": df.filter(feed.valid)
            for era, df in downloads[feed].items()
        }
        unusable_df = run.stage(
            f"unusable_{feed.name}", partial(_find_unusable_rows, valid, feed)
        )
        return union_all(
            union_all(
                [
                    df.selectExpr("true AS valid"),
                    unusable_df.filter(f"download = '{name}'"),
                ]
            )
            .selectExpr("count(valid) AS valid_rows", "count(reason) AS unusable_rows")
            .selectExpr(
                f"'{name}' AS download",
                "*",
                f"valid_rows > 0 AND {denominator} * unusable_rows <= {numerator} * valid_rows AS passed",
            )
            for name, df in valid.items()
        )

    feed_results = run_in_parallel(
        run.spark, *(partial(validate_feed, feed) for feed in FEEDS)
    )
    results_df = run.stage("verdicts", partial(union_all, feed_results))
    failures = [
        (
            f"{row.download} ({row.unusable_rows} of {row.valid_rows} valid rows are unusable)"
            if row.valid_rows
            else f"{row.download} (no valid rows)"
        )
        for row in sorted(results_df.filter("NOT passed").collect())
    ]
    if failures:
        raise RejectedDownloadsError(
            f"run {run.name} refuses {', '.join(failures)}", results_df
        )


def _find_unusable_rows(valid: Mapping[str, DataFrame], feed: Feed) -> DataFrame:
    # Unlike a filter on the reason, `explode` drops the usable rows without duplicating the checks.
    reason_expr = (
        f"explode(CASE WHEN {has_bad_value(feed)} THEN array('bad_value')"
        f" WHEN {feed.key} IS NULL THEN array('null_key') END) AS reason"
    )
    tagged_df = union_all(
        df.selectExpr("*", f"'{name}' AS download") for name, df in valid.items()
    )
    return tagged_df.selectExpr("*", reason_expr)
