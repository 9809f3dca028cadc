"""Monthly pipeline that builds and publishes a snapshot of seven datasets from four CSV downloads.

Each stage is persisted and read back by downstream stages, so curation runs once and an interrupted
run can resume. A download is parsed only if no earlier run has parsed the same files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatbook.errors import CurationError
from beatbook.feeds import ARREST, CRIME, ERAS, FEEDS, Feed
from beatbook.operators.grouping import union_all
from beatbook.operators.keys import require_primary_key, row_fingerprint
from beatbook.parallel import run_in_parallel
from beatbook.plans.curation.tables import curation, require_no_faults
from beatbook.plans.maps.points import heat_points
from beatbook.plans.maps.ratios import map_markers, build_ratio_layer
from beatbook.plans.publishing.guard import (
    MAX_UNUSABLE_SHARE,
    Downloads,
    validate_downloads,
)
from beatbook.plans.scorecards.areas import build_area_scorecard
from beatbook.sources.csv_files import (
    DEFAULT_DIALECT,
    CsvDialect,
    filter_malformed_lines,
    read_csv_download,
    filter_valid_lines,
)
from beatbook.sources.files import Folder
from beatbook.sources.snapshots import Run, Snapshot
from beatbook.sources.tables import Check

TABLES = ("curated_arrest", "curated_crime", "neighborhood_safety")
DATASETS = (
    *TABLES,
    "crime_heat_points",
    "arrest_heat_points",
    "ratio_surface",
    "ratio_hotspots",
)


def rebuild(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_name: str | None = None,
    strict: bool = False,
    style: CsvDialect = DEFAULT_DIALECT,
    max_faulty_share: float = 1.0,
    max_unusable_share: float | None = MAX_UNUSABLE_SHARE,
) -> Snapshot:
    """Build all datasets from the downloads in `input_dir` and publish them to `output_dir`.

    The downloads are `crime_archive.csv`, `crime_current.csv`, `arrest_archive.csv` and
    `arrest_current.csv`. If one is missing or has the wrong column count, nothing is written.
    Rejected rows are written with their reasons to the `rejected_crime` and `rejected_arrest`
    stages. They count as faulty unless the age and sex filter rejected them. Nothing is published
    if faulty rows exceed `max_faulty_share` of a feed's rows after that filter or, with `strict`,
    if there are any.

    Before curation, `validate_downloads` fails the run if any download is empty or its share of
    unusable rows exceeds `max_unusable_share`. Pass None to disable that check.

    Pass the `run_name` of an interrupted run to resume it. The run starts over if a download,
    `style` or `max_unusable_share` has changed.
    """
    downloads = _open_downloads(spark, input_dir, style)
    input_fingerprint = " ".join(
        [*(download.name for download in downloads), str(max_unusable_share)]
    )
    run = Run(spark, output_dir, run_name, input_fingerprint)

    def land_feed(feed: Feed) -> dict[str, DataFrame]:
        tasks = (
            partial(download.land, output_dir)
            for download in downloads
            if download.feed is feed
        )
        return dict(zip(ERAS, run_in_parallel(spark, *tasks)))

    def load_valid_lines(feed: Feed) -> dict[str, DataFrame]:
        return {
            era: filter_valid_lines(lines) for era, lines in land_feed(feed).items()
        }

    def curate_feed(feed: Feed) -> None:
        lines = union_all(land_feed(feed).values())
        write_feed_stages(
            run, feed, filter_valid_lines(lines), filter_malformed_lines(lines)
        )
        if strict:
            require_no_faults(run.read(f"rejected_{feed.name}"))
        if max_faulty_share < 1:
            _check_reject_rate(run, feed, max_faulty_share)

    def write_heat_points(feed: Feed) -> None:
        curated_df = run.read(f"curated_{feed.name}")
        run.stage(f"{feed.name}_heat_points", partial(heat_points, curated_df, feed))

    def write_ratio_stages() -> None:
        run.stage("ratio_hotspots", partial(map_markers, write_ratio_layer(run)))

    if max_unusable_share is not None:
        landed_feeds = run_in_parallel(
            spark, *(partial(load_valid_lines, feed) for feed in FEEDS)
        )
        validate_downloads(run, dict(zip(FEEDS, landed_feeds)), max_unusable_share)
    # Crimes are flagged using the staged arrests, so arrests must be curated first.
    run_in_parallel(spark, partial(curate_feed, ARREST), partial(land_feed, CRIME))
    run_in_parallel(
        spark, partial(curate_feed, CRIME), partial(write_heat_points, ARREST)
    )
    run_in_parallel(
        spark,
        write_ratio_stages,
        partial(store_scorecard, run),
        partial(write_heat_points, CRIME),
    )
    return run.publish(DATASETS)


def validate_and_publish_downloads(
    spark: SparkSession,
    downloads: Downloads,
    output_dir: str,
    run_name: str | None = None,
    max_unusable_share: float = MAX_UNUSABLE_SHARE,
) -> Snapshot:
    """Publish `TABLES` and `verdicts` if all landed downloads pass `validate_downloads`.

    A retry with the same `run_name` is revalidated, and reuses completed tables only if no row has
    changed. Change detection requires a full scan, which is skipped if validation fails.
    """
    run = Run(spark, output_dir, run_name, inputs=uuid.uuid4().hex)
    validate_downloads(run, downloads, max_unusable_share)
    fingerprint_tasks = (
        partial(_content_fingerprint, df)
        for feed in FEEDS
        for df in downloads[feed].values()
    )
    run.continue_with(
        " ".join([*run_in_parallel(spark, *fingerprint_tasks), str(max_unusable_share)])
    )
    raw = {feed: union_all(downloads[feed].values()) for feed in FEEDS}
    return publish_tables(run, raw, "verdicts")


def _content_fingerprint(rows: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and partitioning."""
    checksum_expr = f"sum(cast({row_fingerprint(rows.columns)} AS decimal(38)))"
    return "{}:{}".format(*rows.selectExpr("count(*)", checksum_expr).first())


def publish_tables(
    run: Run, raw: Mapping[Feed, DataFrame], *extra_stages: str
) -> Snapshot:
    """Stage `TABLES`, validate both primary keys, and publish along with any `extra_stages`."""
    for feed in (ARREST, CRIME):
        write_feed_stages(run, feed, raw[feed])
    store_scorecard(run)
    return run.publish([*TABLES, *extra_stages])


class _Download:
    """A CSV download with a validated header. Its `name` changes with its files or CSV dialect."""

    def __init__(
        self, spark: SparkSession, folder: str, feed: Feed, era: str, style: CsvDialect
    ):
        self.feed = feed
        stem = f"{feed.name}_{era}"
        self._lines = read_csv_download(spark, f"{folder}/{stem}.csv", feed, style)
        cache_key = repr((Folder(spark, folder).stamps(f"{stem}.csv"), style, feed.raw))
        self.name = f"{stem}-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"

    def land(self, output_dir: str) -> DataFrame:
        """Return the parsed lines, persisting them for reuse by all runs in `output_dir`."""
        landing_run = Run(self._lines.sparkSession, f"{output_dir}/landed", self.name)
        return landing_run.stage("lines", lambda: self._lines)


def _open_downloads(
    spark: SparkSession, input_dir: str, style: CsvDialect
) -> list[_Download]:
    folder = Folder(spark, input_dir)
    expected_files = {
        f"{feed.name}_{era}.csv": (feed, era) for feed in FEEDS for era in ERAS
    }
    missing = [name for name in expected_files if not folder.has(name)]
    if missing:
        raise FileNotFoundError(f"{folder.path} lacks {', '.join(missing)}")
    return run_in_parallel(
        spark,
        *(
            partial(_Download, spark, folder.path, *feed_era, style)
            for feed_era in expected_files.values()
        ),
    )


def write_feed_stages(
    run: Run, feed: Feed, raw: DataFrame, *malformed_dfs: DataFrame
) -> None:
    """Stage a feed's rejected rows and its curated table, which must pass a primary key check."""
    curated_stage = f"curated_{feed.name}"
    rejected_stage = f"rejected_{feed.name}"
    if run.has_finished(curated_stage, rejected_stage):
        return
    malformed_rejects = [
        df.selectExpr("*", "'malformed' AS reason") for df in malformed_dfs
    ]
    with curation(
        raw, feed, run.read("curated_arrest") if feed is CRIME else None
    ) as result:
        key_check = partial(require_primary_key, key=feed.key)
        run_in_parallel(
            run.spark,
            partial(run.stage, curated_stage, lambda: result.table, key_check),
            partial(
                run.stage,
                rejected_stage,
                lambda: union_all([*malformed_rejects, result.quarantine]),
            ),
        )


def _check_reject_rate(run: Run, feed: Feed, max_faulty_share: float) -> None:
    curated_count = run.read(f"curated_{feed.name}").count()
    rejected_df = run.read(f"rejected_{feed.name}")
    # An empty result indicates misparsed columns, not unknown age or sex, so count every reject.
    faulty_count = (
        rejected_df.filter("reason <> 'invalid_person'")
        if curated_count
        else rejected_df
    ).count()
    if faulty_count > max_faulty_share * (curated_count + faulty_count):
        raise CurationError(
            f"{faulty_count} of {curated_count + faulty_count} {feed.name} rows are unreadable or repeated, over"
            f" {max_faulty_share:.0%}; see the stage rejected_{feed.name} of run {run.name}"
        )


def store_scorecard(run: Run, check: Check | None = None) -> DataFrame:
    """Build and stage the area scorecard from the run's curated tables."""
    return run.stage(
        "neighborhood_safety",
        lambda: build_area_scorecard(*_read_curated_stages(run)),
        check,
    )


def write_ratio_layer(run: Run) -> DataFrame:
    """Build and stage the arrest-to-crime ratio layer from the run's curated tables."""
    return run.stage(
        "ratio_surface", lambda: build_ratio_layer(*_read_curated_stages(run))
    )


def _read_curated_stages(run: Run) -> tuple[DataFrame, DataFrame]:
    return run.read("curated_crime"), run.read("curated_arrest")


def describe_snapshot(snapshot: Snapshot) -> DataFrame:
    """Return the `row_count` and number of `null_values` for each published `dataset`."""

    def describe_dataset(dataset: str) -> DataFrame:
        df = snapshot.read(dataset)
        non_null_count_expr = " + ".join(f"count({column})" for column in df.columns)
        return df.selectExpr(
            f"'{dataset}' AS dataset",
            "count(*) AS row_count",
            f"count(*) * {len(df.columns)} - ({non_null_count_expr}) AS null_values",
        )

    return union_all(map(describe_dataset, snapshot.datasets))
