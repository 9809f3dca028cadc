"""Command-line interface, with one subcommand per scheduled or ad hoc task."""

from __future__ import annotations

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from beatbook.catalog import entry_points
from beatbook.errors import DataError
from beatbook.feeds import ERAS, FEEDS
from beatbook.plans.maps.features import MAP_LAYERS, export_layers
from beatbook.plans.publishing.guard import MAX_UNUSABLE_SHARE
from beatbook.plans.publishing.monthly import describe_snapshot, rebuild
from beatbook.plans.publishing.stable_names import (
    register_views,
    publish_to_stable_paths,
)
from beatbook.plans.quality.audits import run_audit
from beatbook.sources.csv_files import CsvDialect
from beatbook.sources.downloads import land_downloads, read_feed
from beatbook.sources.scratch import create_scratch_folder
from beatbook.sources.snapshots import get_latest_snapshot, new_run_name
from beatbook.streaming import cells, intake, matches, revisions

# Each streaming job and the feeds whose inboxes it reads, in argument order.
STREAMS = {
    "ingest": (intake.ingest_crime_updates, ["crime"]),
    "audit": (intake.audit_updates, ["crime", "arrest"]),
    "arrests": (revisions.upsert_arrests, ["arrest"]),
    "daily-counts": (revisions.count_daily_crimes, ["crime"]),
    "matches": (matches.match_updates, ["crime", "arrest"]),
    "ratios": (cells.update_ratio_layer, ["crime", "arrest"]),
    "bursts": (cells.update_bursts, ["crime"]),
}

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_PATH_ERROR_CONDITIONS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status: 0 on success, 1 on a data or path error."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (DataError, FileNotFoundError, AnalysisException) as exc:
        if (
            isinstance(exc, AnalysisException)
            and exc.getCondition() not in _PATH_ERROR_CONDITIONS
        ):
            raise
        print(f"beatbook: {exc}", file=sys.stderr)
        return 1
    return 0


def _get_spark_session(options: Namespace) -> SparkSession:
    settings = {"spark.ui.enabled": "false"} | dict(
        pair.split("=", 1) for pair in options.conf
    )
    return SparkSession.builder.appName("beatbook").config(map=settings).getOrCreate()


def _get_csv_style(options: Namespace) -> CsvDialect:
    return CsvDialect(options.multiline, options.month_first)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _list_jobs(_options: Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in entry_points().items():
        print(f"{name:26}{_summary(job)}")


def _rebuild_snapshot(options: Namespace) -> None:
    """Rebuild and publish the monthly snapshot from the four CSV downloads."""
    run_name = options.run or new_run_name()
    print(f"run {run_name}", flush=True)
    snapshot = rebuild(
        _get_spark_session(options),
        options.input,
        options.output,
        run_name,
        options.strict,
        _get_csv_style(options),
        options.max_faulty_share,
        None if options.no_guard else options.max_unusable_share,
    )
    if options.database:
        snapshot.create_views(options.database)
    if options.fixed_paths:
        publish_to_stable_paths(snapshot)
        if options.database:
            register_views(snapshot.spark, snapshot.root, options.database)
    describe_snapshot(snapshot).show(truncate=False)


def _land_downloads(options: Namespace) -> None:
    """Ingest CSV downloads into a data folder for `run` and `audit`."""
    names = land_downloads(
        _get_spark_session(options),
        options.input,
        options.data,
        _get_csv_style(options),
    )
    print("landed", ", ".join(names))


def _run_job(options: Namespace) -> None:
    """Run one job over a data folder, and show or write its result."""
    result_df = entry_points()[options.job](_get_spark_session(options), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _run_audit(options: Namespace) -> None:
    """Run data quality checks on a landed download, failing on error-severity violations."""
    spark = _get_spark_session(options)
    feed = _FEEDS_BY_NAME[options.feed]
    raw_df = read_feed(spark, options.data, feed, options.era)
    audit = run_audit(
        raw_df, feed, options.output or create_scratch_folder(spark, "audit")
    )
    for findings_df in (audit.report, audit.values):
        findings_df.orderBy(findings_df.columns).show(100, truncate=False)
    audit.enforce()


def _export_geojson(options: Namespace) -> None:
    """Export the map layers of the latest published snapshot as GeoJSON."""
    spark = _get_spark_session(options)
    snapshot = get_latest_snapshot(spark, options.snapshots)
    if snapshot is None:
        raise FileNotFoundError(f"nothing has been published in {options.snapshots}")
    layers = {name: snapshot.read(name) for name in MAP_LAYERS}
    export_layers(spark, layers, options.output).show(truncate=False)


def _run_stream(options: Namespace) -> None:
    """Run a streaming job on all available input files, then stop."""
    job, feeds = STREAMS[options.job]
    inboxes = (getattr(options, f"{feed}_inbox") for feed in feeds)
    job(_get_spark_session(options), *inboxes, options.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "beatbook", description="Crime and arrest records on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_summary(handler), description=_summary(handler)
        )
        subparser.set_defaults(command=handler)
        return subparser

    rebuild_parser = add_command("rebuild", _rebuild_snapshot)
    land_parser = add_command("land", _land_downloads)
    for ingest_parser in (rebuild_parser, land_parser):
        ingest_parser.add_argument(
            "input", help="the folder with crime_archive.csv and the others"
        )
        ingest_parser.add_argument(
            "--multiline", action="store_true", help="fields may hold line breaks"
        )
        ingest_parser.add_argument(
            "--month-first", action="store_true", help="dates may be MM/dd/yyyy"
        )
    rebuild_parser.add_argument(
        "output", help="the folder of runs and published snapshots"
    )
    rebuild_parser.add_argument(
        "--run", help="a name for the run; that of a stopped run resumes it"
    )
    rebuild_parser.add_argument(
        "--strict", action="store_true", help="fail rather than set rows aside"
    )
    rebuild_parser.add_argument(
        "--max-faulty-share",
        type=float,
        default=0.1,
        metavar="SHARE",
        help="fail if more of a feed is unreadable or repeated (default 0.1; 1 accepts anything)",
    )
    rebuild_parser.add_argument(
        "--max-unusable-share",
        type=float,
        default=MAX_UNUSABLE_SHARE,
        metavar="SHARE",
        help="refuse a download if more of it has a bad value or no number (default %(default)s)",
    )
    rebuild_parser.add_argument(
        "--no-guard", action="store_true", help="judge no download on its own"
    )
    rebuild_parser.add_argument(
        "--fixed-paths",
        action="store_true",
        help="also show the tables in OUTPUT/current",
    )
    rebuild_parser.add_argument(
        "--database", help="a database whose views then show the new datasets"
    )
    land_parser.add_argument("data", help="the data folder to fill")

    add_command("list", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job", choices=entry_points(), metavar="job", help="a name from `list`"
    )
    run_parser.add_argument("data", help="the data folder")
    run_parser.add_argument("--output", help="a new folder for the result as Parquet")
    run_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show without --output"
    )

    audit_parser = add_command("audit", _run_audit)
    audit_parser.add_argument("feed", choices=_FEEDS_BY_NAME)
    audit_parser.add_argument("data", help="the data folder")
    audit_parser.add_argument("--era", choices=ERAS, default="archive")
    audit_parser.add_argument("--output", help="a folder in which to keep the findings")

    geojson_parser = add_command("geojson", _export_geojson)
    geojson_parser.add_argument("snapshots", help="the output folder of `rebuild`")
    geojson_parser.add_argument("output", help="a new folder for the layers")

    stream_subparsers = add_command("stream", _run_stream).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, (job, feeds) in STREAMS.items():
        stream_parser = stream_subparsers.add_parser(name, help=_summary(job))
        for feed in feeds:
            stream_parser.add_argument(
                f"{feed}_inbox", help=f"where {feed} Parquet files arrive"
            )
        stream_parser.add_argument(
            "folder", help="the job's own folder for its tables and checkpoint"
        )
    return parser
