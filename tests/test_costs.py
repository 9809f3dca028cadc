"""Check each job's scan and shuffle volume using the Spark event log. All reports are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from beatbook.errors import RejectedDownloadsError
from beatbook.feeds import ARREST, CRIME, ERAS, FEEDS
from beatbook.plans.curation.tables import curation, read_curated, write_curated
from beatbook.plans.incremental.scorecard import incremental_scorecard
from beatbook.plans.publishing import monthly, stable_names
from beatbook.sources.downloads import read_feed
from beatbook.sources.snapshots import Run
from beatbook.streaming import cells, matches, revisions
from tests.compare import collect_sorted_rows
from tests.rows import arrest, crime, update, write_downloads, write_parquet


class JobMetrics:
    """Plan node metrics and their per-task updates, parsed from Spark events."""

    def __init__(self):
        self._metrics = {}
        self._updates = defaultdict(list)

    def add(self, event):
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            nodes += node["children"]
            text = node["simpleString"] + str(node["metadata"])
            self._metrics |= {
                m["accumulatorId"]: (m["name"], text) for m in node["metrics"]
            }
        if event["Event"] == "SparkListenerTaskEnd":
            for accumulable in event["Task Info"]["Accumulables"]:
                self._updates[accumulable["ID"]].append(accumulable["Update"])

    def planned(self, *terms):
        """Return whether any plan node's description contains all `terms`."""
        return any(
            all(term in text for term in terms) for _, text in self._metrics.values()
        )

    def by_task(self, metric, *terms):
        """Return per-task values of `metric` for each executed node that matches all `terms`."""
        return [
            list(map(int, self._updates[acc_id]))
            for acc_id, (name, text) in self._metrics.items()
            if name == metric
            and all(term in text for term in terms)
            and self._updates[acc_id]
        ]


@contextmanager
def watching(spark, folder):
    """Log Spark events to `folder` for this block only, so other tests avoid the overhead."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = JobMetrics()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        metrics.add(json.loads(line))


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_curation_scans_and_shuffles_full_rows_once(session, sample, tmp_path):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    raw_df = read_feed(session, sample, CRIME)
    arrests_df = read_curated(session, sample, ARREST)
    with watching(session, tmp_path) as metrics:
        write_curated(raw_df, CRIME, tmp_path, arrests_df)
    assert (
        len(
            metrics.by_task(
                "number of output rows", "FileScan", "crime_archive", "mocodes"
            )
        )
        == 1
    )
    largest_size, *other_sizes = sorted(
        map(sum, metrics.by_task("data size", "Exchange")), reverse=True
    )
    assert largest_size > 200 * raw_df.count() > 2 * max(other_sizes)


def test_curation_distributes_skewed_key_across_tasks(session, tmp_path):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    for part in range(16):
        report_ids = range(part * 6000, (part + 1) * 6000)
        rows = (
            crime(n if n % 3 else 0, premis_cd=n % 2 * (n % 999)) for n in report_ids
        )
        write_parquet(
            tmp_path / "crime_archive.parquet" / f"{part}.parquet", CRIME.raw, rows
        )
    with watching(session, tmp_path) as metrics:
        curated_df = write_curated(
            read_feed(session, tmp_path, CRIME, "archive"), CRIME, tmp_path
        )
    assert curated_df.count() == 64_000
    assert max(map(max, metrics.by_task("records read", "Exchange"))) < 20_000


def test_curation_skips_cache_with_few_duplicate_keys(session, awkward, tmp_path):
    raw_df, arrests_df = (read_feed(session, awkward, feed) for feed in FEEDS)
    with watching(session, tmp_path) as metrics, curation(
        raw_df, CRIME, arrests_df
    ) as result:
        uncached_rows = [sorted(map(repr, df.collect())) for df in result]
    assert not metrics.planned("InMemoryTableScan")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with curation(raw_df, CRIME, arrests_df) as result:
        assert uncached_rows == [sorted(map(repr, df.collect())) for df in result]


@pytest.mark.parametrize("broadcast_limit", ["10m", "1"])
def test_publishing_shuffles_full_rows_only_for_duplicate_keys_or_arrest_matches(
    session, tmp_path, broadcast_limit
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    address = "long way " * 250
    crimes = [crime(n, address=address) for n in [*range(2000), 1]]
    arrests = [arrest(n, address=address) for n in [*range(0, 20_000, 10), 10]]
    data_dir = write_downloads(tmp_path, {CRIME: crimes, ARREST: arrests})
    raw_dfs = {feed: read_feed(session, data_dir, feed) for feed in FEEDS}
    with watching(session, tmp_path) as metrics:
        snapshot = monthly.publish_tables(Run(session, tmp_path / "town"), raw_dfs)
    flags = collect_sorted_rows(snapshot.read("curated_crime"), "dr_no", "was_arrested")
    assert sorted(flags) == [(n, n % 10 == 0) for n in range(2000)]
    assert snapshot.read("curated_arrest").count() == 2000
    assert (
        sum(map(sum, metrics.by_task("data size", "Exchange")))
        < len(crimes) * len(address) / 4
    )


def test_rejected_run_skips_fingerprinting_and_valid_retry_reuses_tables(
    session, tmp_path
):
    data_dir = write_downloads(tmp_path, {CRIME: [crime(1)], ARREST: [arrest(1)]})
    incomplete_downloads = {
        feed: {era: read_feed(session, data_dir, feed, era) for era in ERAS}
        for feed in FEEDS
    }
    with watching(session, tmp_path) as metrics, pytest.raises(RejectedDownloadsError):
        monthly.validate_and_publish_downloads(
            session, incomplete_downloads, tmp_path, "may"
        )
    assert not metrics.planned("xxhash64")

    valid_downloads = {
        feed: {"archive": incomplete_downloads[feed]["archive"]} for feed in FEEDS
    }
    first, retry = (
        monthly.validate_and_publish_downloads(
            session, valid_downloads, tmp_path, "may"
        )
        for _ in range(2)
    )
    assert all(retry.folder(table) == first.folder(table) for table in monthly.TABLES)


def test_publishing_shuffles_only_valid_crimes_and_compresses_both_copies(
    session, tmp_path
):
    crimes = [crime(n, vict_sex="FX"[n % 2]) for n in range(1000)]
    data_dir = write_downloads(tmp_path, {CRIME: crimes, ARREST: [arrest(2)]})
    raw_dfs = {feed: read_feed(session, data_dir, feed) for feed in FEEDS}
    with watching(session, tmp_path) as metrics:
        snapshot = monthly.publish_tables(Run(session, tmp_path / "town"), raw_dfs)
        stable_names.publish_to_stable_paths(snapshot)
    assert max(map(sum, metrics.by_task("shuffle records written", "Exchange"))) == 500
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "town").rglob("part-*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_scorecard_refresh_does_not_broadcast_report_numbers(session, tmp_path):
    archives = {CRIME: map(crime, range(100)), ARREST: map(arrest, range(0, 200, 4))}
    data_dir = write_downloads(tmp_path, archives)
    write_parquet(tmp_path / "crime_previous.parquet", CRIME.raw, [crime(104)])
    with watching(session, tmp_path) as metrics:
        scorecard_df = incremental_scorecard(session, data_dir)
    assert collect_sorted_rows(scorecard_df, "total_crimes", "clearance_rate") == [
        (100, 25.0)
    ]
    assert not metrics.planned("BroadcastExchange")


@pytest.mark.parametrize(
    ("job", "feeds", "history"),
    [
        (cells.update_bursts, [CRIME], "log"),
        (revisions.count_daily_crimes, [CRIME], "ledger"),
        (matches.match_updates, [CRIME, ARREST], "log"),
    ],
)
def test_small_late_batch_avoids_full_history_scan(
    session, tmp_path, job, feeds, history
):
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("parquet.page.row.count.limit", "100")

    def run_batch(report_ids):
        days = {n: str(date(2010, 1, 1) + timedelta(n // 4)) for n in report_ids}
        for feed in feeds:
            rows = [
                update(len(days) + n * 10**6, day, crime(n, date_occ=day) | arrest(n))
                for n, day in days.items()
            ]
            write_parquet(
                tmp_path / feed.name / f"{len(days)}.parquet", feed.update_columns, rows
            )
        job(
            session,
            *(str(tmp_path / feed.name) for feed in feeds),
            str(tmp_path / "job"),
        )

    run_batch(range(20_000))
    with watching(session, tmp_path) as metrics:
        run_batch([300, 15_000])
    assert (
        0
        < sum(map(sum, metrics.by_task("number of output rows", f"job/{history}/")))
        < 5000
    )
