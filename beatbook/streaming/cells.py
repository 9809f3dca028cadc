"""Streaming jobs that maintain arrest ratios and crime bursts per grid cell from raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import ARREST, CRIME, FEEDS, Feed
from beatbook.functions.geo import CELL_COLUMNS, IN_REGION
from beatbook.functions.times import epoch_minute_to_timestamp
from beatbook.operators.grid import to_period_index
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import lookup_join, with_keys_of
from beatbook.plans.events import events
from beatbook.plans.maps.ratios import with_arrest_ratio
from beatbook.sources.downloads import read_feed
from beatbook.sources.tables import KeyedTable, AppendLog
from beatbook.streaming.runner import run_available_now, read_inbox, replay

_CELL_KEYS = ["lat_cell", "lon_cell"]
_SLOT_KEYS = [*_CELL_KEYS, "slot"]
_REPORT_SLOT_KEYS = [*_SLOT_KEYS, "dr_no"]
_HAS_VALID_COORDINATES = "abs(lat) <= 90 AND abs(lon) <= 180"
_SLOT_SCHEMA = (
    "lat_cell bigint, lon_cell bigint, slot int, dr_no bigint, opens bigint, closes bigint,"
    " reports bigint"
)
_BURST_SCHEMA = (
    "lat_cell bigint, lon_cell bigint, first_at timestamp_ntz, last_at timestamp_ntz,"
    " reports bigint"
)


def update_ratio_layer(
    spark: SparkSession, crime_inbox: str, arrest_inbox: str, folder: str
) -> KeyedTable:
    """Update the counts and arrest ratio per area and cell, using valid rows that have an area."""
    events_df = union_all(
        events(read_inbox(spark, inbox, feed.raw), feed)
        for feed, inbox in ((CRIME, crime_inbox), (ARREST, arrest_inbox))
    )
    cell_counts_df = aggregate(
        events_df.filter(f"area_name IS NOT NULL AND {_HAS_VALID_COORDINATES}"),
        ["area_name AS area", *CELL_COLUMNS],
        "sum(if(feed = 'crime', 1L, NULL)) AS crimes",
        "sum(if(feed = 'arrest', 1L, NULL)) AS arrests",
    )
    ratios_df = with_arrest_ratio(cell_counts_df)
    layer_table = KeyedTable(
        spark, f"{folder}/layer", ["area", *_CELL_KEYS]
    ).create_if_absent(ratios_df.schema)
    run_available_now(ratios_df, folder, layer_table.upsert, mode="update")
    return layer_table


def stream_ratio_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both current downloads and return the arrest-to-crime ratio layer."""
    feed_dfs = (_current(spark, data_dir, feed, "area_name") for feed in FEEDS)
    return replay(update_ratio_layer, *feed_dfs).read()


def update_bursts(
    spark: SparkSession, inbox: str, folder: str, hours: int = 72
) -> KeyedTable:
    """Update each cell's bursts: sessions of two or more reports with no gap longer than `hours`.

    A late row can extend a burst or merge two, and bursts need distinct report counts, which
    session windows do not support. Events are bucketed into time slots as wide as the maximum gap,
    so all rows in a slot belong to the same burst. Each micro-batch looks up its reports in a log,
    updates its slot totals, and recomputes the affected cells' bursts from those totals. Even a hot
    cell therefore costs one row per slot instead of one per report.
    """
    gap_minutes = hours * 60
    crimes_df = events(read_inbox(spark, inbox, CRIME.raw), CRIME)
    valid_df = crimes_df.filter(
        f"dr_no IS NOT NULL AND {IN_REGION} AND minute IS NOT NULL"
    )
    bucketed_df = valid_df.selectExpr(
        *CELL_COLUMNS,
        f"{to_period_index('minute', gap_minutes)} AS slot",
        "dr_no",
        "minute",
    )
    report_log = AppendLog(spark, f"{folder}/log", sorted_by="dr_no")
    slots_table = KeyedTable(
        spark, f"{folder}/slots", _REPORT_SLOT_KEYS, sorted_by="lat_cell"
    )
    slots_table.create_if_absent(_SLOT_SCHEMA)
    bursts_table = KeyedTable(spark, f"{folder}/bursts", _CELL_KEYS).create_if_absent(
        _BURST_SCHEMA
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> bool:
        report_slots_df = aggregate(
            batch_df, _REPORT_SLOT_KEYS, "min(minute) AS opens", "max(minute) AS closes"
        )
        appended = report_log.append(
            report_slots_df.selectExpr("*", f"'{load_id}' AS batch"), load_id
        )
        new_df = report_log.read_load(load_id)
        history_df = with_keys_of(
            report_log.read_near(new_df), new_df, [*_CELL_KEYS, "dr_no"]
        )
        slots_table.upsert(
            _compute_slot_updates(slots_table.read_near(new_df), history_df, load_id),
            load_id,
        )
        bursts_table.upsert(
            _detect_bursts(
                with_keys_of(slots_table.read_near(new_df), new_df, _CELL_KEYS),
                gap_minutes,
            ),
            load_id,
        )
        return appended

    run_available_now(bucketed_df, folder, write_batch)
    return bursts_table


def _compute_slot_updates(
    slots_df: DataFrame, history_df: DataFrame, load_id: str
) -> DataFrame:
    """Return the slot rows to upsert, given the full history of the reports in batch `load_id`.

    Rows with a null `dr_no` hold slot totals. The other rows identify reports that span multiple
    slots in a cell and could therefore be double-counted in a burst.
    """
    time_bounds = ("min(opens) AS opens", "max(closes) AS closes")
    history_df = aggregate(
        history_df,
        _REPORT_SLOT_KEYS,
        *time_bounds,
        f"bigint(every(batch = '{load_id}')) AS reports",
    )
    previous_totals_df = with_keys_of(
        slots_df.filter("dr_no IS NULL"), history_df, _SLOT_KEYS
    )
    totals_df = aggregate(
        union_all([previous_totals_df, history_df]),
        _SLOT_KEYS,
        *time_bounds,
        "sum(reports) AS reports",
    )
    slot_counts_df = history_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY lat_cell, lon_cell, dr_no) AS n"
    )
    return union_all(
        [slot_counts_df.filter("n > 1").select(_REPORT_SLOT_KEYS), totals_df]
    )


def _detect_bursts(slots_df: DataFrame, gap_minutes: int) -> DataFrame:
    window_spec = "PARTITION BY lat_cell, lon_cell ORDER BY slot"
    totals_df = (
        slots_df.filter("dr_no IS NULL")
        .selectExpr(
            "*",
            f"opens - lag(closes) OVER ({window_spec}) > {gap_minutes} AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS burst")
    )
    multi_slot_df = lookup_join(
        slots_df.filter("dr_no IS NOT NULL"),
        totals_df.select(*_SLOT_KEYS, "burst"),
        _SLOT_KEYS,
    )
    count_corrections_df = aggregate(
        multi_slot_df, [*_CELL_KEYS, "burst", "dr_no"], "1 - count(*) AS reports"
    )
    bursts_df = aggregate(
        union_all([totals_df, count_corrections_df]),
        [*_CELL_KEYS, "burst"],
        f"{epoch_minute_to_timestamp('min(opens)')} AS first_at",
        f"{epoch_minute_to_timestamp('max(closes)')} AS last_at",
        "sum(reports) AS reports",
    )
    return bursts_df.filter("reports > 1").drop("burst")


def stream_cell_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the current crime download and return the bursts detected in each cell."""
    crimes_df = _current(spark, data_dir, CRIME, "dr_no", "date_occ", "time_occ")
    return replay(update_bursts, crimes_df).read()


def _current(
    spark: SparkSession, data_dir: str, feed: Feed, *columns: str
) -> DataFrame:
    """Read only the required columns of the current download, so that a replay copies less data."""
    raw_df = read_feed(spark, data_dir, feed, "current")
    return raw_df.selectExpr(feed.age, feed.sex, "lat", "lon", *columns)
