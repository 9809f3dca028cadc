"""Curated tables, and the quarantine tables that record every rejected row.

A raw row is rejected for the first of these reasons that applies:

- `invalid_person`: its age or sex is missing or implausible.
- `bad_value`: a value cannot be parsed as, or does not fit, its curated type.
- `copy`: it duplicates another remaining row in every raw column; one of them is retained.
- `null_key`: it has no report number.
- `key_conflict`: a different remaining row has the same report number. There is no way to tell
  which is correct, so all are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.errors import CurationError
from beatbook.feeds import ARREST, CRIME, FEEDS, Feed
from beatbook.operators.conform import curated_column_exprs, has_bad_value
from beatbook.operators.grouping import aggregate, repeat_rows, union_all
from beatbook.operators.joins import (
    is_broadcast_enabled,
    salted_lookup_join,
    with_group_totals,
)
from beatbook.operators.keys import (
    deduplicate_by_key,
    require_primary_key,
    row_fingerprint,
)
from beatbook.operators.screens import KeyPrefilter
from beatbook.parallel import run_in_parallel
from beatbook.sources.downloads import read_feed
from beatbook.sources.scratch import cached, materialize, create_scratch_folder
from beatbook.sources.tables import Table, create_scratch_table


def curate(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one typed row per report number, without a quarantine. Strings are left unchanged.

    Takes one scan and one shuffle, and leaves the rows partitioned by report number, so joining
    curated crimes to curated arrests needs no further shuffle.
    """
    fingerprint_expr = f"{row_fingerprint(feed.raw)} AS fingerprint"
    valid_df = raw.filter(f"{feed.valid} AND NOT {has_bad_value(feed)}")
    typed_df = valid_df.selectExpr(*curated_column_exprs(feed), fingerprint_expr)
    # Fingerprints are compared only within a key, so the odds of a hash collision hiding a conflict
    # stay at one in 2^64 regardless of table size.
    all_identical = "min(fingerprint) = max(fingerprint)"
    return deduplicate_by_key(typed_df, feed.key, having=all_identical).drop(
        "fingerprint"
    )


def read_curated(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read and curate a feed's archive and current downloads, without adding `was_arrested`."""
    return curate(read_feed(spark, data_dir, feed), feed)


def join_arrests(
    crimes: DataFrame, arrests: DataFrame, *arrest_columns: str, how: str = "inner"
) -> DataFrame:
    """Join curated crimes to curated arrests on report number; each has at most one match."""
    projected_arrests = arrests.selectExpr(ARREST.key, *arrest_columns)
    return crimes.join(projected_arrests, expr(f"{CRIME.key} = {ARREST.key}"), how)


def flag_arrested(crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """Add `was_arrested` to curated crimes: true if a curated arrest has the same report number."""
    return join_arrests(crimes, arrests, how="left").selectExpr(
        f"* EXCEPT ({ARREST.key})", f"{ARREST.key} IS NOT NULL AS was_arrested"
    )


def read_curated_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return curated crimes with `was_arrested`, and curated arrests."""
    crimes, arrests = (read_curated(spark, data_dir, feed) for feed in FEEDS)
    return flag_arrested(crimes, arrests), arrests


class CurationResult(NamedTuple):
    """A curated `table` and a `quarantine` holding each full rejected raw row with its `reason`."""

    table: DataFrame
    quarantine: DataFrame


@contextmanager
def curation(
    raw: DataFrame, feed: Feed, arrests: DataFrame | None = None
) -> Iterator[CurationResult]:
    """Classify each raw row once and yield both outputs, to be written inside the `with` block.

    Pass `arrests` to add `was_arrested` to crimes. The few suspect keys (null, duplicated or on a
    row with a bad value) are found first. Only their rows are compared with each other, after
    exact duplicates have been counted map-side.

    A Bloom filter of the suspect keys selects those rows map-side, since another scan is far
    cheaper than a shuffle or a cache. A false positive has no conflicting row, so it is still kept.
    If broadcasts are disabled or the filter is over capacity, all rows are instead read once,
    shuffle-joined to the keys, and cached.
    """
    key = feed.key
    suspect_keys = _find_suspect_keys(raw, feed)
    prefilter = KeyPrefilter(suspect_keys.select(key))
    if is_broadcast_enabled(raw.sparkSession) and not prefilter.crowded:
        curated_df, quarantine_df = _split_curated_and_quarantine(
            prefilter.mark(raw, key, "doubtful"), feed
        )
        yield CurationResult(
            (
                curated_df
                if arrests is None
                else _flag_arrested_with_prefilter(curated_df, arrests)
            ),
            quarantine_df,
        )
        return
    flag_columns = [] if arrests is None else ["was_arrested"]
    key_flags = (
        suspect_keys
        if arrests is None
        else _with_arrested_keys(suspect_keys, key, arrests)
    )
    flagged_df = salted_lookup_join(
        raw, key_flags, [key], shuffle="shuffle_hash"
    ).fillna(False, flag_columns)
    with cached(flagged_df):
        yield _split_curated_and_quarantine(flagged_df, feed, *flag_columns)


def _find_suspect_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Materialize the `doubtful` keys: null, duplicated, or on a valid row with a bad value."""
    key_occurrences = raw.filter(feed.valid).selectExpr(
        feed.key, f"{has_bad_value(feed)} AS spoiled"
    )
    suspect_expr = f"{feed.key} IS NULL OR count(*) > 1 OR any(spoiled) AS doubtful"
    return materialize(
        aggregate(key_occurrences, [feed.key], suspect_expr).filter("doubtful")
    )


def _flag_arrested_with_prefilter(crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """Apply `flag_arrested`, shuffling only the crimes that may match an arrest."""
    arrest_keys = materialize(arrests.select(ARREST.key))
    candidate_df, unmatched_df = KeyPrefilter(arrest_keys).split(crimes, CRIME.key)
    flagged_df = flag_arrested(
        candidate_df, arrest_keys.distinct().hint("shuffle_hash")
    )
    return union_all(
        [unmatched_df.selectExpr("*", "false AS was_arrested"), flagged_df]
    )


def _with_arrested_keys(
    suspect_keys: DataFrame, key: str, arrests: DataFrame
) -> DataFrame:
    """Return one row per suspect or arrest key, with `doubtful` and `was_arrested` flags."""
    arrest_keys = arrests.selectExpr(f"{ARREST.key} AS {key}", "true AS was_arrested")
    flag_exprs = (f"any({name}) AS {name}" for name in ("doubtful", "was_arrested"))
    return aggregate(union_all([suspect_keys, arrest_keys]), [key], *flag_exprs)


def _split_curated_and_quarantine(
    flagged_df: DataFrame, feed: Feed, *flag_columns: str
) -> CurationResult:
    """Split raw rows into curated and quarantined rows.

    The `doubtful` column must be true for suspect keys and null otherwise.
    """
    key = feed.key
    is_clean = f"({feed.valid} AND doubtful IS NULL)"
    suspect_df = materialize(
        flagged_df.filter(f"NOT {is_clean}").drop("doubtful")
    ).selectExpr(
        "*",
        f"CASE WHEN NOT {feed.valid} THEN 'invalid_person' WHEN {has_bad_value(feed)}"
        " THEN 'bad_value' ELSE 'contested' END AS reason",
    )
    candidate_df = suspect_df.filter("reason = 'contested'")
    version_counts = materialize(
        aggregate(candidate_df, [*feed.raw, *flag_columns], "count(*) AS n")
    )
    duplicates_df = repeat_rows(
        version_counts.selectExpr(*feed.raw, "'copy' AS reason", "n - 1 AS n"), "n"
    )
    deduplicated_df = with_group_totals(
        version_counts, [key], "count(*) AS rivals"
    ).selectExpr(
        *feed.raw,
        *flag_columns,
        f"CASE WHEN {key} IS NULL THEN 'null_key' WHEN rivals > 1 THEN 'key_conflict' END"
        " AS reason",
    )
    accepted_df = union_all(
        [flagged_df.filter(is_clean), deduplicated_df.filter("reason IS NULL")]
    )
    rejected_df = union_all([suspect_df, deduplicated_df]).filter(
        "reason <> 'contested'"
    )
    return CurationResult(
        accepted_df.selectExpr(*curated_column_exprs(feed), *flag_columns),
        union_all([rejected_df.drop(*flag_columns), duplicates_df]),
    )


def require_no_faults(quarantined: DataFrame) -> None:
    """Raise `CurationError` if any row was quarantined for a reason other than `invalid_person`."""
    reason_counts = aggregate(
        quarantined.filter("reason <> 'invalid_person'"), ["reason"], "count(*) AS n"
    )
    violations = sorted(f"{reason} ({n})" for reason, n in reason_counts.collect())
    if violations:
        raise CurationError("a strict load refuses rows with: " + ", ".join(violations))


def write_curated(
    raw: DataFrame,
    feed: Feed,
    folder: str,
    arrests: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the tables `<feed>` and `<feed>_quarantine` in `folder`, and return the former.

    Pass curated `arrests` to add `was_arrested` to crimes. The primary key is validated on the
    written rows before readers see them. With `strict`, a bad value, duplicate row or invalid key
    raises instead of being quarantined, and neither table changes.
    """
    spark = raw.sparkSession
    curated_table, quarantine_table = (
        Table(spark, f"{folder}/{feed.name}{suffix}") for suffix in ("", "_quarantine")
    )
    with curation(raw, feed, arrests) as (curated_df, quarantined):
        write_table = partial(
            curated_table.replace,
            curated_df,
            check=partial(require_primary_key, key=feed.key),
        )
        if strict:
            quarantine_table.replace(quarantined, check=require_no_faults)
            return write_table()
        return run_in_parallel(
            spark, write_table, partial(quarantine_table.replace, quarantined)
        )[0]


def union_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive and current arrest downloads by column position, without filtering."""
    return read_feed(spark, data_dir, ARREST)


def curated_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated arrest table, with arrest and booking timestamps."""
    return write_curated(
        union_eras(spark, data_dir), ARREST, create_scratch_folder(spark, "curated")
    )


def curated_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated crime table, with occurrence timestamps and `was_arrested`."""
    raw = read_feed(spark, data_dir, CRIME)
    arrests = read_curated(spark, data_dir, ARREST)
    return write_curated(raw, CRIME, create_scratch_folder(spark, "curated"), arrests)


def curation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected raw row with its reason, for reconciling input and output."""

    def write_quarantine(feed: Feed) -> DataFrame:
        with curation(read_feed(spark, data_dir, feed), feed) as result:
            quarantine_df = create_scratch_table(
                spark, f"{feed.name}-quarantine"
            ).replace(result.quarantine)
        return quarantine_df.selectExpr(
            f"'{feed.name}' AS feed", f"{feed.key} AS report_no", "area_name", "reason"
        )

    return union_all(
        run_in_parallel(spark, *(partial(write_quarantine, feed) for feed in FEEDS))
    )
