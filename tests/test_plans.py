"""Test physical plan properties that matter at scale but go unnoticed on small inputs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from beatbook.catalog import entry_points
from beatbook.feeds import CRIME, FEEDS
from beatbook.operators import rules
from beatbook.operators.joins import flag_matches, with_group_totals, with_keys_of
from beatbook.operators.keys import drop_invalid_keys
from beatbook.plans.curation.tables import read_curated, read_curated_feeds
from beatbook.plans.ingest.records import (
    ARREST_RECORDS,
    CRIME_RECORDS,
    parse_and_validate_lines,
)
from beatbook.plans.quality.audits import RULES
from beatbook.sources.downloads import read_feed, read_lines


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scans_and_shuffles(df):
    plan = get_query_plan(df)
    return plan.count("FileScan"), plan.count("Exchange")


def test_curation_and_linking_use_one_scan_and_one_shuffle_per_feed(cluster, sample):
    crimes, _ = read_curated_feeds(cluster, sample)
    assert count_scans_and_shuffles(crimes) == (2, 2)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("area_outer_join", (2, 4)),
        ("cell_outer_join", (2, 3)),
        ("filter_valid_crimes", (1, 0)),
    ],
)
def test_scan_and_shuffle_counts(cluster, sample, name, expected):
    assert count_scans_and_shuffles(entry_points()[name](cluster, sample)) == expected


def test_all_row_rules_share_one_scan(cluster, sample):
    row_rules = [rule for rule in RULES[CRIME] if rule.condition]
    report_df = rules.evaluate_rules(read_feed(cluster, sample, CRIME), row_rules)
    assert count_scans_and_shuffles(report_df) == (1, 1)


def test_scan_uses_predicate_pushdown_and_column_pruning(cluster, sample):
    plan = get_query_plan(
        entry_points()["crime_concentration"](cluster, sample), "formatted"
    )
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert all(
        predicate in pushed_filters
        for predicate in ("(vict_age,120)", "In(vict_sex, [F,M])", "(lat,30.0)")
    )
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert columns == ["area_name", "vict_age", "vict_sex", "lat", "lon"]


def test_keys_derived_from_partition_id_preserve_column_pruning(cluster, sample):
    plan = get_query_plan(
        entry_points()["approx_busiest_addresses"](cluster, sample), "formatted"
    )
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<address:string>"] * 2


def test_top_n_limits_are_applied_before_shuffle(cluster, sample):
    assert "TakeOrderedAndProject" in get_query_plan(
        entry_points()["ratio_hotspots"](cluster, sample)
    )
    sampling_plan = get_query_plan(entry_points()["heat_point_sample"](cluster, sample))
    assert len(re.findall("WindowGroupLimit .* Partial", sampling_plan)) == 2


@pytest.mark.parametrize(
    "join",
    [
        lambda df: with_group_totals(df, ["k"], "count(*) AS n"),
        lambda df: with_keys_of(df, df, ["k"]),
    ],
    ids=["with_group_totals", "with_keys_of"],
)
def test_aqe_splits_skewed_join_partition(cluster, join):
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = cluster.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id)"
    )
    joined_df = join(skewed_df)
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_hot_key_with_duplicate_rows_is_salted(cluster, hot):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = cluster.range(0, 150_000, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS k"
    )
    even_keys_df = cluster.range(0, 150_000, 2).selectExpr("int(id) AS k")
    flagged_df = flag_matches(skewed_df, "k", even_keys_df, "k", "found")
    flagged_pdf = (
        flagged_df.selectExpr("found", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert (len(flagged_pdf), flagged_pdf.found.sum()) == (
        150_000,
        100_000 if hot == "0" else 50_000,
    )
    assert flagged_pdf.task.value_counts().max() < 15_000

    unique_df = drop_invalid_keys(skewed_df, "k")
    assert "_salt" in get_query_plan(unique_df)
    assert unique_df.count() == 100_000


def test_widest_codegen_stages_stay_under_jit_method_size_limit(cluster, sample):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    lines_df = read_lines(cluster, sample)
    widest_dfs = [
        parse_and_validate_lines(lines_df, layout)
        for layout in (CRIME_RECORDS, ARREST_RECORDS)
    ]
    widest_dfs += [read_curated(cluster, sample, feed) for feed in FEEDS]
    for df in widest_dfs:
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert 0 < max(map(int, method_sizes)) < 8000
