"""Test the shared operators against brute-force reference results."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest

from beatbook.errors import KeyViolationError, LayoutError
from beatbook.feeds import ARREST
from beatbook.operators.components import connected_components
from beatbook.operators.conform import set_where, union_downloads, strip_header_spaces
from beatbook.operators.grouping import aggregate, aggregate_in_bundles, repeat_rows
from beatbook.operators.joins import flag_matches, lookup_join, with_keys_of
from beatbook.operators.keys import (
    drop_invalid_keys,
    get_latest_per_key,
    require_primary_key,
    row_fingerprint,
)
from beatbook.operators.ordered import exact_median, running_total
from tests.compare import collect_sorted_rows
from tests.rows import arrest, create_df, create_df_from_tuples


def find_connected_components(edges):
    components = []
    for a, b in edges:
        to_merge = [
            component for component in components if a in component or b in component
        ]
        components = [
            component for component in components if component not in to_merge
        ]
        components.append(frozenset([a, b]).union(*to_merge))
    return {component for component in components if len(component) > 1}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-1, -n) for n in range(1, 100)]
        + [(500, 500)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)
    ]
    nodes_by_component = defaultdict(list)
    labels_df = connected_components(
        create_df_from_tuples(spark, "a bigint, b bigint", edges)
    )
    for node, component in collect_sorted_rows(labels_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, find_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        create_df_from_tuples(spark, "a bigint, b bigint", [])
    ).isEmpty()


def test_running_total_accumulates_across_range_buckets(spark):
    rng = random.Random(0)
    rows = [(g, at, rng.randint(-3, 5)) for g in (1, None) for at in range(-40, 40, 3)]
    totals_df = running_total(
        create_df_from_tuples(spark, "g int, at int, v int", rows),
        ["g"],
        "at",
        "v",
        "at div 9",
    )

    def sum_up_to(group, upper_bound):
        return sum(v for g, at, v in rows if g == group and at <= upper_bound)

    assert set(
        collect_sorted_rows(totals_df, "g", "at", "running_total", "group_total")
    ) == {(g, at, sum_up_to(g, at), sum_up_to(g, 40)) for g, at, _ in rows}


def test_exact_median_handles_odd_and_even_group_sizes_with_ties(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(9) / 4 for _ in range(size)] for size in range(1, 40)
    }
    rows = [(g, value) for g, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_df_from_tuples(spark, "g int, v double", rows), ["g"], "v", step=0.6
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        g: statistics.median(values) for g, values in groups.items()
    }


def test_repeat_rows_spreads_hot_row_across_partitions(spark):
    counts_df = create_df_from_tuples(
        spark, "label string, n bigint", [("hot", 1005), ("one", 1), ("none", 0)]
    )
    repeated_df = repeat_rows(counts_df, "n", chunk=50).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert collect_sorted_rows(aggregate(repeated_df, ["label"], "count(*)")) == [
        ("hot", 1005),
        ("one", 1),
    ]
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                aggregate(repeated_df, ["task"], "count(*)")
            )
        )
        < 250
    )


def test_aggregate_in_bundles_returns_partial_aggregate_per_partition_group(spark):
    partials_df = aggregate_in_bundles(spark.range(0, 300, 1, 300), [], "count(*)")
    assert collect_sorted_rows(partials_df) == [(44,), (256,)]


def test_lookup_join_is_null_safe(spark):
    df = create_df_from_tuples(spark, "k int", [(1,), (1,), (2,), (None,)])
    lookup_df = create_df_from_tuples(
        spark, "k int, label string", [(1, "one"), (None, "none")]
    )
    expected = [(None, "none"), (1, "one"), (1, "one"), (2, None)]
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["k"])) == expected


def test_match_flags_and_semi_joins_do_not_duplicate_rows(spark):
    left_df = create_df_from_tuples(spark, "k int", [(1,), (2,), (None,)])
    right_df = create_df_from_tuples(spark, "k int", [(1,), (1,), (None,)])
    flagged_df = flag_matches(left_df, "k", right_df, "k", "found")
    assert collect_sorted_rows(flagged_df) == [(None, False), (1, True), (2, False)]
    assert collect_sorted_rows(with_keys_of(left_df, right_df, ["k"])) == [
        (None,),
        (1,),
    ]


@pytest.mark.parametrize("bad", [[None], [2, 2]])
def test_primary_key_rejects_nulls_and_duplicates(spark, bad):
    df = create_df_from_tuples(spark, "k int", [(key,) for key in [1, *bad]])
    with pytest.raises(KeyViolationError):
        require_primary_key(df, "k")
    require_primary_key(drop_invalid_keys(df, "k"), "k")
    assert collect_sorted_rows(drop_invalid_keys(df, "k")) == [(1,)]


def test_fingerprints_distinguish_null_positions_and_column_boundaries(spark):
    rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("xy", ""),
        ("x", "y"),
        (None, None),
    ]
    fingerprints = collect_sorted_rows(
        create_df_from_tuples(spark, "a string, b string", rows), row_fingerprint("ab")
    )
    assert len(set(fingerprints)) == len(rows)


def test_get_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [(1, 5, 1, "old"), (1, 5, 2, None), (1, 4, 9, "older")]
    versions_df = create_df_from_tuples(spark, "k int, at int, id int, v string", rows)
    assert collect_sorted_rows(get_latest_per_key(versions_df, "k", ["at", "id"])) == [
        (1, 5, 2, None)
    ]


def test_strip_header_spaces_removes_only_spaces(spark):
    df = spark.range(1).selectExpr("1", "2", "3")
    stripped_df = strip_header_spaces(df.toDF("Part 1-2", "Crm Cd 1", "AREA "))
    assert stripped_df.columns == ["Part1-2", "CrmCd1", "AREA"]
    with pytest.raises(LayoutError, match="A B"):
        strip_header_spaces(df.toDF("A B", "ab", "C"))


def test_union_downloads_resolves_columns_by_position(spark):
    download_df = create_df(spark, ARREST.raw, [arrest(1)])
    renamed_df = download_df.toDF(*reversed(download_df.columns))
    assert (
        collect_sorted_rows(union_downloads(ARREST, renamed_df, download_df))
        == collect_sorted_rows(download_df) * 2
    )
    with pytest.raises(LayoutError):
        union_downloads(ARREST, download_df, download_df.drop("charge"))


def test_set_where_preserves_unmatched_rows(spark):
    df = set_where(spark.range(3), "label", "'big'", where="id > 0", default="'small'")
    df = set_where(df, "label", "'huge'", where="nullif(id, 0) > 1")
    assert collect_sorted_rows(df) == [(0, "small"), (1, "big"), (2, "huge")]
