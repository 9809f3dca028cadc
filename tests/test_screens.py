"""Test key prefilters, and curation under a high false positive rate. All reports are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from beatbook.feeds import ARREST, CRIME
from beatbook.operators import screens
from beatbook.operators.screens import KeyPrefilter
from beatbook.plans.curation.tables import curation
from tests.compare import collect_sorted_rows
from tests.rows import crime, create_df, create_df_from_tuples


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    prefilter = KeyPrefilter(
        spark.range(0, 100_000, 10).selectExpr("int(nullif(id, 0)) AS number")
    )
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS id")
    candidate_keys, excluded_keys = (
        {n for (n,) in split_df.collect()} for split_df in prefilter.split(df, "id")
    )
    assert not prefilter.crowded
    assert candidate_keys >= {None, *range(10, 100_000, 10)}
    assert len(candidate_keys) < 10_200
    assert excluded_keys == set(range(1, 100_000)) - candidate_keys
    flags = dict(prefilter.mark(df, "id", "likely").collect())
    assert flags == dict.fromkeys(candidate_keys, True) | dict.fromkeys(excluded_keys)


def test_saturated_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(screens, "_MAX_BLOCKS", 2)
    prefilter = KeyPrefilter(spark.range(1000))
    assert prefilter.crowded
    assert [
        split_df.count() for split_df in prefilter.split(spark.range(1000), "id")
    ] == [1000, 0]


def test_empty_prefilter_matches_no_rows(spark):
    splits = KeyPrefilter(spark.range(0)).split(spark.range(10), "id")
    assert [split_df.count() for split_df in splits] == [0, 10]


@pytest.mark.parametrize(
    ("limit", "value"), [("_KEYS_PER_BLOCK", 10**6), ("_MAX_BLOCKS", 1)]
)
def test_curation_is_exact_with_saturated_prefilters(spark, monkeypatch, limit, value):
    monkeypatch.setattr(screens, limit, value)
    rows = [*map(crime, [*range(600), *range(200), None]), crime(599, vict_age=77)]
    arrests = create_df_from_tuples(
        spark, f"{ARREST.key} bigint", [(n,) for n in [*range(0, 600, 3), 3, None]]
    )
    with curation(create_df(spark, CRIME.raw, rows), CRIME, arrests) as (
        curated_df,
        quarantine_df,
    ):
        flags = collect_sorted_rows(curated_df, "dr_no", "was_arrested")
        reasons = collect_sorted_rows(quarantine_df, "reason")
    assert sorted(flags) == [(n, n % 3 == 0) for n in range(599)]
    assert Counter(reasons) == {("copy",): 200, ("key_conflict",): 2, ("null_key",): 1}
