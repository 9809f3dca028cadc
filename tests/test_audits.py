"""Tests for data quality audit enforcement, using individually injected defects."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from beatbook.errors import AuditError
from beatbook.feeds import ARREST, CRIME
from beatbook.operators import rules
from beatbook.plans.quality.audits import crime_audit, run_audit
from tests.compare import collect_sorted_rows
from tests.rows import arrest, crime, create_df, create_df_from_tuples


def test_informational_findings_do_not_fail_audit(spark, tmp_path):
    rows = [
        crime(1, vict_age=0, vict_sex=""),
        crime(None, vict_sex=None),
        crime(None, lat=None),
    ]
    audit = run_audit(create_df(spark, CRIME.raw, rows), CRIME, tmp_path)
    audit.enforce()
    assert audit.report.count() == 22
    assert collect_sorted_rows(audit.values, "value") == [(None,), ("",), ("F",)]


@pytest.mark.parametrize(
    ("feed", "row", "required"),
    [
        (
            CRIME,
            crime,
            ["date_rptd", "date_occ", "time_occ", "area_name", "crm_cd", "crm_cd_desc"],
        ),
        (ARREST, arrest, ["arrest_date", "area_name", "descent_code"]),
    ],
    ids=["crime", "arrest"],
)
def test_audit_error_lists_every_failed_rule(spark, tmp_path, feed, row, required):
    rows = [row(0)] + [
        row(key, **{column: None}) for key, column in enumerate(required)
    ]
    with pytest.raises(AuditError) as exc_info:
        run_audit(create_df(spark, feed.raw, rows), feed, tmp_path).enforce()
    failed_rules = str(exc_info.value).removeprefix("failed rules: ").split(", ")
    expected = [
        f"duplicates in {feed.key} (1)",
        *(f"nulls in {name} (1)" for name in required),
    ]
    assert sorted(failed_rules) == sorted(expected)


def test_null_handling_by_rule_type(spark):
    all_rules = [
        rules.duplicates("v"),
        rules.not_accepted("v", [1, 2]),
        rules.nulls("v"),
        rules.out_of_range("v", 1, 2),
        rules.outside_box("v", 1, 2),
        rules.populated("v"),
        rules.distinct_count_rule("v"),
        rules.zero("v"),
    ]
    report_df = rules.evaluate_rules(
        create_df_from_tuples(spark, "v int", [(None,), (None,)]), all_rules
    )
    assert collect_sorted_rows(
        report_df.filter("observed > 0"), "rule_name", "observed"
    ) == [
        ("distinct_values", 1),
        ("nulls", 2),
        ("outside_box", 2),
    ]


def test_missing_download_fails_audit(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        crime_audit(spark, str(tmp_path))
