"""Declarative data quality rules, evaluated together and reported as a table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from beatbook.errors import AuditError
from beatbook.functions.text import literal
from beatbook.operators.grouping import aggregate, unpivot_columns, union_all


@dataclass(frozen=True)
class Rule:
    """A count-based data quality check on one column.

    A row-level rule counts the rows that match `condition`. A cross-row rule supplies the
    aggregate expression `across_rows` instead. An 'error' rule fails if its count is nonzero; an
    'info' rule only reports the count.
    """

    name: str
    column: str
    condition: str | None = None
    across_rows: str | None = None
    severity: str = "info"

    @property
    def measure(self) -> str:
        """The SQL aggregate expression for the rule's count."""
        return self.across_rows or f"count_if({self.condition})"


def with_error_severity(*rules: Rule) -> list[Rule]:
    """Return copies of the rules with severity 'error'."""
    return [replace(rule, severity="error") for rule in rules]


def duplicates(column: str) -> Rule:
    """Build a rule that counts non-null duplicates, excluding each value's first occurrence."""
    return Rule(
        "duplicates", column, across_rows=f"count({column}) - count(DISTINCT {column})"
    )


def distinct_count_rule(column: str) -> Rule:
    """Build a rule that counts distinct values, including null."""
    return Rule(
        "distinct_values", column, across_rows=f"count(DISTINCT struct({column}))"
    )


def nulls(column: str) -> Rule:
    """Build a rule that counts nulls; empty strings are not counted."""
    return Rule("nulls", column, f"{column} IS NULL")


def populated(column: str) -> Rule:
    """Build a rule that counts non-null values in an optional column."""
    return Rule("populated", column, f"{column} IS NOT NULL")


def zero(column: str) -> Rule:
    """Build a rule that counts zeros, the feeds' sentinel value for 'unknown'."""
    return Rule("zero", column, f"{column} = 0")


def out_of_range(column: str, low: float, high: float) -> Rule:
    """Build a rule that counts non-null values outside the inclusive bounds."""
    return Rule("out_of_range", column, f"{column} NOT BETWEEN {low} AND {high}")


def outside_box(column: str, low: float, high: float) -> Rule:
    """Build a rule that counts unmappable coordinates: null or outside the inclusive bounds."""
    return Rule(
        "outside_box", column, f"({column} BETWEEN {low} AND {high}) IS NOT TRUE"
    )


def not_accepted(column: str, accepted: Iterable[str | int]) -> Rule:
    """Build a rule that counts non-null values that are not in `accepted`."""
    return Rule(
        "not_accepted", column, f"{column} NOT IN ({', '.join(map(literal, accepted))})"
    )


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with `rule_name`, `column_name`, `severity`, `observed` and `passed`.

    All row-level rules share one scan that shuffles only counts. Each cross-row rule scans its own
    column, since multiple distinct counts in one aggregation would replicate every row.
    """
    batches = [[rule for rule in rules if rule.condition]]
    batches += [[rule] for rule in rules if rule.across_rows]
    report = union_all(_aggregate_rule_counts(df, batch) for batch in batches if batch)
    return report.selectExpr("*", "severity <> 'error' OR observed = 0 AS passed")


def _aggregate_rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    result_structs = ", ".join(
        f"struct({literal(rule.name)}, {literal(rule.column)}, '{rule.severity}', {rule.measure})"
        for rule in rules
    )
    return aggregate(df, [], f"array({result_structs}) AS results").selectExpr(
        "inline(results) AS (rule_name, column_name, severity, observed)"
    )


def get_distinct_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each `column_name` and `value` counted by a `distinct_count_rule`, including null."""
    columns = [rule.column for rule in rules if rule.name == "distinct_values"]
    return unpivot_columns(df, columns, "string").distinct()


def enforce(report: DataFrame) -> None:
    """Raise a single `AuditError` listing the report's failed rules, if there are any."""
    failed_rules = sorted(report.filter("NOT passed").collect())
    if failed_rules:
        messages = (
            f"{row.rule_name} in {row.column_name} ({row.observed})"
            for row in failed_rules
        )
        raise AuditError("failed rules: " + ", ".join(messages))
