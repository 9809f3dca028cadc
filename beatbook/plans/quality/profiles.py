"""Profile the raw downloads: column statistics, code frequencies, dictionaries and era drift.

Each job first counts rows per value and derives its metrics from those counts. Counting uses
map-side partial aggregation, so it is robust to skewed columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from beatbook.feeds import ARREST, CRIME, ERAS, FEEDS, Feed
from beatbook.operators.grouping import aggregate, aggregate_values, union_all
from beatbook.operators.joins import with_group_totals
from beatbook.sources.downloads import read_by_era, read_feed
from beatbook.sources.tables import create_scratch_table

CODED_COLUMNS = {
    CRIME: ("vict_sex", "vict_descent", "status"),
    ARREST: ("sex_code", "descent_code", "arrest_type_code", "report_type"),
}

DRIFT_COLUMNS = {
    CRIME: ("area_name", "crm_cd", "crm_cd_desc", "premis_cd", "vict_sex", "address"),
    ARREST: ("area_name", "charge_group_code", "charge", "address"),
}

# The (code, label) columns of each dictionary. Both feeds contribute to the district dictionary.
DICTIONARIES = {
    CRIME: {
        "offence": ("crm_cd", "crm_cd_desc"),
        "premises": ("premis_cd", "premis_desc"),
        "weapon": ("weapon_used_cd", "weapon_desc"),
        "district": ("rpt_dist_no", "area_name"),
    },
    ARREST: {
        "charge_group": ("charge_group_code", "charge_group_description"),
        "booking_desk": ("booking_location_code", "booking_location"),
        "district": ("reporting_district", "area_name"),
    },
}

# Columns are profiled together as the widest type in their family; other types as strings.
_WIDENED_TYPES = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "bigint"),
    **dict.fromkeys(("float", "double"), "double"),
}


def profile_columns(
    df: DataFrame, group_column: str, expected_groups: Sequence[str] = ()
) -> DataFrame:
    """Compute row, null and exact distinct counts, numeric range and max string length per column.

    Results are grouped by `group_column` and include `expected_groups` even if they have no rows.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.drop(group_column).dtypes:
        columns_by_type.setdefault(_WIDENED_TYPES.get(dtype, "string"), []).append(name)
    return union_all(
        _profile_columns_of_type(df, group_column, expected_groups, names, dtype)
        for dtype, names in columns_by_type.items()
    )


def _profile_columns_of_type(
    df: DataFrame,
    group_column: str,
    expected_groups: Sequence[str],
    columns: Sequence[str],
    dtype: str,
) -> DataFrame:
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(list(expected_groups))).alias(group_column),
        explode(lit(list(columns))).alias("column_name"),
        lit(0).alias("n"),
    )
    numeric_expr, string_expr = (
        ("NULL", "value") if dtype == "string" else ("value", "NULL")
    )
    return aggregate(
        union_all(
            [
                aggregate_values(df, columns, dtype, [group_column], "count(*) AS n"),
                zero_counts,
            ]
        ),
        [group_column, "column_name"],
        "sum(n) AS row_count",
        "sum(if(value IS NULL, n, 0)) AS null_count",
        "count(value) AS distinct_count",
        f"min(double({numeric_expr})) AS min_number",
        f"max(double({numeric_expr})) AS max_number",
        f"max(length({string_expr})) AS max_length",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four downloads: nulls, exact distinct counts, ranges, lengths."""
    return union_all(
        profile_columns(read_by_era(spark, data_dir, feed), "era", ERAS).selectExpr(
            f"concat('{feed.name}_', era) AS source_table", "* EXCEPT (era)"
        )
        for feed in FEEDS
    )


def count_by_era(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each era's rows per `column_name` and `value`, including nulls and empty strings."""
    count_exprs = (f"count_if(era = '{era}') AS {era}_rows" for era in ERAS)
    return aggregate_values(df, columns, "string", [], *count_exprs)


def code_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the coded columns per era, to reveal unexpected and new codes."""
    value_counts = union_all(
        count_by_era(read_by_era(spark, data_dir, feed), columns).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )
        for feed, columns in CODED_COLUMNS.items()
    )
    return value_counts.withColumnRenamed("value", "code_value")


def measure_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure each column's distribution drift between the archive and the current era.

    Total variation distance and Jensen-Shannon divergence (in bits) both range from 0 (identical
    distributions) to 1 (no values in common). They are null if an era has no rows.
    """
    shares = with_group_totals(
        count_by_era(df, columns),
        ["column_name"],
        "sum(archive_rows) AS archive_total",
        "sum(current_rows) AS current_total",
    ).selectExpr(
        "*",
        "try_divide(archive_rows, archive_total) AS p",
        "try_divide(current_rows, current_total) AS q",
    )
    js_term_expr = "if(p = 0, 0, p * log2(2 * p / (p + q))) + if(q = 0, 0, q * log2(2 * q / (p + q)))"
    return aggregate(
        shares,
        ["column_name"],
        "sum(abs(p - q)) / 2 AS total_variation",
        f"sum({js_term_expr}) / 2 AS js_divergence",
        "count_if(archive_rows = 0) AS new_values",
        "count_if(current_rows = 0) AS lost_values",
    )


def era_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each categorical column between the archive and the current download."""
    return union_all(
        measure_drift(read_by_era(spark, data_dir, feed), columns).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )
        for feed, columns in DRIFT_COLUMNS.items()
    )


def derive_dictionaries(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Map each code to its most frequent label (smallest on ties) and count mismatched rows."""

    def unpivot_code_labels(feed: Feed) -> DataFrame:
        stack_rows = [
            f"'{name}', {code}, {label}"
            for name, (code, label) in DICTIONARIES[feed].items()
        ]
        return raw[feed].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (dictionary, code, label)"
        )

    code_labels = union_all(map(unpivot_code_labels, raw)).filter("code IS NOT NULL")
    label_counts = aggregate(
        code_labels,
        ["dictionary", "code", "label"],
        "count(*) AS n",
        "count(label) AS labelled",
    )
    return aggregate(
        label_counts,
        ["dictionary", "code"],
        "min(struct(-labelled, label)).label AS main_label",
        "sum(n) AS row_count",
        "count(label) AS spellings",
        "sum(labelled) - max(labelled) AS off_label_rows",
    )


def code_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write offence, premises, weapon, charge group, booking desk and district lookup tables."""
    raw = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    return create_scratch_table(spark, "dictionaries").replace(derive_dictionaries(raw))
