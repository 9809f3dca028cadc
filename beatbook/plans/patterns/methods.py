"""Frequent itemset mining over the MO codes in each report.

Uses Apriori (Agrawal and Srikant): itemsets grow one code at a time and only frequent ones are
extended, so a report with dozens of codes is fully counted without enumerating all its subsets.
FP-growth has no limit on itemset size, so a long recurring list would make it grow exponentially.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import CRIME
from beatbook.functions.text import distinct_words
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import salted_lookup_join
from beatbook.plans.curation.tables import read_curated
from beatbook.sources.scratch import materialize, materialize_with_metrics


def find_frequent_itemsets(
    crimes: DataFrame,
    min_support: Fraction = Fraction(2, 10_000),
    min_reports: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two to `max_size` codes that meet both `min_support` and `min_reports`.

    `support` is the fraction of reports containing the itemset, among reports with any codes.
    `lift` is the ratio of that support to the support expected if the codes were independent.
    """
    baskets, metrics = materialize_with_metrics(
        aggregate(
            crimes, [f"{distinct_words('mocodes')} AS basket"], "count(*) AS n"
        ).filter("size(basket) > 0"),
        "coalesce(sum(n), 0) AS reports",
    )
    total_reports = metrics["reports"]
    min_count = max(min_reports, math.ceil(min_support * total_reports))

    levels: list[DataFrame] = []
    while len(levels) < max_size:
        counts = aggregate(
            _generate_candidates(baskets, levels), ["codes"], "sum(n) AS reports"
        )
        levels.append(materialize(counts.filter(f"reports >= {min_count}")))

    code_support = levels[0].selectExpr(
        "codes AS code", f"reports / {total_reports} AS code_support"
    )
    itemset_codes = union_all(levels[1:]).selectExpr(
        "*", "explode(split(codes, ' ')) AS code"
    )
    return aggregate(
        itemset_codes.join(code_support, "code"),
        ["codes"],
        "int(count(*)) AS set_size",
        "max(reports) AS reports",
        f"max(reports) / {total_reports} AS support",
        f"max(reports) / {total_reports} / exp(sum(ln(code_support))) AS lift",
    )


def _generate_candidates(baskets: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Generate candidates from each sorted basket by appending one code to a frequent itemset."""
    candidates = baskets.selectExpr("*", "posexplode(basket) AS (position, codes)")
    for frequent_itemsets in levels:
        extendable = candidates.filter("position + 1 < size(basket)")
        candidates = (
            salted_lookup_join(
                extendable, frequent_itemsets, ["codes"], how="left_semi"
            )
            .selectExpr(
                "*", "explode(sequence(position + 1, size(basket) - 1)) AS next"
            )
            .selectExpr(
                "basket",
                "n",
                "next AS position",
                "codes || ' ' || basket[next] AS codes",
            )
        )
    return candidates


def mo_code_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four MO codes in curated crime reports."""
    return find_frequent_itemsets(read_curated(spark, data_dir, CRIME))
