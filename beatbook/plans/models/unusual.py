"""Anomaly detection for likely data entry errors: valid values that rarely co-occur.

Each pair of a report's five features gets a *surprise* score: the log ratio, in bits, by which the
number of other reports with both values falls below the count expected under independence. A value
that is merely rare also has a low expected count, so it is not flagged. A report's anomaly score is
the sum of its ten pairwise scores. Counts are aggregated per feature combination, whose cardinality
is bounded by the code lists.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import CRIME
from beatbook.functions.metrics import AGE_BANDS
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import lookup_join, salted_lookup_join
from beatbook.operators.ordered import running_total
from beatbook.plans.curation.tables import read_curated
from beatbook.sources.scratch import materialize, materialize_with_metrics

# Hours are bucketed into three-hour intervals and ages into age bands.
FEATURES = {
    "offence": "crm_cd",
    "premises": "premis_cd",
    "weapon": "weapon_used_cd",
    "hour": "hour_of_day div 3",
    "age": " + ".join(f"int(vict_age > {upper_bound})" for upper_bound in AGE_BANDS),
}

_FEATURE_PAIRS = list(combinations(FEATURES, 2))
_PAIR_KEYS = ["pair", "one", "other"]


def rank_anomalies(crimes: DataFrame) -> DataFrame:
    """Rank curated crimes by anomaly `score`, with the top-scoring feature pair as `oddest_pair`.

    The rank (`place`) is 1 for the most anomalous, and equal scores share a rank.
    """
    output_columns = [
        "dr_no",
        "crm_cd",
        "premis_cd",
        "weapon_used_cd",
        "hour_of_day",
        "vict_age",
    ]
    with_hour = crimes.selectExpr("*", "hour(datetime_occ) AS hour_of_day")
    reports, metrics = materialize_with_metrics(
        with_hour.selectExpr(*output_columns), "count(*) AS reports"
    )
    reports = reports.selectExpr(
        "*", *(f"int({sql}) AS {name}" for name, sql in FEATURES.items())
    )

    combination_counts = aggregate(reports, list(FEATURES), "count(*) AS n")
    scored = materialize(
        _score_feature_combinations(combination_counts, metrics["reports"])
    )
    score_counts = aggregate(scored, ["score"], "sum(n) AS n")
    score_ranks = running_total(
        score_counts, [], "score", "n", stretch="floor(score)"
    ).selectExpr("score", "group_total - running_total + 1 AS place")
    ranked = salted_lookup_join(
        reports,
        materialize(lookup_join(scored, score_ranks, ["score"])),
        list(FEATURES),
    )
    return ranked.selectExpr("place", *output_columns, "score", "oddest_pair")


def _score_feature_combinations(
    combination_counts: DataFrame, total_reports: int
) -> DataFrame:
    stack_args = ", ".join(
        f"{pair_index}, {a}, {b}" for pair_index, (a, b) in enumerate(_FEATURE_PAIRS)
    )
    pairs = combination_counts.selectExpr(
        "*", f"stack({len(_FEATURE_PAIRS)}, {stack_args}) AS (pair, one, other)"
    )
    expected_expr = (
        f"sum(together) OVER (PARTITION BY pair, one) / {total_reports}"
        " * sum(together) OVER (PARTITION BY pair, other)"
    )
    # Add-one smoothing on both counts; in the observed count, the report itself supplies the one.
    pair_scores = aggregate(pairs, _PAIR_KEYS, "sum(n) AS together").selectExpr(
        *_PAIR_KEYS,
        f"bigint(1000 * greatest(log2(({expected_expr} + 1) / together), 0)) AS millibits",
    )
    pair_labels = ", ".join(f"'{a}+{b}'" for a, b in _FEATURE_PAIRS)
    top_pair_expr = (
        f"array({pair_labels})[max_by(pair, millibits * {len(_FEATURE_PAIRS)} - pair)]"
    )
    return aggregate(
        lookup_join(pairs, materialize(pair_scores), _PAIR_KEYS),
        [*FEATURES, "n"],
        "sum(millibits) / 1000 AS score",
        f"if(max(millibits) > 0, {top_pair_expr}, NULL) AS oddest_pair",
    )


def unusual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank curated crimes by anomalous combinations of offence, premises, weapon, hour and age."""
    return rank_anomalies(read_curated(spark, data_dir, CRIME))
