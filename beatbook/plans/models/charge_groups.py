"""Impute missing charge groups from the statute and charge description using naive Bayes.

The model is a table with a log-odds `weight` per feature (`clue`) and group, so it can be
inspected, and applied with a join for any number of statutes. There are three feature types:

- `any`, present for every arrest, encodes each group's prior.
- `statute:<charge>`. A statute belongs to one group and each labelled arrest is strong evidence
  of which, so its weight grows with the arrest count and quickly dominates the other features.
- `word:<word>` from the description determines the group for unseen, rare or missing statutes.

Matching is case-insensitive for ASCII letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.errors import DataError
from beatbook.feeds import ARREST, ERAS
from beatbook.functions.text import ascii_upper, distinct_words
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import lookup_join, salted_lookup_join, with_group_totals
from beatbook.parallel import run_in_parallel
from beatbook.sources.downloads import read_feed
from beatbook.sources.scratch import materialize, create_scratch_folder
from beatbook.sources.tables import Table

_TEXT_COLUMNS = ["charge", "charge_description"]
_STATUTE_FEATURE_EXPR = f"'statute:' || {ascii_upper('charge')}"
_WORD_FEATURES_EXPR = f"transform({distinct_words(ascii_upper('charge_description'))}, word -> 'word:' || word)"

# The log-odds of the correct label versus one specific wrong group, assuming 20 groups and a
# 5% label error rate.
_EVIDENCE_WEIGHT = 6


def count_charge_texts(arrests: DataFrame) -> DataFrame:
    """Count raw arrests as `n` per statute, description and nullable group `code`."""
    return aggregate(
        arrests, [*_TEXT_COLUMNS, "charge_group_code AS code"], "count(*) AS n"
    )


def train_charge_classifier(text_counts: DataFrame) -> DataFrame:
    """Compute the model weights from the labelled output of `count_charge_texts`."""
    priors = aggregate(text_counts, ["'any' AS clue", "code"], "ln(sum(n)) AS weight")
    statute_weights = aggregate(
        text_counts.filter("charge IS NOT NULL"),
        [f"{_STATUTE_FEATURE_EXPR} AS clue", "code"],
        f"double({_EVIDENCE_WEIGHT} * sum(n)) AS weight",
    )
    # The square root stops the most frequent statutes from dominating a group's word frequencies.
    word_freqs = aggregate(
        text_counts.selectExpr("*", f"explode({_WORD_FEATURES_EXPR}) AS clue"),
        ["clue", "code"],
        "sum(sqrt(n)) AS uses",
    )
    rate = "uses / group_uses"
    word_weights = with_group_totals(
        word_freqs, ["code"], "sum(uses) AS group_uses"
    ).selectExpr(
        "clue",
        "code",
        f"log1p(100 * {rate} / sum({rate}) OVER (PARTITION BY clue)) AS weight",
    )
    return union_all([priors, statute_weights, word_weights])


def predict_groups(model: DataFrame, charge_texts: DataFrame) -> DataFrame:
    """Predict the group of each distinct statute and description; ties go to the smallest code."""
    features = (
        charge_texts.selectExpr(*_TEXT_COLUMNS)
        .distinct()
        .selectExpr(
            "*",
            f"explode(array('any', {_STATUTE_FEATURE_EXPR}) || {_WORD_FEATURES_EXPR}) AS clue",
        )
    )
    weighted = salted_lookup_join(features, model, ["clue"], how="inner")
    # Fixed-point sums are order-independent, so identical texts always get the same prediction.
    scores = aggregate(
        weighted, [*_TEXT_COLUMNS, "code"], "sum(bigint(weight * 1e6)) AS score"
    )
    return aggregate(
        scores, _TEXT_COLUMNS, "min(struct(-score, code)).code AS predicted_group"
    )


def evaluate_accuracy(
    training: DataFrame, holdout: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute model and baseline accuracy on the labelled charge texts in `holdout`.

    The baseline predicts the most frequent training group for the exact statute, falling back to
    the most frequent group overall.
    """
    mode_expr = "min(struct(-n, code)).code"
    statute_modes = aggregate(
        aggregate(
            training.filter("charge IS NOT NULL"), ["charge", "code"], "sum(n) AS n"
        ),
        ["charge"],
        f"{mode_expr} AS usual",
    )
    overall_mode = aggregate(
        aggregate(training, ["code"], "sum(n) AS n"), [], mode_expr
    ).scalar()
    scored = lookup_join(holdout.filter("code IS NOT NULL"), predictions, _TEXT_COLUMNS)
    return aggregate(
        lookup_join(scored, statute_modes, ["charge"]).withColumn(
            "overall", overall_mode
        ),
        [],
        "coalesce(sum(n), 0) AS labelled",
        "sum(if(predicted_group = code, n, 0)) / sum(n) AS model_accuracy",
        "sum(if(coalesce(usual, overall) = code, n, 0)) / sum(n) AS baseline_accuracy",
    )


def impute_groups(archive: DataFrame, current: DataFrame, folder: str) -> DataFrame:
    """Train on raw `archive` arrests, and add `predicted_group` and `filled_group` to `current`.

    Overwrites the `model` and `accuracy` tables in `folder`.
    """
    spark = archive.sparkSession
    training, holdout = run_in_parallel(
        spark,
        lambda: materialize(count_charge_texts(archive).filter("code IS NOT NULL")),
        lambda: materialize(count_charge_texts(current)),
    )
    if training.isEmpty():
        raise DataError("no arrest has a charge group to learn from")
    model = Table(spark, f"{folder}/model").replace(train_charge_classifier(training))
    predictions = materialize(predict_groups(model, holdout))
    Table(spark, f"{folder}/accuracy").replace(
        evaluate_accuracy(training, holdout, predictions)
    )
    return salted_lookup_join(current, predictions, _TEXT_COLUMNS).selectExpr(
        "*", "coalesce(charge_group_code, predicted_group) AS filled_group"
    )


def charge_group_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current arrest's recorded and predicted charge groups, and the first non-null."""
    archive, current = (read_feed(spark, data_dir, ARREST, era) for era in ERAS)
    imputed = impute_groups(
        archive, current, create_scratch_folder(spark, "charge-groups")
    )
    return imputed.selectExpr(
        "report_id", "charge_group_code", "predicted_group", "filled_group"
    )
