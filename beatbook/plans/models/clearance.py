"""Predict each crime's clearance probability, so that area comparisons can adjust for case mix.

The model is a logistic regression on features available at report time. Case status, case number
and the victim's sex and descent are deliberately excluded. Reports are pre-aggregated by feature
combination, so the cost of an optimiser iteration does not depend on the number of reports.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from beatbook.errors import DataError
from beatbook.operators.grouping import aggregate, unpivot_columns
from beatbook.operators.joins import salted_lookup_join
from beatbook.parallel import run_in_parallel
from beatbook.plans.events import (
    read_arrest_events,
    read_crime_events,
    with_arrest_flag,
)
from beatbook.plans.trends.durations import REPORTING_DELAY
from beatbook.sources.scratch import materialize_with_metrics, create_scratch_folder
from beatbook.sources.snapshots import Run

FEATURES = {
    "offence": "crm_cd",
    "area": "area_name",
    "premises": "premis_cd",
    "armed": "weapon_used_cd IS NOT NULL",
    "delay": f"floor(log2(1 + greatest({REPORTING_DELAY}, 0)))",
}

_FEATURE_ARRAY_EXPR = "array({}) AS traits".format(
    ", ".join(
        f"concat_ws('=', '{name}', string({expr}))" for name, expr in FEATURES.items()
    )
)

# The L2 (ridge) penalty, as the precision of a prior on each coefficient. It shrinks rare codes
# towards the overall rate, and its effect decreases as the number of reports grows.
_PRIOR_PRECISION = 4.0


def count_feature_combinations(flagged_crimes: DataFrame) -> DataFrame:
    """Count flagged crime events as `n` for each combination of features and label."""
    return aggregate(
        flagged_crimes, [_FEATURE_ARRAY_EXPR, "crm_cd", "was_arrested"], "count(*) AS n"
    )


def train(feature_counts: DataFrame, num_reports: int) -> PipelineModel:
    """Fit one coefficient per feature value on the output of `count_feature_combinations`.

    `num_reports` is the total number of rows that the counts represent.
    """
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=2**31 - 1
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="n",
        regParam=_PRIOR_PRECISION / num_reports,
        standardization=False,
        tol=1e-5,
        rawPredictionCol="",
        predictionCol="",
    )
    labelled = feature_counts.selectExpr("traits", "n", "int(was_arrested) AS label")
    return Pipeline(stages=[vectorizer, regression]).fit(labelled)


def score(model: PipelineModel, crimes: DataFrame) -> DataFrame:
    """Add the clearance `probability` to crime events. Codes unseen in training are ignored."""
    scored = model.transform(crimes.selectExpr("*", _FEATURE_ARRAY_EXPR)).drop(
        "traits", "features"
    )
    return scored.withColumn("probability", vector_to_array(scored["probability"])[1])


def with_baseline(crimes: DataFrame, feature_counts: DataFrame) -> DataFrame:
    """Add `baseline`: the offence's training clearance rate, falling back to the overall rate."""
    rate = "sum(if(was_arrested, n, 0)) / sum(n)"
    offence_rates = aggregate(
        feature_counts.filter("crm_cd IS NOT NULL"), ["crm_cd"], f"{rate} AS own_share"
    )
    return (
        salted_lookup_join(crimes, offence_rates, ["crm_cd"])
        .withColumn("overall", aggregate(feature_counts, [], rate).scalar())
        .selectExpr(
            "* EXCEPT (own_share, overall)", "coalesce(own_share, overall) AS baseline"
        )
    )


def evaluate_predictions(scores: DataFrame) -> DataFrame:
    """Compute the ROC AUC and mean squared error of the model and the baseline.

    Predictions are ranked in 10,001 bins, and those in the same bin count as ties.
    """
    predictions = scores.selectExpr(
        "int(was_arrested) AS outcome", "probability AS model", "baseline"
    )
    bins = aggregate(
        unpivot_columns(predictions, ["model", "baseline"], "double", "outcome"),
        ["column_name AS predictor", "rint(value * 10000) AS bin"],
        "double(sum(outcome)) AS cleared",
        "double(sum(1 - outcome)) AS open",
        "sum(pow(value - outcome, 2)) AS squares",
    ).selectExpr(
        "*", "sum(open) OVER (PARTITION BY predictor ORDER BY bin) - open / 2 AS beaten"
    )
    return aggregate(
        bins,
        ["predictor"],
        "bigint(sum(cleared + open)) AS reports",
        "try_divide(sum(cleared * beaten), sum(cleared) * sum(open)) AS area_under_roc",
        "sum(squares) / sum(cleared + open) AS mean_squared_error",
    )


def train_and_score(training: DataFrame, current: DataFrame, folder: str) -> DataFrame:
    """Train on the flagged crime events in `training` and return scores for those in `current`.

    The Spark ML `model` and the `scores` and `quality` tables are published to `folder` as one
    snapshot, which replaces the snapshot of any earlier training run.
    """
    feature_counts, metrics = materialize_with_metrics(
        count_feature_combinations(training), "sum(n) AS reports"
    )
    if not metrics["reports"]:
        raise DataError("there are no valid crimes to learn clearance from")
    model = train(feature_counts, metrics["reports"])
    run = Run(training.sparkSession, folder)

    def score_and_evaluate() -> None:
        scored = score(model, current).selectExpr(
            "dr_no", "crm_cd", "was_arrested", "probability"
        )
        scores = run.stage("scores", lambda: scored)
        run.stage(
            "quality",
            lambda: evaluate_predictions(with_baseline(scores, feature_counts)),
        )

    run_in_parallel(
        run.spark, score_and_evaluate, lambda: run.save("model", model.save)
    )
    return run.publish(["scores", "quality", "model"]).read("scores")


def clearance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archive and return each current crime's outcome and clearance probability."""
    arrests = read_arrest_events(spark, data_dir)
    archive = with_arrest_flag(read_crime_events(spark, data_dir, "archive"), arrests)
    current = with_arrest_flag(read_crime_events(spark, data_dir, "current"), arrests)
    return train_and_score(
        archive, current, create_scratch_folder(spark, "clearance")
    ).drop("crm_cd")
