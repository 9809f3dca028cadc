"""Validate the models against holdout data, reference implementations and synthetic patterns."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from beatbook.errors import DataError
from beatbook.feeds import ARREST, CRIME, ERAS
from beatbook.plans.curation.tables import curate, read_curated
from beatbook.plans.events import (
    read_arrest_events,
    read_crime_events,
    with_arrest_flag,
)
from beatbook.plans.models import (
    charge_groups,
    clearance,
    forecast,
    peer_groups,
    themes,
    unusual,
)
from beatbook.plans.places import centres
from beatbook.sources.downloads import read_feed
from beatbook.sources.snapshots import get_latest_snapshot
from beatbook.sources.tables import Table
from tests.compare import fetch_duckdb_rows, collect_sorted_rows
from tests.rows import arrest, crime, create_events_df, create_df


def area_under_roc(labels: pd.Series, predictions: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (predictions.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_clearance_beats_offence_baseline_and_reports_metrics(
    spark, large_sample, tmp_path
):
    arrests = read_arrest_events(spark, large_sample)
    train_df, test_df = (
        with_arrest_flag(read_crime_events(spark, large_sample, era), arrests)
        for era in ERAS
    )
    scores = (
        clearance.train_and_score(train_df, test_df, tmp_path).toArrow().to_pandas()
    )
    train_pdf = train_df.select("crm_cd", "was_arrested").toArrow().to_pandas()
    arrest_rates = train_pdf.groupby("crm_cd").was_arrested.mean()
    baseline = scores.crm_cd.map(arrest_rates).fillna(train_pdf.was_arrested.mean())

    def compute_auc_and_brier(predictions):
        labels = scores.was_arrested
        return area_under_roc(labels, predictions), ((predictions - labels) ** 2).mean()

    model_metrics = compute_auc_and_brier(scores.probability)
    baseline_metrics = compute_auc_and_brier(baseline)
    assert (
        model_metrics[0] > baseline_metrics[0]
        and model_metrics[1] < baseline_metrics[1]
    )
    reported = collect_sorted_rows(get_latest_snapshot(spark, tmp_path).read("quality"))
    assert [row[2:] for row in reported] == [
        pytest.approx(m, abs=1e-4) for m in (baseline_metrics, model_metrics)
    ]

    saved_model = PipelineModel.load(
        get_latest_snapshot(spark, tmp_path).folder("model")
    )
    features_df = test_df.drop(
        "dr_no", "status", "status_desc", "vict_sex", "vict_descent", "was_arrested"
    )
    rescored = [
        prob
        for (prob,) in collect_sorted_rows(
            clearance.score(saved_model, features_df), "probability"
        )
    ]
    assert rescored == pytest.approx(sorted(scores.probability))


def test_clearance_scores_every_edge_case_report(spark, awkward):
    scores = clearance.clearance_model(spark, awkward).where(
        "probability BETWEEN 0 AND 1"
    )
    assert collect_sorted_rows(scores, "dr_no", "was_arrested") == fetch_duckdb_rows(
        awkward,
        "valid_crimes",
        "SELECT dr_no, cleared FROM valid_crimes WHERE era = 'current'",
    )


def test_clearance_probability_is_low_without_positive_labels(spark, tmp_path):
    crimes = create_events_df(spark, CRIME, [crime(n, crm_cd=n % 3) for n in range(30)])
    labelled_df = crimes.selectExpr("*", "false AS was_arrested")
    scores = clearance.train_and_score(labelled_df, labelled_df, tmp_path)
    assert scores.where("probability < 0.1").count() == 30


def test_retraining_on_high_cardinality_codes_replaces_model_and_scores(
    spark, tmp_path
):
    crimes = create_events_df(
        spark, CRIME, [crime(n, crm_cd=n % 2500) for n in range(10_000)]
    )
    for cleared_parity in (0, 1):
        labelled_df = crimes.selectExpr(
            "*", f"crm_cd % 2 = {cleared_parity} AS was_arrested"
        )
        clearance.train_and_score(labelled_df, labelled_df, tmp_path)
    snapshot = get_latest_snapshot(spark, tmp_path)
    rescored_df = clearance.score(PipelineModel.load(snapshot.folder("model")), crimes)
    for scores in (snapshot.read("scores"), rescored_df):
        assert set(
            collect_sorted_rows(scores, "crm_cd % 2", "round(probability, 1)")
        ) == {(0, 0.4), (1, 0.6)}


def test_imputation_beats_statute_baseline_and_reports_accuracy(
    spark, sample, tmp_path
):
    archive, current = (read_feed(spark, sample, ARREST, era) for era in ERAS)
    imputed_df = charge_groups.impute_groups(archive, current, tmp_path)
    group_counts = defaultdict(Counter)
    for code, charge in collect_sorted_rows(archive, "charge_group_code", "charge"):
        if code is not None:
            for statute in {charge, None}:
                group_counts[statute][code] += 1
    labelled_df = imputed_df.where("charge_group_code IS NOT NULL")
    eval_rows = collect_sorted_rows(
        labelled_df, "charge_group_code", "charge", "predicted_group"
    )
    modal_groups = {
        charge: counts.most_common(1)[0][0] for charge, counts in group_counts.items()
    }
    model_accuracy = np.mean([code == predicted for code, _, predicted in eval_rows])
    baseline_accuracy = np.mean(
        [
            code == modal_groups.get(charge, modal_groups[None])
            for code, charge, _ in eval_rows
        ]
    )
    assert model_accuracy > baseline_accuracy
    assert collect_sorted_rows(Table(spark, tmp_path / "accuracy").read()) == [
        (len(eval_rows), model_accuracy, baseline_accuracy)
    ]


def test_unseen_statutes_are_classified_by_description(spark, tmp_path):
    def make_arrest(report_id, code, charge, description):
        return arrest(
            report_id,
            charge_group_code=code,
            charge=charge,
            charge_description=description,
        )

    archive = [make_arrest(0, 1, "484", "PETTY THEFT")] * 3 + [
        make_arrest(0, 2, "451(A)", "ARSON")
    ] * 2
    current = [
        make_arrest(1, None, "451(a)", None),
        make_arrest(2, None, "999", "attempted arson"),
        make_arrest(3, None, None, None),
        make_arrest(4, 7, "484", ""),
    ]
    era_dfs = (create_df(spark, ARREST.raw, rows) for rows in (archive, current))
    imputed_df = charge_groups.impute_groups(*era_dfs, tmp_path)
    columns = ("report_id", "predicted_group", "filled_group")
    assert collect_sorted_rows(imputed_df, *columns) == [
        (1, 2, 2),
        (2, 2, 2),
        (3, 1, 1),
        (4, 1, 7),
    ]


def test_imputation_predicts_group_for_every_edge_case_arrest(spark, awkward):
    imputed_df = charge_groups.charge_group_imputation(spark, awkward).dropna(
        subset="predicted_group"
    )
    source_cols = ("report_id", "charge_group_code")
    assert collect_sorted_rows(imputed_df, *source_cols) == collect_sorted_rows(
        read_feed(spark, awkward, ARREST, "current"), *source_cols
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample, tmp_path):
    forecast_rows = collect_sorted_rows(
        forecast.write_forecast(read_crime_events(spark, large_sample), tmp_path)
    )
    weekly_sql = (
        "SELECT area_name, date_trunc('week', event_date)::DATE FROM valid_crimes"
    )
    counts = Counter(fetch_duckdb_rows(large_sample, "valid_crimes", weekly_sql))
    areas = {area for area, week in counts if area and week and week < date(2024, 7, 1)}
    mondays = [day.date() for day in pd.date_range("2023-07-03", periods=78, freq="7D")]
    assert [row[:4] for row in forecast_rows] == [
        (area, week, counts[area, week], counts[area, prior_year])
        for area in sorted(areas)
        for prior_year, week in zip(mondays, mondays[52:])
    ]
    actual, prior_year, predicted = np.array([row[2:] for row in forecast_rows]).T
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, prior_year)
    )
    assert model_rmse < baseline_rmse
    reported = collect_sorted_rows(Table(spark, tmp_path / "errors").read())
    assert reported == [pytest.approx((actual.sum(), model_rmse, baseline_rmse))]


def test_holdout_weeks_do_not_leak_into_forecast(spark, awkward):
    crimes = read_crime_events(spark, awkward)
    holdout_start = date(2021, 3, 15)
    with_holdout, without_holdout = (
        collect_sorted_rows(
            forecast.forecast_weeks(df, holdout_start),
            "area_name",
            "round(forecast, 9)",
        )
        for df in (crimes, crimes.where(f"event_date < '{holdout_start}'"))
    )
    assert with_holdout == without_holdout
    assert all(0 <= value < np.inf for _, value in with_holdout)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_districts_are_assigned_to_nearest_centroid(request, spark, data):
    data_dir = request.getfixturevalue(data)
    pairs = fetch_duckdb_rows(
        data_dir, "valid_crimes", "SELECT rpt_dist_no, crm_cd FROM valid_crimes"
    )
    counts = (
        pd.DataFrame(pairs).value_counts().unstack(fill_value=0).sort_index().to_numpy()
    )
    clustered_df = peer_groups.district_profiles(spark, data_dir)
    _, crime_counts, groups, distances = map(
        np.array, zip(*collect_sorted_rows(clustered_df))
    )
    assert list(dict.fromkeys(groups)) == [1, 2, 3, 4, 5]
    assert list(crime_counts) == list(counts.sum(axis=1))

    group_totals = np.array(
        [counts[groups == group].sum(axis=0) for group in range(1, 6)]
    )
    profiles, centroids = (
        matrix / matrix.sum(axis=1, keepdims=True) for matrix in (counts, group_totals)
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(distance_matrix[range(len(groups)), groups - 1])
    assert (
        crime_counts[distances <= distance_matrix.min(axis=1) + 1e-12].sum()
        >= 0.99 * crime_counts.sum()
    )
    repartitioned_df = read_crime_events(spark, data_dir).repartition(5)
    assert collect_sorted_rows(
        peer_groups.cluster_districts(repartitioned_df)
    ) == collect_sorted_rows(clustered_df)


def test_small_districts_with_distinct_profile_form_own_cluster(spark):
    large_districts = [
        (district, [110] * 10 + [120] * 9 + [district])
        for district in range(1000, 1250)
    ]
    small_districts = [(district, [900, 901]) for district in range(2000, 2030)]
    rows = [
        crime(0, rpt_dist_no=district, crm_cd=code)
        for district, codes in large_districts + small_districts
        for code in codes
    ]
    crimes = create_events_df(spark, CRIME, rows)
    clustered_df = peer_groups.cluster_districts(crimes, groups=2)
    assert set(
        collect_sorted_rows(clustered_df, "rpt_dist_no div 1000", "peer_group")
    ) == {(1, 1), (2, 2)}
    with pytest.raises(DataError, match="not settled"):
        peer_groups.cluster_districts(crimes, max_passes=1)
    assert peer_groups.cluster_districts(crimes.limit(0)).isEmpty()


def test_cluster_count_does_not_exceed_distinct_profile_count(spark):
    codes = {3: [110, 120], 2: [110], 1: [110, 110, 120, 120]}
    rows = [
        crime(0, rpt_dist_no=district, crm_cd=code)
        for district in codes
        for code in codes[district]
    ]
    clustered_df = peer_groups.cluster_districts(create_events_df(spark, CRIME, rows))
    assert collect_sorted_rows(clustered_df) == [
        (1, 4, 1, 0.0),
        (2, 1, 2, 0.0),
        (3, 2, 1, 0.0),
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_patrol_centres_match_reference_k_means(request, spark, data):
    data_dir = request.getfixturevalue(data)
    busiest_first_sql = """SELECT -count(*), round(lat * 10000) AS a, round(lon * 10000) AS b
        FROM valid_crimes WHERE placed GROUP BY a, b"""
    cell_rows = np.array(fetch_duckdb_rows(data_dir, "valid_crimes", busiest_first_sql))
    weights = -cell_rows[:, 0]
    cells = cell_rows[:, 1:]
    centroids = cells[:21].copy()
    for _ in range(10):
        assignments = ((cells[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for index in set(assignments):
            centroids[index] = np.average(
                cells, axis=0, weights=weights * (assignments == index)
            )
    assert collect_sorted_rows(centres.patrol_centres(spark, data_dir)) == [
        (index + 1, lat / 10_000, lon / 10_000, weights[assignments == index].sum())
        for index, (lat, lon) in enumerate(centroids)
    ]


def test_centroid_count_does_not_exceed_cell_count(spark):
    crimes = create_events_df(
        spark, CRIME, [crime(1), crime(2), crime(3, lat=31.0), crime(4, lat=0.0)]
    )
    assert collect_sorted_rows(centres.fit_centroids(crimes)) == [
        (1, 35.4, -115.7, 2),
        (2, 31.0, -115.7, 1),
    ]


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        crime(
            n,
            mocodes=" ".join(f"{n % 3}00{digit}" for digit in rng.sample(range(10), 4)),
        )
        for n in range(3000)
    ]
    crimes = curate(create_df(spark, CRIME.raw, [*rows, crime(-1)]), CRIME)
    distributions = collect_sorted_rows(
        themes.train_and_publish_topics(crimes, tmp_path, themes=3)
    )
    assert distributions[0] == (-1, None, None)
    top_matches = Counter(
        (report_id % 3, topic) for report_id, topic, _ in distributions[1:]
    ).most_common(3)
    assert {topic for (_, topic), _ in top_matches} == {1, 2, 3}
    assert sum(report_count for _, report_count in top_matches) > 0.95 * len(rows)
    top_terms_df = (
        get_latest_snapshot(spark, tmp_path).read("themes").where("place = 1")
    )
    assert set(collect_sorted_rows(top_terms_df, "left(term, 8)", "theme")) == {
        (f"method:{true_topic}", topic) for (true_topic, topic), _ in top_matches
    }


def test_topic_model_matches_per_document_reference_lda(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    codes = [rng.sample("abcdefg", rng.randint(1, 4)) for _ in range(40)] + [
        ["a", "b"]
    ] * 60
    documents = [[ord(code) - ord("a") for code in report] for report in codes]
    digamma = np.vectorize(
        lambda x: (math.lgamma(x + 1e-5) - math.lgamma(x - 1e-5)) / 2e-5
    )

    def infer_topics(term_ids, weights):
        gamma, prev_gamma = np.ones(3), np.zeros(3)
        while True:
            unnormalized = np.exp(
                digamma(weights[term_ids])
                - digamma(weights.sum(axis=0))
                + digamma(gamma)
            )
            responsibilities = unnormalized / unnormalized.sum(axis=1, keepdims=True)
            if abs(gamma - prev_gamma).mean() <= 1e-3:
                return gamma / gamma.sum(), responsibilities
            gamma, prev_gamma = 1 / 3 + responsibilities.sum(axis=0), gamma

    weights = np.random.default_rng(1).gamma(100, 0.01, (7, 3))
    for step in range(4):
        target = np.full((7, 3), 1 / 3)
        for term_ids in documents:
            target[term_ids] += infer_topics(term_ids, weights)[1]
        weights += (2 + step) ** -0.51 * (target - weights)

    e_step_row_counts = []
    original_e_step = themes._expected_uses

    def e_step_spy(df, current_model):
        e_step_row_counts.append(df.count())
        return original_e_step(df, current_model)

    monkeypatch.setattr(themes, "_expected_uses", e_step_spy)
    rows = [crime(n, mocodes=" ".join(report)) for n, report in enumerate(codes)]
    distributions_df = themes.train_and_publish_topics(
        create_df(spark, CRIME.raw, rows), tmp_path, themes=3, steps=4
    )
    model = themes.TopicModel.from_frame(
        get_latest_snapshot(spark, tmp_path).read("model")
    )
    assert e_step_row_counts == [len(set(map(frozenset, codes)))] * 4
    assert model.weights == pytest.approx(weights, rel=1e-3)
    for report_id, _, distribution in collect_sorted_rows(distributions_df):
        assert list(distribution) == pytest.approx(
            infer_topics(documents[report_id], weights)[0], abs=2e-3
        )

    unseen_df = create_df(
        spark, CRIME.raw, [crime(1, mocodes="z"), crime(2, mocodes="a b z")]
    )
    out_of_vocab, partly_in_vocab = collect_sorted_rows(
        themes.infer_topic_distributions(
            model, themes.extract_report_terms(unseen_df.coalesce(1))
        )
    )
    assert out_of_vocab == (1, None, None)
    assert list(partly_in_vocab[2]) == pytest.approx(
        infer_topics([0, 1], weights)[0], abs=2e-3
    )


def test_topic_distributions_cover_every_edge_case_report(spark, awkward):
    distributions_df = themes.mo_themes(spark, awkward)
    assert collect_sorted_rows(distributions_df, "dr_no") == collect_sorted_rows(
        read_curated(spark, awkward, CRIME), "dr_no"
    )
    for _, topic, distribution in collect_sorted_rows(distributions_df.dropna()):
        assert (len(distribution), sum(distribution), distribution[topic - 1]) == (
            12,
            pytest.approx(1),
            max(distribution),
        )


def test_anomalous_pair_of_common_values_outranks_rare_value(spark):
    rows = [crime(n, crm_cd=110 + n % 2, premis_cd=200 + n % 2) for n in range(1000)]
    rows += [crime(-1, crm_cd=110, premis_cd=201), crime(-2, crm_cd=999, premis_cd=999)]
    ranked_df = unusual.rank_anomalies(curate(create_df(spark, CRIME.raw, rows), CRIME))
    assert collect_sorted_rows(
        ranked_df.where("place = 1"), "dr_no", "oddest_pair"
    ) == [(-1, "offence+premises")]


def test_every_edge_case_report_is_ranked_by_anomaly_score(spark, awkward):
    ranked_pdf = unusual.unusual_reports(spark, awkward).toArrow().to_pandas()
    assert len(ranked_pdf) == read_curated(spark, awkward, CRIME).count()
    assert list(ranked_pdf.place) == list(
        ranked_pdf.score.rank(method="min", ascending=False)
    )


def test_empty_training_set_raises_data_error(spark, tmp_path):
    crimes = create_events_df(spark, CRIME, []).selectExpr("*", "false AS was_arrested")
    arrests = create_df(spark, ARREST.raw, [arrest(1, charge_group_code=None)])
    with pytest.raises(DataError):
        clearance.train_and_score(crimes, crimes, tmp_path)
    with pytest.raises(DataError):
        themes.train_and_publish_topics(crimes, tmp_path)
    with pytest.raises(DataError):
        charge_groups.impute_groups(arrests, arrests, tmp_path)
