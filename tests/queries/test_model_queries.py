"""Tests for queries that fit a model: exact features and splits, and holdout performance."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows, parametrize_query_results, run_sql_as_dicts
from tillworks.operators.features import RFM
from tillworks.queries import (
    churn_features,
    churn_models,
    crm,
    dashboards,
    ingestion,
    live,
)
from tillworks.queries import sql_parts as sql

LABELS_SQL = churn_features.CHURN_LABELS_SQL
LABELLED_COLUMNS = ["customer_id", *RFM, "churned"]


def roc_auc(rows, score_col: str) -> float:
    churned, retained = (
        np.array([r[score_col] for r in rows if r.churned == c]) for c in (1, 0)
    )
    return (np.sign(churned[:, None] - retained).mean() + 1) / 2


def assert_min_auc(holdout_rows, score_col: str) -> None:
    assert all(0 <= row[score_col] <= 1 for row in holdout_rows)
    if len(holdout_rows) >= 100:
        assert roc_auc(holdout_rows, score_col) >= max(
            0.65, roc_auc(holdout_rows, "recency_days") - 0.05
        )


def filter_by_split(rows, split: str) -> list:
    return [row for row in rows if row.split == split]


def stratified_holdout(rows) -> list:
    holdout_rows = filter_by_split(rows, "test")
    assert len(holdout_rows) == math.ceil(len(rows) / 5)
    holdout_counts = Counter(row.churned for row in holdout_rows)
    for label, class_size in Counter(row.churned for row in rows).items():
        assert (
            abs(holdout_counts[label] - class_size * len(holdout_rows) / len(rows)) < 1
        )
    return holdout_rows


def assert_same_features_same_score(rows) -> None:
    scores_by_features = defaultdict(set)
    for row in rows:
        assert 0 <= row.churn_probability <= 1
        assert row.churn_label == (row.churn_probability > 0.5)
        scores_by_features[row.recency_days, row.frequency, row.monetary or 0].add(
            row.churn_probability
        )
    assert all(len(scores) == 1 for scores in scores_by_features.values())


@parametrize_query_results(churn_features.churn_stratified_split)
def test_split_is_stratified_with_balanced_class_weights(result):
    result.assert_matches_on(["customer_id", "churned"], LABELS_SQL)
    assert {row.class_weight for row in stratified_holdout(result.rows)} == {None}
    train_rows = filter_by_split(result.rows, "train")
    for label in (0, 1):
        weights = [row.class_weight for row in train_rows if row.churned == label]
        assert sum(weights) == pytest.approx(len(train_rows) / 2)


@parametrize_query_results(churn_models.churn_model_training)
def test_training(result):
    result.assert_matches_on(LABELLED_COLUMNS, LABELS_SQL)
    assert_same_features_same_score(result.rows)
    assert_min_auc(stratified_holdout(result.rows), "churn_probability")


@parametrize_query_results(churn_models.churn_holdout_report, on=["sample"])
def test_holdout_accuracy(result):
    entries = {row.entry: row for row in result.rows}
    assert entries["accuracy"].support == entries["0"].support + entries["1"].support
    assert min(entries["accuracy"].f1, entries["macro"].recall_rate) > 0.65


@parametrize_query_results(churn_models.churn_gain_curve, on=["sample"])
def test_gain_curve_shows_lift_in_top_deciles(result):
    curve = sorted(result.rows)
    assert [row.tenths for row in curve] == list(range(1, 11))
    assert curve[4].lift > 1.1
    assert (curve[9].share_of_churners, curve[9].lift) == (1, 1)


@parametrize_query_results(churn_models.churn_feature_importances)
def test_feature_importances_are_ranked_and_sum_to_one(result):
    ranked = sorted(result.rows, key=lambda row: (-row.importance, row.feature))
    assert [row.importance_rank for row in ranked] == [1, 2, 3]
    assert {row.feature for row in ranked} == set(RFM)
    assert sum(row.importance for row in ranked) == pytest.approx(1)


@parametrize_query_results(churn_models.churn_boosted_comparison)
def test_boosted_comparison(result):
    result.assert_matches_on(["customer_id", "recency_days", "churned"], LABELS_SQL)
    for score_col in ("forest_probability", "boosted_probability"):
        assert_min_auc(stratified_holdout(result.rows), score_col)


@parametrize_query_results(churn_models.churn_extended_model)
def test_extended_model(result):
    columns = ["customer_id", "recency_days", "categories", "return_rate", "churned"]
    result.assert_matches_on(columns, churn_features.CHURN_EXTENDED_FEATURES_SQL)
    for score_col in ("base_probability", "extended_probability"):
        assert_min_auc(stratified_holdout(result.rows), score_col)


@parametrize_query_results(churn_models.churn_short_horizon_models)
def test_short_horizons(result):
    churn_rates = run_sql_as_dicts(
        churn_features.CHURN_RATE_BY_HORIZON_SQL, result.data_dir
    )
    assert {row.horizon_days for row in result.rows} == {30, 60}
    for expected in (record for record in churn_rates if record["horizon_days"] < 90):
        rows = [
            row for row in result.rows if row.horizon_days == expected["horizon_days"]
        ]
        assert len(rows) == expected["customers"]
        assert sum(row.churned for row in rows) == expected["churners"]
        assert_min_auc(stratified_holdout(rows), "churn_probability")


@parametrize_query_results(churn_models.churn_out_of_time_backtest)
def test_backtest(result):
    result.assert_matches_on(LABELLED_COLUMNS, LABELS_SQL)
    assert_same_features_same_score(result.rows)
    assert_min_auc(result.rows, "churn_probability")


@parametrize_query_results(churn_models.churn_probability_calibration)
def test_calibration_is_monotonic_and_matches_churn_rate(result):
    stratified_holdout(result.rows)
    sorted_rows = sorted(result.rows, key=lambda row: row.raw_probability)
    calibrated = [row.calibrated_probability for row in sorted_rows]
    assert (
        calibrated == sorted(calibrated) and 0 <= calibrated[0] and calibrated[-1] <= 1
    )
    split_counts = Counter((row.churned, row.split) for row in result.rows)
    for label, class_size in Counter(row.churned for row in result.rows).items():
        assert abs(split_counts[label, "calibrate"] - 0.2 * class_size) < 2
        assert abs(split_counts[label, "train"] - 0.6 * class_size) < 2
    calibration_rows = filter_by_split(result.rows, "calibrate")
    bias = np.mean(
        [row.calibrated_probability - row.churned for row in calibration_rows]
    )
    assert bias == pytest.approx(0, abs=1e-6)


@parametrize_query_results(churn_models.rfm_clusters, on=["sample"])
def test_rfm_clusters_have_low_within_cluster_variance(result):
    result.assert_matches_on(["customer_id", *RFM[:2]], dashboards.RFM_SEGMENTS_SQL)
    points = np.log1p(
        np.array([[max(row[name], 0) for name in RFM] for row in result.rows])
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in result.rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2


@parametrize_query_results(churn_models.churn_request_scoring)
def test_every_request_gets_a_score_or_an_error(result):
    result.assert_matches_on(["request_id"], "FROM predict_requests")
    assert {row.valid for row in result.rows} == {True, False}
    assert_same_features_same_score(row for row in result.rows if row.valid)
    for row in result.rows:
        assert bool(row.error) != row.valid
        assert row.valid or set(row[2:-1]) == {None}


@parametrize_query_results(live.live_request_scoring)
def test_serving_metrics_count_every_request(result):
    hourly_requests_sql = """
        SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS requests
        FROM predict_requests
        GROUP BY received_hour
    """
    result.assert_matches_on(["received_hour", "requests"], hourly_requests_sql)
    for row in result.rows:
        assert row.rejected + row.predicted_churners <= row.requests
        assert (row.mean_probability is None) == (row.rejected == row.requests)


def assert_scores_upserted(result, labels_sql: str) -> None:
    features = {
        record["customer_id"]: record
        for record in run_sql_as_dicts(labels_sql, result.data_dir)
    }
    scored_rows = [row for row in result.rows if row.customer_id in features]
    columns = ["customer_id", *RFM]
    assert_same_rows(
        ([row[name] for name in columns] for row in scored_rows),
        ([record[name] for name in columns] for record in features.values()),
    )
    assert_same_features_same_score(scored_rows)
    assert len({row.scored_at for row in scored_rows}) == 1
    existing_scores = run_sql_as_dicts("FROM crm_scores", result.data_dir)
    assert_same_rows(
        (row for row in result.rows if row.customer_id not in features),
        (
            record.values()
            for record in existing_scores
            if record["customer_id"] not in features
        ),
    )


@parametrize_query_results(crm.churn_score_push)
def test_push_upserts_scored_customers_and_preserves_others(result):
    assert_scores_upserted(result, LABELS_SQL)


@parametrize_query_results(crm.daily_landing_to_crm)
def test_daily_batch_scores_silver_including_files_passing_quality_gate(result):
    final_silver_sql = f"""
        WITH {sql.LANDED_LINES_CTE}
        SELECT {sql.LINE_COLUMNS} FROM retail_transactions
        UNION ALL
        SELECT {sql.LINE_COLUMNS} FROM landed_lines
        WHERE ds IN (SELECT ds FROM ({ingestion.LANDING_QUALITY_GATE_SQL}) WHERE file_passed)
    """
    assert_scores_upserted(
        result, LABELS_SQL.replace("retail_transactions", f"({final_silver_sql})")
    )


@parametrize_query_results(crm.churn_scores_current, on=["sample"])
def test_current_scores_use_all_lines(result):
    result.assert_matches_on(
        ["customer_id", *RFM], churn_features.RFM_FEATURES_CURRENT_SQL
    )
    assert_same_features_same_score(result.rows)
