"""Tests that the metrics and reports logged by each job match its output."""

import logging
import re

import pytest
from pyspark.sql.functions import avg, expr, lit

from tests.builders import parse_timestamp, make_df
from tillworks.errors import DataQualityError
from tillworks.operators.drift import ExportFiles
from tillworks.operators.features import EXTENDED_FEATURES, RFM
from tillworks.plans import crm, experiments, exports, training
from tillworks.queries import churn_models, monitoring
from tillworks.queries.inputs import silver_lake
from tillworks.schemas import EXPORT_LINE_SCHEMA, SCORE_SCHEMA
from tillworks.sources.extracts import read_extract
from tillworks.sources.frames import create_local_dataframe


@pytest.fixture
def logged(caplog):
    """Return a function that finds a logged table by title prefix and parses it into dicts of strings."""
    caplog.set_level(logging.INFO, "tillworks")

    def parse_logged_table(title_prefix: str) -> list[dict]:
        (message,) = (text for text in caplog.messages if text.startswith(title_prefix))
        columns, *rows = (re.split(" {2,}", line) for line in message.splitlines()[1:])
        return [dict(zip(columns, row, strict=True)) for row in rows]

    return parse_logged_table


@pytest.fixture
def shop(spark, data_dirs):
    return silver_lake(spark, data_dirs["sample"])


def mean(df, expression) -> str:
    return f"{df.agg(avg(expr(expression).cast('double'))).first()[0]:.4f}"


def accuracy_sql(df, probability_col: str = "churn_probability") -> str:
    return mean(df, f"churned = int({probability_col} > 0.5)")


def get_accuracy_by_group(report: list[dict], by: str = "entry") -> dict:
    return {row[by]: row["f1"] for row in report if row["entry"] == "accuracy"}


def test_training_and_scoring_log_customer_counts_and_metrics(shop, logged, caplog):
    trained = training.train_churn_model(shop)
    scored_df = trained.scored()
    assert (
        f"{scored_df.count()} customers, churn rate {mean(scored_df, 'churned')}"
        in caplog.text
    )
    metrics = logged("Test measures")
    assert {row["entry"] for row in metrics} == {
        "0",
        "1",
        "accuracy",
        "macro",
        "weighted",
    }
    assert get_accuracy_by_group(metrics) == {
        "accuracy": accuracy_sql(scored_df.filter("split = 'test'"))
    }
    importances = {
        row["feature"]: float(row["importance"])
        for row in logged("Feature importances")
    }
    assert set(importances) == set(RFM) and sum(importances.values()) == pytest.approx(
        1, abs=1e-3
    )

    crm.push_scores(shop, shop.crm_scores)
    churner_count = shop.crm_scores.read().filter("churn_label = 1").count()
    assert (
        f"Scored {scored_df.count()} customers, of whom {churner_count} are"
        in caplog.text
    )

    overflow_df = trained.customers.withColumn("frequency", lit(2**31))
    with pytest.raises(
        DataQualityError, match=f"{scored_df.count()} frequencies exceed"
    ):
        crm.push_scores(shop, shop.crm_scores, overflow_df)
    assert shop.crm_scores.read().filter("frequency IS NULL").isEmpty()


def test_calibration_logs_raw_and_calibrated_mse(shop, logged):
    test_df = (
        training.train_calibrated_model(shop, bins=20).scored().filter("split = 'test'")
    )
    (errors,) = logged("Mean squared test error")
    score_cols = ("churn_probability", "calibrated_probability")
    assert list(errors.values()) == [
        mean(test_df, f"pow({name} - churned, 2)") for name in score_cols
    ]


def test_model_comparison_logs_metrics_per_model(spark, shop, logged, data_dirs):
    catalog_df = read_extract(spark, data_dirs["sample"], "product_catalog")
    scored_df = experiments.compare_with_extended_features(
        shop.silver.lines(), catalog_df
    )
    test_df = scored_df.filter("split = 'test'")
    expected = {
        name: accuracy_sql(test_df, f"{name}_probability")
        for name in ("base", "extended")
    }
    assert get_accuracy_by_group(logged("Test measures"), by="model") == expected
    assert {row["feature"] for row in logged("Feature importances")} == set(
        EXTENDED_FEATURES
    )


def test_horizon_comparison_and_backtest_log_metrics(shop, logged):
    scored_df = experiments.compare_horizons(shop.silver.lines())
    dfs_by_horizon = {
        days: scored_df.filter(f"horizon_days = {days}") for days in ("30", "60")
    }
    churn_rates = {
        row["horizon_days"]: row["churn_rate"] for row in logged("Churn rates")
    }
    assert churn_rates == {
        days: mean(df, "churned") for days, df in dfs_by_horizon.items()
    }
    expected = {
        days: accuracy_sql(df.filter("split = 'test'"))
        for days, df in dfs_by_horizon.items()
    }
    assert get_accuracy_by_group(logged("Test measures"), by="horizon_days") == expected
    backtest_df = experiments.backtest(shop.silver.lines())
    assert get_accuracy_by_group(logged("Measures at the cutoff")) == {
        "accuracy": accuracy_sql(backtest_df)
    }


def test_clustering_logs_segment_sizes(spark, logged, data_dirs):
    sizes_df = (
        churn_models.rfm_clusters(spark, data_dirs["sample"]).groupBy("segment").count()
    )
    logged_sizes = {
        int(row["segment"]): int(row["customers"]) for row in logged("Value segments")
    }
    assert logged_sizes == dict(sizes_df.collect())


def test_uniqueness_check_logs_status_per_candidate_key(
    spark, logged, caplog, data_dirs
):
    violations = monitoring.unique_key_check(spark, data_dirs["sample"]).collect()
    failed_keys = {row.checked_column for row in violations}
    key_names = map(".".join, monitoring.CANDIDATE_KEYS)
    statuses = dict(re.findall(r"Uniqueness of (\S+): (\w+)", caplog.text))
    assert statuses == {
        name: "failed" if name in failed_keys else "passed" for name in key_names
    }
    assert set(statuses.values()) == {"failed", "passed"}


def test_upserts_log_per_run_and_total_row_counts(spark, lake, logged, caplog):
    runs = [("7", "01"), ("8", "01"), ("8", "01"), ("9", "02")]
    scores = (
        {"customer_id": customer_id, "scored_at": parse_timestamp(f"2025-{month}-01")}
        for customer_id, month in runs
    )
    crm.upsert_runs(lake.crm_scores, make_df(spark, SCORE_SCHEMA, scores))
    assert caplog.messages == [
        "Upserted 2 scores of the run of 2025-01-01 00:00:00",
        "Upserted 1 scores of the run of 2025-02-01 00:00:00",
        "The score table has 3 rows",
    ]


def test_schema_enforcement_logs_dropped_columns(spark, lake, logged):
    headers = [(1, 1, "Invoice,Channel"), (2, 1, "Coupon,invoice,Channel")]
    exports.enforce_schema(
        lake, ExportFiles(create_local_dataframe(spark, headers, EXPORT_LINE_SCHEMA))
    )
    assert logged("Columns left out") == [
        {"column_name": "Channel", "files": "2"},
        {"column_name": "Coupon", "files": "1"},
    ]
