"""Queries for churn model training, scoring and experiments, and for customer segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.ml.evaluation import cumulative_gains
from tillworks.ml.model import ChurnModel
from tillworks.ml.segments import profile_segments, assign_value_segments
from tillworks.ml.serving import score_requests
from tillworks.ml.split import select_split
from tillworks.operators.customer_value import lifetime_rfm
from tillworks.plans import experiments, training
from tillworks.queries.inputs import silver_lake, silver_lines
from tillworks.reporting import log_table
from tillworks.sources.extracts import read_extract


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the model, then return each labelled customer's split and score."""
    return training.train_churn_model(silver_lake(spark, data_dir)).scored()


def churn_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its precision, recall, F1 and accuracy on the test split."""
    return training.fit_forest(silver_lines(spark, data_dir)).test_report()


def churn_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains on the test split: churners reached by targeting in score order."""
    scored_df = training.fit_forest(silver_lines(spark, data_dir)).scored()
    return cumulative_gains(select_split(scored_df, "test"))


def churn_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances for recency, frequency and monetary value."""
    return training.fit_forest(silver_lines(spark, data_dir)).model.importances(spark)


def churn_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's score, or a rejection reason, for each prediction request."""
    lake = silver_lake(spark, data_dir)
    training.train_churn_model(lake)
    model = ChurnModel.load(spark, lake.churn_model_path)
    requests_df = read_extract(spark, data_dir, "predict_requests")
    return score_requests(model, requests_df).drop("received_at")


def churn_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's scores before and after probability calibration."""
    scored_df = training.train_calibrated_model(silver_lake(spark, data_dir)).scored()
    raw_score = col("churn_probability").alias("raw_probability")
    return scored_df.select(
        "customer_id", "churned", "split", raw_score, "calibrated_probability"
    )


def churn_boosted_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest and gradient boosting scores using the same features and split."""
    scored_df = experiments.compare_with_boosting(silver_lines(spark, data_dir))
    return scored_df.drop("frequency", "monetary")


def churn_extended_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with and without the category count and return rate features."""
    lines_df = silver_lines(spark, data_dir)
    catalog_df = read_extract(spark, data_dir, "product_catalog")
    return experiments.compare_with_extended_features(lines_df, catalog_df).drop(
        "frequency", "monetary"
    )


def churn_short_horizon_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from models with 30- and 60-day horizons, for earlier churn detection."""
    scored_df = experiments.compare_horizons(silver_lines(spark, data_dir))
    return scored_df.drop("frequency", "monetary", "churn_label")


def churn_out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an earlier period and score a later one to simulate production use."""
    return experiments.backtest(silver_lines(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five value segments based on their RFM features."""
    segmented_df = assign_value_segments(lifetime_rfm(silver_lines(spark, data_dir)))
    log_table("Value segments", sorted(profile_segments(segmented_df).collect()))
    return segmented_df
