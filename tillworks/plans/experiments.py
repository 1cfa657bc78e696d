"""Experiments that evaluate changes to the churn model. None overwrites the saved model."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks.ml.classifiers import build_gbt_classifier
from tillworks.ml.evaluation import classification_report
from tillworks.ml.model import ChurnModel
from tillworks.ml.split import select_split, stratified_split
from tillworks.operators import features
from tillworks.reporting import log_table
from tillworks.session import run_concurrently
from tillworks.sources.frames import materialize


def _compare_models(
    customers: DataFrame, models: Mapping[str, ChurnModel]
) -> DataFrame:
    """Log the models' test metrics in one table and add a `<name>_probability` column for each."""
    test_df = select_split(customers, "test")
    predictions = (
        models[name].score(test_df).withColumn("model", lit(name)) for name in models
    )
    report = classification_report(reduce(DataFrame.union, predictions), by=["model"])
    log_table(
        "Test measures",
        sorted(report.collect(), key=lambda row: (row.entry, row.model)),
    )
    for name, model in models.items():
        scored = model.score(customers).drop("churn_label")
        customers = scored.withColumnRenamed("churn_probability", f"{name}_probability")
    return customers


def compare_with_boosting(lines: DataFrame) -> DataFrame:
    """Score every labelled customer with the random forest and with gradient-boosted trees."""
    labelled = features.labelled_features(lines, features.get_holdout_cutoff(lines))
    customers = stratified_split(materialize(labelled))
    fit = partial(ChurnModel.fit, customers)
    rf_model, gbt_model = run_concurrently(
        lines.sparkSession, [fit, partial(fit, classifier=build_gbt_classifier())]
    )
    return _compare_models(customers.rows, {"forest": rf_model, "boosted": gbt_model})


def compare_with_extended_features(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score every labelled customer with and without category breadth and return rate."""
    spark = lines.sparkSession
    labelled = features.extended_features(
        lines, catalog, features.get_holdout_cutoff(lines)
    )
    customers = stratified_split(materialize(labelled))
    fit = partial(ChurnModel.fit, customers)
    base_model, extended_model = run_concurrently(
        spark, [fit, partial(fit, features.EXTENDED_FEATURES)]
    )
    log_table("Feature importances", extended_model.importances(spark).collect())
    return _compare_models(
        customers.rows, {"base": base_model, "extended": extended_model}
    )


def compare_horizons(lines: DataFrame, horizons: Sequence[int] = (30, 60)) -> DataFrame:
    """Split, fit and score for each churn horizon, computing the features only once."""
    cutoff = features.get_holdout_cutoff(lines)
    labelled = materialize(
        features.labelled_features_by_horizon(lines, cutoff, horizons)
    )

    def fit_and_score(horizon: int) -> DataFrame:
        customers = stratified_split(labelled.filter(col("horizon_days") == horizon))
        return ChurnModel.fit(customers).score(customers.rows)

    jobs = [partial(fit_and_score, horizon) for horizon in horizons]
    scored = reduce(DataFrame.union, run_concurrently(lines.sparkSession, jobs))
    group_columns = ["horizon_days"]
    log_table(
        "Churn rates", sorted(features.churn_rate(labelled, group_columns).collect())
    )
    log_table(
        "Test measures",
        sorted(
            classification_report(
                select_split(scored, "test"), by=group_columns
            ).collect()
        ),
    )
    return scored


def backtest(lines: DataFrame, horizon_days: int = features.HORIZON_DAYS) -> DataFrame:
    """Run an out-of-time backtest by scoring customers at the holdout cutoff.

    The model is fitted one horizon earlier, so its label window ends at the cutoff and no future
    data leaks into training.
    """
    cutoff = features.get_holdout_cutoff(lines)
    train_cutoff = cutoff and cutoff - timedelta(days=horizon_days)
    train_df = materialize(
        features.labelled_features(lines, train_cutoff, horizon_days)
    )
    model = ChurnModel.fit(stratified_split(train_df, held_out={}))
    scored = materialize(
        model.score(features.labelled_features(lines, cutoff, horizon_days))
    )
    log_table(
        f"Measures at the cutoff {cutoff}", classification_report(scored).collect()
    )
    return scored
