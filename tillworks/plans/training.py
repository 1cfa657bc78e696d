"""Train, evaluate and save the churn model."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from tillworks.errors import TrainingError
from tillworks.ml.evaluation import classification_report, brier_scores
from tillworks.ml.model import CALIBRATION_BINS, ChurnModel
from tillworks.ml.split import DEFAULT_HOLDOUT_FRACTIONS, select_split, stratified_split
from tillworks.operators import features
from tillworks.reporting import log, log_table
from tillworks.session import run_concurrently
from tillworks.sources.frames import materialize
from tillworks.sources.lakehouse import Lakehouse

CALIBRATION_HOLDOUT_FRACTIONS = {"test": Fraction(1, 5), "calibrate": Fraction(1, 5)}


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its cutoff, and the labelled customers with their split assignments."""

    model: ChurnModel
    cutoff: datetime
    customers: DataFrame

    def scored(self) -> DataFrame:
        """Score all labelled customers with the model."""
        return self.model.score(self.customers)

    def test_report(self) -> DataFrame:
        """Return precision, recall, F1 and accuracy on the test split."""
        return classification_report(select_split(self.scored(), "test"))


def fit_forest(
    lines_df: DataFrame,
    holdout_days: int = features.HOLDOUT_DAYS,
    horizon_days: int = features.HORIZON_DAYS,
    held_out: Mapping[str, Fraction] = DEFAULT_HOLDOUT_FRACTIONS,
) -> TrainingResult:
    """Label customers at the holdout cutoff, apply a stratified split and fit the random forest."""
    cutoff = features.get_holdout_cutoff(lines_df, holdout_days)
    labelled_df = materialize(
        features.labelled_features(lines_df, cutoff, horizon_days)
    )
    dataset = stratified_split(labelled_df, held_out)
    class_counts = dataset.population()
    if not class_counts:
        raise TrainingError(
            f"no customer can be labelled: none bought {holdout_days} days ago"
        )
    churn_rate = class_counts[1] / class_counts.total()
    log.info(
        "Cutoff %s: %d customers, churn rate %.4f",
        cutoff,
        class_counts.total(),
        churn_rate,
    )
    return TrainingResult(ChurnModel.fit(dataset), cutoff, dataset.rows)


def train_churn_model(
    lake: Lakehouse,
    holdout_days: int = features.HOLDOUT_DAYS,
    horizon_days: int = features.HORIZON_DAYS,
) -> TrainingResult:
    """Fit the model on silver data, log its metrics and save it, overwriting the previous model."""
    result = fit_forest(lake.silver.lines(), holdout_days, horizon_days)

    def log_metrics() -> None:
        log_table("Test measures", result.test_report().collect())
        log_table("Feature importances", result.model.importances(lake.spark).collect())

    save_model = partial(result.model.save, lake.spark, lake.churn_model_path)
    run_concurrently(lake.spark, [log_metrics, save_model])
    return result


def train_calibrated_model(
    lake: Lakehouse, bins: int = CALIBRATION_BINS
) -> TrainingResult:
    """Fit the model, calibrate it on a separate 20% holdout and save the calibrated model.

    Balanced class weights bias the random forest's scores away from the true churn rate.
    Calibration corrects this monotonically, using the observed churn rates in `bins` score bins.
    """
    base_result = fit_forest(
        lake.silver.lines(), held_out=CALIBRATION_HOLDOUT_FRACTIONS
    )
    model = base_result.model.calibrated(
        select_split(base_result.customers, "calibrate"), bins
    )
    result = TrainingResult(model, base_result.cutoff, base_result.customers)
    brier_scores_df = brier_scores(
        select_split(result.scored(), "test"),
        ["churn_probability", "calibrated_probability"],
    )
    log_table(
        "Mean squared test error before and after calibration",
        brier_scores_df.collect(),
    )
    model.save(lake.spark, lake.calibrated_model_path)
    return result
