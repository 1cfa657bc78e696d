"""Train, calibrate, score, save and load the churn model."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    rint,
    zeroifnull,
)

from tillworks.errors import MissingInputError, TrainingError
from tillworks.functions.measures import round_money
from tillworks.ml.classifiers import build_random_forest
from tillworks.ml.split import Split, balanced_class_weight, select_split
from tillworks.operators.features import RFM
from tillworks.sources import files
from tillworks.sources.frames import create_local_dataframe
from tillworks.sources.tables import list_partition_values

CALIBRATION_BINS = 1000

_MAX_ROWS_PER_TASK = 500_000
_WEIGHT_STEPS = 2**12
_INPUT_PREFIX = "_input_"


def _input_columns(features: Sequence[str]) -> dict[str, Column]:
    """Build the model inputs, filling nulls with 0 and rounding off summation-order noise."""
    return {_INPUT_PREFIX + name: round_money(zeroifnull(name)) for name in features}


def _num_training_partitions(row_count: int) -> int:
    """Return the number of partitions to train on.

    More tasks scan faster, but each shuffles a histogram per tree node. Scaling with the square
    root of the row count balances the two costs.
    """
    return math.ceil(max(math.sqrt(row_count) / 24, row_count / _MAX_ROWS_PER_TASK))


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return list(map(int, list_partition_values(spark, path, "version")))


class ChurnModel:
    """A fitted MLlib pipeline: a feature assembler, a classifier and an optional calibrator."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline
        assembler, self._classifier = pipeline.stages[:2]
        self.features = [
            name.removeprefix(_INPUT_PREFIX) for name in assembler.getInputCols()
        ]

    @classmethod
    def fit(
        cls,
        split: Split,
        features: Sequence[str] = RFM,
        classifier: ProbabilisticClassifier | None = None,
    ) -> "ChurnModel":
        """Fit a classifier for `churned` on the training split, with balanced class weights.

        Training is deterministic for a given set of rows.
        """
        train_df = select_split(split.rows, "train")
        class_counts = split.sizes["train"]
        if not class_counts:
            raise TrainingError("there is no labelled customer to train on")
        # Binary fractions sum exactly, so task completion order cannot affect tie-breaking.
        weight = (
            rint(balanced_class_weight(class_counts) * _WEIGHT_STEPS) / _WEIGHT_STEPS
        )
        # The metadata keeps the model binary even if one class has no training rows.
        label = col("churned").alias("label", metadata={"ml_attr": {"type": "binary"}})
        assembler = VectorAssembler(
            inputCols=list(_input_columns(features)), outputCol="features"
        )
        # Bootstrap sampling depends on partitioning and row order, so make both deterministic.
        examples = (
            train_df.withColumns(_input_columns(features))
            .repartition(
                _num_training_partitions(sum(class_counts.values())), "customer_id"
            )
            .sortWithinPartitions("customer_id")
            .transform(assembler.transform)
            .select("features", label, weight.alias("weight"))
        )
        estimator = (classifier or build_random_forest()).copy().setWeightCol("weight")
        return cls(PipelineModel([assembler, estimator.fit(examples)]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load the latest complete model version, or raise `MissingInputError` if none exists."""
        for version in sorted(_list_versions(spark, path), reverse=True):
            if files.is_complete(spark, version_dir := f"{path}/version={version}"):
                return cls(PipelineModel.load(version_dir))
        raise MissingInputError(f"saved churn model is missing: {path}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the latest version for other jobs to load.

        Each version gets a new directory that is ignored until it is marked complete. Readers
        never load a partial model, and a failed save leaves the previous version in use.
        """
        version_dir = (
            f"{path}/version={max(_list_versions(spark, path), default=0) + 1}"
        )
        self.pipeline.save(version_dir)
        files.mark_complete(spark, version_dir)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `churn_probability` and `churn_label` to a batch or streaming DataFrame of features.

        A calibrated model also adds `calibrated_probability`.
        """
        scored = self.pipeline.transform(df.withColumns(_input_columns(self.features)))
        calibrated_cols = [
            name for name in scored.columns if name == "calibrated_probability"
        ]
        probability = vector_to_array(col("probability"))[1].alias("churn_probability")
        return scored.select(*df.columns, probability, *calibrated_cols).withColumn(
            "churn_label", (col("churn_probability") > 0.5).cast("int")
        )

    def calibrated(
        self, holdout_df: DataFrame, num_bins: int = CALIBRATION_BINS
    ) -> "ChurnModel":
        """Return this model with an isotonic calibrator that maps scores to observed churn rates.

        The final step of the isotonic fit is not distributed, so scores are pre-aggregated into
        `num_bins` equal-width bins. Each bin contributes its minimum and maximum score, which
        keeps the calibration curve flat within the bin.
        """
        score = col("churn_probability")
        churn_rates = (
            self.score(holdout_df)
            .groupBy(floor(score * num_bins))
            .agg(
                array(F.min(score), F.max(score)).alias("edges"),
                avg("churned").alias("label"),
                count("*").alias("weight"),
            )
            .select(explode("edges").alias("features"), "label", "weight")
        )
        calibrator = IsotonicRegression(weightCol="weight").fit(churn_rates)
        calibrator.setFeaturesCol("probability").setFeatureIndex(1)
        calibrator.setPredictionCol("calibrated_probability")
        return ChurnModel(PipelineModel([*self.pipeline.stages[:2], calibrator]))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return impurity-based feature importances, ranked from 1 with ties broken by name."""
        importances = zip(
            self.features, self._classifier.featureImportances.toArray().tolist()
        )
        ranked = enumerate(
            sorted(importances, key=lambda item: (-item[1], item[0])), start=1
        )
        rows = [(feature, importance, rank) for rank, (feature, importance) in ranked]
        return create_local_dataframe(
            spark, rows, "feature string, importance double, importance_rank int"
        )
