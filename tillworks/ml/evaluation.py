"""Evaluate predicted churn labels and probabilities against observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from tillworks.functions.measures import NUM_PROBABILITY_BUCKETS, probability_bucket
from tillworks.operators.ordering import with_descending_rank, with_prefix_sum

# A single feature that separates the classes this well, in either direction, is leaking the label.
LEAKAGE_AUC_THRESHOLD = 0.99

_CLASSES = (0, 1)
_METRICS = ("precision_rate", "recall_rate", "f1")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def classification_report(
    df: DataFrame,
    label_column: str = "churned",
    prediction_column: str = "churn_label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute precision, recall, F1 and support for a binary prediction in a single aggregation.

    Each group has five `entry` values: the classes '0' and '1', 'accuracy', and the 'macro' and
    support-'weighted' class averages. A zero denominator gives 0.
    """
    actual = col(label_column)
    predicted = col(prediction_column)
    counts = df.groupBy(*by).agg(
        *(
            count_if((actual == c) & (predicted == c)).alias(f"correct_{c}")
            for c in _CLASSES
        ),
        *(count_if(predicted == c).alias(f"predicted_{c}") for c in _CLASSES),
        *(count_if(actual == c).alias(f"support_{c}") for c in _CLASSES),
    )

    def compute_class_metrics(label: int) -> list[Column]:
        tp, num_predicted, support = (
            col(f"{n}_{label}") for n in ("correct", "predicted", "support")
        )
        return [
            _safe_divide(tp, num_predicted),
            _safe_divide(tp, support),
            _safe_divide(2 * tp, num_predicted + support),
        ]

    def build_entry(name: str, values: Sequence[Column], support: Column) -> Column:
        metric_columns = (
            value.alias(metric) for metric, value in zip(_METRICS, values)
        )
        return struct(
            lit(name).alias("entry"), *metric_columns, support.alias("support")
        )

    retained_metrics, churned_metrics = map(compute_class_metrics, _CLASSES)
    num_retained = col("support_0")
    num_churned = col("support_1")
    total = num_retained + num_churned
    accuracy = _safe_divide(col("correct_0") + col("correct_1"), total)
    pairs = list(zip(retained_metrics, churned_metrics))
    entries = array(
        build_entry("0", retained_metrics, num_retained),
        build_entry("1", churned_metrics, num_churned),
        build_entry("accuracy", [accuracy] * len(_METRICS), total),
        build_entry("macro", [(a + b) / 2 for a, b in pairs], total),
        build_entry(
            "weighted",
            [_safe_divide(a * num_retained + b * num_churned, total) for a, b in pairs],
            total,
        ),
    )
    return counts.select(*by, inline(entries))


def brier_scores(df: DataFrame, probability_columns: Sequence[str]) -> DataFrame:
    """Return one row with the mean squared error of each probability column against `churned`."""
    errors = (
        avg((col(name) - col("churned")) ** 2).alias(name)
        for name in probability_columns
    )
    return df.agg(*errors)


def roc_auc_scores(df: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of each score column against `churned`.

    Ties count as half, and null scores are excluded. The AUC is null unless both classes are
    present. Pairs are counted with a prefix sum over distinct scores rather than enumerated.
    """
    values = df.select("churned", *(col(name).cast("double") for name in score_columns))
    histogram = (
        values.unpivot("churned", list(score_columns), "score", "value")
        .filter(col("value").isNotNull())
        .groupBy("score", "value")
        .agg(
            F.sum("churned").alias("churners"),
            F.sum(1 - col("churned")).alias("retained"),
        )
    )
    cumulative = with_prefix_sum(histogram, "before", "retained", ["score", "value"])
    churners = F.sum("churners")
    retained = F.sum("retained")
    concordant_pairs = F.sum(col("churners") * (col("before") + col("retained") / 2))
    # The prefix sum runs across all score columns, so subtract each column's starting offset.
    auc = try_divide(try_divide(concordant_pairs, churners) - F.min("before"), retained)
    customers = (churners + retained).alias("customers")
    return cumulative.groupBy("score").agg(customers, auc.alias("roc_area"))


def audit_leakage(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's univariate ROC AUC against `churned` and flag label leakage."""
    auc = col("roc_area")
    is_leaky = coalesce(greatest(auc, 1 - auc) >= LEAKAGE_AUC_THRESHOLD, lit(False))
    feature_aucs = roc_auc_scores(labelled, features).withColumnRenamed(
        "score", "feature"
    )
    return feature_aucs.withColumn("leaks", is_leaky)


def cumulative_gains(scored: DataFrame) -> DataFrame:
    """Compute cumulative gains and lift by decile of descending `churn_probability`.

    Customers with tied scores share a decile, so a row can cover more than its nominal share.
    """
    ranked = with_descending_rank(
        scored, "rank", col("churn_probability"), "customer_id"
    )
    total_customers, total_churners = ranked.agg(count("*"), F.sum("churned")).first()
    decile = (
        floor((col("rank") - 1) * NUM_PROBABILITY_BUCKETS / total_customers).cast("int")
        + 1
    )
    customers = F.sum("customers")
    churners = F.sum("churners")
    capture_rate = try_divide(churners, lit(total_churners))
    return (
        ranked.groupBy(decile.alias("tenths"))
        .agg(
            F.min("churn_probability").alias("threshold"),
            count("*").alias("customers"),
            F.sum("churned").alias("churners"),
        )
        .withColumn("tenths", explode(sequence("tenths", lit(NUM_PROBABILITY_BUCKETS))))
        .groupBy("tenths")
        .agg(
            F.min("threshold").alias("threshold"),
            customers.alias("customers"),
            churners.alias("churners"),
            capture_rate.alias("share_of_churners"),
            (capture_rate * total_customers / customers).alias("lift"),
        )
    )


def calibration_table(df: DataFrame) -> DataFrame:
    """Compare predicted and observed churn in ten `churn_probability` buckets, with their lift."""
    probability = col("churn_probability")
    buckets = (
        df.filter(probability.between(0, 1))
        .groupBy(probability_bucket(probability).alias("band"))
        .agg(
            count("*").alias("customers"),
            count_if(col("churned") == 1).alias("churners"),
            avg(probability).alias("mean_probability"),
            avg("churned").alias("churn_rate"),
        )
    )
    # Collect the buckets (at most ten) alongside the overall rate to avoid a second scan.
    overall = buckets.agg(
        collect_list(struct(*buckets.columns)).alias("bands"),
        try_divide(F.sum("churners"), F.sum("customers")).alias("overall_rate"),
    )
    return overall.select(inline("bands"), "overall_rate").select(
        *buckets.columns, try_divide("churn_rate", "overall_rate").alias("lift")
    )
