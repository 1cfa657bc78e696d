"""Reports on the churn scores stored in the CRM and the pending scoring runs that replace them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    ln,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from tillworks.functions.measures import (
    NUM_PROBABILITY_BUCKETS,
    coalesce_unknown,
    probability_bucket,
    round_money,
)
from tillworks.operators.customer_value import lifetime_totals
from tillworks.operators.ordering import top_n_per_group

# By convention, a population stability index (PSI) at or above this value indicates major drift.
DRIFT_THRESHOLD = 0.25


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("customers"),
        count_if(col("churn_label") == 1).alias("predicted_churners"),
        count_if(col("churn_label").isNull()).alias("unlabelled"),
        avg("churn_probability").alias("mean_probability"),
    ]


def summarize_runs(stored_scores: DataFrame, pending_scores: DataFrame) -> DataFrame:
    """Summarize customers and predicted churners for stored scores (`run_no` 0) and pending runs."""
    stored_summary = stored_scores.agg(
        lit(0).alias("run_no"),
        F.max("scored_at").alias("scored_at"),
        *_summary_aggregates()
    )
    run_summaries = (
        pending_scores.select(
            "scored_at", "customer_id", "churn_label", "churn_probability"
        )
        .distinct()
        .groupBy("scored_at")
        .agg(*_summary_aggregates())
    )
    numbered_runs = run_summaries.withColumn(
        "run_no", row_number().over(Window.orderBy("scored_at"))
    )
    return stored_summary.union(numbered_runs.select(*stored_summary.columns))


def score_drift(stored_scores: DataFrame, pending_scores: DataFrame) -> DataFrame:
    """Measure the drift of each pending run's churn probabilities from the stored scores.

    `stability_index` is the population stability index over ten probability buckets plus one for
    null or invalid values. Additive smoothing of 0.5 per bucket avoids zero counts.
    """
    bucket = coalesce(
        probability_bucket(col("churn_probability")), lit(NUM_PROBABILITY_BUCKETS)
    ).alias("band")
    bucket_counts = [
        count_if(col("band") == i) + 0.5 for i in range(NUM_PROBABILITY_BUCKETS + 1)
    ]
    baseline_counts = stored_scores.select(bucket).agg(*bucket_counts).first()
    expected_dist = (count / sum(baseline_counts) for count in baseline_counts)
    actual_dist = (
        count / (F.count("*") + len(bucket_counts) / 2) for count in bucket_counts
    )
    psi = sum(
        (actual - expected) * ln(actual / expected)
        for expected, actual in zip(expected_dist, actual_dist)
    )
    return (
        pending_scores.select("scored_at", "customer_id", bucket)
        .distinct()
        .groupBy("scored_at")
        .agg(F.count("*").alias("customers"), psi.alias("stability_index"))
        .withColumn("drifted", col("stability_index") >= DRIFT_THRESHOLD)
    )


def label_changes(stored_scores: DataFrame, pending_scores: DataFrame) -> DataFrame:
    """Return customers whose latest pending score adds them to the CRM or changes their label."""
    latest_scores = pending_scores.groupBy("customer_id").agg(
        max_by("churn_label", "scored_at").alias("new_label"),
        max_by("churn_probability", "scored_at").alias("new_probability"),
        F.max("scored_at").alias("scored_at"),
    )
    old_scores = stored_scores.select(
        "customer_id",
        lit(True).alias("known"),
        col("churn_label").alias("old_label"),
        col("churn_probability").alias("old_probability"),
    )
    is_new = col("known").isNull()
    label = col("new_label")
    change_kind = (
        when(is_new, "new").when(label == 1, "at_risk").when(label == 0, "recovered")
    )
    return (
        latest_scores.join(old_scores, "customer_id", "left")
        .filter(is_new | ~label.eqNullSafe(col("old_label")))
        .select(
            "customer_id",
            change_kind.otherwise("unlabelled").alias("change_kind"),
            "old_label",
            "new_label",
            "old_probability",
            "new_probability",
            "scored_at",
        )
    )


def priority_list(
    scores: DataFrame, accounts: DataFrame, lines: DataFrame, limit: int = 100
) -> DataFrame:
    """Return each country's top predicted churners by probability, then by lifetime revenue."""
    candidates = (
        scores.filter((col("churn_label") == 1) & col("churn_probability").isNotNull())
        .join(accounts.select("customer_id", "country"), "customer_id", "left")
        .join(lifetime_totals(lines), "customer_id", "left")
        .select(
            coalesce_unknown("country").alias("country"),
            "customer_id",
            "churn_probability",
            round_money(zeroifnull("revenue")).alias("lifetime_revenue"),
        )
    )
    order_by = [desc("churn_probability"), desc("lifetime_revenue"), "customer_id"]
    return top_n_per_group(candidates, ["country"], order_by, limit).select(
        "country", "place", "customer_id", "churn_probability", "lifetime_revenue"
    )
