"""Queries for churn features, labels and splits, and for evaluating the stored CRM scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.measures import round_money
from tillworks.functions.times import timestamp_literal
from tillworks.ml import evaluation, split
from tillworks.operators import features
from tillworks.plans.gold import store_churn_features
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import silver_lake, silver_lines
from tillworks.sources.extracts import read_extract
from tillworks.sources.frames import materialize


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = silver_lines(spark, data_dir)
    labelled_df = features.labelled_features(
        lines_df, features.get_holdout_cutoff(lines_df)
    )
    return labelled_df.select("customer_id", "churned")


def _labelled_crm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels(spark, data_dir).join(
        read_extract(spark, data_dir, "crm_scores"), "customer_id"
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's pre-cutoff RFM features and post-cutoff churn label."""
    return store_churn_features(silver_lake(spark, data_dir))


CHURN_LABELS_SQL = f"WITH {sql.LABELLED_CTE} SELECT * FROM labelled"


def rfm_features_current(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Compute RFM features as of `cutoff` (default: the midnight after the latest sale)."""
    lines_df = silver_lines(spark, data_dir)
    cutoff = cutoff or features.get_current_cutoff(lines_df)
    return features.rfm_features(lines_df, cutoff).select(
        "customer_id",
        timestamp_literal(cutoff).alias("cutoff"),
        "last_purchase",
        *features.RFM,
    )


RFM_FEATURES_CURRENT_SQL = f"""
WITH {sql.CUSTOMER_LINES_CTE},
timed_lines AS (
    SELECT *, (SELECT max(invoice_date) FROM customer_lines)::DATE + INTERVAL 1 DAY AS cutoff
    FROM customer_lines
)
SELECT customer_id, cutoff, max(invoice_date) AS last_purchase,
       (cutoff::DATE - last_purchase::DATE)::INTEGER AS recency_days,
       count(DISTINCT invoice_id) AS frequency, {sql.REVENUE_SQL} AS monetary
FROM timed_lines
GROUP BY customer_id, cutoff
"""


def churn_rate_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for horizons of 30, 60 and 90 days after the cutoff."""
    lines_df = silver_lines(spark, data_dir)
    cutoff = features.get_holdout_cutoff(lines_df)
    labelled_df = features.labelled_features_by_horizon(lines_df, cutoff, (30, 60, 90))
    with_cutoff_df = labelled_df.withColumn("cutoff", timestamp_literal(cutoff))
    return features.churn_rate(with_cutoff_df, by=["horizon_days", "cutoff"])


CHURN_RATE_BY_HORIZON_SQL = f"""
WITH {sql.LABELLED_CTE},
horizon_lines AS (SELECT *, unnest([30, 60, 90]) AS horizon_days FROM timed_lines),
customers AS (
    SELECT horizon_days, cutoff,
           bool_or(invoice_date > cutoff AND invoice_date <= cutoff + to_days(horizon_days)) AS back
    FROM horizon_lines
    GROUP BY horizon_days, cutoff, customer_id
    HAVING min(invoice_date) < cutoff
)
SELECT horizon_days, cutoff, count(*) AS customers, count(*) FILTER (NOT back) AS churners,
       churners / count(*) AS churn_rate
FROM customers
GROUP BY horizon_days, cutoff
"""


def churn_extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled features extended with distinct category count and return rate."""
    lines_df = silver_lines(spark, data_dir)
    catalog_df = read_extract(spark, data_dir, "product_catalog")
    return features.extended_features(
        lines_df, catalog_df, features.get_holdout_cutoff(lines_df)
    )


CHURN_EXTENDED_FEATURES_SQL = f"""
WITH {sql.LABELLED_CTE},
habits AS (
    SELECT customer_id, count(DISTINCT category) AS categories,
           count(*) FILTER (quantity < 0) / count(*) AS return_rate
    FROM timed_lines LEFT JOIN product_catalog USING (product_id)
    WHERE invoice_date < cutoff
    GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary, categories, return_rate, churned
FROM labelled JOIN habits USING (customer_id)
"""


def churn_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC to detect target leakage."""
    labelled_df = churn_extended_features(spark, data_dir)
    rounded_df = labelled_df.withColumn("monetary", round_money("monetary"))
    return evaluation.audit_leakage(materialize(rounded_df), features.EXTENDED_FEATURES)


CHURN_LEAKAGE_AUDIT_SQL = f"""
WITH readings AS (
    UNPIVOT (SELECT * REPLACE (round(monetary, 4) AS monetary) FROM ({CHURN_EXTENDED_FEATURES_SQL}))
    ON COLUMNS(* EXCLUDE (customer_id, churned))::DOUBLE INTO NAME feature VALUE reading
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY reading)
              + (count(*) OVER (PARTITION BY feature, reading) - 1) / 2 AS mean_rank
    FROM readings
)
SELECT feature, count(*) AS customers,
       (avg(mean_rank) FILTER (churned = 1) - (sum(churned) + 1) / 2)
           / nullif(sum(1 - churned), 0) AS roc_area,
       coalesce(roc_area >= 0.99 OR roc_area <= 0.01, false) AS leaks
FROM ranked
GROUP BY feature
"""


def churn_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features and labels at each month start, for trends and backtests."""
    return features.monthly_snapshots(silver_lines(spark, data_dir))


CHURN_MONTHLY_SNAPSHOTS_SQL = f"""
WITH {sql.CUSTOMER_LINES_CTE},
cutoffs AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(invoice_date)), max(invoice_date) - INTERVAL 90 DAY,
        INTERVAL 1 MONTH
    )) AS cutoff
    FROM customer_lines
)
SELECT cutoff::DATE AS cutoff_date, customer_id,
       (cutoff::DATE - (max(invoice_date) FILTER (invoice_date < cutoff))::DATE)::INTEGER
           AS recency_days,
       count(DISTINCT invoice_id) FILTER (invoice_date < cutoff) AS frequency,
       {sql.money_sum_sql("CASE WHEN invoice_date < cutoff THEN quantity * price END")} AS monetary,
       (max(invoice_date) <= cutoff)::INTEGER AS churned
FROM cutoffs JOIN customer_lines ON invoice_date <= cutoff + INTERVAL 90 DAY
GROUP BY cutoff, customer_id
HAVING min(invoice_date) < cutoff
"""


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, exactly stratified 80/20 split with balanced training weights."""
    return split.stratified_split(
        materialize(_labels(spark, data_dir))
    ).with_class_weights()


def churn_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for the predicted labels stored in the CRM."""
    predictions_df = _labelled_crm_scores(spark, data_dir).filter(
        col("churn_label").isin(0, 1)
    )
    return evaluation.classification_report(predictions_df)


CHURN_PREDICTION_REPORT_SQL = f"""
WITH {sql.LABELLED_CTE},
pairs AS (
    SELECT churned, churn_label FROM labelled JOIN crm_scores USING (customer_id)
    WHERE churn_label IN (0, 1)
),
rates AS (
    SELECT label::VARCHAR AS entry,
           coalesce(avg((churned = label)::INTEGER) FILTER (churn_label = label), 0) AS p,
           coalesce(avg((churn_label = label)::INTEGER) FILTER (churned = label), 0) AS r,
           count(*) FILTER (churned = label) AS n
    FROM (VALUES (0), (1)) classes(label) LEFT JOIN pairs ON label IN (churned, churn_label)
    GROUP BY label
),
classes AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM rates)
SELECT entry, p AS precision_rate, r AS recall_rate, f AS f1, n AS support FROM classes
UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
                 sum(f * n) / greatest(sum(n), 1), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'accuracy', hits, hits, hits, n FROM (
    SELECT coalesce(avg((churned = churn_label)::INTEGER), 0) AS hits, count(*) AS n FROM pairs
)
"""


def score_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CRM probabilities with observed churn per score bin to assess ranking quality."""
    return evaluation.calibration_table(_labelled_crm_scores(spark, data_dir))


SCORE_CALIBRATION_TABLE_SQL = f"""
WITH {sql.LABELLED_CTE},
pairs AS (
    SELECT churned, churn_probability FROM labelled JOIN crm_scores USING (customer_id)
    WHERE churn_probability BETWEEN 0 AND 1
)
SELECT least(floor(churn_probability * 10), 9)::INTEGER AS band, count(*) AS customers,
       sum(churned)::BIGINT AS churners, avg(churn_probability) AS mean_probability,
       avg(churned) AS churn_rate,
       avg(churned) / nullif((SELECT avg(churned) FROM pairs), 0) AS lift
FROM pairs
GROUP BY band
"""
