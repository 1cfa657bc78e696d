"""Queries that load the CRM score table and report on it for downstream teams."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import features, scores
from tillworks.plans import crm
from tillworks.plans.daily import run_daily_batch
from tillworks.plans.training import train_churn_model
from tillworks.queries.inputs import landing_zone, silver_lake, silver_lines
from tillworks.sources.extracts import read_extract
from tillworks.sources.lakehouse import Lakehouse

_LATEST_SCORES = """
latest AS (
    SELECT * FROM score_batches
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC) = 1
)"""


def _crm_lake(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse with historical silver loads and a copy of the CRM score table."""
    lake = silver_lake(spark, data_dir)
    lake.crm_scores.create_if_absent(read_extract(spark, data_dir, "crm_scores"))
    return lake


def _stored_and_pending_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stored_df = read_extract(spark, data_dir, "crm_scores")
    return stored_df, read_extract(spark, data_dir, "score_batches")


def churn_score_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the saved model's scores for all customers and return the CRM score table."""
    lake = _crm_lake(spark, data_dir)
    crm.push_scores(lake, lake.crm_scores, train_churn_model(lake).customers)
    return lake.crm_scores.read()


def churn_scores_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all customers with the saved model, using current (not holdout-cutoff) features."""
    lake = silver_lake(spark, data_dir)
    train_churn_model(lake)
    return crm.score_customers(lake, features.current_rfm(lake.silver.lines()))


def daily_landing_to_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily batch for all landing files and return the CRM score table."""
    lake = _crm_lake(spark, data_dir)
    landing = landing_zone(spark, data_dir)
    run_daily_batch(lake, landing, landing.run_dates(), lake.crm_scores)
    return lake.crm_scores.read()


def crm_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending scoring runs, oldest first, and return the CRM score table."""
    lake = _crm_lake(spark, data_dir)
    crm.upsert_runs(lake.crm_scores, read_extract(spark, data_dir, "score_batches"))
    return lake.crm_scores.read()


CRM_SCORE_UPSERT_SQL = f"""
WITH {_LATEST_SCORES}
SELECT * FROM latest UNION ALL SELECT * FROM crm_scores ANTI JOIN latest USING (customer_id)
"""


def score_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and predicted churners in the CRM score table and in each pending run."""
    return scores.summarize_runs(*_stored_and_pending_scores(spark, data_dir))


_SUMMARY = """max(scored_at) AS scored_at, count(*) AS customers,
       count(*) FILTER (churn_label = 1) AS predicted_churners,
       count(*) FILTER (churn_label IS NULL) AS unlabelled,
       avg(churn_probability) AS mean_probability"""

SCORE_RUN_SUMMARY_SQL = f"""
SELECT 0 AS run_no, {_SUMMARY} FROM crm_scores
UNION ALL
SELECT (row_number() OVER (ORDER BY runs.scored_at))::INTEGER, {_SUMMARY}
FROM (SELECT DISTINCT * FROM score_batches) runs
GROUP BY runs.scored_at
"""


def score_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pending run's drift (PSI) from the stored CRM scores before it is upserted."""
    return scores.score_drift(*_stored_and_pending_scores(spark, data_dir))


_BAND = """CASE WHEN churn_probability BETWEEN 0 AND 1
    THEN least(floor(churn_probability * 10), 9) ELSE 10 END"""

SCORE_DRIFT_REPORT_SQL = f"""
WITH stored AS (
    SELECT band, (count(customer_id) + 0.5) / sum(count(customer_id) + 0.5) OVER () AS old
    FROM range(11) bands(band) LEFT JOIN crm_scores ON band = {_BAND}
    GROUP BY band
),
runs AS (
    SELECT scored_at, band, count(customer_id) AS size,
           (size + 0.5) / sum(size + 0.5) OVER (PARTITION BY scored_at) AS new
    FROM (SELECT DISTINCT scored_at, unnest(range(11)) AS band FROM score_batches)
    LEFT JOIN (SELECT DISTINCT *, {_BAND} AS band FROM score_batches) USING (scored_at, band)
    GROUP BY scored_at, band
)
SELECT scored_at, sum(size)::BIGINT AS customers,
       sum((new - old) * ln(new / old)) AS stability_index, stability_index >= 0.25 AS drifted
FROM runs JOIN stored USING (band)
GROUP BY scored_at
"""


def crm_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that the pending runs would insert into the CRM or relabel."""
    return scores.label_changes(*_stored_and_pending_scores(spark, data_dir))


CRM_SCORE_CHANGES_SQL = f"""
WITH {_LATEST_SCORES}
SELECT n.customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'new' WHEN n.churn_label = 1 THEN 'at_risk'
            WHEN n.churn_label = 0 THEN 'recovered' ELSE 'unlabelled' END AS change_kind,
       o.churn_label AS old_label, n.churn_label AS new_label,
       o.churn_probability AS old_probability, n.churn_probability AS new_probability, n.scored_at
FROM latest n LEFT JOIN crm_scores o ON n.customer_id = o.customer_id
WHERE o.customer_id IS NULL OR n.churn_label IS DISTINCT FROM o.churn_label
"""


def crm_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most likely churners per country, with their lifetime revenue."""
    return scores.priority_list(
        read_extract(spark, data_dir, "crm_scores"),
        read_extract(spark, data_dir, "crm_customers"),
        silver_lines(spark, data_dir),
    )


CRM_PRIORITY_LIST_SQL = """
WITH spend AS (
    SELECT customer_id, sum(quantity * price) AS revenue FROM retail_transactions GROUP BY ALL
),
candidates AS (
    SELECT coalesce(country, 'unknown') AS country, customer_id, churn_probability,
           round(coalesce(revenue, 0), 4) AS lifetime_revenue
    FROM crm_scores LEFT JOIN crm_customers USING (customer_id) LEFT JOIN spend USING (customer_id)
    WHERE churn_label = 1 AND churn_probability IS NOT NULL
)
SELECT country,
       (row_number() OVER (
           PARTITION BY country ORDER BY churn_probability DESC, lifetime_revenue DESC, customer_id
       ))::INTEGER AS place,
       customer_id, churn_probability, lifetime_revenue
FROM candidates
QUALIFY place <= 100
"""
