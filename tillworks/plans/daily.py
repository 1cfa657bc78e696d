"""Daily batch pipelines from landing files to CRM churn scores and the gold star schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillworks.plans import gold, ingest
from tillworks.plans.crm import ScoreTable, push_scores
from tillworks.plans.training import train_churn_model
from tillworks.sources.csv_files import LandingZone
from tillworks.sources.lakehouse import Lakehouse


def run_daily_batch(
    lake: Lakehouse,
    landing: LandingZone,
    run_dates: Sequence[date],
    crm: ScoreTable,
    new_lines_only: bool = False,
    stop_on_refusal: bool = False,
) -> ingest.LoadResult:
    """Validate, snapshot and conform each date's file, then retrain, score and update the CRM.

    A failed stage raises, so downstream stages do not run. Every stage is idempotent, so an
    interrupted run can be rerun without appending any date twice. A missing or rejected file loads
    nothing; with `stop_on_refusal` it also raises before the model and the CRM are updated.
    """
    load_result = ingest.load_valid_files(lake, landing, run_dates, new_lines_only)
    if stop_on_refusal:
        ingest.raise_if_rejected(load_result.refused)
    training_result = train_churn_model(lake)
    # Reuse the features materialized during training to avoid another scan of silver.
    push_scores(lake, crm, training_result.customers)
    return load_result


def load_date_to_gold(
    lake: Lakehouse, landing: LandingZone, run_date: date, catalog: DataFrame
) -> None:
    """Validate and snapshot a date's file, merge new lines into silver and update the star schema.

    A missing or rejected file raises before any layer changes. Rerun the same date to complete a
    run that was interrupted between stages.
    """
    ingest.validate_landing_files(landing, [run_date])
    ingest.snapshot_to_bronze(lake, landing, [run_date])
    ingest.merge_snapshots(lake, [run_date])
    gold.update_star(lake, catalog, [run_date])
