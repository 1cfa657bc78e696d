"""Reverse ETL: sync churn scores to the CRM's score table."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillworks.errors import DataQualityError
from tillworks.functions.times import timestamp_literal, utc_now
from tillworks.ml.model import ChurnModel
from tillworks.operators import features
from tillworks.reporting import log
from tillworks.schemas import SCORE_SCHEMA
from tillworks.sources.frames import cast_to_schema, materialize
from tillworks.sources.lakehouse import Lakehouse


class ScoreTable(Protocol):
    """The CRM table with one score per customer: a `JdbcTable` or a `CopyOnWriteTable`."""

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist."""

    def upsert(self, rows: DataFrame) -> None:
        """Update matched customers and insert new ones, without deleting any."""

    def count(self) -> int:
        """Return the row count."""


def upsert_runs(crm: ScoreTable, runs: DataFrame) -> None:
    """Upsert pending scoring runs, one per `scored_at`, in chronological order.

    Exact duplicates are dropped. A run with a null key or conflicting rows for one key is rejected
    before any of it is written, and blocks all later runs.
    """
    scores = materialize(runs.distinct())
    is_invalid = col("customer_id").isNull() | (col("count") > 1)
    key_counts = scores.groupBy("scored_at", "customer_id").count()
    run_stats = (
        key_counts.groupBy("scored_at")
        .agg(F.count("*"), count_if(is_invalid))
        .collect()
    )
    if any(row.scored_at is None for row in run_stats):
        raise DataQualityError("scoring runs refused: some rows have no scored_at")
    crm.create_if_absent()
    for scored_at, customer_count, invalid_count in sorted(run_stats):
        if invalid_count:
            raise DataQualityError(
                f"run of {scored_at} refused: {invalid_count} ids are null or scored twice"
            )
        crm.upsert(scores.filter(col("scored_at") == timestamp_literal(scored_at)))
        log.info("Upserted %d scores of the run of %s", customer_count, scored_at)
    log.info("The score table has %d rows", crm.count())


def score_customers(
    lake: Lakehouse,
    customers: DataFrame | None = None,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Score customers' RFM features with the saved model and cast the result to the CRM schema.

    Defaults to all silver customers as of the training cutoff. Pass the output of
    `features.current_rfm` to score their current features. Raises `DataQualityError` if a
    frequency overflows the CRM's 32-bit column.
    """
    model = ChurnModel.load(lake.spark, lake.churn_model_path)
    if customers is None:
        lines = lake.silver.lines()
        customers = features.rfm_features(lines, features.get_holdout_cutoff(lines))
    scores = materialize(model.score(customers.select("customer_id", *features.RFM)))
    is_churner = col("churn_label") == 1
    is_overflow = col("frequency") >= 2**31
    counts = scores.agg(F.count("*"), count_if(is_churner), count_if(is_overflow))
    scored_count, churn_count, overflow_count = counts.first()
    if overflow_count:
        example_id = scores.filter(is_overflow).first().customer_id
        raise DataQualityError(
            f"{overflow_count} frequencies exceed the CRM's 32 bits, as for {example_id!r}"
        )
    log.info(
        "Scored %d customers, of whom %d are predicted to churn",
        scored_count,
        churn_count,
    )
    return cast_to_schema(
        scores.withColumn("scored_at", timestamp_literal(scored_at or utc_now())),
        SCORE_SCHEMA,
    )


def push_scores(
    lake: Lakehouse, crm: ScoreTable, customers: DataFrame | None = None
) -> None:
    """Score customers (all by default) with the saved model and upsert the scores into the CRM."""
    scores = score_customers(lake, customers)
    crm.create_if_absent()
    crm.upsert(scores)
