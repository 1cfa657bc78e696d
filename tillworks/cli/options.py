"""CLI options and the context that resolves them to tables, directories and topics."""

import os
from argparse import Namespace
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import JobError
from tillworks.functions.masks import MASKS, Mask
from tillworks.ml.model import CALIBRATION_BINS
from tillworks.operators import accounts, features, reconcile
from tillworks.plans.crm import ScoreTable
from tillworks.queries.catalog import all_queries
from tillworks.sources import files
from tillworks.sources.csv_files import LandingZone, read_inferred_csv
from tillworks.sources.jdbc import JdbcTable
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.tables import Table
from tillworks.sources.topics import FileTopic, KafkaTopic, Topic
from tillworks.streaming import jobs, live_tables, runner

ORDER_STREAM_JOBS = {
    "order-metrics": jobs.start_order_metrics,
    "daily-metrics": live_tables.DAILY_METRICS.start,
    "invoice-totals": live_tables.INVOICE_TOTALS.start,
    "arrival-lag": live_tables.ARRIVAL_LAG.start,
    "customer-features": live_tables.CUSTOMER_FEATURES.start,
    "decode": jobs.start_order_decoding,
    "dedup": jobs.start_order_dedup,
    "silver": jobs.start_silver_feed,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_KWARGS = dict(type=_parse_key_value, nargs="+", default=())
OPTIONS = {
    "--lake": dict(required=True, help="root folder of the lakehouse"),
    "--format": dict(
        default="parquet", help="file format of silver and gold, such as orc"
    ),
    "--history": dict(help="invoice lines loaded before this lakehouse, read in place"),
    "--history-format": dict(
        default="parquet", help="format of --history, such as delta"
    ),
    "--landing": dict(
        required=True, help="folder with one ds=YYYY-MM-DD folder per run date"
    ),
    "--single-line": dict(
        action="store_true", help="no field holds a line break; skip that scan"
    ),
    "--date": dict(
        type=date.fromisoformat, nargs="+", help="run dates (default: today)"
    ),
    "--new-lines-only": dict(
        action="store_true", help="skip lines that silver already holds"
    ),
    "--stop-on-refusal": dict(
        action="store_true", help="don't train if a file is refused"
    ),
    "--exports": dict(required=True, help="Parquet table of the exports' text lines"),
    "--catalog": dict(
        required=True, help="Parquet table of products and their categories"
    ),
    "--accounts": dict(required=True, help="Parquet table of the CRM's accounts"),
    "--updates": dict(required=True, help="Parquet table of corrections to accounts"),
    "--requests": dict(
        required=True, help="Parquet folder where prediction requests arrive"
    ),
    "--holdout-days": dict(
        type=int, default=features.HOLDOUT_DAYS, help="age of the cutoff"
    ),
    "--horizon-days": dict(
        type=int, default=features.HORIZON_DAYS, help="silence that is churn"
    ),
    "--bins": dict(
        type=int, default=CALIBRATION_BINS, help="ranges of score to calibrate on"
    ),
    "--current": dict(
        action="store_true", help="score customers as of now, not of the cutoff"
    ),
    "--crm-url": dict(help="JDBC URL of the CRM (default: a table in the lakehouse)"),
    "--crm-table": dict(
        default="churn_scores", help="name of the score table in the CRM"
    ),
    "--tolerance": dict(
        type=float, default=reconcile.REVENUE_TOLERANCE, help="gap that is drift"
    ),
    "--topic": dict(
        required=True, help="topic name with --brokers, otherwise a folder"
    ),
    "--brokers": dict(help="Kafka bootstrap servers"),
    "--interval": dict(default=runner.REFRESH_INTERVAL, help="time between refreshes"),
    "--catch-up": dict(
        action="store_true", help="work off the waiting messages, then stop"
    ),
    "--data": dict(required=True, help="folder of source extracts"),
    "--output": dict(
        help="new Parquet folder for the result (default: print its first rows)"
    ),
    "--models": dict(required=True, help="TOML file of SQL models"),
    "--source": dict(
        **_KEY_VALUE_KWARGS,
        metavar="NAME=PATH",
        help="Parquet tables or CSV files to read",
    ),
    "--parameter": dict(
        **_KEY_VALUE_KWARGS, metavar="NAME=VALUE", help="values for :name in the models"
    ),
    "--database": dict(
        default="default", help="database of the catalog that gets the view"
    ),
    "--mask": dict(
        **_KEY_VALUE_KWARGS, metavar="COLUMN=MASK", help=f"one of {', '.join(MASKS)}"
    ),
    "view": dict(help="name of the view"),
    "table": dict(help="name of a gold table"),
    "job": dict(
        choices=[*ORDER_STREAM_JOBS, "order-volume"], help="the table to keep current"
    ),
    "name": dict(choices=all_queries(), metavar="NAME", help="one of: %(choices)s"),
}
LAKE_OPTIONS = ("--lake", "--format")
SILVER_OPTIONS = (*LAKE_OPTIONS, "--history", "--history-format")
LANDING_OPTIONS = ("--landing", "--single-line", "--date")
CRM_OPTIONS = ("--crm-url", "--crm-table")
TOPIC_OPTIONS = ("--topic", "--brokers")
TRIGGER_OPTIONS = ("--interval", "--catch-up")

# Read credentials from the environment to keep them out of process listings and logs.
_CRM_CREDENTIAL_ENV_VARS = {
    "user": "TILLWORKS_CRM_USER",
    "password": "TILLWORKS_CRM_PASSWORD",
}


@dataclass
class CommandContext:
    """The Spark session, parsed arguments and resolved resources for one command invocation."""

    spark: SparkSession
    args: Namespace

    def read(self, path: str, schema: str) -> DataFrame:
        """Read the Parquet table at `path`, failing if it is missing."""
        files.require(self.spark, path, "table")
        return self.spark.read.schema(schema).parquet(path)

    @cached_property
    def lake(self) -> Lakehouse:
        """The lakehouse, with the `--history` table included in silver if provided."""
        history_df = None
        if path := getattr(self.args, "history", None):
            files.require(self.spark, path, "history")
            history_df = self.spark.read.load(path, self.args.history_format)
        return Lakehouse(self.spark, self.args.lake, history_df, self.args.format)

    @property
    def landing(self) -> LandingZone:
        """The landing zone for source files."""
        return LandingZone(self.spark, self.args.landing, not self.args.single_line)

    @cached_property
    def run_dates(self) -> list[date]:
        """The requested run dates, defaulting to today."""
        return self.args.date or [date.today()]

    @property
    def topic(self) -> Topic:
        """The order topic, backed by Kafka or a directory."""
        if self.args.brokers:
            return KafkaTopic(self.spark, self.args.brokers, self.args.topic)
        return FileTopic(self.spark, self.args.topic)

    @property
    def interval(self) -> str | None:
        """The trigger interval for streaming jobs."""
        return runner.CATCH_UP if self.args.catch_up else self.args.interval

    @property
    def masking_policy(self) -> dict[str, Mask]:
        """The analyst masking policy, extended or overridden by `--mask`."""
        if unknown_masks := sorted({mask for _, mask in self.args.mask} - set(MASKS)):
            raise JobError(f"there are no such masks: {', '.join(unknown_masks)}")
        return {
            **accounts.ANALYST_MASKING_POLICY,
            **{column: MASKS[mask] for column, mask in self.args.mask},
        }

    @property
    def sources(self) -> dict[str, DataFrame]:
        """The source tables for SQL models, keyed by name. CSV schemas are inferred."""

        def read_source(path: str) -> DataFrame:
            files.require(self.spark, path, "table")
            is_csv = path.endswith(".csv")
            return (
                read_inferred_csv(self.spark, path)
                if is_csv
                else Table(self.spark, path).read()
            )

        return {name: read_source(path) for name, path in self.args.source}

    @property
    def score_table(self) -> ScoreTable:
        """The CRM score table: over JDBC if `--crm-url` is set, otherwise in the lakehouse."""
        lake_table = self.lake.crm_scores
        url = self.args.crm_url
        if not url:
            return lake_table
        credentials = {
            key: os.environ[name]
            for key, name in _CRM_CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return JdbcTable(
            self.spark,
            url,
            self.args.crm_table,
            lake_table.schema,
            lake_table.keys,
            credentials,
        )
