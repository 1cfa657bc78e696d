"""Subcommand handlers. Each handler's docstring is used as its help text."""

from collections.abc import Callable, Sequence

from tillworks import schemas
from tillworks.cli.options import (
    CRM_OPTIONS,
    LAKE_OPTIONS,
    LANDING_OPTIONS,
    ORDER_STREAM_JOBS,
    SILVER_OPTIONS,
    TOPIC_OPTIONS,
    TRIGGER_OPTIONS,
    CommandContext,
)
from tillworks.operators import drift, features, quality
from tillworks.operators.events import decode_orders
from tillworks.plans import crm, customers, exports, gold, ingest, sql_models, training
from tillworks.plans.daily import load_date_to_gold, run_daily_batch
from tillworks.plans.product_totals import MonthlyProductTotals
from tillworks.queries.catalog import all_queries
from tillworks.reporting import log_table, require_all_passed
from tillworks.sources import files
from tillworks.sources.topics import stream_parquet
from tillworks.streaming import jobs, live_tables, runner

Job = Callable[[CommandContext], None]

COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = (job, options)
        return job

    return register


@_command(
    "daily",
    *SILVER_OPTIONS,
    *LANDING_OPTIONS,
    *CRM_OPTIONS,
    "--new-lines-only",
    "--stop-on-refusal",
)
def _run_daily(call: CommandContext) -> None:
    """Validate and load the landing files, retrain the churn model and update the CRM."""
    flags = call.args.new_lines_only, call.args.stop_on_refusal
    result = run_daily_batch(
        call.lake, call.landing, call.run_dates, call.score_table, *flags
    )
    ingest.raise_if_rejected(result.refused)


@_command("daily-star", *SILVER_OPTIONS, *LANDING_OPTIONS, "--catalog")
def _run_daily_star(call: CommandContext) -> None:
    """Load the landing files in date order through bronze and silver into the star schema."""
    catalog_df = call.read(call.args.catalog, schemas.PRODUCT_SCHEMA)
    for run_date in sorted(call.run_dates):
        load_date_to_gold(call.lake, call.landing, run_date, catalog_df)


@_command("check-landing", *LANDING_OPTIONS)
def _check_landing(call: CommandContext) -> None:
    """Report landing file validation results and fail if any file is missing or invalid."""
    ingest.validate_landing_files(call.landing, call.run_dates)


@_command("snapshot", *LAKE_OPTIONS, *LANDING_OPTIONS)
def _snapshot(call: CommandContext) -> None:
    """Store the landing files unchanged in bronze."""
    ingest.snapshot_to_bronze(call.lake, call.landing, call.run_dates)


@_command("quarantine", *LAKE_OPTIONS, *LANDING_OPTIONS)
def _quarantine(call: CommandContext) -> None:
    """Split the landing files into valid rows and quarantined rows with rejection reasons."""
    raw_df = call.landing.read_dates(call.run_dates)
    ingest.quarantine_invalid_rows(call.lake, raw_df, call.run_dates)


@_command("load-silver", *SILVER_OPTIONS, "--date", "--new-lines-only")
def _load_silver(call: CommandContext) -> None:
    """Cast the bronze snapshots for the run dates to typed columns and load them into silver."""
    if call.args.new_lines_only:
        ingest.merge_snapshots(call.lake, call.run_dates)
    else:
        ingest.load_silver(call.lake, call.run_dates)


@_command("check-silver", *LAKE_OPTIONS, "--date")
def _check_silver(call: CommandContext) -> None:
    """Fail unless the silver loads for the run dates pass the quality checks required for gold."""
    silver_df = call.lake.silver.daily.read_dates(call.run_dates)
    report_df = quality.quality_report(silver_df, quality.silver_rules(), by=["ds"])
    require_all_passed("Silver rules", report_df.collect(), "success")


@_command("trace-loads", *LAKE_OPTIONS, *LANDING_OPTIONS)
def _report_load_counts(call: CommandContext) -> None:
    """Report how many rows from each landing file were loaded into bronze and silver."""
    counts_df = ingest.audit_load_counts(call.lake, call.landing, call.run_dates)
    log_table("Rows by layer", sorted(counts_df.collect()))


@_command("rebuild-silver", *LAKE_OPTIONS)
def _rebuild_silver(call: CommandContext) -> None:
    """Rebuild the daily silver loads from all of bronze, deduplicating across snapshots."""
    ingest.rebuild_silver(call.lake)


@_command("load-exports", *LAKE_OPTIONS, "--exports")
def _load_exports(call: CommandContext) -> None:
    """Load export lines that match the schema into silver and quarantine the rest."""
    lines_df = call.read(call.args.exports, schemas.EXPORT_LINE_SCHEMA)
    exports.enforce_schema(call.lake, drift.ExportFiles(lines_df))


@_command("refresh-star", *SILVER_OPTIONS, "--catalog")
def _refresh_star(call: CommandContext) -> None:
    """Rebuild the dimensions, the order fact table and the monthly mart from silver."""
    gold.refresh_star(call.lake, call.read(call.args.catalog, schemas.PRODUCT_SCHEMA))


@_command("check-star", *LAKE_OPTIONS)
def _check_star(call: CommandContext) -> None:
    """Fail unless the stored fact and dimension tables pass the integrity checks."""
    require_all_passed(
        "Star integrity", gold.check_star_integrity(call.lake).collect(), "success"
    )


@_command("build-models", *LAKE_OPTIONS, "--models", "--source", "--parameter")
def _build_models(call: CommandContext) -> None:
    """Build SQL models in dependency order, and fail unless their keys pass all tests."""
    models = sql_models.load_models(call.args.models)
    sql_models.build_models(call.lake, models, call.sources, dict(call.args.parameter))
    if any(model.key for model in models):
        require_all_passed(
            "Model tests",
            sql_models.check_models(call.lake, models).collect(),
            "passed",
        )


@_command("create-view", "table", *LAKE_OPTIONS, "--database")
def _create_view(call: CommandContext) -> None:
    """Create a catalog view over a gold table's current rows for dashboards to query."""
    gold.get_table(call.lake, call.args.table).create_view(
        call.args.table, call.args.database
    )


@_command("publish-mart", "view", *SILVER_OPTIONS, "--database", "--mask")
def _publish_mart(call: CommandContext) -> None:
    """Publish a masked view of accounts and their sales to the catalog for analysts."""
    policy = call.masking_policy
    customers.publish_customer_mart(
        call.lake, call.args.view, call.args.database, policy
    )


@_command("refresh-totals", *SILVER_OPTIONS, "--date")
def _refresh_totals(call: CommandContext) -> None:
    """Update the monthly product totals for the months affected by the run dates' loads."""
    totals = MonthlyProductTotals(call.lake)
    totals.create_if_absent()
    totals.apply(call.run_dates)


@_command("reconcile", *LAKE_OPTIONS, "--tolerance")
def _reconcile(call: CommandContext) -> None:
    """Recompute the daily totals from bronze and use them to correct the live metrics."""
    gold.reconcile_live_totals(
        call.lake, gold.refresh_daily_sales(call.lake), call.args.tolerance
    )


@_command("merge-accounts", *LAKE_OPTIONS, "--accounts", "--updates")
def _merge_accounts(call: CommandContext) -> None:
    """Merge corrections into the account table and the account history."""
    accounts_df = call.read(call.args.accounts, schemas.ACCOUNT_SCHEMA)
    updates_df = call.read(call.args.updates, schemas.ACCOUNT_UPDATE_SCHEMA)
    customers.import_accounts(call.lake, accounts_df)
    customers.merge_corrections(call.lake, updates_df)
    history = customers.AccountHistory(call.lake)
    history.start_from(accounts_df)
    history.merge(updates_df)


@_command("train", *SILVER_OPTIONS, "--holdout-days", "--horizon-days")
def _train(call: CommandContext) -> None:
    """Train, evaluate and save the churn model, replacing the previous one."""
    training.train_churn_model(
        call.lake, call.args.holdout_days, call.args.horizon_days
    )


@_command("calibrate", *SILVER_OPTIONS, "--bins")
def _calibrate(call: CommandContext) -> None:
    """Train and save a churn model with calibrated probabilities."""
    training.train_calibrated_model(call.lake, call.args.bins)


@_command("push-scores", *SILVER_OPTIONS, *CRM_OPTIONS, "--current")
def _upsert_scores(call: CommandContext) -> None:
    """Score all customers with the saved model and upsert the scores into the CRM."""
    features_df = (
        features.current_rfm(call.lake.silver.lines()) if call.args.current else None
    )
    crm.push_scores(call.lake, call.score_table, features_df)


@_command("publish", *LANDING_OPTIONS, *TOPIC_OPTIONS)
def _publish_orders(call: CommandContext) -> None:
    """Publish landing file rows to the order topic as JSON events."""
    ingest.publish_orders(call.landing, call.run_dates, call.topic)


@_command("stream", "job", *SILVER_OPTIONS, *TOPIC_OPTIONS, *TRIGGER_OPTIONS)
def _stream(call: CommandContext) -> None:
    """Stream updates from the order topic to one table until stopped."""
    if start_query := ORDER_STREAM_JOBS.get(call.args.job):
        runner.await_queries(
            start_query(
                call.lake, decode_orders(call.topic.stream()), interval=call.interval
            )
        )
    else:
        runner.await_queries(
            jobs.start_order_volume(call.lake, call.topic, call.interval)
        )


@_command(
    "stream-dashboard", *LAKE_OPTIONS, "--catalog", *TOPIC_OPTIONS, *TRIGGER_OPTIONS
)
def _stream_dashboard(call: CommandContext) -> None:
    """Stream updates to the four operations dashboard tables until stopped."""
    orders_df = decode_orders(call.topic.stream())
    catalog_df = call.read(call.args.catalog, schemas.PRODUCT_SCHEMA)
    runner.await_queries(
        *jobs.start_dashboard(call.lake, orders_df, catalog_df, call.interval)
    )


@_command(
    "stream-categories", *LAKE_OPTIONS, "--catalog", *TOPIC_OPTIONS, *TRIGGER_OPTIONS
)
def _stream_categories(call: CommandContext) -> None:
    """Aggregate revenue from the order stream by hour and product category until stopped."""
    orders_df = decode_orders(call.topic.stream())
    catalog_df = call.read(call.args.catalog, schemas.PRODUCT_SCHEMA)
    query = live_tables.CATEGORY_REVENUE.start(
        call.lake, orders_df, catalog_df, interval=call.interval
    )
    runner.await_queries(query)


@_command("answer-requests", *LAKE_OPTIONS, "--requests", *TRIGGER_OPTIONS)
def _serve_predictions(call: CommandContext) -> None:
    """Serve incoming prediction requests with the saved model until stopped."""
    files.require(call.spark, call.args.requests, "request folder")
    requests_df = stream_parquet(call.spark, call.args.requests, schemas.REQUEST_SCHEMA)
    runner.await_queries(
        jobs.start_prediction_serving(call.lake, requests_df, call.interval)
    )


@_command("serving-figures", *LAKE_OPTIONS, *TRIGGER_OPTIONS)
def _stream_serving_metrics(call: CommandContext) -> None:
    """Aggregate hourly metrics for served prediction requests until stopped."""
    runner.await_queries(jobs.start_serving_metrics(call.lake, call.interval))


@_command("query", "name", "--data", "--output")
def _run_query(call: CommandContext) -> None:
    """Run a named query over a directory of source extracts."""
    result_df = all_queries()[call.args.name](call.spark, call.args.data)
    if call.args.output:
        result_df.write.parquet(call.args.output)
    else:
        result_df.show()
