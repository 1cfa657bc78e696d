"""End-to-end CLI tests that simulate scheduled runs against one lakehouse over two days."""

import json
import shlex
from datetime import date
from pathlib import Path

import pytest

from tests.builders import parse_timestamp, make_df, make_raw_line, write_landing_file
from tests.compare import assert_same_rows, run_sql
from tillworks.cli import main
from tillworks.ml.model import ChurnModel
from tillworks.operators.features import RFM
from tillworks.plans import customers, ingest
from tillworks.plans.product_totals import MonthlyProductTotals
from tillworks.queries.customers import CUSTOMER_CORRECTION_MERGE_SQL
from tillworks.queries.dashboards import MONTHLY_REVENUE_SQL
from tillworks.queries.warehouse import GOLD_STAR_REFRESH_SQL
from tillworks.schemas import PRODUCT_SCHEMA, REQUEST_SCHEMA, SCORE_SCHEMA
from tillworks.sources.jdbc import JdbcTable
from tillworks.streaming import jobs, live_tables


@pytest.fixture
def run(lake, tmp_path, data_dirs):
    landing = tmp_path / "landing"
    old_sales = [
        make_raw_line(invoice="1", invoicedate="2025-01-05 10:00:00", customer_id=c)
        for c in "79"
    ]
    write_landing_file(landing, date(2025, 11, 25), [*old_sales, make_raw_line()])
    write_landing_file(
        landing,
        date(2025, 11, 26),
        [make_raw_line(), make_raw_line(invoice="1002", customer_id="8")],
    )
    write_landing_file(landing, date(2025, 11, 27), [make_raw_line(invoice=None)])
    placeholders = {
        "lake": f"--lake {lake.root}",
        "landing": f"--landing {landing}",
        "topic": f"--topic {tmp_path}/topic",
        "data": data_dirs["odd"],
        "tmp": tmp_path,
    }

    def run_command(command: str, status: int = 0) -> None:
        assert main(shlex.split(command.format(**placeholders))) == status

    return run_command


def test_rejected_or_missing_input_exits_with_error(run, caplog):
    run("check-landing {landing} --date 2025-11-25")
    run("check-landing {landing} --date 2025-11-27", status=1)
    assert "2025-11-27 is refused: the file breaks invoice_present" in caplog.text
    run("snapshot {lake} {landing}", status=1)
    assert f"ds={date.today()}" in caplog.text
    run("push-scores {lake}", status=1)
    run("reconcile {lake}", status=1)
    run("stream order-metrics {lake} {topic}", status=1)


def test_pipeline_updates_crm_and_serves_predictions(spark, run, lake, tmp_path):
    # Use an in-memory database, which opens no port.
    url = "jdbc:derby:memory:command_line;create=true"
    crm = JdbcTable(spark, url, "churn_scores", SCORE_SCHEMA, ["customer_id"])
    run(
        "daily {lake} {landing} --date 2025-11-25 2025-11-26 2025-11-27 --crm-url "
        + url,
        status=1,
    )
    assert_same_rows(
        crm.read().select("customer_id", "frequency"), [("7", 1), ("9", 1)]
    )
    run("push-scores {lake} --current --crm-url " + url)
    assert_same_rows(
        crm.read().select("customer_id", "frequency"), [("7", 2), ("8", 1), ("9", 1)]
    )

    valid_body = json.dumps({"recency_days": 1, "frequency": 2, "monetary": 30})
    for request_id, body in enumerate([valid_body, "{"]):
        request = {
            "request_id": request_id,
            "received_at": parse_timestamp("2025-11-27 09:30"),
            "body": body,
        }
        make_df(spark, REQUEST_SCHEMA, [request]).write.parquet(
            str(tmp_path / "requests"), mode="append"
        )
        run("answer-requests {lake} --requests {tmp}/requests --catch-up")
    run("serving-figures {lake} --catch-up")
    score = crm.read().filter("customer_id = '7'").first()
    assert live_tables.SERVING_METRICS.table(lake).read().collect() == [
        (
            parse_timestamp("2025-11-27 09:00"),
            2,
            1,
            score.churn_label,
            score.churn_probability,
        )
    ]


def test_individual_stages_load_landing_files_to_gold(run, lake, caplog):
    for run_date in ("2025-11-25", "2025-11-26"):
        run("snapshot {lake} {landing} --date " + run_date)
        run("load-silver {lake} --new-lines-only --date " + run_date)
        run("check-silver {lake} --date " + run_date)
        run("refresh-totals {lake} --date " + run_date)
    run("trace-loads {lake} {landing} --date 2025-11-25 2025-11-26")
    statuses = [row.split()[-1] for row in caplog.messages[-1].splitlines()[2:]]
    assert statuses == ["complete", "silver_differs"]
    assert_same_rows(
        MonthlyProductTotals(lake).read(),
        [
            (date(2025, 1, 1), "P1", 2, 1, 4, 20.0),
            (date(2025, 11, 1), "P1", 2, 2, 4, 20.0),
        ],
    )


def test_reconcile_corrects_metrics_after_duplicate_publish(run, lake):
    for _ in range(2):
        run("publish {landing} {topic} --date 2025-11-26")
    run("stream order-metrics {lake} {topic} --catch-up")
    run("stream daily-metrics {lake} {topic} --catch-up")
    assert jobs.order_metrics_table(lake).read().collect() == [(2, 40.0, 8)]
    run(
        "stream-categories {lake} {topic} --catalog {data}/product_catalog.parquet --catch-up"
    )
    categories_df = live_tables.CATEGORY_REVENUE.table(lake).read()
    assert categories_df.collect() == [
        (parse_timestamp("2025-11-24 10:00"), "unknown", 4, 8, 40.0)
    ]
    run("snapshot {lake} {landing} --date 2025-11-26")
    run("reconcile {lake}")
    corrected_df = live_tables.DAILY_METRICS.table(lake).read()
    assert corrected_df.collect() == [(date(2025, 11, 24), 2, 20.0, 4, (2, 40.0))]


def test_uses_existing_table_as_silver_history(run, lake, data_dirs):
    silver_options = "{lake} --history {data}/retail_transactions.parquet"
    run("check-star {lake}", status=1)
    run("refresh-star --catalog {data}/product_catalog.parquet " + silver_options)
    run("check-star {lake}")
    _, expected = run_sql(GOLD_STAR_REFRESH_SQL, data_dirs["odd"])
    assert_same_rows(lake.gold("monthly_sales").read(), expected)
    run("train --holdout-days 5000 " + silver_options, status=1)
    run("calibrate " + silver_options)
    assert ChurnModel.load(lake.spark, lake.calibrated_model_path).features == list(RFM)


def test_quarantines_invalid_rows_and_rebuilds_silver(run, lake):
    run("quarantine {lake} {landing} --date 2025-11-26 2025-11-27")
    assert ingest.quarantine_table(lake).read().select("reasons").collect() == [
        ("no_invoice",)
    ]
    run("load-exports {lake} --exports {data}/export_lines.parquet")
    export_count = lake.silver.read().count()
    run("snapshot {lake} {landing} --date 2025-11-25 2025-11-26")
    run("rebuild-silver {lake}")
    assert export_count and lake.silver.read().count() == export_count + 4


def test_merges_accounts_and_publishes_masked_view(spark, run, lake, data_dirs):
    table_options = "--accounts {data}/crm_customers.parquet --updates {data}/customer_updates.parquet"
    run("merge-accounts {lake} " + table_options)
    _, expected = run_sql(CUSTOMER_CORRECTION_MERGE_SQL, data_dirs["odd"])
    assert_same_rows(customers.account_table(lake).read(), expected)
    run("publish-mart accounts {lake} --mask e_mail=erase", status=1)
    run("publish-mart accounts {lake} --mask email=shred", status=1)
    run("publish-mart accounts {lake} --mask country=erase")
    masked_df = (
        spark.newSession()
        .table("accounts")
        .select("full_name", "country", "order_count")
    )
    assert masked_df.count() == len(expected)
    assert set(masked_df.collect()) <= {("REDACTED", None, 0), (None, None, 0)}


def test_daily_star_and_dashboard_support_orc(spark, run, lake):
    options = "{lake} --format orc --catalog {data}/product_catalog.parquet"
    run(
        "daily-star {landing} --single-line --date 2025-11-26 2025-11-27 " + options,
        status=1,
    )
    run("check-star {lake} --format orc")
    for _ in range(2):
        run("publish {landing} {topic} --date 2025-11-26")
        run("stream-dashboard {topic} --catch-up " + options)
    run("stream order-volume {lake} --format orc {topic} --catch-up")
    for table, counts in (
        ("live_invoice_totals", [(2,), (2,)]),
        ("live_order_volume", [(4,)]),
    ):
        run("create-view {lake} --format orc " + table)
        assert spark.table(f"default.{table}").select("line_count").collect() == counts
    assert {path.suffix for path in Path(lake.root).glob("[gs]*/**/part-*")} == {".orc"}


def test_writes_named_query_result_to_output_dir(spark, run, tmp_path, data_dirs):
    run("query monthly_revenue --data {data} --output {tmp}/months")
    _, expected = run_sql(MONTHLY_REVENUE_SQL, data_dirs["odd"])
    assert_same_rows(spark.read.parquet(str(tmp_path / "months")), expected)


def test_builds_sql_models_from_toml_and_creates_view(spark, run, tmp_path):
    (tmp_path / "models.toml").write_text("""
        [chosen]
        sql = "SELECT category FROM catalog WHERE product_id LIKE :pattern"
        stored = true
        key = "category"
        """)
    products = [{"product_id": f"P{number}", "category": "tea"} for number in (1, 2)]
    make_df(spark, PRODUCT_SCHEMA, products).write.parquet(str(tmp_path / "catalog"))
    build_command = (
        "build-models {lake} --models {tmp}/models.toml --source catalog={tmp}/catalog"
    )
    run(build_command + " --parameter pattern=P%", status=1)
    run(build_command + " --parameter pattern=P1")
    run("create-view chosen {lake}")
    assert spark.table("default.chosen").collect() == [("tea",)]
