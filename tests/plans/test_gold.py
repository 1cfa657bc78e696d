"""Gold tables update incrementally, changing only where their input has changed."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from tests.builders import (
    parse_timestamp,
    make_df,
    make_five_line_invoices,
    make_invoice_line,
    make_invoice_lines_df,
    make_raw_line,
    write_landing_file,
)
from tests.compare import assert_same_rows
from tillworks.errors import RejectedFileError
from tillworks.operators import conform, sales
from tillworks.plans import gold, ingest
from tillworks.plans.daily import load_date_to_gold
from tillworks.plans.product_totals import MonthlyProductTotals
from tillworks.plans.sql_models import SqlModel, build_models, check_models
from tillworks.schemas import PRODUCT_SCHEMA
from tillworks.sources.csv_files import LandingZone
from tillworks.sources.frames import materialize, create_local_dataframe
from tillworks.sources.lakehouse import Lakehouse
from tillworks.streaming import live_tables
from tillworks.streaming.live_tables import DAILY_METRICS

SEPTEMBER, OCTOBER, NOVEMBER = (date(2025, month, 1) for month in (9, 10, 11))
FIRST, SECOND, THIRD = (date(2025, 11, day) for day in (25, 26, 27))


def load(lake, run_date, *lines):
    lines_df = conform.with_load_columns(make_invoice_lines_df(lake.spark, lines))
    lake.silver.daily.replace_partitions(lines_df.withColumn("ds", lit(run_date)))


def test_monthly_totals_reflect_late_arriving_lines_and_reloads(lake):
    totals = MonthlyProductTotals(lake)

    def get_september_files():
        return {path for path in totals.read().inputFiles() if str(SEPTEMBER) in path}

    load(
        lake,
        FIRST,
        make_invoice_line(invoice_date=parse_timestamp("2025-09-30 23:59:59")),
        make_invoice_line(),
    )
    totals.create_if_absent()
    original_files = get_september_files()
    load(
        lake,
        SECOND,
        make_invoice_line(invoice_date=parse_timestamp("2025-10-01")),
        make_invoice_line(),
        make_invoice_line(invoice_id="1002"),
    )
    load(lake, THIRD, make_invoice_line(invoice_id="1002"))
    september_row = (SEPTEMBER, "P1", 1, 1, 2, 10.0)
    october_row = (OCTOBER, "P1", 1, 1, 2, 10.0)
    for run_dates in ([SECOND, THIRD], [SECOND]):
        totals.apply(run_dates)
        assert_same_rows(
            totals.read(), [september_row, october_row, (NOVEMBER, "P1", 4, 2, 8, 40.0)]
        )

    load(lake, SECOND, make_invoice_line())
    totals.apply([SECOND])
    assert_same_rows(totals.read(), [september_row, (NOVEMBER, "P1", 3, 2, 6, 30.0)])
    assert original_files and get_september_files() == original_files


def test_star_integrity_holds_after_second_refresh_and_fails_after_partial_refresh(
    spark, lake
):
    new_country_line = make_invoice_line(
        invoice_id="1002",
        invoice_date=parse_timestamp("2025-11-24 11:00:00"),
        country="Sudia",
    )
    load(
        lake,
        FIRST,
        make_invoice_line(),
        make_invoice_line(),
        new_country_line,
        make_invoice_line(customer_id=None, product_id=None),
    )
    catalog_df = make_df(
        spark, PRODUCT_SCHEMA, [{"product_id": "P1", "category": "tea"}]
    )
    gold.refresh_star(lake, catalog_df)
    assert_same_rows(
        gold.refresh_star(lake, catalog_df),
        [
            (NOVEMBER, "tea", "Sudia", 2, 2, 4, 20.0),
            (NOVEMBER, "unknown", "unknown", 1, 1, 2, 10.0),
        ],
    )
    fact_df = lake.gold("fact_orders").read()
    for dimension in ("customer", "product"):
        referenced_keys_df = fact_df.select(f"{dimension}_key").dropna().distinct()
        assert_same_rows(
            lake.gold(f"dim_{dimension}").read().select(f"{dimension}_key"),
            referenced_keys_df.collect(),
        )

    gold.store_customer_dimension(
        lake, make_invoice_lines_df(spark, [new_country_line])
    )
    failures_df = (
        gold.check_star_integrity(lake)
        .filter("NOT success")
        .select("rule", "unexpected")
    )
    assert_same_rows(failures_df, [("version_exists", 1), ("version_covers_sale", 1)])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_late_arriving_line_updates_later_facts_without_rewriting_earlier_months(
    spark, tmp_path, file_format
):
    history = [
        make_invoice_line(invoice_date=parse_timestamp(f"2025-{month}-20"))
        for month in ("09", "10", "11")
    ]
    lake = Lakehouse(
        spark,
        str(tmp_path / "lake"),
        make_invoice_lines_df(spark, history),
        file_format,
    )
    landing = LandingZone(spark, str(tmp_path))
    catalog_df = make_df(spark, PRODUCT_SCHEMA, [])
    late_line = make_raw_line(
        invoice="9", invoicedate="2025-10-05 00:00:00", country="Sudia"
    )
    write_landing_file(
        tmp_path, FIRST, [late_line, make_raw_line(stockcode="P2", invoicedate=None)]
    )

    def get_data_files(pattern: str) -> set:
        return set(Path(lake.root).glob(f"{pattern}/**/*.{file_format}"))

    gold.build_star(lake, catalog_df)
    september_files = get_data_files(f"gold/fact_orders/sale_month={SEPTEMBER}")
    # Simulate a run that stops after silver, then rerun the same date twice.
    ingest.load_valid_files(lake, landing, [FIRST], new_lines_only=True)
    for _ in range(2):
        load_date_to_gold(lake, landing, FIRST, catalog_df)
    assert september_files and september_files <= (all_files := get_data_files("*"))
    with pytest.raises(RejectedFileError, match="missing"):
        load_date_to_gold(lake, landing, SECOND, catalog_df)
    assert get_data_files("*") == all_files

    rebuilt_lake = Lakehouse(spark, str(tmp_path / "anew"), lake.silver.lines())
    gold.update_star(rebuilt_lake, catalog_df, [])
    for updated_df, rebuilt_df in zip(
        gold.read_star(lake), gold.read_star(rebuilt_lake)
    ):
        assert_same_rows(updated_df, rebuilt_df.collect())
    november_df = gold.fact_table(lake).read().filter(col("sale_month") == NOVEMBER)
    assert november_df.first().version_from == parse_timestamp("2025-10-20")


@pytest.mark.parametrize("live", live_tables.ALL_TABLES, ids=lambda live: live.name)
def test_live_table_view_returns_one_row_per_key(spark, lake, live):
    table = gold.get_table(lake, live.name)
    measure = next(name for name, dtype in table.read().dtypes if dtype == "bigint")
    for batch_id in range(2):
        values = dict.fromkeys(table.columns) | dict.fromkeys(live.keys, "2025-11-24")
        row_df = spark.range(1).withColumns(
            {name: lit(value) for name, value in values.items()}
        )
        batch_args = (
            [batch_id] if isinstance(live, live_tables.HighCardinalityLiveTable) else []
        )
        table.upsert(row_df.withColumn(measure, lit(batch_id)), *batch_args)
    view_df = table.create_view(f"current_{live.name}")
    assert (view_df.columns, view_df.select(measure).collect()) == (
        table.columns,
        [(1,)],
    )


def test_batch_totals_overwrite_live_totals_and_preserve_live_only_days(spark, lake):
    live_table = DAILY_METRICS.table(lake)
    sale_date = date(2025, 11, 24)
    streamed_rows = [(sale_date, 3, 30.0, 6, (3, 30.0)), (THIRD, 1, 5.0, 1, (1, 5.0))]
    live_table.upsert(create_local_dataframe(spark, streamed_rows, live_table.schema))
    batch_df = make_invoice_lines_df(
        spark,
        [
            make_invoice_line(),
            make_invoice_line(invoice_date=parse_timestamp("2025-11-25 08:00:00")),
        ],
    )
    for _ in range(2):
        report_df = gold.reconcile_live_totals(lake, sales.daily_totals(batch_df))
        assert_same_rows(
            report_df.select("sale_date", "status", "revenue_gap"),
            [
                (sale_date, "drift", 20.0),
                (FIRST, "batch_only", None),
                (THIRD, "live_only", None),
            ],
        )
        assert_same_rows(
            live_table.read().drop("streamed"),
            [(sale_date, 1, 10.0, 2), (FIRST, 1, 10.0, 2), (THIRD, 1, 5.0, 1)],
        )


def test_sql_models_are_built_in_dependency_order_and_all_are_tested(spark, lake):
    models = [
        SqlModel(
            "chosen",
            "SELECT n FROM halves WHERE n = :pick",
            depends_on=["halves"],
            key="n",
        ),
        SqlModel(
            "halves",
            "SELECT nullif(id div 2, 0) AS n FROM counts",
            stored=True,
            key="n",
        ),
    ]
    for row_count in (9, 5):
        build_models(lake, models, {"counts": spark.range(row_count)}, {"pick": 2})
    assert_same_rows(
        check_models(lake, models),
        [
            ("halves", "not_null", 5, 2, False),
            ("halves", "unique", 5, 1, False),
            ("chosen", "not_null", 1, 0, True),
            ("chosen", "unique", 1, 0, True),
        ],
    )


def test_refresh_writes_each_invoice_to_a_single_file(spark, tmp_path, many_partitions):
    lake = Lakehouse(
        spark, str(tmp_path), materialize(make_five_line_invoices(spark, 500))
    )
    gold.refresh_star(lake, make_df(spark, PRODUCT_SCHEMA, []))
    for table in (lake.beside_silver("distinct_transactions"), gold.fact_table(lake)):
        assert (
            table.read().select("invoice_id", input_file_name()).distinct().count()
            == 100
        )
