"""Loads are idempotent and resumable, and reject missing or invalid input."""

import gzip
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    parse_timestamp,
    make_invoice_line,
    make_invoice_lines_df,
    make_raw_line,
    write_landing_file,
)
from tests.compare import assert_same_rows
from tillworks.errors import MissingInputError, DataQualityError, TrainingError
from tillworks.operators.drift import ExportFiles
from tillworks.plans import exports, ingest
from tillworks.plans.daily import run_daily_batch
from tillworks.schemas import EXPORT_LINE_SCHEMA, HEADER
from tillworks.sources.csv_files import LandingZone
from tillworks.sources.frames import create_local_dataframe
from tillworks.sources.lakehouse import Lakehouse

FIRST, SECOND, BROKEN, MISSING = (date(2025, 11, day) for day in (25, 26, 27, 28))


@pytest.fixture
def landing(spark, tmp_path):
    write_landing_file(
        tmp_path,
        FIRST,
        [make_raw_line(), make_raw_line(), make_raw_line(invoice="1002")],
    )
    write_landing_file(
        tmp_path, SECOND, [make_raw_line(), make_raw_line(invoice="1003")]
    )
    write_landing_file(
        tmp_path,
        BROKEN,
        [make_raw_line(invoice=None), make_raw_line(quantity="six"), make_raw_line()],
    )
    return LandingZone(spark, str(tmp_path))


def collect_invoice_ids(df):
    return sorted(row[0] for row in df.collect())


def test_validation_reports_every_failed_rule(landing):
    ingest.validate_landing_files(landing, [FIRST])
    with pytest.raises(
        DataQualityError, match="invoice_present, quantity_whole; .* is missing"
    ):
        ingest.validate_landing_files(landing, [BROKEN, MISSING])


def test_validation_parses_fields_after_empty_quoted_field(landing, tmp_path):
    (tmp_path / f"ds={FIRST}" / "sales.csv").write_text(
        'header\n"1","P1","","2","","","7",""\n'
    )
    assert ingest.find_rejected_dates(landing, [FIRST]) == {}


def test_missing_file_fails_before_any_write(lake, landing):
    with pytest.raises(MissingInputError):
        ingest.snapshot_to_bronze(lake, landing, [FIRST, MISSING])
    assert not lake.bronze.exists()


@pytest.mark.parametrize("resent", [["2001"], []])
def test_rerun_overwrites_only_its_date_partition(lake, landing, tmp_path, resent):
    for run_dates in ([FIRST, SECOND], [FIRST]):
        ingest.snapshot_to_bronze(lake, landing, run_dates)
        ingest.load_silver(lake, run_dates)
        write_landing_file(
            tmp_path,
            FIRST,
            [make_raw_line(invoice=invoice_id) for invoice_id in resent],
        )
    assert (
        collect_invoice_ids(lake.bronze.read())
        == collect_invoice_ids(lake.silver.read())
        == ["1001", "1003", *resent]
    )


def test_day_without_sales_loads_as_empty_snapshot(lake, landing, tmp_path):
    write_landing_file(tmp_path, FIRST, [])
    assert ingest.load_valid_files(lake, landing, [FIRST]).loaded == [FIRST]
    assert collect_invoice_ids(lake.silver.read()) == []
    ingest.load_valid_files(lake, landing, [FIRST, SECOND])
    assert lake.silver.daily.run_dates() == [FIRST, SECOND]
    assert collect_invoice_ids(lake.silver.read()) == ["1001", "1003"]


def test_load_silver_defaults_to_today_and_supports_added_columns(
    lake, landing, tmp_path
):
    write_landing_file(tmp_path, date.today(), [make_raw_line(invoice="today")])
    ingest.load_silver(lake, [SECOND], landing)
    ingest.load_silver(
        lake, csv_snapshots=landing, added_columns={"channel": lit("web")}
    )
    silver_df = lake.silver.read().select("invoice_id", "channel")
    assert_same_rows(silver_df, [("1001", None), ("1003", None), ("today", "web")])


def test_file_without_rows_passes_every_rule(landing, tmp_path):
    write_landing_file(tmp_path, FIRST, [])
    report_df = ingest.landing_quality_report(landing, [FIRST]).drop("rule")
    assert report_df.collect() == [(FIRST, 0, 0, True, True)] * 5


def test_bronze_preserves_extra_fields_and_quoted_newlines(lake, landing, tmp_path):
    header = ",".join([*HEADER, "Channel"])
    records = (
        '1,P1,"two\nlines",2,,5,7,X,"web,\r\n""shop"""\n2,P1\n3,,,,,,,,app,beyond\n'
    )
    (tmp_path / f"ds={MISSING}").mkdir()
    with gzip.open(
        tmp_path / f"ds={MISSING}" / "sales.csv.gz", "wt", newline=""
    ) as file:
        file.write(f"{header}\n{records * 20_000}")
    ingest.snapshot_to_bronze(lake, landing, [MISSING])
    counts_df = (
        lake.bronze.read()
        .groupBy("invoice", "description", "more_fields", "header")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        ("1", "two\nlines", ['web,\r\n"shop"'], header, 20_000),
        ("2", None, [], header, 20_000),
        ("3", None, ["app", "beyond"], header, 20_000),
    ]


def test_part_files_with_mismatched_headers_are_rejected(lake, landing, tmp_path):
    (tmp_path / f"ds={FIRST}" / "more.csv").write_text("Invoice,Channel\n")
    with pytest.raises(DataQualityError, match="differ in header"):
        ingest.snapshot_to_bronze(lake, landing, [FIRST])


@pytest.mark.parametrize(
    "file_format, load",
    [
        ("parquet", ingest.load_silver),
        ("orc", ingest.merge_snapshots),
        ("parquet", lambda lake, _: ingest.rebuild_silver(lake)),
    ],
)
def test_new_source_columns_propagate_to_silver(
    spark, landing, tmp_path, file_format, load
):
    history_df = make_invoice_lines_df(spark, [make_invoice_line(invoice_id="old")])
    lake = Lakehouse(spark, str(tmp_path / "lake"), history_df, file_format)
    header = ",".join([*HEADER, "Sales.Channel", "", "Revenue", "sales.channel", "DS"])
    (tmp_path / f"ds={BROKEN}" / "sales.csv").write_text(
        f"{header}\nnew,,,2,,5,,,web,a,b,c,d,e\n"
    )
    for run_date in (SECOND, BROKEN):
        ingest.snapshot_to_bronze(lake, landing, [run_date])
        load(lake, [run_date])
    silver_df = lake.silver.read()
    assert silver_df.columns == [*lake.silver.lines().columns, "sales.channel", "ds"]
    assert_same_rows(
        silver_df.select("invoice_id", "revenue", "`sales.channel`", "ds"),
        [
            ("new", 10.0, "web", "d"),
            *((invoice_id, 10.0, None, None) for invoice_id in ("old", "1001", "1003")),
        ],
    )


def test_missing_file_can_abort_batch_before_training(lake, landing):
    with pytest.raises(DataQualityError, match="the file is missing"):
        run_daily_batch(lake, landing, [MISSING], lake.crm_scores, stop_on_refusal=True)
    assert not lake.crm_scores.exists()


def test_rerun_completes_partial_merge(spark, lake, landing):
    lake = Lakehouse(
        spark,
        lake.root,
        history=make_invoice_lines_df(
            spark, [make_invoice_line(), make_invoice_line()]
        ),
    )
    raw_df = landing.read_dates([FIRST, SECOND])
    for batch_df in (raw_df.filter("invoice = '1002'"), raw_df, raw_df):
        ingest.merge_into_silver(lake, batch_df)
    assert collect_invoice_ids(lake.silver.read()) == ["1001", "1001", "1002", "1003"]


def test_rebuild_deduplicates_across_files_but_not_within_a_file(lake, landing):
    with pytest.raises(MissingInputError):
        ingest.rebuild_silver(lake)
    ingest.snapshot_to_bronze(lake, landing, [FIRST, SECOND])
    ingest.load_silver(lake, [FIRST, SECOND])
    ingest.rebuild_silver(lake)
    assert collect_invoice_ids(lake.silver.read()) == ["1001", "1001", "1002", "1003"]
    assert lake.bronze.read().count() == 5


def test_audit_reports_where_each_load_stopped(lake, landing, tmp_path):
    def get_statuses():
        audit_df = ingest.audit_load_counts(lake, landing, [FIRST, SECOND, BROKEN])
        return [row.status for row in sorted(audit_df.collect())]

    ingest.snapshot_to_bronze(lake, landing, [SECOND, BROKEN])
    assert get_statuses() == ["not_loaded", "silver_differs", "silver_differs"]
    ingest.load_silver(lake, [SECOND, BROKEN])
    write_landing_file(tmp_path, SECOND, [make_raw_line()])
    assert get_statuses() == ["not_loaded", "bronze_differs", "complete"]


def test_union_of_quarantined_and_clean_rows_equals_input(lake, landing):
    raw_df = landing.read_dates([SECOND, BROKEN])
    for _ in range(2):
        ingest.quarantine_invalid_rows(lake, raw_df, [SECOND, BROKEN])
    quarantined_df = ingest.quarantine_table(lake).read()
    clean_df = ingest.clean_rows_table(lake).read()
    assert sorted(row.reasons for row in quarantined_df.collect()) == [
        "bad_quantity",
        "no_invoice",
    ]
    assert_same_rows(clean_df.union(quarantined_df.drop("reasons")), raw_df.collect())


def test_reloading_corrected_export_leaves_no_stale_rows(spark, lake):
    for quantities in ({1: "six", 2: "6", 3: "6"}, {1: "6", 2: "six"}):
        text_lines = [
            row
            for file_id, quantity in quantities.items()
            for row in [
                (file_id, 1, "Invoice,Quantity"),
                (file_id, 2, f"{file_id},{quantity}"),
            ]
        ]
        exports.enforce_schema(
            lake,
            ExportFiles(create_local_dataframe(spark, text_lines, EXPORT_LINE_SCHEMA)),
        )
    assert collect_invoice_ids(lake.silver.read()) == ["1", "3"]
    assert exports.rejected_lines_table(lake).read().collect() == [
        (2, "bad_quantity", "2,six", 2)
    ]


def test_failed_stage_aborts_batch_and_rerun_adds_no_duplicates(spark, lake, landing):
    run_dates = [FIRST, SECOND, BROKEN, MISSING]
    with pytest.raises(TrainingError):
        run_daily_batch(lake, landing, run_dates, lake.crm_scores)
    assert not lake.crm_scores.exists()

    old_sale = make_invoice_line(
        invoice_id="1", invoice_date=parse_timestamp("2025-05-18 10:00:00")
    )
    history_df = make_invoice_lines_df(
        spark, [old_sale, old_sale | {"customer_id": "8", "quantity": 3}]
    )
    lake = Lakehouse(spark, lake.root, history_df)
    result = run_daily_batch(lake, landing, run_dates, lake.crm_scores)
    assert (result.loaded, sorted(result.refused)) == (
        [FIRST, SECOND],
        [BROKEN, MISSING],
    )
    assert collect_invoice_ids(lake.silver.read()) == [
        "1",
        "1",
        "1001",
        "1001",
        "1001",
        "1002",
        "1003",
    ]
    scores_df = lake.crm_scores.read().select("customer_id", "recency_days", "monetary")
    assert_same_rows(scores_df, [("7", 10, 10.0), ("8", 10, 15.0)])
