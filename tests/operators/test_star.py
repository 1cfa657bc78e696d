"""Tests for star schema joins: results for fast-changing customers and plans for large tables."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    parse_timestamp,
    make_df,
    make_five_line_invoices,
    make_invoice_line,
    make_invoice_lines_df,
)
from tests.compare import UNSCALABLE_OPERATORS, assert_same_rows, get_physical_plan
from tests.work import measured
from tillworks.operators import history, skew, star
from tillworks.schemas import PRODUCT_SCHEMA
from tillworks.sources.frames import materialize

START = parse_timestamp("2025-10-31 20:00")


def make_sale(customer_id: str | None, minute: int, interval: int) -> dict:
    """Build an invoice line for a customer whose country changes every `interval` minutes."""
    sold_at = START + timedelta(minutes=minute)
    return make_invoice_line(
        customer_id=customer_id,
        invoice_date=sold_at,
        country="ab"[minute // interval % 2],
    )


COUNTRY_CHANGE_MINUTES = {"calm": 200, "restless": 3, "more restless": 1, None: 5}


@pytest.fixture(scope="module")
def lines(spark):
    dated = [
        make_sale(customer_id, minute, interval)
        for customer_id, interval in COUNTRY_CHANGE_MINUTES.items()
        for minute in range(400)
    ]
    undated = [
        make_invoice_line(customer_id=customer_id, invoice_date=None)
        for customer_id in COUNTRY_CHANGE_MINUTES
    ]
    return materialize(make_invoice_lines_df(spark, dated + dated[::7] + undated))


@pytest.fixture(scope="module")
def customers(lines):
    return materialize(
        star.build_customer_dimension(
            history.build_scd2_versions(history.sale_observations(lines))
        )
    )


@pytest.fixture
def large_tables(configure, monkeypatch, many_partitions):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)


def count_table_scans(df, plan: str) -> int:
    return plan.count(df.inputFiles()[0].split("/")[-3])


@pytest.mark.parametrize("max_versions", [0, 10, 1000])
def test_lines_join_to_customer_version_by_range_or_exact_timestamp(
    lines, customers, large_tables, max_versions
):
    def expected_version_from(customer_id, sold_at):
        return (
            customer_id
            and sold_at
            and sold_at
            - (sold_at - START) % timedelta(minutes=COUNTRY_CHANGE_MINUTES[customer_id])
        )

    fact_df = star.build_order_fact(lines, customers, max_versions)
    plan = get_physical_plan(fact_df)
    assert count_table_scans(lines, plan) == plan.count("SortMergeJoin") == 1
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    sales = lines.select("customer_id", "invoice_date").collect()
    assert_same_rows(
        fact_df.select("customer_id", "invoice_date", "version_from"),
        ((*sale, expected_version_from(*sale)) for sale in sales),
    )


@pytest.mark.parametrize("report", [star.monthly_mart, star.integrity_report])
def test_reports_scan_large_fact_table_once(
    spark, lines, customers, large_tables, report
):
    fact_df = materialize(star.build_order_fact(lines, customers))
    products_df = materialize(
        star.build_product_dimension(lines, make_df(spark, PRODUCT_SCHEMA, []))
    )
    plan = get_physical_plan(report(fact_df, customers, products_df))
    assert (count_table_scans(fact_df, plan), plan.count("SortMergeJoin")) == (1, 2)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_product_source_lines_are_selected_without_sorting(spark, lines):
    source_lines_df = star.select_product_source_lines(lines)
    catalog_df = make_df(spark, PRODUCT_SCHEMA, [])
    assert "Sort" not in get_physical_plan(source_lines_df)
    assert source_lines_df.count() < 12
    expected = star.build_product_dimension(lines, catalog_df).collect()
    assert_same_rows(
        star.build_product_dimension(source_lines_df, catalog_df), expected
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_fact_partition_size_does_not_grow_with_input_size(
    spark, configure, monkeypatch, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(skew, "TASK_ROWS", 1000, raising=False)
    row_count = 3000 * spark.sparkContext.defaultParallelism
    lines = materialize(make_five_line_invoices(spark, row_count))
    versions_df = history.build_scd2_versions(history.sale_observations(lines))
    fact_df = star.build_order_fact(
        lines, materialize(star.build_customer_dimension(versions_df))
    )
    partition_sizes = [
        size for _, size in fact_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 1500
    assert (
        get_physical_plan(fact_df).count("Exchange")
        - get_physical_plan(fact_df).count("BroadcastEx")
        == 2
    )


def test_planning_each_customer_join_scans_input_once(
    spark, lines, customers, large_tables
):
    with measured(spark) as fact_build_metrics:
        fact_df = star.build_order_fact(lines, customers)
    fact_df = materialize(fact_df)
    products_df = make_df(spark, "product_key string", [])
    with measured(spark) as dimension_join_metrics:
        star.with_dimensions(fact_df, customers, products_df)
    row_count = lines.count()
    assert row_count <= fact_build_metrics.read_rows < 2 * row_count
    # With broadcasting disabled, the product join also needs a scan.
    assert dimension_join_metrics.read_rows == 2 * row_count


@pytest.mark.parametrize("copies", [0, 2])
def test_fact_keeps_all_lines_when_input_is_too_small_to_sample(
    spark, configure, customers, copies
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_cases = [
        make_sale("calm", 1, 1),
        make_sale(None, 1, 1),
        make_invoice_line(customer_id="calm", invoice_date=None),
    ]
    fact_df = star.build_order_fact(
        make_invoice_lines_df(spark, edge_cases * copies), customers
    )
    expected = [("calm", START), (None, None), ("calm", None)] * copies
    assert_same_rows(fact_df.select("customer_id", "version_from"), expected)
