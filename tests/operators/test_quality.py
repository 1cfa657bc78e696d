"""Tests for data quality rule thresholds and the masking policy."""

import pytest
from pyspark.sql.functions import lit

from tests.builders import make_df, make_raw_line
from tests.compare import assert_same_rows
from tillworks.errors import JobError
from tillworks.functions import masks
from tillworks.operators import quality
from tillworks.operators.accounts import mask_columns
from tillworks.schemas import RAW_LINE_SCHEMA
from tillworks.sources.frames import create_local_dataframe


def test_file_fails_only_when_threshold_is_exceeded(spark):
    rows_by_file = {
        "30% guests": [make_raw_line(customer_id=None)] * 3 + [make_raw_line()] * 7,
        "40% guests": [make_raw_line(customer_id=None)] * 4 + [make_raw_line()] * 6,
        "1 in 1000 negative": [make_raw_line(price="-1")] + [make_raw_line()] * 999,
        "1 in 999 negative": [make_raw_line(price="-1"), make_raw_line(price=None)]
        + [make_raw_line()] * 998,
        "no prices": [make_raw_line(price=None)],
        "two faults": [make_raw_line(quantity="1.5"), make_raw_line(invoice=None)],
    }
    rows = (row | {"file": name} for name, rows in rows_by_file.items() for row in rows)
    landing_df = make_df(spark, f"{RAW_LINE_SCHEMA}, file string", rows)
    report = quality.quality_report(
        landing_df, quality.landing_rules(), by=["file"]
    ).collect()
    assert len(report) == 5 * len(rows_by_file)
    failures = {
        (row.file, row.rule, row.unexpected) for row in report if not row.success
    }
    assert failures == {
        ("40% guests", "customer_present", 4),
        ("1 in 999 negative", "price_not_negative", 1),
        ("two faults", "quantity_whole", 1),
        ("two faults", "invoice_present", 1),
    }
    assert {row.file for row in report if not row.all_passed} == {
        name for name, *_ in failures
    }


def test_range_bounds_are_inclusive(spark):
    rule = quality.expect_in_range("small", "id", low=1, high=3)
    report_df = quality.quality_report(spark.range(5), [rule])
    assert report_df.collect() == [("small", 5, 2, False, False)]


def test_key_tests_count_null_rows_and_duplicate_values(spark):
    ids_df = create_local_dataframe(
        spark, [(1,), (1,), (1,), (2,), (None,), (None,)], "id int"
    )
    assert_same_rows(
        quality.run_key_tests({"dirty": ids_df, "empty": ids_df.filter(lit(False))}),
        [
            ("dirty", "not_null", 6, 2, False),
            ("dirty", "unique", 6, 1, False),
            ("empty", "not_null", 0, 0, True),
            ("empty", "unique", 0, 0, True),
        ],
    )


def test_masking_policy_with_unknown_column_is_rejected(spark):
    with pytest.raises(JobError, match="e_mail"):
        mask_columns(make_df(spark, "email string", []), {"e_mail": masks.hash_email})
