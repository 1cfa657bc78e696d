"""Tests for RFM features and churn labels at time window boundaries."""

from tests.builders import parse_timestamp, make_invoice_line, make_invoice_lines_df
from tests.compare import assert_same_rows, get_physical_plan
from tillworks.operators import features
from tillworks.queries.inputs import silver_lines

CUTOFF = parse_timestamp("2011-06-12 12:00:00")

SALES = [
    make_invoice_line(
        customer_id=customer_id,
        invoice_id=invoice_id,
        invoice_date=sold_at and parse_timestamp(sold_at),
        quantity=quantity,
    )
    for customer_id, invoice_id, sold_at, quantity in [
        ("back on the last second", "1", "2011-06-01 10:00:00", 2),
        ("back on the last second", "1", "2011-06-01 10:00:00", 4),
        ("back on the last second", "2", "2011-09-10 12:00:00", 1),
        ("back on the last second", "3", None, 1),
        ("at the cutoff", "4", "2010-01-05 09:00:00", 4),
        ("at the cutoff", "5", "2011-06-12 12:00:00", 1),
        ("a second late", "6", "2011-06-12 11:59:59", 4),
        ("a second late", "6", "2011-06-12 11:59:59", 4),
        ("a second late", "7", "2011-09-10 12:00:01", 1),
        ("only a return", "8", "2011-05-01 08:00:00", -3),
        ("no quantity", "9", "2011-04-01 00:00:00", None),
        ("new", "10", "2011-12-09 12:00:00", 1),
        (None, "11", "2011-12-31 00:00:00", 1),
    ]
]


def test_cutoffs_ignore_guest_purchases(spark):
    lines_df = make_invoice_lines_df(spark, SALES)
    assert features.get_holdout_cutoff(lines_df) == CUTOFF
    assert features.get_current_cutoff(lines_df) == parse_timestamp(
        "2011-12-10 00:00:00"
    )


def test_features_and_labels_at_window_boundaries(spark):
    assert_same_rows(
        features.labelled_features(make_invoice_lines_df(spark, SALES), CUTOFF),
        [
            ("back on the last second", 11, 1, 30.0, 0),
            ("at the cutoff", 523, 1, 20.0, 1),
            ("a second late", 0, 1, 40.0, 1),
            ("only a return", 42, 1, -15.0, 1),
            ("no quantity", 72, 1, None, 1),
        ],
    )


def test_lines_after_cutoff_do_not_leak_into_features(spark):
    later_sales = [
        sale | {"invoice_date": parse_timestamp("2011-06-13"), "invoice_id": "99"}
        for sale in SALES
    ]
    labelled_df = features.labelled_features(
        make_invoice_lines_df(spark, SALES + later_sales), CUTOFF
    )
    scoring_df = features.rfm_features(
        make_invoice_lines_df(spark, SALES), CUTOFF
    ).drop("last_purchase")
    assert_same_rows(labelled_df, [(*row, 0) for row in scoring_df.collect()])


def test_labelling_uses_one_pruned_scan_and_no_join(spark, data_dirs):
    lines_df = silver_lines(spark, data_dirs["sample"])
    plan = get_physical_plan(features.labelled_features(lines_df, CUTOFF))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert (
        "PushedFilters: [IsNotNull(customer_id), IsNotNull(invoice_date), LessThan"
        in plan
    )
    assert "description" not in plan and "country" not in plan
