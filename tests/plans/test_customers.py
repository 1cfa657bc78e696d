"""Merges into the account, history and score tables are idempotent and order-independent."""

from datetime import date

import pytest

from tests.builders import (
    parse_timestamp,
    make_df,
    make_invoice_line,
    make_invoice_lines_df,
)
from tests.compare import assert_same_rows
from tillworks.errors import MissingInputError, DataQualityError
from tillworks.plans import crm, customers
from tillworks.schemas import ACCOUNT_SCHEMA, ACCOUNT_UPDATE_SCHEMA, SCORE_SCHEMA
from tillworks.sources.lakehouse import Lakehouse

JANUARY = parse_timestamp("2025-01-01")
FEBRUARY = parse_timestamp("2025-02-01")
MARCH = parse_timestamp("2025-03-01")

ACCOUNTS = [
    {
        "customer_id": "7",
        "full_name": "Ada",
        "country": "Norland",
        "updated_at": JANUARY,
    }
]
SAME_COUNTRY_UPDATE = dict(
    ACCOUNTS[0], update_id=1, updated_at=MARCH, ds=date(2025, 7, 1)
)
LATE_COUNTRY_UPDATE = dict(
    SAME_COUNTRY_UPDATE,
    update_id=2,
    country="Sudia",
    updated_at=FEBRUARY,
    ds=date(2025, 8, 1),
)


@pytest.mark.parametrize(
    "deliveries",
    [
        (SAME_COUNTRY_UPDATE, LATE_COUNTRY_UPDATE),
        (LATE_COUNTRY_UPDATE, SAME_COUNTRY_UPDATE, LATE_COUNTRY_UPDATE),
    ],
)
def test_late_update_splits_history_without_overwriting_newer_account(
    spark, lake, deliveries
):
    accounts_df = make_df(spark, ACCOUNT_SCHEMA, ACCOUNTS)
    history = customers.AccountHistory(lake)
    for update in deliveries:
        updates_df = make_df(spark, ACCOUNT_UPDATE_SCHEMA, [update])
        customers.import_accounts(lake, accounts_df)
        customers.merge_corrections(lake, updates_df)
        history.start_from(accounts_df)
        history.merge(updates_df)
        assert history.dimension.read().filter("is_current").count() == 1
    (account,) = customers.account_table(lake).read().collect()
    assert (account.country, account.update_id) == ("Norland", 1)
    assert_same_rows(
        history.dimension.read(),
        [
            ("7", "Norland", JANUARY, FEBRUARY, False),
            ("7", "Sudia", FEBRUARY, MARCH, False),
            ("7", "Norland", MARCH, None, True),
        ],
    )


def test_merge_latest_countries_is_idempotent(spark, lake):
    sales_df = make_invoice_lines_df(
        spark, [make_invoice_line(country=None), make_invoice_line(customer_id="8")]
    )
    lake = Lakehouse(spark, lake.root, sales_df)
    customers.import_accounts(lake, make_df(spark, ACCOUNT_SCHEMA, ACCOUNTS))
    for existing_outcome, new_outcome in (
        ("updated", "inserted"),
        ("unchanged", "unchanged"),
    ):
        merged_df = customers.merge_latest_countries(lake).select(
            "full_name", "country", "outcome"
        )
        assert_same_rows(
            merged_df, [("Ada", None, existing_outcome), (None, "Norland", new_outcome)]
        )


@pytest.mark.parametrize("fault", [{"customer_id": None}, {"churn_label": 0}])
def test_invalid_scoring_run_is_rejected_entirely_and_blocks_later_runs(
    spark, lake, fault
):
    def make_score(scored_at):
        return {"customer_id": "7", "churn_label": 1, "scored_at": scored_at}

    scores = [
        make_score(JANUARY),
        make_score(JANUARY),
        make_score(FEBRUARY),
        make_score(FEBRUARY) | fault,
        make_score(MARCH),
    ]
    with pytest.raises(DataQualityError, match="2025-02-01"):
        crm.upsert_runs(lake.crm_scores, make_df(spark, SCORE_SCHEMA, scores))
    assert [row.scored_at for row in lake.crm_scores.read().collect()] == [JANUARY]


def test_scores_are_not_pushed_without_a_saved_model(lake):
    with pytest.raises(MissingInputError, match="churn model"):
        crm.push_scores(lake, lake.crm_scores)
    assert not lake.crm_scores.exists()
