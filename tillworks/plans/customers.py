"""Maintain the customer tables: golden records, corrections, SCD Type 2 history and PII masking."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks.functions.masks import Mask
from tillworks.functions.times import date_literal, is_in_dates
from tillworks.operators import accounts, history
from tillworks.operators.customer_value import lifetime_totals
from tillworks.schemas import ACCOUNT_SCHEMA
from tillworks.sources.frames import materialize
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.tables import (
    DatePartitionedTable,
    create_view,
    collect_distinct_values,
)
from tillworks.sources.upserts import CopyOnWriteTable

_ANALYST_COLUMNS = ("customer_id", *accounts.ANALYST_MASKING_POLICY, "country")


def account_table(lake: Lakehouse) -> CopyOnWriteTable:
    """Return the account table, keyed by customer. `update_id` is the last correction, if any."""
    return lake.merged_gold(
        "customer_accounts", f"{ACCOUNT_SCHEMA}, update_id bigint", ["customer_id"]
    )


def rejected_updates_table(lake: Lakehouse) -> DatePartitionedTable:
    """Return the quarantine table for corrections with no customer ID or timestamp, by batch date."""
    path = f"{lake.root}/quarantine/customer_updates"
    return DatePartitionedTable(lake.spark, path, f"update_id bigint, {ACCOUNT_SCHEMA}")


def import_accounts(lake: Lakehouse, crm_accounts: DataFrame) -> None:
    """Initialize the account table from the CRM's accounts if it does not exist."""
    account_table(lake).create_if_absent(
        crm_accounts.withColumn("update_id", lit(None))
    )


def merge_latest_countries(lake: Lakehouse) -> DataFrame:
    """Upsert each customer's latest country from silver into the account table.

    Returns all accounts with the `outcome` of this merge: 'inserted', 'updated' or 'unchanged'.
    """
    table = account_table(lake)
    changes = materialize(
        accounts.get_country_changes(table.read(), lake.silver.lines())
    )
    table.upsert(changes)
    outcomes = table.read().join(
        changes.select("customer_id", "outcome"), "customer_id", "left"
    )
    return outcomes.fillna({"outcome": "unchanged"})


def merge_corrections(lake: Lakehouse, updates: DataFrame) -> None:
    """Merge each batch (`ds`) into the account table, keeping the latest record per customer.

    A late or replayed batch cannot overwrite a newer update. The stored accounts are read only
    once, regardless of how many batches are pending.
    """
    table = account_table(lake)
    rejected_updates_table(lake).replace_partitions(
        updates.filter(~accounts.is_valid_update())
    )
    effective_updates = materialize(
        accounts.get_effective_updates(table.read(), updates)
    )
    for batch_date in collect_distinct_values(effective_updates, "ds"):
        table.upsert(effective_updates.filter(col("ds") == date_literal(batch_date)))


class AccountHistory:
    """SCD Type 2 history of account countries, maintained incrementally per batch.

    A no-op update can start a new version once a late-arriving update is inserted just before it.
    All updates are therefore retained, and each customer in a batch has their versions rebuilt
    from their earliest new update onwards.
    """

    _FIRST_LOAD = date(1970, 1, 1)

    def __init__(self, lake: Lakehouse):
        self.dimension = lake.merged_gold(
            "dim_account_history",
            "customer_id string, country string, valid_from timestamp_ntz, "
            "valid_to timestamp_ntz, is_current boolean",
            ["customer_id"],
        )
        self._edits = DatePartitionedTable(
            lake.spark,
            f"{lake.root}/silver/account_edits",
            "customer_id string, updated_at timestamp_ntz, update_id bigint, country string",
            lake.file_format,
        )

    def start_from(self, crm_accounts: DataFrame) -> None:
        """Initialize the dimension with one current version per account if it does not exist."""
        if self.dimension.exists():
            return
        initial_updates = history.accounts_as_updates(crm_accounts)
        self._edits.replace_partitions(
            initial_updates.withColumn("ds", lit(self._FIRST_LOAD))
        )
        initial_versions = initial_updates.withColumns(
            {"valid_to": lit(None), "is_current": lit(True)}
        )
        self.dimension.create_if_absent(
            initial_versions.withColumnRenamed("updated_at", "valid_from")
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge each batch (`ds`) into the dimension in chronological order."""
        valid_updates = updates.filter(accounts.is_valid_update()).select(
            *self._edits.read().columns
        )
        pending_dates = collect_distinct_values(valid_updates, "ds")
        self._edits.replace_partitions(valid_updates)
        all_updates = self._edits.read()
        while pending_dates:
            batch = all_updates.filter(col("ds") == date_literal(pending_dates.pop(0)))
            rebuild_from = history.earliest_observations(
                history.update_observations(batch)
            )
            observations = history.update_observations(
                all_updates.filter(~is_in_dates(col("ds"), pending_dates))
            )
            self.dimension.upsert(
                history.rebuild_affected_versions(
                    self.dimension.read(), observations, rebuild_from
                )
            )


def create_masked_view(
    df: DataFrame,
    name: str,
    policy: Mapping[str, Mask] = accounts.ANALYST_MASKING_POLICY,
) -> DataFrame:
    """Register and return a temporary view with PII masked according to the policy."""
    accounts.mask_columns(df, policy).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_customer_mart(
    lake: Lakehouse,
    name: str,
    database: str = "default",
    policy: Mapping[str, Mask] = accounts.ANALYST_MASKING_POLICY,
) -> None:
    """Create a persistent catalog view of masked accounts with their order count and revenue.

    The view masks accounts at query time, so it reflects later corrections automatically. Sales
    totals are materialized at publish time; publish again to refresh them.
    """
    select_list = ", ".join(accounts.masked_column_exprs(_ANALYST_COLUMNS, policy))
    customer_table = account_table(lake)
    sales_table = lake.gold("customer_sales")
    customer_table.stored.require()
    sales_table.replace(lifetime_totals(lake.silver.lines()))
    sql = f"""
        SELECT {select_list}, coalesce(order_count, 0) AS order_count, revenue
        FROM ({customer_table.select_by_path()}) LEFT JOIN ({sales_table.select_by_path()}) USING (customer_id)
    """
    create_view(lake.spark, name, sql, database)
