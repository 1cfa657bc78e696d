"""Change detection for customer account merges, and PII masking for analysts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct, when

from tillworks.errors import JobError
from tillworks.functions import masks
from tillworks.functions.columns import quoted

ANALYST_MASKING_POLICY: Mapping[str, masks.Mask] = {
    "full_name": masks.redact,
    "email": masks.hash_email,
    "phone": masks.erase,
    "billing_address": masks.redact,
    "card_number": masks.last_four_digits,
}


def masked_column_exprs(
    columns: Sequence[str], policy: Mapping[str, masks.Mask]
) -> list[str]:
    """Return a SQL expression for each column with the masking policy applied.

    Unknown columns in the policy raise `JobError`, so a typo cannot leave a column unmasked.
    """
    if unknown := sorted(set(policy) - set(columns)):
        raise JobError(f"the masking policy names unknown columns: {unknown}")
    masked = {name: mask(quoted(name)) for name, mask in policy.items()}
    return [f"{masked.get(name, quoted(name))} AS {quoted(name)}" for name in columns]


def mask_columns(df: DataFrame, policy: Mapping[str, masks.Mask]) -> DataFrame:
    """Apply the masking policy to a DataFrame."""
    return df.selectExpr(*masked_column_exprs(df.columns, policy))


def get_latest_countries(lines: DataFrame) -> DataFrame:
    """Return the country on each customer's latest invoice line.

    Lines are ordered by invoice date, invoice ID and country, with nulls first.
    """
    sort_cols = ["invoice_date", "invoice_id", "country"]
    # Deduplicate with a hash aggregate first so that few rows reach the sort-based max.
    return (
        lines.filter(col("customer_id").isNotNull())
        .select("customer_id", *sort_cols)
        .distinct()
        .groupBy("customer_id")
        .agg(F.max(struct(*sort_cols))["country"].alias("country"))
    )


def get_country_changes(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the account rows to upsert from sales, with `outcome` 'updated' or 'inserted'."""
    existing = accounts.withColumnRenamed("country", "old_country").withColumn(
        "known", lit(True)
    )
    outcome = when(col("known").isNull(), "inserted").when(
        ~col("country").eqNullSafe(col("old_country")), "updated"
    )
    return (
        get_latest_countries(lines)
        .join(existing, "customer_id", "left")
        .select(*accounts.columns, outcome.alias("outcome"))
        .filter(col("outcome").isNotNull())
    )


def is_valid_update() -> Column:
    """Check that an update has the `customer_id` and `updated_at` needed to apply it."""
    return col("customer_id").isNotNull() & col("updated_at").isNotNull()


def get_effective_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update per customer and batch (`ds`), dropping stale updates.

    An update must be newer than the stored account and all updates from earlier batches. Records
    are ordered by `updated_at`, then `update_id`, with nulls first. On a timestamp tie, an update
    therefore supersedes an account row that has no `update_id`.
    """
    version = struct("updated_at", "update_id")
    prior_version = col("to_beat")
    window = Window.partitionBy("customer_id").orderBy("ds")
    prior_update_version = F.max(version).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        updates.filter(is_valid_update())
        .groupBy("customer_id", "ds")
        .agg(max_by(struct(*accounts.columns), version).alias("record"))
        .select("record.*", "ds")
        .join(
            accounts.select("customer_id", version.alias("stored")),
            "customer_id",
            "left",
        )
        .withColumn("to_beat", greatest("stored", prior_update_version))
        .filter(prior_version.isNull() | (version > prior_version))
        .select(*accounts.columns, "ds")
    )
