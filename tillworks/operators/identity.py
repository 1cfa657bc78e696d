"""Identity resolution: cluster accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    trim,
    when,
)

from tillworks.functions.text import extract_digits, non_empty, normalise_email
from tillworks.operators.graph import connected_components
from tillworks.operators.skew import with_group_aggregate

_MASTER_FIELDS = ("full_name", "email", "phone", "billing_address", "country")


def _with_master_id(accounts: DataFrame) -> DataFrame:
    """Add `master_id`, the smallest ID among accounts connected by shared emails or phones.

    Accounts sharing an email or phone are linked to their smallest ID rather than pairwise, so
    the number of edges is linear in the number of accounts.
    """
    contacts = array(
        concat(lit("email:"), normalise_email(col("email"))),
        concat(lit("phone:"), non_empty(extract_digits(col("phone")))),
    )
    account_contacts = accounts.select(
        col("customer_id").alias("high"), explode(contacts).alias("contact")
    )
    edges = with_group_aggregate(
        account_contacts, "contact", F.min("high").alias("low"), spread_by="high"
    )
    components = connected_components(
        edges.select("high", "low").filter(col("high") != col("low"))
    )
    joined = accounts.join(components, col("customer_id") == col("high"), "left")
    return joined.select(
        *accounts.columns, coalesce("low", "customer_id").alias("master_id")
    )


def identity_clusters(accounts: DataFrame) -> DataFrame:
    """Return each account's `master_id` (the smallest ID in its cluster) and `cluster_size`."""
    id_mapping = _with_master_id(accounts).select("customer_id", "master_id")
    size = count("*").alias("cluster_size")
    return with_group_aggregate(
        id_mapping, "master_id", size, spread_by="customer_id"
    ).select("customer_id", "master_id", "cluster_size")


def build_master_records(accounts: DataFrame) -> DataFrame:
    """Build one master record per cluster from the latest non-missing value of each field.

    Blank strings count as missing. Ties on `updated_at` are broken by the highest customer ID.
    """

    def get_latest_value(field: str) -> Column:
        candidate = when(trim(field) != "", struct("updated_at", "customer_id", field))
        return F.max(candidate)[field].alias(field)

    return (
        _with_master_id(accounts)
        .groupBy("master_id")
        .agg(
            count("*").alias("accounts"),
            *map(get_latest_value, _MASTER_FIELDS),
            F.max("updated_at").alias("updated_at"),
        )
    )
