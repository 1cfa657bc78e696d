"""Customer queries: PII masking, golden records, corrections, identity resolution and history."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.identity import identity_clusters, build_master_records
from tillworks.plans import customers
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import silver_lake
from tillworks.sources.extracts import read_extract
from tillworks.sources.lakehouse import Lakehouse


def customer_pii_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst view of the accounts, with PII hashed, redacted or nulled."""
    accounts_df = read_extract(spark, data_dir, "crm_customers")
    return customers.create_masked_view(accounts_df, "masked_customers")


_MASKED_ACCOUNT = """customer_id,
       CASE WHEN full_name IS NOT NULL THEN 'REDACTED' END AS full_name,
       sha256(nullif(lower(trim(email, ' ')), '')) AS email,
       NULL::VARCHAR AS phone,
       CASE WHEN billing_address IS NOT NULL THEN 'REDACTED' END AS billing_address,
       '****' || regexp_extract(regexp_replace(card_number, '[^0-9]', '', 'g'), '.(....)$', 1)
           AS card_number,
       country"""

CUSTOMER_PII_MASKING_SQL = f"SELECT {_MASKED_ACCOUNT}, updated_at FROM crm_customers"


def customer_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each buyer's latest country and return one record per account holder or buyer."""
    lake = silver_lake(spark, data_dir)
    customers.import_accounts(lake, read_extract(spark, data_dir, "crm_customers"))
    merged_df = customers.merge_latest_countries(lake)
    return merged_df.select("customer_id", "full_name", "email", "country", "outcome")


CUSTOMER_GOLDEN_RECORD_SQL = """
WITH buyers AS (
    SELECT customer_id, country
    FROM retail_transactions
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY invoice_date DESC NULLS LAST, invoice_id DESC NULLS LAST, country DESC NULLS LAST
    ) = 1
)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, full_name, email,
       CASE WHEN b.customer_id IS NULL THEN a.country ELSE b.country END AS country,
       CASE WHEN a.customer_id IS NULL THEN 'inserted'
            WHEN b.customer_id IS NOT NULL AND a.country IS DISTINCT FROM b.country THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM crm_customers a FULL JOIN buyers b ON a.customer_id = b.customer_id
"""


def customer_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all correction batches and return the latest account record for each customer."""
    lake = Lakehouse.scratch(spark)
    customers.import_accounts(lake, read_extract(spark, data_dir, "crm_customers"))
    customers.merge_corrections(lake, read_extract(spark, data_dir, "customer_updates"))
    return customers.account_table(lake).read()


CUSTOMER_CORRECTION_MERGE_SQL = """
SELECT * FROM (
    SELECT * FROM crm_customers
    UNION ALL BY NAME
    SELECT * EXCLUDE (ds) FROM customer_updates
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST
) = 1
"""


def analyst_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the masked view from a separate analyst session after merging corrections."""
    lake = silver_lake(spark, data_dir)
    customers.import_accounts(lake, read_extract(spark, data_dir, "crm_customers"))
    customers.publish_customer_mart(lake, "customer_mart")
    customers.merge_corrections(lake, read_extract(spark, data_dir, "customer_updates"))
    return lake.gold("analyst_copy").replace(
        spark.newSession().table("default.customer_mart")
    )


ANALYST_CUSTOMER_MART_SQL = f"""
WITH corrected AS ({CUSTOMER_CORRECTION_MERGE_SQL}),
sales AS (
    SELECT customer_id, count(DISTINCT invoice_id) AS orders, {sql.REVENUE_SQL} AS revenue
    FROM retail_transactions
    GROUP BY customer_id
)
SELECT {_MASKED_ACCOUNT}, coalesce(orders, 0) AS order_count, revenue
FROM corrected LEFT JOIN sales USING (customer_id)
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by clustering accounts connected through shared emails or phones."""
    return identity_clusters(read_extract(spark, data_dir, "crm_customers"))


CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'e' || nullif(lower(trim(email, ' ')), '') AS contact FROM crm_customers
    UNION ALL
    SELECT customer_id, 'p' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    FROM crm_customers
),
spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b
    FROM contacts
    WHERE contact IS NOT NULL
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached AS (
    SELECT customer_id, customer_id AS source FROM crm_customers
    UNION
    SELECT b, source FROM reached JOIN links ON customer_id = a WHERE source < b
),
masters AS (SELECT customer_id, min(source) AS master_id FROM reached GROUP BY customer_id)
SELECT *, count(*) OVER (PARTITION BY master_id) AS cluster_size FROM masters
"""


def customer_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per identity cluster from each field's latest non-blank value."""
    master_records_df = build_master_records(
        read_extract(spark, data_dir, "crm_customers")
    )
    return Lakehouse.scratch(spark).gold("customer_masters").replace(master_records_df)


_NEWEST_FIELDS = ", ".join(
    f"""last({field} ORDER BY updated_at NULLS FIRST, customer_id)
            FILTER (trim({field}, ' ') <> '') AS {field}"""
    for field in ("full_name", "email", "phone", "billing_address", "country")
)

CUSTOMER_MASTER_RECORDS_SQL = f"""
SELECT master_id, count(*) AS accounts, {_NEWEST_FIELDS}, max(updated_at) AS updated_at
FROM crm_customers JOIN ({CUSTOMER_IDENTITY_CLUSTERS_SQL}) USING (customer_id)
GROUP BY master_id
"""


def dim_customer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 country history after all updates, including late-arriving ones."""
    history = customers.AccountHistory(Lakehouse.scratch(spark))
    history.start_from(read_extract(spark, data_dir, "crm_customers"))
    history.merge(read_extract(spark, data_dir, "customer_updates"))
    return history.dimension.read()


DIM_CUSTOMER_SCD2_MERGE_SQL = f"""
WITH edits AS (
    SELECT customer_id, updated_at AS observed_at, country, update_id FROM customer_updates
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    UNION ALL
    SELECT customer_id, coalesce(updated_at, TIMESTAMP '1970-01-01'), country, NULL
    FROM crm_customers
),
observations AS (
    SELECT * FROM edits
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, observed_at ORDER BY update_id DESC NULLS LAST
    ) = 1
),
{sql.VERSIONS_CTE}
SELECT customer_id, country, valid_from, valid_to, valid_to IS NULL AS is_current FROM versions
"""
