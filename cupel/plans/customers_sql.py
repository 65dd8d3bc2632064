"""DuckDB reference queries for the ``customers`` jobs."""

from cupel.plans.common_sql import (
    LATEST_EVENT_FIRST,
    RUN_TIME,
    WITH_TABLES,
    canonical_json_sql,
    is_valid,
    reject_reason_sql,
)

SILVER_COLUMNS = "customer_id, name, email, is_active, signup_date, event_timestamp AS ingestion_timestamp"
PAYLOAD = f"coalesce({canonical_json_sql('document')}, data, 'null')"


def new_customer_rejects_sql(
    events_table: str, rejects_table: str, as_of: str = RUN_TIME
) -> str:
    return f"""
        SELECT * FROM (
            SELECT DISTINCT 'customers' AS table_name, document_id AS record_key,
                   {reject_reason_sql(as_of)} AS error_reason, {PAYLOAD} AS rejected_payload, {as_of} AS rejected_at
            FROM {events_table}
        ) ANTI JOIN {rejects_table} USING (table_name, record_key, rejected_payload)
        WHERE error_reason IS NOT NULL"""


def merge_customers_sql(
    events_table: str, target_table: str, as_of: str = RUN_TIME
) -> str:
    return f"""
        WITH changes AS (
            SELECT {SILVER_COLUMNS} FROM {events_table}
            QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY {LATEST_EVENT_FIRST}) = 1
                AND {is_valid(as_of)}
        )
        SELECT unnest(CASE WHEN old.customer_id IS NULL OR new.ingestion_timestamp > old.ingestion_timestamp
                           THEN new ELSE old END)
        FROM {target_table} old FULL JOIN changes new ON old.customer_id = new.customer_id"""


CLEANED_CUSTOMERS = f"{WITH_TABLES} SELECT {SILVER_COLUMNS} FROM events"

NEW_CUSTOMER_REJECTS = f"{WITH_TABLES} {new_customer_rejects_sql('events', 'rejects')}"

MERGED_CUSTOMERS = (
    f"{WITH_TABLES} SELECT * FROM ({merge_customers_sql('events', 'silver_customers')})"
)

LATEST_ROW_PER_CUSTOMER = f"""{WITH_TABLES}
SELECT * FROM silver_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY ingestion_timestamp DESC, name DESC NULLS LAST, email DESC NULLS LAST, is_active DESC NULLS LAST,
             signup_date DESC NULLS LAST) = 1"""
