"""DuckDB SQL equivalents of the ``privacy`` plans."""

from cupel.plans.common_sql import LATEST_EVENT_FIRST, WITH_TABLES, mask_email_sql

CUSTOMERS_BY_ACCESS = f"""
SELECT 'clear' AS access, customer_id, name, email FROM stored_customers
UNION ALL SELECT 'masked', customer_id, name, {mask_email_sql("email")} FROM stored_customers
UNION ALL SELECT 'denied', customer_id, name, NULL FROM stored_customers"""

MASKED_SALES = f"{WITH_TABLES} SELECT * REPLACE ({mask_email_sql('customer_email')} AS customer_email) FROM sales"

ERASED_CUSTOMERS = f"""{WITH_TABLES},
deleted AS (
    SELECT customer_id AS id, event_timestamp AS deleted_at FROM events
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY {LATEST_EVENT_FIRST}) = 1 AND is_deleted
)
SELECT id AS customer_id, deleted_at,
       (SELECT count(*) FROM silver_customers WHERE customer_id = id) AS silver_rows,
       (SELECT count(*) FROM events WHERE document_id = id AND NOT is_deleted) AS bronze_rows,
       (SELECT count(*) FROM rejects WHERE record_key = id AND table_name = 'customers') AS reject_rows
FROM deleted
WHERE NOT EXISTS (FROM silver_customers WHERE customer_id = id AND ingestion_timestamp >= deleted_at)"""
