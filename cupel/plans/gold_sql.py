"""DuckDB reference queries for the ``gold`` jobs."""

from cupel.plans.common_sql import RUN_TIME, WITH_TABLES


def sales_fact(orders_table: str, customers_table: str) -> str:
    return f"""
        SELECT order_id, customer_id AS customer_key, product_id, amount, order_date AS order_timestamp,
               order_date::DATE AS order_date, {RUN_TIME} AS ingestion_timestamp
        FROM {orders_table} WHERE customer_id IN (SELECT customer_id FROM {customers_table} WHERE is_active)"""


def reject_counts(rejects_table: str) -> str:
    return f"""
        SELECT table_name, error_reason, count(*) AS error_count, max(rejected_at) AS last_error_detected
        FROM {rejects_table} GROUP BY ALL"""


CUSTOMER_DIMENSION = f"""{WITH_TABLES}
SELECT customer_id AS customer_key, customer_id, name AS customer_name, email AS customer_email, signup_date,
       {RUN_TIME} AS ingestion_timestamp
FROM silver_customers WHERE is_active"""

SALES_FACT = f"{WITH_TABLES} {sales_fact('silver_orders', 'silver_customers')}"

SALES_WITH_CUSTOMERS = f"{WITH_TABLES} SELECT * FROM sales"

REJECT_COUNTS = f"{WITH_TABLES} {reject_counts('rejects')}"
