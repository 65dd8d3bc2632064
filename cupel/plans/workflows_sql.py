"""DuckDB SQL equivalents of the jobs in ``workflows``."""

from cupel.plans.api_users_sql import REQUEST_OUTCOME
from cupel.plans.common_sql import RUN_TIME, WITH_TABLES, clean_lines_sql
from cupel.plans.customers_sql import SILVER_COLUMNS
from cupel.plans.refresh_sql import WITH_INITIAL_STATE, refreshed_tables

INITIAL_GOLD_PER_CUSTOMER = f"""{WITH_TABLES},
customers_0 AS (SELECT {SILVER_COLUMNS} FROM events),
orders_0 AS (SELECT * EXCLUDE (raw), {RUN_TIME} AS ingestion_timestamp FROM ({clean_lines_sql("lines")})),
rejects_0 AS (FROM rejects WHERE false),
{refreshed_tables(1)},
members AS (SELECT customer_id AS customer_key, count(*) AS dimension_rows FROM customers_1 WHERE is_active GROUP BY 1),
totals AS (SELECT customer_key, count(*) AS fact_rows, sum(amount) AS revenue FROM fact_1 GROUP BY 1)
SELECT customer_key, dimension_rows, coalesce(fact_rows, 0) AS fact_rows, coalesce(revenue, 0) AS revenue
FROM members LEFT JOIN totals USING (customer_key)"""

ROW_COUNTS_BEFORE_AND_AFTER_RUN = f"""{WITH_INITIAL_STATE}, {refreshed_tables(1)}
SELECT 'quarantine.invalid_records' AS table_name, (SELECT count(*) FROM rejects_0) AS rows_before,
       count(*) AS rows_after FROM rejects_1
UNION ALL SELECT 'silver.customers', (SELECT count(*) FROM customers_0), count(*) FROM customers_1
UNION ALL SELECT 'silver.orders', (SELECT count(*) FROM orders_0), count(*) FROM orders_1
UNION ALL SELECT 'gold.dim_customers', 0, count(*) FROM customers_1 WHERE is_active
UNION ALL SELECT 'gold.fact_sales', 0, count(*) FROM fact_1
UNION ALL SELECT 'landing.users', 0, count(*) FROM responses WHERE {REQUEST_OUTCOME} = 'landed'"""
