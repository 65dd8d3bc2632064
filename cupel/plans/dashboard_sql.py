"""DuckDB reference queries for the ``dashboard`` jobs."""

from cupel.plans.common_sql import WITH_TABLES
from cupel.plans.refresh_sql import WITH_INITIAL_STATE, refreshed_tables

HEADLINE_KPIS = f"""{WITH_TABLES}
SELECT sum(amount) AS revenue, count(DISTINCT order_id) AS order_count, revenue / order_count AS average_ticket
FROM sales"""

REVENUE_BY_DAY = (
    f"{WITH_TABLES} SELECT order_date, sum(amount) AS revenue FROM sales GROUP BY ALL"
)

REVENUE_BY_PRODUCT = (
    f"{WITH_TABLES} SELECT product_id, sum(amount) AS revenue FROM sales GROUP BY ALL"
)

PRODUCT_SALES_IN_PERIOD = f"""{WITH_TABLES}
SELECT order_date, product_id, count(DISTINCT order_id) AS order_count, sum(amount) AS revenue
FROM sales WHERE order_date BETWEEN '2026-03-01' AND '2026-03-07' GROUP BY ALL"""

TOP_CUSTOMERS = f"""{WITH_TABLES}
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_name NULLS LAST, customer_email NULLS LAST))::INT
           AS position, *
FROM (SELECT customer_name, customer_email, round(sum(amount), 2) AS revenue FROM sales GROUP BY ALL)
QUALIFY position <= 10"""

REJECTS_BY_REASON = (
    "SELECT error_reason, count(*) AS error_count FROM invalid_records GROUP BY ALL"
)

_MEASURES = "sum(amount) AS revenue, count(DISTINCT order_id) AS order_count"

DASHBOARD_TILES = f"""{WITH_INITIAL_STATE}, {refreshed_tables(1)},
period AS (
    SELECT order_id, product_id, amount, order_date, name AS customer_name, email AS customer_email
    FROM fact_1 JOIN customers_1 ON customer_key = customer_id
    WHERE is_active AND order_date BETWEEN '2026-03-16' AND '2026-04-15'
),
tiles AS (
    SELECT 'total' AS tile, {_MEASURES} FROM period
    UNION ALL BY NAME SELECT 'day' AS tile, order_date, {_MEASURES} FROM period GROUP BY ALL
    UNION ALL BY NAME SELECT 'product' AS tile, product_id, {_MEASURES} FROM period GROUP BY ALL
    UNION ALL BY NAME
    SELECT *, (row_number() OVER (ORDER BY round(revenue, 2) DESC, customer_name, customer_email))::INT AS position
    FROM (SELECT 'customer' AS tile, customer_name, customer_email, {_MEASURES} FROM period GROUP BY ALL)
    QUALIFY position <= 10
)
SELECT tile, order_date, product_id, position, customer_name, customer_email, revenue, order_count,
       revenue / order_count AS average_ticket
FROM tiles"""
