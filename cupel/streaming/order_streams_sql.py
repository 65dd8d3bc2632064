"""DuckDB SQL equivalents of the final results of ``order_streams``."""

from cupel.plans.common_sql import WITH_TABLES, clean_lines_sql, is_valid

FIRST_ARRIVED_ORDERS = f"""{WITH_TABLES}
SELECT * EXCLUDE (raw), raw.loaded_at AS ingestion_timestamp FROM ({clean_lines_sql("lines")})
WHERE customer_id IN (SELECT customer_id FROM silver_customers)
  AND order_id NOT IN (SELECT order_id FROM silver_orders)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY raw.loaded_at, raw.order_date DESC, raw.customer_id DESC, raw.product_id DESC, amount DESC) = 1"""

HOURLY_REVENUE = f"""{WITH_TABLES}
SELECT date_trunc('hour', order_date) AS hour_start, count(*) AS line_count, sum(amount) AS revenue
FROM (SELECT DISTINCT * EXCLUDE (raw) FROM ({clean_lines_sql("lines")}))
WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM silver_customers WHERE is_active)
GROUP BY ALL"""

PENDING_ORDERS = f"""{WITH_TABLES},
arrivals AS (
    SELECT order_id, customer_id, min(raw.loaded_at) AS arrived_at FROM ({clean_lines_sql("lines")}) GROUP BY ALL
),
known AS (SELECT customer_id, min(loaded_at) AS known_at FROM events WHERE {is_valid()} GROUP BY ALL)
SELECT order_id, customer_id, arrived_at, if(known_at IS NULL, 'waiting', 'released') AS status, known_at AS released_at
FROM arrivals ANTI JOIN silver_customers USING (customer_id) LEFT JOIN known USING (customer_id)
WHERE known_at IS NULL OR known_at > arrived_at"""
