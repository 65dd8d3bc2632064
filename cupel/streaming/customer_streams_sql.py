"""DuckDB SQL equivalents of the final results of ``customer_streams``."""

from cupel.plans.common_sql import WITH_TABLES, is_valid, reject_reason_sql
from cupel.plans.customers_sql import PAYLOAD, SILVER_COLUMNS

LATEST_VALID_CUSTOMERS = f"""{WITH_TABLES}
SELECT {SILVER_COLUMNS} FROM events WHERE {is_valid()}
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY event_timestamp DESC, name DESC, email DESC, is_active DESC NULLS LAST, signup_date DESC) = 1"""

CUSTOMER_REJECT_COUNTS = f"""{WITH_TABLES},
logged AS (
    SELECT document_id, {reject_reason_sql()} AS error_reason, {PAYLOAD} AS payload, min(loaded_at) AS rejected_at
    FROM events GROUP BY ALL
)
SELECT error_reason, count(*) AS error_count, count(DISTINCT document_id) AS customer_count,
       max(rejected_at) AS last_error_detected
FROM logged WHERE error_reason IS NOT NULL GROUP BY ALL"""

EDIT_BURSTS = f"""{WITH_TABLES},
writes AS (
    SELECT *, event_timestamp >= lag(event_timestamp) OVER timeline + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT customer_id, event_timestamp FROM events)
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS burst
    FROM writes
)
SELECT customer_id, min(event_timestamp) AS first_write, max(event_timestamp) AS last_write, count(*) AS write_count
FROM numbered GROUP BY customer_id, burst HAVING count(*) >= 3"""
