"""DuckDB SQL equivalents of the ``quarantine`` plans."""

from cupel.plans.common_sql import RUN_TIME, WITH_TABLES, trim_sql

OPEN_REJECTS = f"""{WITH_TABLES},
rejected AS (
    SELECT table_name, record_key, count(*) AS reject_count,
           first(error_reason ORDER BY rejected_at DESC, error_reason DESC) AS last_reason,
           (({RUN_TIME})::DATE - min(rejected_at)::DATE)::INT AS age_days, max(rejected_at) AS last_at
    FROM rejects GROUP BY ALL
)
SELECT * EXCLUDE (last_at) FROM rejected
WHERE NOT (table_name = 'orders' AND upper({trim_sql("record_key")}) IN (SELECT order_id FROM silver_orders))
  AND NOT (table_name = 'customers'
           AND EXISTS (FROM silver_customers WHERE customer_id = record_key AND ingestion_timestamp > last_at))"""

DAILY_REJECT_SPIKES = f"""{WITH_TABLES},
daily AS (SELECT table_name, rejected_at::DATE AS reject_day, count(*) AS rejects FROM rejects GROUP BY ALL),
calendar AS (
    SELECT table_name, unnest(generate_series(min(reject_day), max(reject_day), INTERVAL 1 DAY))::DATE AS reject_day
    FROM daily GROUP BY table_name
),
series AS (
    SELECT table_name, reject_day, coalesce(rejects, 0) AS reject_count,
           if(count(*) OVER fortnight = 14, sum(reject_count) OVER fortnight, NULL) AS earlier
    FROM calendar LEFT JOIN daily USING (table_name, reject_day)
    WINDOW fortnight AS (PARTITION BY table_name ORDER BY reject_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (earlier), earlier / 14 AS baseline, coalesce(14 * reject_count > 3 * earlier, false) AS is_spike
FROM series"""
