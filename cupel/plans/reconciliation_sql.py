"""DuckDB SQL equivalents of the ``reconciliation`` plans."""

from cupel.plans.common_sql import (
    IS_POSITIVE_AMOUNT,
    LATEST_EVENT_FIRST,
    RUN_TIME,
    LATEST_LINE_FIRST,
    WITH_TABLES,
    clean_lines_sql,
    is_valid,
    reject_reason_sql,
    trim_sql,
    deduplicate_lines_sql,
)

CUSTOMER_EVENT_OUTCOMES = f"""{WITH_TABLES},
judged AS (
    SELECT *, CASE WHEN {reject_reason_sql()} IS NOT NULL THEN 'rejected'
                   WHEN {is_valid()} THEN 'valid' ELSE 'dropped' END AS fate
    FROM events
)
SELECT customer_id, count(*) FILTER (fate = 'valid') AS valid_events,
       count(*) FILTER (fate = 'rejected') AS rejected_events, count(*) FILTER (fate = 'dropped') AS dropped_events,
       first(fate ORDER BY {LATEST_EVENT_FIRST}) AS latest_fate,
       max(event_timestamp) FILTER (fate = 'valid') AS last_valid_at
FROM judged GROUP BY ALL"""

ORDER_LINE_OUTCOMES = f"""{WITH_TABLES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, {IS_POSITIVE_AMOUNT} ORDER BY {LATEST_LINE_FIRST}, loaded_at) AS place
    FROM lines
)
SELECT loaded_at::DATE AS load_day,
       CASE WHEN NOT ({IS_POSITIVE_AMOUNT}) THEN 'not_positive'
            WHEN place > 1 THEN 'superseded'
            WHEN {trim_sql("customer_id")} NOT IN (SELECT customer_id FROM silver_customers) THEN 'customer_unknown'
            WHEN upper({trim_sql("id")}) IN (SELECT order_id FROM silver_orders) THEN 'already_stored'
            ELSE 'inserted' END AS fate,
       count(*) AS row_count
FROM ranked GROUP BY 1, 2"""

MISSING_CUSTOMERS = f"""{WITH_TABLES},
latest AS (FROM events QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY {LATEST_EVENT_FIRST}) = 1)
SELECT customer_id,
       CASE WHEN document_id IS NULL THEN 'never_seen'
            WHEN {is_valid()} THEN 'awaiting_merge' ELSE 'invalid_document' END AS cause,
       count(*) AS order_count, sum(amount) AS revenue
FROM ({deduplicate_lines_sql("lines")}) ANTI JOIN silver_orders USING (order_id)
ANTI JOIN silver_customers USING (customer_id) LEFT JOIN latest USING (customer_id)
GROUP BY ALL"""

CONFLICTING_ORDERS = f"""{WITH_TABLES},
bronze AS (SELECT *, (customer_id, product_id, amount, order_date) AS version FROM ({clean_lines_sql("lines")})),
stored AS (
    SELECT order_id, count(*) AS copies, list((customer_id, product_id, amount, order_date)) AS versions
    FROM silver_orders GROUP BY ALL
)
SELECT order_id, count(DISTINCT version) AS bronze_versions, count(DISTINCT raw.id) AS id_spellings,
       coalesce(max(copies), 0) AS stored_rows,
       count(DISTINCT version) FILTER (NOT list_contains(versions, version)) AS ignored_versions,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM bronze LEFT JOIN stored USING (order_id)
GROUP BY order_id HAVING bronze_versions > 1 OR id_spellings > 1 OR ignored_versions > 0"""

REVENUE_BY_CUSTOMER_STATUS = f"""{WITH_TABLES}
SELECT date_trunc('month', order_date)::DATE AS order_month,
       CASE WHEN customer_id IN (SELECT customer_id FROM silver_customers WHERE is_active) THEN 'in_gold'
            WHEN customer_id IN (SELECT customer_id FROM silver_customers WHERE NOT is_active) THEN 'inactive'
            WHEN customer_id IN (SELECT customer_id FROM silver_customers) THEN 'flag_missing'
            ELSE 'customer_unknown' END AS status,
       count(*) AS order_rows, count(DISTINCT customer_id) AS customer_count, sum(amount) AS revenue
FROM silver_orders GROUP BY 1, 2"""

_CHECKS = {
    "customer_id_unique": (
        "silver_customers",
        "count(*) OVER (PARTITION BY customer_id) = 1",
    ),
    "name_present": ("silver_customers", f"{trim_sql('name')} <> ''"),
    "email_well_formed": ("silver_customers", "email LIKE '%@%.%'"),
    "signup_not_future": ("silver_customers", f"signup_date <= {RUN_TIME}"),
    "order_id_unique": ("silver_orders", "count(*) OVER (PARTITION BY order_id) = 1"),
    "amount_positive": ("silver_orders", IS_POSITIVE_AMOUNT),
    "customer_exists": (
        "silver_orders",
        "customer_id IN (SELECT customer_id FROM silver_customers)",
    ),
}

INTEGRITY_FAILURES = WITH_TABLES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS rows_checked, count(*) FILTER (holds IS NOT true) AS rows_failed
    FROM (SELECT {condition} AS holds FROM {table})"""
    for name, (table, condition) in _CHECKS.items()
)
