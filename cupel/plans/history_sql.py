"""DuckDB SQL equivalents of the ``history`` plans."""

from cupel.plans.common_sql import (
    LATEST_EVENT_FIRST,
    WITH_TABLES,
    json_scalar_sql,
    trim_sql,
    deduplicate_lines_sql,
)

_WITH_WRITES = f"""{WITH_TABLES},
writes AS (
    FROM events QUALIFY row_number() OVER (PARTITION BY document_id, event_timestamp ORDER BY {LATEST_EVENT_FIRST}) = 1
)"""

CUSTOMER_LOOKUP = f"""{WITH_TABLES}
SELECT * FROM (
    SELECT customer_id, 'silver' AS layer, ingestion_timestamp AS version_at, email, is_active FROM silver_customers
    UNION ALL
    SELECT customer_id, 'bronze', event_timestamp, {json_scalar_sql("document", "$.fields.email.stringValue")}, is_active
    FROM events
) WHERE customer_id IN ('cust-000000001', 'cust-100000042')"""

MONTH_END_CUSTOMERS = f"""{WITH_TABLES}
SELECT snapshot_at, customer_id, name, email, is_active, signup_date, event_timestamp AS version_at
FROM (SELECT *, unnest(['2026-05-01', '2026-06-01', '2026-07-01']::TIMESTAMP[]) AS snapshot_at FROM events)
WHERE event_timestamp < snapshot_at
QUALIFY row_number() OVER (PARTITION BY snapshot_at, customer_id ORDER BY {LATEST_EVENT_FIRST}) = 1
    AND NOT is_deleted"""

CUSTOMER_VERSIONS = f"""{_WITH_WRITES},
changes AS (
    FROM (SELECT *, struct_pack(name, email, is_active, signup_date, is_deleted) AS state FROM writes)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY event_timestamp)
)
SELECT customer_id, row_number() OVER timeline AS version_no, name, email, is_active, signup_date, is_deleted,
       event_timestamp AS valid_from, lead(event_timestamp) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY customer_id ORDER BY event_timestamp)"""

ORDERS_WITH_CUSTOMERS_AS_OF = f"""{_WITH_WRITES}
SELECT o.raw.id AS source_id, o.customer_id, amount, order_date, event_timestamp AS version_at, email, is_active
FROM ({deduplicate_lines_sql("lines")}) o
ASOF LEFT JOIN writes ON o.customer_id = writes.customer_id AND order_date >= event_timestamp"""

IDENTITY_GROUPS = f"""{WITH_TABLES},
contacts AS (SELECT *, {trim_sql(json_scalar_sql("document", "$.fields.phone.stringValue"))} AS phone FROM events),
identifiers AS (
    SELECT customer_id, 'email ' || email AS identifier FROM contacts WHERE email LIKE '%@%.%'
    UNION SELECT customer_id, 'phone ' || phone FROM contacts WHERE phone <> ''
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM events
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN identifiers a ON a.customer_id = other JOIN identifiers b USING (identifier)
)
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY ALL"""
