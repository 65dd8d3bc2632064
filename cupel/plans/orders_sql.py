"""DuckDB SQL equivalents of the ``orders`` plans."""

from cupel.plans.common_sql import (
    RUN_TIME,
    WITH_TABLES,
    clean_lines_sql,
    parse_json_sql,
    json_string_sql,
    deduplicate_lines_sql,
)


def new_order_rejects(
    lines_table: str, customers_table: str, rejects_table: str, as_of: str = RUN_TIME
) -> str:
    return f"""
        SELECT DISTINCT 'orders' AS table_name, id AS record_key, 'customer_unknown' AS error_reason,
               customer_id, product_id, amount, order_date, {as_of} AS rejected_at
        FROM {lines_table}
        WHERE customer_id NOT IN (SELECT customer_id FROM {customers_table})
          AND id NOT IN (SELECT record_key FROM {rejects_table} WHERE table_name = 'orders')"""


def inserted_orders(
    lines_table: str, customers_table: str, orders_table: str, as_of: str = RUN_TIME
) -> str:
    return f"""
        SELECT * EXCLUDE (raw), {as_of} AS ingestion_timestamp FROM ({deduplicate_lines_sql(lines_table)})
        WHERE customer_id IN (SELECT customer_id FROM {customers_table})
          AND order_id NOT IN (SELECT order_id FROM {orders_table})"""


CLEANED_ORDERS = f"""{WITH_TABLES}
SELECT * EXCLUDE (raw), {RUN_TIME} AS ingestion_timestamp FROM ({clean_lines_sql("lines")})"""

NEW_ORDER_REJECTS = (
    f"{WITH_TABLES} {new_order_rejects('lines', 'silver_customers', 'rejects')}"
)

MERGED_ORDERS = f"""{WITH_TABLES}
SELECT * FROM silver_orders UNION ALL {inserted_orders("lines", "silver_customers", "silver_orders")}"""

RECOVERED_ORDERS = f"""{WITH_TABLES},
payloads AS (
    SELECT record_key AS id,
           {json_string_sql("payload", "$.customer_id")} AS customer_id,
           {json_string_sql("payload", "$.product_id")} AS product_id,
           CASE WHEN json_type(payload, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (payload ->> '$.amount')::DOUBLE END AS amount,
           {json_string_sql("payload", "$.order_date")} AS order_date
    FROM (SELECT record_key, {parse_json_sql("rejected_payload")} AS payload FROM rejects WHERE table_name = 'orders')
),
complete AS (SELECT * FROM payloads WHERE COLUMNS(*) IS NOT NULL)
{inserted_orders("complete", "silver_customers", "silver_orders")}"""
