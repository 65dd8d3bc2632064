"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The queries reference input tables by name and return timezone-naive UTC timestamps.
They define each job's expected output for its default arguments, favouring readability over scalability.
"""

RUN_TIME = "TIMESTAMP '2026-07-01 00:00:00'"

LATEST_EVENT_FIRST = "event_timestamp DESC, event_type DESC, data DESC NULLS LAST"
LATEST_LINE_FIRST = "order_date DESC, customer_id DESC, product_id DESC, amount DESC"

# Parquet statistics exclude NaN, which leads DuckDB to assume that isnan() is always false.
IS_POSITIVE_AMOUNT = "amount > 0 AND amount::VARCHAR NOT LIKE '%nan'"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def parse_json_sql(expr: str) -> str:
    return f"TRY_CAST({expr} AS JSON)"


def canonical_json_sql(document: str) -> str:
    return f"json_normalize({document})::VARCHAR"


def json_scalar_sql(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') NOT IN ('OBJECT', 'ARRAY') THEN {document} ->> '{path}' END"


def json_string_sql(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def mask_email_sql(email: str) -> str:
    return (
        f"CASE WHEN contains({email}, '@') THEN 'XXXXX@' || string_split({email}, '@')[-1] "
        f"WHEN {email} IS NOT NULL THEN 'XXXXX' END"
    )


def is_valid(as_of: str = RUN_TIME) -> str:
    return f"name <> '' AND email LIKE '%@%.%' AND signup_date <= {as_of}"


def reject_reason_sql(as_of: str = RUN_TIME) -> str:
    return f"""CASE WHEN coalesce(name, '') = '' THEN 'name_missing'
                    WHEN email NOT LIKE '%@%.%' THEN 'email_malformed'
                    WHEN signup_date > {as_of} THEN 'signup_in_future' END"""


def clean_lines_sql(lines_table: str) -> str:
    """Return SQL that cleans order lines with a positive amount, keeping each original row as ``raw``."""
    trimmed_date = trim_sql("order_date")
    return rf"""
        SELECT upper({trim_sql("id")}) AS order_id, {trim_sql("customer_id")} AS customer_id,
               upper({trim_sql("product_id")}) AS product_id, amount,
               CASE WHEN regexp_full_match({trimmed_date}, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
                    THEN try_strptime({trimmed_date}, '%Y-%m-%d %H:%M:%S') END AS order_date,
               raw
        FROM {lines_table} raw WHERE {IS_POSITIVE_AMOUNT}"""


def deduplicate_lines_sql(lines_table: str) -> str:
    """Return SQL that selects and cleans the latest positive-amount order line for each raw id."""
    return clean_lines_sql(
        f"""(SELECT * FROM {lines_table} WHERE {IS_POSITIVE_AMOUNT}
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_LINE_FIRST}) = 1)"""
    )


def _select_in_utc_sql(table: str, *columns: str) -> str:
    utc_columns = ", ".join(
        f"timezone('UTC', {column}) AS {column}" for column in columns
    )
    return f"SELECT * REPLACE ({utc_columns}) FROM {table}"


WITH_TABLES = f"""
WITH RECURSIVE
responses AS ({_select_in_utc_sql("api_responses", "fetched_at")}),
lines AS ({_select_in_utc_sql("orders_raw", "loaded_at")}),
silver_customers AS ({_select_in_utc_sql("stored_customers", "signup_date", "ingestion_timestamp")}),
silver_orders AS ({_select_in_utc_sql("stored_orders", "order_date", "ingestion_timestamp")}),
rejects AS ({_select_in_utc_sql("invalid_records", "rejected_at")}),
events AS (
    SELECT *,
           document_id AS customer_id,
           {trim_sql(json_scalar_sql("document", "$.fields.name.stringValue"))} AS name,
           lower({trim_sql(json_scalar_sql("document", "$.fields.email.stringValue"))}) AS email,
           CASE lower(document ->> '$.fields.active.booleanValue')
                WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
           timezone('UTC', TRY_CAST(document ->> '$.fields.signup_date.timestampValue' AS TIMESTAMPTZ)) AS signup_date,
           coalesce({canonical_json_sql("document")} = '{{}}', false) AS is_deleted
    FROM (SELECT *, {parse_json_sql("data")} AS document
          FROM ({_select_in_utc_sql("customer_events", "event_timestamp", "loaded_at")}))
),
facts AS (
    SELECT *, order_date::DATE AS order_day, date_trunc('month', order_date)::DATE AS order_month
    FROM silver_orders WHERE customer_id IN (SELECT customer_id FROM silver_customers WHERE is_active)
),
sales AS (
    SELECT order_id, product_id, amount, order_date::DATE AS order_date,
           name AS customer_name, email AS customer_email
    FROM silver_orders JOIN silver_customers USING (customer_id) WHERE is_active
)"""
