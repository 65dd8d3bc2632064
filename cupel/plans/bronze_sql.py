"""DuckDB reference queries for the ``bronze`` jobs."""

from cupel.plans.common_sql import WITH_TABLES, canonical_json_sql

DOCUMENT_FIELD_TYPES = f"""{WITH_TABLES},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS event_no, document_id, event_timestamp, document FROM events),
nodes(event_no, field_path, node) AS (
    SELECT event_no, field.key, field.value
    FROM numbered, json_each(document, '$.fields') field WHERE json_type(document, '$.fields') = 'OBJECT'
    UNION ALL
    SELECT event_no, field_path || if(json_type(inside) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM (
        SELECT *, CASE WHEN json_type(node, '$.mapValue.fields') = 'OBJECT' THEN node -> '$.mapValue.fields'
                       WHEN json_type(node, '$.arrayValue.values') = 'ARRAY' THEN node -> '$.arrayValue.values'
                  END AS inside
        FROM nodes WHERE len(json_keys(node)) = 1
    ), json_each(inside) child
)
SELECT field_path, json_keys(node)[1] AS value_type, count(DISTINCT event_no) AS event_count,
       count(DISTINCT document_id) AS customer_count, min(event_timestamp) AS first_seen,
       max(event_timestamp) AS last_seen
FROM nodes JOIN numbered USING (event_no) WHERE len(json_keys(node)) = 1 GROUP BY ALL"""

DISTINCT_WRITES = f"""{WITH_TABLES}
SELECT document_id, event_type, event_timestamp, coalesce({canonical_json_sql("document")}, data) AS data,
       event_timestamp::DATE AS event_day, min(loaded_at) AS first_loaded_at, count(*) AS deliveries
FROM events GROUP BY ALL"""

ARRIVAL_DELAYS = f"""{WITH_TABLES},
arrivals AS (
    SELECT loaded_at, (epoch_us(loaded_at) - epoch_us(event_timestamp)) / 1e6 AS delay,
           event_timestamp < max(event_timestamp) OVER (
               PARTITION BY document_id ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS is_overtaken
    FROM events
)
SELECT loaded_at::DATE AS load_day, count(*) AS event_count, count(*) FILTER (delay > 3600) AS late_count,
       count(*) FILTER (is_overtaken) AS out_of_order_count, quantile_disc(delay, 0.5) AS median_delay,
       max(delay) AS max_delay
FROM arrivals GROUP BY ALL"""

SORTED_ORDERS = """
SELECT row_number() OVER (ORDER BY id, order_date, customer_id, product_id, amount) AS position,
       id, customer_id, product_id, amount, order_date
FROM orders_raw"""
