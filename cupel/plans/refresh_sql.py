"""DuckDB SQL equivalents of the jobs in ``refresh``."""

from cupel.plans.common_sql import RUN_TIME, WITH_TABLES
from cupel.plans.customers_sql import merge_customers_sql, new_customer_rejects_sql
from cupel.plans.gold_sql import reject_counts, sales_fact
from cupel.plans.orders_sql import inserted_orders, new_order_rejects

WITH_INITIAL_STATE = f"""{WITH_TABLES},
customers_0 AS (FROM silver_customers), orders_0 AS (FROM silver_orders), rejects_0 AS (FROM rejects)"""


def refreshed_tables(
    run: int, as_of: str = RUN_TIME, bronze_filter: str = "true"
) -> str:
    """Build CTEs ``customers_<run>``, ``orders_<run>``, ``rejects_<run>`` and ``fact_<run>`` from the previous run."""
    events = f"(FROM events WHERE {bronze_filter})"
    order_lines = f"(FROM lines WHERE {bronze_filter})"
    customers = f"customers_{run}"
    prev_rejects = f"rejects_{run - 1}"
    prev_orders = f"orders_{run - 1}"
    return f"""
        {customers} AS ({merge_customers_sql(events, f"customers_{run - 1}", as_of)}),
        rejects_{run} AS (
            FROM {prev_rejects}
            UNION ALL BY NAME {new_customer_rejects_sql(events, prev_rejects, as_of)}
            UNION ALL BY NAME {new_order_rejects(order_lines, customers, prev_rejects, as_of)}),
        orders_{run} AS (FROM {prev_orders} UNION ALL {inserted_orders(order_lines, customers, prev_orders, as_of)}),
        fact_{run} AS ({sales_fact(f"orders_{run}", customers)})"""


def _monthly_run(run: int, run_date: str) -> str:
    return refreshed_tables(
        run, f"TIMESTAMP '{run_date}'", f"loaded_at < TIMESTAMP '{run_date}'"
    )


REFRESHED_FACT = f"{WITH_INITIAL_STATE}, {refreshed_tables(1)} SELECT * FROM fact_1"

REFRESHED_REJECT_COUNTS = (
    f"{WITH_INITIAL_STATE}, {refreshed_tables(1)} {reject_counts('rejects_1')}"
)

BACKFILLED_ORDERS = f"""{WITH_INITIAL_STATE},
{_monthly_run(1, "2026-05-01")}, {_monthly_run(2, "2026-06-01")}, {_monthly_run(3, "2026-07-01")}
SELECT * FROM orders_3 ANTI JOIN orders_0 USING (order_id)"""

CHANGED_FACT_DAYS = f"""{WITH_TABLES},
inserted AS ({inserted_orders("lines", "silver_customers", "silver_orders")}),
updated AS (
    SELECT *, false AS is_new FROM ({sales_fact("silver_orders", "silver_customers")})
    UNION ALL SELECT *, true FROM ({sales_fact("inserted", "silver_customers")})
)
SELECT order_date, count(*) FILTER (NOT is_new) AS rows_before, count(*) AS rows_after,
       sum(amount) AS revenue_after, bool_or(is_new) AS rewritten
FROM updated GROUP BY ALL"""

FACT_CHANGES = f"""{WITH_INITIAL_STATE}, {refreshed_tables(1)},
signed AS (
    SELECT *, -1 AS sign FROM ({sales_fact("silver_orders", "silver_customers")}) UNION ALL SELECT *, 1 FROM fact_1
)
SELECT *, CASE WHEN row_delta < 0 THEN 'customer_left'
               WHEN order_id IN (SELECT order_id FROM silver_orders) THEN 'customer_entered'
               ELSE 'new_order' END AS cause
FROM (SELECT order_id, customer_key, product_id, amount, order_timestamp, sum(sign)::BIGINT AS row_delta
      FROM signed GROUP BY ALL)
WHERE row_delta <> 0"""
