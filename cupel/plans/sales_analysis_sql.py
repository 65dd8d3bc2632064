"""DuckDB SQL equivalents of the jobs in ``sales_analysis``."""

from cupel.plans.common_sql import WITH_TABLES

SALES_SUMMARY = f"""{WITH_TABLES}
SELECT ['month_product', 'month', 'product', 'all'][grouping(order_month, product_id) + 1] AS grain,
       order_month, product_id, sum(amount) AS revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS buyer_count, revenue / order_count AS average_ticket
FROM facts GROUP BY CUBE (order_month, product_id) HAVING count(*) > 0"""

PRODUCT_REVENUE_TREND = f"""{WITH_TABLES}
SELECT *,
       sum(revenue) OVER (PARTITION BY product_id ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY product_id, date_trunc('month', order_date) ORDER BY order_date) AS revenue_mtd
FROM (SELECT product_id, order_day AS order_date, sum(amount) AS revenue FROM facts GROUP BY ALL)"""

MONTHLY_TOP_PRODUCTS = f"""{WITH_TABLES},
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, product_id))::INT AS position,
           revenue / nullif(sum(revenue) OVER (PARTITION BY order_month), 0) AS revenue_share
    FROM (SELECT order_month, product_id, round(sum(amount), 2) AS revenue FROM facts GROUP BY ALL)
)
SELECT this.order_month, this.position, this.product_id, this.revenue, this.revenue_share,
       earlier.position AS previous_position
FROM ranked this LEFT JOIN ranked earlier
  ON earlier.product_id = this.product_id AND earlier.order_month + INTERVAL 1 MONTH = this.order_month
WHERE this.position <= 10"""

COHORT_RETENTION = f"""{WITH_TABLES},
members AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
    FROM silver_customers WHERE is_active AND signup_date IS NOT NULL GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, order_month, cohort_size, count(DISTINCT customer_id) AS buyer_count,
       buyer_count / cohort_size AS retention, sum(amount) AS revenue
FROM facts JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size"""

PRODUCT_PAIRS = f"""{WITH_TABLES},
items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT customer_id, order_date, product_id FROM facts)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS checkout_count,
       count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM facts) / (a.support * b.support) AS lift
FROM items a JOIN items b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING count(*) >= 2"""

AMOUNT_OUTLIERS = """
SELECT order_id, customer_id, product_id, amount,
       quantile_disc(amount, 0.5) OVER (PARTITION BY product_id) AS median_amount
FROM stored_orders WHERE amount > 0 AND isfinite(amount)
QUALIFY amount > 16 * median_amount"""
