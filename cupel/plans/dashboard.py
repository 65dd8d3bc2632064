"""Metrics for the sales and data-quality dashboards.

If the warehouse has a star schema, sales reports read it as of its last rebuild, and date filters
prune partitions. Otherwise they derive the star schema from silver.
"""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
)

from cupel.clock import DEFAULT_RUN_TIME
from cupel.operators.joins import salted_join
from cupel.operators.ranking import top_k
from cupel.plans.common import SeededWarehouse, read_table
from cupel.plans.gold import (
    filter_by_dim_customers,
    read_dimension,
    read_order_facts,
    rebuild_star,
)
from cupel.plans.refresh import refresh
from cupel.storage.scratch import materialize
from cupel.storage.warehouse import Warehouse
from cupel.tables import DIM_CUSTOMERS, FACT_SALES, INVALID_RECORDS, SALES_PERFORMANCE

_CUSTOMER_COLUMNS = ["customer_name", "customer_email"]


def build_weighted_sales(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return sales with a weighted ``revenue`` column, equivalent to the sales view for sums and distinct counts.

    The view repeats each fact row once per matching dimension row. Weighting the amount by that count
    gives the same totals while avoiding join fan-out for high-volume customers.
    """
    key_counts = dimension.groupBy("customer_key").agg(count("*").alias("copies"))
    return salted_join(facts, key_counts, "customer_key").withColumn(
        "revenue", col("amount") * col("copies")
    )


def filter_by_period(
    sales: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter sales to dates between ``start`` and ``end``, inclusive. Either bound may be ``None``."""
    if start:
        sales = sales.filter(col("order_date") >= start)
    return sales.filter(col("order_date") <= end) if end else sales


def sales_kpis(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return total revenue, distinct order count and average order value."""
    totals = _read_sales(spark, data_dir, start, end).agg(
        F.sum("revenue").alias("revenue"),
        count_distinct("order_id").alias("order_count"),
    )
    return totals.withColumn("average_ticket", try_divide("revenue", "order_count"))


def sales_by_day(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return revenue per day, omitting days with no sales."""
    return (
        _read_sales(spark, data_dir, start, end)
        .groupBy("order_date")
        .agg(F.sum("revenue").alias("revenue"))
    )


def sales_by_product(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return revenue per product, omitting products with no sales."""
    return (
        _read_sales(spark, data_dir, start, end)
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )


def product_sales_in_period(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    start: date = date(2026, 3, 1),
    end: date = date(2026, 3, 7),
) -> DataFrame:
    """Return order count and revenue per day and product, scanning only the period's fact table partitions."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    if not warehouse.exists(FACT_SALES):
        rebuild_star(warehouse, as_of)
    sales = build_weighted_sales(
        filter_by_period(warehouse.read(FACT_SALES), start, end),
        warehouse.read(DIM_CUSTOMERS),
    )
    return sales.groupBy("order_date", "product_id").agg(
        count_distinct("order_id").alias("order_count"),
        F.sum("revenue").alias("revenue"),
    )


def top_customers(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the top ``k`` customers by revenue, identified by name and email as in the sales view."""
    facts, dimension = _read_star_schema(spark, data_dir)
    spend = (
        filter_by_period(facts, start, end)
        .groupBy("customer_key")
        .agg(F.sum("amount").alias("spend"))
    )
    revenue = (
        salted_join(dimension, spend, "customer_key")
        .groupBy(*_CUSTOMER_COLUMNS)
        .agg(F.sum("spend").alias("revenue"))
    )
    return _get_top_customers(revenue, k).withColumn("revenue", F.round("revenue", 2))


def preview_sales(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return up to ``k`` arbitrary rows of the sales view as a post-build smoke test."""
    facts, dimension = _read_star_schema(spark, data_dir)
    # Nearly every order is in the view, so a small subset usually suffices. Otherwise, fall back to joining all orders.
    preview = materialize(
        SALES_PERFORMANCE.over(facts.limit(100 * k), dimension).limit(k)
    )
    if preview.count() == k:
        return preview
    return SALES_PERFORMANCE.over(
        filter_by_dim_customers(facts, dimension).limit(k), dimension
    ).limit(k)


def sales_dashboard(
    warehouse: Warehouse, start: date, end: date, k: int = 10
) -> DataFrame:
    """Compute all sales dashboard tiles for a period in a single date-filtered scan of the published sales view."""
    tile_keys = {
        "total": [],
        "day": ["order_date"],
        "product": ["product_id"],
        "customer": _CUSTOMER_COLUMNS,
    }
    sales = filter_by_period(warehouse.publish(SALES_PERFORMANCE), start, end)
    orders = sales.groupBy(
        "order_id", "order_date", "product_id", *_CUSTOMER_COLUMNS
    ).agg(F.sum("amount").alias("amount"))
    orders = materialize(orders)

    def build_tile(name: str) -> DataFrame:
        measures = F.sum("amount").alias("revenue"), count_distinct("order_id").alias(
            "order_count"
        )
        aggregated = (
            orders.groupBy(*tile_keys[name])
            .agg(*measures)
            .withColumn("tile", lit(name))
        )
        return _get_top_customers(aggregated, k) if name == "customer" else aggregated

    tiles = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(build_tile, tile_keys),
    )
    average_ticket = try_divide("revenue", "order_count").alias("average_ticket")
    return tiles.select(
        "tile",
        "order_date",
        "product_id",
        "position",
        *_CUSTOMER_COLUMNS,
        "revenue",
        "order_count",
        average_ticket
    )


def serve_sales_dashboard(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    start: date = date(2026, 3, 16),
    end: date = date(2026, 4, 15),
) -> DataFrame:
    """Refresh the warehouse and return the full sales dashboard for one period from the gold tables.

    To query additional periods without refreshing, call ``sales_dashboard``.
    """
    warehouse = SeededWarehouse(spark, data_dir, root)
    refresh(warehouse, as_of)
    return sales_dashboard(warehouse, start, end)


def errors_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by reason across all entities."""
    return (
        read_table(spark, data_dir, INVALID_RECORDS)
        .groupBy("error_reason")
        .agg(count("*").alias("error_count"))
    )


def _get_top_customers(customer_revenue: DataFrame, k: int) -> DataFrame:
    return top_k(
        customer_revenue,
        [F.round("revenue", 2).desc(), *map(asc_nulls_last, _CUSTOMER_COLUMNS)],
        k,
    )


def _read_star_schema(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the order facts and the customer dimension that callers must join to filter them."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(FACT_SALES) and warehouse.exists(DIM_CUSTOMERS):
        return warehouse.read(FACT_SALES), warehouse.read(DIM_CUSTOMERS)
    return read_order_facts(spark, data_dir), read_dimension(spark, data_dir)


def _read_sales(
    spark: SparkSession, data_dir: str, start: date | None, end: date | None
) -> DataFrame:
    facts, dimension = _read_star_schema(spark, data_dir)
    return build_weighted_sales(filter_by_period(facts, start, end), dimension)
