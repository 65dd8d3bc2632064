"""Workflows that orchestrate multiple warehouse jobs."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from cupel.clock import DEFAULT_RUN_TIME
from cupel.plans.api_users import fetch_and_land, get_user_landing_zone
from cupel.plans.common import SeededWarehouse, read_table
from cupel.plans.customers import reload_customers
from cupel.plans.orders import reload_orders
from cupel.plans.refresh import logged_run, refresh
from cupel.session import run_concurrently
from cupel.sources.http import Transport, recorded
from cupel.sources.inputs import read_input, stream_input
from cupel.storage.scratch import materialize
from cupel.storage.warehouse import Warehouse
from cupel.streaming.ingest import stream_changes, stream_uploads
from cupel.tables import (
    CUSTOMER_EVENTS,
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_SALES,
    INVALID_RECORDS,
    ORDERS,
    ORDERS_RAW,
    PLATFORM_HEALTH,
    SALES_PERFORMANCE,
)

log = logging.getLogger(__name__)

BRONZE_TABLES = (CUSTOMER_EVENTS, ORDERS_RAW)
REFRESHED_TABLES = (INVALID_RECORDS, CUSTOMERS, ORDERS, DIM_CUSTOMERS, FACT_SALES)


def provision(warehouse: Warehouse) -> None:
    """Create the layers, their tables and the two views. Existing tables keep their data."""
    warehouse.declare(*BRONZE_TABLES, *REFRESHED_TABLES)
    warehouse.publish(SALES_PERFORMANCE)
    warehouse.publish(PLATFORM_HEALTH)


def bootstrap_silver(warehouse: Warehouse, as_of: datetime) -> None:
    """Fully reload both silver tables. Invalid and duplicate rows are kept, and later merges do not remove them."""
    run_concurrently(
        warehouse.spark,
        lambda: reload_customers(warehouse, warehouse.read(CUSTOMER_EVENTS)),
        lambda: reload_orders(warehouse, warehouse.read(ORDERS_RAW), as_of),
    )


def first_deployment(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Bootstrap a new warehouse from bronze data only, and return gold row counts and revenue per customer."""
    warehouse = Warehouse(spark, root)
    provision(warehouse)
    run_concurrently(
        spark,
        lambda: warehouse.append(
            CUSTOMER_EVENTS, read_table(spark, data_dir, CUSTOMER_EVENTS), "opening"
        ),
        lambda: warehouse.append(
            ORDERS_RAW, read_table(spark, data_dir, ORDERS_RAW), "opening"
        ),
    )
    bootstrap_silver(warehouse, as_of)
    refresh(warehouse, as_of)

    dimension_counts = (
        warehouse.read(DIM_CUSTOMERS)
        .groupBy("customer_key")
        .agg(count("*").alias("dimension_rows"))
    )
    aggregations = count("*").alias("fact_rows"), F.sum("amount").alias("revenue")
    sales = warehouse.read(FACT_SALES).groupBy("customer_key").agg(*aggregations)
    return dimension_counts.join(sales, "customer_key", "left").withColumns(
        {name: zeroifnull(name) for name in ("fact_rows", "revenue")}
    )


def orchestrated_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    transport: Transport = recorded,
) -> DataFrame:
    """Fetch and land the API responses, refresh the warehouse, and return each table's row count before and after.

    Individual request failures do not abort the run, but a failure of the landing step does. Either way
    the final status is written to the run log. The default transport replays recorded responses.
    """
    warehouse = SeededWarehouse(spark, data_dir, root)
    with logged_run(warehouse, "orchestrated_run", as_of):
        warehouse.declare(*REFRESHED_TABLES)
        counts_before = materialize(_row_counts(warehouse, "rows_before"))
        report = fetch_and_land(
            warehouse, read_input(spark, data_dir, "api_responses"), transport
        )
        log.info(
            "Landing finished: %s", dict(report.groupBy("outcome").count().collect())
        )
        refresh(warehouse, as_of)
    return counts_before.join(_row_counts(warehouse, "rows_after"), "table_name")


def feeds_to_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest the change feed and uploaded files, refresh every layer, and return daily order counts and revenue."""
    warehouse = Warehouse(spark, root)
    provision(warehouse)
    run_concurrently(
        spark,
        lambda: stream_changes(
            warehouse, stream_input(spark, data_dir, "change_feed")
        ).awaitTermination(),
        lambda: stream_uploads(
            warehouse, stream_input(spark, data_dir, "bucket_objects")
        ).awaitTermination(),
    )
    refresh(warehouse, as_of)
    sales = spark.table(warehouse.catalog_name(SALES_PERFORMANCE))
    return sales.groupBy("order_date").agg(
        count_distinct("order_id").alias("order_count"),
        F.sum("amount").alias("revenue"),
    )


def _row_counts(warehouse: Warehouse, count_col: str) -> DataFrame:
    tables = {"landing.users": get_user_landing_zone(warehouse).read()} | {
        str(t): warehouse.read(t) for t in REFRESHED_TABLES
    }
    counts = (
        df.select(lit(name).alias("table_name"), count("*").alias(count_col))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
