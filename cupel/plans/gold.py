"""The gold layer: the star schema and the two views that dashboards read."""

import json
from collections import Counter
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    from_json,
    lit,
    to_date,
    try_element_at,
    when,
    zeroifnull,
)

from cupel.clock import DEFAULT_RUN_TIME
from cupel.operators.joins import (
    distinct_keys,
    repartition_by_key,
    keep_referenced,
    lookup_join,
)
from cupel.plans.common import SeededWarehouse, read_table
from cupel.storage.scratch import materialize
from cupel.storage.warehouse import Warehouse
from cupel.tables import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_CHANGES,
    FACT_SALES,
    ORDERS,
    PLATFORM_HEALTH,
    SALES_PERFORMANCE,
)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Select active silver customers with reporting column names. Renaming preserves column tags."""
    return customers.filter("is_active").select(
        col("customer_id").alias("customer_key"),
        "customer_id",
        col("name").alias("customer_name"),
        col("email").alias("customer_email"),
        "signup_date",
    )


def order_facts(orders: DataFrame) -> DataFrame:
    """Project all silver orders to the fact schema without filtering by customer."""
    return orders.select(
        "order_id",
        col("customer_id").alias("customer_key"),
        "product_id",
        "amount",
        col("order_date").alias("order_timestamp"),
        to_date("order_date").alias("order_date"),
    )


def fact_sales(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return order facts for customers in the dimension. Deactivating a customer also removes their past sales."""
    return keep_referenced(order_facts(orders), dimension, "customer_key")


def filter_by_dim_customers(
    aggregated_orders: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Filter aggregated orders to customers in the dimension.

    Pre-aggregating avoids join skew from high-volume customers. This uses an inner join because
    Catalyst may push a semi join down below the aggregation.
    """
    return lookup_join(
        aggregated_orders, distinct_keys(dimension, "customer_key"), "customer_key"
    )


def read_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the customer dimension from the silver customers in ``data_dir`` without storing it."""
    return dim_customers(read_table(spark, data_dir, CUSTOMERS))


def read_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``order_facts`` from ``data_dir``, for reports that join the dimension themselves."""
    return order_facts(read_table(spark, data_dir, ORDERS))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the fact table from the silver tables in ``data_dir`` without storing it."""
    return fact_sales(
        read_table(spark, data_dir, ORDERS), read_dimension(spark, data_dir)
    )


def current_facts(warehouse: Warehouse) -> DataFrame:
    """Derive the fact table from the warehouse's silver tables without storing it."""
    return fact_sales(warehouse.read(ORDERS), dim_customers(warehouse.read(CUSTOMERS)))


def rebuild_dimension(warehouse: Warehouse, as_of: datetime) -> None:
    """Rebuild the customer dimension table from silver."""
    warehouse.replace(
        DIM_CUSTOMERS,
        _with_ingestion_timestamp(dim_customers(warehouse.read(CUSTOMERS)), as_of),
    )


def rebuild_fact(warehouse: Warehouse, as_of: datetime) -> None:
    """Rebuild the fact table from silver and the stored dimension."""
    warehouse.replace(FACT_SALES, _expected_facts(warehouse, as_of))


def rebuild_star(warehouse: Warehouse, as_of: datetime) -> None:
    """Rebuild the dimension table, then the fact table."""
    rebuild_dimension(warehouse, as_of)
    rebuild_fact(warehouse, as_of)


def refresh_fact_partitions(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Overwrite date partitions where silver has more sales than the fact table, and return stats for all dates.

    Only dates in unprocessed order loads are checked. Comparing row counts makes reprocessing a load
    idempotent. Assumes the dimension has not changed since the fact table was built.
    """
    warehouse.finish_swaps(FACT_SALES)
    added_by_day: dict[date | None, int] = {}
    with warehouse.backlog(ORDERS, FACT_SALES) as backlog:
        # Only one value per calendar day is collected to the driver.
        if backlog.rows is not None and (
            days := list(_count_rows_by_day(order_facts(backlog.rows)))
        ):
            orders = warehouse.read(ORDERS).filter(
                _date_range_filter(days) & _is_in_dates(to_date("order_date"), days)
            )
            expected = materialize(
                _with_ingestion_timestamp(
                    fact_sales(orders, warehouse.read(DIM_CUSTOMERS)), as_of
                )
            )
            stored_counts = _count_rows_by_day(
                warehouse.read(FACT_SALES).filter(_is_in_dates(col("order_date"), days))
            )
            added_by_day = dict(
                Counter(_count_rows_by_day(expected)) - Counter(stored_counts)
            )
            warehouse.replace_partitions(
                FACT_SALES,
                expected.filter(_is_in_dates(col("order_date"), list(added_by_day))),
            )

    added_map = from_json(
        lit(
            json.dumps(
                {str(day or ""): rows_added for day, rows_added in added_by_day.items()}
            )
        ),
        "map<string, long>",
    )
    rows_added = zeroifnull(try_element_at(added_map, concat_ws("", "order_date")))
    totals = count("*").alias("rows_after"), F.sum("amount").alias("revenue_after")
    daily_stats = warehouse.read(FACT_SALES).groupBy("order_date").agg(*totals)
    rows_before = (col("rows_after") - rows_added).alias("rows_before")
    return daily_stats.select(
        "order_date",
        rows_before,
        "rows_after",
        "revenue_after",
        (rows_added > 0).alias("rewritten"),
    )


def fact_changes(
    old_facts: DataFrame, new_facts: DataFrame, old_orders: DataFrame
) -> DataFrame:
    """Return the sales whose row count differs between two fact snapshots, with the delta and its cause.

    ``old_orders`` is the silver orders snapshot from when ``old_facts`` was built.
    """
    sale_columns = FACT_CHANGES.columns[:5]
    signed_rows = old_facts.select(*sale_columns, lit(-1).alias("sign")).union(
        new_facts.select(*sale_columns, lit(1))
    )
    net_counts = (
        repartition_by_key(signed_rows, "order_id")
        .groupBy(sale_columns)
        .agg(F.sum("sign").alias("row_delta"))
    )
    deltas = net_counts.filter(col("row_delta") != 0)
    old_order_ids = distinct_keys(old_orders, "order_id").withColumn(
        "was_stored", lit(True)
    )
    cause = when(col("row_delta") < 0, "customer_left").when(
        col("was_stored"), "customer_entered"
    )
    joined = lookup_join(deltas, old_order_ids, "order_id", "left")
    return joined.select(
        *sale_columns, "row_delta", cause.otherwise("new_order").alias("cause")
    )


def build_dim_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the dimension of active customers and return it."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    rebuild_dimension(warehouse, as_of)
    return warehouse.read(DIM_CUSTOMERS)


def build_fact_sales(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the star schema and return the fact table, partitioned by date and sorted by product and customer."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    rebuild_star(warehouse, as_of)
    return warehouse.read(FACT_SALES)


def sales_performance_view(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the star schema and publish the view that joins each sale to its customer."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    rebuild_star(warehouse, as_of)
    return warehouse.publish(SALES_PERFORMANCE)


def platform_health_view(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the view of reject counts and latest reject times per entity and reason."""
    return SeededWarehouse(spark, data_dir, root).publish(PLATFORM_HEALTH)


def _expected_facts(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Compute the expected fact table rows from silver and the stored dimension."""
    return _with_ingestion_timestamp(
        fact_sales(warehouse.read(ORDERS), warehouse.read(DIM_CUSTOMERS)), as_of
    )


def _count_rows_by_day(facts: DataFrame) -> dict[date | None, int]:
    return dict(facts.groupBy("order_date").count().collect())


def _is_in_dates(date_column: Column, days: list[date | None]) -> Column:
    is_match = date_column.isin([day for day in days if day])
    return is_match | date_column.isNull() if None in days else is_match


def _date_range_filter(days: list[date | None]) -> Column:
    """Build a lower bound on silver's ``order_date`` that, unlike a date list, allows Parquet predicate pushdown."""
    lower_bound = lit(min(filter(None, days), default=date.max)).cast("timestamp")
    return (col("order_date") >= lower_bound) | (
        col("order_date").isNull() & lit(None in days)
    )


def _with_ingestion_timestamp(df: DataFrame, as_of: datetime) -> DataFrame:
    return df.withColumn("ingestion_timestamp", lit(as_of))
