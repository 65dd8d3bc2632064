"""Streaming ingestion into bronze. Duplicate deliveries are kept, but a retried micro-batch is appended only once."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cupel.plans.change_feed import append_changes
from cupel.plans.folder_sync import FolderLoader
from cupel.plans.order_files import ORDER_FILES, append_uploads
from cupel.sources.changes import Route
from cupel.sources.inputs import stream_input
from cupel.storage.warehouse import Warehouse
from cupel.streaming.runner import start_stream
from cupel.tables import (
    CART_CHANGES,
    CUSTOMER_CHANGES,
    CUSTOMER_EVENTS,
    DEVICE_CHANGES,
    ORDERS_RAW,
    REJECTED_CHANGES,
    STAGING_CHANGES,
    UPLOAD_LOG,
    Table,
)

# Maps each collection in the shop's change feed to its bronze table.
SHOP_ROUTES = {
    Route("(default)", "customers"): CUSTOMER_CHANGES,
    Route("(default)", "carts"): CART_CHANGES,
    Route("(default)", "customers/*/devices"): DEVICE_CHANGES,
    Route("staging", "customers"): STAGING_CHANGES,
}


def stream_changes(
    warehouse: Warehouse,
    feed: DataFrame,
    interval: str | None = None,
    routes: Mapping[Route, Table] | None = None,
    name: str = "changes",
) -> StreamingQuery:
    """Append a stream of change events to each route's target table (the bronze customer log by default).

    ``name`` identifies the checkpoint, so streams with different routes in one warehouse need different names.
    """
    routes = routes or {Route(): CUSTOMER_EVENTS}
    warehouse.declare(*routes.values(), REJECTED_CHANGES)
    return start_stream(
        warehouse, name, feed, partial(append_changes, warehouse, routes), interval
    )


def stream_uploads(
    warehouse: Warehouse, uploads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load a stream of uploads, one complete file per row, into bronze orders."""
    warehouse.declare(ORDERS_RAW, UPLOAD_LOG)
    return start_stream(
        warehouse, "uploads", uploads, partial(append_uploads, warehouse), interval
    )


def stream_folder(
    warehouse: Warehouse, bucket: str, interval: str | None = None
) -> StreamingQuery:
    """Poll a folder and load new or overwritten order files into bronze orders.

    Spark's file source never rereads a path, so a rate source acts as a timer and each trigger syncs the folder once.
    """
    loader = FolderLoader(warehouse, bucket, ORDER_FILES, ORDERS_RAW)
    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_stream(
        warehouse, "order_folder_ticks", ticks, lambda *_: loader.sync(), interval
    )


def ingest_customer_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the binary change feed into the bronze customer log and return the log."""
    warehouse = Warehouse(spark, root)
    stream_changes(
        warehouse, stream_input(spark, data_dir, "change_feed")
    ).awaitTermination()
    return warehouse.read(CUSTOMER_EVENTS).drop("loaded_at")


def fan_out_change_feed(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    routes: Mapping[Route, Table] = SHOP_ROUTES
) -> DataFrame:
    """Stream the change feed into one bronze table per database and collection, and return their union."""
    warehouse = Warehouse(spark, root)
    feed = stream_input(spark, data_dir, "change_feed")
    stream_changes(warehouse, feed, routes=routes, name="fan_out").awaitTermination()
    change_logs = (
        warehouse.read(table)
        .select(lit(table.name).alias("target_table"), "*")
        .drop("loaded_at")
        for table in dict.fromkeys(routes.values())
    )
    return reduce(DataFrame.unionByName, change_logs)


def stream_order_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the uploads into bronze orders and return the log of upload outcomes."""
    warehouse = Warehouse(spark, root)
    stream_uploads(
        warehouse, stream_input(spark, data_dir, "bucket_objects")
    ).awaitTermination()
    return warehouse.read(UPLOAD_LOG)


def stream_files(
    spark: SparkSession, bucket: str, root: str | None = None
) -> DataFrame:
    """Load new or overwritten order files from a bucket folder into bronze orders and return the table."""
    warehouse = Warehouse(spark, root)
    stream_folder(warehouse, bucket).awaitTermination()
    return warehouse.read(ORDERS_RAW).select(ORDER_FILES.schema.names)
