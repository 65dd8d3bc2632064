"""Bronze layer maintenance and monitoring: compaction, export, schema drift and arrival delays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    to_date,
    unix_micros,
    when,
)

from cupel.functions.documents import canonical_text
from cupel.functions.typed_values import split_label, extract_type_labels
from cupel.operators.quantiles import lower_median
from cupel.operators.reuse import spread
from cupel.operators.sorting import with_file_position, write_sorted
from cupel.operators.windows import SlicedWindow, running_max
from cupel.plans.common import SeededWarehouse, read_table
from cupel.plans.orders import DETAILS, VERSION_ORDER
from cupel.storage.scratch import materialize, create_scratch_folder
from cupel.tables import COMPACT_CUSTOMER_EVENTS, CUSTOMER_EVENTS, ORDERS_RAW


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in customer documents, with event and customer counts and first/last seen times."""
    events = spread(read_table(spark, data_dir, CUSTOMER_EVENTS))
    type_labels = events.select(
        "document_id",
        "event_timestamp",
        explode(extract_type_labels("data")).alias("label"),
    )
    field_stats = type_labels.groupBy("label").agg(
        count("*").alias("event_count"),
        count_distinct("document_id").alias("customer_count"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    return field_stats.select(*split_label("label"), "*").drop("label")


def compact_customer_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the change log, partitioned by day. Payloads are compared as canonical JSON."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    deduplicated = (
        spread(warehouse.read(CUSTOMER_EVENTS))
        .groupBy(
            "document_id",
            "event_type",
            "event_timestamp",
            canonical_text("data").alias("data"),
        )
        .agg(
            F.min("loaded_at").alias("first_loaded_at"), count("*").alias("deliveries")
        )
    )
    warehouse.replace(
        COMPACT_CUSTOMER_EVENTS,
        deduplicated.withColumn("event_day", to_date("event_timestamp")),
    )
    return warehouse.read(COMPACT_CUSTOMER_EVENTS)


def event_arrival_delays(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 3600
) -> DataFrame:
    """Report late-arriving and out-of-order customer events in bronze per load day. Delays are in seconds."""
    events = read_table(spark, data_dir, CUSTOMER_EVENTS)
    load_day = to_date("loaded_at").alias("load_day")
    delay = (unix_micros("loaded_at") - unix_micros("event_timestamp")) / 1e6

    # Rows with the same load time are sorted by event time, so only an earlier load can make a row out of order.
    window = SlicedWindow(["document_id"], ["loaded_at", "event_timestamp"])
    arrivals = materialize(
        events.groupBy("document_id", "loaded_at", "event_timestamp").count()
    )
    with_running_max = window.compute(
        window.slice(arrivals), newest=running_max("event_timestamp")
    )

    def count_events_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    daily_stats = with_running_max.groupBy(load_day).agg(
        F.sum("count").alias("event_count"),
        count_events_where(delay > late_after_seconds).alias("late_count"),
        count_events_where(col("newest") > col("event_timestamp")).alias(
            "out_of_order_count"
        ),
        F.max(delay).alias("max_delay"),
    )
    medians = lower_median(
        events.select(load_day, delay.alias("delay")),
        ["load_day"],
        "delay",
        "median_delay",
    )
    return daily_stats.join(medians, "load_day").select(
        "load_day",
        "event_count",
        "late_count",
        "out_of_order_count",
        "median_delay",
        "max_delay",
    )


def export_sorted_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all bronze orders to a new directory, globally sorted by id, and return them with their positions."""
    orders = read_table(spark, data_dir, ORDERS_RAW).select("id", *DETAILS)
    target = target or str(create_scratch_folder(spark) / "orders")
    write_sorted(orders, ["id", *VERSION_ORDER], target)
    return with_file_position(spark.read.schema(orders.schema).parquet(target))
