"""Streaming jobs over bronze orders.

No watermarks are used, because late order lines must always be processed. State is stored in bucketed
tables, and each micro-batch reads and rewrites only the buckets that contain its keys. Batch retries
are idempotent.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from cupel.clock import DEFAULT_RUN_TIME, run_clock
from cupel.operators.dedupe import latest_per_key
from cupel.operators.joins import (
    exclude_existing,
    find_orphans,
    keep_referenced,
    lookup_join,
)
from cupel.operators.quality import passes_all_rules
from cupel.operators.reuse import cached
from cupel.plans.common import SeededWarehouse
from cupel.plans.customers import build_customer_rules, with_customer_state
from cupel.plans.orders import DETAILS, VERSION_ORDER, clean_orders
from cupel.storage.warehouse import Warehouse
from cupel.streaming.key_index import append_if_absent
from cupel.streaming.runner import REPLAY_BATCHES, replay, start_stream
from cupel.tables import (
    COUNTED_LINES,
    CUSTOMER_EVENTS,
    CUSTOMERS,
    PENDING_ORDERS,
    HOURLY_REVENUE,
    KNOWN_CUSTOMERS,
    ORDER_IDS,
    ORDERS,
    ORDERS_RAW,
)


def start_order_inserts(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Insert known customers' orders on first arrival, ignoring later rows with the same normalized order id."""

    def insert_new_orders(batch_df: DataFrame, _: str) -> None:
        rank = struct(-unix_micros("loaded_at"), *VERSION_ORDER)
        cleaned_df = clean_orders(batch_df.withColumn("rank", rank)).select(
            "order_id", "rank", *DETAILS, "loaded_at"
        )
        matched_df = keep_referenced(
            cleaned_df, warehouse.read_matching(CUSTOMERS, cleaned_df), "customer_id"
        )
        earliest = latest_per_key(matched_df, ["order_id"], ["rank"])
        append_if_absent(
            warehouse,
            ORDERS,
            earliest.withColumnRenamed("loaded_at", "ingestion_timestamp"),
            ORDER_IDS,
        )

    warehouse.declare(ORDERS)
    return start_stream(warehouse, "order_inserts", lines, insert_new_orders, interval)


def start_hourly_revenue(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of hourly revenue from active customers, counting each distinct order line once."""

    def update_revenue(batch_df: DataFrame, load_id: str) -> None:
        dated_lines = (
            clean_orders(batch_df)
            .dropna(subset="order_date")
            .select(COUNTED_LINES.columns)
        )
        active_customers = warehouse.read_matching(CUSTOMERS, dated_lines).filter(
            "is_active"
        )
        with cached(
            keep_referenced(dated_lines, active_customers, "customer_id").distinct()
        ) as deduped:
            unseen = exclude_existing(
                deduped,
                warehouse.read_matching(COUNTED_LINES, deduped),
                COUNTED_LINES.columns,
            )
            new_lines = warehouse.append(COUNTED_LINES, unseen, load_id)
        increments = new_lines.select(
            date_trunc("hour", "order_date"), lit(1), "amount"
        )
        totals = (
            warehouse.read(HOURLY_REVENUE)
            .union(increments)
            .groupBy("hour_start")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("revenue").alias("revenue"),
            )
        )
        warehouse.replace(HOURLY_REVENUE, totals, load_id)

    warehouse.declare(COUNTED_LINES, HOURLY_REVENUE)
    return start_stream(warehouse, "hourly_revenue", lines, update_revenue, interval)


def start_order_holding(
    warehouse: Warehouse,
    lines: DataFrame,
    events: DataFrame,
    as_of: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Hold orders that arrive before their customer, and release them on the customer's first valid event.

    Both tables store only the earliest load times, so the result does not depend on how the streams interleave.
    """

    def get_known_customers(events: DataFrame) -> DataFrame:
        """Return the load time of each customer's first valid event in a batch."""
        valid_df = with_customer_state(events).filter(
            passes_all_rules(build_customer_rules(run_clock(as_of)))
        )
        return _min_per_group(
            valid_df.select("document_id", "loaded_at").toDF(*KNOWN_CUSTOMERS.columns)
        )

    def get_orphan_orders(lines: DataFrame) -> DataFrame:
        """Return the earliest arrival in a batch of each order whose customer is not in silver."""
        orders = clean_orders(lines).select(
            "order_id", "customer_id", col("loaded_at").alias("arrived_at")
        )
        return _min_per_group(
            find_orphans(
                orders, warehouse.read_matching(CUSTOMERS, orders), "customer_id"
            )
        )

    def upsert(df: DataFrame, _: str) -> None:
        known = get_known_customers(df.dropna(subset="document_id"))
        new = get_orphan_orders(df.dropna(subset="id"))
        with cached(known), cached(new):
            warehouse.update(
                KNOWN_CUSTOMERS,
                known,
                lambda existing: _min_per_group(existing.union(known)),
            )
            keys = known.select("customer_id").union(new.select("customer_id"))
            known_at = col("known_at")

            def update_pending_orders(existing: DataFrame) -> DataFrame:
                arrivals = _min_per_group(
                    keep_referenced(existing, keys, "customer_id")
                    .select(new.columns)
                    .union(new)
                )
                pending_orders = (
                    lookup_join(
                        arrivals,
                        warehouse.read_matching(KNOWN_CUSTOMERS, keys),
                        "customer_id",
                        "left",
                    )
                    .filter(known_at.isNull() | (known_at > col("arrived_at")))
                    .withColumn(
                        "status",
                        when(known_at.isNull(), "waiting").otherwise("released"),
                    )
                    .withColumnRenamed("known_at", "released_at")
                )
                return find_orphans(existing, keys, "customer_id").unionByName(
                    pending_orders
                )

            warehouse.update(PENDING_ORDERS, keys, update_pending_orders)

    warehouse.declare(KNOWN_CUSTOMERS, PENDING_ORDERS)
    return start_stream(
        warehouse,
        "held_orders",
        lines.unionByName(events, allowMissingColumns=True),
        upsert,
        interval,
    )


def stream_insert_orders(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay bronze orders as a stream into silver and return the inserted rows."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    start_query = partial(start_order_inserts, warehouse)
    replay(
        warehouse,
        "order_inserts",
        start_query,
        warehouse.read(ORDERS_RAW),
        batches=batches,
    )
    return warehouse.read_appended(ORDERS)


def stream_hourly_revenue(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay bronze orders as a stream and return hourly revenue from active customers."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    start_query = partial(start_hourly_revenue, warehouse)
    replay(
        warehouse,
        "hourly_revenue",
        start_query,
        warehouse.read(ORDERS_RAW),
        batches=batches,
    )
    return warehouse.read(HOURLY_REVENUE)


def stream_orders_await_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay both bronze tables as streams and return the orders that arrived before their customer."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    start_query = partial(start_order_holding, warehouse, as_of=as_of)
    lines = warehouse.read(ORDERS_RAW)
    events = warehouse.read(CUSTOMER_EVENTS)
    replay(warehouse, "held_orders", start_query, lines, events, batches=batches)
    return warehouse.read(PENDING_ORDERS)


def _min_per_group(df: DataFrame) -> DataFrame:
    """Return the minimum of the last column, grouped by all other columns."""
    *group_cols, time_col = df.columns
    return df.groupBy(*group_cols).agg(F.min(time_col).alias(time_col))
