"""Clean, audit and insert bronze orders into silver. Stored orders are never updated."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit
from pyspark.sql.types import StructType

from cupel.clock import DEFAULT_RUN_TIME
from cupel.functions.amounts import is_positive
from cupel.functions.base import fail_if_unparsed
from cupel.functions.documents import json_number, json_string, parse_document
from cupel.functions.text import normal_id, trim_text
from cupel.functions.times import parse_timestamp
from cupel.operators.dedupe import latest_per_key
from cupel.operators.joins import exclude_existing, repartition_by_key, keep_referenced
from cupel.operators.quality import quarantine_orphans
from cupel.operators.reuse import with_computed
from cupel.plans.common import RejectReasons, SeededWarehouse
from cupel.storage.warehouse import Warehouse
from cupel.tables import CUSTOMERS, INVALID_RECORDS, ORDERS, ORDERS_RAW

# Non-key columns of an order line. These also form the payload of a rejected order.
DETAILS = ("customer_id", "product_id", "amount", "order_date")

# Sort columns for selecting the latest order version. The date is compared as a raw string; the rest are tiebreakers.
VERSION_ORDER = ("order_date", "customer_id", "product_id", "amount")


def clean_orders(raw_orders: DataFrame, strict: bool = False) -> DataFrame:
    """Filter to lines with a positive amount, add ``order_id`` and normalize the detail columns.

    An unparseable date becomes null, or fails the job if ``strict``.
    """
    order_date = parse_timestamp(trim_text("order_date"))
    return with_computed(
        raw_orders.filter(is_positive("amount")),
        order_id=normal_id("id"),
        customer_id=trim_text("customer_id"),
        product_id=normal_id("product_id"),
        order_date=(
            fail_if_unparsed(order_date, "order_date", "order date")
            if strict
            else order_date
        ),
    )


def dedupe_orders(raw_orders: DataFrame, *derived_cols: str) -> DataFrame:
    """Return the latest version per raw id among lines with a positive amount, without cleaning it.

    ``derived_cols`` are retained and must be derived from the id alone.
    """
    keys = [*derived_cols, "id"]
    return latest_per_key(
        raw_orders.filter(is_positive("amount")).select(*keys, *DETAILS),
        keys,
        VERSION_ORDER,
    )


def log_orphan_orders(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    as_of: datetime,
    reasons: RejectReasons = RejectReasons(),
) -> DataFrame:
    """Quarantine the lines whose untrimmed customer id is unknown, and return the new rejects."""
    rejects = quarantine_orphans(
        raw_orders.select("id", *DETAILS),
        warehouse.read(CUSTOMERS),
        warehouse.read(INVALID_RECORDS),
        on="customer_id",
        entity=ORDERS.name,
        key="id",
        reason=reasons.customer_unknown,
        at=lit(as_of),
    )
    return warehouse.append(INVALID_RECORDS, rejects)


def insert_orders(
    warehouse: Warehouse, raw_orders: DataFrame, as_of: datetime, strict: bool = False
) -> DataFrame:
    """Insert deduplicated orders that have a new id and a known customer, and return the inserted rows.

    Deduplication uses the raw id, so two variants of the same normalized id both load if they arrive in the same run.
    """
    lines = with_computed(
        raw_orders.filter(is_positive("amount")).select("id", *DETAILS),
        stored_id=normal_id("id"),
    )
    latest_orders = clean_orders(
        dedupe_orders(repartition_by_key(lines, "stored_id"), "stored_id"), strict
    )
    # Most bronze orders are already in silver, so exclude them first to reduce the input to the customer join.
    new_orders = exclude_existing(
        latest_orders,
        warehouse.read(ORDERS).select(col("order_id").alias("stored_id")),
        "stored_id",
    )
    customer_ids = raw_orders.select(trim_text("customer_id").alias("customer_id"))
    orders_to_insert = keep_referenced(
        new_orders.drop("stored_id"),
        warehouse.read(CUSTOMERS),
        "customer_id",
        customer_ids,
    )
    return warehouse.append(
        ORDERS, orders_to_insert.withColumn("ingestion_timestamp", lit(as_of))
    )


def reload_orders(
    warehouse: Warehouse, raw_orders: DataFrame, as_of: datetime, strict: bool = False
) -> None:
    """Overwrite silver orders with all cleaned lines, including duplicates and orders from unknown customers."""
    warehouse.replace(
        ORDERS,
        clean_orders(raw_orders, strict).withColumn("ingestion_timestamp", lit(as_of)),
    )


def quarantined_orders(quarantine: DataFrame) -> DataFrame:
    """Parse order rejects back into bronze lines, skipping payloads with a missing or wrongly typed field."""
    rejects = quarantine.filter(col("table_name") == ORDERS.name)
    parsed = rejects.select(
        col("record_key").alias("id"),
        parse_document("rejected_payload").alias("payload"),
    )
    details = {
        name: (json_number if name == "amount" else json_string)("payload", f"$.{name}")
        for name in DETAILS
    }
    return with_computed(parsed, **details).drop("payload").dropna()


def reload_silver_orders(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Overwrite silver orders with the cleaned bronze lines that have a positive amount."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    reload_orders(warehouse, warehouse.read(ORDERS_RAW), as_of, strict)
    return warehouse.read(ORDERS)


def audit_orders(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Quarantine bronze orders whose customer is not in silver, and return the new rejects with their details."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    rejects = log_orphan_orders(warehouse, warehouse.read(ORDERS_RAW), as_of)
    details = from_json(
        "rejected_payload", StructType([ORDERS_RAW.schema[name] for name in DETAILS])
    )
    return rejects.select(
        "table_name",
        "record_key",
        "error_reason",
        inline(array(details)),
        "rejected_at",
    )


def merge_orders(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Insert new, deduplicated orders from known customers into silver and return the full table."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    insert_orders(warehouse, warehouse.read(ORDERS_RAW), as_of, strict)
    return warehouse.read(ORDERS)


def reprocess_quarantined_orders(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load and return the quarantined orders whose customer now exists. The quarantine table is not modified."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    rejected_orders = quarantined_orders(warehouse.read(INVALID_RECORDS))
    return insert_orders(warehouse, rejected_orders, as_of)
