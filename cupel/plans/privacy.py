"""PII handling: column-level access control, quarantine redaction and erasure of deleted customers."""

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from cupel.clock import DEFAULT_RUN_TIME
from cupel.functions.documents import is_empty_object
from cupel.functions.masking import redact_json_text
from cupel.operators.access import (
    ACCESS_LEVELS,
    DENIED,
    MASKED,
    get_column_tags,
    apply_access_policy,
)
from cupel.operators.joins import find_orphans
from cupel.plans.common import SeededWarehouse
from cupel.plans.customers import EMAIL_PATH, EVENT_ORDER
from cupel.plans.gold import sales_performance_view
from cupel.session import run_concurrently
from cupel.storage.scratch import materialize
from cupel.tables import CUSTOMER_EVENTS, CUSTOMERS, INVALID_RECORDS, REDACTED_RECORDS

log = logging.getLogger(__name__)


def deleted_customers(
    events: DataFrame, customers: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return customers whose latest event is a delete newer than any silver version, with row counts per table."""
    is_delete = is_empty_object("data")
    bronze_stats = events.groupBy(col("document_id").alias("customer_id")).agg(
        F.max(struct(*EVENT_ORDER)).alias("latest"),
        count_if(~is_delete).alias("bronze_rows"),
    )
    silver_stats = customers.groupBy("customer_id").agg(
        count("*").alias("silver_rows"), F.max("ingestion_timestamp").alias("version")
    )
    quarantine_stats = (
        quarantine.filter(col("table_name") == CUSTOMERS.name)
        .groupBy(col("record_key").alias("customer_id"))
        .agg(count("*").alias("reject_rows"))
    )
    deleted_at = col("latest.event_timestamp")
    return (
        bronze_stats.filter(is_empty_object("latest.data"))
        .join(silver_stats, "customer_id", "left")
        .filter(col("version").isNull() | (col("version") < deleted_at))
        .join(quarantine_stats, "customer_id", "left")
        .select(
            "customer_id",
            deleted_at.alias("deleted_at"),
            "silver_rows",
            "bronze_rows",
            "reject_rows",
        )
        .fillna(0)
    )


def read_customers_by_access(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the union of the clear, masked and denied views of the same stored customer table."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    warehouse.declare(CUSTOMERS)
    customers = spark.table(warehouse.catalog_name(CUSTOMERS)).select(
        "customer_id", "name", "email"
    )
    untagged_cols = [
        name
        for name in customers.columns
        if name not in get_column_tags(customers.schema)
    ]
    views = (
        apply_access_policy(
            customers, access, untagged_cols if access == DENIED else None
        ).select(lit(access).alias("access"), "*")
        for access in ACCESS_LEVELS
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), views)


def masked_sales_view(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    access: str = MASKED,
) -> DataFrame:
    """Read the sales view, with masked access by default. Its email column inherits the silver column's tag."""
    return apply_access_policy(
        sales_performance_view(spark, data_dir, root, as_of), access
    )


def redact_quarantine_emails(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a copy of the quarantine, masking emails in customer payloads and withholding unparseable ones."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    rejects = warehouse.read(INVALID_RECORDS)
    is_customer = col("table_name") == CUSTOMERS.name
    payload = when(
        is_customer, redact_json_text("rejected_payload", EMAIL_PATH)
    ).otherwise(col("rejected_payload"))
    warehouse.replace(REDACTED_RECORDS, rejects.withColumn("rejected_payload", payload))
    return warehouse.read(REDACTED_RECORDS)


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Erase customers deleted at the source from silver, bronze and the quarantine, and return their row counts.

    Delete events are retained as tombstones so that a late-arriving older write cannot restore a customer.
    Tables with no rows to erase are not rewritten. Table versions from earlier runs still contain the erased
    rows; the job logs their paths, and their owner is responsible for deleting them.
    """
    warehouse = SeededWarehouse(spark, data_dir, root)
    events, customers, quarantine = map(
        warehouse.read, (CUSTOMER_EVENTS, CUSTOMERS, INVALID_RECORDS)
    )
    customers_to_erase = materialize(deleted_customers(events, customers, quarantine))

    write_customer_id = when(~is_empty_object("data"), col("document_id"))
    reject_customer_id = when(col("table_name") == CUSTOMERS.name, col("record_key"))
    keyed_dfs = {
        CUSTOMER_EVENTS: events.withColumn("customer_id", write_customer_id),
        CUSTOMERS: customers,
        INVALID_RECORDS: quarantine.withColumn("customer_id", reject_customer_id),
    }
    erase_counts = dict(
        zip(
            keyed_dfs,
            customers_to_erase.agg(
                *map(F.sum, ("bronze_rows", "silver_rows", "reject_rows"))
            ).first(),
        )
    )
    tables_to_write = [
        table
        for table in keyed_dfs
        if erase_counts[table] or not warehouse.exists(table)
    ]
    retained_dfs = {
        table: find_orphans(keyed_dfs[table], customers_to_erase, "customer_id")
        for table in tables_to_write
    }
    run_concurrently(
        spark,
        *(partial(warehouse.replace, table, df) for table, df in retained_dfs.items())
    )
    for table in keyed_dfs:
        for version_dir in warehouse.superseded(table):
            log.warning("Erased rows may remain in %s until it is deleted", version_dir)
    return customers_to_erase
