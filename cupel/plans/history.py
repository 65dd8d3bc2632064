"""Customer history reconstructed from the bronze change log, since silver overwrites earlier versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    explode,
    get,
    lead,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from cupel.clock import DEFAULT_RUN_TIME, get_month_starts
from cupel.functions.documents import is_empty_object
from cupel.functions.text import is_email, normal_email, to_bool, trim_text
from cupel.operators.asof import asof_join
from cupel.operators.components import connected_components
from cupel.operators.extract import with_json_values
from cupel.operators.joins import lookup_join
from cupel.operators.reuse import spread, with_computed
from cupel.operators.windows import SlicedWindow, following, previous, running_sum
from cupel.plans.common import SeededWarehouse, read_table
from cupel.plans.customers import (
    ACTIVE_PATH,
    EMAIL_PATH,
    PHONE_PATH,
    STATE_COLUMNS,
    clean_customers,
    get_latest_events,
    with_customer_state,
)
from cupel.plans.orders import clean_orders, dedupe_orders
from cupel.storage.scratch import materialize
from cupel.tables import CUSTOMER_EVENTS, CUSTOMER_HISTORY, CUSTOMERS, ORDERS_RAW


def version_history(events: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, collapsing consecutive identical states into one row with a validity interval."""
    states = with_customer_state(get_latest_events(events, "event_timestamp")).select(
        col("document_id").alias("customer_id"),
        col("event_timestamp").alias("valid_from"),
        struct(*STATE_COLUMNS, is_empty_object("data").alias("is_deleted")).alias(
            "state"
        ),
    )
    window = SlicedWindow(["customer_id"], ["valid_from"])
    with_previous = window.compute(
        window.slice(materialize(states)), before=previous("state")
    )
    changes = with_previous.filter(~col("state").eqNullSafe(col("before")))
    versions = window.compute(
        changes, version_no=running_sum(lit(1)), valid_to=following("valid_from")
    )
    return versions.select(
        "customer_id", "version_no", "state.*", "valid_from", "valid_to"
    )


def lookup_customer_history(
    spark: SparkSession,
    data_dir: str,
    customer_ids: Sequence[str] = ("cust-000000001", "cust-100000042"),
) -> DataFrame:
    """Return the given customers' silver rows and bronze events. The id filter is pushed down to both scans."""
    customers = read_table(spark, data_dir, CUSTOMERS).filter(
        col("customer_id").isin(*customer_ids)
    )
    events = read_table(spark, data_dir, CUSTOMER_EVENTS).filter(
        col("document_id").isin(*customer_ids)
    )
    silver = customers.select(
        "customer_id", lit("silver"), "ingestion_timestamp", "email", "is_active"
    )
    bronze = with_json_values(
        events, "data", "stated", email=EMAIL_PATH, active=ACTIVE_PATH
    ).select(
        "document_id",
        lit("bronze"),
        "event_timestamp",
        "stated.email",
        to_bool("stated.active"),
    )
    return silver.union(bronze).toDF(
        "customer_id", "layer", "version_at", "email", "is_active"
    )


def customers_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_RUN_TIME,
    months: int = 3,
) -> DataFrame:
    """Return month-end customer snapshots for the last ``months`` months, using only the bronze change log."""
    snapshot_times = array(*map(lit, get_month_starts(as_of, months)))
    first_snapshot = get(
        F.filter(snapshot_times, lambda snapshot: col("event_timestamp") < snapshot), 0
    )
    events = read_table(spark, data_dir, CUSTOMER_EVENTS).filter(
        col("event_timestamp") < array_max(snapshot_times)
    )
    # Deduplicate to at most one row per customer and snapshot, so only those documents are parsed.
    latest_events = get_latest_events(
        events.withColumn("since", first_snapshot), "since"
    )
    intervals = latest_events.withColumn(
        "until", lead("since").over(Window.partitionBy("document_id").orderBy("since"))
    )
    valid_from = col("since")
    valid_to = col("until")
    covered_snapshots = F.filter(
        snapshot_times,
        lambda snapshot: (snapshot >= valid_from)
        & (valid_to.isNull() | (snapshot < valid_to)),
    )
    return with_customer_state(intervals.filter(~is_empty_object("data"))).select(
        explode(covered_snapshots).alias("snapshot_at"),
        col("document_id").alias("customer_id"),
        *STATE_COLUMNS,
        col("event_timestamp").alias("version_at"),
    )


def customer_version_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild and return the SCD Type 2 customer history table."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    warehouse.replace(
        CUSTOMER_HISTORY, version_history(warehouse.read(CUSTOMER_EVENTS))
    )
    return warehouse.read(CUSTOMER_HISTORY)


def orders_with_customer_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's email address and active flag as of the order time."""
    orders = clean_orders(dedupe_orders(read_table(spark, data_dir, ORDERS_RAW)))
    versions = clean_customers(
        get_latest_events(
            read_table(spark, data_dir, CUSTOMER_EVENTS), "event_timestamp"
        )
    )
    return asof_join(
        orders.select(
            col("id").alias("source_id"), "customer_id", "amount", "order_date"
        ),
        versions.select(
            "customer_id",
            col("ingestion_timestamp").alias("version_at"),
            "email",
            "is_active",
        ),
        keys=["customer_id"],
        at="order_date",
        since="version_at",
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked directly or transitively by any current or past email or phone number."""
    events = spread(read_table(spark, data_dir, CUSTOMER_EVENTS))
    parsed_events = with_json_values(
        events, "data", "stated", email=EMAIL_PATH, phone=PHONE_PATH
    )
    contacts = with_computed(
        parsed_events,
        email=normal_email("stated.email"),
        phone=trim_text("stated.phone"),
    )
    match_keys = array(when(is_email("email"), col("email")), nullif("phone", lit("")))
    identifiers = materialize(
        contacts.select("document_id", posexplode(match_keys))
        .toDF("customer_id", "kind", "value")
        .distinct()
    )

    # Link the n customers sharing an identifier to their minimum id, producing n edges instead of n squared.
    valid_identifiers = identifiers.dropna(subset="value")
    identifier_stats = valid_identifiers.groupBy("kind", "value").agg(
        F.min("customer_id").alias("least"), count("*").alias("holders")
    )
    edges = lookup_join(
        valid_identifiers,
        identifier_stats.filter(col("holders") > 1),
        ["kind", "value"],
    )
    non_root_nodes = connected_components(edges, "customer_id", "least")

    component_sizes = non_root_nodes.groupBy("root").agg((count("*") + 1).alias("size"))
    memberships = lookup_join(non_root_nodes, component_sizes, "root").unionByName(
        component_sizes.withColumn("node", col("root"))
    )
    all_customers = identifiers.select("customer_id").distinct()
    return all_customers.join(
        memberships, col("customer_id") == col("node"), "left"
    ).select(
        "customer_id",
        coalesce("root", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
