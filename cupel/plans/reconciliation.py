"""Reconciliation reports for the rows that the merges drop, supersede or accept."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    max_by,
    stack,
    struct,
    to_date,
    unix_micros,
    when,
    zeroifnull,
)

from cupel.clock import DEFAULT_RUN_TIME
from cupel.functions.amounts import is_positive
from cupel.functions.text import normal_id, trim_text
from cupel.functions.times import month_of
from cupel.operators.access import TAG_KEY
from cupel.operators.dedupe import latest_per_key
from cupel.operators.joins import exclude_existing, lookup_join
from cupel.operators.quality import first_failure_reason, passes_all_rules
from cupel.operators.reuse import spread
from cupel.plans.common import empty_table, read_table
from cupel.plans.customers import (
    EVENT_ORDER,
    build_customer_rules,
    get_latest_events,
    with_customer_state,
)
from cupel.plans.orders import DETAILS, VERSION_ORDER, clean_orders, dedupe_orders
from cupel.sources.inputs import INITIAL_STATE_INPUTS
from cupel.storage.warehouse import Warehouse
from cupel.tables import CUSTOMER_EVENTS, CUSTOMERS, ORDERS, ORDERS_RAW, TABLES, Table


def reconcile_customer_events(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count each customer's events that are valid, rejected or silently dropped because of a null value."""
    rules = build_customer_rules(as_of)
    event_outcome = (
        when(first_failure_reason(rules).isNotNull(), "rejected")
        .when(passes_all_rules(rules), "valid")
        .otherwise("dropped")
    )
    events = with_customer_state(
        spread(read_table(spark, data_dir, CUSTOMER_EVENTS))
    ).withColumn("fate", event_outcome)
    return events.groupBy(col("document_id").alias("customer_id")).agg(
        *(
            count_if(col("fate") == outcome).alias(f"{outcome}_events")
            for outcome in ("valid", "rejected", "dropped")
        ),
        max_by("fate", struct(*EVENT_ORDER)).alias("latest_fate"),
        F.max(when(col("fate") == "valid", col("event_timestamp"))).alias(
            "last_valid_at"
        ),
    )


def reconcile_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze order lines by load day and merge outcome."""
    lines = read_table(spark, data_dir, ORDERS_RAW).withColumn(
        "load_day", to_date("loaded_at")
    )
    positive_lines = lines.filter(is_positive("amount")).select(
        "id", *VERSION_ORDER, (-unix_micros("loaded_at")).alias("earliness"), "load_day"
    )
    latest_orders = latest_per_key(
        positive_lines, ["id"], [*VERSION_ORDER, "earliness"]
    ).select(
        "load_day",
        normal_id("id").alias("order_id"),
        trim_text("customer_id").alias("customer_id"),
    )
    known_customers = (
        read_table(spark, data_dir, CUSTOMERS)
        .groupBy("customer_id")
        .agg(lit(True).alias("is_known"))
    )
    existing_orders = (
        read_table(spark, data_dir, ORDERS)
        .groupBy("order_id")
        .agg(lit(True).alias("is_stored"))
    )
    flagged_orders = lookup_join(
        latest_orders, known_customers, "customer_id", "left"
    ).join(existing_orders, "order_id", "left")
    merge_outcome = (
        when(col("is_known").isNull(), "customer_unknown")
        .when(col("is_stored"), "already_stored")
        .otherwise("inserted")
    )

    # Count every positive line as superseded, then reclassify each latest version: +1 to its outcome, -1 to superseded.
    base_counts = lines.select(
        "load_day",
        when(is_positive("amount"), "superseded").otherwise("not_positive"),
        lit(1),
    )
    adjustments = flagged_orders.select(
        "load_day", stack(lit(2), merge_outcome, lit(1), lit("superseded"), lit(-1))
    )
    count_deltas = base_counts.union(adjustments).toDF("load_day", "fate", "rows")
    return (
        count_deltas.groupBy("load_day", "fate")
        .agg(F.sum("rows").alias("row_count"))
        .filter(col("row_count") > 0)
    )


def orphan_order_causes(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report the cause, pending order count and pending revenue for each customer missing from silver.

    ``awaiting_merge`` resolves automatically on the next refresh. ``invalid_document`` requires a corrected customer
    document, and ``never_seen`` a corrected customer id in the orders. Orders already in silver are excluded.
    """
    latest_orders = clean_orders(dedupe_orders(read_table(spark, data_dir, ORDERS_RAW)))
    pending_orders = exclude_existing(
        latest_orders, read_table(spark, data_dir, ORDERS), "order_id"
    )
    customer_totals = pending_orders.groupBy("customer_id").agg(
        count("*").alias("order_count"), F.sum("amount").alias("revenue")
    )
    missing_customers = exclude_existing(
        customer_totals, read_table(spark, data_dir, CUSTOMERS), "customer_id"
    )

    latest_events = get_latest_events(read_table(spark, data_dir, CUSTOMER_EVENTS))
    customer_states = with_customer_state(
        missing_customers.join(
            latest_events, col("customer_id") == col("document_id"), "left"
        )
    )
    cause = (
        when(col("document_id").isNull(), "never_seen")
        .when(passes_all_rules(build_customer_rules(as_of)), "awaiting_merge")
        .otherwise("invalid_document")
    )
    return customer_states.select(
        "customer_id", cause.alias("cause"), "order_count", "revenue"
    )


def conflicting_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with multiple versions or raw id variants in bronze, or whose bronze versions differ from silver."""
    raw_orders = read_table(spark, data_dir, ORDERS_RAW).filter(is_positive("amount"))
    silver_orders = read_table(spark, data_dir, ORDERS).select(
        "order_id", *DETAILS, lit(True).alias("is_stored")
    )
    # A single groupBy deduplicates both versions and id variants: each variant is a row with null details. To avoid
    # nearly all of those extra rows, the common variant (the lowercase id) is tracked as a flag on the version.
    is_lowercase_id = col("id") == lower("order_id")
    lines = clean_orders(raw_orders).select(
        "order_id", *DETAILS, is_lowercase_id.alias("is_usual")
    )
    id_variants = raw_orders.select(normal_id("id").alias("order_id"), "id").filter(
        ~is_lowercase_id
    )
    distinct_rows = (
        lines.unionByName(id_variants, allowMissingColumns=True)
        .unionByName(silver_orders, allowMissingColumns=True)
        .groupBy("order_id", *DETAILS, "id")
        .agg(bool_or("is_usual").alias("is_usual"), count("is_stored").alias("stored"))
    )

    is_bronze_version = col("is_usual").isNotNull()
    bronze_only_count = count_if(is_bronze_version & (col("stored") == 0))
    bronze_amount = when(is_bronze_version, col("amount"))
    order_stats = distinct_rows.groupBy("order_id").agg(
        count_if(is_bronze_version).alias("bronze_versions"),
        (count("id") + bool_or("is_usual").cast("int")).alias("id_spellings"),
        F.sum("stored").alias("stored_rows"),
        when(F.sum("stored") > 0, bronze_only_count)
        .otherwise(0)
        .alias("ignored_versions"),
        F.min(bronze_amount).alias("min_amount"),
        F.max(bronze_amount).alias("max_amount"),
    )
    return order_stats.filter(
        "bronze_versions > 1 OR id_spellings > 1 OR ignored_versions > 0"
    )


def revenue_missing_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly silver revenue into the amount included in gold and the amounts excluded, by cause."""
    monthly_spend = (
        read_table(spark, data_dir, ORDERS)
        .groupBy("customer_id", month_of("order_date").alias("order_month"))
        .agg(count("*").alias("rows"), F.sum("amount").alias("spend"))
    )
    is_active = bool_or("is_active")
    customer_status = (
        when(is_active, "in_gold")
        .when(~is_active, "inactive")
        .otherwise("flag_missing")
    )
    customers = (
        read_table(spark, data_dir, CUSTOMERS)
        .groupBy("customer_id")
        .agg(customer_status.alias("standing"))
    )
    return (
        lookup_join(monthly_spend, customers, "customer_id", "left")
        .groupBy(
            "order_month", coalesce("standing", lit("customer_unknown")).alias("status")
        )
        .agg(
            F.sum("rows").alias("order_rows"),
            count("*").alias("customer_count"),
            F.sum("spend").alias("revenue"),
        )
    )


def silver_integrity_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the rows that violate each unenforced uniqueness, foreign key and data quality constraint in silver."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    orders = read_table(spark, data_dir, ORDERS)
    has_name, has_valid_email, has_valid_signup = (
        passes_all_rules([rule]) for rule in build_customer_rules(as_of)
    )
    customer_id_counts = customers.groupBy("customer_id").count()
    match_counts = customer_id_counts.withColumnRenamed("count", "matches")
    orders_per_customer = (
        orders.groupBy("customer_id").count().join(match_counts, "customer_id", "left")
    )
    unit_weight, row_count = lit(1), col("count")
    checks = [
        _aggregate_checks(
            customer_id_counts, row_count, customer_id_unique=row_count == 1
        ),
        _aggregate_checks(
            customers,
            unit_weight,
            name_present=has_name,
            email_well_formed=has_valid_email,
            signup_not_future=has_valid_signup,
        ),
        _aggregate_checks(
            orders.groupBy("order_id").count(),
            row_count,
            order_id_unique=row_count == 1,
        ),
        _aggregate_checks(orders, unit_weight, amount_positive=is_positive("amount")),
        _aggregate_checks(
            orders_per_customer, row_count, customer_exists=col("matches").isNotNull()
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata and null counts for every bronze, silver and quarantine column.

    Tables that do not exist in ``data_dir`` yet are included with a row count of zero.
    """
    warehouse = Warehouse(spark, data_dir)

    def read_or_empty(table: Table) -> DataFrame:
        has_input_file = (
            table in INITIAL_STATE_INPUTS
            and (warehouse.root / f"{INITIAL_STATE_INPUTS[table]}.parquet").exists()
        )
        if has_input_file or warehouse.exists(table):
            return read_table(spark, data_dir, table)
        return empty_table(spark, table)

    def describe_table(table: Table) -> DataFrame:
        column_profiles = (
            struct(
                lit(str(table)).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(not field.nullable).alias("is_required"),
                lit(field.metadata.get(TAG_KEY)).cast("string").alias("personal_data"),
                lit(field.metadata["comment"]).alias("description"),
                count("*").alias("row_count"),
                count_if(col(field.name).isNull()).alias("null_count"),
            )
            for field in table.fields
        )
        return (
            read_or_empty(table)
            .agg(array(*column_profiles).alias("columns"))
            .select(inline("columns"))
        )

    tables = (
        table for table in TABLES if table.layer in ("bronze", "silver", "quarantine")
    )
    return reduce(DataFrame.unionByName, map(describe_table, tables))


def _aggregate_checks(df: DataFrame, weight: Column, **checks: Column) -> DataFrame:
    """Return one row per check with checked and failed row counts. Each row of ``df`` counts as ``weight`` rows."""
    results = (
        struct(
            lit(name).alias("check_name"),
            zeroifnull(F.sum(weight)).alias("rows_checked"),
            zeroifnull(F.sum(when(~condition, weight))).alias("rows_failed"),
        )
        for name, condition in checks.items()
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))
