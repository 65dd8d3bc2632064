"""Triage reports and alerts for quarantined records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from cupel.clock import DEFAULT_RUN_TIME
from cupel.functions.text import normal_id
from cupel.operators.ranking import sample_per_group
from cupel.plans.common import read_table
from cupel.tables import CUSTOMERS, INVALID_RECORDS, ORDERS


def open_rejects_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return quarantined keys that have not since been loaded into silver, with their latest reason and age in days."""
    is_order = col("table_name") == ORDERS.name
    rejected_keys = (
        read_table(spark, data_dir, INVALID_RECORDS)
        .groupBy("table_name", "record_key")
        .agg(
            count("*").alias("reject_count"),
            F.max(struct("rejected_at", "error_reason")).alias("last"),
            datediff(lit(as_of), F.min("rejected_at")).alias("age_days"),
        )
        .withColumn(
            "silver_key",
            when(is_order, normal_id("record_key")).otherwise(col("record_key")),
        )
    )
    orders = read_table(spark, data_dir, ORDERS).select(
        lit(ORDERS.name), "order_id", lit(None)
    )
    customers = read_table(spark, data_dir, CUSTOMERS).select(
        lit(CUSTOMERS.name), "customer_id", "ingestion_timestamp"
    )
    silver_keys = (
        orders.union(customers)
        .toDF("entity", "key", "at")
        .groupBy("entity", "key")
        .agg(F.max("at").alias("at"))
    )

    # An order is resolved by any matching silver row; a customer requires a version newer than the last reject.
    keys_match = (col("table_name") == col("entity")) & (
        col("silver_key") == col("key")
    )
    is_resolved = is_order | (col("at") > col("last.rejected_at"))
    unresolved = rejected_keys.join(silver_keys, keys_match & is_resolved, "left_anti")
    return unresolved.select(
        "table_name",
        "record_key",
        "reject_count",
        col("last.error_reason").alias("last_reason"),
        "age_days",
    )


def reject_spike_days(
    spark: SparkSession, data_dir: str, baseline_days: int = 14, factor: int = 3
) -> DataFrame:
    """Count daily rejects per entity and flag days that exceed ``factor`` times the trailing average."""
    daily_counts = (
        read_table(spark, data_dir, INVALID_RECORDS)
        .groupBy("table_name", to_date("rejected_at").alias("day"))
        .count()
    )
    # After aggregation each entity has at most one row per day, so the window partitions are small.
    next_day = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    date_ranges = daily_counts.withColumn(
        "until", coalesce(date_sub(next_day, 1), "day")
    )
    gap_filled_counts = date_ranges.withColumn(
        "reject_day", explode(sequence("day", "until"))
    ).withColumn(
        "reject_count", when(col("reject_day") == col("day"), col("count")).otherwise(0)
    )

    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("reject_day")
        .rowsBetween(-baseline_days, -1)
    )
    baseline_total = when(
        count("*").over(baseline_window) == baseline_days,
        F.sum("reject_count").over(baseline_window),
    )
    is_spike = col("reject_count") * baseline_days > factor * col("earlier")
    return gap_filled_counts.withColumn("earlier", baseline_total).select(
        "table_name",
        "reject_day",
        "reject_count",
        (col("earlier") / baseline_days).alias("baseline"),
        coalesce(is_spike, lit(False)).alias("is_spike"),
    )


def sample_rejects_for_review(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` distinct rejects per entity and reason, so that rare reasons are represented."""
    strata_cols = ["table_name", "error_reason"]
    rejects = (
        read_table(spark, data_dir, INVALID_RECORDS)
        .select(*strata_cols, "record_key", "rejected_payload")
        .distinct()
    )
    stratum_sizes = rejects.groupBy(strata_cols).agg(count("*").alias("stratum_size"))
    sampled_rejects = sample_per_group(rejects, strata_cols, size, seed).join(
        stratum_sizes, strata_cols
    )
    return sampled_rejects.select(
        *strata_cols, "sample_no", "stratum_size", "record_key", "rejected_payload"
    )
