"""Approximate metrics computed from bounded-size sketches to avoid full-table shuffles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    percentile_approx,
    when,
    xxhash64,
)

from cupel.functions.text import trim_text
from cupel.functions.times import month_of
from cupel.operators.frequent import find_frequent_values
from cupel.plans.common import SeededWarehouse, read_table
from cupel.plans.gold import current_facts, read_facts
from cupel.tables import DAILY_SKETCHES, ORDERS_RAW

# 2**14 registers give a standard error of 0.8 percent and use at most 16 KB per sketch.
HLL_REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def approx_distinct_orders_and_buyers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches and estimate distinct orders and buyers per day, per month and overall."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    daily_sketches = (
        current_facts(warehouse)
        .groupBy("order_date")
        .agg(
            count("*").alias("fact_rows"),
            hll_sketch_agg(xxhash64("order_id"), HLL_REGISTER_BITS).alias("orders"),
            hll_sketch_agg(xxhash64("customer_key"), HLL_REGISTER_BITS).alias("buyers"),
        )
    )
    warehouse.replace(DAILY_SKETCHES, daily_sketches)

    sketches = warehouse.read(DAILY_SKETCHES).withColumn(
        "month", month_of("order_date")
    )
    grain = (
        when(grouping("order_date") == 0, "day")
        .when(grouping("month") == 0, "month")
        .otherwise("all")
    )
    estimates = sketches.rollup("month", "order_date").agg(
        grain.alias("grain"),
        coalesce("order_date", "month").alias("period_start"),
        F.sum("fact_rows").alias("fact_rows"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return estimates.filter(col("fact_rows") > 0).drop("month", "order_date")


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each product's order amounts."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    product_stats = (
        read_facts(spark, data_dir)
        .filter(~isnan("amount"))
        .groupBy("product_id")
        .agg(
            count("*").alias("fact_rows"),
            percentile_approx(
                "amount", list(quantiles.values()), PERCENTILE_ACCURACY
            ).alias("percentiles"),
        )
    )
    percentile_columns = (
        col("percentiles")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return product_stats.select("product_id", "fact_rows", *percentile_columns)


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find all customer ids with at least ``share`` of bronze order lines, and none below ``share / 2``."""
    heavy_hitters = find_frequent_values(
        read_table(spark, data_dir, ORDERS_RAW), trim_text("customer_id"), share
    )
    return heavy_hitters.toDF("customer_id", "approx_rows", "total_rows")
