"""Sales analyses beyond the dashboard: summaries, trends, rankings, cohorts, market baskets and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from cupel.functions.amounts import is_finite_positive
from cupel.functions.times import month_of
from cupel.operators.baskets import find_frequent_pairs
from cupel.operators.joins import lookup_join, salted_join
from cupel.operators.quantiles import lower_median
from cupel.operators.ranking import top_k_per_group
from cupel.plans.common import SeededWarehouse, read_table
from cupel.plans.gold import (
    dim_customers,
    filter_by_dim_customers,
    order_facts,
    read_dimension,
    read_facts,
    read_order_facts,
)
from cupel.storage.scratch import materialize
from cupel.tables import CUSTOMERS, ORDERS, SALES_SUMMARY

# The grains of a cube over month and product, indexed by Spark's grouping ID.
GRAINS = ("month_product", "month", "product", "all")


def sales_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate revenue, distinct orders and distinct buyers for active customers at each of the ``GRAINS``.

    Counting distinct orders at four grains would shuffle every order four times. Order IDs are nearly
    unique, so this counts rows and subtracts the duplicates instead. One scan of the IDs finds the
    duplicates, and one scan of the orders builds the pre-aggregate from which every grain is derived.
    """

    def aggregate_cube(facts: DataFrame, **measures: Column) -> DataFrame:
        cell = struct(
            lit(list(GRAINS))[grouping_id().cast("int")].alias("grain"),
            "order_month",
            "product_id",
        )
        grouped = facts.cube("order_month", "product_id")
        aggregated = grouped.agg(
            cell.alias("cell"), *(expr.alias(name) for name, expr in measures.items())
        )
        return aggregated.select("cell", *measures)

    duplicate_counts = materialize(
        orders.groupBy("order_id").count().filter(col("count") > 1)
    )
    duplicate_ids = duplicate_counts.select(
        "order_id", col("order_id").alias("repeated_id")
    )
    summary = (
        salted_join(
            order_facts(orders),
            duplicate_ids,
            "order_id",
            "left",
            counts=duplicate_counts,
        )
        .groupBy(
            month_of("order_date").alias("order_month"),
            "product_id",
            "customer_key",
            "repeated_id",
        )
        .agg(F.sum("amount").alias("amount"), count("*").alias("count"))
    )
    summary = materialize(filter_by_dim_customers(summary, dim_customers(customers)))
    totals = aggregate_cube(
        summary,
        revenue=F.sum("amount"),
        rows=F.sum("count"),
        buyer_count=count_distinct("customer_key"),
    )
    overcounts = aggregate_cube(
        summary.dropna(subset="repeated_id"),
        surplus=F.sum("count") - count_distinct("repeated_id"),
    )
    order_count = col("rows") - zeroifnull("surplus")
    return totals.join(overcounts, "cell", "left").select(
        "cell.*",
        "revenue",
        order_count.alias("order_count"),
        "buyer_count",
        (col("revenue") / order_count).alias("average_ticket"),
    )


def sales_summary_cube(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return revenue, distinct orders and distinct buyers by month, by product, by both and overall."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    warehouse.replace(
        SALES_SUMMARY, sales_summary(warehouse.read(ORDERS), warehouse.read(CUSTOMERS))
    )
    return warehouse.read(SALES_SUMMARY)


def product_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per product with rolling 7-day and month-to-date totals."""
    daily = (
        read_facts(spark, data_dir)
        .groupBy("product_id", "order_date")
        .agg(F.sum("amount").alias("revenue"))
    )
    # There is one row per product per day, so window partitions stay small even for best sellers.
    product_window = Window.partitionBy("product_id").orderBy("day_number")
    month_to_date_window = Window.partitionBy(
        "product_id", month_of("order_date")
    ).orderBy("order_date")
    return daily.withColumn("day_number", unix_date("order_date")).select(
        *daily.columns,
        F.sum("revenue").over(product_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(month_to_date_window).alias("revenue_mtd"),
    )


def top_products_per_month(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each month's top ``k`` products by revenue, with their revenue share and previous month's rank.

    To avoid a full ranking, a top product's previous rank is found by counting the products ranked at or above it.
    """
    monthly = materialize(
        read_facts(spark, data_dir)
        .groupBy(month_of("order_date").alias("order_month"), "product_id")
        .agg(F.round(F.sum("amount"), 2).alias("revenue"))
    )
    top_products = top_k_per_group(
        monthly, ["order_month"], [desc("revenue"), asc("product_id")], k
    )
    totals = monthly.groupBy("order_month").agg(
        F.round(F.sum("revenue"), 2).alias("total")
    )

    prev_monthly = monthly.withColumn("order_month", add_months("order_month", 1))
    top_products_prev_revenue = prev_monthly.join(
        top_products, ["order_month", "product_id"], "left_semi"
    )
    comparison_products = prev_monthly.toDF("order_month", "rival", "rival_revenue")
    ranks_at_or_above = (col("rival_revenue") > col("revenue")) | (
        (col("rival_revenue") == col("revenue")) & (col("rival") <= col("product_id"))
    )
    prev_ranks = (
        lookup_join(comparison_products, top_products_prev_revenue, "order_month")
        .groupBy("order_month", "product_id")
        .agg(count_if(ranks_at_or_above).cast("int").alias("previous_position"))
    )
    return (
        top_products.join(totals, "order_month")
        .join(prev_ranks, ["order_month", "product_id"], "left")
        .withColumn("revenue_share", try_divide("revenue", "total"))
        .select(
            "order_month",
            "position",
            "product_id",
            "revenue",
            "revenue_share",
            "previous_position",
        )
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer count, retention and revenue for each signup-month cohort of active customers."""
    customer_cohorts = (
        read_dimension(spark, data_dir)
        .dropna(subset="signup_date")
        .groupBy("customer_key")
        .agg(month_of(F.min("signup_date")).alias("cohort_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    monthly_spend = (
        read_order_facts(spark, data_dir)
        .groupBy("customer_key", month_of("order_date").alias("order_month"))
        .agg(F.sum("amount").alias("spend"))
    )
    return (
        lookup_join(monthly_spend, customer_cohorts, "customer_key")
        .groupBy("cohort_month", "order_month")
        .agg(count("*").alias("buyer_count"), F.sum("spend").alias("revenue"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", col("buyer_count") / col("cohort_size"))
        .select(
            "cohort_month",
            "order_month",
            "cohort_size",
            "buyer_count",
            "retention",
            "revenue",
        )
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least two checkouts, with their lift."""
    pairs = find_frequent_pairs(
        read_facts(spark, data_dir), ["order_timestamp", "customer_key"], "product_id"
    )
    return pairs.toDF("product_a", "product_b", "checkout_count", "lift")


def unusual_order_amounts(
    spark: SparkSession, data_dir: str, factor: float = 16.0
) -> DataFrame:
    """Return the silver orders whose amount exceeds ``factor`` times the exact median for their product."""
    orders = read_table(spark, data_dir, ORDERS).filter(is_finite_positive("amount"))
    medians = materialize(
        lower_median(orders, ["product_id"], "amount", "median_amount")
    )
    outliers = salted_join(orders, medians, "product_id").filter(
        col("amount") > factor * col("median_amount")
    )
    return outliers.select(
        "order_id", "customer_id", "product_id", "amount", "median_amount"
    )
