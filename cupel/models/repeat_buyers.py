"""Repeat purchase propensity model.

A logistic regression is trained on features as of one period before the cutoff, labelled by whether the customer
ordered in that last period. It then scores features as of the cutoff. The period is the horizon, or a third
of the history if that is shorter; the purchase odds are assumed to be proportional to its length.
"""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    exp,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
)

from cupel.plans.gold import filter_by_dim_customers, read_dimension, read_order_facts
from cupel.storage.scratch import materialize

# Two synthetic buyers added to every training set, so the fit is well defined even with little data. Each tuple
# holds recency and tenure in periods, the number of purchase days, and the next-period purchase probability.
PRIOR_BUYER_EXAMPLES = [(0.2, 3.0, 6, 0.8), (3.0, 3.0, 1, 0.2)]


def predict_repeat_probabilities(
    orders: DataFrame, dimension: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Predict the probability that past buyers in ``dimension`` reorder within ``horizon`` days from ``cutoff``."""
    purchase_days = (
        orders.filter(col("order_date") < cutoff)
        .select("customer_key", "order_date")
        .distinct()
    )
    purchase_days = materialize(filter_by_dim_customers(purchase_days, dimension))
    history_days = (
        cutoff - (purchase_days.agg(F.min("order_date")).first()[0] or cutoff)
    ).days
    period = min(max(history_days // 3, 1), horizon)

    train_stats = _aggregate_purchase_history(cutoff - timedelta(period), period)
    current_stats = _aggregate_purchase_history(cutoff, period)
    customers = materialize(
        purchase_days.groupBy("customer_key").agg(
            train_stats.alias("then"), current_stats.alias("now")
        )
    )
    train_df = customers.filter(col("then.days") > 0).select(
        "then",
        (col("now.recency") <= period).cast("int").alias("label"),
        lit(1.0).alias("weight"),
    )
    train_df = train_df.union(_build_prior_examples(orders.sparkSession, period))
    estimator = LogisticRegression(
        weightCol="weight", regParam=1 / train_df.count(), maxIter=50, tol=1e-4
    )
    model = estimator.fit(
        train_df.withColumn("features", _build_features(col("then"), period))
    )

    scored = model.transform(
        customers.withColumn("features", _build_features(col("now"), period))
    )
    probability = 1 / (
        1 + exp(-vector_to_array("rawPrediction")[1] - math.log(horizon / period))
    )
    return scored.select(
        col("customer_key").alias("customer_id"),
        col("now.recency").alias("recency_days"),
        probability.alias("buy_probability"),
    )


def predict_repeat_buyers(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 3, 1),
    horizon: int = 31,
) -> DataFrame:
    """Score each past buyer's probability of ordering within ``horizon`` days from ``cutoff``, to assess churn risk."""
    return predict_repeat_probabilities(
        read_order_facts(spark, data_dir),
        read_dimension(spark, data_dir),
        cutoff,
        horizon,
    )


def _aggregate_purchase_history(cutoff: date, period: int) -> Column:
    """Aggregate a customer's purchase days before ``cutoff`` into recency, tenure and frequency statistics."""
    age = when(col("order_date") < cutoff, datediff(lit(cutoff), "order_date"))
    return struct(
        F.min(age).alias("recency"),
        F.max(age).alias("tenure"),
        count(age).alias("days"),
        F.sum(F.pow(0.5, age / period)).alias("recent_days"),
    )


def _build_prior_examples(spark: SparkSession, period: int) -> DataFrame:
    examples = []
    for recency, tenure, days, probability in PRIOR_BUYER_EXAMPLES:
        stats = struct(
            lit(math.ceil(recency * period)).alias("recency"),
            lit(math.ceil(tenure * period)).alias("tenure"),
            lit(days).alias("days"),
            lit(days * 0.5 ** ((recency + tenure) / 2)).alias("recent_days"),
        )
        examples += [
            struct(stats, lit(1), lit(probability)),
            struct(stats, lit(0), lit(1 - probability)),
        ]
    return spark.range(0, 1, 1, 1).select(inline(array(*examples)))


def _build_features(stats: Column, period: int) -> Column:
    """Build features from rates rather than totals, so they stay comparable when the history is one period longer."""
    purchase_rate = stats["days"] / (stats["tenure"] + period)
    active_purchase_rate = stats["days"] / (stats["tenure"] - stats["recency"] + period)
    missed_purchases = stats["recency"] * active_purchase_rate
    return array_to_vector(
        array(
            log(purchase_rate),
            log1p(missed_purchases),
            log1p(stats["recent_days"]),
            log(stats["recency"]),
        )
    )
