"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    datediff,
    lit,
    log,
    stddev_pop,
)

from cupel.clock import DEFAULT_RUN_TIME
from cupel.functions.amounts import is_finite_positive
from cupel.plans.gold import filter_by_dim_customers, read_dimension, read_order_facts
from cupel.storage.scratch import materialize


def learn_segments(
    orders: DataFrame,
    dimension: DataFrame,
    as_of: datetime,
    segments: int,
    seed: int = 0,
) -> DataFrame:
    """Cluster the customers in ``dimension`` with positive revenue, numbering the clusters by ascending mean revenue.

    The k-means features are recency, log order count and log revenue, each standardised.
    """
    buyers = orders.groupBy("customer_key").agg(
        datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
        count_distinct("order_id").alias("order_count"),
        F.sum("amount").alias("revenue"),
    )
    valid_buyers = buyers.filter(
        is_finite_positive("revenue") & col("recency_days").isNotNull()
    )
    profiles = materialize(
        filter_by_dim_customers(valid_buyers, dimension).withColumnRenamed(
            "customer_key", "customer_id"
        )
    )
    features = [col("recency_days"), log("order_count"), log("revenue")]
    means, stddevs = profiles.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if not any(stddevs):
        return profiles.withColumn("segment", lit(1))

    scaled = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs)
        if stddev
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    clustered = (
        KMeans(k=segments, seed=seed, maxIter=100, tol=0.01)
        .fit(features_df)
        .transform(features_df)
    )

    mean_revenues = dict(clustered.groupBy("prediction").agg(avg("revenue")).collect())
    segment = array_position(
        lit(sorted(mean_revenues, key=mean_revenues.get)), col("prediction")
    )
    return clustered.select(*profiles.columns, segment.cast("int").alias("segment"))


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_RUN_TIME,
    segments: int = 5,
) -> DataFrame:
    """Assign buyers to segments, numbered from the lowest-spending (1) to the highest."""
    return learn_segments(
        read_order_facts(spark, data_dir),
        read_dimension(spark, data_dir),
        as_of,
        segments,
    )
