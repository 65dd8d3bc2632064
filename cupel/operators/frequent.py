"""Approximate detection of frequent values (heavy hitters) in one pass, without shuffling the input rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

# Per-task sketches are first merged in this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, value: Column, min_fraction: float
) -> DataFrame:
    """Return ``(value, rows, total_rows)`` for all values in at least ``min_fraction`` of rows, none below half that.

    A frequent-items sketch that tracks m values has an error below 3.5 / m of the row count. It is sized to keep
    the error in ``rows`` within a quarter of the threshold, and values are reported from three quarters of it upwards.
    """
    max_tracked = math.ceil(14 / min_fraction)
    max_reported = math.ceil(2 / min_fraction)
    grouped = df.select(
        value.alias("value"), pmod(spark_partition_id(), MERGE_GROUPS).alias("group")
    )
    partial_sketches = grouped.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would return an unusable sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_values = inline(expr(f"approx_top_k_estimate(sketch, {max_reported})")).alias(
        "value", "rows"
    )
    return merged.select(top_values, "total_rows").filter(
        col("rows") >= 0.75 * min_fraction * col("total_rows")
    )
