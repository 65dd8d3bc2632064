"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.operators.windows import SlicedWindow, running_sum, total
from cupel.storage.scratch import materialize


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact lower median of ``value_col`` per key as ``output_col``, ignoring nulls.

    Spark's exact ``percentile`` holds all values of a group in one task's memory. This builds a
    histogram of distinct values instead and finds the median from the cumulative count.
    """
    histogram = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    window = SlicedWindow(keys, [value_col])
    cumulative = window.compute(
        window.slice(histogram), so_far=running_sum("count"), in_all=total("count")
    )
    is_median = (2 * col("so_far") >= col("in_all")) & (
        2 * (col("so_far") - col("count")) < col("in_all")
    )
    return cumulative.filter(is_median).select(*keys, col(value_col).alias(output_col))
