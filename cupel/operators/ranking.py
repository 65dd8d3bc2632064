"""Top-k selection, globally or per group, and per-group sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, xxhash64


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task keeps its local top ``k``; only the final rows are ranked."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so large groups are not shuffled in full.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    seed: int,
    rank_col: str = "sample_no",
) -> DataFrame:
    """Return a uniform sample of ``size`` rows per group, numbered from 1. Input rows must be distinct.

    Rows are selected by a seeded hash of their content, so neither input order nor task retries affect the sample.
    """
    row_hash = xxhash64(lit(seed).cast("bigint"), *df.columns)
    sampled = top_k_per_group(
        df.withColumn("_lot", row_hash),
        keys,
        [col("_lot"), *map(col, df.columns)],
        size,
        rank_col,
    )
    return sampled.drop("_lot")
