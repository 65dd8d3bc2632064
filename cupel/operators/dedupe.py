"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order. Partial
    aggregation shuffles only one row per key and task, regardless of key skew.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    latest_df = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_winner"))
    return latest_df.select(*keys, "_winner.*").select(df.columns)
