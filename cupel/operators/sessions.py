"""Sessionization of events by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, unix_micros


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Group each key's events that are less than ``gap`` apart into ``(*keys, first, last, events)`` sessions."""
    sessions = df.select(
        *keys,
        col(time_col).alias("first"),
        col(time_col).alias("last"),
        lit(1).alias("events")
    )
    return merge_sessions(sessions, keys, gap)


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's ``(*keys, first, last, events)`` sessions that overlap or are less than ``gap`` apart.

    Sessions that start in the same time bucket of width ``gap`` always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket, regardless of how many rows the key has.
    """
    gap_micros = gap // timedelta(microseconds=1)
    start = unix_micros("first")
    aggregates = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
    )
    buckets = sessions.groupBy(
        *keys, (start - pmod(start, gap_micros)).alias("slot")
    ).agg(*aggregates)
    window = Window.partitionBy(*keys).orderBy("slot")
    idle_micros = start - unix_micros(
        F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        buckets.withColumn("starts_run", idle_micros >= gap_micros)
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy(*keys, "run")
        .agg(*aggregates)
        .drop("run")
    )
