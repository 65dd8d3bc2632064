"""Helpers for avoiding recomputation and parallelizing expensive transformations."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Catalyst pushes a filter or a join through a projection by inlining the projected expression,
    which would parse the same document several times. A generator blocks this pushdown, so the
    columns are emitted by a single-row ``inline``. Filters on other columns still reach the scan.
    """
    computed = df.withColumn(
        "_computed", struct(*(expr.alias(name) for name, expr in columns.items()))
    )
    excluded_cols = ", ".join(
        f"`{name}`"
        for name in ["_computed", *df.columns]
        if name in {"_computed", *columns}
    )
    return computed.selectExpr(
        f"* EXCEPT ({excluded_cols})", "inline(array(_computed))"
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them.

    Use this before expensive per-row work. Large scans are returned unchanged, so the shuffle is always small.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
