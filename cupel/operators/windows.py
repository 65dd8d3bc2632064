"""Skew-resistant ordered window functions that distribute a hot key's rows across tasks.

A regular window sends all rows of a key to one task. ``SlicedWindow`` splits a hot key into
contiguous slices, evaluates the window within each, and adjusts the result using aggregates of the key's
other slices. The result is exact for any slice boundaries; sampling them only affects load balancing.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from cupel.functions.base import ColumnOrName, as_column
from cupel.operators.reuse import with_computed
from cupel.session import shuffle_partitions
from cupel.storage.scratch import materialize

SLICE = "_slice"
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 30


class WindowMeasure(NamedTuple):
    """A window function that can be computed slice by slice.

    ``over_rows`` applies the function to ``value`` within a slice. ``of_slice`` aggregates a slice's values,
    given each row's sort key, and ``over_slices`` derives each slice's carry-over value from those aggregates.
    ``combine`` merges the row's slice-local result with the carry-over, which is null for an unsliced key.
    """

    value: Column
    over_rows: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column, Column], Column]
    over_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the previous row's value (``lag``). Values must be non-null; wrap nullable ones in a struct."""
    lag = _make_window_function(F.lag)
    return WindowMeasure(as_column(value), lag, max_by, lag, coalesce)


def following(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the next row's value (``lead``). Values must be non-null; wrap nullable ones in a struct."""
    lead = _make_window_function(F.lead)
    return WindowMeasure(as_column(value), lead, min_by, lead, coalesce)


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row. Values must be non-null."""
    return _make_running_measure(
        value, F.sum, lambda local, carry: local + coalesce(carry, lit(0))
    )


def running_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative maximum through the current row, ignoring nulls."""
    return _make_running_measure(value, F.max, greatest)


def total(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum over all rows of the key."""
    sum_all = _make_window_function(F.sum, Window.unboundedFollowing)
    return WindowMeasure(
        as_column(value),
        sum_all,
        lambda values, _: F.sum(values),
        sum_all,
        lambda local, key_total: coalesce(key_total, local),
    )


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order_by``, which should be unique within a key.

    Call ``slice`` once and then ``compute`` as often as needed, optionally filtering in between.
    All computations share one shuffle of the rows.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order_by = list(order_by)

    def slice(self, df: DataFrame, num_slices: int | None = None) -> DataFrame:
        """Add each row's slice number, which is null for keys too small to split.

        ``df`` is read several times, so it should be a scan or materialized.
        """
        num_slices = num_slices or SLICES_PER_PARTITION * shuffle_partitions(
            df.sparkSession
        )
        sliced = df.join(broadcast(self._cuts(df, num_slices)), self.keys, "left")
        sliced = sliced.withColumn(SLICE, when(col("_cuts").isNotNull(), 0))
        # Unrolled binary search, sized for twice the planned boundaries. Any excess only widens the last slice.
        for step in reversed(range((2 * num_slices).bit_length())):
            probe = col(SLICE) + 2**step
            is_past_boundary = get("_cuts", probe - 1) <= struct(*self.order_by)
            sliced = sliced.withColumn(
                SLICE, when(is_past_boundary, probe).otherwise(col(SLICE))
            )
        return with_computed(sliced.drop("_cuts"), **{SLICE: col(SLICE)})

    def compute(self, sliced: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to the result of ``slice``."""
        slice_keys = [*self.keys, SLICE]
        sort_key = struct(*self.order_by)
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order_by)
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE)

        local_results = sliced.withColumns(
            {name: m.over_rows(m.value, slice_window) for name, m in measures.items()}
        )
        slice_aggregates = (
            sliced.filter(col(SLICE).isNotNull())
            .groupBy(*slice_keys)
            .agg(
                *(
                    m.of_slice(m.value, sort_key).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        carryovers = slice_aggregates.select(
            *slice_keys,
            *(
                m.over_slices(col(name), key_window).alias(f"_other_{name}")
                for name, m in measures.items()
            ),
        )
        # Safe to broadcast: one row per slice, so at most two per boundary regardless of data size.
        return (
            local_results.join(broadcast(carryovers), slice_keys, "left")
            .withColumns(
                {
                    name: m.combine(col(name), col(f"_other_{name}"))
                    for name, m in measures.items()
                }
            )
            .select(*sliced.columns, *measures)
        )

    def _cuts(self, df: DataFrame, num_slices: int) -> DataFrame:
        """Return each hot key's sorted slice boundaries (about ``num_slices`` in total), materialized to stay fixed."""
        fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(df.count(), 1))
        sample = df.select(*self.keys, struct(*self.order_by).alias("place")).sample(
            fraction, seed=0
        )
        rank = row_number().over(Window.partitionBy(*self.keys).orderBy("place"))
        boundaries = (
            sample.withColumn(SLICE, floor(rank / SAMPLES_PER_SLICE))
            .filter(col(SLICE) > 0)
            .groupBy(*self.keys, SLICE)
            .agg(F.min("place").alias("place"))
        )
        return materialize(
            boundaries.groupBy(*self.keys).agg(
                sort_array(collect_list("place")).alias("_cuts")
            )
        )


def _make_window_function(
    function: Callable[[Column], Column], frame_end: int | None = None
) -> Callable[[Column, WindowSpec], Column]:
    def apply(value: Column, window: WindowSpec) -> Column:
        return function(value).over(
            window
            if frame_end is None
            else window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return apply


def _make_running_measure(
    value: ColumnOrName,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> WindowMeasure:
    return WindowMeasure(
        as_column(value),
        _make_window_function(aggregate, 0),
        lambda values, _: aggregate(values),
        _make_window_function(aggregate, -1),
        combine,
    )
