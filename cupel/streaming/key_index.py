"""Deduplicate a batch against a large append-only table, using a key index to avoid a full table scan."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cupel.operators.joins import exclude_existing
from cupel.operators.reuse import cached
from cupel.storage.warehouse import Warehouse
from cupel.tables import Table


def append_if_absent(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    index: Table,
    with_key: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append the rows of ``df`` (one per key) whose key is not in ``table``. ``with_key`` adds the ``index`` columns.

    The index is first updated with any rows added to the table by this stream or another job, so after an
    interruption it can lag the table but is never ahead of it. Only the buckets for the batch's keys are read.
    """
    with warehouse.backlog(table, index) as backlog:
        if backlog.rows is not None:
            write = warehouse.replace if backlog.is_whole else warehouse.append
            write(index, with_key(backlog.rows))
    with cached(with_key(df)) as keyed_df:
        warehouse.append(
            table,
            exclude_existing(
                keyed_df, warehouse.read_matching(index, keyed_df), index.columns
            ),
        )
