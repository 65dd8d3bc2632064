"""Upserts into a current-state table (SCD Type 1)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from cupel.operators.joins import exclude_existing, salted_join


def merge_scd1(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the result. ``source`` must be unique by key and is read twice.

    New keys are inserted. A target row is fully overwritten, nulls included, if the source row is
    strictly greater in ``version_cols``. No rows are deleted, and duplicate target keys are
    preserved. Unlike a full outer join, the two joins used here can be broadcast or salted.
    """
    value_cols = [name for name in target.columns if name not in keys]
    changes = source.select(*keys, struct(*value_cols).alias("_change"))
    is_newer = struct(
        *(col("_change")[name].alias(name) for name in version_cols)
    ) > struct(*version_cols)
    row = when(col("_change").isNotNull() & is_newer, col("_change")).otherwise(
        struct(*value_cols)
    )
    updated = (
        salted_join(target, changes, keys, "left")
        .select(*keys, row.alias("_row"))
        .select(*keys, "_row.*")
    )
    return updated.unionByName(
        exclude_existing(source.select(target.columns), target, keys)
    ).select(target.columns)
