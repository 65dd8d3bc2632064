"""Equi-joins that handle skewed join keys.

Spark broadcasts a side that fits the broadcast threshold. Above it, ``lookup_join`` relies on Spark to split
skewed partitions, and ``salted_join`` salts hot keys explicitly. Broadcast hints are used only for small sets
of parent keys and for orphan keys, and only after their size has been measured.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.operators.frequent import find_frequent_values
from cupel.operators.reuse import with_computed
from cupel.session import shuffle_partitions
from cupel.storage.scratch import materialize

JoinKeys = str | Sequence[str]

# Keys with less than this fraction of the rows are never salted, which bounds the number of hot keys.
MIN_HOT_KEY_FRACTION = 0.001

# Maximum uncompressed size of a key set to broadcast.
MISSING_KEYS_BYTES = 64 * 2**20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup_df`` that has few rows per key.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not the case after an
    aggregation on the join key. Recomputing the key hides the partitioning of ``lookup_df`` to force that shuffle.
    """
    keys = _to_key_list(on)
    return rows.join(
        with_computed(lookup_df, **{key: col(key) for key in keys}), keys, how
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted ``lookup_join`` for ``rows`` that may have many exact duplicates. ``how`` is inner or any left join.

    Spark detects skew from compressed partition sizes, and duplicates compress to almost nothing. So unless
    ``lookup_df`` will be broadcast, ``rows`` is first scanned for hot keys. Rows with a hot key are salted by
    source partition ID, and the matching rows of ``lookup_df`` are replicated for each salt value.

    To skip the scan, pass ``counts`` with the precomputed ``count`` of each repeated key.
    """
    keys = _to_key_list(on)
    n_partitions = shuffle_partitions(rows.sparkSession)
    if _fits_broadcast(lookup_df):
        return lookup_join(rows, lookup_df, keys, how)
    # The cast gives equal keys the same hash even if the two sides differ in type.
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    threshold = _hot_key_threshold(n_partitions)
    if counts is None:
        hot_keys = find_frequent_values(rows, key_hash, threshold).collect()
    else:
        total = counts.agg(F.sum("count")).scalar()
        key_counts = counts.select(key_hash, "count", total).toDF(
            "value", "rows", "total_rows"
        )
        hot_keys = key_counts.filter(
            col("rows") >= threshold * col("total_rows")
        ).collect()
    if not hot_keys:
        return lookup_join(rows, lookup_df, keys, how)

    max_salts = max(
        math.ceil(4 * n_partitions * key.rows / key.total_rows) for key in hot_keys
    )
    n_salts = when(key_hash.isin([key.value for key in hot_keys]), max_salts).otherwise(
        1
    )
    salted_df = rows.withColumn("_salt", pmod(spark_partition_id(), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def keep_referenced(
    child: DataFrame,
    parent: DataFrame,
    on: JoinKeys,
    child_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``child`` whose key is in ``parent``. Duplicate parent keys do not duplicate rows.

    ``child`` may be read twice. If that is costly, pass cheaper ``child_keys`` that include all of its keys.
    """
    return _semi_or_anti_join(child, parent, _to_key_list(on), "left_semi", child_keys)


def find_orphans(
    child: DataFrame, parent: DataFrame, on: JoinKeys, few_parents: bool = False
) -> DataFrame:
    """Return the rows of ``child`` whose key is null or not in ``parent``. ``child`` may be read twice.

    With ``few_parents``, parent keys that fit the size limit are broadcast, so ``child`` is read once and not shuffled.
    """
    keys = _to_key_list(on)
    if few_parents and _keys_fit_size_limit(parent, keys):
        return child.join(broadcast(parent.select(keys)), keys, "left_anti").select(
            child.columns
        )
    return _semi_or_anti_join(child, parent, keys, "left_anti")


def repartition_by_key(rows: DataFrame, on: JoinKeys) -> DataFrame:
    """Repartition ``rows`` so that grouping by ``on`` and other columns, then joining by ``on``, takes one shuffle.

    Broadcastable input is returned unchanged, as is skewed input, which partial aggregation shrinks before the shuffle.
    """
    keys = _to_key_list(on)
    threshold = _hot_key_threshold(shuffle_partitions(rows.sparkSession))
    if (
        _fits_broadcast(rows)
        or find_frequent_values(rows, xxhash64(*keys), threshold).collect()
    ):
        return rows
    return rows.repartition(*keys)


def exclude_existing(
    rows: DataFrame, existing_df: DataFrame, on: JoinKeys
) -> DataFrame:
    """Drop rows whose key is in ``existing_df``. Cheaper than ``find_orphans`` for ``rows`` deduplicated by key.

    This uses an outer join because Catalyst may push an anti join below the deduplication, where keys are still skewed.
    A large ``existing_df`` is first filtered to the keys of a small batch, so it is scanned but not shuffled.
    """
    if not _fits_broadcast(distinct_keys(existing_df, on)) and _fits_broadcast(rows):
        existing_df = existing_df.join(
            distinct_keys(rows, on), _to_key_list(on), "left_semi"
        )
    existing_keys = distinct_keys(existing_df, on).withColumn("_is_known", lit(True))
    return (
        rows.join(existing_keys, _to_key_list(on), "left")
        .filter(col("_is_known").isNull())
        .select(rows.columns)
    )


def distinct_keys(df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the distinct keys of ``df``."""
    return df.select(_to_key_list(on)).distinct()


def _semi_or_anti_join(
    child: DataFrame,
    parent: DataFrame,
    keys: list[str],
    how: str,
    child_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a semi or anti join. If both sides are large but there are few orphan keys, only keys are shuffled."""
    parent_keys = distinct_keys(parent, keys)
    child_key_source = child if child_keys is None else child_keys
    if not _fits_broadcast(parent_keys) and not _fits_broadcast(child_key_source):
        orphan_keys = materialize(
            exclude_existing(distinct_keys(child_key_source, keys), parent, keys)
        )
        if _keys_fit_size_limit(orphan_keys, keys):
            is_orphan = [child[key].eqNullSafe(orphan_keys[key]) for key in keys]
            return child.join(
                broadcast(orphan_keys),
                is_orphan,
                "left_anti" if how == "left_semi" else "left_semi",
            )
    counts = None if child_keys is None else child_keys.groupBy(keys).count()
    return salted_join(child, parent_keys, keys, how, counts).select(child.columns)


def _keys_fit_size_limit(df: DataFrame, keys: list[str]) -> bool:
    return (
        df.agg(F.sum(sum(map(_estimate_key_bytes, keys)))).first()[0] or 0
    ) <= MISSING_KEYS_BYTES


def _estimate_key_bytes(key: str) -> Column:
    return zeroifnull(octet_length(col(key).cast("string"))) + 16


def _hot_key_threshold(n_partitions: int) -> float:
    return max(0.5 / n_partitions, MIN_HOT_KEY_FRACTION)


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _to_key_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
