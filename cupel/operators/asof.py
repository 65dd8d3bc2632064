"""As-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from cupel.operators.windows import SlicedWindow, running_max
from cupel.storage.scratch import materialize


def asof_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Left join each row to the latest version of its key with ``since <= at``. Unmatched rows get nulls.

    ``versions`` must have one row per key and ``since``, and share no other column name with ``df``.
    The inputs are unioned and forward-filled in one pass, which avoids joining each row to every version.
    """
    keys = list(keys)
    attributes = [
        since,
        *(name for name in versions.columns if name not in (*keys, since)),
    ]
    changes = versions.dropna(subset=[*keys, since]).select(
        *keys,
        col(since).alias(at),
        lit(-1).alias("_turn"),
        struct(*attributes).alias("_version")
    )
    # On equal timestamps the version sorts first, then rows by source partition, so ties can be split across slices.
    timeline = df.withColumn("_turn", spark_partition_id()).unionByName(
        changes, allowMissingColumns=True
    )
    window = SlicedWindow(keys, [at, "_turn"])
    filled_df = window.compute(
        window.slice(materialize(timeline)), _latest=running_max("_version")
    )
    return filled_df.filter(col("_turn") >= 0).select(*df.columns, "_latest.*")
