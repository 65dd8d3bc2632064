"""Global sorting and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id

from cupel.session import shuffle_partitions

# Spark pads part file numbers to five digits, so file names sort in task order only up to this count.
MAX_ORDERED_FILES = 100_000


def sort_evenly(
    df: DataFrame, order_by: Sequence[str], max_partitions: int | None = None
) -> DataFrame:
    """Sort ascending into at most ``max_partitions`` range partitions of similar size.

    Rows with equal sort keys would all go to one partition, so the source partition ID is the tiebreaker.
    Unlike a random salt, it is stable across task retries.
    """
    # Without an explicit partition count, Spark may coalesce small partitions.
    partition_args = (
        [max_partitions]
        if max_partitions and max_partitions < shuffle_partitions(df.sparkSession)
        else []
    )
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *partition_args, *order_by, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*order_by)


def write_sorted(df: DataFrame, order_by: Sequence[str], path: str) -> None:
    """Write Parquet files to a new directory so that rows are globally sorted when read in file name order."""
    sort_evenly(df, order_by, MAX_ORDERED_FILES).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)


def with_file_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Add a 1-based global row number to a scan of ``write_sorted`` output, without sorting it again.

    The position is the row's index in its file plus the row count of all preceding files. Only one count
    per file is collected and broadcast, and there are at most ``MAX_ORDERED_FILES`` files.
    """
    indexed = df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    counts = sorted(indexed.groupBy("_file").count().collect())
    starts = list(accumulate((count for _, count in counts), initial=1))[:-1]
    offsets = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array([file for file, _ in counts], pa.string()),
                "_start": pa.array(starts, pa.int64()),
            }
        )
    )
    position = col("_start") + col("_index")
    return indexed.join(broadcast(offsets), "_file").select(
        position.alias(name), *df.columns
    )
