"""DataFrame utilities shared by the corpus operators."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cupel.operators.joins import salted_join
from cupel.storage.folders import Folder, ManagedFolder
from cupel.storage.scratch import create_scratch_folder

# Non-null composite key that distinguishes documents even when their ids are null or duplicated.
DOCUMENT_KEY = ["id_key", "text_key"]

# Broadcast join threshold, in uncompressed bytes.
BROADCAST_BYTES = 64 * 2**20

# Small row groups limit the writer's buffer and let one file be split across tasks.
ROW_GROUP_BYTES = 8 * 2**20

# Arrow batches are buffered off-heap, in both the JVM and the Python worker.
ARROW_BATCH_BYTES = 3 * 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> dict[str, Column]:
    """Return the ``DOCUMENT_KEY`` expressions. Hashing a single integer is one-to-one, so distinct ids never collide."""
    return {
        "id_key": xxhash64(col("doc_id").cast("long")),
        "text_key": xxhash64("text"),
    }


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and ``text``."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), "text")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def annotate(
    docs: DataFrame, add_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``docs`` with the columns added by ``add_columns``.

    Columns other than ``doc_id`` and ``text`` are temporarily renamed to avoid collisions with intermediate columns.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"_carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    result = add_columns(docs.toDF(*aliases))
    added_cols = [name for name in result.columns if name not in aliases]
    passthrough_cols = [
        col(alias).alias(name)
        for alias, name in zip(aliases, docs.columns)
        if name.lower() not in added_cols
    ]
    return result.select(*passthrough_cols, *added_cols)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary folder on shared storage for intermediate tables, and delete it on exit."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.delete()


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that the result survives executor loss.

    If no ``folder`` is given, the files are kept until the application ends. Upstream shuffle files are freed immediately.
    """
    spark = df.sparkSession
    path = str(ManagedFolder(folder or create_scratch_folder(spark), "rows-"))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def join_materialized(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be wide and have skewed join keys, to a materialized ``table``.

    If the table's estimated size is at most ``BROADCAST_BYTES``, it is broadcast to avoid shuffling
    ``rows``. Otherwise both sides are shuffled, with hot keys salted.
    """
    table_bytes = (
        table.agg(F.sum(_estimate_bytes(struct("*"), table.schema))).first()[0] or 0
    )
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), on, how)
    return salted_join(rows, table.hint("merge"), on, how)


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and add this package's location on the driver to the workers' ``PYTHONPATH``.

    This is sufficient on a single machine or with a shared mount. Otherwise, ship the package with ``--py-files``.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of ``value`` in Spark's row format."""
    match kind:
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                lit(16).cast("long"),
            )
        case ArrayType(elementType=element_type):
            total = aggregate(
                value,
                lit(24).cast("long"),
                lambda acc, item: acc + _estimate_bytes(item, element_type),
            )
            return coalesce(total, lit(8))
        case StringType() | BinaryType():
            return coalesce(octet_length(value), lit(0)) + 16
        case _:
            return lit(8)
