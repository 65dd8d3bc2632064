"""Helpers to start streaming queries that write to a warehouse and to replay stored tables through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lpad, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from cupel.storage.folders import Folder, file_stream_reader, write_atomically
from cupel.storage.scratch import SPLITTABLE_WRITE_OPTIONS, materialize
from cupel.storage.warehouse import Warehouse

# Number of micro-batches a stored table is split into for a replay.
REPLAY_BATCHES = 3


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, with a load id that is stable across retries.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; without one it stops after processing
    all available data. The checkpoint is stored in the warehouse under ``name``, so a restart resumes from it.
    """

    def process_with_load_id(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{name}-{query_id}-{batch_id}")

    return (
        stream_df.writeStream.foreachBatch(process_with_load_id)
        .outputMode("update")
        .option(
            "checkpointLocation", str(_stream_folder(warehouse, name) / "checkpoint")
        )
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def replay(
    warehouse: Warehouse,
    name: str,
    start_query: Callable[..., StreamingQuery],
    *tables: DataFrame,
    batches: int = REPLAY_BATCHES,
) -> None:
    """Replay stored bronze tables through ``start_query(*streams)`` in load order.

    Each table is partitioned by ``loaded_at`` into ``batches`` periods of roughly equal row count. Periods
    are moved into the stream's input folder one at a time, so rows loaded together arrive together, and
    the query runs from its checkpoint after each move. A rerun processes the remaining periods first,
    followed by new periods for any rows added to the tables since the last run.
    """
    source_dirs = [
        _stream_folder(warehouse, name) / f"source-{index}"
        for index in range(len(tables))
    ]
    streams = [
        _stage_batches(df, source_dir, batches)
        for df, source_dir in zip(tables, source_dirs)
    ]
    periods = sorted(
        {
            period
            for source_dir in source_dirs
            for period in _list_pending_periods(source_dir)
        }
    )
    for period in periods:
        for source_dir in source_dirs:
            if (period_dir := source_dir / f"pending/{period}").exists():
                period_dir.move_to(source_dir / f"arrived/{period.replace('/', '-')}")
        start_query(*streams).awaitTermination()
    if not periods:
        start_query(*streams).awaitTermination()


def _stream_folder(warehouse: Warehouse, name: str) -> Folder:
    return warehouse.root / f"streams/{name}"


def _list_pending_periods(source_dir: Folder) -> list[str]:
    """List the period partitions under ``pending`` as ``<staging run>/<period>`` paths."""
    pending_dir = source_dir / "pending"
    return [
        f"{run}/{period}"
        for run in pending_dir.names()
        for period in (pending_dir / run).names("period=")
    ]


def _stage_batches(df: DataFrame, source_dir: Folder, batches: int) -> DataFrame:
    """Write unstaged rows to ``pending``, partitioned by period, and return a stream that reads ``arrived``."""
    spark = df.sparkSession
    schema = df.schema
    pending_dir = (source_dir / "pending").create()
    if run_count := len(pending_dir.names()):
        df = materialize(
            df.exceptAll(
                spark.read.schema(schema).parquet(
                    str(source_dir), recursiveFileLookup=True
                )
            )
        )
    loaded_micros = unix_micros("loaded_at")
    quantiles = [period / batches for period in range(1, batches + 1)]
    if upper_bounds := df.agg(
        percentile_approx(loaded_micros, quantiles, 100 * batches)
    ).first()[0]:
        period = sum(
            ((loaded_micros > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
        )
        writer = df.withColumn(
            "period", lpad(period.cast("string"), len(str(batches)), "0")
        ).write
        writer = writer.options(**SPLITTABLE_WRITE_OPTIONS).partitionBy("period")
        write_atomically(writer.parquet, source_dir, pending_dir / f"{run_count:06d}")
    reader = (
        file_stream_reader(spark).schema(schema).option("recursiveFileLookup", "true")
    )
    return reader.parquet(str((source_dir / "arrived").create()))
