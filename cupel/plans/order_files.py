"""Ingest uploaded order files into bronze. An invalid file is rejected in full without affecting other files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct

from cupel.operators.joins import exclude_existing
from cupel.plans.folder_sync import FolderLoader
from cupel.sources.csv_files import CsvLayout, validate_uploads, parse_upload_records
from cupel.sources.inputs import read_input
from cupel.storage.warehouse import Warehouse
from cupel.tables import ORDERS_RAW, TYPED_ORDERS, UPLOAD_LOG

# Order files match this path prefix and suffix and contain the first five bronze columns.
ORDER_FILES = CsvLayout("batch_uploads/orders/", ".csv", ORDERS_RAW.schema[:5])

# The same files with a typed schema, so an unparseable order date fails the whole file.
TYPED_ORDER_FILES = ORDER_FILES._replace(schema=TYPED_ORDERS.schema[2:])


def append_uploads(
    warehouse: Warehouse, uploads: DataFrame, load_id: str | None = None
) -> None:
    """Append the valid order files in ``uploads`` to bronze and log the outcome of each upload."""
    validated_uploads = validate_uploads(uploads, ORDER_FILES)
    _append_lines(
        warehouse, parse_upload_records(validated_uploads, ORDER_FILES), load_id
    )
    warehouse.append(UPLOAD_LOG, validated_uploads, load_id)


def load_order_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally load uploaded order files into bronze, log failures, and return the bronze table."""
    warehouse = Warehouse(spark, root)
    warehouse.declare(ORDERS_RAW, UPLOAD_LOG)
    uploads = read_input(spark, data_dir, "bucket_objects")
    validated_uploads = validate_uploads(
        exclude_existing(uploads, warehouse.read(UPLOAD_LOG), "upload_id"), ORDER_FILES
    )
    # A run interrupted between the two appends leaves uploads that are in bronze but not yet in the log.
    pending_uploads = exclude_existing(
        validated_uploads, warehouse.read(ORDERS_RAW), "upload_id"
    )
    _append_lines(warehouse, parse_upload_records(pending_uploads, ORDER_FILES))
    warehouse.append(UPLOAD_LOG, validated_uploads)
    return warehouse.read(ORDERS_RAW).select("upload_id", *ORDER_FILES.schema.names)


def load_csv(spark: SparkSession, bucket: str, root: str | None = None) -> DataFrame:
    """Append the order files in a bucket folder to bronze, log failures, and return the bronze table.

    Every call loads every file. The order merge removes the resulting duplicates; ``stream_files`` avoids them.
    """
    warehouse = Warehouse(spark, root)
    FolderLoader(warehouse, bucket, ORDER_FILES, ORDERS_RAW).load_all()
    return warehouse.read(ORDERS_RAW).select(ORDER_FILES.schema.names)


def sync_order_folder(
    spark: SparkSession, bucket: str, root: str | None = None
) -> DataFrame:
    """Load new and overwritten order files from a bucket folder into a typed table, and return the table."""
    warehouse = Warehouse(spark, root)
    FolderLoader(warehouse, bucket, TYPED_ORDER_FILES, TYPED_ORDERS).sync()
    return warehouse.read(TYPED_ORDERS)


def unrepaired_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order files whose latest upload failed validation, so senders can be asked to resubmit them."""
    validated_uploads = validate_uploads(
        read_input(spark, data_dir, "bucket_objects"), ORDER_FILES
    )
    file_stats = validated_uploads.groupBy("object_name").agg(
        F.max(struct("finalized_at", "upload_id", "first_bad_line")).alias("latest"),
        count("first_bad_line").alias("failed_uploads"),
        F.sum("rows_loaded").alias("rows_loaded_earlier"),
    )
    failed_files = file_stats.filter(col("latest.first_bad_line").isNotNull())
    return failed_files.select(
        "object_name", "latest.*", "failed_uploads", "rows_loaded_earlier"
    )


def _append_lines(
    warehouse: Warehouse, records: DataFrame, load_id: str | None = None
) -> None:
    warehouse.append(
        ORDERS_RAW, records.withColumn("loaded_at", current_timestamp()), load_id
    )
