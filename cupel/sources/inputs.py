"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from cupel.session import configure
from cupel.storage.folders import Folder, file_stream_reader
from cupel.tables import CUSTOMER_EVENTS, CUSTOMERS, INVALID_RECORDS, ORDERS, ORDERS_RAW

# Maps each warehouse table to the input table that holds its initial state.
INITIAL_STATE_INPUTS = {
    CUSTOMER_EVENTS: "customer_events",
    ORDERS_RAW: "orders_raw",
    CUSTOMERS: "stored_customers",
    ORDERS: "stored_orders",
    INVALID_RECORDS: "invalid_records",
}

SCHEMAS = {
    "change_feed": """
        event_id string, db_name string, subject string, event_type string, event_time string, message binary""",
    "bucket_objects": """
        upload_id bigint, object_name string, content_type string, finalized_at timestamp, content string""",
    "api_responses": """
        request_id bigint, url string, fetched_at timestamp, status_code int, body string""",
    **{name: table.schema for table, name in INITIAL_STATE_INPUTS.items()},
}

# Maximum micro-batch size per core when processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. If it is a folder, files added to it later are picked up."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = (
        file_stream_reader(configure(spark))
        .schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
    )
    path = f"{data_dir}/{name}.parquet"
    # A file stream requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if Folder(spark, path).is_file() else path
    )
