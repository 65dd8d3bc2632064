"""Definitions of the warehouse's tables and views."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cupel.operators.access import EMAIL, RAW_PAYLOAD, TAG_KEY

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()

LAYERS = {
    "bronze": "Raw rows as they arrived; append only",
    "silver": "Clean, typed and deduplicated rows",
    "gold": "Star schema, summaries and views for reports",
    "quarantine": "Rows and deliveries that were turned away, with the cause",
    "ops": "Load logs, run logs and the memory of streaming jobs",
}


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. Writes fail if a non-nullable column contains a null.

    ``bucket_by`` is the SQL expression for the bucketing key, which streams use to read and rewrite individual buckets.
    """

    layer: str
    name: str
    description: str
    fields: tuple[StructField, ...]
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class View:
    """A named SQL query. Each ``{name}`` placeholder refers to the source table with that name."""

    layer: str
    name: str
    sources: tuple[Table, ...]
    query: str

    def over(self, *source_dfs: DataFrame) -> DataFrame:
        """Run the view's query on the given DataFrames, matched to its source tables by position."""
        dfs_by_name = {
            table.name: df for table, df in zip(self.sources, source_dfs, strict=True)
        }
        return source_dfs[0].sparkSession.sql(self.query, **dfs_by_name)


def optional_field(
    name: str, kind: DataType, comment: str, tag: str | None = None
) -> StructField:
    """Build a nullable field with a column comment. ``tag`` marks it as PII."""
    return StructField(
        name, kind, True, {"comment": comment} | ({TAG_KEY: tag} if tag else {})
    )


def required(
    name: str, kind: DataType, comment: str, tag: str | None = None
) -> StructField:
    """Build a non-nullable field with a column comment."""
    return StructField(
        name, kind, False, optional_field(name, kind, comment, tag).metadata
    )


def change_log_table(name: str) -> Table:
    """Define a bronze change log table for a single collection."""
    return Table(
        "bronze",
        name,
        "Change log of one collection, one row per delivered write",
        (required("subject", STRING, "Path of the document"), *CUSTOMER_EVENTS.fields),
    )


CUSTOMER_EVENTS = Table(
    "bronze",
    "customer_events",
    "Change log of customer documents, one row per delivered write",
    (
        required("document_id", STRING, "Customer id"),
        required(
            "event_type",
            STRING,
            "Type given by the source; the same for updates and deletes",
        ),
        required("event_timestamp", TIMESTAMP, "When the write happened"),
        optional_field(
            "data",
            STRING,
            "The whole new document as JSON; {} for a delete",
            RAW_PAYLOAD,
        ),
        required("loaded_at", TIMESTAMP, "When the row reached bronze"),
    ),
)

CUSTOMER_CHANGES, CART_CHANGES, DEVICE_CHANGES, STAGING_CHANGES = (
    change_log_table(f"{name}_changes")
    for name in ("customer", "cart", "device", "staging")
)

ORDERS_RAW = Table(
    "bronze",
    "orders_raw",
    "Order lines as the uploaded files hold them",
    (
        required("id", STRING, "Order id, uncleaned"),
        required("customer_id", STRING, "Customer id, uncleaned"),
        required("product_id", STRING, "Product id, uncleaned"),
        required("amount", DOUBLE, "Order amount"),
        required(
            "order_date",
            STRING,
            "Order time, kept as text so that an odd format cannot fail a load",
        ),
        required("loaded_at", TIMESTAMP, "When the row reached bronze"),
        optional_field(
            "upload_id", LONG, "The upload that the line came from, if known"
        ),
    ),
)

TYPED_ORDERS = Table(
    "bronze",
    "orders_typed",
    "Order lines from a watched folder, with their dates parsed",
    (
        required("object_name", STRING, "Path of the file below the folder"),
        required(
            "load_pass", INT, "The pass over the folder that loaded the line, from 1"
        ),
        *ORDERS_RAW.fields[:4],
        required("order_date", TIMESTAMP, "When the order was placed"),
    ),
)

COMPACT_CUSTOMER_EVENTS = Table(
    "bronze",
    "customer_events_compact",
    "The customer change log without repeated deliveries",
    (
        required("document_id", STRING, "Customer id"),
        required("event_type", STRING, "Type given by the source"),
        required("event_timestamp", TIMESTAMP, "When the write happened"),
        optional_field("data", STRING, "The document as canonical JSON", RAW_PAYLOAD),
        required("event_day", DATE, "UTC day of the write"),
        required(
            "first_loaded_at", TIMESTAMP, "When the first delivery reached bronze"
        ),
        required("deliveries", LONG, "How often the write was delivered"),
    ),
    partition_by="event_day",
)

INVALID_RECORDS = Table(
    "quarantine",
    "invalid_records",
    "Rejected rows of all entities",
    (
        required("table_name", STRING, "Entity that the row belongs to"),
        required("record_key", STRING, "Raw key of the row"),
        required("error_reason", STRING, "First rule that the row broke"),
        required("rejected_payload", STRING, "The row as JSON", RAW_PAYLOAD),
        required("rejected_at", TIMESTAMP, "When the reject was logged"),
    ),
)

REDACTED_RECORDS = Table(
    "quarantine",
    "invalid_records_redacted",
    "Rejected rows with the email addresses in their payloads hidden",
    (
        required("table_name", STRING, "Entity that the row belongs to"),
        required("record_key", STRING, "Raw key of the row"),
        required("error_reason", STRING, "First rule that the row broke"),
        optional_field(
            "rejected_payload", STRING, "The redacted row; null if it could not be read"
        ),
        required("rejected_at", TIMESTAMP, "When the reject was logged"),
    ),
)

REJECTED_CHANGES = Table(
    "quarantine",
    "refused_changes",
    "Customer changes that could not be appended to bronze, kept whole for replay",
    (
        required("event_id", STRING, "Id of the change"),
        optional_field("db_name", STRING, "Source database"),
        optional_field("subject", STRING, "Path of the document"),
        optional_field("event_type", STRING, "Type given by the source"),
        optional_field("event_time", STRING, "Time of the write, as delivered"),
        optional_field("message", BINARY, "The message, as delivered", RAW_PAYLOAD),
        required("outcome", STRING, "bad_message or bad_time"),
    ),
)

_CUSTOMER_STATE = (
    optional_field("name", STRING, "Trimmed name"),
    optional_field("email", STRING, "Trimmed, lower-case email address", EMAIL),
    optional_field("is_active", BOOLEAN, "Whether the account is active"),
    optional_field("signup_date", TIMESTAMP, "When the customer signed up"),
)

CUSTOMERS = Table(
    "silver",
    "customers",
    "Current state of each customer",
    (
        required("customer_id", STRING, "Customer id"),
        *_CUSTOMER_STATE,
        required(
            "ingestion_timestamp",
            TIMESTAMP,
            "Time of the write that the row reflects; its version in merges",
        ),
    ),
    bucket_by="customer_id",
)

CUSTOMER_HISTORY = Table(
    "silver",
    "customer_history",
    "Every version of every customer, with the interval in which it held",
    (
        required("customer_id", STRING, "Customer id"),
        required("version_no", LONG, "Counts from 1 per customer"),
        *_CUSTOMER_STATE,
        required("is_deleted", BOOLEAN, "Whether the document was deleted"),
        required("valid_from", TIMESTAMP, "Start of the interval, included"),
        optional_field(
            "valid_to",
            TIMESTAMP,
            "End of the interval, excluded; null for the current version",
        ),
    ),
)

ORDERS = Table(
    "silver",
    "orders",
    "Clean orders; a stored order never changes",
    (
        required("order_id", STRING, "Trimmed, upper-case order id"),
        required("customer_id", STRING, "Trimmed customer id"),
        required("product_id", STRING, "Trimmed, upper-case product id"),
        required("amount", DOUBLE, "Order amount"),
        optional_field(
            "order_date", TIMESTAMP, "When the order was placed; null if unreadable"
        ),
        required("ingestion_timestamp", TIMESTAMP, "When the row was inserted"),
    ),
)

PENDING_ORDERS = Table(
    "silver",
    "held_orders",
    "Orders that arrived before their customer",
    (
        required("order_id", STRING, "Trimmed, upper-case order id"),
        required("customer_id", STRING, "Trimmed customer id"),
        required("arrived_at", TIMESTAMP, "When the order first reached bronze"),
        required("status", STRING, "waiting or released"),
        optional_field("released_at", TIMESTAMP, "When the customer became known"),
    ),
    bucket_by="customer_id",
)

DIM_CUSTOMERS = Table(
    "gold",
    "dim_customers",
    "Dimension of active customers",
    (
        required("customer_key", STRING, "Key that the fact joins on"),
        required("customer_id", STRING, "Customer id"),
        optional_field("customer_name", STRING, "Name"),
        optional_field("customer_email", STRING, "Email address"),
        optional_field("signup_date", TIMESTAMP, "When the customer signed up"),
        required("ingestion_timestamp", TIMESTAMP, "When the table was rebuilt"),
    ),
)

FACT_SALES = Table(
    "gold",
    "fact_sales",
    "Orders of active customers, partitioned by day and clustered by product and customer",
    (
        required("order_id", STRING, "Order id"),
        required("customer_key", STRING, "Key into the customer dimension"),
        required("product_id", STRING, "Product id"),
        required("amount", DOUBLE, "Order amount"),
        optional_field("order_timestamp", TIMESTAMP, "When the order was placed"),
        optional_field("order_date", DATE, "UTC day on which the order was placed"),
        required("ingestion_timestamp", TIMESTAMP, "When the day was last written"),
    ),
    partition_by="order_date",
    cluster_by=("product_id", "customer_key"),
)

FACT_CHANGES = Table(
    "gold",
    "fact_changes",
    "The sales that each refresh added to the fact or withdrew from it",
    (
        *FACT_SALES.fields[:5],
        required(
            "row_delta", LONG, "The sale's rows in the new fact less those in the old"
        ),
        required("cause", STRING, "customer_left, customer_entered or new_order"),
    ),
)

SALES_SUMMARY = Table(
    "gold",
    "sales_summary",
    "Dashboard totals by month, by product, by both and overall",
    (
        required("grain", STRING, "month_product, month, product or all"),
        optional_field(
            "order_month", DATE, "First day of the month, where the grain has one"
        ),
        optional_field("product_id", STRING, "Product id, where the grain has one"),
        required("revenue", DOUBLE, "Sum of amounts"),
        required("order_count", LONG, "Distinct orders"),
        required("buyer_count", LONG, "Distinct customers"),
        required("average_ticket", DOUBLE, "Revenue per distinct order"),
    ),
)

DAILY_SKETCHES = Table(
    "gold",
    "daily_sales_sketches",
    "One summary of fixed size per day, from which distinct counts of any period are estimated",
    (
        optional_field("order_date", DATE, "UTC day"),
        required("fact_rows", LONG, "Number of facts"),
        required("orders", BINARY, "HyperLogLog sketch of the order ids"),
        required("buyers", BINARY, "HyperLogLog sketch of the customer ids"),
    ),
)

HOURLY_REVENUE = Table(
    "gold",
    "hourly_revenue",
    "Live revenue of active customers per hour",
    (
        required("hour_start", TIMESTAMP, "First instant of the hour"),
        required("line_count", LONG, "Distinct order lines"),
        required("revenue", DOUBLE, "Sum of their amounts"),
    ),
)

UPLOAD_LOG = Table(
    "ops",
    "upload_log",
    "What became of every uploaded file",
    (
        required("upload_id", LONG, "Id of the upload"),
        required("object_name", STRING, "Path of the file"),
        required("outcome", STRING, "loaded, failed or ignored"),
        required("rows_loaded", LONG, "Rows that the upload added to bronze"),
        optional_field(
            "first_bad_line",
            LONG,
            "Number of the first bad line of a failed file, from 1",
        ),
    ),
)

SEEN_FILES = Table(
    "ops",
    "seen_files",
    "Every version of a file that a pass over its folder has taken up",
    (
        required("target_table", STRING, "The table that the folder is loaded into"),
        required("load_pass", INT, "Counts from 1 per target table"),
        required("file", STRING, "Full path of the file"),
        required(
            "modified_ms", LONG, "Its modification time, in milliseconds from 1970"
        ),
        required("size", LONG, "Its size in bytes"),
    ),
)

FAILED_FILES = Table(
    "ops",
    "failed_files",
    "Files in a folder that were not loaded",
    (
        required("file", STRING, "Full path of the file"),
        required("bad_lines", LONG, "Number of its lines that break the schema"),
    ),
)

FAILED_REQUESTS = Table(
    "ops",
    "failed_requests",
    "API requests whose response did not land",
    (
        required("request_id", LONG, "Id of the request"),
        required("url", STRING, "Address that was requested"),
        required("fetched_at", TIMESTAMP, "When it was requested"),
        optional_field("status_code", INT, "HTTP status, if there was a response"),
        required("outcome", STRING, "no_response, http_error or bad_json"),
    ),
)

RUN_LOG = Table(
    "ops",
    "run_log",
    "How each workflow run ended",
    (
        required("workflow", STRING, "Name of the workflow"),
        required("run_time", TIMESTAMP, "The clock of the run"),
        required("status", STRING, "succeeded or failed"),
        optional_field("detail", STRING, "The error of a failed run"),
        required("logged_at", TIMESTAMP, "When the run ended"),
    ),
)

KNOWN_CUSTOMERS = Table(
    "ops",
    "known_customers",
    "When each new customer first had a valid event",
    (
        required("customer_id", STRING, "Customer id"),
        required("known_at", TIMESTAMP, "When that event reached bronze"),
    ),
    bucket_by="customer_id",
)

COUNTED_LINES = Table(
    "ops",
    "counted_lines",
    "The distinct order lines that the hourly revenue already includes",
    tuple(field for field in ORDERS.fields if field.name != "ingestion_timestamp"),
    bucket_by="date_trunc('hour', order_date)",
)

ORDER_IDS = Table(
    "ops",
    "order_ids",
    "Index of the ids in silver orders",
    (ORDERS.schema["order_id"],),
    bucket_by="order_id",
)

REJECT_KEYS = Table(
    "ops",
    "reject_keys",
    "Index of the customer rejects in the quarantine",
    (required("reject_key", STRING, "SHA-256 of the reject's key and payload"),),
    bucket_by="reject_key",
)

CUSTOMER_WRITES = Table(
    "ops",
    "customer_writes",
    "The distinct writes seen so far, so that a repeated delivery counts once",
    (
        required("customer_id", STRING, "Customer id"),
        required("written_at", TIMESTAMP, "When the write happened"),
    ),
    bucket_by="date_trunc('hour', written_at)",
)

EDIT_BURSTS = Table(
    "ops",
    "edit_bursts",
    "Runs of rapid writes to one customer document",
    (
        required("customer_id", STRING, "Customer id"),
        required("first_write", TIMESTAMP, "First write of the burst"),
        required("last_write", TIMESTAMP, "Last write of the burst"),
        required("write_count", LONG, "Distinct writes in the burst"),
    ),
    bucket_by="customer_id",
)

EDIT_SESSIONS = Table(
    "ops",
    "edit_runs",
    "All runs of writes, however short, which lets a late write join or bridge them",
    EDIT_BURSTS.fields,
    bucket_by="customer_id",
)

TABLES = tuple(value for value in list(globals().values()) if isinstance(value, Table))

SALES_PERFORMANCE = View(
    "gold",
    "vw_sales_performance",
    (FACT_SALES, DIM_CUSTOMERS),
    """
    SELECT order_id, product_id, amount, order_date, customer_name, customer_email
    FROM {fact_sales} JOIN {dim_customers} USING (customer_key)
    """,
)

PLATFORM_HEALTH = View(
    "gold",
    "vw_platform_health",
    (INVALID_RECORDS,),
    """
    SELECT table_name, error_reason, count(*) AS error_count, max(rejected_at) AS last_error_detected
    FROM {invalid_records} GROUP BY ALL
    """,
)

CUSTOMER_HEALTH = View(
    "gold",
    "vw_customer_health",
    (INVALID_RECORDS,),
    """
    SELECT error_reason, count(*) AS error_count, count(DISTINCT record_key) AS customer_count,
           max(rejected_at) AS last_error_detected
    FROM {invalid_records} WHERE table_name = 'customers' GROUP BY ALL
    """,
)
