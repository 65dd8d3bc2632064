"""Bronze-to-silver customer jobs: clean, validate and merge the change log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cupel.clock import DEFAULT_RUN_TIME
from cupel.functions.base import fail_if_unparsed
from cupel.functions.documents import canonical_text
from cupel.functions.text import is_blank, is_email, normal_email, to_bool, trim_text
from cupel.functions.times import iso_timestamp
from cupel.operators.dedupe import latest_per_key
from cupel.operators.extract import with_json_values
from cupel.operators.merge import merge_scd1
from cupel.operators.quality import Rule, passes_all_rules, quarantine_invalid_rows
from cupel.operators.reuse import cached, spread, with_computed
from cupel.plans.common import RejectReasons, SeededWarehouse
from cupel.storage.warehouse import Warehouse
from cupel.tables import CUSTOMER_EVENTS, CUSTOMERS, INVALID_RECORDS

# JSON paths of the fields in a customer document.
NAME_PATH = "$.fields.name.stringValue"
EMAIL_PATH = "$.fields.email.stringValue"
ACTIVE_PATH = "$.fields.active.booleanValue"
SIGNUP_PATH = "$.fields.signup_date.timestampValue"
PHONE_PATH = "$.fields.phone.stringValue"

# Customer attributes stored in silver.
STATE_COLUMNS = ("name", "email", "is_active", "signup_date")

# Sort order of a customer's events. event_type and data are only tiebreakers.
EVENT_ORDER = ("event_timestamp", "event_type", "data")


def with_customer_state(events: DataFrame, strict: bool = False) -> DataFrame:
    """Add the cleaned ``STATE_COLUMNS`` extracted from each event's document.

    An unparseable active flag or signup date becomes null, or fails the job if ``strict`` is set.
    """
    paths = {
        "name": NAME_PATH,
        "email": EMAIL_PATH,
        "active": ACTIVE_PATH,
        "signup": SIGNUP_PATH,
    }
    is_active = to_bool("stated.active")
    signup_date = iso_timestamp("stated.signup")
    return with_computed(
        with_json_values(events, "data", "stated", **paths),
        name=trim_text("stated.name"),
        email=normal_email("stated.email"),
        is_active=(
            fail_if_unparsed(is_active, "stated.active", "active flag")
            if strict
            else is_active
        ),
        signup_date=(
            fail_if_unparsed(signup_date, "stated.signup", "signup date")
            if strict
            else signup_date
        ),
    ).drop("stated")


def clean_customers(events: DataFrame, strict: bool = False) -> DataFrame:
    """Return one unvalidated silver row per event, using the event timestamp as the row version."""
    return with_customer_state(events, strict).select(
        col("document_id").alias("customer_id"),
        *STATE_COLUMNS,
        col("event_timestamp").alias("ingestion_timestamp")
    )


def get_latest_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest event per customer, or per combination of customer and ``extra_keys``."""
    keys = ["document_id", *extra_keys]
    order_by = [name for name in EVENT_ORDER if name not in keys]
    return latest_per_key(events.select(*keys, *order_by), keys, order_by)


def build_customer_rules(
    as_of: datetime, reasons: RejectReasons = RejectReasons()
) -> list[Rule]:
    """Return the validation rules for cleaned customers, ordered by reject reason precedence."""
    return [
        Rule(reasons.name_missing, is_blank("name")),
        Rule(reasons.email_malformed, ~is_email("email")),
        Rule(reasons.signup_in_future, col("signup_date") > lit(as_of)),
    ]


def build_customer_rejects(
    events: DataFrame,
    reject_log: DataFrame,
    as_of: datetime,
    at: Column,
    reasons: RejectReasons = RejectReasons(),
) -> DataFrame:
    """Return a reject record, timestamped with ``at``, for each invalid event not already in ``reject_log``."""
    return quarantine_invalid_rows(
        with_customer_state(spread(events)),
        build_customer_rules(as_of, reasons),
        reject_log,
        entity=CUSTOMERS.name,
        key="document_id",
        payload=coalesce(canonical_text("data"), lit("null")),
        at=at,
    )


def quarantine_invalid_customers(
    warehouse: Warehouse,
    events: DataFrame,
    as_of: datetime,
    reasons: RejectReasons = RejectReasons(),
) -> DataFrame:
    """Quarantine events that fail validation, timestamped with the run time, and return the new rejects."""
    rejects = build_customer_rejects(
        events, warehouse.read(INVALID_RECORDS), as_of, lit(as_of), reasons
    )
    return warehouse.append(INVALID_RECORDS, rejects)


def upsert_customers(
    warehouse: Warehouse, events: DataFrame, as_of: datetime, strict: bool = False
) -> None:
    """Merge each customer's latest event into silver if it is valid and newer than the stored row.

    Deduplication runs before validation, so if the latest event is invalid, earlier valid events are ignored too.
    """
    changes = clean_customers(get_latest_events(events), strict).filter(
        passes_all_rules(build_customer_rules(as_of))
    )
    with cached(changes):
        merged = merge_scd1(
            warehouse.read(CUSTOMERS), changes, ["customer_id"], ["ingestion_timestamp"]
        )
        warehouse.replace(CUSTOMERS, merged)


def reload_customers(
    warehouse: Warehouse, events: DataFrame, strict: bool = False
) -> None:
    """Overwrite silver customers with one cleaned row per event, including invalid and superseded events."""
    warehouse.replace(CUSTOMERS, clean_customers(spread(events), strict))


def reload_silver_customers(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite silver customers with one cleaned row per bronze event, without validating or deduplicating."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    reload_customers(warehouse, warehouse.read(CUSTOMER_EVENTS), strict)
    return warehouse.read(CUSTOMERS)


def audit_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Idempotently quarantine all invalid bronze customer events and return the new rejects."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    return quarantine_invalid_customers(
        warehouse, warehouse.read(CUSTOMER_EVENTS), as_of
    )


def merge_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Upsert each customer's latest state into silver if it is valid, and return the full table."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    warehouse.declare(CUSTOMERS)
    upsert_customers(warehouse, warehouse.read(CUSTOMER_EVENTS), as_of, strict)
    return warehouse.read(CUSTOMERS)


def repair_silver_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate silver to the latest row per customer to prevent join fan-out in the sales view."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    warehouse.declare(CUSTOMERS)
    deduplicated = latest_per_key(
        warehouse.read(CUSTOMERS),
        ["customer_id"],
        ["ingestion_timestamp", *STATE_COLUMNS],
    )
    warehouse.replace(CUSTOMERS, deduplicated)
    return warehouse.read(CUSTOMERS)
