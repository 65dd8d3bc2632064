"""Bronze-to-gold refresh jobs: full refresh, resume, backfill and incremental partition refresh."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from cupel.clock import DEFAULT_RUN_TIME, get_month_starts
from cupel.plans.common import RejectReasons, SeededWarehouse
from cupel.plans.customers import quarantine_invalid_customers, upsert_customers
from cupel.plans.gold import (
    fact_changes,
    fact_sales,
    rebuild_dimension,
    rebuild_fact,
    rebuild_star,
    refresh_fact_partitions,
)
from cupel.plans.orders import insert_orders, log_orphan_orders
from cupel.storage.warehouse import Warehouse
from cupel.tables import (
    CUSTOMER_EVENTS,
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_CHANGES,
    FACT_SALES,
    INVALID_RECORDS,
    ORDERS,
    ORDERS_RAW,
    PLATFORM_HEALTH,
    RUN_LOG,
)

log = logging.getLogger(__name__)

# Customers are merged before orders are audited, or the orders of new customers would look orphaned.
STEPS = (
    "audit_customers",
    "merge_customers",
    "audit_orders",
    "merge_orders",
    "build_dimension",
    "build_fact",
)

SUCCEEDED, FAILED = "succeeded", "failed"


def refresh(
    warehouse: Warehouse,
    as_of: datetime,
    *,
    strict: bool = False,
    reasons: RejectReasons = RejectReasons(),
    loaded_before: datetime | None = None,
    stop_after: str = STEPS[-1],
) -> None:
    """Run ``STEPS`` through ``stop_after`` with one run time, optionally filtering bronze by ``loaded_before``.

    Each step is atomic and idempotent. A failed step aborts the run but leaves completed steps
    committed, so rerun to resume. Old bronze rows are reprocessed on purpose, so that an orphan
    order loads once its customer exists.
    """
    events, order_lines = warehouse.read(CUSTOMER_EVENTS), warehouse.read(ORDERS_RAW)
    if loaded_before:
        events, order_lines = (
            df.filter(col("loaded_at") < lit(loaded_before))
            for df in (events, order_lines)
        )
    actions = {
        "audit_customers": lambda: quarantine_invalid_customers(
            warehouse, events, as_of, reasons
        ),
        "merge_customers": lambda: upsert_customers(warehouse, events, as_of, strict),
        "audit_orders": lambda: log_orphan_orders(
            warehouse, order_lines, as_of, reasons
        ),
        "merge_orders": lambda: insert_orders(warehouse, order_lines, as_of, strict),
        "build_dimension": lambda: rebuild_dimension(warehouse, as_of),
        "build_fact": lambda: rebuild_fact(warehouse, as_of),
    }
    steps = STEPS[: STEPS.index(stop_after) + 1]
    warehouse.declare(INVALID_RECORDS, CUSTOMERS, ORDERS)
    for step in steps:
        actions[step]()
        log.info("Refresh as of %s finished %s", as_of, step)


@contextmanager
def logged_run(warehouse: Warehouse, workflow: str, as_of: datetime) -> Iterator[None]:
    """Record the block's success or failure in the run log. Exceptions are re-raised."""

    def log_status(status: str, detail: str | None = None) -> None:
        log.info("%s as of %s %s", workflow, as_of, status)
        entry = {
            "workflow": workflow,
            "run_time": as_of,
            "status": status,
            "detail": detail,
        }
        entry_df = warehouse.spark.range(0, 1, 1, 1).select(
            [lit(value).alias(name) for name, value in entry.items()]
        )
        warehouse.append(RUN_LOG, entry_df.withColumn("logged_at", current_timestamp()))

    try:
        yield
    except Exception as error:
        log_status(FAILED, f"{type(error).__name__}: {error}")
        raise
    log_status(SUCCEEDED)


def backfill(warehouse: Warehouse, run_times: Sequence[datetime]) -> None:
    """Refresh at each run time using the bronze rows loaded before it, resuming after the last successful run."""
    warehouse.declare(RUN_LOG)
    successful_runs = warehouse.read(RUN_LOG).filter(
        (col("workflow") == "backfill") & (col("status") == SUCCEEDED)
    )
    for run_time in sorted(run_times):
        if successful_runs.filter(col("run_time") >= lit(run_time)).isEmpty():
            with logged_run(warehouse, "backfill", run_time):
                refresh(warehouse, run_time, loaded_before=run_time)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Audit and merge customers, then orders, rebuild the star schema, and return the fact table."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    refresh(warehouse, as_of, strict=strict)
    return warehouse.read(FACT_SALES)


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    stop_after: str = "merge_customers",
) -> DataFrame:
    """Simulate recovery: stop a refresh partway, restart it from persisted state, and return the health view."""
    stopped_warehouse = SeededWarehouse(spark, data_dir, root)
    refresh(stopped_warehouse, as_of, stop_after=stop_after)
    restarted_warehouse = SeededWarehouse(spark, data_dir, str(stopped_warehouse.root))
    refresh(restarted_warehouse, as_of)
    return restarted_warehouse.publish(PLATFORM_HEALTH)


def replay_monthly_refreshes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    months: int = 3,
) -> DataFrame:
    """Backfill one refresh at the start of each of the last ``months`` months and return the inserted orders."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    run_times = get_month_starts(as_of, months)
    backfill(warehouse, run_times)
    return warehouse.read_appended(ORDERS).filter(
        col("ingestion_timestamp").isin(run_times)
    )


def refresh_changed_fact_days(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge new orders, overwrite only the daily fact partitions with new rows, and return a report of all days."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    warehouse.declare(ORDERS)
    if not warehouse.exists(FACT_SALES):
        with warehouse.backlog(ORDERS, FACT_SALES):
            rebuild_star(warehouse, as_of)
    insert_orders(warehouse, warehouse.read(ORDERS_RAW), as_of)
    return refresh_fact_partitions(warehouse, as_of)


def publish_fact_changes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Refresh the warehouse, and log and return the rows added to or removed from the sales fact table."""
    warehouse = SeededWarehouse(spark, data_dir, root)
    if not warehouse.exists(FACT_SALES):
        rebuild_star(warehouse, as_of)
    old_facts = warehouse.read(FACT_SALES)
    old_orders = warehouse.read(ORDERS)
    refresh(warehouse, as_of, stop_after="build_dimension")
    # Log the changes before rebuilding the fact table, using its current version as the idempotency key.
    new_facts = fact_sales(warehouse.read(ORDERS), warehouse.read(DIM_CUSTOMERS))
    changes = warehouse.append(
        FACT_CHANGES,
        fact_changes(old_facts, new_facts, old_orders),
        warehouse.version(FACT_SALES),
    )
    rebuild_fact(warehouse, as_of)
    return changes
