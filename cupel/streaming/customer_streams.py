"""Streaming jobs over the bronze customer change log.

No watermarks are used, because late events must always be processed. State is stored in bucketed
tables, and each micro-batch reads and rewrites only the buckets that contain its keys. Batch
processing is idempotent.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, sha2, to_json
from pyspark.sql.streaming import StreamingQuery

from cupel.clock import DEFAULT_RUN_TIME, run_clock
from cupel.operators.dedupe import latest_per_key
from cupel.operators.joins import exclude_existing, find_orphans, keep_referenced
from cupel.operators.merge import merge_scd1
from cupel.operators.quality import passes_all_rules
from cupel.operators.reuse import cached, spread
from cupel.operators.sessions import merge_sessions
from cupel.plans.common import empty_table, read_table
from cupel.plans.customers import (
    STATE_COLUMNS,
    clean_customers,
    build_customer_rejects,
    build_customer_rules,
)
from cupel.storage.warehouse import Warehouse
from cupel.streaming.key_index import append_if_absent
from cupel.streaming.runner import REPLAY_BATCHES, replay, start_stream
from cupel.tables import (
    CUSTOMER_EVENTS,
    CUSTOMER_HEALTH,
    CUSTOMER_WRITES,
    CUSTOMERS,
    EDIT_BURSTS,
    EDIT_SESSIONS,
    INVALID_RECORDS,
    REJECT_KEYS,
)


def start_customer_merge(
    warehouse: Warehouse,
    events: DataFrame,
    as_of: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each customer's latest valid event into silver. Without ``as_of``, each batch uses the current time.

    Events are validated individually, so in this stream an invalid event does not supersede an older valid one.
    """

    def upsert(batch_df: DataFrame, _: str) -> None:
        valid_df = clean_customers(spread(batch_df)).filter(
            passes_all_rules(build_customer_rules(run_clock(as_of)))
        )
        key_cols = ["customer_id"]
        version_cols = ["ingestion_timestamp", *STATE_COLUMNS]
        with cached(latest_per_key(valid_df, key_cols, version_cols)) as changes:
            warehouse.update(
                CUSTOMERS,
                changes,
                lambda existing: merge_scd1(existing, changes, key_cols, version_cols),
            )

    warehouse.declare(CUSTOMERS)
    return start_stream(warehouse, "customer_merge", events, upsert, interval)


def start_customer_audit(
    warehouse: Warehouse,
    events: DataFrame,
    as_of: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Quarantine each invalid event on first arrival, using its load time as the rejection timestamp."""

    def with_reject_key(rejects: DataFrame) -> DataFrame:
        digest = sha2(to_json(array("record_key", "rejected_payload")), 256)
        return rejects.filter(col("table_name") == CUSTOMERS.name).withColumn(
            "reject_key", digest
        )

    def audit_batch(batch_df: DataFrame, _: str) -> None:
        empty_log = empty_table(batch_df.sparkSession, INVALID_RECORDS)
        rejects = build_customer_rejects(
            batch_df, empty_log, run_clock(as_of), at=col("loaded_at")
        )
        append_if_absent(
            warehouse, INVALID_RECORDS, rejects, REJECT_KEYS, with_reject_key
        )

    warehouse.declare(INVALID_RECORDS)
    return start_stream(warehouse, "customer_audit", events, audit_batch, interval)


def start_burst_detection(
    warehouse: Warehouse,
    events: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    min_writes: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of sessions with at least ``min_writes`` writes, each less than ``gap`` after the previous one.

    Shorter sessions are also stored, so a new write, however late, only needs to be merged with adjacent sessions.
    """

    def process_batch(df: DataFrame, load_id: str) -> None:
        with cached(
            df.select("document_id", "event_timestamp")
            .toDF(*CUSTOMER_WRITES.columns)
            .distinct()
        ) as writes:
            unseen = exclude_existing(
                writes,
                warehouse.read_matching(CUSTOMER_WRITES, writes),
                CUSTOMER_WRITES.columns,
            )
            new_df = warehouse.append(CUSTOMER_WRITES, unseen, load_id)

        def update_sessions(sessions: DataFrame) -> DataFrame:
            single_write_sessions = new_df.select(
                "customer_id", "written_at", "written_at", lit(1)
            )
            affected = keep_referenced(sessions, new_df, "customer_id").union(
                single_write_sessions
            )
            merged = merge_sessions(
                affected.toDF("customer_id", "first", "last", "events"),
                ["customer_id"],
                gap,
            )
            return find_orphans(sessions, new_df, "customer_id").union(merged)

        def update_bursts(bursts: DataFrame) -> DataFrame:
            qualifying = warehouse.read_matching(EDIT_SESSIONS, new_df).filter(
                col("write_count") >= min_writes
            )
            return find_orphans(bursts, new_df, "customer_id").union(
                keep_referenced(qualifying, new_df, "customer_id")
            )

        warehouse.update(EDIT_SESSIONS, new_df, update_sessions, load_id)
        warehouse.update(EDIT_BURSTS, new_df, update_bursts, load_id)

    warehouse.declare(CUSTOMER_WRITES, EDIT_SESSIONS, EDIT_BURSTS)
    return start_stream(warehouse, "edit_bursts", events, process_batch, interval)


def stream_merge_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the bronze log as a stream of upserts into silver customers and return the table."""
    warehouse = Warehouse(spark, root)
    start_query = partial(start_customer_merge, warehouse, as_of=as_of)
    replay(
        warehouse,
        "customer_merge",
        start_query,
        read_table(spark, data_dir, CUSTOMER_EVENTS),
        batches=batches,
    )
    return warehouse.read(CUSTOMERS)


def stream_audit_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the bronze log through the audit stream and return the live view of reject counts per reason."""
    warehouse = Warehouse(spark, root)
    warehouse.publish(CUSTOMER_HEALTH)
    start_query = partial(start_customer_audit, warehouse, as_of=as_of)
    replay(
        warehouse,
        "customer_audit",
        start_query,
        read_table(spark, data_dir, CUSTOMER_EVENTS),
        batches=batches,
    )
    return spark.table(warehouse.catalog_name(CUSTOMER_HEALTH))


def stream_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the bronze log as a stream and return bursts of rapid writes, which can indicate retry loops."""
    warehouse = Warehouse(spark, root)
    events = read_table(spark, data_dir, CUSTOMER_EVENTS).select(
        "document_id", "event_timestamp", "loaded_at"
    )
    replay(
        warehouse,
        "edit_bursts",
        partial(start_burst_detection, warehouse),
        events,
        batches=batches,
    )
    return warehouse.read(EDIT_BURSTS)
