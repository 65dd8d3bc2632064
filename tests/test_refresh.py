"""Tests for the warehouse refresh across multiple runs. All customers and orders are synthetic."""

from functools import partial
from pathlib import Path

import pytest

from cupel.plans import customers, orders, workflows
from cupel.plans.common import RejectReasons, SeededWarehouse
from cupel.plans.dashboard import sales_kpis
from cupel.plans.refresh import (
    STEPS,
    publish_fact_changes,
    refresh,
    refresh_changed_fact_days,
    refresh_warehouse,
    replay_monthly_refreshes,
)
from cupel.session import run_concurrently
from cupel.storage.warehouse import Warehouse
from cupel.tables import (
    CUSTOMER_EVENTS,
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_CHANGES,
    FACT_SALES,
    FAILED_REQUESTS,
    INVALID_RECORDS,
    ORDERS,
    ORDERS_RAW,
    PLATFORM_HEALTH,
    RUN_LOG,
)
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    ABSENT,
    RUN_TIME,
    assert_same_rows,
    parse_instant,
    make_customer,
    make_event,
    failing_write,
    make_df,
    make_order_line,
    make_order,
    rows,
    values,
    write_inputs,
)


@pytest.fixture
def run(spark, warehouse):
    """Provision an empty warehouse and return a function that appends bronze rows and runs a refresh."""
    workflows.provision(warehouse)

    def append_and_refresh(events=(), lines=(), as_of=RUN_TIME, **options):
        for table, new_rows in ((CUSTOMER_EVENTS, events), (ORDERS_RAW, lines)):
            if new_rows:
                warehouse.append(
                    table, make_df(spark, table.schema, new_rows).coalesce(1)
                )
        refresh(warehouse, as_of, **options)

    return append_and_refresh


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="module")
def unbroken(spark, odd_dir):
    warehouse = SeededWarehouse(spark, odd_dir)
    refresh(warehouse, RUN_TIME)
    return {table: rows(warehouse.read(table)) for table in workflows.REFRESHED_TABLES}


def reject_keys(warehouse):
    return values(warehouse.read(INVALID_RECORDS), "record_key")


def test_refresh_end_to_end_over_four_runs(spark, warehouse, root, run):
    sales = [
        ("o1", "c1", 150.5),
        ("o2", "c1", 45),
        ("o3", "c2", 99.99),
        ("o4", "c3", 500),
        ("o5", "c4", 12.5),
    ]
    order_lines = [
        make_order_line(order_id, customer_id, amount=amount)
        for order_id, customer_id, amount in sales
    ]

    run([make_event("c1", "06-12 10:00"), make_event("c2", "06-12 10:05")], order_lines)
    assert values(warehouse.read(FACT_SALES), "order_id") == ["O1", "O2", "O3"]
    assert sales_kpis(spark, root).first().revenue == pytest.approx(295.49)
    assert reject_keys(warehouse) == ["o4", "o5"]

    run([make_event("c1", "06-12 11:00", email="New@Example.com", active=False)])
    assert rows(warehouse.read(CUSTOMERS), "customer_id", "email", "is_active")[0] == (
        "c1",
        "new@example.com",
        False,
    )
    assert rows(warehouse.read(FACT_SALES), "order_id", "amount") == [("O3", 99.99)]

    run(
        [make_event("c3", "06-12 12:00", email="no address")],
        [make_order_line("o9", "c9", amount=800)],
    )
    run(lines=order_lines)
    assert warehouse.read(ORDERS_RAW).count() == 11
    assert values(warehouse.read(ORDERS), "order_id") == ["O1", "O2", "O3"]
    health = spark.table(warehouse.catalog_name(PLATFORM_HEALTH))
    assert rows(health) == [
        ("customers", "email_malformed", 1, RUN_TIME),
        ("orders", "customer_unknown", 3, RUN_TIME),
    ]


def test_customer_rules_within_and_across_runs(warehouse, run):
    run(
        [
            make_event("no email", "06-01", email=ABSENT),
            make_event("no signup", "06-01", signup=ABSENT),
            make_event("two flaws", "06-01", name=" ", email="plain"),
            make_event("hidden", "06-01"),
            make_event("hidden", "06-02", email="plain"),
            make_event("future", "06-01", signup="2026-08-01T00:00:00Z"),
            make_event("unflagged", "06-01", active=ABSENT),
            *(
                make_event(key, "06-02", name="First")
                for key in ("deleted", "tied", "late")
            ),
        ]
    )
    assert values(warehouse.read(CUSTOMERS), "customer_id") == [
        "deleted",
        "late",
        "tied",
        "unflagged",
    ]

    second_batch = [
        make_event("deleted", "06-03", "{}"),
        make_event("tied", "06-02", name="Second"),
        make_event("late", "06-01", name="Old"),
    ]
    run(
        second_batch,
        as_of=parse_instant("09-01"),
        reasons=RejectReasons(name_missing="nameless"),
    )
    assert rows(warehouse.read(DIM_CUSTOMERS), "customer_id", "customer_name") == [
        ("deleted", "First"),
        ("future", "Ada"),
        ("late", "First"),
        ("tied", "First"),
    ]
    assert rows(warehouse.read(INVALID_RECORDS), "record_key", "error_reason") == [
        ("deleted", "nameless"),
        ("future", "signup_in_future"),
        ("hidden", "email_malformed"),
        ("two flaws", "name_missing"),
    ]


def test_order_rules_within_and_across_runs(warehouse, run):
    newer_date = "2026-06-13 10:00:00"
    first_batch = [
        *(
            make_order_line("refunded"),
            make_order_line("refunded", amount=-10, date=newer_date),
        ),
        *(
            make_order_line("moved"),
            make_order_line("moved", "stranger", date=newer_date),
        ),
        *(make_order_line("twice"), make_order_line("TWICE")),
        *(
            make_order_line("early", "c2", amount=1),
            make_order_line("early", "c2", amount=2),
        ),
        make_order_line("padded", " c1"),
        make_order_line("free", amount=0),
        make_order_line("final"),
    ]
    run([make_event("c1", "06-01")], first_batch)
    assert values(warehouse.read(ORDERS), "order_id") == [
        "FINAL",
        "PADDED",
        "REFUNDED",
        "TWICE",
        "TWICE",
    ]
    assert reject_keys(warehouse) == ["early", "early", "moved", "padded"]

    existing_orders = rows(warehouse.read(ORDERS))
    second_batch = [
        make_order_line("final", amount=99, date=newer_date),
        make_order_line("Final"),
        make_order_line("moved", "stranger", amount=3),
    ]
    run([make_event("c2", "06-20")], second_batch, as_of=parse_instant("08-01"))
    assert rows(warehouse.read(ORDERS)) == [
        (
            "EARLY",
            "c2",
            "P1",
            2.0,
            parse_instant("06-12 10:00"),
            parse_instant("08-01"),
        ),
        *existing_orders,
    ]
    assert reject_keys(warehouse) == ["early", "early", "moved", "padded"]
    assert set(values(warehouse.read(FACT_SALES), "ingestion_timestamp")) == {
        parse_instant("08-01")
    }


def test_strict_refresh_fails_on_unparseable_date_and_preserves_completed_steps(
    warehouse, run
):
    with pytest.raises(Exception, match="Unreadable order date: pending"):
        run(
            [make_event("c1", "06-01")],
            [make_order_line("o1"), make_order_line("o2", date="pending")],
            strict=True,
        )
    assert values(warehouse.read(CUSTOMERS), "customer_id") == ["c1"]
    assert rows(warehouse.read(ORDERS)) == rows(warehouse.read(DIM_CUSTOMERS)) == []


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (orders.reload_silver_orders, ORDERS),
        (customers.reload_silver_customers, CUSTOMERS),
    ],
)
def test_failed_strict_reload_leaves_table_unchanged(
    spark, odd_dir, root, warehouse, job, table
):
    lenient_rows = rows(job(spark, odd_dir, root))
    with pytest.raises(Exception, match="Unreadable"):
        job(spark, odd_dir, root, strict=True)
    assert_same_rows(warehouse.read(table), lenient_rows)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (customers.reload_silver_customers, CUSTOMERS),
        (customers.audit_customers, INVALID_RECORDS),
        (customers.merge_customers, CUSTOMERS),
        (customers.repair_silver_customers, CUSTOMERS),
        (orders.reload_silver_orders, ORDERS),
        (orders.audit_orders, INVALID_RECORDS),
        (orders.merge_orders, ORDERS),
        (orders.reprocess_quarantined_orders, ORDERS),
    ],
)
def test_job_is_idempotent(spark, odd_dir, root, warehouse, job, table):
    job(spark, odd_dir, root)
    first_run_rows = rows(warehouse.read(table))
    job(spark, odd_dir, root)
    assert_same_rows(warehouse.read(table), first_run_rows)


def test_restart_after_any_step_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, unbroken
):
    def stop_and_restart(step: str) -> None:
        root = str(tmp_path / step)
        refresh(SeededWarehouse(spark, odd_dir, root), RUN_TIME, stop_after=step)
        refresh_warehouse(spark, odd_dir, root)
        for table, expected in unbroken.items():
            assert_same_rows(Warehouse(spark, root).read(table), expected)

    run_concurrently(spark, *(partial(stop_and_restart, step) for step in STEPS))


def test_refresh_is_unaffected_by_duplicate_and_reordered_bronze_rows(
    spark, tmp_path, root, warehouse, unbroken
):
    tables = generate_edge_case_tables(seed=2)
    tables |= {
        name: tables[name][::-1] * 2 for name in ("customer_events", "orders_raw")
    }
    refresh_warehouse(spark, write_inputs(tmp_path / "inputs", **tables), root)
    for table, expected in unbroken.items():
        assert_same_rows(warehouse.read(table), expected)


def test_failed_backfill_resumes_after_last_successful_run(
    spark, tmp_path, root, warehouse
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        customer_events=[
            make_event("c1", "04-10"),
            make_event("c1", "05-10", "{}"),
            make_event("c2", "04-10", loaded="06-01"),
        ],
        orders_raw=[
            make_order_line("o1", loaded="04-11"),
            make_order_line("o2", "c2", loaded="04-11"),
            make_order_line("o3", loaded="05-01"),
        ],
    )
    with failing_write(FACT_SALES, on_write=2):
        replay_monthly_refreshes(spark, input_dir, root)
    inserted = replay_monthly_refreshes(spark, input_dir, root)

    ingestion_times = {
        "O1": parse_instant("05-01"),
        "O2": parse_instant("07-01"),
        "O3": parse_instant("06-01"),
    }
    assert rows(inserted, "order_id", "ingestion_timestamp") == list(
        ingestion_times.items()
    )
    assert rows(warehouse.read(RUN_LOG), "run_time", "status") == [
        (parse_instant("05-01"), "succeeded"),
        (parse_instant("06-01"), "failed"),
        (parse_instant("06-01"), "succeeded"),
        (parse_instant("07-01"), "succeeded"),
    ]


def test_failed_ingestion_skips_refresh_and_is_logged(spark, odd_dir, root, warehouse):
    with failing_write(FAILED_REQUESTS):
        workflows.orchestrated_run(spark, odd_dir, root)
    assert values(warehouse.read(RUN_LOG), "status") == ["failed"]
    assert (
        rows(warehouse.read_appended(INVALID_RECORDS))
        == rows(warehouse.read(FACT_SALES))
        == []
    )


def test_redeployment_preserves_rows(spark, odd_dir, root):
    first_run_rows = rows(workflows.first_deployment(spark, odd_dir, root))
    assert_same_rows(workflows.first_deployment(spark, odd_dir, root), first_run_rows)


def test_rewrites_only_partitions_with_new_rows_even_after_failure(
    spark, tmp_path, root
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        stored_customers=[make_customer("c1"), make_customer("idle", active=False)],
        stored_orders=[make_order("O1", when="03-01"), make_order("O2", when="03-02")],
        orders_raw=[
            make_order_line("o3", date="2026-3-2 9:0:0"),
            make_order_line("o4", date="?"),
            make_order_line("o5", "idle", date="2026-3-1 9:0:0"),
        ],
    )
    with failing_write(FACT_SALES, on_write=2):
        refresh_changed_fact_days(spark, input_dir, root)
    unchanged_files = set(Path(root).glob("gold/fact_sales/*/order_date=2026-03-01/*"))

    partition_dates = [
        None,
        parse_instant("03-01").date(),
        parse_instant("03-02").date(),
    ]
    report = rows(refresh_changed_fact_days(spark, input_dir, root))
    assert report == [
        (partition_dates[0], 0, 1, 10.0, True),
        (partition_dates[1], 1, 1, 10.0, False),
        (partition_dates[2], 1, 2, 20.0, True),
    ]
    assert (
        set(Path(root).glob("gold/fact_sales/*/order_date=2026-03-01/*"))
        == unchanged_files
    )
    rerun_report = rows(
        refresh_changed_fact_days(spark, input_dir, root),
        "order_date",
        "rows_after",
        "rewritten",
    )
    assert rerun_report == list(zip(partition_dates, [1, 1, 2], [False] * 3))


def test_fact_changes_are_published_exactly_once_after_failure(
    spark, tmp_path, root, warehouse
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        stored_customers=[
            make_customer("leaves"),
            make_customer("enters", active=False),
        ],
        stored_orders=[
            make_order("O1", "leaves"),
            make_order("O1", "leaves"),
            make_order("O2", "enters"),
        ],
        customer_events=[
            make_event("leaves", "06-01", active=False),
            make_event("enters", "06-01"),
        ],
        orders_raw=[make_order_line("o3", "enters")],
    )
    with failing_write(FACT_SALES, on_write=2):
        publish_fact_changes(spark, input_dir, root)
    changes = [
        ("O1", -2, "customer_left"),
        ("O2", 1, "customer_entered"),
        ("O3", 1, "new_order"),
    ]
    assert (
        rows(
            publish_fact_changes(spark, input_dir, root),
            "order_id",
            "row_delta",
            "cause",
        )
        == changes
    )
    assert rows(publish_fact_changes(spark, input_dir, root)) == []
    assert (
        rows(warehouse.read(FACT_CHANGES), "order_id", "row_delta", "cause") == changes
    )
