"""Test reports and their options against hand-calculated results on small synthetic datasets."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from cupel.plans import (
    api_users,
    bronze,
    dashboard,
    history,
    quarantine,
    reconciliation,
    sales_analysis,
)
from cupel.sources.inputs import INITIAL_STATE_INPUTS
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    ABSENT,
    parse_instant,
    make_customer,
    make_event,
    make_order_line,
    make_order,
    rows,
    values,
    write_inputs,
)

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
APRIL = date(2026, 4, 1)


@pytest.fixture
def sold(tmp_path):
    def write_sales_inputs(
        *orders, customers=(make_customer("c1"), make_customer("c2"))
    ):
        return write_inputs(
            tmp_path, stored_customers=list(customers), stored_orders=list(orders)
        )

    return write_sales_inputs


def test_duplicate_customer_row_doubles_revenue_but_not_order_count(spark, sold):
    inputs = sold(
        make_order("O1", when="03-01"),
        make_order("O2", when="03-02"),
        customers=[make_customer("c1")] * 2,
    )
    assert rows(dashboard.sales_kpis(spark, inputs)) == [(40.0, 2, 20.0)]
    assert rows(dashboard.sales_kpis(spark, inputs, end=date(2026, 3, 1))) == [
        (20.0, 1, 20.0)
    ]
    assert rows(dashboard.sales_kpis(spark, inputs, start=APRIL)) == [(None, 0, None)]


def test_sales_cube_counts_distinct_orders_per_group(spark, sold):
    inputs = sold(
        *[make_order("O1", "c1", "A", when="01-05")] * 2,
        make_order("O1", "c2", "B", when="01-05"),
        make_order("O1", "stranger", "C", when="01-05"),
        make_order("O2", "c1", "A", when="02-05"),
    )
    assert rows(
        sales_analysis.sales_summary_cube(spark, inputs).drop("average_ticket")
    ) == [
        ("all", None, None, 40.0, 2, 2),
        ("month", JANUARY, None, 30.0, 1, 2),
        ("month", FEBRUARY, None, 10.0, 1, 1),
        ("month_product", JANUARY, "A", 20.0, 1, 1),
        ("month_product", JANUARY, "B", 10.0, 1, 1),
        ("month_product", FEBRUARY, "A", 10.0, 1, 1),
        ("product", None, "A", 30.0, 2, 1),
        ("product", None, "B", 10.0, 1, 1),
    ]


def test_previous_position_can_exceed_k_and_requires_consecutive_months(spark, sold):
    sales = [
        ("A", "01-05"),
        ("B", "01-05"),
        ("C", "01-05"),
        ("C", "02-05"),
        ("C", "04-05"),
    ]
    inputs = sold(
        *(
            make_order("O", product=product, when=order_date)
            for product, order_date in sales
        )
    )
    top_products_df = sales_analysis.top_products_per_month(spark, inputs, k=1)
    assert rows(top_products_df, "order_month", "product_id", "previous_position") == [
        (JANUARY, "A", None),
        (FEBRUARY, "C", 3),
        (APRIL, "C", None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        dashboard.sales_by_day,
        sales_analysis.product_revenue_trend,
        sales_analysis.signup_cohort_retention,
        reconciliation.revenue_missing_from_gold,
    ],
)
def test_revenue_includes_orders_with_null_date(spark, sold, job):
    assert (
        sum(
            values(
                job(spark, sold(make_order("O1"), make_order("O2", when=None))),
                "revenue",
            )
        )
        == 20
    )


def test_new_version_starts_only_on_state_change(spark, tmp_path):
    events = [
        make_event("c1", "04-01"),
        make_event("c1", "04-02", email=" ADA@example.com", phone="1"),
        make_event("c1", "04-03", "{}"),
        make_event("c1", "04-04", None),
        make_event("c1", "04-05"),
    ]
    versions_df = history.customer_version_history(
        spark, write_inputs(tmp_path, customer_events=events)
    )
    assert rows(
        versions_df, "version_no", "name", "is_deleted", "valid_from", "valid_to"
    ) == [
        (1, "Ada", False, parse_instant("04-01"), parse_instant("04-03")),
        (2, None, True, parse_instant("04-03"), parse_instant("04-04")),
        (3, None, False, parse_instant("04-04"), parse_instant("04-05")),
        (4, "Ada", False, parse_instant("04-05"), None),
    ]


def test_identity_groups_match_emails_and_phones_separately(spark, tmp_path):
    events = [
        make_event("a", "04-01", email="x@example.com"),
        make_event("b", "04-01", email="X@example.com ", phone="1"),
        make_event("c", "04-01", email="plain", phone=" 1"),
        make_event("d", "04-01", email="plain", phone="x@example.com"),
        make_event("e", "04-01", email=ABSENT, phone=" "),
    ]
    groups_df = history.customer_identity_groups(
        spark, write_inputs(tmp_path, customer_events=events)
    )
    assert rows(groups_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_schema_drift_detects_deeply_nested_fields(spark, tmp_path):
    payload = (
        '{"fields":{"a":'
        + '{"arrayValue":{"values":[' * 150
        + '{"nullValue":null}'
        + "]}}" * 150
        + "}}"
    )
    drift_df = bronze.payload_schema_drift(
        spark,
        write_inputs(tmp_path, customer_events=[make_event("c1", "04-01", payload)]),
    )
    assert rows(drift_df, "field_path", "value_type")[-1] == (
        "a" + "[]" * 150,
        "nullValue",
    )


def test_schema_drift_lists_every_field_of_wide_document(spark, tmp_path):
    fields = {f"field é {i}": {"odd type": 1} for i in range(30_000)}
    events = [make_event("c1", "04-01", json.dumps({"fields": fields}))]
    drift_df = bronze.payload_schema_drift(
        spark, write_inputs(tmp_path, customer_events=events)
    )
    assert dict(rows(drift_df, "field_path", "value_type")) == dict.fromkeys(
        fields, "odd type"
    )


def test_reject_spike_must_strictly_exceed_threshold(spark, tmp_path):
    days = ["06-01"] * 2 + ["06-03"] * 3 + ["06-04"] * 5
    inputs = write_inputs(
        tmp_path,
        invalid_records=[
            ("orders", "o", "reason", "{}", parse_instant(day)) for day in days
        ],
    )
    spikes = rows(quarantine.reject_spike_days(spark, inputs, baseline_days=2))
    assert [row[2:] for row in spikes] == [
        (2, None, False),
        (0, None, False),
        (3, 1.0, False),
        (5, 1.5, True),
    ]


def test_data_dictionary_counts_nulls_and_flags_pii(spark, tmp_path):
    dictionary_df = reconciliation.data_dictionary(
        spark, write_inputs(tmp_path, **generate_edge_case_tables(seed=6))
    )
    stored_tables = {
        str(table): pq.read_table(tmp_path / f"{name}.parquet")
        for table, name in INITIAL_STATE_INPUTS.items()
    }
    expected_counts = [
        (name, column, len(table), table[column].null_count)
        for name, table in stored_tables.items()
        for column in table.schema.names
    ]
    non_empty_df = dictionary_df.filter("row_count > 0")
    assert rows(
        non_empty_df, "table_name", "column_name", "row_count", "null_count"
    ) == sorted(expected_counts)
    assert set(values(dictionary_df, "table_name")) == {
        *(
            f"bronze.{name}"
            for name in (
                "customer_events",
                "customer_events_compact",
                "orders_raw",
                "orders_typed",
            )
        ),
        *(
            f"bronze.{name}_changes"
            for name in ("customer", "cart", "device", "staging")
        ),
        *(
            f"silver.{name}"
            for name in ("customers", "customer_history", "orders", "held_orders")
        ),
        *(
            f"quarantine.{name}"
            for name in (
                "invalid_records",
                "invalid_records_redacted",
                "refused_changes",
            )
        ),
    }
    pii_columns = rows(
        dictionary_df.dropna(subset="personal_data"), "table_name", "column_name"
    )
    assert {
        ("silver.customer_history", "email"),
        ("quarantine.refused_changes", "message"),
    } < set(pii_columns)
    assert {column for _, column in pii_columns} == {
        "data",
        "email",
        "message",
        "rejected_payload",
    }


def test_orphan_causes_exclude_orders_already_in_silver(spark, tmp_path):
    inputs = write_inputs(
        tmp_path,
        stored_customers=[make_customer("c1")],
        stored_orders=[make_order("O1"), make_order("O5")],
        customer_events=[
            make_event("new", "06-01"),
            make_event("broken", "06-01", name=" "),
        ],
        orders_raw=[
            make_order_line("o1", "guest"),
            make_order_line("o2", "guest", amount=3),
            make_order_line("o3", "new"),
            make_order_line("o4", "broken"),
        ]
        + [make_order_line("o5", "only stored"), make_order_line("o6", "c1")],
    )
    assert rows(reconciliation.orphan_order_causes(spark, inputs)) == [
        ("broken", "invalid_document", 1, 10.0),
        ("guest", "never_seen", 1, 3.0),
        ("new", "awaiting_merge", 1, 10.0),
    ]


def test_reconciliation_assigns_one_outcome_per_bronze_row(spark, tmp_path):
    lines = [
        make_order_line("o1"),
        make_order_line("o2"),
        make_order_line("o2"),
        make_order_line("o3", amount=0),
        make_order_line("o4", "guest", loaded="06-14"),
    ]
    inputs = write_inputs(
        tmp_path,
        stored_customers=[make_customer("c1")],
        stored_orders=[make_order("O1")],
        orders_raw=lines,
    )
    assert [
        (load_date.day, *rest)
        for load_date, *rest in rows(reconciliation.reconcile_order_rows(spark, inputs))
    ] == [
        (13, "already_stored", 1),
        (13, "inserted", 1),
        (13, "not_positive", 1),
        (13, "superseded", 1),
        (14, "customer_unknown", 1),
    ]


def test_conflicts_include_multiple_versions_id_variants_and_silver_mismatches(
    spark, tmp_path
):
    lines = [
        make_order_line("same"),
        make_order_line("same"),
        make_order_line("two", amount=1),
        make_order_line("two", amount=2),
        make_order_line("sp"),
        make_order_line(" SP"),
    ]
    inputs = write_inputs(
        tmp_path,
        orders_raw=[*lines, make_order_line("old", amount=7)],
        stored_orders=[make_order("OLD")] * 2,
    )
    assert rows(reconciliation.conflicting_order_versions(spark, inputs)) == [
        ("OLD", 1, 1, 2, 1, 7.0, 7.0),
        ("SP", 1, 2, 0, 0, 10.0, 10.0),
        ("TWO", 2, 1, 0, 0, 1.0, 2.0),
    ]


def test_integrity_checks_count_violations(spark, sold):
    customers = [
        make_customer("c1"),
        make_customer("c1", name=" "),
        make_customer("c2", email="none", signup="08-01"),
    ]
    inputs = sold(
        make_order("O1"),
        make_order("O1", amount=-1),
        make_order("O2", "guest"),
        make_order("O3"),
        customers=customers,
    )
    assert rows(reconciliation.silver_integrity_checks(spark, inputs)) == [
        ("amount_positive", 4, 1),
        ("customer_exists", 4, 1),
        ("customer_id_unique", 3, 2),
        ("email_well_formed", 3, 1),
        ("name_present", 3, 1),
        ("order_id_unique", 4, 2),
        ("signup_not_future", 3, 1),
    ]


def test_api_users_are_parsed_diffed_and_matched_to_customers(spark, tmp_path):
    user = {"id": 1, "name": "Ada", "email": "old@example.com"}
    user |= {"address": {"city": "Oslo"}, "employer": {"name": "Mill"}}
    pages = [
        [user, {"id": 2}],
        [user | {"email": " ADA@example.com"}, {"id": 3, "email": "both@example.com"}],
    ]
    inputs = write_inputs(
        tmp_path,
        api_responses=[
            (n, "page", parse_instant(f"04-0{n}"), 200, json.dumps(page))
            for n, page in enumerate(pages, start=1)
        ],
        stored_customers=[
            make_customer("c1"),
            *(
                make_customer(customer_id, email="both@example.com")
                for customer_id in ("c2", "c3")
            ),
        ],
    )
    assert rows(api_users.read_landed_users(spark, inputs))[:2] == [
        (1, 1, APRIL, 1, "Ada", "old@example.com", "Oslo", "Mill"),
        (1, 2, APRIL, 2, None, None, None, None),
    ]
    assert rows(api_users.landed_user_changes(spark, inputs)) == [
        (1, 1, "added", None, "old@example.com"),
        (1, 2, "added", None, None),
        (2, 1, "changed", "old@example.com", " ADA@example.com"),
        (2, 2, "removed", None, None),
        (2, 3, "added", None, "both@example.com"),
    ]
    assert rows(api_users.match_landed_users_to_customers(spark, inputs)) == [
        (1, "ada@example.com", 1, "c1"),
        (2, None, 0, None),
        (3, "both@example.com", 2, None),
    ]


def test_preview_returns_k_sales_when_most_orders_are_orphans(spark, sold):
    inputs = sold(
        *[make_order("X", "stranger")] * 500,
        make_order("O1"),
        make_order("O2", "c2"),
        make_order("O3"),
    )
    assert (
        len(
            set(values(dashboard.preview_sales(spark, inputs, k=2), "order_id"))
            & {"O1", "O2", "O3"}
        )
        == 2
    )


def test_snapshot_uses_latest_event_strictly_before_cutoff(spark, tmp_path):
    events = [
        make_event("c1", "04-10", name="Old"),
        make_event("c1", "05-01", name="New"),
        make_event("c1", "06-15", "{}"),
    ]
    inputs = write_inputs(
        tmp_path, customer_events=[*events, make_event("c2", "06-30", None)]
    )
    assert rows(
        history.customers_as_of(spark, inputs),
        "snapshot_at",
        "customer_id",
        "name",
        "version_at",
    ) == [
        (parse_instant("05-01"), "c1", "Old", parse_instant("04-10")),
        (parse_instant("06-01"), "c1", "New", parse_instant("05-01")),
        (parse_instant("07-01"), "c2", None, parse_instant("06-30")),
    ]


def test_arrival_delays_count_late_and_out_of_order_events(spark, tmp_path):
    events = [
        make_event("c1", "04-01 10:00", loaded="04-01 10:00:30"),
        make_event("c1", "04-01 09:30", loaded="04-01 10:30"),
        make_event("c2", "04-01 08:00", loaded="04-01 11:00"),
    ]
    delays_df = bronze.event_arrival_delays(
        spark, write_inputs(tmp_path, customer_events=events)
    )
    assert rows(delays_df) == [(APRIL, 3, 1, 1, 3600.0, 10800.0)]


def test_reject_stays_open_until_silver_has_newer_record(spark, tmp_path):
    rejects = [
        ("orders", " o1", "b", "{}", parse_instant("06-01")),
        ("orders", "o2", "b", "{}", parse_instant("06-01")),
        ("orders", "o2", "a", "{}", parse_instant("06-20")),
        ("customers", "mended", "a", "{}", parse_instant("02-01")),
        ("customers", "stale", "a", "{}", parse_instant("06-30 23:00")),
    ]
    stored_tables = {
        "stored_orders": [make_order("O1")],
        "stored_customers": [make_customer("mended"), make_customer("stale")],
    }
    aging_df = quarantine.open_rejects_aging(
        spark, write_inputs(tmp_path, invalid_records=rejects, **stored_tables)
    )
    assert rows(aging_df) == [
        ("customers", "stale", 1, "a", 1),
        ("orders", "o2", 2, "a", 30),
    ]
