"""Tests for access levels, redaction and erasure. All personal data here is synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel.operators.access import apply_access_policy, tag_columns
from cupel.plans.common import SeededWarehouse, read_table
from cupel.plans.privacy import (
    erase_deleted_customers,
    masked_sales_view,
    redact_quarantine_emails,
)
from cupel.tables import CUSTOMER_EVENTS, CUSTOMERS, INVALID_RECORDS, SALES_PERFORMANCE
from tests.plain_json import compact, redact_parsed_json
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    parse_instant,
    make_customer,
    document,
    make_event,
    make_df,
    make_order,
    rows,
    values,
    write_inputs,
)


def test_masking_uses_column_tags_not_names(spark):
    untagged_df = make_df(
        spark,
        "email string, contact string, raw string",
        [("a@x.example", "b@x.example", "{}")],
    )
    df = tag_columns(untagged_df, {"contact": "email", "raw": "raw_payload"})
    assert rows(apply_access_policy(df, "clear")) == rows(untagged_df)
    assert rows(apply_access_policy(df, "masked")) == [
        ("a@x.example", "XXXXX@x.example", None)
    ]
    assert rows(apply_access_policy(df, "denied", ["email"])) == [("a@x.example",)]
    for columns in (None, ["CONTACT"]):
        with pytest.raises(PermissionError):
            apply_access_policy(df, "denied", columns)
    with pytest.raises(ValueError):
        apply_access_policy(df, "admin")


def test_tag_propagates_to_renamed_column_in_sales_view(
    spark, tmp_path, root, warehouse
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        stored_customers=[make_customer("c1")],
        stored_orders=[make_order("O1")],
    )
    assert values(masked_sales_view(spark, input_dir, root), "customer_email") == [
        "XXXXX@example.com"
    ]

    view = spark.table(warehouse.catalog_name(SALES_PERFORMANCE))
    assert values(apply_access_policy(view, "clear"), "customer_email") == [
        "ada@example.com"
    ]
    with pytest.raises(PermissionError, match="customer_email"):
        apply_access_policy(view, "denied")


def test_quarantine_redaction_matches_reference_implementation(spark, small_dir):
    rejects = pq.read_table(f"{small_dir}/invalid_records.parquet").to_pylist()
    expected = [
        (
            key,
            (
                compact(redact_parsed_json(json.loads(payload)))
                if entity == "customers"
                else payload
            ),
        )
        for entity, key, _, payload, _ in map(dict.values, rejects)
    ]
    assert_same_rows(
        redact_quarantine_emails(spark, small_dir).select(
            "record_key", "rejected_payload"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("email", "masked"),
    [
        ('"a b@c@x.example"', '"XXXXX@x.example"'),
        ('""', '"XXXXX"'),
        ("7", "7"),
        ("null", "null"),
    ],
)
def test_redaction_preserves_large_numbers_and_unpaired_surrogates(
    spark, tmp_path, email, masked
):
    template = (
        r'{"fields":{"email":{"stringValue":%s}},"half":"\ud800 %s","huge":1e+400}'
    )
    raw = template % (email, "a@x.example")
    expected = template % (masked, "XXXXX@x.example")
    rejects = [
        ("customers", "key", "reason", payload, RUN_TIME)
        for payload in (raw, expected, raw[:-1])
    ]
    redacted_df = redact_quarantine_emails(
        spark, write_inputs(tmp_path, invalid_records=rejects)
    )
    assert_same_rows(
        redacted_df.select("rejected_payload"), [(expected,), (expected,), (None,)]
    )


def test_masked_access_shows_redacted_payloads_and_hides_raw_payloads(spark, tmp_path):
    payloads = [
        ("customers", '{"note": "ask a@x.example"}'),
        ("customers", '{"cut": "a@x.example'),
        ("orders", "{ }"),
    ]
    rejects = [
        (entity, str(key), "reason", payload, RUN_TIME)
        for key, (entity, payload) in enumerate(payloads)
    ]
    input_dir = write_inputs(tmp_path, invalid_records=rejects)

    assert (
        values(
            apply_access_policy(
                read_table(spark, input_dir, INVALID_RECORDS), "masked"
            ),
            "rejected_payload",
        )
        == [None] * 3
    )
    redacted_df = apply_access_policy(
        redact_quarantine_emails(spark, input_dir), "masked"
    )
    visible_payloads = [
        payload for _, payload in rows(redacted_df, "record_key", "rejected_payload")
    ]
    assert visible_payloads == ['{"note":"ask XXXXX@x.example"}', None, "{ }"]


def test_erasure_removes_only_deleted_customers_and_is_idempotent(
    spark, tmp_path, root, warehouse
):
    retained_events = [
        *(make_event("gone", "06-01", " { }"), make_event("gone", "06-03", "{}")),
        *(make_event("back", "06-01", "{}"), make_event("back", "06-02")),
        make_event("newer in silver", "06-01", "{}"),
        make_event("no data", "06-01", None),
    ]
    retained_customers = [
        make_customer("back"),
        make_customer("newer in silver", version="06-01"),
        make_customer("no data"),
    ]
    retained_rejects = [
        ("orders", "gone", "reason", "{}", RUN_TIME),
        ("customers", "back", "reason", "{}", RUN_TIME),
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        customer_events=[
            *retained_events,
            make_event("gone", "06-02"),
            make_event("gone", "06-02", None),
        ],
        stored_customers=[*retained_customers, make_customer("gone")],
        invalid_records=[
            *retained_rejects,
            ("customers", "gone", "reason", document(), RUN_TIME),
        ],
    )

    assert rows(erase_deleted_customers(spark, input_dir, root)) == [
        ("gone", parse_instant("06-03"), 1, 2, 1)
    ]
    files = set(Path(root).glob("**/*.parquet"))
    assert rows(erase_deleted_customers(spark, input_dir, root)) == [
        ("gone", parse_instant("06-03"), 0, 0, 0)
    ]
    assert set(Path(root).glob("**/*.parquet")) == files
    for table, expected in (
        (CUSTOMER_EVENTS, retained_events),
        (CUSTOMERS, retained_customers),
        (INVALID_RECORDS, retained_rejects),
    ):
        assert_same_rows(warehouse.read(table), expected)


def test_files_containing_erased_email_are_listed_as_superseded(
    spark, tmp_path, root, warehouse
):
    erased_email = "gone@example.com"
    input_dir = write_inputs(
        tmp_path / "inputs",
        customer_events=[
            make_event("gone", "06-01", email=erased_email),
            make_event("gone", "06-02", "{}"),
        ],
        stored_customers=[
            make_customer("gone", email=erased_email),
            make_customer("stays"),
        ],
        invalid_records=[
            ("customers", "gone", "reason", document(email=erased_email), RUN_TIME)
        ],
    )
    tables = CUSTOMER_EVENTS, CUSTOMERS, INVALID_RECORDS
    seeded_warehouse = SeededWarehouse(spark, input_dir, root)
    seeded_warehouse.declare(*tables)
    seeded_warehouse.update(CUSTOMERS, seeded_warehouse.read(CUSTOMERS), lambda df: df)
    seeded_warehouse.read(CUSTOMERS).write.parquet(f"{root}/silver/customers/_staged-0")
    erase_deleted_customers(spark, input_dir, root)

    superseded_dirs = [
        path.removeprefix("file:")
        for table in tables
        for path in warehouse.superseded(table)
    ]
    files_with_email = [
        file
        for file in Path(root).glob("**/*.parquet")
        if erased_email in str(pq.read_table(file).to_pylist())
    ]
    assert len(files_with_email) >= 5 and all(
        any(map(file.is_relative_to, superseded_dirs)) for file in files_with_email
    )
