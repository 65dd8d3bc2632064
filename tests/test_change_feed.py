"""Tests for the change feed against a reference decoder. The edge-case deliveries are synthetic."""

import json
import re
from collections import Counter
from itertools import chain, groupby, pairwise, permutations, product

import pyarrow.parquet as pq
import pytest

from cupel.plans import order_files_sql, refresh_sql
from cupel.plans.change_feed import (
    change_feed_gaps,
    change_feed_outcomes,
    changed_document_fields,
)
from cupel.plans.workflows import feeds_to_daily_revenue
from cupel.sources.change_messages import new_document
from cupel.streaming.ingest import fan_out_change_feed, ingest_customer_changes
from cupel.tables import REJECTED_CHANGES, change_log_table
from tests.support import (
    RUN_TIME,
    assert_matches_sql,
    assert_same_rows,
    evaluate,
    failing_write,
    rows,
    run_sql,
    write_inputs,
)
from tests.wire import Delivery, decode_change, encode_change, encode_fields, field

ALL_TYPE_FIELDS = {
    "text": {"stringValue": 'é "😀"\\\n\x1f'},
    "": {"stringValue": ""},
    "no": {"booleanValue": False},
    "zero": {"integerValue": "0"},
    "least": {"integerValue": str(-(2**63))},
    "null": {"nullValue": None},
    "doubles": {
        "arrayValue": {
            "values": [
                {"doubleValue": n} for n in (12, 0, -0.25, "NaN", "-Infinity", 1e21)
            ]
        }
    },
    "times": {
        "arrayValue": {
            "values": [
                {"timestampValue": text}
                for text in (
                    "1970-01-01T00:00:00Z",
                    "1969-12-31T23:59:59.500Z",
                    "0001-01-01T00:00:00.000010Z",
                    "9999-12-31T23:59:59.100000001Z",
                )
            ]
        }
    },
    "nested": {
        "mapValue": {"fields": {"b": {"mapValue": {}}, "a": {"arrayValue": {}}}}
    },
}
A, B = {"stringValue": "a"}, {"stringValue": "b"}

EDGE_CASE_FEED = [
    *[Delivery("repeated", message=encode_change(ALL_TYPE_FIELDS))] * 3,
    *[Delivery("cut", message=encode_change(ALL_TYPE_FIELDS)[:-1], event_time=None)]
    * 2,
    Delivery("no message", message=None),
    Delivery("empty message", message=b"", event_type=None),
    Delivery("delete", message=encode_change(old={"name": A})),
    Delivery("emptied", message=encode_change({}, {"name": A})),
    Delivery(
        "no change",
        message=encode_change(ALL_TYPE_FIELDS, dict(reversed(ALL_TYPE_FIELDS.items()))),
    ),
    Delivery(
        "type",
        message=encode_change({"n": {"integerValue": "1"}}, {"n": {"doubleValue": 1}}),
    ),
    Delivery("null", message=encode_change({"n": {"nullValue": None}}, {})),
    Delivery(
        "order",
        message=encode_change(
            *({"n": {"arrayValue": {"values": items}}} for items in ([A, B], [B, A]))
        ),
    ),
    *(
        Delivery(f"database {name}", db_name=name, subject=None)
        for name in (None, "(Default)", "staging")
    ),
    *(
        Delivery(f"subject {subject}", subject=subject)
        for subject in (
            None,
            "c1",
            "documents/customers/",
            "documents/customers/a/b",
            "documents/customers/ c\n",
        )
    ),
    *(
        Delivery(f"time {time}", event_time=time)
        for time in (None, "", "2026-06-31T00:00:00Z", "2026-06-01T00:00:00")
    ),
]


def to_canonical_json(fields: dict | None) -> str:
    return json.dumps(
        {"fields": fields} if fields else {},
        ensure_ascii=False,
        sort_keys=True,
        separators=(",", ":"),
    )


def read_feed(data_dir: str) -> list[Delivery]:
    return [
        Delivery(**row)
        for row in pq.read_table(f"{data_dir}/change_feed.parquet").to_pylist()
    ]


def expected_bronze_rows(feed: list[Delivery]) -> list[tuple]:
    accepted = (delivery for delivery in feed if delivery.outcome() == "appended")
    return [
        (*d.envelope(), d.instant(), to_canonical_json(decode_change(d.message)[0]))
        for d in accepted
    ]


def expected_rejected_rows(feed) -> list[tuple]:
    return [
        (*delivery, delivery.outcome())
        for delivery in feed
        if delivery.outcome().startswith("bad_")
    ]


@pytest.fixture(params=["given", "odd", "empty"])
def feed_dir(request, small_dir, tmp_path) -> str:
    if request.param == "given":
        return small_dir
    return write_inputs(
        tmp_path / "inputs",
        change_feed=EDGE_CASE_FEED if request.param == "odd" else [],
    )


def test_all_value_types_round_trip(spark):
    assert evaluate(
        spark, new_document, [encode_change(ALL_TYPE_FIELDS)], "binary"
    ) == [to_canonical_json(ALL_TYPE_FIELDS)]


def test_decodes_maps_nested_beyond_library_depth_limit(spark):
    fields = ALL_TYPE_FIELDS
    for _ in range(60):
        fields = {"inner": {"mapValue": {"fields": fields}}}
    assert evaluate(spark, new_document, [encode_change(fields, fields)], "binary") == [
        to_canonical_json(fields)
    ]


def test_unknown_field_numbers_are_skipped_and_corrupt_messages_decode_to_null(spark):
    entry = (
        field(1, b"name") + field(7, 1) + field(2, field(17, b"a") + field(18, b"\xff"))
    )
    with_unknown_fields = field(
        1, field(1, b"path") + field(2, entry) + field(4, 1.5)
    ) + field(3, b"mask")
    with_duplicate_key = field(
        1, encode_fields(2, {"name": B}) + encode_fields(2, {"name": A})
    )
    # Deliberately corrupt messages: a key that is not valid UTF-8, and an invalid wire type.
    corrupt_messages = [field(1, field(2, field(1, b"\xff"))), b"\x0f"]
    decoded = evaluate(
        spark,
        new_document,
        [with_unknown_fields, with_duplicate_key, *corrupt_messages],
        "binary",
    )
    assert decoded == [to_canonical_json({"name": A})] * 2 + [None] * 2


def test_ingestion_stores_accepted_and_rejected_deliveries_idempotently(
    spark, feed_dir, root, warehouse
):
    feed = read_feed(feed_dir)
    for _ in range(2):
        assert_same_rows(
            ingest_customer_changes(spark, feed_dir, root), expected_bronze_rows(feed)
        )
    assert_same_rows(warehouse.read(REJECTED_CHANGES), expected_rejected_rows(feed))


def test_every_change_has_an_outcome_and_rejects_are_deduplicated(
    spark, feed_dir, root, warehouse
):
    delivery_counts = Counter(read_feed(feed_dir))
    expected = [
        (change.event_id, *change.envelope(), change.outcome(), count)
        for change, count in delivery_counts.items()
    ]
    for _ in range(2):
        assert_same_rows(change_feed_outcomes(spark, feed_dir, root), expected)
    assert_same_rows(
        warehouse.read(REJECTED_CHANGES), expected_rejected_rows(delivery_counts)
    )


def test_changed_fields_match_diff_of_old_and_new_documents(spark, feed_dir):
    expected = []
    for change in {
        delivery for delivery in read_feed(feed_dir) if delivery.outcome() == "appended"
    }:
        new, old = decode_change(change.message)
        operation = "delete" if new is None else "create" if old is None else "update"
        new, old = new or {}, old or {}
        for name in {name for name in new | old if new.get(name) != old.get(name)}:
            change_type = (
                "added"
                if name not in old
                else "removed" if name not in new else "changed"
            )
            expected.append(
                (change.event_id, name, change.envelope()[0], operation, change_type)
            )
    assert_same_rows(changed_document_fields(spark, feed_dir), expected)


def test_gap_is_reported_when_old_state_differs_from_previous_new_state(
    spark, small_dir
):
    def event_time_key(delivery: Delivery) -> tuple:
        return delivery.instant(), float(
            "0" + "".join(re.findall(r"\.\d+", delivery.event_time))
        )

    def find_gaps(ordered_changes: list[Delivery]) -> list[tuple]:
        return [
            (
                current.event_id,
                current.envelope()[0],
                previous.event_id,
                previous.instant(),
                current.instant(),
            )
            for previous, current in pairwise(ordered_changes)
            if decode_change(previous.message)[0] != decode_change(current.message)[1]
        ]

    accepted = {
        delivery
        for delivery in read_feed(small_dir)
        if delivery.outcome() == "appended"
    }
    expected = []
    for _, changes in groupby(
        sorted(accepted, key=lambda d: (d.subject, event_time_key(d), d.event_id)),
        lambda d: d.subject,
    ):
        orderings = product(
            *(permutations(tied) for _, tied in groupby(changes, event_time_key))
        )
        expected += min(
            (find_gaps(list(chain(*ordering))) for ordering in orderings), key=len
        )
    assert_same_rows(change_feed_gaps(spark, small_dir), expected)


def test_sub_microsecond_and_tied_event_times_cause_no_false_gaps(spark, tmp_path):
    # Each step encodes an old state, a new state and a time in nanoseconds. Event IDs sort in reverse step order.
    steps_by_customer = {
        "nanos": ["-a1", "ab2", "bc3"],
        "tied": ["-a1", "ab5", "bc5", "cc5", "cd9"],
        "circle": ["-a1", "ab5", "ba5", "ac9"],
        "lost in a tie": ["-a1", "ab5", "cd5"],
        "lost after a tie": ["-a1", "ab5", "bc5", "bd9"],
        "lost before no change": ["-a1", "bb5", "bc5"],
    }
    feed = [
        Delivery(
            f"{customer_id} {9 - step}",
            subject=f"documents/customers/{customer_id}",
            event_time=f"2026-06-01T00:00:00.00000000{nanos}Z",
            message=encode_change(
                *(
                    None if state == "-" else {"s": {"stringValue": state}}
                    for state in (new, old)
                )
            ),
        )
        for customer_id, steps in steps_by_customer.items()
        for step, (old, new, nanos) in enumerate(steps)
    ]
    gaps_df = change_feed_gaps(spark, write_inputs(tmp_path, change_feed=feed * 2))
    assert rows(gaps_df, "event_id", "previous_event_id") == [
        ("lost after a tie 6", "lost after a tie 7"),
        ("lost before no change 8", "lost before no change 9"),
        ("lost in a tie 7", "lost in a tie 9"),
    ]
    assert rows(change_feed_gaps(spark, write_inputs(tmp_path / "empty"))) == []


def test_fan_out_writes_each_route_to_its_table_after_a_failed_run(
    spark, feed_dir, root
):
    routes = {
        "customer_changes": ("(default)", "customers"),
        "cart_changes": ("(default)", "carts"),
        "device_changes": ("(default)", "customers/[^/]+/devices"),
        "staging_changes": ("staging", "customers"),
    }
    expected = [
        (
            table,
            d.subject,
            *d.envelope(),
            d.instant(),
            to_canonical_json(decode_change(d.message)[0]),
        )
        for d in read_feed(feed_dir)
        for table, (database, collection) in routes.items()
        if d.db_name == database
        and re.fullmatch(f"documents/{collection}/[^/]+", d.subject or "")
        if d.instant() and decode_change(d.message)
    ]
    with failing_write(change_log_table("cart_changes"), once_stored=True):
        fan_out_change_feed(spark, feed_dir, root)
    assert_same_rows(fan_out_change_feed(spark, feed_dir, root), expected)


def test_daily_revenue_from_feeds_matches_refresh_of_reference_bronze(
    spark, small_dir, tmp_path
):
    _, order_lines = run_sql(small_dir, order_files_sql.LOADED_ORDER_LINES)
    bronze_dir = write_inputs(
        tmp_path,
        customer_events=[
            (*event, RUN_TIME) for event in expected_bronze_rows(read_feed(small_dir))
        ],
        orders_raw=[(*fields, RUN_TIME, upload) for upload, *fields in order_lines],
    )
    expected_sql = f"""SELECT order_date, count(DISTINCT order_id) AS order_count, sum(amount) AS revenue
                FROM ({refresh_sql.REFRESHED_FACT}) GROUP BY ALL"""
    assert_matches_sql(
        feeds_to_daily_revenue(spark, small_dir), bronze_dir, expected_sql
    )
