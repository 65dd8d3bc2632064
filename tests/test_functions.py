"""Tests for column expressions. The email addresses and malformed strings are synthetic."""

import json
import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, right

from cupel.clock import get_month_starts, run_clock
from cupel.functions import documents
from cupel.functions.amounts import is_finite_positive, is_positive
from cupel.functions.base import let
from cupel.functions.documents import canonical_json, is_empty_object, parse_document
from cupel.functions.masking import mask_email, redact_emails
from cupel.functions.text import (
    is_blank,
    is_email,
    last_segment,
    normal_email,
    normal_id,
    to_bool,
    trim_text,
)
from cupel.functions.times import (
    iso_timestamp,
    month_of,
    parse_timestamp,
    rfc3339_timestamp,
)
from cupel.operators.extract import with_json_values
from tests.plain_json import compact, redact_parsed_json
from tests.support import WHITE_SPACE, evaluate, few_examples, make_df

EMAIL_PATH = "$.fields.email.stringValue"

edge_case_text = st.text(
    alphabet='ab@.E01 "\\/:,{[u\t\n\x0b\x08\x1f\x00\x7f\x85\xa0\u3000é😀', max_size=12
)
keys = st.sampled_from(["fields", "email", "stringValue", "a@b"]) | edge_case_text
json_data = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**20), 10**20)
    | st.sampled_from([1.5, -0.25])
    | edge_case_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(keys, children, max_size=3),
    max_leaves=8,
)
customer_data = json_data | st.builds(
    lambda email, notes: {"fields": {"email": {"stringValue": email}, "notes": notes}},
    edge_case_text | json_data,
    json_data,
)


def lists_of(strategy):
    return st.lists(strategy, min_size=20, max_size=40)


def assert_column_results(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases), data_type))) == cases


def canonical(text):
    return canonical_json(parse_document(text))


def redact(text):
    return let(
        parse_document(text), lambda document: redact_emails(document, EMAIL_PATH)
    )


@few_examples
@given(
    texts=lists_of(st.text(alphabet=WHITE_SPACE + "a!~é\x1f\u200b\ufeff", max_size=5))
)
def test_trimming_removes_exactly_unicode_whitespace(spark, texts):
    assert evaluate(spark, trim_text, texts) == [
        text.strip(WHITE_SPACE) for text in texts
    ]


def test_text_predicates_and_parsers(spark):
    assert_column_results(
        spark, is_blank, {None: True, "": True, "\u3000\t": True, " a": False}
    )
    assert_column_results(
        spark,
        is_email,
        {
            "a@b.c": True,
            "@.": True,
            "a\n@b\n.": True,
            "a.b@c": False,
            "": False,
            None: None,
        },
    )
    assert_column_results(
        spark,
        to_bool,
        {
            "true": True,
            "FALSE": False,
            "yes": None,
            "1": None,
            " true": None,
            None: None,
        },
    )
    assert_column_results(
        spark, last_segment, {"a/b/c": "c", "a/": "", "abc": "unknown", None: "unknown"}
    )


def test_case_normalization_is_unicode_aware(spark):
    assert_column_results(spark, normal_id, {" prod-éß\xa0": "PROD-ÉSS", "i": "I"})
    assert_column_results(
        spark, normal_email, {"\tÅI@ПОЧТА.Example": "åi@почта.example"}
    )


def test_nan_is_not_a_positive_amount(spark):
    amounts = [0.01, math.inf, 0.0, -0.0, -1.0, math.nan]
    assert evaluate(spark, is_positive, amounts, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(spark, is_finite_positive, amounts, "double") == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_parse_timestamp_accepts_only_the_order_date_format(spark):
    invalid_dates = [
        "2026-02-29 00:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 00:00:60",
        "2026-01-01",
        "0000-01-01 0:0:0",
    ]
    invalid_dates += [
        "2026-1-1T0:0:0",
        "2026-1-1  0:0:0",
        "26-1-1 0:0:0",
        "2026-1-1 0:0:0.5",
        "2026-1-1 0:0:0\n",
    ]
    assert_column_results(
        spark,
        parse_timestamp,
        {"2024-2-29 3:4:5": datetime(2024, 2, 29, 3, 4, 5)}
        | dict.fromkeys(invalid_dates),
    )


def test_timestamps_are_converted_to_utc_and_truncated_to_microseconds(spark):
    shared_cases = {
        "2026-06-01T00:00:00.123456999Z": datetime(2026, 6, 1, 0, 0, 0, 123456),
        "2026-06-01t00:00:00.5z": datetime(2026, 6, 1, 0, 0, 0, 500000),
        "2026-06-01T00:00:00-05:30": datetime(2026, 6, 1, 5, 30),
        "1969-12-31T23:59:59.9999999Z": datetime(1969, 12, 31, 23, 59, 59, 999999),
        "2016-12-31T23:59:60Z": datetime(2017, 1, 1),
        "2017-01-01T00:59:60.25+01:00": datetime(2017, 1, 1, 0, 0, 0, 250000),
        "2026-06-01T00:00:00+19:00": datetime(2026, 5, 31, 5),
        "2026-06-01T00:00:00-23:59": datetime(2026, 6, 1, 23, 59),
        **dict.fromkeys(
            [
                "2026-06-01T10:00:60Z",
                "2026-06-01T00:00:00+24:00",
                "2026-06-01T24:00:00Z",
            ]
        ),
    } | dict.fromkeys(
        [
            "2026-06-31T00:00:00Z",
            "2026",
            "10:00:00",
            "now",
            "",
            "2026-06-01T00:00:00 UTC",
            None,
        ]
    )
    iso_only_cases = {
        "2026-06-01": datetime(2026, 6, 1),
        "2026-06-01 10:00:00": datetime(2026, 6, 1, 10),
        "2026-06-01T10:30+02": datetime(2026, 6, 1, 8, 30),
        "2026-06-01T10:30:00+0230": datetime(2026, 6, 1, 8),
        "20260601T000000Z": datetime(2026, 6, 1),
        "20260601T1030-0130": datetime(2026, 6, 1, 12),
        "2026-06-01T00:00:00,5Z": datetime(2026, 6, 1, 0, 0, 0, 500000),
    }
    assert_column_results(spark, iso_timestamp, shared_cases | iso_only_cases)
    assert_column_results(
        spark, rfc3339_timestamp, shared_cases | dict.fromkeys(iso_only_cases)
    )


def test_month_start_dates(spark):
    assert_column_results(
        spark, month_of, {datetime(2026, 2, 28, 23, 59): date(2026, 2, 1)}, "timestamp"
    )
    month_starts = get_month_starts(run_clock("2026-02-01T00:30+01:00"), 2)
    assert month_starts == [
        datetime(2025, 12, 1, tzinfo=timezone.utc),
        datetime(2026, 1, 1, tzinfo=timezone.utc),
    ]


def test_parse_document_requires_exactly_one_valid_json_value(spark):
    malformed = [
        "",
        " ",
        "{} x",
        "{}{}",
        "[1]]",
        "1 2",
        "1,2",
        "1]",
        "[1,]",
        "NaN",
        "{'a':1}",
        '{"a":01}',
        '"a',
        None,
    ]
    well_formed = ["null", "0", '""', " [] \r\n", '{"a":1,"a":2}']
    cases = dict.fromkeys(malformed, False) | dict.fromkeys(well_formed, True)
    assert_column_results(spark, lambda text: parse_document(text).isNotNull(), cases)


def test_is_empty_object_detects_delete_payloads(spark):
    assert_column_results(
        spark,
        is_empty_object,
        {"{}": True, " {\n} ": True, '{"fields":{}}': False, "{}x": False, None: False},
    )


@few_examples
@given(data=lists_of(json_data))
def test_canonical_json_ignores_spacing_key_order_and_escapes(spark, data):
    assert evaluate(
        spark, canonical, [json.dumps(value, indent=1) for value in data]
    ) == list(map(compact, data))


def test_canonical_json_uses_shortest_number_representation(spark):
    cases = {
        "12.0": "12",
        "1.50": "1.5",
        "1e2": "100",
        "1.2345678E7": "12345678",
        "-0.0": "0",
        "0e0": "0",
    }
    cases |= {
        "2.5e-4": "0.00025",
        "0.00000015": "1.5e-7",
        "-1E-7": "-1e-7",
        "1e21": "1e+21",
        '"1.0E2"': '"1.0E2"',
    }
    assert_column_results(
        spark, canonical, cases | {'{"a":[1e1,true]}': '{"a":[10,true]}'}
    )


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (
            documents.json_value,
            ["7", "7", "7.5", "true", None, None, None, "{}", "9223372036854775808"],
        ),
        (documents.json_string, [None, "7", None, None, None, None, None, "{}", None]),
        (documents.json_integer, [7, None, None, None, None, None, None, None, None]),
        (
            documents.json_number,
            [7.0, None, 7.5, None, None, None, None, None, 2.0**63],
        ),
    ],
)
def test_json_extractors_return_null_on_type_mismatch(spark, read, expected):
    texts = [
        json.dumps({"a": value})
        for value in [7, "7", 7.5, True, None, {}, [7], "{}", 2**63]
    ]
    assert (
        evaluate(spark, lambda text: read(parse_document(text), "$.a"), texts)
        == expected
    )


def test_multi_path_extraction_matches_strict_parser(spark):
    cases = {
        '{"a":{"x":"1"},"b":true}': ("1", "true"),
        '{"a":{"x":"[1]"},"b":[1]}': ("[1]", None),
        '{"a":"flat","b":"2"}': (None, "2"),
        '{"a":{"x":"1"},"a":{},"B":"2"}': (None, None),
        '{"b":"2"': (None, None),
        '{"b":"2"} x': (None, None),
        '{"b":"2"}}': (None, None),
        '{"b":"2"},"more":1': (None, None),
        '{"b":"2","c":NaN}': (None, None),
        '{"b":"2","c":"\t"}': (None, None),
        '{"b":"2","c":"\\x"}': (None, None),
        "{'b':'2'}": (None, None),
        '[{"b":"2"}]': (None, None),
        None: (None, None),
    }
    df = make_df(spark, "text string", [(text,) for text in cases]).repartition(1)
    assert (
        dict(with_json_values(df, "text", "found", x="$.a.x", b="$.b").collect())
        == cases
    )


def test_row_to_json_preserves_nulls_and_nan(spark):
    df = make_df(spark, "a string, b double", [(None, math.nan)])
    assert (
        df.select(documents.row_to_json(["a", "b"])).first()[0]
        == '{"a":null,"b":"NaN"}'
    )


def test_mask_email_preserves_only_the_domain(spark):
    cases = {
        "ada@example.com": "XXXXX@example.com",
        "a@b@C ": "XXXXX@C ",
        "plain": "XXXXX",
        "": "XXXXX",
        None: None,
    }
    assert_column_results(spark, mask_email, cases)


@few_examples
@given(data=lists_of(customer_data))
def test_redaction_matches_reference_implementation_and_is_idempotent(spark, data):
    redacted = evaluate(spark, redact, [json.dumps(value) for value in data])
    assert redacted == [compact(redact_parsed_json(value)) for value in data]
    assert evaluate(spark, redact, redacted) == redacted


def test_redacts_email_at_end_of_long_string(spark):
    notes = {"notes": 'word "quoted"\n' * 100_000 + "last@example.com"}
    suffixes = evaluate(
        spark, lambda text: right(redact(text), lit(21)), [json.dumps(notes)]
    )
    assert suffixes == ['\\nXXXXX@example.com"}']


def test_canonical_text_avoids_lossy_variant_conversion(spark):
    cases = {
        '{"\U0001f600": 1.50, "\uff21": 1e21}': '{"\uff21":1e+21,"\U0001f600":1.5}',
        r'{"\ud83d\ude00": 1, "\uff21": "\u001F"}': '{"\uff21":"\\u001f","\U0001f600":1}',
        "[1e400, -12.50E-400, 1e300]": "[1e+400,-1.25e-399,1e+300]",
        r'["\uD800", "\udc01"]': r'["\ud800","\udc01"]',
        r'"a\udc00"': r'"a\udc00"',
        "[1e400, NaN]": "[1e400, NaN]",
        None: None,
    }
    assert_column_results(spark, documents.canonical_text, cases)
