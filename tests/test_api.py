"""Tests for API fetching and the landing zone. URLs and responses are synthetic, and no network is used."""

import io
from email.message import Message
from pathlib import Path
from urllib import error, request, response

import pyarrow.parquet as pq
import pytest

from cupel.plans import api_users_sql
from cupel.plans.api_users import (
    fetch_api_endpoints,
    land_api_responses,
    get_user_landing_zone,
)
from cupel.plans.workflows import orchestrated_run
from cupel.sources.http import Response, fetch_json, http_get
from cupel.tables import FAILED_REQUESTS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    parse_instant,
    make_df,
    rows,
    values,
    write_inputs,
)

URL = "https://directory.example/users"


def test_landing_preserves_earlier_runs_without_duplicates(
    spark, tmp_path, root, warehouse
):
    body = '[\r\n  "é\\u00e9"\n]\n'
    first_batch = [
        (1, URL, parse_instant("06-01 23:59:59.9"), 200, body),
        (2, URL, parse_instant("06-01"), 503, "{}"),
    ]
    second_batch = first_batch + [
        (3, URL, parse_instant("06-01 23:59:59"), 200, body),
        (4, URL, parse_instant("06-02"), 200, "[]"),
    ]
    land_api_responses(
        spark, write_inputs(tmp_path / "first", api_responses=first_batch), root
    )
    land_api_responses(
        spark, write_inputs(tmp_path / "later", api_responses=second_batch), root
    )

    landing_name = "users/ingested_at=20260601/users_20260601_235959.json"
    assert rows(
        get_user_landing_zone(warehouse).read(), "request_id", "landing_name", "body"
    ) == [
        (1, landing_name, body),
        (3, landing_name, body),
        (4, "users/ingested_at=20260602/users_20260602_000000.json", "[]"),
    ]
    partitions = sorted(
        path.name for path in Path(root, "landing/users").glob("ingested_at=*")
    )
    assert partitions == ["ingested_at=20260601", "ingested_at=20260602"]
    assert rows(warehouse.read(FAILED_REQUESTS), "request_id", "outcome") == [
        (2, "http_error")
    ]


def test_uncommitted_files_from_killed_run_are_not_published(
    spark, tmp_path, root, warehouse
):
    uncommitted_dir = Path(
        root, "landing/users/_temporary/0/task_0_0000_m_000000/ingested_at=20260601"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("request_id long", [(1,)]), uncommitted_dir / "part-0.parquet"
    )
    land_api_responses(
        spark,
        write_inputs(
            tmp_path / "in", api_responses=[(1, URL, parse_instant("06-01"), 200, "[]")]
        ),
        root,
    )
    assert rows(get_user_landing_zone(warehouse).read(), "request_id", "body") == [
        (1, "[]")
    ]


def test_fetching_recorded_responses_matches_direct_landing(spark, tiny_dir):
    fetched_df = fetch_api_endpoints(spark, tiny_dir).select(
        "request_id", "outcome", "landing_name"
    )
    expected_sql = f"SELECT {', '.join(fetched_df.columns)} FROM ({api_users_sql.LANDED_RESPONSES})"
    assert_matches_sql(fetched_df, tiny_dir, expected_sql)


def test_each_request_is_sent_once_with_ten_second_timeout_and_no_retry(
    spark, tmp_path
):
    call_log_path = str(tmp_path / "calls")
    fetched_at = parse_instant("06-01")

    def fake_transport(row, timeout):
        with open(call_log_path, "a") as log:
            log.write(f"{row['request_id']} {timeout}\n")
        if row["request_id"] == 1:
            raise TimeoutError("timed out")
        return Response(fetched_at, 200, "[]")

    input_dir = write_inputs(
        tmp_path / "inputs",
        api_responses=[
            (request_id, URL, fetched_at, None, None) for request_id in (1, 2)
        ],
    )
    report_df = fetch_api_endpoints(spark, input_dir, transport=fake_transport)
    assert rows(report_df, "request_id", "outcome", "error") == [
        (1, "no_response", "TimeoutError: timed out"),
        (2, "landed", None),
    ]
    assert sorted(Path(call_log_path).read_text().splitlines()) == ["1 10", "2 10"]


def test_non_http_urls_are_rejected(spark):
    requests_df = make_df(
        spark,
        "request_id long, url string",
        [(1, "file:///etc/hostname"), (2, "no address")],
    )
    assert (
        values(fetch_json(requests_df), "error")
        == ["ValueError: Only http and https addresses are fetched"] * 2
    )


@pytest.mark.parametrize(
    ("status", "sent", "body"),
    [(200, '["é"]'.encode(), '["é"]'), (404, b"{}", "{}"), (200, b"\xff", None)],
)
def test_http_get_returns_status_and_body_for_any_response(
    monkeypatch, status, sent, body
):
    def fake_urlopen(http_request, timeout):
        assert (http_request.full_url, timeout) == (URL, 10)
        if status >= 400:
            raise error.HTTPError(URL, status, "Refused", Message(), io.BytesIO(sent))
        return response.addinfourl(io.BytesIO(sent), Message(), URL, status)

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    http_response = http_get({"url": URL}, 10)
    assert (http_response.status_code, http_response.body) == (status, body)


@pytest.mark.parametrize("job", [fetch_api_endpoints, orchestrated_run])
def test_each_repeated_fetch_is_landed_or_logged_as_failed(
    spark, tmp_path, root, warehouse, job
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        api_responses=[(1, URL, parse_instant("06-01"), None, None)],
    )
    for fetched_at, *response_args in [
        ("06-02", 200, "[1]"),
        ("06-02 01:00", 200, "[2]"),
        ("06-03", 503),
    ]:
        http_response = Response(parse_instant(fetched_at), *response_args)
        job(spark, input_dir, root, transport=lambda *_: http_response)
    assert values(get_user_landing_zone(warehouse).read(), "body") == ["[1]", "[2]"]
    assert rows(warehouse.read(FAILED_REQUESTS), "fetched_at", "outcome") == [
        (parse_instant("06-03"), "http_error")
    ]


def test_landing_does_not_read_other_date_partitions(spark, tmp_path, root):
    land_api_responses(
        spark,
        write_inputs(
            tmp_path / "a", api_responses=[(1, URL, parse_instant("06-01"), 200, "[]")]
        ),
        root,
    )
    (previous_day_file,) = Path(root).glob("landing/users/*/*.parquet")
    previous_day_file.write_text("deliberately corrupted for the test")
    next_day_dir = write_inputs(
        tmp_path / "b", api_responses=[(2, URL, parse_instant("06-02"), 200, "[]")]
    )
    assert values(land_api_responses(spark, next_day_dir, root), "outcome") == [
        "landed"
    ]


def test_json_exceeding_spark_parser_limits_is_landed_without_truncation(
    spark, tmp_path
):
    bodies = [
        "[" * 1500 + "]" * 1500,
        "1" * 5000,
        f'{{"{"k" * 50_001}":1}}',
        f'"{"s" * 20_000_001}"',
    ]
    responses = [
        (request_id, URL, parse_instant("06-01"), 200, body)
        for request_id, body in enumerate([*bodies, "1" * 5000 + "x"])
    ]
    report_df = land_api_responses(
        spark, write_inputs(tmp_path, api_responses=responses)
    )
    report_rows = rows(report_df.selectExpr("request_id", "outcome", "length(body)"))
    assert [row[1:] for row in report_rows] == [
        *(("landed", len(body)) for body in bodies),
        ("bad_json", None),
    ]
