"""Fetch a DataFrame of URLs in parallel on the executors."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple
from urllib import error, parse, request

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

TIMEOUT_SECONDS = 10

_RESPONSE_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status_code": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)

# Cap the output batch size so a task never buffers the response bodies of an entire input batch.
_RESPONSES_PER_BATCH = 256


class Response(NamedTuple):
    """The result of one request. If no response was received, ``error`` is set and ``status_code`` is None."""

    fetched_at: datetime
    status_code: int | None = None
    body: str | None = None
    error: str | None = None


Transport = Callable[[dict, float], Response]


def http_get(row: dict, timeout: float) -> Response:
    """Send one GET request to ``row["url"]``. HTTP error statuses are returned, not raised."""
    if parse.urlsplit(row["url"]).scheme not in ("http", "https"):
        raise ValueError("Only http and https addresses are fetched")
    started_at = datetime.now(timezone.utc)
    try:
        resp = request.urlopen(
            request.Request(row["url"], headers={"Accept": "application/json"}),
            timeout=timeout,
        )
    except error.HTTPError as http_error:
        resp = http_error
    with resp:
        raw_body = resp.read()
    try:
        return Response(
            started_at,
            resp.status,
            raw_body.decode(resp.headers.get_content_charset("utf-8")),
        )
    except (UnicodeDecodeError, LookupError) as exc:
        return Response(started_at, resp.status, error=f"Unreadable body: {exc}")


def recorded(row: dict, timeout: float) -> Response:
    """Replay the ``fetched_at``, ``status_code`` and ``body`` recorded in the row, without a network call."""
    if row["status_code"] is None:
        return Response(
            row["fetched_at"], error=f"No response within {timeout} seconds"
        )
    return Response(row["fetched_at"], row["status_code"], row["body"])


def fetch_json(
    requests_df: DataFrame,
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
    max_connections: int = 8,
) -> DataFrame:
    """Send one request per ``(request_id, url)`` row, with up to ``max_connections`` concurrent requests per task.

    Failed requests are not retried and do not fail the job; they produce a row with ``error`` set. The result
    is lazy, so materialize it before reuse, or every action will fetch the URLs again.
    """

    def fetch_row(row: dict) -> dict:
        try:
            response = transport(row, timeout)
        except (OSError, HTTPException, ValueError) as exc:
            response = Response(
                datetime.now(timezone.utc), error=f"{type(exc).__name__}: {exc}"
            )
        return {
            "request_id": row["request_id"],
            "url": row["url"],
            **response._asdict(),
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    rows = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(fetch_row, rows)), _RESPONSE_SCHEMA
                    )

    return requests_df.mapInArrow(fetch_partition, from_arrow_schema(_RESPONSE_SCHEMA))


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
