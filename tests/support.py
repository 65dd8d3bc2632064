"""Shared test data builders and assertion helpers. All names, addresses and phone numbers are synthetic."""

import itertools
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase
from hypothesis import settings as hypothesis_settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.sources.inputs import SCHEMAS
from cupel.storage.warehouse import Warehouse
from cupel.tables import Table

RUN_TIME = datetime(2026, 7, 1)
ABSENT = object()

# Each example is a Spark job over many values, so a few are enough and shrinking would take minutes.
few_examples = hypothesis_settings(
    max_examples=10, deadline=None, derandomize=True, phases=[Phase.generate]
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def parse_instant(text: str) -> datetime:
    """Parse ``MM-DD``, with an optional time of day, as a timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def document(
    name="Ada",
    email="ada@example.com",
    active=True,
    signup="2026-01-01T00:00:00Z",
    **texts,
) -> str:
    """Build a customer JSON document. Pass ``ABSENT`` to omit a field."""
    fields = {
        "name": ("stringValue", name),
        "email": ("stringValue", email),
        "active": ("booleanValue", active),
        "signup_date": ("timestampValue", signup),
        **{key: ("stringValue", text) for key, text in texts.items()},
    }
    return json.dumps(
        {
            "fields": {
                key: {kind: value}
                for key, (kind, value) in fields.items()
                if value is not ABSENT
            }
        }
    )


def make_event(
    customer_id: str,
    when: str,
    data=ABSENT,
    loaded: str | None = None,
    event_type="written",
    **fields,
) -> tuple:
    """Build a bronze customer event with the given ``data`` or a document built from ``fields``."""
    return (
        customer_id,
        event_type,
        parse_instant(when),
        document(**fields) if data is ABSENT else data,
        parse_instant(loaded or when),
    )


def make_order_line(
    order_id: str,
    customer_id="c1",
    product="p1",
    amount=10.0,
    date="2026-06-12 10:00:00",
    loaded="06-13",
) -> tuple:
    """Build a bronze order line."""
    return (
        order_id,
        customer_id,
        product,
        float(amount),
        date,
        parse_instant(loaded),
        None,
    )


def make_customer(
    customer_id: str,
    name="Ada",
    email="ada@example.com",
    active=True,
    signup="01-01",
    version="03-01",
) -> tuple:
    """Build a silver customer row."""
    return (
        customer_id,
        name,
        email,
        active,
        signup and parse_instant(signup),
        parse_instant(version),
    )


def make_order(
    order_id: str, customer_id="c1", product="P1", amount=10.0, when="03-02 10:00"
) -> tuple:
    """Build a silver order row."""
    return (
        order_id,
        customer_id,
        product,
        float(amount),
        when and parse_instant(when),
        parse_instant("04-01"),
    )


def make_arrow_table(schema: StructType | str, records: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(
        (StructType.fromDDL(schema) if isinstance(schema, str) else schema).toNullable()
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )


def make_df(
    spark: SparkSession, schema: StructType | str, records: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_inputs(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the input tables to a directory as Parquet files. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(data_dir)


def evaluate(
    spark: SparkSession, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(
        spark, f"n int, value {data_type}", list(enumerate(values))
    ).repartition(1)
    return [
        result
        for _, result in sorted(
            df.select("n", column_fn("value")).collect(), key=lambda row: row[0]
        )
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Compare rows as multisets. Doubles may differ by rounding error from summation order, and NaN equals NaN."""
    actual, expected = (
        rows(side) if isinstance(side, DataFrame) else sorted(side, key=_sort_key)
        for side in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_write(
    table: Table, on_write: int = 1, once_stored: bool = False
) -> Iterator[None]:
    """Inject a failure before the n-th write to a table (after it if ``once_stored``) and expect the block to raise."""
    original_write = Warehouse._write
    write_counter = itertools.count(1)

    def write_with_failure(warehouse: Warehouse, target: Table, *args):
        if target != table or next(write_counter) != on_write:
            return original_write(warehouse, target, *args)
        if once_stored:
            original_write(warehouse, target, *args)
        raise OSError("Stopped by the test")

    with mock.patch.object(Warehouse, "_write", write_with_failure), pytest.raises(
        Exception, match="Stopped by the test"
    ):
        yield


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares doubles last, as they may be inexact. Nulls sort first and NaN last."""
    ordered = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (
            (0,)
            if cell is None
            else (2,) if cell != cell else (1, type(cell).__name__, cell)
        )
        for cell in ordered
    ]
