"""Fallback to Python's JSON parser for the rare input that Spark rejects or would alter. Nulls are preserved."""

import json
import math
import re
import sys
from collections.abc import Callable
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


class _CanonicalNumber(str):
    """The canonical string representation of a JSON number."""


def is_well_formed(text: Column) -> Column:
    """Return whether the text is a single JSON value. Input nested too deeply to parse is assumed valid."""

    def validate(text: str) -> bool:
        try:
            json.loads(
                text, parse_int=str, parse_float=str, parse_constant=_reject_constant
            )
        except (ValueError, RecursionError) as error:
            return isinstance(error, RecursionError)
        return True

    def validate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [None if text is None else validate(text) for text in texts.to_pylist()],
            pa.bool_(),
        )

    return arrow_udf(validate_batch, "boolean")(text)


def canonicalize(
    text: Column, transform: Callable[[object], object] | None = None
) -> Column:
    """Losslessly convert the text to canonical JSON with keys in code point order. Return null if parsing fails.

    ``transform`` can modify the parsed value before serialization. It receives numbers as a subclass of ``str``.
    """

    def normalize(text: str) -> str | None:
        try:
            value = json.loads(
                text,
                parse_int=_parse_int,
                parse_float=_parse_float,
                parse_constant=_reject_constant,
            )
            return _written(transform(value) if transform else value)
        except (ValueError, ArithmeticError, RecursionError):
            return None

    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [None if text is None else normalize(text) for text in texts.to_pylist()],
            pa.string(),
        )

    return arrow_udf(normalize_batch, "string")(text)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_int(digits: str) -> _CanonicalNumber:
    return _CanonicalNumber("0" if digits == "-0" else digits)


def _parse_float(digits: str) -> _CanonicalNumber:
    """Return the shortest representation of the nearest double, keeping full precision on overflow or underflow."""
    value = float(digits)
    sign, coefficient, exponent = Decimal(
        repr(value) if math.isfinite(value) and value else digits
    ).as_tuple()
    significant_digits = "".join(map(str, coefficient)).rstrip("0")
    if not significant_digits:
        return _CanonicalNumber("0")
    number = Decimal(
        f"{'-' * sign}{significant_digits}e{exponent + len(coefficient) - len(significant_digits)}"
    )
    return _CanonicalNumber(
        format(number, "f" if -6 <= number.adjusted() < 21 else "e")
    )


def _written(value: object) -> str:
    match value:
        case _CanonicalNumber():
            return value
        case dict():
            return (
                "{"
                + ",".join(
                    [f"{_written(key)}:{_written(value[key])}" for key in sorted(value)]
                )
                + "}"
            )
        case list():
            return "[" + ",".join([_written(element) for element in value]) + "]"
    # Unpaired surrogates cannot be encoded in UTF-8, so keep them escaped.
    return re.sub(
        "[\ud800-\udfff]",
        lambda m: f"\\u{ord(m[0]):x}",
        json.dumps(value, ensure_ascii=False),
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
