"""Extraction of scalar values from a column of JSON documents."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from cupel.functions.base import built_once, let
from cupel.functions.documents import json_value, parse_document

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def with_json_values(df: DataFrame, text: str, into: str, /, **paths: str) -> DataFrame:
    """Add a struct column ``into`` holding the ``json_value`` at each of the dotted ``paths`` in column ``text``.

    ``from_json`` is several times faster than variant parsing, but it returns objects as strings and partial results
    for malformed documents. Its result is used only when neither occurs; the few remaining documents fall back to
    variant parsing. As in ``parse_document``, a hash of the text is appended as a sentinel to detect trailing content.
    """
    parsed, validated = _parse_and_validate(text, into, **paths)
    return df.withColumn(into, parsed).withColumn(into, validated)


@built_once
def _parse_and_validate(text: str, into: str, /, **paths: str) -> tuple[Column, Column]:
    keys = {name: path.split(".")[1:] for name, path in paths.items()}
    element_type = _build_schema_from_paths(list(keys.values())).add("_seal", "long")
    schema = StructType().add("pair", ArrayType(element_type)).add("flaw", "string")
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit('{"pair":['), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]}")
    )

    document = get(f"{into}.pair", 0)
    trailer = get(f"{into}.pair", 1)
    extracted = {
        name: reduce(lambda parent, key: parent[key], path, document)
        for name, path in keys.items()
    }
    can_use_fast_path = (trailer["_seal"] == sentinel) & col(f"{into}.flaw").isNull()
    for value in extracted.values():
        can_use_fast_path &= ~(
            value.startswith("{") | value.startswith("[")
        ).eqNullSafe(True)

    def extract_from_variant(parsed: Column) -> Column:
        return struct(
            *(json_value(parsed, path).alias(name) for name, path in paths.items())
        )

    fast_result = struct(*(value.alias(name) for name, value in extracted.items()))
    validated = when(can_use_fast_path, fast_result).otherwise(
        let(parse_document(text), extract_from_variant)
    )
    return from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), validated


def _build_schema_from_paths(paths: list[list[str]]) -> DataType:
    """Build a nested struct schema with a string leaf field for each path."""
    names = dict.fromkeys(path[0] for path in paths if path)
    fields = [
        StructField(
            name,
            _build_schema_from_paths([path[1:] for path in paths if path[0] == name]),
        )
        for name in names
    ]
    return StructType(fields) if fields else StringType()
