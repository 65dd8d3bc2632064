"""Helpers for parsing JSON documents once into a variant and extracting values by path."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cupel.functions import stock_json
from cupel.functions.base import ColumnOrName, as_column, built_once, let

# Tokenizes compact JSON into keys (including the colon), strings, numbers and the text between them.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+":?|-?\d[\d.E-]*+|[^"\d-]++'

# Cases where ``to_json`` output differs from canonical JSON: floating-point numbers and hexadecimal escapes.
_NONCANONICAL_FLOAT_PATTERN = r"\.(?:\d++E|0(?!\d)|0{6})"
_UPPER_HEX_ESCAPE_PATTERN = r"\\u00[01][A-F]"

# A variant round trip may alter escaped unpaired surrogates, numbers outside the double range, and key order.
# Variants compare keys in UTF-16, which differs from code point order only when U+E000 to U+FFFF is involved.
_HIGH_HALF = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_HALF = r"\\u[dD][c-fC-F]"
_LOSSY_VARIANT_PATTERN = "|".join(
    [
        rf"{_HIGH_HALF}(?!{_LOW_HALF})",
        rf"{_LOW_HALF}(?<!{_HIGH_HALF}{_LOW_HALF})",
        r"\d[eE][+-]?\d{3,}+(?=\s*+(?:[,}\]]|\z))|\d{309}",
        r"\\u[eEfF]|[\uE000-\uFFFF]",
    ]
)

# Shorter text cannot hit Spark's parser limits on strings, keys, numbers or nesting depth.
_MAX_SAFE_JSON_LENGTH = 1000


@built_once
def parse_document(text: ColumnOrName) -> Column:
    """Parse the text into a variant, returning null unless it is exactly one well-formed JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash as a sentinel. The sentinel is the second element only if the text is one valid value.
    """
    sentinel = xxhash64(text)
    pair = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return let(
        pair,
        lambda arr: when(
            try_variant_get(arr, "$[1]", "bigint") == sentinel, json_member(arr, "$[0]")
        ),
    )


def is_json(text: ColumnOrName, document: ColumnOrName) -> Column:
    """Return whether the text is exactly one JSON value, given its ``parse_document`` result. Never null.

    Long text that Spark rejected is rechecked with Python's parser, as it may only have exceeded a parser limit.
    """
    parse_failed = as_column(document).isNull()
    fallback_text = when(
        parse_failed & (octet_length(text) > _MAX_SAFE_JSON_LENGTH), as_column(text)
    )
    return ~parse_failed | stock_json.is_well_formed(fallback_text).eqNullSafe(True)


def is_empty_object(text: ColumnOrName) -> Column:
    """Return whether the text is ``{}``, ignoring whitespace. Never null."""
    return coalesce(
        as_column(text).rlike(r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z"), lit(False)
    )


def json_member(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` as a variant, or null if it is missing."""
    return try_variant_get(document, path, "variant")


def json_entries(document: ColumnOrName, path: str = "$") -> Column:
    """Return the object at ``path`` as a map of variants, or null for any other type."""
    return try_variant_get(document, path, "map<string, variant>")


def json_elements(document: ColumnOrName, path: str = "$") -> Column:
    """Return the array at ``path`` as an array of variants, or null for any other type."""
    return try_variant_get(document, path, "array<variant>")


def json_value(document: ColumnOrName, path: str) -> Column:
    """Return the string, number or boolean at ``path`` as a string, or null for any other type."""
    return _get_typed_value(
        document, path, "string", lambda schema: ~schema.contains("<")
    )


def json_string(document: ColumnOrName, path: str) -> Column:
    """Return the string at ``path``, or null for any other type."""
    return _get_typed_value(document, path, "string", lambda schema: schema == "STRING")


def json_integer(document: ColumnOrName, path: str) -> Column:
    """Return the 64-bit integer at ``path``, or null for any other type, including ``1.0`` and ``"1"``."""
    return _get_typed_value(document, path, "bigint", lambda schema: schema == "BIGINT")


def json_number(document: ColumnOrName, path: str) -> Column:
    """Return the number at ``path`` as a double, or null for any other type."""
    return _get_typed_value(
        document,
        path,
        "double",
        lambda schema: schema.rlike("^(BIGINT|DECIMAL|DOUBLE)"),
    )


def canonical_json(document: ColumnOrName) -> Column:
    """Serialize a variant to canonical JSON, suitable for use as a key.

    The output is compact, with sorted keys, numbers in their shortest form and minimal escaping.
    """

    def normalize(text: Column) -> Column:
        return when(
            text.rlike(f"{_NONCANONICAL_FLOAT_PATTERN}|{_UPPER_HEX_ESCAPE_PATTERN}"),
            rewrite_tokens(text, _canonicalize_token),
        ).otherwise(text)

    return let(to_json(document), normalize)


@built_once
def canonical_text(text: ColumnOrName) -> Column:
    """Convert JSON text to the ``canonical_json`` format. Malformed text is returned unchanged."""
    return coalesce(
        canonicalize_if_lossy(text), canonical_json(parse_document(text)), text
    )


def canonicalize_if_lossy(
    text: ColumnOrName, transform: Callable[[object], object] | None = None
) -> Column:
    """Canonicalize with Python's parser in the rare case that a variant could alter the JSON; otherwise return null."""
    return stock_json.canonicalize(
        when(as_column(text).rlike(_LOSSY_VARIANT_PATTERN), as_column(text)), transform
    )


def row_to_json(columns: Sequence[str]) -> Column:
    """Serialize the given columns to a JSON object. Nulls are included, and NaN becomes the string ``NaN``."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def replace_json_member(document: Column, keys: Sequence[str], value: Column) -> Column:
    """Replace the member at the nested path ``keys`` with ``value``. The path must exist."""
    if not keys:
        return value.cast("variant")

    def replace(key: Column, member: Column) -> Column:
        return when(
            key == keys[0], replace_json_member(member, keys[1:], value)
        ).otherwise(member)

    return to_variant_object(transform_values(json_entries(document), replace))


def rewrite_matches(
    text: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply ``rewrite`` to each match of ``pattern`` and concatenate the results. Matches must cover the whole text."""
    return array_join(
        F.transform(regexp_extract_all(text, lit(pattern), 0), rewrite), ""
    )


def rewrite_tokens(compact_json: Column, rewrite: Callable[[Column], Column]) -> Column:
    """Apply ``rewrite`` to each token of compact JSON. Only string value tokens end in a quote."""
    return rewrite_matches(compact_json, _JSON_TOKEN_PATTERN, rewrite)


def _get_typed_value(
    document: ColumnOrName,
    path: str,
    as_type: str,
    type_check: Callable[[Column], Column],
) -> Column:
    schema = schema_of_variant(json_member(document, path))
    return when(type_check(schema), try_variant_get(document, path, as_type))


def _canonicalize_token(token: Column) -> Column:
    """Format a token per RFC 8785: lowercase escapes, and exponents only for magnitudes < 1e-6 or >= 1e21."""

    def lowercase_hex_escape(segment: Column) -> Column:
        return when(segment.startswith("\\u"), lower(segment)).otherwise(segment)

    magnitude = F.abs(token.try_cast("double"))
    decimal_form = to_json(token.try_cast("decimal(38, 16)").cast("variant"))
    high_scale_form = to_json(token.try_cast("decimal(38, 30)").cast("variant"))
    scientific_form = regexp_replace(
        token.try_cast("double").cast("string"), r"(?:\.0)?E", "e"
    )
    return (
        when(
            token.startswith('"'),
            rewrite_matches(token, r"\\u....|\\.|[^\\]++", lowercase_hex_escape),
        )
        .when(~token.rlike(_NONCANONICAL_FLOAT_PATTERN), token)
        .when(magnitude >= 1e21, F.replace(scientific_form, lit("e"), lit("e+")))
        .when((magnitude >= 1) | (magnitude == 0), decimal_form)
        .when(magnitude >= 1e-6, high_scale_form)
        .otherwise(scientific_form)
    )
