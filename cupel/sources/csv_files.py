"""Strict CSV parsing: a fixed schema, one header line, one record per line, and all-or-nothing file loads.

Spark's CSV parser tolerates unclosed quotes and padded numbers, and validates only the columns that a query
uses. Instead, every line is matched against a regex built from the schema and split by the same rules.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    length,
    lit,
    nullifzero,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cupel.functions.base import ColumnOrName, as_column, let
from cupel.functions.text import to_bool, trim_text
from cupel.functions.times import parse_timestamp
from cupel.operators.joins import find_orphans
from cupel.operators.reuse import with_computed

LOADED = "loaded"
FAILED = "failed"
IGNORED = "ignored"

_NUMBER = r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN)"
_QUOTED_TEXT = r'"(?:[^"]++|"")++"'
_UNQUOTED_TEXT = r'[^",]++(?:"[^",]*+"[^",]*+)*+'

# Parsers for types other than string and double. A field that parses to null makes its line invalid.
_FIELD_PARSERS: dict[DataType, Callable[[Column], Column]] = {
    IntegerType(): lambda text: when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("int")),
    LongType(): lambda text: when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint")),
    BooleanType(): to_bool,
    DateType(): lambda text: when(
        text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast("date")
    ),
    TimestampType(): lambda text: parse_timestamp(trim_text(text)),
}


class CsvLayout(NamedTuple):
    """The path prefix, suffix and schema of a type of CSV upload. Fields are positional and all required.

    Supported field types are string, double, integer, long, boolean, date and timestamp.
    """

    prefix: str
    suffix: str
    schema: StructType

    def owns(self, file_name: ColumnOrName) -> Column:
        """Return whether the file name matches this layout. Matching is case-sensitive and includes subdirectories."""
        return as_column(file_name).startswith(self.prefix) & as_column(
            file_name
        ).endswith(self.suffix)

    def accepts(self, line: ColumnOrName) -> Column:
        """Return whether a line has balanced quotes and exactly the schema's fields, all non-empty and well typed."""
        data_types = [field.dataType for field in self.schema]
        number_pattern = f'(?:{_NUMBER}|"{_NUMBER}")'
        text_pattern = f"(?:{_UNQUOTED_TEXT}|{_QUOTED_TEXT})"
        line_pattern = ",".join(
            number_pattern if data_type == DoubleType() else text_pattern
            for data_type in data_types
        )
        matches_pattern = as_column(line).rlike(rf"^{line_pattern}\z")
        if not (
            indices_to_parse := [
                i
                for i, data_type in enumerate(data_types)
                if data_type in _FIELD_PARSERS
            ]
        ):
            return matches_pattern

        def all_parseable(fields: Column) -> Column:
            return array_min(
                array(
                    *(
                        _parse_field(get(fields, i), data_types[i]).isNotNull()
                        for i in indices_to_parse
                    )
                )
            )

        return matches_pattern & let(_fields(as_column(line)), all_parseable)

    def parse(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse the validated ``line`` column, returning ``passthrough_cols`` followed by the schema's fields."""
        parsed_cols = (
            _parse_field(get("_fields", i), field.dataType).alias(field.name)
            for i, field in enumerate(self.schema)
        )
        return with_computed(lines, _fields=_fields(col("line"))).select(
            *passthrough_cols, *parsed_cols
        )


def validate_uploads(uploads: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate uploads given as one row per file, with its ``object_name`` and full ``content``.

    The content is replaced by ``outcome``, ``first_bad_line``, ``rows_loaded`` and, for a loaded file,
    its data ``lines``. Each file is validated within its own row, so no shuffle is needed.
    """
    matches_layout = layout.owns("object_name")
    with_lines = with_computed(
        uploads,
        lines=when(matches_layout, split(coalesce("content", lit("")), r"\r?\n")),
    )
    invalid_flags = transform(
        "lines", lambda line, index: (index > 0) & (line != "") & ~layout.accepts(line)
    )
    validated = with_computed(
        with_lines.drop("content"), first_bad_line=array_position(invalid_flags, True)
    )

    is_valid = col("first_bad_line") == 0
    return validated.withColumns(
        {
            "outcome": when(~matches_layout, IGNORED)
            .when(is_valid, LOADED)
            .otherwise(FAILED),
            "lines": when(
                is_valid, array_remove(F.slice("lines", 2, array_size("lines")), "")
            ),
            "first_bad_line": nullifzero("first_bad_line"),
        }
    ).withColumn("rows_loaded", zeroifnull(array_size("lines")).cast("bigint"))


def parse_upload_records(validated: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse records from the uploads that passed ``validate_uploads``, keeping their ``upload_id``."""
    return layout.parse(
        validated.select("upload_id", explode("lines").alias("line")), "upload_id"
    )


def failed_files(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return ``(file, bad_lines)`` for each file with at least one invalid data line."""
    return (
        lines.filter(~layout.accepts("line"))
        .groupBy("file")
        .agg(count("*").alias("bad_lines"))
    )


def parse_file_records(
    lines: DataFrame, failed_files: DataFrame, layout: CsvLayout
) -> DataFrame:
    """Parse records from all files except ``failed_files``, keeping the ``file`` column."""
    return layout.parse(
        find_orphans(lines, failed_files, "file", few_parents=True), "file"
    )


def _fields(line: Column) -> Column:
    """Split a well-formed line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    quote_aware_split = transform(
        regexp_extract_all(line, lit(f"{_QUOTED_TEXT}|[^,]++"), 0), unquote
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _parse_field(text: Column, data_type: DataType) -> Column:
    if data_type in (StringType(), DoubleType()):
        return text.try_cast(data_type)
    if data_type not in _FIELD_PARSERS:
        raise ValueError(f"CSV fields cannot be of type {data_type.simpleString()}")
    return _FIELD_PARSERS[data_type](text)
