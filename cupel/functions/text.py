"""Text normalization and validation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    substring,
    substring_index,
    upper,
    when,
)

from cupel.functions.base import ColumnOrName, as_column, built_once

# Matches leading and trailing characters with the Unicode White_Space property.
_TRIM_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"

# LIKE pattern for a valid email address: an '@' followed somewhere by a dot.
EMAIL_LIKE_PATTERN = "%@%.%"

# Placeholder for an id or type missing from a change event.
UNKNOWN = "unknown"


@built_once
def trim_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only spaces.

    Most text starts and ends with visible ASCII, so a fast path skips the much slower regex.
    """
    text = as_column(text)
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(regexp_replace(text, _TRIM_PATTERN, ""))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace. Never null."""
    return coalesce(trim_text(text) == "", lit(True))


def normal_id(text: ColumnOrName) -> Column:
    """Normalize an order or product id for the silver layer by trimming and uppercasing it."""
    return upper(trim_text(text))


def normal_email(text: ColumnOrName) -> Column:
    """Normalize an email address for the silver layer by trimming and lowercasing it."""
    return lower(trim_text(text))


def is_email(text: ColumnOrName) -> Column:
    """Return whether the text matches the email pattern, or null for null input."""
    return as_column(text).like(EMAIL_LIKE_PATTERN)


@built_once
def to_bool(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, else return null. A cast would also accept ``yes`` and ``1``."""
    return when(lower(text) == "true", True).when(lower(text) == "false", False)


def last_segment(path: ColumnOrName) -> Column:
    """Return the text after the last slash, or ``unknown`` if the path is null or has no slash."""
    path = as_column(path)
    return when(path.contains("/"), substring_index(path, "/", -1)).otherwise(UNKNOWN)
