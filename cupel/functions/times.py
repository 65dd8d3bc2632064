"""Timestamp parsing and formatting. Unparseable text returns null. The session time zone is UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    pmod,
    regexp_replace,
    rpad,
    split,
    timestamp_micros,
    to_date,
    trunc,
    unix_seconds,
    when,
    zeroifnull,
)

from cupel.functions.base import ColumnOrName, as_column, built_once, let

# A cast validates calendar dates but accepts many formats, such as a bare year. These patterns enforce the format.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_RFC_3339 = _DATE_PATTERN + r"[Tt]\d\d:\d\d:\d\d(?:\.\d+)?(?:[Zz]|[+-]\d\d:\d\d)\z"
_ISO_OFFSET = r"(?:[Zz]|[+-]\d\d(?::?\d\d)?)"
_ISO_8601 = (
    _DATE_PATTERN + rf"(?:[Tt ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?{_ISO_OFFSET}?)?\z"
)
_ISO_BASIC = rf"^(?!0000)\d{{8}}[Tt]\d{{4}}(?:\d\d(?:[.,]\d+)?)?{_ISO_OFFSET}?\z"
_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"

# Captures the components of these formats: year, month, day, hour, minute, second, fraction and UTC offset.
_TIMESTAMP_PARTS_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d).(\d\d):?(\d\d):?(\d\d|)[.,]?(\d*)[Zz]?([+-]?)(\d\d|):?(\d\d|)\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``year-month-day hour:minute:second``. All fields except the year may be a single digit."""
    text = as_column(text)
    return when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp"))


@built_once
def rfc3339_timestamp(text: ColumnOrName) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds. Seconds and an offset are required."""
    text = as_column(text)
    return when(text.rlike(_RFC_3339), _to_timestamp(text))


@built_once
def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds. The offset, seconds and time of day are optional."""
    text = as_column(text)
    return when(text.rlike(f"{_ISO_8601}|{_ISO_BASIC}"), _to_timestamp(text))


def month_of(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(day), "month")


def _to_timestamp(text: Column) -> Column:
    """Cast the text to a timestamp, falling back to building one from its components.

    A cast rejects the ISO basic format, lowercase letters, decimal commas, offsets beyond 18 hours and leap
    seconds. A leap second (23:59:60 UTC) is parsed as the first second of the next day.
    """

    def build_timestamp(parts: Column) -> Column:
        second, tz_hours, tz_minutes = (
            zeroifnull(get(parts, i).try_cast("bigint")) for i in (1, 4, 5)
        )
        offset_seconds = when(get(parts, 3) == "-", -60).otherwise(60) * (
            60 * tz_hours + tz_minutes
        )
        minute_start = (
            unix_seconds(get(parts, 0).try_cast("timestamp")) - offset_seconds
        )
        is_leap = (second == 60) & (pmod(minute_start, 86_400) == 86_340)
        micros = (minute_start + second) * 10**6 + rpad(
            get(parts, 2), 6, "0"
        ).try_cast("bigint")
        return when(
            ((second < 60) | is_leap) & (tz_hours < 24) & (tz_minutes < 60),
            timestamp_micros(micros),
        )

    parts = split(
        regexp_replace(
            text, _TIMESTAMP_PARTS_PATTERN, "$1-$2-$3 $4:$5:00|$6|$7|$8|$9|$10"
        ),
        r"\|",
    )
    return coalesce(text.try_cast("timestamp"), let(parts, build_timestamp))
