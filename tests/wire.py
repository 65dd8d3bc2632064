"""Reference protobuf encoder and decoder for change messages, independent of the library implementation."""

import json
import math
import re
import struct
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

EPOCH = datetime(1970, 1, 1)


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, payload: int | float | bytes) -> bytes:
    if isinstance(payload, bytes):
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )
    if isinstance(payload, float):
        return encode_varint(field_number << 3 | 1) + struct.pack("<d", payload)
    return encode_varint(field_number << 3) + encode_varint(payload)


def encode_value(value: dict) -> bytes:
    match value:
        case {"booleanValue": flag}:
            return field(1, int(flag))
        case {"integerValue": digits}:
            return field(2, int(digits))
        case {"doubleValue": number}:
            return field(3, float(number))
        case {"mapValue": payload}:
            return field(6, encode_fields(1, payload.get("fields", {})))
        case {"arrayValue": payload}:
            return field(
                9,
                b"".join(
                    field(1, encode_value(element))
                    for element in payload.get("values", [])
                ),
            )
        case {"timestampValue": text}:
            datetime_part, _, fraction = text.removesuffix("Z").partition(".")
            seconds = (datetime.fromisoformat(datetime_part) - EPOCH) // timedelta(
                seconds=1
            )
            return field(10, field(1, seconds) + field(2, int(fraction.ljust(9, "0"))))
        case {"nullValue": None}:
            return field(11, 0)
        case {"stringValue": text}:
            return field(17, text.encode())
    return b""


def encode_fields(field_number: int, fields: dict) -> bytes:
    entries = (
        field(1, key.encode()) + field(2, encode_value(value))
        for key, value in fields.items()
    )
    return b"".join(field(field_number, entry) for entry in entries)


def encode_change(new: dict | None = None, old: dict | None = None) -> bytes:
    return b"".join(
        field(field_number, encode_fields(2, document))
        for field_number, document in ((1, new), (2, old))
        if document is not None
    )


def split(message: bytes) -> list[tuple]:
    """Parse a message into ``(field_number, payload)`` pairs. Raise ``IndexError`` if it is truncated."""
    remaining = list(reversed(message))

    def read_varint() -> int:
        byte = remaining.pop()
        return byte if byte < 128 else byte & 127 | read_varint() << 7

    fields = []
    while remaining:
        field_number, wire_type = divmod(read_varint(), 8)
        fields.append(
            (
                field_number,
                (
                    read_varint()
                    if wire_type == 0
                    else bytes(
                        remaining.pop()
                        for _ in range(8 if wire_type == 1 else read_varint())
                    )
                ),
            )
        )
    return fields


def decode_value(message: bytes) -> dict:
    match split(message):
        case [(1, flag)]:
            return {"booleanValue": bool(flag)}
        case [(2, number)]:
            return {"integerValue": str(_to_signed_int64(number))}
        case [(3, raw_bytes)]:
            (number,) = struct.unpack("<d", raw_bytes)
            if not math.isfinite(number):
                return {"doubleValue": json.dumps(number)}
            return {
                "doubleValue": (
                    int(number)
                    if number.is_integer() and abs(number) < 1e21
                    else number
                )
            }
        case [(6, payload)]:
            return {
                "mapValue": {"fields": decode_fields(1, payload)} if payload else {}
            }
        case [(9, payload)]:
            elements = [decode_value(element) for _, element in split(payload)]
            return {"arrayValue": {"values": elements} if elements else {}}
        case [(10, payload)]:
            parts = dict(split(payload))
            nanos = f"{parts.get(2, 0):09d}"
            precision = next(
                digits for digits in (0, 3, 6, 9) if not nanos[digits:].strip("0")
            )
            datetime_part = (
                EPOCH + timedelta(seconds=_to_signed_int64(parts.get(1, 0)))
            ).isoformat()
            return {
                "timestampValue": f"{datetime_part}.{nanos[:precision]}".rstrip(".")
                + "Z"
            }
        case [(11, _)]:
            return {"nullValue": None}
        case [(17, text)]:
            return {"stringValue": text.decode()}
    return {}


def decode_fields(field_number: int, message: bytes) -> dict:
    entries = (
        dict(split(payload))
        for number, payload in split(message)
        if number == field_number
    )
    return {entry[1].decode(): decode_value(entry[2]) for entry in entries}


def decode_change(message: bytes | None) -> tuple[dict | None, dict | None] | None:
    """Return the fields of the new and old documents, or None if the message is missing or truncated."""
    if message is None:
        return None
    try:
        documents = dict(split(message))
        return tuple(
            (
                decode_fields(2, documents[field_number])
                if field_number in documents
                else None
            )
            for field_number in (1, 2)
        )
    except IndexError:
        return None


class Delivery(NamedTuple):
    """A change feed row. The defaults form a synthetic record that passes bronze validation."""

    event_id: str
    db_name: str | None = "(default)"
    subject: str | None = "documents/customers/c1"
    event_type: str | None = "written"
    event_time: str | None = "2026-06-01T10:00:00.123456789+02:00"
    message: bytes | None = encode_change({"name": {"stringValue": "a"}})

    def instant(self) -> datetime | None:
        try:
            parsed_time = datetime.fromisoformat(self.event_time or "")
        except ValueError:
            return None
        return parsed_time.tzinfo and parsed_time.astimezone(timezone.utc).replace(
            tzinfo=None
        )

    def envelope(self) -> tuple[str, str]:
        document_id = (
            self.subject.rpartition("/")[2]
            if "/" in (self.subject or "")
            else "unknown"
        )
        return document_id, "unknown" if self.event_type is None else self.event_type

    def outcome(self) -> str:
        if self.db_name != "(default)":
            return "other_database"
        if not re.fullmatch("documents/customers/[^/]+", self.subject or ""):
            return "other_subject"
        if decode_change(self.message) is None:
            return "bad_message"
        return "appended" if self.instant() else "bad_time"


def _to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >= 2**63)
