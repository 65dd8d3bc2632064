"""Decoding of Protocol Buffers change messages.

``from_protobuf`` needs a JAR that PySpark does not ship and cannot decode recursive types to arbitrary
depth, so the standard protobuf library parses the messages on the executors, one Arrow batch at a time.
"""

import math
import sys
from collections.abc import Callable, Container, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from json.encoder import encode_basestring
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from cupel.functions.base import ColumnOrName

try:
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    from google.protobuf.message import DecodeError
except ImportError:
    descriptor_pb2 = None

# The protobuf schema: each message's fields as (number, name, type). Maps are encoded as repeated entries.
MESSAGES = {
    "Change": [(1, "new", "Document"), (2, "old", "Document")],
    "Document": [(2, "fields", "repeated Entry")],
    "Entry": [(1, "key", "string"), (2, "value", "Value")],
    "Value": [
        (1, "booleanValue", "bool"),
        (2, "integerValue", "int64"),
        (3, "doubleValue", "double"),
        (6, "mapValue", "Map"),
        (9, "arrayValue", "Array"),
        (10, "timestampValue", "Timestamp"),
        (11, "nullValue", "int32"),
        (17, "stringValue", "string"),
    ],
    "Map": [(1, "fields", "repeated Entry")],
    "Array": [(1, "values", "repeated Value")],
    "Timestamp": [(1, "seconds", "int64"), (2, "nanos", "int32")],
}

_NESTING = {"mapValue": "Map", "arrayValue": "Array"}

_SECONDS_IN_400_YEARS = 146_097 * 86_400


def new_document(message: ColumnOrName) -> Column:
    """Return the document after the change as canonical JSON: ``{}`` if it has no fields, null if undecodable."""
    return _decode_with_udf(
        message, lambda change: _document_json(change.new), pa.string()
    )


def is_decodable(message: ColumnOrName) -> Column:
    """Whether the message is present and can be parsed. An empty message can."""
    return _decode_with_udf(message, lambda change: True, pa.bool_()).isNotNull()


def decode_documents(message: ColumnOrName) -> Column:
    """Return a struct of the ``old`` and ``new`` documents as canonical JSON.

    An absent document is null. The whole struct is null if the message cannot be decoded.
    """

    def extract_documents(change: Any) -> dict:
        return {
            side: _document_json(getattr(change, side))
            for side in ("old", "new")
            if change.HasField(side)
        }

    return _decode_with_udf(
        message, extract_documents, pa.struct({"old": pa.string(), "new": pa.string()})
    )


def decode_changed_fields(message: ColumnOrName) -> Column:
    """Like ``decode_documents``, but return each document as a map from field name to canonical JSON.

    Fields encoded identically in both documents are omitted, which avoids most of the serialization work.
    """

    def extract_changed_fields(change: Any) -> dict:
        documents = {side: _fields(getattr(change, side)) for side in ("old", "new")}
        unchanged = {
            name
            for name, value in documents["old"].items()
            if documents["new"].get(name) == value
        }
        return {
            side: [
                (name, _value_json(value))
                for name, value in fields.items()
                if name not in unchanged
            ]
            for side, fields in documents.items()
            if change.HasField(side)
        }

    map_type = pa.map_(pa.string(), pa.string())
    return _decode_with_udf(
        message, extract_changed_fields, pa.struct({"old": map_type, "new": map_type})
    )


def _decode_with_udf(
    message: ColumnOrName, extract: Callable[[Any], Any], return_type: pa.DataType
) -> Column:
    if descriptor_pb2 is None:
        raise ImportError("Decoding change messages needs the protobuf package")

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        eager_class = _build_change_class()
        lazy_class = _build_change_class(opaque=_NESTING)

        def parse(payload: bytes) -> Any:
            try:
                return eager_class.FromString(payload)
            except DecodeError:
                # Protobuf also rejects deep nesting. Serializing both documents parses and validates every level.
                change = lazy_class.FromString(payload)
                for document in (change.old, change.new):
                    _document_json(document)
                return change

        def try_decode(payload: bytes | None) -> Any:
            try:
                return None if payload is None else extract(parse(payload))
            except (DecodeError, RecursionError):
                return None

        for batch in batches:
            yield pa.array(
                [try_decode(payload) for payload in batch.to_pylist()], return_type
            )

    return arrow_udf(decode, from_arrow_type(return_type))(message)


def _build_change_class(opaque: Container[str] = ()) -> type:
    """Build the ``Change`` message class, leaving the ``opaque`` fields as unparsed bytes."""
    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="changes.proto", syntax="proto3"
    )
    for message_name, fields in MESSAGES.items():
        message = file_proto.message_type.add(name=message_name)
        for number, name, declared_type in fields:
            type_name = declared_type.removeprefix("repeated ")
            label = (
                field_proto.LABEL_OPTIONAL
                if type_name == declared_type
                else field_proto.LABEL_REPEATED
            )
            field = message.field.add(name=name, number=number, label=label)
            if name in opaque:
                field.type = field_proto.TYPE_BYTES
            elif type_name in MESSAGES:
                field.type, field.type_name = field_proto.TYPE_MESSAGE, f".{type_name}"
            else:
                field.type = field_proto.Type.Value(f"TYPE_{type_name.upper()}")
            if message_name == "Value":
                field.oneof_index = 0
        if message_name == "Value":
            message.oneof_decl.add(name="kind")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Change"))


def _fields(holder: Any) -> dict[str, Any]:
    return {entry.key: entry.value for entry in holder.fields[:]}


def _document_json(holder: Any) -> str:
    fields = _fields(holder)
    members = ",".join(
        [
            f"{encode_basestring(name)}:{_value_json(fields[name])}"
            for name in sorted(fields)
        ]
    )
    return f'{{"fields":{{{members}}}}}' if members else "{}"


def _array_json(array: Any) -> str:
    return (
        f'{{"values":[{",".join(map(_value_json, array.values))}]}}'
        if array.values
        else "{}"
    )


def _double_json(number: float) -> str:
    if not math.isfinite(number):
        return f'"{Decimal(number)}"'
    normalized = Decimal(repr(number + 0.0)).normalize()
    return format(normalized, "f" if -6 <= normalized.adjusted() < 21 else "e")


def _timestamp_json(instant: Any) -> str:
    seconds, nanos = divmod(instant.seconds * 10**9 + instant.nanos, 10**9)
    # Use the 400-year Gregorian calendar cycle to handle timestamps outside the range of ``datetime``.
    cycles, seconds = divmod(seconds, _SECONDS_IN_400_YEARS)
    dt = datetime(1970, 1, 1) + timedelta(seconds=seconds)
    fraction = (
        f".{nanos:09d}".removesuffix("000").removesuffix("000").removesuffix(".000")
    )
    return f'"{dt.year + 400 * cycles:04d}{dt.isoformat()[4:]}{fraction}Z"'


_JSON_SERIALIZERS = {
    "booleanValue": lambda flag: "true" if flag else "false",
    "integerValue": lambda number: f'"{number}"',
    "doubleValue": _double_json,
    "mapValue": _document_json,
    "arrayValue": _array_json,
    "timestampValue": _timestamp_json,
    "nullValue": lambda _: "null",
    "stringValue": encode_basestring,
}


def _value_json(value: Any) -> str:
    kind = value.WhichOneof("kind")
    if not kind:
        return "{}"
    content = getattr(value, kind)
    if isinstance(content, bytes):
        nested_descriptor = value.DESCRIPTOR.file.message_types_by_name[_NESTING[kind]]
        content = message_factory.GetMessageClass(nested_descriptor).FromString(content)
    return f'{{"{kind}":{_JSON_SERIALIZERS[kind](content)}}}'


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
