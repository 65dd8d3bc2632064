"""Traversal of documents made of typed values, such as ``{"fields": {"name": {"stringValue": "Ada"}}}``.

A typed value is an object whose only key is its type name. A ``mapValue`` nests typed values under
``fields``, and an ``arrayValue`` nests them under ``values``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_repeat,
    array_size,
    concat,
    concat_ws,
    flatten,
    least,
    lit,
    map_entries,
    map_keys,
    map_values,
    octet_length,
    replace,
    size,
    split,
    struct,
    transform,
    try_variant_get,
    unhex,
    when,
)

from cupel.functions.base import ColumnOrName
from cupel.functions.documents import parse_document

# Spark limits JSON nesting depth to 1,000, and each level of typed values uses three JSON levels.
_MAX_NESTING_DEPTH = 334


def extract_type_labels(text: ColumnOrName) -> Column:
    """Return one label per distinct (path, type) pair in a document, at any depth. Decode with ``split_label``.

    The traversal is breadth-first within each row. Each level needs at least two objects, which bounds the iterations.
    Labels are encoded as strings because ``array_distinct`` hashes strings but compares structs pairwise.
    """

    def encode_label(node: Column) -> Column:
        return concat_ws(" ", F.hex(node["type"]), node["path"])

    def visit_level(acc: Column, _: Column) -> Column:
        children = flatten(array_compact(transform(acc["level"], _get_child_nodes)))
        labels = concat(acc["found"], transform(acc["level"], encode_label))
        next_state = struct(children.alias("level"), labels.alias("found"))
        return when(array_size(acc["level"]) > 0, next_state).otherwise(acc)

    root_nodes = _parse_map_fields(parse_document(text), lit(""))
    initial_state = struct(
        root_nodes.alias("level"), array().cast("array<string>").alias("found")
    )
    max_objects = octet_length(text) - octet_length(replace(text, lit("{")))
    iterations = array_repeat(
        lit(0), least((max_objects / 2).cast("int"), lit(_MAX_NESTING_DEPTH))
    )
    return array_distinct(aggregate(iterations, initial_state, visit_level)["found"])


def split_label(label: ColumnOrName) -> list[Column]:
    """Split a label into ``field_path`` and ``value_type`` columns.

    Paths use ``.name`` for map entries and ``[]`` for array elements.
    """
    parts = split(label, " ", 2)
    return [
        parts[1].alias("field_path"),
        unhex(parts[0]).cast("string").alias("value_type"),
    ]


def _parse_node(path: Column, value: Column) -> Column:
    """Return a (path, type, content) struct for a typed value, or null for any other object."""
    fields = (
        path.alias("path"),
        map_keys(value)[0].alias("type"),
        map_values(value)[0].alias("content"),
    )
    return when(size(value) == 1, struct(*fields))


def _parse_map_fields(parent: Column, prefix: Column) -> Column:
    fields = map_entries(
        try_variant_get(parent, "$.fields", "map<string, map<string, variant>>")
    )
    return array_compact(
        transform(
            fields,
            lambda field: _parse_node(concat(prefix, field["key"]), field["value"]),
        )
    )


def _parse_array_elements(parent: Column, path: Column) -> Column:
    values = try_variant_get(parent, "$.values", "array<map<string, variant>>")
    return array_compact(transform(values, lambda value: _parse_node(path, value)))


def _get_child_nodes(node: Column) -> Column:
    map_children = _parse_map_fields(node["content"], concat(node["path"], lit(".")))
    array_children = _parse_array_elements(
        node["content"], concat(node["path"], lit("[]"))
    )
    return when(node["type"] == "mapValue", map_children).when(
        node["type"] == "arrayValue", array_children
    )
