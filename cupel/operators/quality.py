"""Data quality rules and reject records for the quarantine table shared by all entities."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cupel.functions.documents import row_to_json
from cupel.operators.joins import (
    distinct_keys,
    exclude_existing,
    find_orphans,
    lookup_join,
)


class Rule(NamedTuple):
    """A validation rule, defined by a reject reason and a failure condition.

    The condition may evaluate to null, e.g. for a missing value. Such a row neither fails nor passes the rule.
    """

    reason: str
    broken: Column


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason of the first rule that a row fails, or null if it fails none."""
    return coalesce(*(when(rule.broken, rule.reason) for rule in rules))


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes every rule. A null condition gives no failure reason, but does not pass either."""
    return coalesce(reduce(operator.and_, (~rule.broken for rule in rules)), lit(False))


def quarantine_invalid_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    quarantine: DataFrame,
    *,
    entity: str,
    key: str,
    payload: Column,
    at: Column
) -> DataFrame:
    """Return reject records for the rows that fail a rule.

    Produces one record per key and payload not already in ``quarantine``, with its earliest timestamp.
    """
    failed = df.withColumn("error_reason", first_failure_reason(rules)).filter(
        col("error_reason").isNotNull()
    )
    rejects = (
        failed.select(
            col(key).alias("record_key"),
            payload.alias("rejected_payload"),
            "error_reason",
            at.alias("at"),
        )
        .groupBy("record_key", "rejected_payload", "error_reason")
        .agg(F.min("at").alias("rejected_at"))
    )
    new_rejects = exclude_existing(
        rejects,
        _filter_by_entity(quarantine, entity),
        ["record_key", "rejected_payload"],
    )
    return new_rejects.withColumn("table_name", lit(entity)).select(quarantine.columns)


def quarantine_orphans(
    child: DataFrame,
    parent: DataFrame,
    quarantine: DataFrame,
    *,
    on: str,
    entity: str,
    key: str,
    reason: str,
    at: Column
) -> DataFrame:
    """Return one reject record per distinct orphan row, skipping keys that are already in ``quarantine``.

    The payload contains all columns except the key.
    """
    orphans = find_orphans(child, parent, on).withColumnRenamed(key, "record_key")
    quarantined_keys = distinct_keys(
        _filter_by_entity(quarantine, entity), "record_key"
    )
    new_orphans = lookup_join(
        orphans.distinct(), quarantined_keys, "record_key", "left_anti"
    )
    payload = row_to_json([name for name in child.columns if name != key])
    reject_cols = {
        "table_name": lit(entity),
        "error_reason": lit(reason),
        "rejected_payload": payload,
        "rejected_at": at,
    }
    return new_orphans.withColumns(reject_cols).select(quarantine.columns)


def _filter_by_entity(quarantine: DataFrame, entity: str) -> DataFrame:
    return quarantine.filter(col("table_name") == entity)
