"""The document change feed: routing, decoding and the CDC envelope stored in bronze."""

import operator
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cupel.functions.text import UNKNOWN, last_segment
from cupel.functions.times import rfc3339_timestamp
from cupel.operators.reuse import with_computed
from cupel.sources.change_messages import new_document

APPENDED = "appended"
BAD_MESSAGE, BAD_TIME = REFUSALS = ("bad_message", "bad_time")


class Route(NamedTuple):
    """The database and collection to consume changes from. In a nested collection, ``*`` matches any parent ID."""

    database: str = "(default)"
    collection: str = "customers"

    def in_database(self) -> Column:
        return col("db_name").eqNullSafe(self.database)

    def in_collection(self) -> Column:
        pattern = "[^/]+".join(
            map(re.escape, f"documents/{self.collection}/*".split("*"))
        )
        return col("subject").isNotNull() & col("subject").rlike(rf"^{pattern}\z")

    def takes(self) -> Column:
        return self.in_database() & self.in_collection()


def route_changes(feed: DataFrame, *routes: Route) -> DataFrame:
    """Filter to events for documents directly in any route's collection. Defaults to the customers collection."""
    return feed.filter(
        reduce(operator.or_, (route.takes() for route in routes or [Route()]))
    )


def delivery_outcome(decodable: Column, route: Route = Route()) -> Column:
    """Classify an event as outside the route, rejected with a reason, or appended."""
    return (
        when(~route.in_database(), "other_database")
        .when(~route.in_collection(), "other_subject")
        .otherwise(_routed_outcome(decodable))
    )


def decode_changes(feed: DataFrame, *routes: Route) -> DataFrame:
    """Decode the events that match the routes, adding the new document as ``data`` and an ``outcome`` column.

    The raw ``message`` is kept only for rejected events; it is no longer needed for the rest and is set to null.
    """
    decoded = with_computed(route_changes(feed, *routes), data=new_document("message"))
    classified = decoded.withColumn("outcome", _routed_outcome(col("data").isNotNull()))
    return classified.withColumn(
        "message", when(col("outcome") != APPENDED, col("message"))
    )


def envelope() -> list[Column]:
    """Return an event's ``document_id`` and ``event_type`` columns, each defaulting to ``unknown``."""
    return [
        last_segment("subject").alias("document_id"),
        coalesce("event_type", lit(UNKNOWN)).alias("event_type"),
    ]


def to_cdc_envelope(decoded: DataFrame) -> DataFrame:
    """Convert the events accepted by ``decode_changes`` to bronze rows."""
    accepted = decoded.filter(col("outcome") == APPENDED)
    return accepted.select(
        "subject",
        *envelope(),
        rfc3339_timestamp("event_time").alias("event_timestamp"),
        "data",
    )


def _routed_outcome(decodable: Column) -> Column:
    return (
        when(~decodable, BAD_MESSAGE)
        .when(rfc3339_timestamp("event_time").isNull(), BAD_TIME)
        .otherwise(APPENDED)
    )
