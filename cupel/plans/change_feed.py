"""Customer change data capture (CDC) feed: ingestion into bronze and auditing of change events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    current_timestamp,
    explode_outer,
    least,
    lit,
    map_filter,
    map_zip_with,
    posexplode,
    regexp_extract,
    rpad,
    sha2,
    struct,
    when,
    zeroifnull,
)

from cupel.functions.text import last_segment
from cupel.functions.times import rfc3339_timestamp
from cupel.operators.joins import exclude_existing, lookup_join
from cupel.operators.reuse import cached, spread, with_computed
from cupel.operators.windows import SlicedWindow, previous
from cupel.sources.change_messages import (
    decode_documents,
    decode_changed_fields,
    is_decodable,
)
from cupel.sources.changes import (
    APPENDED,
    REFUSALS,
    Route,
    to_cdc_envelope,
    decode_changes,
    delivery_outcome,
    envelope,
    route_changes,
)
from cupel.sources.inputs import read_input
from cupel.storage.scratch import materialize
from cupel.storage.warehouse import Warehouse
from cupel.tables import REJECTED_CHANGES, Table


def append_changes(
    warehouse: Warehouse,
    routes: Mapping[Route, Table],
    feed: DataFrame,
    load_id: str | None = None,
) -> None:
    """Decode a batch of change events once, append each to its route's table, and quarantine rejected events."""
    with cached(decode_changes(spread(feed), *routes)) as decoded:
        for table in dict.fromkeys(routes.values()):
            routed = route_changes(
                decoded, *(route for route, target in routes.items() if target == table)
            )
            warehouse.append(
                table,
                to_cdc_envelope(routed).withColumn("loaded_at", current_timestamp()),
                load_id,
            )
        warehouse.append(
            REJECTED_CHANGES, decoded.filter(col("outcome") != APPENDED), load_id
        )


def change_feed_outcomes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report the outcome and delivery count of every change. Rejected changes are stored for replay."""
    feed = read_input(spark, data_dir, "change_feed")
    is_rejected = col("outcome").isin(*REFUSALS)
    classified = feed.withColumn("outcome", delivery_outcome(is_decodable("message")))
    pruned = classified.withColumn("message", when(is_rejected, col("message")))
    changes = materialize(
        pruned.groupBy(pruned.columns).agg(count("*").alias("deliveries"))
    )

    warehouse = Warehouse(spark, root)
    warehouse.declare(REJECTED_CHANGES)
    new_rejects = exclude_existing(
        changes.filter(is_rejected), warehouse.read(REJECTED_CHANGES), "event_id"
    )
    warehouse.append(REJECTED_CHANGES, new_rejects)
    return changes.select("event_id", *envelope(), "outcome", "deliveries")


def changed_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level fields that each accepted change added, removed or changed."""

    def classify_change(_: Column, before: Column, after: Column) -> Column:
        return (
            when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .when(before != after, "changed")
        )

    old = col("documents.old")
    new = col("documents.new")
    empty_map = create_map()
    change_kinds = map_zip_with(
        coalesce(old, empty_map), coalesce(new, empty_map), classify_change
    )
    changes = _read_accepted_changes(
        spark, data_dir, decode_changed_fields("message")
    ).select(
        "event_id",
        last_segment("subject").alias("document_id"),
        when(new.isNull(), "delete")
        .when(old.isNull(), "create")
        .otherwise("update")
        .alias("operation"),
        map_filter(change_kinds, lambda _, kind: kind.isNotNull()).alias("kinds"),
    )
    fields = changes.select(
        "*", explode_outer("kinds").alias("field_name", "change_kind")
    ).dropna()
    return fields.select(
        "event_id", "field_name", "document_id", "operation", "change_kind"
    ).distinct()


def change_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted changes whose before image does not match the customer's previous after image.

    Deliveries are not retried, so a change can be silently missing from bronze. The gap is detected at the
    next change, whose old document differs from the last new one. Documents are compared by hash.

    Changes are ordered with nanosecond precision. Those with identical timestamps may have happened in any
    order, so each may follow any of the others, and the final state is the after image that none of them consumed.
    """

    def hash_document(image: str) -> Column:
        return sha2(coalesce(f"documents.{image}", lit("absent")), 256).alias(image)

    nanos = rpad(regexp_extract("event_time", r"\.\d{6}(\d{1,3})", 1), 3, "0")
    changes = _read_accepted_changes(
        spark, data_dir, decode_documents("message")
    ).select(
        last_segment("subject").alias("document_id"),
        rfc3339_timestamp("event_time").alias("at"),
        nanos.alias("nanos"),
        "event_id",
        hash_document("old"),
        hash_document("new"),
    )
    changes = materialize(changes.distinct())
    instant_keys = ["document_id", "at", "nanos"]

    images = changes.select(
        *instant_keys,
        "event_id",
        posexplode(array("old", "new")).alias("is_new", "state"),
    )
    states = images.groupBy(*instant_keys, "state").agg(
        F.sum("is_new").alias("made"),
        F.sum(2 * col("is_new") - 1).alias("surplus"),
        F.max(when(col("is_new") == 1, col("event_id"))).alias("made_by"),
    )
    states = materialize(states.filter(col("made") > 0))
    end_states = materialize(
        states.groupBy(*instant_keys).agg(
            F.max(struct("surplus", "made_by")).alias("end")
        )
    )
    window = SlicedWindow(["document_id"], ["at", "nanos"])
    with_previous = window.compute(
        window.slice(end_states), before=previous(struct("at", "nanos", "end"))
    )

    with_peer_counts = lookup_join(
        changes,
        states.select(*instant_keys, col("state").alias("old"), "made"),
        [*instant_keys, "old"],
        "left",
    )
    candidates = with_peer_counts.filter(
        zeroifnull("made") == (col("old") == col("new")).cast("int")
    )
    candidates = lookup_join(
        candidates, with_previous.select(*instant_keys, "before").dropna(), instant_keys
    ).select(
        "event_id",
        "document_id",
        col("old").alias("state"),
        col("at").alias("gap_to"),
        "before.*",
    )
    # If changes with the same timestamp form a cycle, any of their documents could be the final state.
    is_end_state = col("surplus") >= least("end.surplus", lit(1))
    gaps = lookup_join(candidates, states, [*instant_keys, "state"], "left").filter(
        ~is_end_state.eqNullSafe(True)
    )
    previous_id = col("end.made_by").alias("previous_event_id")
    return gaps.select(
        "event_id", "document_id", previous_id, col("at").alias("gap_from"), "gap_to"
    )


def _read_accepted_changes(
    spark: SparkSession, data_dir: str, documents: Column
) -> DataFrame:
    """Read the changes accepted into bronze with their decoded ``documents``, dropping nulls (malformed messages)."""
    routed = read_input(spark, data_dir, "change_feed").filter(
        delivery_outcome(decodable=lit(True)) == APPENDED
    )
    return with_computed(spread(routed), documents=documents).filter(
        col("documents").isNotNull()
    )
