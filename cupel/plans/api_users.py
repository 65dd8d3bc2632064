"""User directory API ingestion: fetch and land responses, and parse them into user records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    to_date,
    try_parse_json,
    when,
    zeroifnull,
)

from cupel.functions.documents import (
    is_json,
    json_elements,
    json_integer,
    json_string,
    parse_document,
)
from cupel.functions.text import is_email, normal_email
from cupel.operators.dedupe import latest_per_key
from cupel.operators.joins import exclude_existing, lookup_join
from cupel.operators.reuse import spread, with_computed
from cupel.operators.windows import SlicedWindow, following
from cupel.plans.common import read_table
from cupel.sources.http import Transport, fetch_json, recorded
from cupel.sources.inputs import read_input
from cupel.sources.landing import (
    DAY_FORMAT,
    FETCH_KEY,
    LANDED,
    OUTCOMES,
    LandingZone,
    response_outcome,
    successful_responses,
)
from cupel.storage.scratch import materialize
from cupel.storage.warehouse import Warehouse
from cupel.tables import CUSTOMERS, FAILED_REQUESTS

# JSON path of each string field in a user record.
USER_PATHS = {
    "name": "$.name",
    "email": "$.email",
    "city": "$.address.city",
    "employer": "$.employer.name",
}


def get_user_landing_zone(warehouse: Warehouse) -> LandingZone:
    """Return the warehouse's landing zone for user directory responses."""
    return LandingZone(warehouse.root / "landing", "users")


def land_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Write successful responses to the landing zone and log failed requests.

    Returns the requests with their ``outcome`` and with ``ingested_at``, ``landing_name`` and ``body``
    as read back from the landing zone.
    """
    requests = responses.drop("body")
    landed = get_user_landing_zone(warehouse).land(responses).drop("url")

    warehouse.declare(FAILED_REQUESTS)
    processed_keys = landed.select(FETCH_KEY).union(
        warehouse.read(FAILED_REQUESTS).select(FETCH_KEY)
    )
    failed = exclude_existing(requests, processed_keys, FETCH_KEY)
    warehouse.append(
        FAILED_REQUESTS,
        failed.withColumn("outcome", response_outcome(is_json=lit(False))),
    )

    report = requests.join(landed, FETCH_KEY, "left")
    return report.withColumn(
        "outcome", response_outcome(is_json=col("ingested_at").isNotNull())
    )


def fetch_and_land(
    warehouse: Warehouse, requests: DataFrame, transport: Transport
) -> DataFrame:
    """Send each request once and pass the responses to ``land_responses``."""
    return land_responses(
        warehouse, materialize(fetch_json(spread(requests), transport))
    )


def explode_users(responses: DataFrame) -> DataFrame:
    """Explode responses whose ``document`` is a JSON array into one row per element.

    An empty array is still a valid snapshot, so it produces one row with a null ``position``.
    """
    arrays = with_computed(responses, users=json_elements("document")).filter(
        col("users").isNotNull()
    )
    elements = arrays.select("*", posexplode_outer("users").alias("index", "user"))
    users = with_computed(
        elements,
        position=col("index") + 1,
        user_id=json_integer("user", "$.id"),
        **{name: json_string("user", path) for name, path in USER_PATHS.items()},
    )
    return users.drop("body", "document", "users", "index", "user")


def land_api_responses(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land successful responses unchanged, partitioned by fetch date, and report the outcome of every request."""
    report = land_responses(
        Warehouse(spark, root), read_input(spark, data_dir, "api_responses")
    )
    return report.select("request_id", "outcome", "ingested_at", "landing_name", "body")


def fetch_api_endpoints(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    transport: Transport = recorded,
) -> DataFrame:
    """Fetch every requested URL once, land the responses, and report the outcome of every request.

    Recorded responses are replayed by default. Pass ``http_get`` to make real network requests.
    """
    report = fetch_and_land(
        Warehouse(spark, root), read_input(spark, data_dir, "api_responses"), transport
    )
    return report.select(
        "request_id",
        "url",
        "fetched_at",
        "status_code",
        "error",
        "outcome",
        "landing_name",
    )


def read_landed_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land the responses and read the landing zone as a typed table of users."""
    zone = get_user_landing_zone(Warehouse(spark, root))
    zone.land(read_input(spark, data_dir, "api_responses"))
    users = explode_users(
        zone.read().withColumn("document", try_parse_json("body"))
    ).dropna(subset="position")
    ingestion_date = to_date("ingested_at", DAY_FORMAT).alias("ingested_at")
    return users.select(
        "request_id", "position", ingestion_date, "user_id", *USER_PATHS
    )


def landed_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots of each URL and return the users that were added, removed or changed."""
    users = materialize(
        explode_users(
            successful_responses(read_input(spark, data_dir, "api_responses"))
        )
    )
    snapshots = users.filter(coalesce("position", lit(1)) == 1).select(
        "url", "fetched_at", "request_id"
    )
    window = SlicedWindow(["url"], ["fetched_at", "request_id"])
    with_next_id = window.compute(
        window.slice(snapshots), next_id=following("request_id")
    )
    successors = with_next_id.select("request_id", "next_id")

    # Each user record is the new version in its own snapshot's diff and the old version in the next snapshot's.
    versions = lookup_join(
        users.dropna(subset="user_id"), successors, "request_id", "left"
    ).select(
        posexplode(array("next_id", "request_id")).alias("is_later", "request_id"),
        "user_id",
        struct("position", struct(*USER_PATHS).alias("user")).alias("listing"),
    )
    version_pairs = (
        versions.dropna(subset="request_id")
        .groupBy("request_id", "user_id")
        .agg(
            F.max(when(col("is_later") == 0, col("listing")))["user"].alias("old"),
            F.max(when(col("is_later") == 1, col("listing")))["user"].alias("new"),
        )
    )
    old, new = col("old"), col("new")
    return version_pairs.filter(~old.eqNullSafe(new)).select(
        "request_id",
        "user_id",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        old["email"].alias("old_email"),
        new["email"].alias("new_email"),
    )


def match_landed_users_to_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match directory users to silver customers by email address, setting ``customer_id`` only for unique matches."""
    users = explode_users(
        successful_responses(read_input(spark, data_dir, "api_responses"))
    ).dropna(subset="user_id")
    order_by = ["fetched_at", "request_id", "position"]
    latest = latest_per_key(
        users.select("user_id", *order_by, "email"), ["user_id"], order_by
    )

    customers = with_computed(
        read_table(spark, data_dir, CUSTOMERS), email=normal_email("email")
    )
    email_lookup = (
        customers.filter(is_email("email"))
        .select("email", "customer_id")
        .distinct()
        .groupBy("email")
        .agg(count("*").alias("owners"), F.min("customer_id").alias("owner"))
    )
    return lookup_join(
        latest.select("user_id", normal_email("email").alias("email")),
        email_lookup,
        "email",
        "left",
    ).select(
        "user_id",
        "email",
        zeroifnull("owners").alias("match_count"),
        when(col("owners") == 1, col("owner")).alias("customer_id"),
    )


def api_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts by outcome, the last successful fetch time and the latest outcome for each URL."""
    responses = with_computed(
        read_input(spark, data_dir, "api_responses"), document=parse_document("body")
    )
    classified = with_computed(
        responses, outcome=response_outcome(is_json("body", "document"))
    )
    return classified.groupBy("url").agg(
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
        F.max(when(col("outcome") == LANDED, col("fetched_at"))).alias(
            "last_landed_at"
        ),
        max_by("outcome", struct("fetched_at", "request_id")).alias("latest_outcome"),
    )
