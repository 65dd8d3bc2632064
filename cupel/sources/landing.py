"""Landing zone for raw API responses, partitioned by fetch date."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_format, format_string, lit, when

from cupel.functions.documents import is_json, parse_document
from cupel.operators.reuse import with_computed
from cupel.storage.folders import Folder

LANDED, NO_RESPONSE, HTTP_ERROR, BAD_JSON = OUTCOMES = (
    "landed",
    "no_response",
    "http_error",
    "bad_json",
)

# Unique key of a fetch. A retried request keeps its ID, so request_id alone is not unique.
FETCH_KEY = ["request_id", "fetched_at"]

# Formats for the partition date and for the timestamp in landing_name.
DAY_FORMAT = "yyyyMMdd"
INSTANT_FORMAT = "yyyyMMdd_HHmmss"

_SCHEMA = "request_id bigint, url string, fetched_at timestamp, landing_name string, body string, ingested_at string"


def response_outcome(is_json: Column) -> Column:
    """Return the rejection reason for a response, or ``landed`` if it is valid."""
    status = col("status_code")
    return (
        when(status.isNull(), NO_RESPONSE)
        .when(status.between(400, 599), HTTP_ERROR)
        .when(~is_json, BAD_JSON)
        .otherwise(LANDED)
    )


def successful_responses(responses_df: DataFrame) -> DataFrame:
    """Return valid responses with the body parsed into ``document``, which is null if a variant cannot represent it."""
    parsed_df = with_computed(responses_df, document=parse_document("body"))
    return parsed_df.filter(response_outcome(is_json("body", "document")) == LANDED)


class LandingZone:
    """Raw responses stored under ``<root>/<entity>/ingested_at=YYYYMMDD``.

    To avoid the small files problem, each day's responses share Parquet files. The ``landing_name``
    column records the name each response would have had as a standalone file.
    """

    def __init__(self, root: Folder, entity: str):
        self.entity = entity
        self.folder = (root / entity).create()

    def read(self) -> DataFrame:
        """Read all landed responses. Filtering on ``ingested_at`` enables partition pruning."""
        return self.folder.spark.read.schema(_SCHEMA).parquet(str(self.folder))

    def land(self, responses_df: DataFrame) -> DataFrame:
        """Append successful responses that are not yet stored, and return all landed rows for the input's fetch dates.

        Rows from earlier runs are preserved, and partitions for other dates are not read.
        """
        day = date_format("fetched_at", DAY_FORMAT)
        timestamp = date_format("fetched_at", INSTANT_FORMAT)
        landing_name = format_string(
            "%1$s/ingested_at=%2$s/%1$s_%3$s.json", lit(self.entity), day, timestamp
        )
        # Safe to collect: there is only one value per calendar day.
        date_filter = col("ingested_at").isin(
            [value for (value,) in responses_df.select(day).distinct().collect()]
        )
        new_df = successful_responses(
            responses_df.join(self.read().filter(date_filter), FETCH_KEY, "left_anti")
        )
        metadata_cols = landing_name.alias("landing_name"), day.alias("ingested_at")
        df = new_df.select(
            "request_id", "url", "fetched_at", "body", *metadata_cols
        ).hint("rebalance", "ingested_at")
        # With the default attempt ID, the commit would also publish files left behind by a killed write.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.partitionBy("ingested_at").mode("append").parquet(str(self.folder))
        return self.read().filter(date_filter)
