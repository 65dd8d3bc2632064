"""PII tagging and column-level access policies.

Tags are stored as column metadata, so they are preserved through renames, joins, Parquet files and views.
They control what a reader is shown, but are not a security boundary against direct file access.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cupel.functions.masking import mask_email

TAG_KEY = "personal_data"
EMAIL = "email"
RAW_PAYLOAD = "raw_payload"

CLEAR, MASKED, DENIED = ACCESS_LEVELS = ("clear", "masked", "denied")

# With masked access, a column whose tag has no masking function here is set to null.
MASKS = {EMAIL: mask_email}


def tag_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Tag columns as personal data. ``tags`` maps each column name to its PII category."""
    for name, tag in tags.items():
        df = df.withMetadata(name, df.schema[name].metadata | {TAG_KEY: tag})
    return df


def get_column_tags(schema: StructType) -> dict[str, str]:
    """Return a mapping from column name to tag for all tagged columns."""
    return {
        field.name: field.metadata[TAG_KEY]
        for field in schema
        if TAG_KEY in field.metadata
    }


def apply_access_policy(
    df: DataFrame, access: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (all by default) and apply the given access level.

    ``clear`` returns the data unchanged and ``masked`` masks each tagged column. ``denied`` raises
    ``PermissionError`` if any selected column is tagged.
    """
    if access not in ACCESS_LEVELS:
        raise ValueError(
            f"Access must be one of {', '.join(ACCESS_LEVELS)}, not {access!r}"
        )
    selected_df = df.select(*columns) if columns else df
    tags = get_column_tags(selected_df.schema)
    if access == CLEAR or not tags:
        return selected_df
    if access == DENIED:
        raise PermissionError(f"No access to personal data in: {', '.join(tags)}")

    def mask_column(name: str) -> Column:
        mask_fn = MASKS.get(tags[name])
        return (
            mask_fn(name)
            if mask_fn
            else lit(None).cast(selected_df.schema[name].dataType)
        )

    return selected_df.withColumns({name: mask_column(name) for name in tags})
