"""Email address masking and redaction."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring_index, when

from cupel.functions.base import ColumnOrName, as_column, let
from cupel.functions.documents import (
    canonicalize_if_lossy,
    canonical_json,
    json_string,
    parse_document,
    rewrite_matches,
    rewrite_tokens,
    replace_json_member,
)

# Replaces the local part of an email address (before the '@').
MASK = "XXXXX"

# In canonical JSON, whitespace appears either literally or as one of the escapes \t, \n, \f, \r and \u000b.
_WORD_OR_SEPARATOR_PATTERN = r'(?sU)(?:[^"\\\s]++|\\(?![tnfr]|u000b).)++|\\u000b|\\?.'


def mask_email(email: ColumnOrName) -> Column:
    """Mask everything before the last ``@``, or the whole value if there is none. Nulls are preserved."""
    email = as_column(email)
    masked = concat(lit(f"{MASK}@"), substring_index(email, "@", -1))
    return when(email.contains("@"), masked).when(email.isNotNull(), MASK)


def redact_emails(document: ColumnOrName, email_path: str) -> Column:
    """Serialize a variant to canonical JSON with its email addresses masked.

    The string at the dotted ``email_path`` is always masked. In all other string values, only
    words containing an ``@`` are masked. Keys are left unchanged.
    """
    document = as_column(document)
    email = json_string(document, email_path)
    _, *email_keys = email_path.split(".")
    masked = when(
        email.isNotNull(), replace_json_member(document, email_keys, mask_email(email))
    ).otherwise(document)
    return rewrite_tokens(canonical_json(masked), _redact_token)


def redact_json_text(text: ColumnOrName, email_path: str) -> Column:
    """Redact JSON text like ``redact_emails``, preserving values a variant would alter. Return null if malformed."""
    _, *email_keys = email_path.split(".")

    def mask_at_path(value: object, keys: list[str]) -> object:
        if not keys and type(value) is str:
            return MASK + value[value.rindex("@") :] if "@" in value else MASK
        if keys and isinstance(value, dict) and keys[0] in value:
            return value | {keys[0]: mask_at_path(value[keys[0]], keys[1:])}
        return value

    lossless_json = canonicalize_if_lossy(
        text, lambda document: mask_at_path(document, email_keys)
    )
    variant_json = let(
        parse_document(text), lambda document: redact_emails(document, email_path)
    )
    return coalesce(rewrite_tokens(lossless_json, _redact_token), variant_json)


def _redact_token(token: Column) -> Column:
    def redact_word(word: Column) -> Column:
        return when(word.contains("@"), mask_email(word)).otherwise(word)

    contains_email = token.endswith('"') & token.contains("@")
    return when(
        contains_email, rewrite_matches(token, _WORD_OR_SEPARATOR_PATTERN, redact_word)
    ).otherwise(token)
