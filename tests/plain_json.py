"""Pure-Python reference implementations of canonical JSON and redaction, used to verify the Spark expressions."""

import json
import re

from tests.support import WHITE_SPACE


def compact(value) -> str:
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def redact_parsed_json(value, path=()):
    """Recursively mask the email field and any token containing ``@`` in the string values of parsed JSON."""

    def mask_email(text):
        return "XXXXX@" + text.rpartition("@")[2] if "@" in text else "XXXXX"

    if isinstance(value, dict):
        return {
            key: redact_parsed_json(member, (*path, key))
            for key, member in value.items()
        }
    if isinstance(value, list):
        return [redact_parsed_json(element, (*path, None)) for element in value]
    if not isinstance(value, str):
        return value
    if path == ("fields", "email", "stringValue"):
        return mask_email(value)
    return re.sub(
        f"[^{WHITE_SPACE}]+",
        lambda match: mask_email(match[0]) if "@" in match[0] else match[0],
        value,
    )
