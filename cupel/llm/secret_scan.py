"""Detect and redact credentials, using a trigram index to prefilter the documents for each rule."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set
from pyspark.sql.pandas.types import from_arrow_type

from cupel.llm.frames import annotate, join_materialized, materialize, workspace
from cupel.llm.trigrams import MATCH_ALL, TrigramIndex, doc_key, build_trigram_query

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_FINDINGS_TYPE = pa.struct({"secrets": _SPANS_TYPE, "redacted": pa.string()})


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting secrets.

    Reports capture ``group`` of each leftmost, non-overlapping match of ``pattern`` if the group has at
    least ``min_length`` characters. With ``whole_match``, the span covers the entire match, but
    ``min_length`` still applies to the group. Case folding and classes such as ``\\w`` are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    whole_match: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = (
            match
            for match in self.compiled().finditer(text)
            if len(match[self.group] or "") >= self.min_length
        )
        return (match.span(0 if self.whole_match else self.group) for match in matches)


# Generic credentials: values assigned to sensitive names, cloud access keys and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]+-----END [A-Z ]{1,31}-----",
    ),
    SecretRule("repository_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: ?bearer ([\w.~+/=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s:/@]{3,128})@", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with each match's ``kind``, ``start`` and exclusive ``end``, in code points.

    Each rule runs only on documents containing the trigrams its pattern requires. Rules with no required
    trigrams, such as ``hex``, run on every document. If no ``index`` of ``docs`` is given, a temporary one
    is built.

    Spans are sorted by start, then by rule order; spans from different rules may overlap. Null or empty
    text has no spans. Every row is returned regardless of its id, and each text is scanned in full.
    """
    return _scan(docs, rules, index, placeholder=None)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Scan as in ``scan_secrets`` and replace each group of overlapping spans in ``text`` with ``placeholder``.

    Null texts and texts without secrets are unchanged. Offsets in ``secrets`` refer to the original text.
    """
    return _scan(docs, rules, index, placeholder)


def _scan(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: TrigramIndex | None,
    placeholder: str | None,
) -> DataFrame:
    """Detect and optionally redact secrets in one UDF; a second would double the Python workers per executor."""
    queries = {
        rule_id: build_trigram_query(rule.compiled())
        for rule_id, rule in enumerate(rules)
    }
    indexed_rule_ids = [
        rule_id for rule_id, query in queries.items() if query != MATCH_ALL
    ]
    full_scan_rule_ids = sorted(queries.keys() - indexed_rule_ids)
    with workspace(docs.sparkSession) as work_dir:
        index = index or TrigramIndex.build(docs, str(work_dir / "index"))
        hits = index.search([queries[rule_id] for rule_id in indexed_rule_ids])
        candidates = materialize(
            hits.groupBy("doc_key").agg(collect_set("query").alias("queries"))
        )

    def scan_text(
        text: str | None, query_ids: list[int] | None
    ) -> tuple[list[tuple[str, int, int]], str | None]:
        rule_ids = full_scan_rule_ids + [
            indexed_rule_ids[query_id] for query_id in query_ids or ()
        ]
        spans = sorted(
            (start, rule_id, end)
            for rule_id in rule_ids
            for start, end in rules[rule_id].spans(text or "")
        )
        secrets = [(rules[rule_id].kind, start, end) for start, rule_id, end in spans]
        return secrets, (
            _redact(text, secrets, placeholder)
            if secrets and placeholder is not None
            else None
        )

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_batch(texts: pa.Array, matched_queries: pa.Array) -> pa.Array:
        return pa.array(
            [
                scan_text(text.as_py(), query_ids)
                for text, query_ids in zip(texts, matched_queries.to_pylist())
            ],
            _FINDINGS_TYPE,
        )

    def add_columns(df: DataFrame) -> DataFrame:
        df = join_materialized(
            df.withColumn("doc_key", doc_key()), candidates, "doc_key", "left"
        )
        df = df.withColumn("findings", scan_batch("text", "queries"))
        output_columns = {
            "text": coalesce("findings.redacted", "text"),
            "secrets": col("findings.secrets"),
        }
        return df.withColumns(output_columns).drop("doc_key", "queries", "findings")

    return annotate(docs, add_columns)


def _redact(text: str, secrets: list[tuple[str, int, int]], placeholder: str) -> str:
    kept_parts, prev_end = [], 0
    for _, start, end in secrets:
        if not kept_parts or start > prev_end:
            kept_parts.append(text[prev_end:start])
        prev_end = max(prev_end, end)
    return placeholder.join([*kept_parts, text[prev_end:]])
