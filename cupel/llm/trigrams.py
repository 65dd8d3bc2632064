"""A trigram index for finding candidate documents for a regular expression.

Each pattern is converted to a Boolean query: text matching ``api_?key`` must contain "api" and "key", plus either
"pik" and "ike" or "pi_", "i_k" and "_ke". The query may produce false positives, but never false negatives.

Cox, "Regular Expression Matching with a Trigram Index" (2012).
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from cupel.llm.arrays import (
    to_binary_array,
    owners,
    iter_row_blocks,
    is_run_start,
    concat_text_bytes,
)
from cupel.llm.frames import ROW_GROUP_BYTES, configure_workers

# Target amount of text per index segment.
SEGMENT_BYTES = 4 * 2**20

# Subpatterns that can match more strings than this are not expanded into literals.
MAX_LITERAL_EXPANSIONS = 12

# Sentinel trigram value for the row that lists a segment's document keys.
_DIRECTORY = -1


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


# A trigram is three UTF-8 bytes, with ASCII letters lowercased, encoded as a big-endian integer.
type Query = int | AllOf | AnyOf

# A subpattern's literal expansions (None if not expanded) and the query that any matching text must satisfy.
type _Analysis = tuple[set[bytes] | None, Query]

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build the trigram query that any matching text must satisfy, or ``MATCH_ALL`` if no trigram is required."""
    parsed = syntax.parse(pattern.pattern, pattern.flags)
    return _analyze_sequence(parsed, parsed.state.flags)[1]


def doc_key() -> Column:
    """Return the hash key that identifies a document in the index. Collisions can only cause false positives."""
    return xxhash64(col("doc_id").cast("long"), "text")


class TrigramIndex:
    """A reusable inverted index, stored as ``(segment, trigram, postings)`` rows in Parquet.

    Each segment covers a few megabytes of text. ``postings`` holds the 16-bit, segment-local indices
    of the documents containing the trigram, so posting lists stay short even for common trigrams.
    """

    SCHEMA = "segment long, trigram int, postings binary"

    def __init__(self, spark: SparkSession, path: str):
        configure_workers(spark)
        self.rows = spark.read.schema(self.SCHEMA).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "TrigramIndex":
        """Index every trigram of ``docs`` into a new directory, without a shuffle."""
        configure_workers(docs.sparkSession)
        index_df = docs.select(doc_key().alias("doc_key"), "text").mapInArrow(
            _build_posting_lists, cls.SCHEMA
        )
        index_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        return cls(docs.sparkSession, path)

    def search(self, queries: Sequence[Query]) -> DataFrame:
        """Return a ``(doc_key, query)`` row for each match, where ``query`` is an index into ``queries``."""
        query_trigrams = {
            trigram for query in queries for trigram in _get_query_trigrams(query)
        }

        def search_segment(segment: pa.Table) -> pa.Table:
            postings = dict(
                zip(segment["trigram"].to_pylist(), segment["postings"].to_pylist())
            )
            doc_keys = np.frombuffer(postings.pop(_DIRECTORY), "<i8")
            hits = [
                doc_keys[_evaluate_query(query, postings, len(doc_keys))]
                for query in queries
            ]
            query_ids = np.repeat(
                np.arange(len(queries), dtype=np.int32),
                [len(matches) for matches in hits],
            )
            return pa.table(
                {"doc_key": np.concatenate([doc_keys[:0], *hits]), "query": query_ids}
            )

        filtered_index = self.rows.filter(
            expr(
                f"trigram IN ({', '.join(map(str, [_DIRECTORY, *sorted(query_trigrams)]))})"
            )
        )
        return filtered_index.groupBy("segment").applyInArrow(
            search_segment, "doc_key long, query int"
        )


def _build_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment_id, block in enumerate(
        iter_row_blocks(batches, SEGMENT_BYTES), TaskContext.get().partitionId() << 32
    ):
        data, offsets = concat_text_bytes(block["text"], fold_case=True)
        doc_indices = owners(offsets).astype(np.uint16)
        entries = np.zeros(max(len(data) - 2, 0), np.int64)
        for part, bits in (
            (data[:-2], 8),
            (data[1:-1], 8),
            (data[2:], 8),
            (doc_indices[2:], 16),
        ):
            entries <<= bits
            entries |= part
        entries = entries[doc_indices[:-2] == doc_indices[2:]]
        entries.sort()
        entries = entries[is_run_start(entries)]
        run_starts = np.flatnonzero(is_run_start(entries >> 16))
        doc_keys = pa.array([block["doc_key"].to_numpy().astype("<i8").tobytes()])
        postings = to_binary_array(
            entries.astype("<u2"), np.append(run_starts, len(entries))
        )
        yield pa.record_batch(
            {
                "segment": np.full(len(run_starts) + 1, segment_id),
                "trigram": np.append(_DIRECTORY, entries[run_starts] >> 16).astype(
                    np.int32
                ),
                "postings": pa.concat_arrays([doc_keys, postings]),
            }
        )


def _evaluate_query(
    query: Query, postings: dict[int, bytes], n_documents: int
) -> np.ndarray:
    """Return a Boolean mask of the segment's documents that satisfy ``query``."""
    match query:
        case AllOf(parts):
            return reduce(
                np.logical_and,
                (_evaluate_query(part, postings, n_documents) for part in parts),
                np.ones(n_documents, bool),
            )
        case AnyOf(parts):
            return reduce(
                np.logical_or,
                (_evaluate_query(part, postings, n_documents) for part in parts),
                np.zeros(n_documents, bool),
            )
        case trigram:
            return (
                np.bincount(
                    np.frombuffer(postings.get(trigram, b""), "<u2"),
                    minlength=n_documents,
                )
                > 0
            )


def _get_query_trigrams(query: Query) -> set[int]:
    return (
        {query}
        if isinstance(query, int)
        else set().union(*map(_get_query_trigrams, query.parts))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(query.parts if isinstance(query, AllOf) else {query} for query in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(query.parts if isinstance(query, AnyOf) else {query} for query in queries)
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _build_literals_query(literals: set[bytes]) -> Query:
    return _any_of(
        _all_of(int.from_bytes(literal[i : i + 3]) for i in range(len(literal) - 2))
        for literal in literals
    )


def _analyze_literals(literals: set[bytes]) -> _Analysis:
    return (
        literals if len(literals) <= MAX_LITERAL_EXPANSIONS else None
    ), _build_literals_query(literals)


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> _Analysis:
    """Expand runs of consecutive nodes into literals, up to the expansion limit, and AND their queries."""
    clauses, expansions, is_exact = [], {b""}, True
    for opcode, argument in nodes:
        literals, query = _analyze_node(opcode, argument, flags)
        if literals is None or len(expansions) * len(literals) > MAX_LITERAL_EXPANSIONS:
            clauses += [_build_literals_query(expansions), query]
            is_exact = False
            suffixes = {literal[-2:] for literal in expansions}
            expansions = (
                suffixes
                if literals and len(suffixes) * len(literals) <= MAX_LITERAL_EXPANSIONS
                else {b""}
            )
        expansions = {
            left + right for left in expansions for right in literals or {b""}
        }
    return expansions if is_exact else None, _all_of(
        [*clauses, _build_literals_query(expansions)]
    )


def _analyze_node(opcode: int, argument: object, flags: int) -> _Analysis:
    match opcode, argument:
        case syntax.LITERAL, code_point:
            return _analyze_char_class([code_point], flags)
        case syntax.IN, members if all(
            member_op in (syntax.LITERAL, syntax.RANGE) for member_op, _ in members
        ):
            ranges = [
                value if member_op == syntax.RANGE else (value, value)
                for member_op, value in members
            ]
            if (
                sum(last - first + 1 for first, last in ranges)
                <= 2 * MAX_LITERAL_EXPANSIONS
            ):
                return _analyze_char_class(
                    [
                        code_point
                        for first, last in ranges
                        for code_point in range(first, last + 1)
                    ],
                    flags,
                )
        case syntax.SUBPATTERN, (_, added_flags, removed_flags, subpattern):
            inherited_flags = flags & ~re.ASCII if added_flags & re.UNICODE else flags
            return _analyze_sequence(
                subpattern, (inherited_flags | added_flags) & ~removed_flags
            )
        case syntax.BRANCH, (_, branches):
            expansions, queries = zip(
                *(_analyze_sequence(branch, flags) for branch in branches)
            )
            return (
                (None, _any_of(queries))
                if None in expansions
                else _analyze_literals(set().union(*expansions))
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            max_repeats,
            subpattern,
        ):
            # Cap at three repetitions, since further ones add no new trigrams.
            literals, query = _analyze_sequence(
                list(subpattern) * min(max(min_repeats, 1), 3), flags
            )
            if min_repeats > 0:
                return literals if min_repeats == max_repeats <= 3 else None, query
            if max_repeats == 1 and literals:
                return _analyze_literals(literals | {b""})
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return _analyze_literals({b""})
    return None, MATCH_ALL


def _analyze_char_class(code_points: list[int], flags: int) -> _Analysis:
    """Analyze a character class. The index only folds ASCII case, so Unicode folding falls back to ``MATCH_ALL``."""
    characters = "".join(map(chr, code_points))
    if (
        flags & re.IGNORECASE
        and not flags & re.ASCII
        and re.search(r"[^\x00-\x7F]|[IKSiks]", characters)
    ):
        return None, MATCH_ALL
    return _analyze_literals(
        {character.encode(errors="surrogatepass").lower() for character in characters}
    )
