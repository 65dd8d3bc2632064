"""Deduplicate passages across documents using seed-and-extend matching.

*Seed.* The anchor of each sliding window is its n-gram of ``seed_words`` words with the minimum hash
(winnowing: Schleimer et al., 2003). Identical windows have the same anchor at the same offset, and adjacent
windows usually share one. Only anchors that appear in at least two documents become candidates.

*Extend.* Each occurrence of an anchor is joined to the anchor's first occurrence in the corpus, and the
match is extended word by word in both directions. This takes one comparison per occurrence, regardless of
how common the passage is.

A window outside the extended match differs from the first occurrence, so it can only match another unmatched
window. These few remaining windows are compared by 128-bit digest, so no duplicates are missed.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from cupel.llm.arrays import (
    Words,
    hash_ngrams,
    concat_ranges,
    iter_row_blocks,
    is_run_start,
    iter_text_blocks,
)
from cupel.llm.frames import (
    annotate,
    join_materialized,
    select_id_and_text,
    configure_workers,
    materialize,
    workspace,
)
from cupel.operators.joins import salted_join
from cupel.storage.folders import Folder

_KEY_COLUMNS = ["doc_id", "text_key"]
_DOCUMENT_FIELDS = {"doc_id": pa.int64(), "text_key": pa.int64()}
_STARTS_FIELD = {"starts": pa.list_(pa.int32())}
_ANCHOR_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS | {"anchor": pa.int64(), "occurrences": pa.int64()}
)
_SEED_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | _STARTS_FIELD
    | {"anchor": pa.int64(), "lead": pa.int32(), "context": pa.binary()}
)
_MATCH_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | _STARTS_FIELD
    | {"length": pa.int32(), "source_id": pa.int64(), "digest": pa.binary()}
)
_REPEATS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "source_id": pa.int64()})
)


class _AnchorSpans(NamedTuple):
    """Spans of consecutive windows that share an anchor. Positions are word offsets within the block."""

    document: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray
    start: np.ndarray
    end: np.ndarray


def remove_repeats(
    docs: DataFrame, window: int = 50, seed_words: int = 16
) -> DataFrame:
    """Remove passages of at least ``window`` words that also appear in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Matching uses the original
    text, before any removal. ``seed_words`` only affects performance. Adds these columns:

    - ``repeats``: the maximal spans of removed words, each with ``start``, ``end`` (exclusive) and
      ``source_id``, the smallest id among the matching documents.
    - ``n_words`` and ``n_removed``.
    - ``kept_text``: the remaining words, joined by single spaces.

    Null or empty text has no words. Rows with the same id are not deduplicated against each other. Rows
    with a null id cannot be ordered, so they are excluded from matching and keep all their words.
    """
    if not 1 <= seed_words <= window:
        raise ValueError("seed_words must be between 1 and window")
    configure_workers(docs.sparkSession)
    texts = (
        select_id_and_text(docs)
        .where(col("doc_id").isNotNull())
        .withColumn("text_key", xxhash64("text"))
    )
    with workspace(docs.sparkSession) as work_dir:
        matches = _find_matches(texts, window, seed_words, work_dir).groupBy(
            *_KEY_COLUMNS
        )
        matches = matches.agg(
            collect_set(struct("starts", "length", "source_id")).alias("matches")
        )
        merge_matches_udf = arrow_udf(
            _merge_matches, "array<struct<start int, end int, source_id long>>"
        )
        repeats = materialize(
            matches.select(*_KEY_COLUMNS, merge_matches_udf("matches").alias("repeats"))
        )

    def add_columns(df: DataFrame) -> DataFrame:
        df = join_materialized(
            df.withColumn("text_key", xxhash64("text")), repeats, _KEY_COLUMNS, "left"
        ).drop("text_key")
        df = df.withColumn("repeats", coalesce("repeats", array()))
        remove_spans_udf = arrow_udf(
            _remove_spans, "struct<n_words long, n_removed long, kept_text string>"
        )
        return df.withColumn("cut", remove_spans_udf("text", "repeats")).select(
            *df.columns, "cut.*"
        )

    return annotate(docs, add_columns)


def _find_matches(
    texts: DataFrame, window: int, seed_words: int, work_dir: Folder
) -> DataFrame:
    """Find spans (``length`` words at each of ``starts``) that also appear in the earlier document ``source_id``."""
    anchors = texts.mapInArrow(
        lambda batches: _extract_anchors(batches, window, seed_words),
        from_arrow_schema(_ANCHOR_SCHEMA),
    )
    anchors = materialize(anchors, work_dir)
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.max("doc_id").alias("last_id"),
            F.sum("occurrences").alias("uses"),
        )
        .where(col("source_id") < col("last_id"))
    )
    shared_anchors = materialize(shared_anchors.drop("last_id"), work_dir)
    candidates = join_materialized(
        anchors, shared_anchors.select("anchor"), "anchor", "left_semi"
    ).groupBy(*_KEY_COLUMNS)
    candidates = materialize(
        candidates.agg(collect_set("anchor").alias("anchors")), work_dir
    )
    seeds = join_materialized(texts, candidates, _KEY_COLUMNS).mapInArrow(
        lambda batches: _extract_seeds(batches, window, seed_words),
        from_arrow_schema(_SEED_SCHEMA),
    )
    seeds = materialize(seeds, work_dir)

    source_seeds = join_materialized(
        seeds,
        shared_anchors.withColumnRenamed("source_id", "doc_id"),
        ["anchor", "doc_id"],
    )
    first_occurrences = source_seeds.groupBy("anchor").agg(
        F.min(struct("doc_id", "uses", "lead", "context")).alias("first")
    )
    seed_pairs = salted_join(seeds, first_occurrences.hint("merge"), "anchor")
    extended = materialize(
        seed_pairs.mapInArrow(
            lambda batches: _extend_seeds(batches, window),
            from_arrow_schema(_MATCH_SCHEMA),
        ),
        work_dir,
    )

    unmatched = extended.where(col("digest").isNotNull()).drop("source_id")
    sources = unmatched.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    sources = materialize(
        sources.where(col("source_id") < col("last_id")).drop("last_id"), work_dir
    )
    digest_matches = join_materialized(unmatched, sources, "digest").where(
        col("source_id") < col("doc_id")
    )
    return extended.where(col("digest").isNull()).unionByName(digest_matches)


def _winnow(words: Words, window: int, seed_words: int) -> _AnchorSpans:
    ngram_hashes = hash_ngrams(words.hashes(), seed_words)
    # Pack the position into the low bits so each minimum carries its index and ties resolve to the leftmost n-gram.
    min_hashes = ngram_hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = window - seed_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
    )
    min_positions = (min_hashes[window_starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    is_first = is_run_start(min_positions)
    anchor_positions = min_positions[is_first]
    span_starts = window_starts[is_first]
    last_starts = window_starts[np.roll(is_first, -1)]
    doc_indices = np.searchsorted(words.bounds, span_starts, side="right") - 1
    return _AnchorSpans(
        doc_indices,
        ngram_hashes[anchor_positions].view(np.int64),
        anchor_positions,
        span_starts,
        last_starts + window,
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct anchors with their occurrence counts."""
    for block in iter_row_blocks(batches):
        spans = _winnow(Words.of(block["text"]), window, seed_words)
        order = np.lexsort((spans.anchor, spans.document))
        doc_indices = spans.document[order]
        anchors = spans.anchor[order]
        run_starts = np.flatnonzero(is_run_start(doc_indices, anchors))
        keys = block.select(_KEY_COLUMNS).take(doc_indices[run_starts]).columns
        yield pa.record_batch(
            [*keys, anchors[run_starts], np.diff(run_starts, append=len(order))],
            _ANCHOR_SCHEMA,
        )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], window: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one seed per document for each distinct context of a candidate anchor.

    ``context`` is the text covered by the anchor's windows, and ``lead`` is the anchor's word offset in it.
    """
    for block in iter_row_blocks(batches):
        words = Words.of(
            pa.array(
                [b" ".join(_split_words(text)) for text in block["text"]],
                pa.large_binary(),
            )
        )
        spans = _winnow(words, window, seed_words)
        data = words.data.tobytes()
        spans = _AnchorSpans(
            *np.stack(spans)[
                :, np.isin(spans.anchor, block["anchors"].flatten().to_numpy())
            ]
        )
        columns = (
            spans.document,
            spans.anchor,
            spans.anchor_at - spans.start,
            words.starts[spans.start],
            words.ends[spans.end - 1],
            spans.start - words.bounds[spans.document],
        )
        starts_by_seed = defaultdict(list)
        for doc_index, anchor, anchor_offset, start_byte, end_byte, start in zip(
            *(column.tolist() for column in columns)
        ):
            starts_by_seed[
                doc_index, anchor, anchor_offset, data[start_byte:end_byte]
            ].append(start)
        if starts_by_seed:
            doc_indices, *seed_columns = map(list, zip(*starts_by_seed))
            yield pa.record_batch(
                [
                    *block.select(_KEY_COLUMNS).take(doc_indices).columns,
                    list(starts_by_seed.values()),
                    *seed_columns,
                ],
                _SEED_SCHEMA,
            )


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    seeds = (seed for batch in batches for seed in batch.to_pylist())
    for rows in batched(
        (row for seed in seeds for row in _extend_seed(seed, window)), 10_000
    ):
        yield pa.record_batch(list(map(list, zip(*rows))), _MATCH_SCHEMA)


def _extend_seed(seed: dict, window: int) -> Iterator[tuple]:
    """Yield the seed's match with the anchor's first occurrence, and digests of the windows outside that match."""
    source = seed["first"]
    anchor_offset = seed["lead"]
    context = seed["context"]

    def build_row(
        offset: int,
        length: int,
        source_id: int | None = None,
        digest: bytes | None = None,
    ) -> tuple:
        return (
            seed["doc_id"],
            seed["text_key"],
            [pos + offset for pos in seed["starts"]],
            length,
            source_id,
            digest,
        )

    if (anchor_offset, context) == (source["lead"], source["context"]):
        words, start, end = [], 0, context.count(b" ") + 1
    else:
        words, source_words = context.split(), source["context"].split()
        start = anchor_offset - _common_prefix_length(
            words[:anchor_offset][::-1], source_words[: source["lead"]][::-1]
        )
        end = anchor_offset + _common_prefix_length(
            words[anchor_offset:], source_words[source["lead"] :]
        )
    if end - start >= window and source["doc_id"] < seed["doc_id"]:
        yield build_row(start, end - start, source_id=source["doc_id"])
    # Skip hashing if the anchor occurs only twice: the remaining windows have no third occurrence to match.
    if source["uses"] > 2:
        byte_offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
        for pos in range(len(words) - window + 1):
            if not start <= pos <= end - window:
                yield build_row(
                    pos,
                    window,
                    digest=xxh3_128_digest(
                        context[byte_offsets[pos] : byte_offsets[pos + window] - 1]
                    ),
                )


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _merge_matches(matches: pa.Array) -> pa.Array:
    """Merge each document's adjacent or overlapping matches into maximal spans."""

    def merge_spans(doc_matches: list[dict]) -> list[tuple[int, int, int]]:
        repeats = []
        for start, end, source_id in sorted(
            (pos, pos + m["length"], m["source_id"])
            for m in doc_matches
            for pos in m["starts"]
        ):
            if repeats and start <= repeats[-1][1]:
                start, prev_end, prev_source_id = repeats.pop()
                end = max(end, prev_end)
                source_id = min(source_id, prev_source_id)
            repeats.append((start, end, source_id))
        return repeats

    return pa.array(
        [merge_spans(doc_matches.as_py()) for doc_matches in matches], _REPEATS_TYPE
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    def remove_from_text(text: pa.Scalar, spans: list[dict]) -> tuple[int, int, bytes]:
        words = _split_words(text)
        kept_words = []
        prev_end = 0
        for span in spans:
            kept_words += words[prev_end : span["start"]]
            prev_end = span["end"]
        kept_words += words[prev_end:]
        return len(words), len(words) - len(kept_words), b" ".join(kept_words)

    result_type = pa.struct(
        {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
    )
    blocks = [
        pa.array(
            list(map(remove_from_text, texts[rows], repeats[rows].to_pylist())),
            result_type,
        )
        for rows in iter_text_blocks(texts)
    ]
    return pa.concat_arrays([pa.array([], result_type), *blocks])


def _split_words(text: pa.Scalar) -> list[bytes]:
    """Split text on ASCII whitespace. Uses bytes because ``str.split`` also splits on Unicode whitespace."""
    return text.as_buffer().to_pybytes().split() if text.is_valid else []
