"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Each line is represented by its own surface features and those of the previous and next lines. A document's
score is the length-weighted mean of its lines' forward-backward probabilities of being good.

Labels are per document, so each training line inherits its document's label. Runs of lines from different
documents are concatenated into chains so that the training data also includes transitions between labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from cupel.llm.arrays import (
    Words,
    to_binary_array,
    hash_ngrams,
    hash_ranges,
    mix64,
    owners,
    concat_ranges,
    iter_row_blocks,
    is_run_start,
    iter_text_blocks,
    concat_text_bytes,
)
from cupel.llm.crf import ChainCrf
from cupel.llm.frames import annotate, configure_workers

# A training chain concatenates RUNS_PER_CHAIN runs, each with up to LINES_PER_RUN lines from one document.
RUNS_PER_CHAIN = 2
LINES_PER_RUN = 16

_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"-",
    b"!?",
    b"#*$%&|<>",
    b"()[]{}/\\=+_@^~`",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, class_bytes in enumerate(_BYTE_CLASSES)
            if byte in class_bytes
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)


class Lines(NamedTuple):
    """The non-blank lines in a batch of texts. Text ``t`` spans lines ``bounds[t]`` to ``bounds[t + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        words = Words.of(texts)
        is_line_start = is_run_start(
            np.searchsorted(np.flatnonzero(words.data == 0x0A), words.starts)
        )
        first_word_idx = np.flatnonzero(is_line_start)
        line_ids = np.cumsum(is_line_start) - 1
        starts = words.starts[first_word_idx]
        ends = words.ends[np.roll(is_line_start, -1)]
        n_words = np.diff(first_word_idx, append=len(line_ids))
        n_bytes = ends - starts
        hashes = words.hashes()
        text_ids = words.owners()
        word_lengths = words.ends - words.starts
        byte_classes = np.frombuffer(
            words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
        )

        def count_per_line(byte_mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(byte_mask, starts, dtype=np.int32)

        bigrams = hash_ngrams(np.append(hashes, np.uint64(0)), 2)
        word_masks = (
            word_lengths <= 3,
            word_lengths >= 12,
            ~is_run_start(hashes, text_ids),
            _is_duplicate_in_scope(hashes, line_ids),
            _is_duplicate_in_scope(bigrams, text_ids),
        )
        ratios = [
            count_per_line(byte_classes == class_id) / n_bytes
            for class_id in range(len(_BYTE_CLASSES))
        ]
        ratios += [
            np.add.reduceat(mask, first_word_idx, dtype=np.int32) / n_words
            for mask in word_masks
        ]
        extra_features = [
            np.log(n_words),
            1 / n_words,
            np.log(n_bytes / n_words),
            words.data[ends - 1] == ord("."),
            _is_duplicate_in_scope(
                hash_ranges(words.data, starts, ends), text_ids[first_word_idx]
            ),
        ]
        # Ratios are noisy on short lines, so also include their square roots, down-weighted at low word counts.
        features = np.stack(
            [*ratios, *np.sqrt(ratios) * n_words / (n_words + 4), *extra_features],
            axis=1,
        ).astype(np.float32)
        lengths = n_bytes - count_per_line(words.data & 0xC0 == 0x80)
        return cls(features, lengths, np.searchsorted(first_word_idx, words.bounds))


@dataclass(frozen=True)
class LineQualityModel:
    """A fitted CRF, with the ``centre`` and ``spread`` used to standardise its input features."""

    centre: np.ndarray
    spread: np.ndarray
    crf: ChainCrf

    def line_scores(self, lines: Lines) -> np.ndarray:
        """Return the probability that each line is good."""
        return self.crf.marginals(
            _add_context_features(
                (lines.features - self.centre) / self.spread, lines.bounds
            ),
            lines.bounds,
        )


def fit_line_quality(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> LineQualityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Samples at most ``max_documents`` labelled ids and at most twice that many line runs, both by hash, to bound
    the amount of data broadcast and collected. Null ids, null labels and ids with conflicting labels are
    ignored, and duplicate rows count once. If there is no training data, every line scores 0.5.
    """
    configure_workers(docs.sparkSession)
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"), F.max("quality").alias("other")
        )
        .filter(col("label") == col("other"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    training_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    training_df = training_df.select(
        xxhash64("doc_id", "text").alias("draw"), "label", "text"
    )
    runs = training_df.mapInArrow(
        _iter_line_runs, "draw long, label int, features binary"
    )
    runs = runs.distinct().orderBy("draw").limit(2 * max_documents).toArrow()

    n_features = Lines.of(pa.array([""])).features.shape[1]
    data, offsets = concat_text_bytes(runs["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, n_features).astype(float)
    run_bounds = offsets // (4 * n_features)
    mean, scale = (
        (features.mean(axis=0), features.std(axis=0) + 0.01)
        if len(runs)
        else (np.zeros(1), np.ones(1))
    )
    chain_bounds = np.append(run_bounds[:-1:RUNS_PER_CHAIN], len(features))
    line_labels = np.repeat(runs["label"].to_numpy(), np.diff(run_bounds))
    crf = ChainCrf.fit(
        _add_context_features((features - mean) / scale, chain_bounds),
        line_labels,
        chain_bounds,
    )
    return LineQualityModel(mean, scale, crf)


def score_quality(docs: DataFrame, model: LineQualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores`` (one per non-blank line) to ``docs``.

    Both depend only on the full ``text``, so rows are scored independently. Null or blank texts have no lines
    and score 0.
    """
    configure_workers(docs.sparkSession)

    def score_block(texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        line_probs = model.line_scores(lines)
        text_ids = owners(lines.bounds)
        total_lengths = np.maximum(np.bincount(text_ids, lines.lengths, len(texts)), 1)
        scores = np.minimum(
            np.bincount(text_ids, line_probs * lines.lengths, len(texts))
            / total_lengths,
            1,
        )
        line_scores = pa.ListArray.from_arrays(lines.bounds, line_probs)
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )

    @arrow_udf("struct<score double, line_scores array<double>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_block(texts[block_slice]) for block_slice in iter_text_blocks(texts)]
            or [score_block(texts)]
        )

    return annotate(
        docs,
        lambda df: df.withColumn("scored", score_texts("text")).select(
            *df.columns, "scored.*"
        ),
    )


def _is_duplicate_in_scope(hashes: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    """Return a mask of the ``hashes`` that already occurred earlier in the same scope."""
    # Pack the top 32 hash bits with the index so a single sort orders by hash, then by position and thus scope.
    sorted_keys = np.sort(
        hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    )
    indices = (sorted_keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[indices] = ~is_run_start(sorted_keys >> np.uint64(32), scopes[indices])
    return is_duplicate


def _add_context_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Extend each line's features with those of the previous and next lines in its chain, plus a bias term."""
    is_chain_start = is_run_start(owners(bounds))[:, None]
    prev_features = np.where(is_chain_start, 0, np.roll(features, 1, axis=0))
    next_features = np.where(
        np.roll(is_chain_start, -1), 0, np.roll(features, -1, axis=0)
    )
    return np.hstack(
        [features, prev_features, next_features, np.ones((len(features), 1))]
    )


def _iter_line_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_row_blocks(batches):
        lines = Lines.of(block["text"])
        run_counts = -(-np.diff(lines.bounds) // LINES_PER_RUN)
        text_ids = np.repeat(np.arange(len(block)), run_counts)
        run_idx = concat_ranges(0, run_counts)
        run_bounds = np.append(
            lines.bounds[text_ids] + run_idx * LINES_PER_RUN, len(lines.features)
        )
        yield pa.record_batch(
            {
                "draw": mix64(
                    (block["draw"].to_numpy()[text_ids] + run_idx).view(np.uint64)
                ).view(np.int64),
                "label": block["label"].take(text_ids),
                "features": to_binary_array(
                    lines.features.ravel(), run_bounds * lines.features.shape[1]
                ),
            }
        )
