"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 bits. Each bit splits the languages into two classes and is
predicted by a binary classifier over hashed byte n-grams. Codewords differ in about half their bits, so the
prediction tolerates a few misclassified bits. Decoding is loss-weighted: each bit is weighted by its
classifier's accuracy on the candidate language, and the codeword with the lowest weighted loss is selected.

Dietterich and Bakiri, "Solving Multiclass Learning Problems via Error-Correcting Output Codes" (1995);
Escalera et al., "On the Decoding Process in Ternary Error-Correcting Output Codes" (2010).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)

from cupel.llm.arrays import iter_row_blocks, iter_text_blocks, concat_text_bytes
from cupel.llm.frames import annotate, configure_workers

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
BUCKET_BITS = 16
MAX_BITS = 63

_SMOOTHING = 0.01
_L2_PENALTY = 0.1

# Translation table that maps every non-letter ASCII byte to a space.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codes`` and ``reliability`` have one row per language, and all four arrays have one column per bit.
    ``weights`` holds each n-gram bucket's log-likelihood ratio for each bit. ``calibration`` maps a text's
    summed weights and length to the bit's log-odds.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of each bit for each text."""
        return np.einsum(
            "tbf,fb->tb",
            _build_calibration_features(*_sum_ngram_weights(texts, self.weights)),
            self.calibration,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities. The codeword with the lowest weighted loss scores highest."""
        pos_weights, neg_weights = (
            self.reliability * (self.codes == sign) for sign in (1, -1)
        )
        loss = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        # Codewords differ in half their bits, so twice the difference in mean loss is the log-odds of one such bit.
        scores = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return scores / scores.sum(axis=1, keepdims=True)


def build_codebook(num_languages: int) -> np.ndarray:
    """Build one codeword per language: an exhaustive code for few languages, otherwise the best of 100 random codes."""
    if 2 ** (num_languages - 1) - 1 <= MAX_BITS:
        splits = np.arange(1, 2 ** (num_languages - 1))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(0)
    balanced_codes = np.tile(
        np.where(np.arange(num_languages) % 2, 1, -1)[:, None], MAX_BITS
    )
    candidates = (rng.permuted(balanced_codes, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(num_languages, 1)].max(),
    )


def fit_language_model(
    docs: DataFrame, calibration_rows: int = 20_000, max_languages: int = 200
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of ``docs``, ignoring rows with a null ``lang`` or no letters.

    N-grams are counted over all rows, and each bit's weights are the log-ratios between its two classes.
    Calibration and reliability are fitted on at most ``calibration_rows`` rows, sampled by hash and roughly
    balanced across languages. Only the ``max_languages`` most frequent languages are kept, which bounds the
    model size. If there is no training data, the model contains only ``und``.
    """
    configure_workers(docs.sparkSession)
    labelled_df = docs.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    counts_by_language = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages)
    )
    languages = sorted(counts_by_language) or [UNDETERMINED]
    codes = build_codebook(len(languages))
    if len(languages) == 1:
        return LanguageModel(
            languages,
            codes,
            np.zeros((2**BUCKET_BITS, 0), np.float32),
            np.zeros((3, 0)),
            codes,
        )

    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    labelled_df = labelled_df.filter(col("lang").isin(languages)).select(
        label.alias("label"), "text"
    )
    distributions = _compute_ngram_distributions(labelled_df, len(languages))
    pos_probs, neg_probs = (
        distributions.T @ (mask / mask.sum(axis=0)) for mask in (codes > 0, codes < 0)
    )
    weights = np.log(pos_probs / neg_probs).astype(np.float32)

    class_counts = np.array([counts_by_language[language] for language in languages])
    labels, features = _collect_calibration_sample(
        labelled_df, weights, class_counts, calibration_rows
    )
    sample_counts = np.bincount(labels, minlength=len(languages))
    # Weight each row by its language's inverse sampling rate to restore the true class proportions.
    sample_weights = (
        (class_counts / np.maximum(sample_counts, 1))[labels]
        * len(labels)
        / class_counts.sum()
    )
    bits = codes[labels]
    calibration = np.stack(
        [
            _fit_logistic_regression(features[:, bit], bits[:, bit], sample_weights)
            for bit in range(bits.shape[1])
        ],
        1,
    )
    is_correct = np.einsum("tbf,fb->tb", features, calibration) * bits > 0
    accuracy = (np.eye(len(languages))[labels].T @ is_correct + 1) / (
        sample_counts[:, None] + 2
    )
    return LanguageModel(
        languages,
        codes,
        weights,
        calibration,
        accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs``, based only on the full ``text``.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_lead``. Ties go to the
    language that sorts first. Null texts and texts with no letters get ``und`` with score 0 and are flagged
    as ambiguous. Rows are classified independently.
    """
    configure_workers(docs.sparkSession)

    @arrow_udf("struct<lang string, score double, lead double>")
    def predict(texts: pa.Array) -> pa.Array:
        probs = model.decode(model.margins(texts))
        ranked = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
        columns = [
            pa.array(model.languages).take(probs.argmax(axis=1)),
            ranked[:, -1],
            ranked[:, -1] - ranked[:, -2],
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "lead"])

    def add_predictions(df: DataFrame) -> DataFrame:
        best = col("best")
        is_known = _has_letter() & (best.lang != UNDETERMINED)
        prediction_columns = {
            "lang_pred": when(is_known, best.lang).otherwise(UNDETERMINED),
            "score": when(is_known, best.score).otherwise(0.0),
            "ambiguous": when(is_known, best.lead < min_lead).otherwise(True),
        }
        return (
            df.withColumn("best", predict("text"))
            .withColumns(prediction_columns)
            .drop("best")
        )

    return annotate(docs, add_predictions)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams starting at each byte, and each text's row offset into them.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
    """
    data, offsets = concat_text_bytes(
        pc.utf8_replace_slice(pc.utf8_lower(texts.fill_null("")), 0, 0, " "),
        end=b" " * 3,
    )
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    keep_mask = data != 0x20
    keep_mask[1:] |= data[:-1] != 0x20
    # Keep the padding so that n-grams never cross text boundaries.
    keep_mask[
        np.concatenate(
            [offsets[:-1], offsets[1:] - 1, offsets[1:] - 2, offsets[1:] - 3]
        )
    ] = True
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    data = np.pad(data[keep_mask], (0, 4))
    byte_windows = np.ndarray(offsets[-1], "<u4", data, strides=(1,)).copy()
    buckets = np.empty((len(byte_windows), len(NGRAM_SIZES)), np.uint16)
    for column, size in enumerate(NGRAM_SIZES):
        hashes = (byte_windows & np.uint32(2 ** (8 * size) - 1)) * np.uint32(0x9E3779B1)
        buckets[:, column] = hashes >> np.uint32(32 - BUCKET_BITS)
    return buckets, offsets


def _iter_ngram_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the n-gram buckets of each text."""
    for block_slice in iter_text_blocks(texts):
        buckets, offsets = _compute_ngram_buckets(texts[block_slice])
        for start, end in pairwise(offsets.tolist()):
            yield buckets[start : end - 3].ravel()


def _sum_ngram_weights(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed n-gram weights and the n-gram count for each text."""
    sums = np.zeros((len(texts), weights.shape[1]))
    counts = np.zeros(len(texts))
    for row, buckets in enumerate(_iter_ngram_buckets(texts)):
        counts[row] = len(buckets)
        for start in range(0, len(buckets), 2**16):
            chunk_weights = weights.take(buckets[start : start + 2**16], axis=0)
            sums[row] += np.ones(len(chunk_weights), np.float32) @ chunk_weights
    return sums, counts


def _build_calibration_features(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build each bit's features: summed weights and length, both on the noise scale (sqrt of count), and a bias."""
    sqrt_counts = np.sqrt(counts)[:, None]
    return np.stack(
        np.broadcast_arrays(sums / sqrt_counts, sqrt_counts / 100, 1.0), axis=-1
    )


def _compute_ngram_distributions(
    labelled_df: DataFrame, num_languages: int
) -> np.ndarray:
    """Compute each language's smoothed bucket distribution. Tasks pre-aggregate counts by language and bucket."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
        for block in iter_row_blocks(batches):
            buckets_by_label = defaultdict(list)
            for label, buckets in zip(
                block["label"].to_pylist(), _iter_ngram_buckets(block["text"])
            ):
                buckets_by_label[label].append(buckets)
            for label, buckets in buckets_by_label.items():
                counts_by_label[label] += np.bincount(
                    np.concatenate(buckets), minlength=2**BUCKET_BITS
                )
        for label, counts in counts_by_label.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": (nonzero + (label << BUCKET_BITS)).astype(np.int32),
                    "count": counts[nonzero],
                }
            )

    cell_counts = (
        labelled_df.mapInArrow(count_ngrams, "cell int, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    cell_counts = cell_counts.toArrow()
    counts = np.zeros((num_languages, 2**BUCKET_BITS))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / 2**BUCKET_BITS


def _collect_calibration_sample(
    labelled_df: DataFrame, weights: np.ndarray, class_counts: np.ndarray, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect labels and features for a stratified sample of up to ``max_rows`` rows. Texts stay on the executors."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches):
            features = _build_calibration_features(
                *_sum_ngram_weights(block["text"], weights)
            )
            values = pa.array([row.ravel() for row in features], pa.list_(pa.float64()))
            yield pa.record_batch(
                {"draw": block["draw"], "label": block["label"], "features": values}
            )

    sampling_rates = lit((max_rows / len(class_counts) / class_counts).tolist())
    hashed_df = labelled_df.withColumn(
        "draw", pmod(xxhash64("text"), 2**40) / 2**40 / sampling_rates[col("label")]
    )
    features_df = hashed_df.filter(col("draw") < 1).mapInArrow(
        extract_features, "draw double, label int, features array<double>"
    )
    sample = features_df.orderBy("draw", "label").limit(max_rows).toArrow()
    features = sample["features"].combine_chunks().flatten().to_numpy()
    return sample["label"].to_numpy(), features.reshape(
        len(sample), weights.shape[1], 3
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on +1/-1 targets by damped Newton steps, regularised towards the uncalibrated score."""
    prior = np.array([1.0, 0.0, 0.0])

    def compute_loss(params: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -targets * (features @ params))
            + _L2_PENALTY * ((params - prior) ** 2).sum() / 2
        )

    coefs = prior
    for _ in range(20):
        error_probs = np.exp(-np.logaddexp(0, targets * (features @ coefs)))
        gradient = _L2_PENALTY * (coefs - prior) - features.T @ (
            sample_weights * targets * error_probs
        )
        hessian = (
            _L2_PENALTY * np.eye(3)
            + features.T * (sample_weights * error_probs * (1 - error_probs)) @ features
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - step * step_size for step_size in (1, 0.25, 0.05, 0)),
            key=compute_loss,
        )
    return coefs
